"""The daily job's write side: filing inbox reports, layout tables and publishing.

The report store is the given line and file tables plus an append log of
reports this job filed into the archive (see :mod:`storage`). Filing a
report copies its lines, header included and in order, under its archive
key; existing archive files are never changed. Layout tables and the
published sales table are versioned tables: a new version is written beside
the old one and switched to by a commit record only after it is complete.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.functions.sizing import line_tasks
from salesledger.layouts import BY_NAME, REPORT_COLUMNS
from salesledger.operators import backfill as B
from salesledger.operators import reports as RP
from salesledger.operators import sales as S
from salesledger.operators import storage as ST
from salesledger.session import saved, saved_keys

LANDED_LINES_SCHEMA = "file_path string, line_no int, line string"
LANDED_FILES_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp_ntz"
OUTCOME_SCHEMA = (
    "vendor_id bigint, report_day date, layout string, inbox_path string, archive_path string, "
    "outcome string, data_lines bigint"
)
VIOLATION_SCHEMA = (
    "file_path string, line_no int, layout string, column string, value string, reason string"
)
# What each batch of the archive log holds. ``batch`` stays when batches are merged.
BATCH_PARTS = {
    "lines": LANDED_LINES_SCHEMA,
    "files": LANDED_FILES_SCHEMA,
    "outcomes": f"{OUTCOME_SCHEMA}, batch string",
    "violations": VIOLATION_SCHEMA,
}
# Corrections of the archive. ``version`` tells which correction of a path is its last.
CORRECTION_PARTS = {
    "paths": "file_path string, version string",
    "lines": f"{LANDED_LINES_SCHEMA}, version string",
    "files": f"{LANDED_FILES_SCHEMA}, version string",
    "originals": f"{LANDED_LINES_SCHEMA}, version string",
    "violations": VIOLATION_SCHEMA,
}


class StopRequested(RuntimeError):
    """Raised when a run is told to stop at a given step (used to exercise restarts)."""


@dataclass
class ReportStore:
    """The given report tables plus the reports this job has filed."""

    spark: SparkSession
    base_lines: DataFrame
    base_files: DataFrame
    root: str

    @property
    def landed_root(self) -> str:
        return f"{self.root}/landed"

    def _filed(self, part: str) -> DataFrame:
        return ST.read_all(self.spark, self.landed_root, BATCH_PARTS[part], part)

    @property
    def corrected_root(self) -> str:
        return f"{self.root}/corrected"

    def corrections(self, part: str) -> DataFrame:
        """One part of all corrections: ``originals`` holds the lines of every report that was replaced or removed."""
        return ST.read_all(self.spark, self.corrected_root, CORRECTION_PARTS[part], part)

    def _corrected(self, rows: DataFrame, part: str) -> DataFrame:
        """Rows of the archive as it was filed, with the last correction of each path in their place."""
        if not ST.committed_versions(self.spark, self.corrected_root):
            return rows
        last = self.corrections("paths").groupBy("file_path").agg(F.max("version").alias("version"))
        new = self.corrections(part).join(last, ["file_path", "version"], "left_semi").drop("version")
        return rows.join(last, "file_path", "left_anti").unionByName(new)

    def lines(self) -> DataFrame:
        return self._corrected(self.base_lines.unionByName(self._filed("lines")), "lines")

    def files(self) -> DataFrame:
        return self._corrected(self.base_files.unionByName(self._filed("files")), "files")

    def archive_state(self) -> str:
        """A digest that changes with the files behind the given lines, with every landing and every correction."""
        file = [f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time")]
        files = self.base_lines.select(*file).distinct()
        # Two sums of hashes, whatever the order of the files.
        given = files.agg(*(F.sum(F.xxhash64(F.lit(seed), *files.columns).cast("decimal(38,0)")) for seed in (1, 2))).first()
        filed = [ST.committed_versions(self.spark, root) for root in (self.landed_root, self.corrected_root)]
        return hashlib.sha256(repr((*given, filed)).encode()).hexdigest()

    def outcomes(self) -> DataFrame:
        """Every landing and first rejection on record, with its batch."""
        return self._filed("outcomes")

    def violations(self) -> DataFrame:
        """What broke the layout in rejected deliveries."""
        return self._filed("violations")


def run_timestamp(run_date: dt.date) -> F.Column:
    """Midnight (UTC, no zone) of the run date: the write time of reports a run files."""
    return F.lit(f"{run_date.isoformat()} 00:00:00").cast("timestamp_ntz")


def judged_deliveries(lines: DataFrame) -> DataFrame:
    """(inbox_path, data_lines, broken) per delivered report that has data lines, in one pass over them."""
    judged = RP.with_fields(RP.with_layout(RP.data_lines(lines, prefix=None)))
    return judged.groupBy(F.col("file_path").alias("inbox_path")).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.max(RP.is_broken(F.col("fields"), F.col("layout"))).alias("broken"),
    )


def landing_outcomes(
    store: ReportStore, accounts: DataFrame, start: dt.date, run_date: dt.date
) -> DataFrame:
    """Ready inbox deliveries and whether each lands or is rejected for a layout violation."""
    inbox_lines = store.lines().where(C.is_inbox("file_path"))
    return judge_ready(ready_deliveries(store.files(), accounts, start, run_date), inbox_lines)


def ready_deliveries(files: DataFrame, accounts: DataFrame, start: dt.date, run_date: dt.date) -> DataFrame:
    """Expected days that no archive file holds yet and a delivery does."""
    status = B.day_status(B.expected_days(accounts, start, run_date), files)
    return status.where(F.col("status") == B.READY).select(
        "vendor_id", "vendor_number", "report_day", "layout", "inbox_path"
    )


def judge_ready(ready: DataFrame, inbox_lines: DataFrame) -> DataFrame:
    """The outcome of each ready delivery, from the lines of all deliveries."""
    cand_lines = inbox_lines.join(
        ready.select(F.col("inbox_path").alias("file_path")), "file_path", "left_semi"
    )
    out = ready.join(judged_deliveries(cand_lines), "inbox_path", "left")
    return out.select(
        "vendor_id",
        "report_day",
        "layout",
        "inbox_path",
        C.archive_key("layout", "vendor_number", "report_day").alias("archive_path"),
        F.when(F.coalesce(F.col("broken"), F.lit(False)), F.lit("rejected"))
        .otherwise(F.lit("landed"))
        .alias("outcome"),
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
    )


def land_reports(
    store: ReportStore,
    accounts: DataFrame,
    start: dt.date,
    run_date: dt.date,
    stop_at: str | None = None,
) -> DataFrame:
    """File every clean, ready inbox report into the archive; returns the outcomes.

    A rerun finds the filed days landed and the rejected deliveries on record,
    and writes nothing.
    """
    outcomes = saved(landing_outcomes(store, accounts, start, run_date))
    record_landings(store, outcomes.withColumn("filed_at", run_timestamp(run_date)), stop_at)
    return outcomes


def record_landings(store: ReportStore, outcomes: DataFrame, stop_at: str | None = None) -> None:
    """Write one batch of the archive log for ``outcomes`` (with ``filed_at``).

    The batch holds the landed reports' lines and file rows, the outcomes, and
    the violations of deliveries that were not rejected before. It becomes
    visible as a whole, by one commit record; without anything new there is none.
    """
    spark = store.spark
    on_record = store.outcomes().where("outcome = 'rejected'").select("inbox_path").distinct()
    new = saved(
        outcomes.where("outcome = 'landed'").unionByName(
            outcomes.where("outcome = 'rejected'").join(on_record, "inbox_path", "left_anti")
        )
    )
    if new.isEmpty():
        return
    version = ST.new_version()
    landed = new.where("outcome = 'landed'").select("inbox_path", "archive_path", "filed_at")
    delivered = F.col("file_path") == F.col("inbox_path")
    inbox_lines = store.lines().where(C.is_inbox("file_path"))
    rejected = new.where("outcome = 'rejected'").select(F.col("inbox_path").alias("file_path"))
    parts = {
        "lines": inbox_lines.join(landed, delivered).select(
            F.col("archive_path").alias("file_path"), "line_no", "line"
        ),
        "files": store.files().join(landed, delivered).select(
            F.col("archive_path").alias("file_path"), "size_bytes", F.col("filed_at").alias("modified_at")
        ),
        "outcomes": new.drop("filed_at").withColumn("batch", F.lit(version)),
        "violations": RP.load_violations(inbox_lines.join(rejected, "file_path", "left_semi")),
    }
    for part, rows in parts.items():
        rows.write.mode("errorifexists").parquet(f"{ST.version_path(store.landed_root, version)}/{part}")
    if stop_at == "landing":
        raise StopRequested("stopped after writing filed reports, before committing them")
    ST.commit(spark, store.landed_root, version)
    ST.merge_batches(spark, store.landed_root, BATCH_PARTS)


def correct(store: ReportStore, removed: DataFrame, lines: DataFrame, files: DataFrame, violations: DataFrame) -> None:
    """Take reports out of the archive and put others in, all in one commit.

    ``removed`` lists paths; ``lines`` and ``files`` are the new reports, which
    replace whatever is under their paths. The lines that go stay readable as
    ``originals``. ``violations`` records corrections that were turned away.
    """
    version = ST.new_version()
    paths = saved_keys(removed.select("file_path").union(files.select("file_path")).distinct())
    parts = {
        "paths": paths,
        "lines": lines.select("file_path", "line_no", "line"),
        "files": files.select("file_path", "size_bytes", "modified_at"),
        "originals": store.lines().join(paths, "file_path", "left_semi"),
    }
    for part, rows in parts.items():
        rows.withColumn("version", F.lit(version)).write.parquet(f"{ST.version_path(store.corrected_root, version)}/{part}")
    violations.write.parquet(f"{ST.version_path(store.corrected_root, version)}/violations")
    ST.commit(store.spark, store.corrected_root, version)


def layout_columns(layout: str) -> list[str]:
    return [*RP.TYPED_KEY_COLUMNS, *BY_NAME[layout].columns]


def typed_schema() -> str:
    types = {"text": "string", "int": "int", "money": "decimal(18,2)"}
    cols = ["file_path string", "line_no int", "layout string", "report_day date"]
    cols += [f"{name} {types[kind]}" for name, kind, _ in REPORT_COLUMNS]
    return ", ".join(cols)


def load_layout_tables(
    lines: DataFrame, root: str, run_date: dt.date | None = None, layouts: Sequence[str] = tuple(BY_NAME)
) -> str:
    """Write the four typed layout tables in one pass, one folder per layout.

    Every archive line is typed once and written under ``layout=<name>``;
    the new tables replace the previous ones together, and only when every
    prefix loaded without a violation (a violation fails the write, and the
    previous tables stay current). With some ``layouts`` only these are loaded,
    and the history shows the others at their version before.
    """
    typed = RP.typed_report_lines(lines, layouts=None if set(layouts) == set(BY_NAME) else tuple(layouts)).where(F.col("layout").isNotNull())
    version = ST.new_version()
    typed.write.partitionBy("layout").mode("errorifexists").parquet(ST.version_path(root, version))
    # Counted from the new files' footers; a layout without lines has a table too.
    written = ST.read_version(lines.sparkSession, root, version, typed_schema()).groupBy("layout").count().collect()
    rows = dict.fromkeys(BY_NAME) | dict.fromkeys(layouts, 0) | {r["layout"]: r["count"] for r in written}
    ST.commit(lines.sparkSession, root, version, run_date=run_date, rows=rows)
    return version


def read_layout_table(spark: SparkSession, root: str, layout: str) -> DataFrame:
    """One layout's current table, with that layout's columns only."""
    return read_layout_tables(spark, root).where(F.col("layout") == layout).select(
        *layout_columns(layout)
    )


def read_layout_tables(spark: SparkSession, root: str) -> DataFrame:
    """The union of the current layout tables; columns a layout lacks are NULL."""
    full = [c.split(" ")[0] for c in typed_schema().split(", ")]
    return ST.read_current(spark, root, typed_schema()).select(*full)


def resume_layout_tables(store: ReportStore, lines: DataFrame, root: str, run_date: dt.date) -> tuple[str, bool]:
    """The version of the layout tables for a run, and whether this call loaded it.

    Tables that a stopped run of the same date left are complete. They are taken up
    when they are the current ones and the archive is still as it was loaded.
    """
    state = f"{root}/loaded/{run_date}-{store.archive_state()}"
    left = ST.current_version(store.spark, state)
    if left and left == ST.current_version(store.spark, root):
        return left, False
    version = load_layout_tables(lines, root, run_date)
    ST.commit(store.spark, state, version)
    return version, True


def drop_layout_tables(spark: SparkSession, root: str, version: str, own: bool = True) -> None:
    """Drop the layout tables of this run and hide those that stopped runs left.

    Without ``own``, a stopped run wrote ``version`` too, and it is only hidden.
    """
    left = [v for v in ST.committed_versions(spark, root) if v != version or not own]
    if own:
        ST.drop_version(spark, root, version, dropped=left)
    else:
        ST.commit(spark, root, None, dropped=left)


SALES_SCHEMA = (
    "title string, version string, product_type string, units int, "
    "developer_proceeds decimal(18,2), date date, customer_currency string, country_code string, "
    "apple_id string, customer_price decimal(18,2), eur_amount double, subscription string, "
    "period string"
)


# Published versions that stay readable, for readers who started on an older one.
KEPT_VERSIONS = 3
# The published table's name in the history of versions.
SALES_TABLE = "sales"


def publish(sales: DataFrame, root: str, stop_at: str | None = None, run_date: dt.date | None = None) -> str:
    """Write a new version of the published table and switch readers to it."""
    version = ST.write_version(sales, root)
    if stop_at == "publishing":
        raise StopRequested("stopped after writing the new version, before switching to it")
    older = ST.committed_versions(sales.sparkSession, root)
    rows = {SALES_TABLE: ST.read_version(sales.sparkSession, root, version, SALES_SCHEMA).count()}
    gone = older[: max(len(older) + 1 - KEPT_VERSIONS, 0)]
    ST.commit(sales.sparkSession, root, version, dropped=gone, run_date=run_date, rows=rows)
    return version


def read_published(spark: SparkSession, root: str, view: str | None = None) -> DataFrame:
    """The current published version; with ``view``, also (re)point that session view at it.

    Re-pointing a view is one catalog call, so readers of the name see the
    old version or the new one, never a mix.
    """
    current = ST.read_current(spark, root, SALES_SCHEMA)
    if view:
        current.createOrReplaceTempView(view)
    return current


def share(spark: SparkSession, root: str, table: str) -> None:
    """Put the current published version under a name in the catalog, for every session to query.

    The name is a view with the version's path in it, so readers need neither
    this library nor the path. Once the name exists, it is switched by a single
    catalog change: readers get the old version or the new one in full.
    """
    path = ST.version_path(root, ST.current_version(spark, root))
    columns = ", ".join(f"`{column.split()[0]}`" for column in SALES_SCHEMA.split(", "))
    query = f"SELECT {columns} FROM parquet.`{path}`"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {table} AS {query}")
    spark.sql(f"ALTER VIEW {table} AS {query}")


def rebuild_sales(spark: SparkSession, layout_root: str, rates: DataFrame, keep_layout: bool = False) -> DataFrame:
    """The euro sales table from the current layout tables."""
    typed = read_layout_tables(spark, layout_root)
    # Three columns of the tables hold the keys for the rates.
    keys = S.with_sale_date(typed.select("layout", "customer_currency", "begin_date").distinct())
    return S.consolidate(typed, rates, keep_layout=keep_layout, tasks=line_tasks(typed), key_lines=keys)


def published_rows(spark: SparkSession, root: str, layouts: Sequence[str]) -> DataFrame:
    """The current published rows of some layouts, with their ``layout``, which the daily job writes beside them."""
    return ST.read_current(spark, root, f"layout string, {SALES_SCHEMA}").where(F.col("layout").isin(list(layouts)))


def rebuild_and_publish(lines: DataFrame, rates: DataFrame, state: str, view: str | None = None) -> DataFrame:
    """Load the archive's lines into layout tables, publish the sales table made from them, and drop them.

    Returns what a reader of the published table sees. If a step fails, that
    is the table published before.
    """
    spark = lines.sparkSession
    version = load_layout_tables(lines, f"{state}/layout_tables")
    publish(rebuild_sales(spark, f"{state}/layout_tables", rates), f"{state}/published")
    published = read_published(spark, f"{state}/published", view=view)
    drop_layout_tables(spark, f"{state}/layout_tables", version)
    return published


MANIFEST_SCHEMA = "layout string, version string, batch string"


def layout_versions(spark: SparkSession, root: str) -> dict[str, tuple[str, str]]:
    """Per layout of a table published by layout: its current version and the last landing batch in it.

    One short record per rebuilt layout and run; the newest one counts.
    """
    rows = ST.read_records(spark, f"{root}/manifest", MANIFEST_SCHEMA)
    return {r["layout"]: (r["version"], r["batch"]) for r in sorted(rows, key=lambda r: r["version"])}


def publish_layouts(sales: DataFrame, root: str, batches: dict[str, str]) -> None:
    """Publish new rows of the layouts in ``batches`` (layout: last landing batch included).

    Other layouts keep their files. One record switches all given layouts at once.
    """
    spark = sales.sparkSession
    version = ST.new_version()
    sales.write.partitionBy("layout").mode("errorifexists").parquet(ST.version_path(root, version))
    rows = [(layout, version, batch) for layout, batch in batches.items()]
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/manifest")


def read_layouts(spark: SparkSession, root: str) -> DataFrame:
    """The current rows of every layout, with their ``layout``."""
    schema = f"layout string, {SALES_SCHEMA}"
    found = spark.createDataFrame([], schema)
    for layout, (version, _) in layout_versions(spark, root).items():
        rows = spark.read.schema(schema).parquet(ST.version_path(root, version))
        found = found.unionByName(rows.where(F.col("layout") == layout))
    return found
