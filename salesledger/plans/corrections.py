"""Jobs that correct the archive and publish the sales table made from it.

Corrections are one commit each, kept beside the archive: reports that go stay
readable in the store's ``originals``. When a correction is committed and the
rebuild after it fails, the published table stays as it was, and the next run
publishes the corrected one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.functions.sizing import line_tasks
from salesledger.operators import corrections as CR
from salesledger.operators import ledger as L
from salesledger.operators import reports as RP
from salesledger.operators import sales as S
from salesledger.operators import storage as ST
from salesledger.plans.refresh import PUBLISHED_VIEW, job_state, open_store
from salesledger.plans.store_audits import compare_deliveries
from salesledger.session import saved, saved_keys
from salesledger.sources import tables as T


def _publish(store: L.ReportStore, rates: DataFrame, state: str) -> DataFrame:
    """The published table made from the store's last correction."""
    built_from = f"{state}/built_from"
    corrected = ST.current_version(store.spark, store.corrected_root) or "0"
    if ST.current_version(store.spark, built_from) != corrected:
        L.rebuild_and_publish(RP.dealt_lines(store.lines()), rates, state)
        ST.commit(store.spark, built_from, corrected)
    return L.read_published(store.spark, f"{state}/published", view=PUBLISHED_VIEW)


def apply_restated_reports(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Replace filed reports by deliveries that correct them; returns the published rows that changed.

    A delivery corrects the report filed for its account and day when its sales
    differ. One that breaks its layout is recorded and leaves the report
    alone. Rows are counted: a row that another report still yields may keep
    its copies and isn't listed then.
    """
    state = job_state(spark, state_dir, "restatements")
    store, rates = open_store(spark, tables_dir, state), T.exchange_rates(spark, tables_dir)
    lines, files = store.lines(), store.files()
    before = S.consolidate(RP.typed_report_lines(lines), rates, tasks=line_tasks(lines))

    restated = compare_deliveries(files, lines).where("not identical")
    restated = saved_keys(restated.select(F.col("inbox_path").alias("file_path"), "archive_path"))
    delivered = lines.join(restated, "file_path")
    violations = saved(RP.load_violations(delivered.select("file_path", "line_no", "line")))
    accepted = saved_keys(restated.join(violations, "file_path", "left_anti"))
    on_record = store.corrections("violations").select("file_path").distinct()
    new_violations = violations.join(on_record, "file_path", "left_anti")
    if not (accepted.isEmpty() and new_violations.isEmpty()):

        def filed(rows: DataFrame) -> DataFrame:
            return rows.join(accepted, "file_path").drop("file_path").withColumnRenamed("archive_path", "file_path")

        L.correct(store, accepted.select(F.col("archive_path").alias("file_path")), filed(lines), filed(files), new_violations)
    return CR.changed_rows(before, _publish(store, rates, state))


def repair_misfiled_reports(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Move reports that lie under another layout's prefix to their own, or drop them if their sales are there.

    Returns what was done with each; conflicts stay where they are. The sales
    table is published from the mended archive, which counts no such day twice.
    """
    state = job_state(spark, state_dir, "misfiled")
    store = open_store(spark, tables_dir, state)
    lines, files = store.lines(), store.files()
    found = saved_keys(CR.misfiled_reports(files, lines))
    gone = found.where(F.col("action") != CR.CONFLICT)
    if not gone.isEmpty():
        moved = found.where("new_path is not null").select("file_path", "new_path", "day_layout")
        new_lines = lines.join(moved, "file_path").select(
            F.col("new_path").alias("file_path"), "line_no", CR.in_layout("line", "day_layout").alias("line")
        )
        new_files = files.join(moved, "file_path").select(F.col("new_path").alias("file_path"), "size_bytes", "modified_at")
        L.correct(store, gone, new_lines, new_files, spark.createDataFrame([], L.VIOLATION_SCHEMA))
    _publish(store, T.exchange_rates(spark, tables_dir), state)
    return found.select("file_path", "report_day", "action", "new_path", "data_lines")
