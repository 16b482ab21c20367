"""Structured Streaming jobs over report files and the rate feed.

Sources are file streams: each new source file is picked up once and its
progress is kept in the query's checkpoint, so a stopped query resumes where
it left off. A report's lines may come in several source files and so in
several micro-batches; what is decided per report (reject a broken one) is
therefore settled when the results are read, from all batches so far.

Jobs that emit rows per report (ingest, inbox validation) use
``foreachBatch`` and commit each micro-batch as a version named by its batch
id. A batch replayed after a failure commits another version, and readers take
the last one of each batch, so every row counts exactly once. Jobs that keep running totals (daily units, daily
rates) are stateful aggregations without a watermark: no day is ever
closed, so a report filed weeks late still updates its day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesledger.functions import columns as C
from salesledger.operators import rates as R
from salesledger.operators import reports as RP
from salesledger.operators import storage as ST
from salesledger.plans.store_audits import inbox_verdicts

LINES_SCHEMA = "file_path string, line_no int, line string"
RATES_SCHEMA = "currency string, timestamp bigint, rate double"
# Source files taken into one micro-batch, so that a failure repeats little.
FILES_PER_BATCH = 1_000
# Versions of a running total that stay readable while a stream goes on.
KEPT_VERSIONS = 3


def read_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream under ``path`` (a folder, or a glob naming files)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    return reader.parquet(path)


def run_stream(
    stream: DataFrame,
    checkpoint: str,
    batch_fn: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    ST.write_and_commit(rows, root, f"{batch_id:012d}-{ST.new_version()}")


def _versions_kept(root: str) -> Callable[[DataFrame, int], None]:
    """Publishes each micro-batch's complete result; of its own run's versions the last few stay."""
    written: list[str] = []

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        written.append(ST.write_and_commit(batch, root))
        if len(written) > KEPT_VERSIONS:
            ST.drop_version(batch.sparkSession, root, written.pop(0))

    return per_batch


def ingest_reports(
    lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Type every archive line as its report arrives; set broken reports aside.

    Writes ``<out_root>/typed`` (typed lines of clean reports) and
    ``<out_root>/violations`` (every violation of broken reports).
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        archive = RP.data_lines(batch)
        violations = RP.load_violations(archive, prefix=None).persist()
        bad = violations.select("file_path").distinct()
        clean = archive.join(bad, "file_path", "left_anti")
        typed = RP.type_lines(clean, check=False)
        _write_batch(typed, f"{out_root}/typed", batch_id)
        _write_batch(violations, f"{out_root}/violations", batch_id)
        violations.unpersist()

    return run_stream(lines, checkpoint, per_batch, available_now=available_now)


def validate_inbox(
    lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Judge each inbox delivery as it arrives; quarantine violations of broken ones.

    Writes ``<out_root>/verdicts`` and ``<out_root>/quarantine``; a report that
    arrives in parts has a verdict for each, which :func:`joined_verdicts` joins.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        inbox = batch.where(C.is_inbox("file_path"))
        files = inbox.select("file_path").distinct().select(
            "file_path",
            F.lit(1).cast("bigint").alias("size_bytes"),
            F.lit(None).cast("timestamp").alias("modified_at"),
        )
        verdicts, violations = inbox_verdicts(inbox, files)
        _write_batch(verdicts, f"{out_root}/verdicts", batch_id)
        _write_batch(violations, f"{out_root}/quarantine", batch_id)

    return run_stream(lines, checkpoint, per_batch, available_now=available_now)


def daily_units(
    lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running lines and units per report day and product type, as a versioned table.

    A stateful aggregation with no watermark; after each micro-batch the
    complete (small: days x labels) result replaces the previous version.
    """
    typed = RP.type_lines(RP.data_lines(lines), check=False)
    totals = typed.groupBy("report_day", C.product_type("product_types").alias("product_type")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units")
    )

    return run_stream(totals, checkpoint, _versions_kept(out_root), output_mode="complete", available_now=available_now)


def rate_days(
    rates: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per currency and rate day: quotes received and the day's rate, kept current.

    The rate is that of the latest non-NULL quote of the day (largest rate on
    equal timestamps); a maximum over (timestamp, rate) does not depend on
    arrival order or batching.
    """
    quotes = R.daily_rates(rates)
    best = F.max(F.when(F.col("rate").isNotNull(), F.struct("timestamp", "rate")))
    per_day = quotes.groupBy("currency", F.col("rate_day").alias("day")).agg(
        best.alias("_best"), F.count(F.lit(1)).alias("quotes")
    ).select("currency", "day", F.col("_best.rate").alias("rate"), "quotes")

    return run_stream(per_day, checkpoint, _versions_kept(out_root), output_mode="complete", available_now=available_now)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Everything a stream committed, each batch once (an empty table before the first)."""
    last = {version.split("-")[0]: version for version in ST.committed_versions(spark, root)}
    if not last:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[ST.version_path(root, v) for v in last.values()])


def clean_reports(typed: DataFrame, violations: DataFrame) -> DataFrame:
    """Typed lines without those of reports that broke their layout in any batch."""
    return typed.join(violations.select("file_path").distinct(), "file_path", "left_anti").select(*typed.columns)


def joined_verdicts(verdicts: DataFrame, violations: DataFrame) -> DataFrame:
    """One verdict per inbox report from those of its parts."""
    bad = violations.groupBy("file_path").agg(F.count_distinct("line_no").alias("all_bad"))
    whole = verdicts.groupBy("file_path", "vendor_number", "report_day", "layout").agg(
        F.sum("data_lines").alias("data_lines")
    )
    bad_lines = F.coalesce("all_bad", F.lit(0)).cast("bigint")
    return whole.join(bad, "file_path", "left").select(
        *whole.columns,
        bad_lines.alias("bad_lines"),
        F.when(bad_lines > 0, F.lit("bad")).otherwise(F.lit("clean")).alias("verdict"),
    )
