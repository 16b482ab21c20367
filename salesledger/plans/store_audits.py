"""Audits of the report store: inventory, empty and late files, repeats and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.operators import backfill as B
from salesledger.operators import reports as RP
from salesledger.operators import storage as STG
from salesledger.operators import store as ST
from salesledger.session import saved_keys, work_dir
from salesledger.sources import tables as T


def archive_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive prefix and the inbox: files, empty files, bytes, data lines and day span."""
    files = B.stored_files(T.report_files(spark, tables_dir)).where(F.col("prefix").isNotNull())
    counted = ST.with_data_lines(files, T.report_lines(spark, tables_dir))
    return counted.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("size_bytes") == 0, 1)).alias("zero_byte_files"),
        F.sum("size_bytes").alias("bytes"),
        F.sum("data_lines").alias("data_lines"),
        F.min("report_day").alias("first_day"),
        F.max("report_day").alias("last_day"),
        F.count_distinct("vendor_number").alias("accounts"),
    )


def empty_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that hold no sales: zero-byte uploads and header-only reports."""
    counted = ST.with_data_lines(T.report_files(spark, tables_dir), T.report_lines(spark, tables_dir))
    kind = F.when(F.col("size_bytes") == 0, F.lit("zero_bytes")).when(
        F.col("data_lines") == 0, F.lit("header_only")
    )
    return counted.select(
        "file_path",
        C.file_vendor("file_path").alias("vendor_number"),
        C.file_day("file_path").alias("report_day"),
        kind.alias("kind"),
    ).where(F.col("kind").isNotNull())


def duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines repeated verbatim within one report file."""
    lines = RP.data_lines(RP.dealt_lines(T.report_lines(spark, tables_dir)), prefix=None)
    return (
        lines.groupBy("file_path", "line")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("copies") >= 2)
    )


def late_filed_reports(spark: SparkSession, tables_dir: str, min_lag: int = 2) -> DataFrame:
    """Non-empty archive files written more than ``min_lag`` days after their report day."""
    files = B.stored_files(T.report_files(spark, tables_dir)).where(
        F.col("layout").isNotNull() & (F.col("size_bytes") > 0)
    )
    lag = F.datediff(F.to_date("modified_at"), F.col("report_day"))
    return files.select(
        "file_path", "report_day", C.utc_instant("modified_at").alias("modified_at"), lag.alias("lag_days")
    ).where(F.col("lag_days") > min_lag)


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines whose sale date differs from the report day of their file."""
    typed = RP.typed_report_lines(T.report_lines(spark, tables_dir))
    dated = typed.select(
        "file_path", "line_no", "report_day", C.report_date("begin_date").alias("sale_date")
    )
    return dated.where(F.col("sale_date") != F.col("report_day")).withColumn(
        "days_before", F.datediff("report_day", "sale_date")
    )


def layout_range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty archive files whose report day lies outside their prefix's layout range."""
    files = B.stored_files(T.report_files(spark, tables_dir)).where(
        F.col("layout").isNotNull() & (F.col("size_bytes") > 0)
    )
    off = files.withColumn("day_layout", C.day_layout("report_day")).where(
        ~F.col("layout").eqNullSafe(F.col("day_layout"))
    )
    counted = ST.with_data_lines(off, T.report_lines(spark, tables_dir))
    return counted.select("file_path", "layout", "report_day", "day_layout", "data_lines")


def cross_layout_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account days filed under two or more archive prefixes, and whether their sales agree."""
    files = B.stored_files(T.report_files(spark, tables_dir)).where(
        F.col("layout").isNotNull()
        & (F.col("size_bytes") > 0)
        & F.col("vendor_number").isNotNull()
        & F.col("report_day").isNotNull()
    )
    key = ["vendor_number", "report_day"]
    multi = (
        files.groupBy(*key)
        .agg(
            F.array_sort(F.collect_set("layout")).alias("layouts"),
            F.count(F.lit(1)).alias("files"),
        )
        .where(F.size("layouts") >= 2)
    )
    members = files.join(multi.select(*key), key).select(*key, "file_path")
    lines = RP.data_lines(T.report_lines(spark, tables_dir))
    member_lines = lines.join(members, "file_path").select(
        *key, "file_path", ST.cut_fields("line").alias("cut")
    )
    same = ST.same_multisets(members, member_lines, key, "file_path", "cut")
    counts = member_lines.groupBy(*key).agg(F.count(F.lit(1)).alias("data_lines"))
    return (
        multi.join(counts, key, "left")
        .join(same, key, "left")
        .select(
            *key,
            "layouts",
            "files",
            F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
            F.col("same").alias("same_sales"),
        )
    )


def restated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox re-deliveries of days already archived, compared line for line with the archive."""
    return compare_deliveries(T.report_files(spark, tables_dir), T.report_lines(spark, tables_dir))


def compare_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    files = B.stored_files(files).where(F.col("size_bytes") > 0)
    inbox = files.where(C.is_inbox("file_path")).select(
        F.col("file_path").alias("inbox_path"),
        "vendor_number",
        "report_day",
        C.day_layout("report_day").alias("layout"),
    )
    archived = files.where(F.col("layout").isNotNull()).groupBy(
        "layout", "vendor_number", "report_day"
    ).agg(F.min("file_path").alias("archive_path"))
    pairs = saved_keys(
        inbox.join(archived, ["layout", "vendor_number", "report_day"]).select("inbox_path", "archive_path")
    )
    lines = RP.data_lines(lines, prefix=None).select("file_path", "line")
    inbox_side = lines.join(pairs, lines["file_path"] == pairs["inbox_path"]).select(
        "inbox_path", F.lit("inbox").alias("side"), "line"
    )
    archive_side = lines.join(pairs, lines["file_path"] == pairs["archive_path"]).select(
        "inbox_path", F.lit("archive").alias("side"), "line"
    )
    tagged = inbox_side.unionByName(archive_side)
    members = pairs.select("inbox_path", F.explode(F.array(F.lit("inbox"), F.lit("archive"))).alias("side"))
    same = ST.same_multisets(members, tagged, ["inbox_path"], "side", "line")
    counts = tagged.groupBy("inbox_path").agg(
        F.count(F.when(F.col("side") == "inbox", 1)).alias("inbox_lines"),
        F.count(F.when(F.col("side") == "archive", 1)).alias("archive_lines"),
    )
    return (
        pairs.join(counts, "inbox_path", "left")
        .join(same, "inbox_path", "left")
        .select(
            "inbox_path",
            "archive_path",
            F.coalesce(F.col("inbox_lines"), F.lit(0)).cast("bigint").alias("inbox_lines"),
            F.coalesce(F.col("archive_lines"), F.lit(0)).cast("bigint").alias("archive_lines"),
            F.col("same").alias("identical"),
        )
    )


def inbox_verdicts(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(verdict per inbox file, violations of inbox lines)."""
    inbox_files = files.where(C.is_inbox("file_path"))
    violations = RP.load_violations(lines.where(C.is_inbox("file_path")), prefix=None)
    bad = violations.groupBy("file_path").agg(F.count_distinct("line_no").alias("bad_lines"))
    counted = ST.with_data_lines(inbox_files, lines.where(C.is_inbox("file_path")))
    out = counted.join(bad, "file_path", "left").select(
        "file_path",
        C.file_vendor("file_path").alias("vendor_number"),
        C.file_day("file_path").alias("report_day"),
        C.day_layout(C.file_day("file_path")).alias("layout"),
        "data_lines",
        F.coalesce(F.col("bad_lines"), F.lit(0)).cast("bigint").alias("bad_lines"),
        "size_bytes",
    )
    verdict = (
        F.when(F.col("size_bytes") == 0, F.lit("empty"))
        .when(F.col("bad_lines") > 0, F.lit("bad"))
        .otherwise(F.lit("clean"))
    )
    return out.withColumn("verdict", verdict).drop("size_bytes"), violations


def validate_inbox_deliveries(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Check each inbox delivery against its layout; quarantine the violations of bad ones.

    The violations of bad files are written as a new committed version of the
    quarantine table under ``<state_dir>/quarantine`` (a fresh folder under
    the shared checkpoint folder when none is given); landing rejects those
    files on its own check.
    """
    lines = T.report_lines(spark, tables_dir)
    verdicts, violations = inbox_verdicts(lines, T.report_files(spark, tables_dir))
    state = (state_dir or work_dir(spark, "inbox_validation", STG.new_version())).rstrip("/")
    STG.write_and_commit(violations, f"{state}/quarantine")
    return verdicts


def read_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current quarantine table written by :func:`validate_inbox_deliveries`."""
    schema = "file_path string, line_no int, layout string, column string, value string, reason string"
    return STG.read_current(spark, f"{state_dir.rstrip('/')}/quarantine", schema)
