"""Which report days each account should have, which the archive holds, and what is missing.

The daily job walks a calendar of expected days per account, routes each day
to the layout whose date range holds it, and looks for a non-empty file of
that account and day under that layout's prefix. A missing day whose report
sits in the inbox is ready to be filed; otherwise it is not yet available.
All of it is table work: a generated calendar, anti-joins and left joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.layouts import BACKFILL_START, INBOX_PREFIX

# Default run date of the daily job when none is given.
DEFAULT_RUN_DATE = dt.date(2016, 11, 1)

LANDED = "landed"
READY = "ready"
UNAVAILABLE = "unavailable"


def expected_days(
    accounts: DataFrame, start: dt.date = BACKFILL_START, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """(vendor_id, vendor_number, report_day) for every day an account should have a report.

    Days run from the later of ``start`` and the account's opening day to the
    day before ``run_date``, and not past its closing day. An inverted range
    gives no rows rather than a backwards sequence.
    """
    lo = F.greatest(F.lit(start), F.col("opened_on"))
    hi = F.least(F.date_sub(F.lit(run_date), 1), F.col("closed_on"))
    days = F.when(lo <= hi, F.sequence(lo, hi))
    return accounts.select("vendor_id", "vendor_number", F.explode(days).alias("report_day"))


def route_days(days: DataFrame, day_col: str = "report_day") -> DataFrame:
    """Add the layout whose date range holds each day (both ends inclusive)."""
    return days.withColumn("layout", C.day_layout(day_col))


def stored_files(files: DataFrame) -> DataFrame:
    """Report files with their prefix, layout, vendor number and report day from the path."""
    return files.select(
        "file_path",
        "size_bytes",
        "modified_at",
        C.store_prefix("file_path").alias("prefix"),
        C.prefix_layout("file_path").alias("layout"),
        C.file_vendor("file_path").alias("vendor_number"),
        C.file_day("file_path").alias("report_day"),
    )


def landed_days(files: DataFrame) -> DataFrame:
    """(layout, vendor_number, report_day, files) for days with a non-empty archive file."""
    return (
        stored_files(files)
        .where(
            (F.col("size_bytes") > 0)
            & F.col("layout").isNotNull()
            & F.col("vendor_number").isNotNull()
            & F.col("report_day").isNotNull()
        )
        .groupBy("layout", "vendor_number", "report_day")
        .agg(F.count(F.lit(1)).alias("files"))
    )


def missing_days(expected: DataFrame, landed: DataFrame) -> DataFrame:
    """Routed expected days with no landed file under their own layout."""
    routed = route_days(expected)
    return routed.join(
        landed.select("layout", "vendor_number", "report_day"),
        ["layout", "vendor_number", "report_day"],
        "left_anti",
    )


def inbox_path(vendor: str, day: str) -> F.Column:
    return F.concat(F.lit(INBOX_PREFIX), C.delivered_name(vendor, day))


def day_status(expected: DataFrame, files: DataFrame) -> DataFrame:
    """Each routed expected day with ``landed``, ``ready`` or ``unavailable``.

    ``landed``: a non-empty file under its layout's prefix (a header-only file
    counts). ``ready``: otherwise, a non-empty inbox delivery
    ``inbox/S_D_<vendor>_<yyyyMMdd>.txt.gz``. Adds ``inbox_path``.
    """
    landed = landed_days(files).select(
        "layout", "vendor_number", "report_day", F.lit(True).alias("_landed")
    )
    inbox = files.where((F.col("size_bytes") > 0) & C.is_inbox("file_path")).select(
        F.col("file_path").alias("_inbox_path"), F.lit(True).alias("_delivered")
    )
    routed = route_days(expected).withColumn("inbox_path", inbox_path("vendor_number", "report_day"))
    joined = routed.join(landed, ["layout", "vendor_number", "report_day"], "left").join(
        inbox, routed["inbox_path"] == inbox["_inbox_path"], "left"
    )
    status = (
        F.when(F.col("_landed"), F.lit(LANDED))
        .when(F.col("_delivered"), F.lit(READY))
        .otherwise(F.lit(UNAVAILABLE))
    )
    return joined.select(
        "vendor_id", "vendor_number", "report_day", "layout", status.alias("status"), "inbox_path"
    )


def report_keys(missing: DataFrame) -> DataFrame:
    """The delivered file name and archive key of each missing day."""
    return missing.select(
        "vendor_id",
        "report_day",
        C.delivered_name("vendor_number", "report_day").alias("delivered_name"),
        C.archive_key("layout", "vendor_number", "report_day").alias("archive_key"),
    )


def coverage(accounts: DataFrame, status: DataFrame) -> DataFrame:
    """Per account: expected, landed, ready and unavailable days and the landed share."""
    per = status.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("expected"),
        F.count(F.when(F.col("status") == LANDED, 1)).alias("landed"),
        F.count(F.when(F.col("status") == READY, 1)).alias("ready"),
        F.count(F.when(F.col("status") == UNAVAILABLE, 1)).alias("unavailable"),
    )
    out = accounts.select("vendor_id").join(per, "vendor_id", "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
              ("expected", "landed", "ready", "unavailable")]
    out = out.select("vendor_id", *counts)
    return out.withColumn(
        "completeness",
        F.when(F.col("expected") > 0, F.col("landed").cast("double") / F.col("expected")),
    )


_NEVER = dt.date(9999, 12, 31)


def replay_days(
    accounts: DataFrame,
    files: DataFrame,
    deliveries: DataFrame,
    first_run: dt.date,
    last_run: dt.date,
    start: dt.date = BACKFILL_START,
) -> DataFrame:
    """Each expected account-day's history over the daily runs from ``first_run`` to ``last_run``.

    Run ``r`` sees the files written before ``r`` at midnight plus the reports
    earlier runs filed; it files every ready, clean delivery and rejects broken
    ones (``deliveries``: inbox_path, data_lines, broken). Instead of running
    the job once per day, this derives in one pass the run from which a day is
    expected (``first``), the run that finds its delivery ready (``ready_from``)
    and the run from which it counts as landed (``landed_from``).
    """
    expected = route_days(expected_days(accounts, start, last_run))
    landed = (
        stored_files(files)
        .where((F.col("size_bytes") > 0) & F.col("layout").isNotNull())
        .groupBy("layout", "vendor_number", "report_day")
        .agg(F.date_add(F.to_date(F.min("modified_at")), 1).alias("archive_from"))
    )
    inbox = (
        files.where((F.col("size_bytes") > 0) & C.is_inbox("file_path"))
        .withColumnRenamed("file_path", "inbox_path")
        .join(deliveries, "inbox_path", "left")
        .select(
            "inbox_path",
            F.date_add(F.to_date("modified_at"), 1).alias("inbox_from"),
            F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
            (~F.coalesce("broken", F.lit(False))).alias("clean"),
        )
    )
    days = (
        expected.withColumn("inbox_path", inbox_path("vendor_number", "report_day"))
        .join(landed, ["layout", "vendor_number", "report_day"], "left")
        .join(inbox, "inbox_path", "left")
    )
    never = F.lit(_NEVER)
    first = F.greatest(F.date_add("report_day", 1), F.lit(first_run))
    ready_from = F.greatest(first, F.col("inbox_from"))
    ready_from = F.when(
        F.col("inbox_from").isNotNull() & (ready_from < F.coalesce("archive_from", never)), ready_from
    )
    staged = days.withColumn("first", first).withColumn("ready_from", ready_from)
    filed_next = F.when(F.col("clean") & F.col("ready_from").isNotNull(), F.date_add("ready_from", 1))
    landed_from = F.least(F.coalesce("archive_from", never), F.coalesce(filed_next, never))
    return staged.withColumn("landed_from", F.greatest(landed_from, F.col("first")))


def replay_outcomes(days: DataFrame, last_run: dt.date) -> DataFrame:
    """The landing outcome of each delivery, with the midnight of the run that first judged it."""
    return days.where(F.col("ready_from") <= F.lit(last_run)).select(
        "vendor_id",
        "report_day",
        "layout",
        "inbox_path",
        C.archive_key("layout", "vendor_number", "report_day").alias("archive_path"),
        F.when(F.col("clean"), F.lit("landed")).otherwise(F.lit("rejected")).alias("outcome"),
        "data_lines",
        F.col("ready_from").cast("timestamp_ntz").alias("filed_at"),
    )


def replay_counts(timed: DataFrame, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """Day-status counts and landing outcomes of each daily run, from :func:`replay_days`.

    Each status interval becomes a +1 and a -1 event; per-run counts are
    running sums of events over the run calendar.
    """
    never = F.lit(_NEVER)
    ready_end = F.col("landed_from")
    intervals = F.array(
        F.struct(F.lit("expected").alias("m"), F.col("first").alias("a"), never.alias("b")),
        F.struct(
            F.lit("unavailable").alias("m"),
            F.col("first").alias("a"),
            F.least(F.coalesce("ready_from", never), F.col("landed_from")).alias("b"),
        ),
        F.struct(F.lit("ready").alias("m"), F.col("ready_from").alias("a"), ready_end.alias("b")),
        F.struct(F.lit("landed").alias("m"), F.col("landed_from").alias("a"), never.alias("b")),
        F.struct(
            F.lit("newly_landed").alias("m"),
            F.when(F.col("clean"), F.col("ready_from")).alias("a"),
            F.when(F.col("clean"), F.date_add("ready_from", 1)).alias("b"),
        ),
        F.struct(
            F.lit("rejected").alias("m"),
            F.when(~F.col("clean"), F.col("ready_from")).alias("a"),
            F.when(~F.col("clean"), ready_end).alias("b"),
        ),
    )
    spans = timed.select(F.explode(intervals).alias("s")).select("s.*").where(
        F.col("a").isNotNull() & (F.col("a") < F.col("b")) & (F.col("a") <= F.lit(last_run))
    )
    events = spans.select("m", F.col("a").alias("run_date"), F.lit(1).alias("d")).unionByName(
        spans.where(F.col("b") <= F.lit(last_run)).select(
            "m", F.col("b").alias("run_date"), F.lit(-1).alias("d")
        )
    )
    metrics = ["expected", "landed", "ready", "unavailable", "newly_landed", "rejected"]
    per_run = events.groupBy("run_date").pivot("m", metrics).agg(F.sum("d"))
    runs = timed.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first_run), F.lit(last_run))).alias("run_date")
    )
    # The run calendar has one row per run date, so one ordered window over it is small.
    w = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = runs.join(per_run, "run_date", "left")
    return joined.select(
        "run_date",
        *[F.sum(F.coalesce(F.col(m), F.lit(0))).over(w).cast("bigint").alias(m) for m in metrics],
    )
