"""What past runs of the daily job published, and how soon sales got there."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.layouts import ARCHIVE_ROOT, BACKFILL_START, COLUMN_NAMES
from salesledger.operators import backfill as B
from salesledger.operators import rates as R
from salesledger.operators import reports as RP
from salesledger.operators import storage as ST
from salesledger.plans.refresh import job_state, refresh_in_turn
from salesledger.sources import tables as T

AUDITED_RUNS = (dt.date(2016, 10, 1), dt.date(2016, 11, 1))
FIRST_RUN, LAST_RUN = dt.date(2015, 9, 2), dt.date(2016, 11, 2)


def read_history(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every version of the layout tables and of the published table that runs over ``state_dir`` left."""
    layouts = ST.version_history(spark, f"{state_dir}/layout_tables")
    return layouts.unionByName(ST.version_history(spark, f"{state_dir}/published"))


def layout_table_history(
    spark: SparkSession, tables_dir: str, run_dates: Sequence[dt.date] = AUDITED_RUNS, state_dir: str | None = None
) -> DataFrame:
    """Run the daily job once for each date, then list the table versions that it loaded and published."""
    state = job_state(spark, state_dir, "history")
    refresh_in_turn(spark, tables_dir, state, run_dates)
    return read_history(spark, state)


def report_facts(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """(file_path, data_lines, broken, stops) per report with data lines.

    ``broken`` reports break their layout. One that ``stops`` the rebuild of the
    sales table has an invalid sale date, or a day and currency with a rate of 0.
    """
    fields = RP.with_fields(RP.with_layout(RP.data_lines(lines, prefix=None)))
    begin_date = F.get("fields", F.lit(COLUMN_NAMES.index("begin_date")))
    day = C.report_date(begin_date)
    judged = fields.select(
        "file_path",
        RP.is_broken(F.col("fields"), F.col("layout")).alias("broken"),
        ((begin_date != RP.NULL_MARK) & day.isNull()).alias("no_date"),
        F.get("fields", F.lit(COLUMN_NAMES.index("customer_currency"))).alias("currency"),
        day.alias("rate_day"),
    )
    # No more rows than the rate feed, which doesn't grow with the sales.
    zero = R.daily_rates(rates).where("rate = 0").select("currency", "rate_day", F.lit(True).alias("zero")).distinct()
    return judged.join(zero, ["currency", "rate_day"], "left").groupBy("file_path").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.max("broken").alias("broken"),
        F.max(F.coalesce("no_date", F.lit(False)) | F.coalesce("zero", F.lit(False))).alias("stops"),
    )


def publish_lag(
    spark: SparkSession,
    tables_dir: str,
    first_run: dt.date = FIRST_RUN,
    last_run: dt.date = LAST_RUN,
    start: dt.date = BACKFILL_START,
) -> DataFrame:
    """Per report day, when the daily job first published its first and its last account's sales.

    The job runs once a day and sees the files written before that day. Instead
    of running it hundreds of times, the run that first sees each report is
    worked out from the files' write times and the job's own filing of deliveries.
    A report that the rebuild fails on stays in the archive, so nothing new is
    published from its first run on.
    """
    files = T.report_files(spark, tables_dir)
    facts = report_facts(T.report_lines(spark, tables_dir), T.exchange_rates(spark, tables_dir))
    deliveries = facts.where(C.is_inbox("file_path")).withColumnRenamed("file_path", "inbox_path")
    days = B.replay_days(T.accounts(spark, tables_dir), files, deliveries.drop("stops"), first_run, last_run, start)
    filed = days.where("clean and ready_from is not null").join(deliveries.select("inbox_path", "stops"), "inbox_path")
    archive = files.where(F.col("file_path").startswith(ARCHIVE_ROOT) & (F.col("size_bytes") > 0)).join(facts, "file_path")
    seen = archive.select(
        C.file_vendor("file_path").alias("vendor_number"),
        C.file_day("file_path").alias("report_day"),
        F.greatest(F.date_add(F.to_date("modified_at"), 1), F.lit(first_run)).alias("run_date"),
        (F.col("broken") | F.col("stops")).alias("stops"),
    ).unionByName(filed.select("vendor_number", "report_day", F.col("ready_from").alias("run_date"), "stops"))
    accounts = seen.groupBy("vendor_number", "report_day").agg(
        F.min("run_date").alias("published_on"), F.min(F.when(F.col("stops"), F.col("run_date"))).alias("stopped_on")
    )
    stop = accounts.agg(F.min("stopped_on").alias("stop"))
    named = accounts.where("vendor_number is not null and report_day is not null")
    # One row, with the run from which on nothing new is published.
    published = named.crossJoin(F.broadcast(stop)).where(
        (F.col("published_on") <= F.lit(last_run)) & (F.col("stop").isNull() | (F.col("published_on") < F.col("stop")))
    )
    found = published.groupBy("report_day").agg(
        F.min("published_on").alias("first_published_on"), F.max("published_on").alias("last_published_on")
    )
    return found.select(
        "report_day",
        "first_published_on",
        F.datediff("first_published_on", "report_day").alias("lag_days"),
        "last_published_on",
        F.datediff("last_published_on", "report_day").alias("last_lag_days"),
    )
