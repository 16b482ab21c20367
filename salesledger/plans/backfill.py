"""Backfill jobs: the expected calendar, what the archive holds and what is missing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.layouts import BACKFILL_START
from salesledger.operators import backfill as B
from salesledger.sources import tables as T


def expected_days(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = BACKFILL_START,
    run_date: dt.date = B.DEFAULT_RUN_DATE,
) -> DataFrame:
    """Every report day each account should have, up to the day before the run."""
    return B.expected_days(T.accounts(spark, tables_dir), start, run_date).select(
        "vendor_id", "report_day"
    )


def landed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per layout and account number, the days with a non-empty archive file."""
    return B.landed_days(T.report_files(spark, tables_dir))


def missing_days(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = BACKFILL_START,
    run_date: dt.date = B.DEFAULT_RUN_DATE,
) -> DataFrame:
    """Expected days with no non-empty file under their own layout's prefix."""
    expected = B.expected_days(T.accounts(spark, tables_dir), start, run_date)
    landed = B.landed_days(T.report_files(spark, tables_dir))
    return B.missing_days(expected, landed).select("vendor_id", "report_day", "layout")


def report_keys(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = BACKFILL_START,
    run_date: dt.date = B.DEFAULT_RUN_DATE,
) -> DataFrame:
    """For each missing day, the delivered file name and the archive key to file it under."""
    expected = B.expected_days(T.accounts(spark, tables_dir), start, run_date)
    landed = B.landed_days(T.report_files(spark, tables_dir))
    return B.report_keys(B.missing_days(expected, landed))


def _status(spark: SparkSession, tables_dir: str, start: dt.date, run_date: dt.date) -> DataFrame:
    expected = B.expected_days(T.accounts(spark, tables_dir), start, run_date)
    return B.day_status(expected, T.report_files(spark, tables_dir))


def backfill_day_status(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = BACKFILL_START,
    run_date: dt.date = B.DEFAULT_RUN_DATE,
) -> DataFrame:
    """Each account's expected days marked landed, ready (in the inbox) or unavailable."""
    return _status(spark, tables_dir, start, run_date).select(
        "vendor_id", "report_day", "layout", "status"
    )


def account_coverage(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = BACKFILL_START,
    run_date: dt.date = B.DEFAULT_RUN_DATE,
) -> DataFrame:
    """Per account, how complete its archive is over the backfill window."""
    status = _status(spark, tables_dir, start, run_date)
    return B.coverage(T.accounts(spark, tables_dir), status)


def account_layout_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account number and archive layout: non-empty files and the first and last report day."""
    files = B.stored_files(T.report_files(spark, tables_dir))
    return (
        files.where(
            (F.col("size_bytes") > 0) & F.col("layout").isNotNull() & F.col("vendor_number").isNotNull()
        )
        .groupBy("vendor_number", "layout")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("report_day").alias("first_day"),
            F.max("report_day").alias("last_day"),
        )
    )
