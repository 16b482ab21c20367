"""Streaming jobs over the report store and the rate feed, run until caught up.

Each job starts a checkpointed streaming query over the table's files with
``availableNow``: it processes everything present, in as many micro-batches
as the source limits allow, and stops. Run again with the same
``state_dir`` it resumes from its checkpoint and only picks up new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesledger.operators import ledger as L
from salesledger.operators import storage as ST
from salesledger.plans.refresh import job_state
from salesledger.sources import tables as T
from salesledger.streaming import reports as SR
from salesledger.streaming import sales as SS

VERDICT_SCHEMA = (
    "file_path string, vendor_number string, report_day date, layout string, "
    "data_lines bigint, bad_lines bigint, verdict string"
)
VIOLATION_SCHEMA = L.VIOLATION_SCHEMA
DAILY_UNITS_SCHEMA = "report_day date, product_type string, lines bigint, units bigint"
RATE_DAYS_SCHEMA = "currency string, day date, rate double, quotes bigint"


def _lines(spark: SparkSession, tables_dir: str, max_files: int | None) -> DataFrame:
    path = T.stream_path(spark, tables_dir, T.REPORT_LINES)
    return SR.read_stream(spark, path, SR.LINES_SCHEMA, max_files)


def stream_report_ingest(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Type archive lines as report files stream in; broken reports are set aside."""
    state = job_state(spark, state_dir, "stream_ingest")
    SR.ingest_reports(_lines(spark, tables_dir, max_files), state, f"{state}/_checkpoint").awaitTermination()
    return SR.clean_reports(SR.read_batches(spark, f"{state}/typed", L.typed_schema()), ingest_violations(spark, state))


def ingest_violations(spark: SparkSession, state_dir: str) -> DataFrame:
    """The violations the ingest stream set aside so far."""
    return SR.read_batches(spark, f"{state_dir}/violations", VIOLATION_SCHEMA)


def stream_inbox_validation(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Judge inbox deliveries as they arrive and quarantine the broken ones."""
    state = job_state(spark, state_dir, "stream_inbox")
    SR.validate_inbox(_lines(spark, tables_dir, max_files), state, f"{state}/_checkpoint").awaitTermination()
    verdicts = SR.read_batches(spark, f"{state}/verdicts", VERDICT_SCHEMA)
    return SR.joined_verdicts(verdicts, SR.read_batches(spark, f"{state}/quarantine", VIOLATION_SCHEMA))


def stream_daily_units(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running lines and units per report day and product type as archive reports arrive."""
    state = job_state(spark, state_dir, "stream_units")
    SR.daily_units(
        _lines(spark, tables_dir, max_files), f"{state}/totals", f"{state}/_checkpoint"
    ).awaitTermination()
    return ST.read_current(spark, f"{state}/totals", DAILY_UNITS_SCHEMA)


def stream_rate_feed(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Each currency's rate and quote count per day, from the rate feed as a stream."""
    state = job_state(spark, state_dir, "stream_rates")
    path = T.stream_path(spark, tables_dir, T.EXCHANGE_RATES)
    rates = SR.read_stream(spark, path, SR.RATES_SCHEMA, max_files)
    SR.rate_days(rates, f"{state}/days", f"{state}/_checkpoint").awaitTermination()
    return ST.read_current(spark, f"{state}/days", RATE_DAYS_SCHEMA)


def stream_sales_table(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The euro sales table, kept current while archive reports stream in."""
    state = job_state(spark, state_dir, "stream_sales")
    lines, rates = _lines(spark, tables_dir, max_files), T.exchange_rates(spark, tables_dir)
    SS.keep_sales_table(lines, rates, f"{state}/sales", f"{state}/_checkpoint").awaitTermination()
    return SS.current_table(spark, f"{state}/sales")
