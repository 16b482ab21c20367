"""Jobs over the exchange-rate feed: rate days, the as-of calendar and feed checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesledger.operators import rates as R
from salesledger.sources import tables as T


def daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quote with its UTC calendar day, whatever the session time zone."""
    return R.daily_rates(T.exchange_rates(spark, tables_dir))


def daily_rate_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A rate for every currency and day: the latest non-NULL quote on or before it."""
    return R.daily_rate_calendar(T.exchange_rates(spark, tables_dir))


def rate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a currency has no quote, or only NULL quotes."""
    return R.rate_gaps(T.exchange_rates(spark, tables_dir))


def multi_rate_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency-days with more than one distinct rate, which multiply converted sales."""
    return R.multi_rate_days(T.exchange_rates(spark, tables_dir))


def rate_feed_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with a NULL, zero or negative rate, or repeated exactly."""
    return R.rate_feed_issues(T.exchange_rates(spark, tables_dir))
