"""Reports over the euro sales table.

Each takes the name of a published ``table``, which is then all it reads;
without one the sales are rebuilt from the archive and the rate feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesledger.operators import rates as R
from salesledger.operators import reporting as RE
from salesledger.plans.conversion import consolidate_sales
from salesledger.sources import tables as T


def _sales(spark: SparkSession, tables_dir: str, table: str | None) -> DataFrame:
    return spark.table(table) if table else consolidate_sales(spark, tables_dir)


def daily_revenue_eur(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Per sale date: rows, units, euro revenue and rows without a euro amount."""
    return RE.daily_revenue(_sales(spark, tables_dir, table))


def monthly_app_revenue(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Monthly rows, units and euro revenue per app."""
    return RE.monthly_app_revenue(_sales(spark, tables_dir, table))


def top_apps_by_month(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The ten apps with the highest euro revenue in each month."""
    return RE.top_apps(RE.monthly_app_revenue(_sales(spark, tables_dir, table)))


def country_revenue_share(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Each storefront country's share of the month's euro revenue."""
    return RE.country_share(_sales(spark, tables_dir, table))


def product_type_mix(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Monthly rows and units per readable product type."""
    return RE.product_type_mix(_sales(spark, tables_dir, table))


def refund_summary(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Monthly refunded rows, units and euro effect per app."""
    return RE.refund_summary(_sales(spark, tables_dir, table))


def subscription_activity(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Monthly new and renewed subscriptions per app and period."""
    return RE.subscription_activity(_sales(spark, tables_dir, table))


def subscription_revenue_schedule(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Monthly billed and earned subscription revenue per app, and the balance still owed as service."""
    return RE.subscription_schedule(_sales(spark, tables_dir, table))


def free_vs_paid_units(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Daily units at zero, positive and negative prices."""
    return RE.free_vs_paid(_sales(spark, tables_dir, table))


def price_points(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The local price points each app sold at, with units and first and last day."""
    return RE.price_points(_sales(spark, tables_dir, table))


def proceeds_by_currency(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Monthly developer proceeds per customer currency, unconverted."""
    return RE.proceeds_by_currency(_sales(spark, tables_dir, table))


def revenue_rollup(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Euro revenue with subtotals by month, country and product type, and a grand total."""
    return RE.revenue_rollup(_sales(spark, tables_dir, table))


def running_app_revenue(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Each app's daily euro revenue and running total."""
    return RE.running_app_revenue(_sales(spark, tables_dir, table))


def revenue_day_over_day(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Day-over-day change of euro revenue per customer currency."""
    return RE.revenue_day_over_day(_sales(spark, tables_dir, table))


def monthly_units_pivot(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Units per month, one column per readable product type."""
    return RE.monthly_units_pivot(_sales(spark, tables_dir, table))


def approx_distinct_apps_by_country(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Estimated distinct apps sold per storefront country and month (HyperLogLog++)."""
    return RE.approx_distinct_apps(_sales(spark, tables_dir, table))


def currency_exposure(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Monthly sales per customer currency in local money and in euros, with the converted share."""
    return RE.currency_exposure(_sales(spark, tables_dir, table))


def constant_currency_revenue(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Monthly revenue per currency in euros, as published and at the previous month's average rate."""
    return RE.constant_currency(_sales(spark, tables_dir, table), R.daily_rate_calendar(T.exchange_rates(spark, tables_dir)))
