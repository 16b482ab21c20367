"""Jobs that convert archive sales to euros: the sales table and its diagnostics.

Diagnostics that only need counts per (layout, currency, sale date) first
reduce the lines to those keys with a count; the rate join then runs on the
reduced keys, weighted by the count, instead of on every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.functions.sizing import line_tasks
from salesledger.layouts import LEGACY_LAYOUTS
from salesledger.operators import rates as R
from salesledger.operators import reports as RP
from salesledger.operators import sales as S
from salesledger.sources import tables as T


def _typed(spark: SparkSession, tables_dir: str, **kwargs) -> DataFrame:
    return RP.typed_report_lines(T.report_lines(spark, tables_dir), **kwargs)


def _rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.exchange_rates(spark, tables_dir)


def _tasks(spark: SparkSession, tables_dir: str) -> int:
    return line_tasks(T.report_lines(spark, tables_dir))


def _consolidate(
    spark: SparkSession, tables_dir: str, layouts: tuple[str, ...] | None = None, **kwargs
) -> DataFrame:
    typed = _typed(spark, tables_dir, layouts=layouts, whole_units=kwargs.pop("whole_units", False))
    return S.consolidate(typed, _rates(spark, tables_dir), tasks=_tasks(spark, tables_dir), **kwargs)


def consolidate_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four archive layouts as one de-duplicated euro sales table."""
    return _consolidate(spark, tables_dir)


def consolidate_legacy_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled euro sales table from the two oldest layouts only."""
    return _consolidate(spark, tables_dir, layouts=LEGACY_LAYOUTS)


def consolidate_legacy_unlabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two oldest layouts without the product-type label, de-duplicated over 12 columns."""
    return _consolidate(spark, tables_dir, layouts=LEGACY_LAYOUTS, labelled=False)


def consolidate_sales_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table converted with the latest known rate on or before each sale date."""
    return _consolidate(spark, tables_dir, method="as_of")


def consolidate_sales_whole_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table with money read as whole units, truncated toward zero."""
    return _consolidate(spark, tables_dir, whole_units=True)


def sale_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archive line with every quote it meets and the effective rate it converts at."""
    lines = T.report_lines(spark, tables_dir)
    typed = RP.typed_report_lines(lines).select(
        "file_path", "line_no", "layout", "customer_currency", "begin_date"
    )
    keys = S.with_sale_date(RP.raw_sale_keys(RP.archive_lines(lines)), strict=False)
    joined = R.join_rates(S.with_sale_date(typed), _rates(spark, tables_dir), key_lines=keys)
    return joined.select(
        "file_path",
        "line_no",
        "layout",
        "customer_currency",
        "sale_date",
        "rate_timestamp",
        "rate",
        "effective_rate",
    )


def _weighted_keys(typed: DataFrame) -> DataFrame:
    """Lines reduced to (layout, customer_currency, sale_date) with their count ``n``."""
    keyed = S.with_sale_date(typed.select("layout", "customer_currency", "begin_date"))
    return keyed.groupBy("layout", "customer_currency", "sale_date").agg(
        F.count(F.lit(1)).alias("n")
    )


def unconverted_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer currency: joined rows, and why rows stay without a euro amount."""
    keys = _weighted_keys(_typed(spark, tables_dir))
    joined = R.join_rates(keys, _rates(spark, tables_dir))
    n = F.col("n")
    no_row = F.col("rate_timestamp").isNull()
    return joined.groupBy("customer_currency").agg(
        F.sum(n).alias("lines"),
        C.sum_or_zero(F.when(no_row, n)).alias("no_rate_row"),
        C.sum_or_zero(F.when(~no_row & F.col("effective_rate").isNull(), n)).alias("no_carry"),
        C.sum_or_zero(F.when(F.col("effective_rate").isNotNull(), n)).alias("converted"),
    )


def compare_rate_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per layout, sale date and currency: where the flagship and as-of rates disagree."""
    rates = _rates(spark, tables_dir)
    keys = _weighted_keys(_typed(spark, tables_dir))
    as_of = R.join_calendar(keys, rates).withColumnRenamed("calendar_rate", "asof_rate")
    joined = R.join_rates(as_of, rates)
    n = F.col("n")
    per_key = joined.groupBy("layout", "customer_currency", "sale_date").agg(
        F.first("n").alias("lines"),
        F.sum(n).alias("flagship_rows"),
        C.sum_or_zero(F.when(F.col("effective_rate").isNull(), n)).alias("flagship_null"),
        F.first(F.when(F.col("asof_rate").isNull(), n).otherwise(F.lit(0))).alias("asof_null"),
        C.sum_or_zero(
            F.when(R.differs(F.col("effective_rate"), F.col("asof_rate")), n)
        ).alias("differing_rows"),
    )
    return per_key.select(
        "layout",
        F.col("sale_date").alias("date"),
        "customer_currency",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("flagship_rows").cast("bigint").alias("flagship_rows"),
        F.col("flagship_null").cast("bigint").alias("flagship_null"),
        F.col("asof_null").cast("bigint").alias("asof_null"),
        F.col("differing_rows").cast("bigint").alias("differing_rows"),
    )


def reconcile_published_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per layout and sale date: archive lines, rows after the rate join, rows published.

    Lines that agree in the published columns are counted once with their
    number; the rate join and the count of published rows run on those.
    """
    rows = S.sale_rows(_typed(spark, tables_dir), counted=True, tasks=_tasks(spark, tables_dir))
    joined = R.join_rates(rows, _rates(spark, tables_dir))
    amount = C.eur_amount("units", "customer_price", "effective_rate")
    # Quotes of one row: how many, and how many different amounts they make.
    per_row = joined.groupBy(*rows.columns).agg(
        F.count(F.lit(1)).alias("quotes"),
        (F.count_distinct(amount) + F.max(F.when(amount.isNull(), 1).otherwise(0))).alias("amounts"),
    )
    return per_row.groupBy("layout", F.col("sale_date").alias("date")).agg(
        F.sum("lines").cast("bigint").alias("archive_lines"),
        F.sum(F.col("lines") * F.col("quotes")).cast("bigint").alias("joined_rows"),
        F.sum("amounts").cast("bigint").alias("published_rows"),
    )


def distinct_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of archive lines in one layout that the de-duplication merges into one row."""
    typed = _typed(spark, tables_dir, keep=("line",))
    keyed = typed.select(
        "layout",
        "title",
        "version",
        C.product_type("product_types").alias("product_type"),
        "units",
        "developer_proceeds",
        C.report_date("begin_date").alias("date"),
        "customer_currency",
        "country_code",
        "apple_id",
        "customer_price",
        "subscription",
        "period",
        "line",
    )
    group = [c for c in keyed.columns if c != "line"]
    return (
        keyed.repartition(_tasks(spark, tables_dir), *group)
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("line").alias("distinct_texts"))
        .where(F.col("lines") >= 2)
        .withColumn("units_dropped", F.col("units").cast("bigint") * (F.col("lines") - 1))
    )
