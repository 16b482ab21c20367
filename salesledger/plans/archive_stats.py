"""Reports over the typed archive lines, before any rate join or de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.operators import rates as R
from salesledger.operators import reports as RP
from salesledger.operators.sales import with_sale_date
from salesledger.session import saved
from salesledger.sources import tables as T

SUM_TYPE = "decimal(38,2)"


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RP.typed_report_lines(T.report_lines(spark, tables_dir))


def _report_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", C.month_start("report_day"))


def _local_sales() -> F.Column:
    return F.sum((F.col("units") * F.col("customer_price")).cast(SUM_TYPE)).cast(SUM_TYPE)


def account_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account number and report day: data lines, distinct apps, units and refund lines."""
    typed = _typed(spark, tables_dir).withColumn("vendor_number", C.file_vendor("file_path"))
    return typed.groupBy("vendor_number", "report_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("apple_id").alias("apps"),
        F.sum("units").alias("units"),
        F.count(F.when(F.col("units") < 0, 1)).alias("refund_lines"),
    )


def app_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last report day, lines, units and titles of every app version."""
    typed = _typed(spark, tables_dir).where(
        F.col("version").isNotNull() & (F.col("version") != "")
    )
    return typed.groupBy("apple_id", "version").agg(
        F.min("report_day").alias("first_day"),
        F.max("report_day").alias("last_day"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("units").alias("units"),
        F.array_sort(F.collect_set("title")).alias("titles"),
    )


def iap_units_by_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly in-app purchase units and local sales per parent app, with the parent's title.

    The lines are summed once per app, parent, month and currency; the
    parents' sales and the apps' titles both come from those sums.
    """
    sums = saved(
        _report_month(_typed(spark, tables_dir))
        .groupBy("apple_id", "parent_id", "month", "customer_currency")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("units").alias("units"),
            _local_sales().alias("sales"),
            F.min("title").alias("title"),
        )
    )
    per = (
        sums.where(F.col("parent_id").isNotNull())
        .groupBy("parent_id", "month", "customer_currency")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("units").alias("units"),
            F.sum("sales").cast(SUM_TYPE).alias("sales"),
        )
    )
    titles = sums.groupBy(F.col("apple_id").alias("parent_app")).agg(F.min("title").alias("parent_title"))
    return per.join(titles, per["parent_id"].cast("string") == titles["parent_app"], "left").drop("parent_app")


def developer_take_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customer spend that reaches the developer, per country and currency."""
    paid = _typed(spark, tables_dir).where(
        (F.col("units") > 0)
        & (F.col("customer_price") > 0)
        & F.col("developer_proceeds").isNotNull()
    )
    out = paid.groupBy("country_code", "customer_currency").agg(
        _local_sales().alias("gross"),
        F.sum((F.col("units") * F.col("developer_proceeds")).cast(SUM_TYPE)).cast(SUM_TYPE).alias("net"),
    )
    return out.withColumn("take_rate", F.col("net").cast("double") / F.col("gross").cast("double"))


def units_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lines and units per device and platform (layouts that report a device)."""
    typed = _report_month(_typed(spark, tables_dir).where(F.col("layout").isin("v2", "v3", "v4")))
    return typed.groupBy("month", "device", "supported_platforms").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units")
    )


def sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lines, units and local sales per store category and currency."""
    typed = _report_month(_typed(spark, tables_dir))
    return typed.groupBy("month", "category", "customer_currency").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"), _local_sales().alias("sales")
    )


def account_monthly_eur(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly euro revenue per account, line by line before any de-duplication."""
    typed = _typed(spark, tables_dir)
    keys = with_sale_date(RP.raw_sale_keys(RP.archive_lines(T.report_lines(spark, tables_dir))), strict=False)
    lines = with_sale_date(
        typed.select(
            "layout",
            C.file_vendor("file_path").alias("vendor_number"),
            "units",
            "customer_price",
            "customer_currency",
            "begin_date",
        )
    )
    joined = R.join_rates(lines, T.exchange_rates(spark, tables_dir), key_lines=keys)
    per = joined.groupBy("vendor_number", C.month_start("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(C.eur_amount("units", "customer_price", "effective_rate")).alias("eur_revenue"),
    )
    accounts = T.accounts(spark, tables_dir).select(
        F.col("vendor_number").alias("_vn"), "vendor_id", "account_name"
    )
    return per.join(accounts, per["vendor_number"] == accounts["_vn"], "left").select(
        "vendor_number", "vendor_id", "account_name", "month", "lines", "eur_revenue"
    )


def approx_price_quantiles(
    spark: SparkSession, tables_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 95th percentile of paid customer prices per currency."""
    paid = _typed(spark, tables_dir).where((F.col("units") > 0) & (F.col("customer_price") > 0))
    q = F.percentile_approx("customer_price", [0.5, 0.95], accuracy)
    return paid.groupBy("customer_currency").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q")
    ).select(
        "customer_currency",
        "lines",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p95"),
    )


def approx_heavy_hitter_apps(
    spark: SparkSession, tables_dir: str, share: float = 0.01
) -> DataFrame:
    """Apps holding at least ``share`` of all archive units sold (units > 0).

    Units are summed per app with partial aggregation, so even an app that
    holds a third of all lines is combined map-side before the shuffle. The
    total is a single row, joined to the sums.
    """
    sold = _typed(spark, tables_dir).where(F.col("units") > 0)
    per_app = sold.groupBy("apple_id").agg(F.sum("units").alias("units"))
    total = F.broadcast(per_app.agg(F.sum("units").alias("total")))
    return per_app.join(total, F.col("units") >= share * F.col("total")).select("apple_id", "units")
