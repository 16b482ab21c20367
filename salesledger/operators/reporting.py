"""Aggregates over the published euro sales table.

Each function takes the sales table (the 13 published columns, repeated rows
counted) and returns one report. All are grouped aggregations with partial
aggregation before the shuffle; windows only run on already aggregated rows
(one per app and day, or per currency and day), never on raw sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions import columns as C

# Readable product-type labels as pivot columns, in the order of the report.
PIVOT_LABELS: tuple[tuple[str, str], ...] = (
    ("In-App Purchase", "in_app_purchase"),
    ("Restore In-App Purchase", "restore_in_app_purchase"),
    ("IPhone IPod Download", "iphone_ipod_download"),
    ("Download", "download"),
    ("IPad Download", "ipad_download"),
    ("Re-Download", "re_download"),
    ("IPad Re-Download", "ipad_re_download"),
    ("IPhone IPod Update", "iphone_ipod_update"),
    ("Update", "update"),
    ("IPad Update", "ipad_update"),
    ("Unknown", "unknown"),
)


def _month(sales: DataFrame) -> DataFrame:
    return sales.withColumn("month", C.month_start("date"))


def _count() -> F.Column:
    return F.count(F.lit(1))


def daily_revenue(sales: DataFrame) -> DataFrame:
    return sales.groupBy("date").agg(
        _count().alias("rows"),
        F.sum("units").alias("units"),
        F.sum("eur_amount").alias("eur_revenue"),
        F.count(F.when(F.col("eur_amount").isNull(), 1)).alias("unconverted_rows"),
    )


def monthly_app_revenue(sales: DataFrame) -> DataFrame:
    return _month(sales).groupBy("apple_id", "month").agg(
        _count().alias("rows"),
        F.sum("units").alias("units"),
        F.sum("eur_amount").alias("eur_revenue"),
    )


def top_apps(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` apps with the highest euro revenue per month (ties by apple_id)."""
    w = Window.partitionBy("month").orderBy(F.col("eur_revenue").desc(), F.col("apple_id").asc())
    ranked = monthly.where(F.col("eur_revenue").isNotNull()).select(
        "month", F.row_number().over(w).alias("rank"), "apple_id", "eur_revenue"
    )
    return ranked.where(F.col("rank") <= k)


def country_share(sales: DataFrame) -> DataFrame:
    """Each country's share of its month; sales without a date are a month of their own."""
    per = _month(sales).groupBy("month", "country_code").agg(F.sum("eur_amount").alias("eur_revenue"))
    # One row per country, so a month's window stays small.
    total = F.sum("eur_revenue").over(Window.partitionBy("month"))
    return per.withColumn("share", F.when(total != 0, F.col("eur_revenue") / total))


def product_type_mix(sales: DataFrame) -> DataFrame:
    return _month(sales).groupBy("month", "product_type").agg(
        _count().alias("rows"), F.sum("units").alias("units")
    )


def refund_summary(sales: DataFrame) -> DataFrame:
    refund = F.col("units") < 0
    per = _month(sales).groupBy("apple_id", "month").agg(
        F.count(F.when(refund, 1)).alias("refund_rows"),
        (-F.sum(F.when(refund, F.col("units")))).alias("refund_units"),
        F.sum(F.when(refund, F.col("eur_amount"))).alias("refund_eur"),
        C.sum_or_zero(F.when(F.col("units") > 0, F.col("units"))).alias("sale_units"),
    )
    return per.where(F.col("refund_rows") > 0).select(
        "apple_id",
        "month",
        "refund_rows",
        F.col("refund_units").cast("bigint").alias("refund_units"),
        "refund_eur",
        F.col("sale_units").cast("bigint").alias("sale_units"),
    )


def subscription_activity(sales: DataFrame) -> DataFrame:
    subs = _month(sales).where(F.col("subscription").isin("New", "Renewal"))
    return subs.groupBy("apple_id", "month", "subscription", "period").agg(
        _count().alias("rows"),
        F.sum("units").alias("units"),
        F.sum("eur_amount").alias("eur_revenue"),
    )


def _term_end(date: str, period: str) -> F.Column:
    """The day after a subscription period that starts on ``date``; one day where the period can't be read."""
    # No real term needs more than five digits.
    pattern = r"^0*([1-9][0-9]{0,4}) (Day|Month|Year)s?\z"
    unit = F.regexp_extract(period, pattern, 2)
    number = F.regexp_extract(period, pattern, 1).try_cast("int")
    return (
        F.when(unit == "Day", F.date_add(date, number))
        .when(unit == "Month", F.add_months(date, number))
        .when(unit == "Year", F.add_months(date, number * 12))
        .otherwise(F.date_add(date, 1))
    )


def subscription_schedule(sales: DataFrame) -> DataFrame:
    """Each subscription sale spread evenly over the days it pays for, per app and month.

    Sales of one day and period are summed first, so that only the sums are
    repeated for the months of their term.
    """
    subs = sales.where(F.col("subscription").isin("New", "Renewal") & F.col("date").isNotNull())
    terms = (
        subs.where(F.col("eur_amount").isNotNull())
        .groupBy("apple_id", "date", _term_end("date", "period").alias("end"))
        .agg(F.sum("eur_amount").alias("eur"))
    )
    months = F.sequence(C.month_start("date"), C.month_start(F.date_sub("end", 1)), F.expr("interval 1 month"))
    spread = terms.withColumn("month", F.explode(months)).withColumn("next_month", F.add_months("month", 1))
    days_here = F.datediff(F.least("end", "next_month"), F.greatest("date", "month"))
    days_later = F.greatest(F.datediff("end", "next_month"), F.lit(0))
    day_share = F.col("eur") / F.datediff("end", "date")
    return spread.groupBy("apple_id", "month").agg(
        F.sum(F.when(F.col("date") >= F.col("month"), F.col("eur")).otherwise(F.lit(0.0))).alias("billed_eur"),
        F.sum(day_share * days_here).alias("earned_eur"),
        F.sum(day_share * days_later).alias("deferred_eur"),
    )


def free_vs_paid(sales: DataFrame) -> DataFrame:
    price = F.col("customer_price")

    def units_where(cond):
        return C.sum_or_zero(F.when(cond, F.col("units"))).cast("bigint")

    return sales.groupBy("date").agg(
        units_where(price == 0).alias("free_units"),
        units_where(price > 0).alias("paid_units"),
        units_where(price < 0).alias("negative_price_units"),
    )


def price_points(sales: DataFrame) -> DataFrame:
    return sales.groupBy("apple_id", "customer_currency", "customer_price").agg(
        _count().alias("rows"),
        F.sum("units").alias("units"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def proceeds_by_currency(sales: DataFrame) -> DataFrame:
    proceeds = (F.col("units") * F.col("developer_proceeds")).cast("decimal(38,2)")
    return _month(sales).groupBy("month", "customer_currency").agg(
        F.sum("units").alias("units"), F.sum(proceeds).cast("decimal(38,2)").alias("proceeds")
    )


def revenue_rollup(sales: DataFrame) -> DataFrame:
    """Totals by (month, country, product type), (month, country), (month) and overall."""
    rolled = _month(sales).rollup("month", "country_code", "product_type").agg(
        F.grouping_id().alias("_gid"),
        _count().alias("rows"),
        F.sum("units").alias("units"),
        F.sum("eur_amount").alias("eur_revenue"),
    )
    level = (
        F.when(F.col("_gid") == 0, 3)
        .when(F.col("_gid") == 1, 2)
        .when(F.col("_gid") == 3, 1)
        .otherwise(0)
    )
    return rolled.select(
        level.cast("int").alias("level"),
        "month",
        "country_code",
        "product_type",
        "rows",
        "units",
        "eur_revenue",
    )


def running_app_revenue(sales: DataFrame) -> DataFrame:
    daily = sales.groupBy("apple_id", "date").agg(
        F.coalesce(F.sum("eur_amount"), F.lit(0.0)).alias("day_eur")
    )
    w = (
        Window.partitionBy("apple_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("cumulative_eur", F.sum("day_eur").over(w))


def revenue_day_over_day(sales: DataFrame) -> DataFrame:
    daily = sales.groupBy("customer_currency", "date").agg(
        F.coalesce(F.sum("eur_amount"), F.lit(0.0)).alias("eur_revenue")
    )
    w = Window.partitionBy("customer_currency").orderBy("date")
    return (
        daily.withColumn("prev_date", F.lag("date").over(w))
        .withColumn("prev_eur", F.lag("eur_revenue").over(w))
        .withColumn("change", F.col("eur_revenue") - F.col("prev_eur"))
    )


def monthly_units_pivot(sales: DataFrame) -> DataFrame:
    labels = [label for label, _ in PIVOT_LABELS]
    pivoted = _month(sales).groupBy("month").pivot("product_type", labels).agg(F.sum("units"))
    return pivoted.select(
        "month",
        *[F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("bigint").alias(name)
          for label, name in PIVOT_LABELS],
    )


def approx_distinct_apps(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    return _month(sales).groupBy("month", "country_code").agg(
        F.approx_count_distinct("apple_id", rsd).alias("apps")
    )


def currency_exposure(sales: DataFrame) -> DataFrame:
    """Per month and customer currency: rows, local sales, euro revenue and the share converted."""
    local = (F.col("units") * F.col("customer_price")).cast("decimal(38,2)")
    per = _month(sales).groupBy("month", "customer_currency").agg(
        _count().alias("rows"),
        F.sum(local).cast("decimal(38,2)").alias("local_sales"),
        F.sum("eur_amount").alias("eur_revenue"),
        F.count("eur_amount").alias("_converted"),
    )
    return per.select(
        "month",
        "customer_currency",
        "rows",
        "local_sales",
        "eur_revenue",
        (F.col("_converted") / F.col("rows")).alias("converted_share"),
    )


def constant_currency(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Monthly revenue per currency as converted, and at the month before's average calendar rate.

    The second column leaves out the moves of the exchange rate, so its change
    is the sales' own. Sales without a euro amount are not counted.
    """
    local = (F.col("units") * F.col("customer_price")).cast("decimal(38,2)")
    per = _month(sales.where(F.col("eur_amount").isNotNull())).groupBy("customer_currency", "month").agg(
        F.sum(local).cast("decimal(38,2)").alias("local_revenue"), F.sum("eur_amount").alias("eur_revenue")
    )
    following = F.add_months(C.month_start("day"), 1).alias("following_month")
    averages = calendar.groupBy("currency", following).agg(F.avg("rate").alias("previous_rate"))
    at_average = F.when(F.col("previous_rate") != 0, F.col("local_revenue").cast("double") / F.col("previous_rate"))
    same = (F.col("customer_currency") == F.col("currency")) & (F.col("month") == F.col("following_month"))
    return per.join(averages, same, "left").select(
        "customer_currency",
        "month",
        "local_revenue",
        "eur_revenue",
        "previous_rate",
        at_average.alias("eur_at_previous_rate"),
    )
