"""How months that were closed changed afterwards, as late reports arrived.

The sales table of many past dates comes out of one pass over the archive.
Each published row is marked with the first date on which a report that yields
it was there. What a later report can change in an earlier row is its carried
exchange rate, so rates are worked out for every date, on the small table
of quotes that sales meet, and dates with equal rates are put together. A row
then meets one range of dates, rarely more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.functions.sizing import broadcast_if_small, feed_bounds
from salesledger.operators import rates as R
from salesledger.operators import reports as RP
from salesledger.operators import sales as S
from salesledger.session import saved
from salesledger.sources import tables as T

# The second day of each month: by then the last day's report of the month before is filed.
CLOSING_DAYS = tuple(dt.date(2015 + month // 12, month % 12 + 1, 2) for month in range(9, 23))


def first_known(modified_at: str, days: tuple[dt.date, ...]) -> Column:
    """The place among ``days`` (ascending) of the first that a file was written before; none for later files."""
    found = F
    for place, day in enumerate(days):
        found = found.when(F.col(modified_at) < F.lit(f"{day} 00:00:00").cast("timestamp_ntz"), F.lit(place))
    return found.otherwise(F.lit(None).cast("int"))


def rates_by_date(keys: DataFrame, quotes: DataFrame, dates: int) -> DataFrame:
    """(layout, customer_currency, sale_date, first, last, rates): what sales convert with, for ranges of dates.

    ``keys`` holds the same three columns and ``known``, the first date on which
    a sale has them. ``rates`` are the distinct effective rates of the day's
    quotes; NULL is one of them if a quote has no rate and finds none before.
    """
    met = keys.join(quotes, (F.col("customer_currency") == F.col("currency")) & (F.col("sale_date") == F.col("rate_day")))
    each = met.withColumn("date_no", F.explode(F.sequence("known", F.lit(dates - 1))))
    before = (
        Window.partitionBy("date_no", "layout", "currency")
        .orderBy("rate_day", "timestamp", F.col("rate").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    effective = C.effective_rate("rate", F.last("rate", ignorenulls=True).over(before))
    key = ["layout", "customer_currency", "sale_date"]
    by_date = each.withColumn("effective_rate", effective).groupBy(*key, "date_no").agg(R.distinct_rates().alias("rates"))
    # Rates once known only give way to later ones, but a set may still return; ranges are runs of dates.
    order = Window.partitionBy(*key).orderBy("date_no")
    fresh = F.when(F.lag("rates").over(order).eqNullSafe(F.col("rates")), 0).otherwise(1)
    ranged = by_date.withColumn("fresh", fresh).withColumn("range", F.sum("fresh").over(order))
    return ranged.groupBy(*key, "range").agg(
        F.min("date_no").alias("first"), F.max("date_no").alias("last"), F.first("rates").alias("rates")
    ).drop("range")


def monthly_revisions(lines: DataFrame, files: DataFrame, rates: DataFrame, days: tuple[dt.date, ...]) -> DataFrame:
    """Per month and known_on: rows, units and revenue of the sales table made from the files written before known_on."""
    known = files.select("file_path", first_known("modified_at", days).alias("known")).where("known is not null")
    typed = RP.typed_report_lines(lines.join(broadcast_if_small(known, files.count()), "file_path"), keep=("known",))
    rows = S.with_sale_date(typed).withColumn("product_type", C.product_type("product_types"))
    columns = ["layout", *("sale_date" if c == "date" else c for c in S.SALES_COLUMNS if c != "eur_amount")]
    sales = saved(rows.groupBy(*columns).agg(F.min("known").alias("known")))

    key = ["layout", "customer_currency", "sale_date"]
    keys = sales.where("customer_currency is not null and sale_date is not null").groupBy(*key).agg(F.min("known").alias("known"))
    ranges = rates_by_date(keys, R.daily_rates(rates), len(days))
    # At most every quote in every layout on every date.
    ranges = broadcast_if_small(ranges, 4 * len(days) * feed_bounds(rates)[0])
    joined = sales.join(ranges, key, "left").where("last is null or last >= known")
    counted = joined.select(
        C.month_start("sale_date").alias("month"),
        F.greatest("known", F.coalesce("first", F.lit(0))).alias("first"),
        F.coalesce("last", F.lit(len(days) - 1)).alias("last"),
        "units",
        S.distinct_amounts().alias("amounts"),
    )
    real = F.filter("amounts", lambda a: a.isNotNull())
    each = counted.groupBy("month", "first", "last").agg(
        F.sum(F.size("amounts")).alias("rows"),
        F.sum(F.col("units").cast("bigint") * F.size("amounts")).alias("units"),
        F.sum(F.when(F.size(real) > 0, F.reduce(real, F.lit(0.0), lambda a, b: a + b))).alias("eur_revenue"),
    )
    # Sums of a few ranges for each month; only they are repeated for every date.
    dated = each.select("*", F.explode(F.sequence("first", "last")).alias("date_no"))
    return dated.groupBy("month", "date_no").agg(*(F.sum(c).alias(c) for c in ("rows", "units", "eur_revenue"))).select(
        "month", F.element_at(F.array(*map(F.lit, days)), F.col("date_no") + 1).alias("known_on"), "rows", "units", "eur_revenue"
    )


def month_close_revisions(spark: SparkSession, tables_dir: str, days: tuple[dt.date, ...] = CLOSING_DAYS) -> DataFrame:
    """Each month's rows, units and euro revenue as known on each of ``days``, which ascend."""
    return monthly_revisions(T.report_lines(spark, tables_dir), T.report_files(spark, tables_dir), T.exchange_rates(spark, tables_dir), days)
