"""Exchange rates: rate days, the flagship's rate join and carrying, and the as-of calendar.

The rate feed holds quotes in local currency per euro, stamped in epoch
seconds. A quote belongs to the UTC day of its stamp.

The flagship conversion joins each sale line to every quote of its currency
on its sale date (so several quotes on a day multiply the line) and, where a
matched quote holds NULL, carries the nearest earlier non-NULL rate among the
quotes that the same layout's sales matched. Carrying is a window over those
matched quotes; it never runs over the sales themselves. The distinct
``(layout, currency, day)`` keys of the sales are joined to the feed, the
window runs on that small result, and the sales are joined back to it. The
sales side is never sorted by currency, so a currency that holds most sales
does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.functions.sizing import broadcast_if_small, feed_bounds


def daily_rates(rates: DataFrame) -> DataFrame:
    """Every quote with its UTC calendar day; repeats and NULL rates kept."""
    return rates.select("currency", "timestamp", "rate", C.epoch_day("timestamp").alias("rate_day"))


def _carry_window() -> Window:
    return (
        Window.partitionBy("layout", "currency")
        .orderBy("rate_day", "timestamp", F.col("rate").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def previous_rate(joined: DataFrame) -> DataFrame:
    """Add ``effective_rate``: the row's rate, else the last non-NULL rate before it.

    "Before" is within the same layout and quote currency, ordered by rate
    day, timestamp and rate (NULLs first); rows without a quote (NULL
    currency) never find one.
    """
    carried = F.last("rate", ignorenulls=True).over(_carry_window())
    return joined.withColumn("effective_rate", C.effective_rate("rate", carried))


def matched_rates(keys: DataFrame, rates: DataFrame) -> DataFrame:
    """Quotes met by sale keys, with the effective rate each gives.

    ``keys`` holds distinct (layout, customer_currency, sale_date). Each
    quote appears once per layout whose sales meet it, repeats of a quote
    kept, so joining sales back reproduces the line-by-quote join. The
    effective rate is the quote's rate, else the last non-NULL rate among
    earlier matched quotes of the same layout and currency, ordered by rate
    day, timestamp and rate (NULLs first).
    """
    quotes = daily_rates(rates)
    met = keys.join(
        quotes,
        (keys["customer_currency"] == quotes["currency"]) & (keys["sale_date"] == quotes["rate_day"]),
        "inner",
    ).select("layout", "currency", "rate_day", "timestamp", "rate")
    return previous_rate(met)


def distinct_rates(rate: str = "effective_rate") -> Column:
    """The different rates of a group in one array; NULL is one of them, which collecting alone would drop."""
    return F.transform(F.array_sort(F.collect_set(F.struct(F.col(rate).alias("rate")))), lambda r: r["rate"])


def sale_keys(sales: DataFrame) -> DataFrame:
    """Distinct (layout, customer_currency, sale_date) of the sales; NULL keys never match.

    The keys come out of a one-element ``explode``, which filters don't pass:
    the sales below stay as the main join reads them, so both read one shuffle.
    """
    keys = F.explode(F.array(F.struct("layout", "customer_currency", "sale_date")))
    return (
        sales.select(keys.alias("key")).select("key.*")
        .where(F.col("customer_currency").isNotNull() & F.col("sale_date").isNotNull())
        .distinct()
    )


def join_rates(
    sales: DataFrame,
    rates: DataFrame,
    rate_rows_bound: int | None = None,
    key_lines: DataFrame | None = None,
) -> DataFrame:
    """Left-join sale lines to their quotes and attach the effective rate.

    ``sales`` needs ``layout``, ``customer_currency`` and ``sale_date``. Adds
    ``rate_timestamp``, ``rate`` and ``effective_rate``; a line with k quotes
    gives k rows, a line with none one row of NULLs. ``key_lines`` may hold
    the same keys read more cheaply than ``sales``.

    The matched-quote table has at most (layouts x feed rows) rows; it is
    broadcast only when that bound is checked to be small, and joined by a
    shuffle otherwise.
    """
    met = matched_rates(sale_keys(sales if key_lines is None else key_lines), rates).select(
        F.col("layout").alias("_m_layout"),
        F.col("currency").alias("_m_currency"),
        F.col("rate_day").alias("_m_day"),
        F.col("timestamp").alias("rate_timestamp"),
        "rate",
        "effective_rate",
    )
    if rate_rows_bound is None:
        rate_rows_bound = feed_bounds(rates)[0]
    # Each quote appears at most once per layout.
    met = broadcast_if_small(met, bound=4 * rate_rows_bound)
    joined = sales.join(
        met,
        (sales["layout"] == met["_m_layout"])
        & (sales["customer_currency"] == met["_m_currency"])
        & (sales["sale_date"] == met["_m_day"]),
        "left",
    )
    return joined.drop("_m_layout", "_m_currency", "_m_day")


def join_rate_sets(
    sales: DataFrame, rates: DataFrame, rate_rows_bound: int | None = None, key_lines: DataFrame | None = None
) -> DataFrame:
    """Attach ``rates``: the different effective rates of the quotes that a sale meets, NULL if it meets none.

    The same quotes and rates as in :func:`join_rates`, with one row for each sale.
    """
    met = matched_rates(sale_keys(sales if key_lines is None else key_lines), rates).groupBy(
        F.col("layout").alias("_m_layout"), F.col("currency").alias("_m_currency"), F.col("rate_day").alias("_m_day")
    ).agg(distinct_rates().alias("rates"))
    if rate_rows_bound is None:
        rate_rows_bound = feed_bounds(rates)[0]
    # Each quote appears at most once per layout.
    met = broadcast_if_small(met, bound=4 * rate_rows_bound)
    joined = sales.join(
        met,
        (sales["layout"] == met["_m_layout"])
        & (sales["customer_currency"] == met["_m_currency"])
        & (sales["sale_date"] == met["_m_day"]),
        "left",
    )
    return joined.drop("_m_layout", "_m_currency", "_m_day")


def literal_join_rates(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """The same result by the textbook plan: join every line, then window over all joined rows.

    Kept to check :func:`join_rates` against. It sorts every sale of a
    layout and currency in one task, so it is not meant for large inputs.
    """
    quotes = daily_rates(rates)
    joined = sales.join(
        quotes,
        (sales["customer_currency"] == quotes["currency"]) & (sales["sale_date"] == quotes["rate_day"]),
        "left",
    )
    return previous_rate(joined).withColumnRenamed("timestamp", "rate_timestamp").drop(
        "currency", "rate_day"
    )


def best_daily_quote(rates: DataFrame) -> DataFrame:
    """Per (currency, rate day): quotes, and the latest non-NULL quote (largest rate on ties)."""
    quotes = daily_rates(rates)
    latest = F.max_by(
        F.struct("timestamp", "rate"), F.when(F.col("rate").isNotNull(), F.struct("timestamp", "rate"))
    )
    return quotes.groupBy("currency", "rate_day").agg(
        F.count(F.lit(1)).alias("quotes"), latest.alias("best")
    ).select(
        "currency",
        F.col("rate_day").alias("day"),
        "quotes",
        F.col("best.rate").alias("rate"),
        F.col("best.timestamp").alias("timestamp"),
    )


def daily_rate_calendar(rates: DataFrame) -> DataFrame:
    """A rate for every currency and day from its first to its last rate day.

    The rate is that of the latest non-NULL quote on or before the day, the
    largest rate among quotes sharing that timestamp; ``source_day`` is that
    quote's day. The feed is small and bounded by currencies x days, so the
    per-currency window is cheap.
    """
    best = best_daily_quote(rates)
    span = best.groupBy("currency").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(
        "currency",
        F.explode(F.when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi"))).alias("day"),
    )
    filled = days.join(best.select("currency", "day", "rate"), ["currency", "day"], "left")
    w = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    with_source = F.when(F.col("rate").isNotNull(), F.col("day"))
    return filled.select(
        "currency",
        "day",
        F.last("rate", ignorenulls=True).over(w).alias("rate"),
        F.last(with_source, ignorenulls=True).over(w).alias("source_day"),
    )


def join_calendar(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach ``calendar_rate``: the rate calendar's value for the sale's currency and date, if it has one."""
    calendar = daily_rate_calendar(rates).select(
        F.col("currency").alias("_c_currency"), F.col("day").alias("_c_day"), F.col("rate").alias("calendar_rate")
    )
    calendar = broadcast_if_small(calendar, bound=feed_bounds(rates)[1])
    on_day = (F.col("customer_currency") == F.col("_c_currency")) & (F.col("sale_date") == F.col("_c_day"))
    return sales.join(calendar, on_day, "left").drop("_c_currency", "_c_day")


def join_as_of(sales: DataFrame, rates: DataFrame, calendar_bound: int | None = None) -> DataFrame:
    """Attach one rate per line: the latest non-NULL rate on or before its sale date.

    Dates inside a currency's calendar read it directly; dates after its last
    rate day take the rate of that last day; earlier dates and currencies
    without quotes get NULL.
    """
    calendar = daily_rate_calendar(rates)
    cal = calendar.select(
        F.col("currency").alias("_c_currency"),
        F.col("day").alias("_c_day"),
        F.col("rate").alias("effective_rate"),
    )
    ends = calendar.groupBy(F.col("currency").alias("_e_currency")).agg(F.max("day").alias("_e_day"))
    if calendar_bound is None:
        calendar_bound = feed_bounds(rates)[1]
    # The calendar has at most one row per currency and day of the feed's span.
    cal = broadcast_if_small(cal, bound=calendar_bound)
    ends = broadcast_if_small(ends, bound=calendar_bound)
    clamped = sales.join(ends, sales["customer_currency"] == ends["_e_currency"], "left").withColumn(
        "_lookup", F.when(F.col("sale_date").isNotNull(), F.least("sale_date", "_e_day"))
    )
    joined = clamped.join(
        cal,
        (clamped["customer_currency"] == cal["_c_currency"]) & (clamped["_lookup"] == cal["_c_day"]),
        "left",
    )
    return joined.drop("_c_currency", "_c_day", "_e_currency", "_e_day", "_lookup")


def rate_gaps(rates: DataFrame) -> DataFrame:
    """Days between a currency's first and last rate day with no usable rate."""
    best = best_daily_quote(rates)
    span = best.groupBy("currency").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select("currency", F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(best.select("currency", "day", "quotes", "rate"), ["currency", "day"], "left")
    gap = F.when(F.col("quotes").isNull(), F.lit("no_row")).when(
        F.col("rate").isNull(), F.lit("null_only")
    )
    return filled.select("currency", "day", gap.alias("gap")).where(F.col("gap").isNotNull())


def multi_rate_days(rates: DataFrame) -> DataFrame:
    """Currency-days with two or more distinct non-NULL rates."""
    quotes = daily_rates(rates)
    return (
        quotes.groupBy("currency", F.col("rate_day").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("quotes"),
            F.count_distinct("rate").alias("distinct_rates"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
        .where(F.col("distinct_rates") >= 2)
    )


def rate_feed_issues(rates: DataFrame) -> DataFrame:
    """Distinct feed rows that hold a NULL, zero or negative rate, or occur more than once."""
    grouped = rates.groupBy("currency", "timestamp", "rate").agg(F.count(F.lit(1)).alias("copies"))
    issue = (
        F.when(F.col("rate").isNull(), F.lit("null_rate"))
        .when(F.col("rate") <= 0, F.lit("non_positive"))
        .when(F.col("copies") > 1, F.lit("repeated"))
    )
    return grouped.select("currency", "timestamp", "rate", issue.alias("issue"), "copies").where(
        F.col("issue").isNotNull()
    )


def differs(a: Column, b: Column) -> Column:
    """NULL-safe inequality: a NULL on exactly one side counts as different."""
    return ~a.eqNullSafe(b)
