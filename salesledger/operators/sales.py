"""The consolidated sales table: per-layout conversion to euros and de-duplication.

Each layout is processed on its own but in one plan: the layout name rides
along as a column, so the de-duplication, the rate join and the carrying
window are keyed by it, and the four branches are one scan, one join
and one aggregation instead of four.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.operators import rates as R

SALES_COLUMNS: tuple[str, ...] = (
    "title",
    "version",
    "product_type",
    "units",
    "developer_proceeds",
    "date",
    "customer_currency",
    "country_code",
    "apple_id",
    "customer_price",
    "eur_amount",
    "subscription",
    "period",
)
UNLABELLED_COLUMNS: tuple[str, ...] = tuple(c for c in SALES_COLUMNS if c != "product_type")


def with_sale_date(typed: DataFrame, strict: bool = True) -> DataFrame:
    """Add ``sale_date`` from ``begin_date``; an invalid non-NULL date fails the job when strict."""
    parse = C.strict_report_date if strict else C.report_date
    return typed.withColumn("sale_date", parse("begin_date"))


def sale_rows(typed: DataFrame, labelled: bool = True, counted: bool = False, tasks: int | None = None) -> DataFrame:
    """The distinct published rows of each layout as they are before the conversion to euros.

    ``counted`` adds ``lines``, the number of lines behind each row. The rows
    are compared in ``tasks`` tasks, or in as many as the session sets.
    """
    rows = with_sale_date(typed).select(
        "layout",
        "title",
        "version",
        C.product_type("product_types").alias("product_type"),
        "units",
        "developer_proceeds",
        "sale_date",
        "customer_currency",
        "country_code",
        "apple_id",
        "customer_price",
        "subscription",
        "period",
    )
    if not labelled:
        rows = rows.drop("product_type")
    if tasks:
        rows = rows.repartition(tasks, *rows.columns)
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("lines")) if counted else rows.distinct()


def distinct_amounts(rates: str = "rates") -> Column:
    """The different euro amounts that a row has at an array of rates; NULL alone for a row without rates."""
    rates = F.coalesce(F.col(rates), F.array(F.lit(None).cast("double")))
    return F.array_distinct(F.transform(rates, lambda rate: C.eur_amount("units", "customer_price", rate)))


def published_sales(converted: DataFrame, amount: Column) -> DataFrame:
    """Converted rows in the published columns, with their layout."""
    published = converted.withColumnRenamed("sale_date", "date").withColumn("eur_amount", amount)
    return published.select("layout", *[c for c in SALES_COLUMNS if c in published.columns])


def consolidate(
    typed: DataFrame,
    rates: DataFrame,
    labelled: bool = True,
    keep_layout: bool = False,
    method: str = "carry",
    rate_bound: int | None = None,
    tasks: int | None = None,
    key_lines: DataFrame | None = None,
) -> DataFrame:
    """The euro sales table from typed archive lines of any set of layouts.

    ``method='carry'`` is the flagship conversion (every quote of the sale
    day, NULL quotes carried within the layout); ``method='as_of'`` uses the
    latest known rate on or before the sale date, one rate per line.

    Repeats are removed before the conversion, by the one large shuffle of
    the plan: the keys for the rates and the rows to convert both read it, unless
    ``key_lines`` has the keys (layout, customer_currency, sale_date) more cheaply. Several
    quotes of a day can give a row the same amount; these are compared within
    the row, so the converted rows need no second search for repeats.
    """
    rows = sale_rows(typed, labelled, tasks=tasks)
    if method == "carry":
        out = published_sales(R.join_rate_sets(rows, rates, rate_bound, key_lines), F.explode(distinct_amounts()))
    elif method == "as_of":
        converted = R.join_as_of(rows, rates, calendar_bound=rate_bound)
        out = published_sales(converted, C.eur_amount("units", "customer_price", "effective_rate"))
    else:
        raise ValueError(f"unknown rate method {method!r}")
    return out if keep_layout else out.drop("layout")


def union_layouts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stack per-layout typed tables, tagging each row with its layout."""
    frames = [df.withColumn("layout", F.lit(name)) for name, df in tables.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
