"""Properties of the euro conversion on random small inputs (all values made up)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import LINES_SCHEMA, RATES_SCHEMA, archive_path, line, report_rows
from compare import spark_rows
from salesledger.operators import rates as R
from salesledger.operators import reports as RP
from salesledger.operators import sales as S

BASE = dt.date(2016, 9, 12)  # a v4 day; v3 days lie before it
BASE_TS = 1473681600  # 2016-09-12 12:00 UTC

sale = st.tuples(
    st.sampled_from(["v3", "v4"]),
    st.integers(0, 4),  # day offset
    st.sampled_from(["USD", "GBP", "XXX"]),
    st.integers(-2, 3),  # units
    st.sampled_from(["0", "0.99", "5.00", "-1.50"]),
    st.sampled_from(["IA1", "IAY", "1F", "ZZ"]),
)
quote = st.tuples(
    st.sampled_from(["USD", "GBP"]),
    st.integers(-3, 4),  # day offset
    st.integers(0, 86399),  # second of the day
    st.one_of(st.none(), st.sampled_from([0.5, 0.8, 1.25, 2.0])),
)


def _lines(spark, sales, reverse=False):
    rows = []
    for i, (layout, off, cur, units, price, code) in enumerate(sales):
        day = BASE + dt.timedelta(days=off) if layout == "v4" else BASE - dt.timedelta(days=1 + off)
        text = line(
            layout,
            title=f"t{i % 3}",
            begin_date=day.strftime("%m/%d/%Y"),
            customer_currency=cur,
            units=str(units),
            customer_price=price,
            product_types=code,
        )
        rows += report_rows(archive_path(layout, day, vendor=str(i)), layout, [text])
    if reverse:
        rows = rows[::-1]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def _rates(spark, quotes):
    rows = [(c, BASE_TS - 43200 + off * 86400 + sec, r) for c, off, sec, r in quotes]
    return spark.createDataFrame(rows, RATES_SCHEMA)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sale, min_size=1, max_size=8), st.lists(quote, max_size=8))
def test_key_plan_equals_textbook_plan(spark, sales, quotes):
    rates = _rates(spark, quotes)
    lines = S.with_sale_date(RP.typed_report_lines(_lines(spark, sales)))
    cols = ["layout", "title", "customer_currency", "sale_date", "rate_timestamp", "rate", "effective_rate"]
    fast = R.join_rates(lines, rates).select(*cols)
    slow = R.literal_join_rates(lines, rates).select(*cols)
    assert spark_rows(fast) == spark_rows(slow)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sale, min_size=1, max_size=8), st.lists(quote, max_size=8), st.integers(0, 7))
def test_order_and_repeats_change_nothing(spark, sales, quotes, repeat):
    rates = _rates(spark, quotes)
    base = spark_rows(S.consolidate(RP.typed_report_lines(_lines(spark, sales)), rates))
    reordered = spark_rows(S.consolidate(RP.typed_report_lines(_lines(spark, sales, reverse=True)), rates))
    assert reordered == base
    # The same line again in the same file: one layout, so de-duplication absorbs it.
    lines = _lines(spark, sales)
    extra = lines.where("line_no = 2").limit(1).selectExpr("file_path", "3 as line_no", "line")
    if repeat < len(sales):
        doubled = spark_rows(S.consolidate(RP.typed_report_lines(lines.unionByName(extra)), rates))
        assert doubled == base
