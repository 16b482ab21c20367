"""Hand-worked conversion cases: rate carrying, multiplied sales and lossy de-duplication.

Every value here is made up for the test. The expected euro amounts were
worked out by hand from the rules of the sales table.
"""

from __future__ import annotations

import datetime as dt

import pytest

from builders import LINES_SCHEMA, RATES_SCHEMA, archive_path, line, report_rows
from salesledger.operators import reports as RP
from salesledger.operators import sales as S

RATES = [
    ("USD", 1473595200, 1.6),  # 2016-09-11 12:00
    ("USD", 1473681600, None),  # 2016-09-12 12:00
    ("USD", 1473809400, 1.25),  # 2016-09-13 23:30, stays on its day
    ("USD", 1473854400, 2.0),  # 2016-09-14 12:00
    ("USD", 1473940800, None),  # 2016-09-15 12:00
    ("GBP", 1473746400, 0.5),  # 2016-09-13 06:00
    ("GBP", 1473789600, 0.8),  # 2016-09-13 18:00
    ("EUR", 1473768000, 1.0),  # 2016-09-13 12:00
]

# case: (layout, code, begin_date, currency, units, price)
CASES = {
    "a": ("v3", "IA1", "09/11/2016", "USD", "1", "8.00"),
    "b": ("v4", "IA1", "09/12/2016", "USD", "1", "8.00"),
    "c": ("v4", "IA1", "09/13/2016", "USD", "2", "10.00"),
    "d": ("v4", "IA1", "09/15/2016", "USD", "1", "10.00"),
    "e": ("v4", "IA1", "09/16/2016", "USD", "1", "10.00"),
    "f": ("v4", "IA1", "09/13/2016", "GBP", "1", "4.00"),
    "g": ("v4", "1F", "09/13/2016", "GBP", "3", "0.00"),
    "h1": ("v4", "IA1", "09/13/2016", "EUR", "1", "5.00"),
    "h2": ("v4", "IAY", "09/13/2016", "EUR", "1", "5.00"),
    "i": ("v4", "IA1", "09/13/2016", "EUR", "-1", "5.00"),
    "j": ("v4", "IA1", "09/13/2016", "EUR", "-1", "-5.00"),
    "k": ("v4", "ZZ", "09/13/2016", "XXX", "1", "5.00"),
    "l": ("v4", "IA1", "09/13/2016", "EUR", "1", "0.99"),
}

CARRY_EXPECTED = {
    "a": [5.0],
    "b": [None],
    "c": [16.0],
    "d": [8.0],
    "e": [None],
    "f": [5.0, 8.0],
    "g": [0.0],
    "h": [5.0],
    "i": [-5.0],
    "j": [5.0],
    "k": [None],
    "l": [0.99],
}

AS_OF_EXPECTED = {
    "a": [5.0],
    "b": [5.0],
    "c": [16.0],
    "d": [5.0],
    "e": [5.0],
    "f": [5.0],
    "g": [0.0],
    "h": [5.0],
    "i": [-5.0],
    "j": [5.0],
    "k": [None],
    "l": [0.99],
}


def _lines(spark, cases=CASES, extra=()):
    rows = []
    for n, (case, (layout, code, begin, cur, units, price)) in enumerate({**cases, **dict(extra)}.items()):
        title = case[0]
        text = line(
            layout,
            title=title,
            product_types=code,
            begin_date=begin,
            customer_currency=cur,
            units=units,
            customer_price=price,
        )
        path = archive_path(layout, dt.date(2016, 9, 13), vendor=str(n))
        rows += report_rows(path, layout, [text])
    return spark.createDataFrame(rows, LINES_SCHEMA)


def _amounts(df):
    out: dict[str, list] = {}
    for r in df.collect():
        out.setdefault(r["title"], []).append(r["eur_amount"])
    return {k: sorted(v, key=lambda x: (x is not None, x)) for k, v in out.items()}


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame(RATES, RATES_SCHEMA)


def test_flagship_amounts(spark, rates):
    typed = RP.typed_report_lines(_lines(spark))
    out = S.consolidate(typed, rates)
    assert out.columns == list(S.SALES_COLUMNS)
    assert S.consolidate(typed, rates, labelled=False).columns == list(S.UNLABELLED_COLUMNS)
    assert out.count() == 13
    got = _amounts(out)
    assert got == {k: sorted(v, key=lambda x: (x is not None, x)) for k, v in CARRY_EXPECTED.items()}


def test_literal_plan_agrees(spark, rates):
    from salesledger.operators import rates as R

    lines = S.with_sale_date(RP.typed_report_lines(_lines(spark)))
    fast = R.join_rates(lines, rates).select("title", "effective_rate")
    slow = R.literal_join_rates(lines, rates).select("title", "effective_rate")
    def key(row):
        return (row[0], row[1] is None, row[1])

    assert sorted(map(tuple, fast.collect()), key=key) == sorted(map(tuple, slow.collect()), key=key)


def test_as_of_amounts(spark, rates):
    out = S.consolidate(RP.typed_report_lines(_lines(spark)), rates, method="as_of")
    assert out.count() == 12
    assert _amounts(out) == AS_OF_EXPECTED


def test_same_line_in_two_layouts_stays_twice(spark, rates):
    extra = {"a2": ("v4", "IA1", "09/11/2016", "USD", "1", "8.00")}
    out = S.consolidate(RP.typed_report_lines(_lines(spark, extra=extra)), rates)
    got = _amounts(out)
    assert got["a"] == [5.0, 5.0]
    # b now carries the 1.6 met by the v4 copy of a.
    assert got["b"] == [5.0]


def test_whole_units_truncate_toward_zero(spark, rates):
    typed = RP.typed_report_lines(_lines(spark), whole_units=True)
    out = S.consolidate(typed, rates)
    got = {r["title"]: r for r in out.where("title in ('l', 'j')").collect()}
    assert str(got["l"]["customer_price"]) == "0.00"
    assert got["l"]["eur_amount"] == 0.0
    assert str(got["j"]["customer_price"]) == "-5.00"


def test_unlabelled_merges_codes(spark, rates):
    cases = {
        "x1": ("v1", "1F", "10/01/2015", "EUR", "1", "1.00"),
        "x2": ("v1", "7F", "10/01/2015", "EUR", "1", "1.00"),
    }
    eur = spark.createDataFrame([("EUR", 1443700800, 1.0)], RATES_SCHEMA)
    typed = RP.typed_report_lines(_lines(spark, cases=cases))
    assert S.consolidate(typed, eur).count() == 2
    assert S.consolidate(typed, eur, labelled=False).count() == 1


def test_zero_rate_fails(spark):
    zero = spark.createDataFrame([("VEF", 1473768000, 0.0)], RATES_SCHEMA)
    cases = {"z": ("v4", "IA1", "09/13/2016", "VEF", "1", "5.00")}
    with pytest.raises(Exception, match="rate of 0"):
        S.consolidate(RP.typed_report_lines(_lines(spark, cases=cases)), zero).collect()


def test_invalid_begin_date_fails(spark, rates):
    cases = {"q": ("v4", "IA1", "02/30/2016", "USD", "1", "5.00")}
    with pytest.raises(Exception, match="invalid begin_date"):
        S.consolidate(RP.typed_report_lines(_lines(spark, cases=cases)), rates).collect()
