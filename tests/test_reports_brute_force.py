"""Reports without reference SQL, checked against plain pandas over the same rows."""

from __future__ import annotations

import pandas as pd
import pytest

from salesledger.plans import archive_stats, conversion, loading, revenue, store_audits


@pytest.fixture(scope="module")
def sales(spark, sf001):
    return conversion.consolidate_sales(spark, sf001).toPandas()


@pytest.fixture(scope="module")
def typed(spark, sf001):
    return loading.typed_report_lines(spark, sf001).toPandas()


def test_country_shares_add_up(spark, sf001):
    df = revenue.country_revenue_share(spark, sf001).toPandas()
    sums = df.dropna(subset=["share"]).groupby("month")["share"].sum()
    assert ((sums - 1.0).abs() < 1e-9).all()


def test_pivot_matches_mix(spark, sf001):
    pivot = revenue.monthly_units_pivot(spark, sf001).toPandas().set_index("month")
    mix = revenue.product_type_mix(spark, sf001).toPandas()
    total = mix.groupby("month")["units"].sum()
    assert (pivot.sum(axis=1).sort_index() == total.sort_index()).all()


def test_running_revenue(spark, sf001, sales):
    got = revenue.running_app_revenue(spark, sf001).toPandas().sort_values(["apple_id", "date"])
    day = sales.groupby(["apple_id", "date"], dropna=False)["eur_amount"].sum(min_count=0).fillna(0.0)
    day = day.reset_index().sort_values(["apple_id", "date"])
    day["cum"] = day.groupby("apple_id")["eur_amount"].cumsum()
    assert len(got) == len(day)
    assert (got["cumulative_eur"].to_numpy() - day["cum"].to_numpy()).__abs__().max() < 1e-6


def test_day_over_day(spark, sf001):
    got = revenue.revenue_day_over_day(spark, sf001).toPandas().sort_values(["customer_currency", "date"])
    for _, g in got.groupby("customer_currency"):
        assert g["prev_date"].iloc[0] is None or pd.isna(g["prev_date"].iloc[0])
        assert list(g["prev_date"].iloc[1:]) == list(g["date"].iloc[:-1])


def test_approx_distinct_within_bounds(spark, sf001, sales):
    got = revenue.approx_distinct_apps_by_country(spark, sf001).toPandas()
    sales = sales.assign(month=pd.to_datetime(sales["date"]).dt.to_period("M").dt.to_timestamp().dt.date)
    exact = sales.groupby(["month", "country_code"], dropna=False)["apple_id"].nunique()
    merged = got.set_index(["month", "country_code"])["apps"].align(exact, join="outer")
    for est, ex in zip(*merged):
        assert abs(est - ex) <= (1 if ex < 20 else 0.05 * ex)


def test_price_quantiles_rank_accuracy(spark, sf001, typed):
    got = archive_stats.approx_price_quantiles(spark, sf001).toPandas()
    paid = typed[(typed["units"] > 0) & (typed["customer_price"] > 0)]
    for _, row in got.iterrows():
        prices = sorted(paid.loc[paid["customer_currency"] == row["customer_currency"], "customer_price"])
        n = len(prices)
        assert n == row["lines"]
        for q, value in ((0.5, row["p50"]), (0.95, row["p95"])):
            lo = sum(p < value for p in prices)
            hi = sum(p <= value for p in prices)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters(spark, sf001, typed):
    got = archive_stats.approx_heavy_hitter_apps(spark, sf001).toPandas().set_index("apple_id")["units"]
    sold = typed[typed["units"] > 0]
    exact = sold.groupby("apple_id")["units"].sum()
    total = exact.sum()
    must = set(exact[exact >= 0.01 * total].index)
    never = set(exact[exact < 0.009 * total].index)
    assert must <= set(got.index) and not (never & set(got.index))
    for app, units in got.items():
        assert abs(units - exact[app]) <= 0.001 * total


def test_cross_layout_duplicates(spark, sf001):
    got = store_audits.cross_layout_duplicates(spark, sf001).toPandas()
    assert (got["files"] >= 2).all() and got["layouts"].map(len).ge(2).all()
