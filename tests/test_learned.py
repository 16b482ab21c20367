"""Learned jobs on made-up series with known answers, and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from builders import RATES_SCHEMA
from salesledger.functions import columns as C
from salesledger.plans import learned, loading

DAY = 86400
T0 = 1473768000  # 2016-09-13 12:00 UTC


def test_rates_interpolate_geometrically(spark):
    # Made-up quotes: 1.0 on day 0, a NULL quote on day 1, nothing on day 2, 4.0 on day 3.
    rows = [("AAA", T0, 1.0), ("AAA", T0 + DAY, None), ("AAA", T0 + 3 * DAY, 4.0)]
    got = {r["day"]: r for r in learned.impute_rates(spark.createDataFrame(rows, RATES_SCHEMA)).collect()}
    d0 = dt.date(2016, 9, 13)
    assert got[d0]["rate"] == 1.0 and got[d0]["method"] == "quoted"
    assert math.isclose(got[d0 + dt.timedelta(days=1)]["rate"], 4 ** (1 / 3))
    assert math.isclose(got[d0 + dt.timedelta(days=2)]["rate"], 4 ** (2 / 3))
    assert got[d0 + dt.timedelta(days=2)]["carried_rate"] == 1.0


def test_forecast_repeats_a_flat_weekly_pattern(spark):
    start = dt.date(2016, 1, 4)  # a Monday
    rows = [
        ("EUR", start + dt.timedelta(days=i), float((start + dt.timedelta(days=i)).weekday() + 1))
        for i in range(70)
    ]
    sales = spark.createDataFrame(rows, "customer_currency string, date date, eur_amount double")
    out = learned.forecast_revenue(sales, horizon=14).collect()
    assert len(out) == 14
    for r in out:
        assert math.isclose(r["forecast_eur"], r["date"].weekday() + 1, abs_tol=1e-6)


def test_refund_spike_is_flagged(spark):
    rows = []
    for i in range(30):
        day = dt.date(2016, 1, 1) + dt.timedelta(days=i)
        units = [1] * 10 if i != 25 else [1] * 5 + [-1] * 5
        rows += [("app", day, u) for u in units]
    typed = spark.createDataFrame(rows, "apple_id string, report_day date, units int")
    flagged = learned.refund_anomalies(typed).collect()
    assert [r["report_day"] for r in flagged] == [dt.date(2016, 1, 26)]


def test_classifier_beats_the_majority_label(spark, sf001):
    typed = loading.typed_report_lines(spark, sf001)
    known = typed.where(C.product_type("product_types") != learned.UNKNOWN)
    held_out = F.abs(F.xxhash64("file_path", "line_no")) % 5 == 0
    priors, likes = learned.train_code_model(known.where(~held_out))
    test = known.where(held_out).withColumn("label", C.product_type("product_types"))
    scored = learned.classify_codes(test, priors, likes)
    accuracy = scored.select(F.avg((F.col("predicted_type") == F.col("label")).cast("double"))).first()[0]
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority
