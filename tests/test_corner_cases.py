"""Cases at the edges of the report jobs. All tables here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import gzip
import math
import os
import re
import tempfile

import pytest
from builders import (
    ACCOUNTS_SCHEMA,
    FILES_SCHEMA,
    LINES_SCHEMA,
    RATES_SCHEMA,
    archive_path,
    line,
    report_rows,
)
from compare import spark_rows
from salesledger.operators import reporting, storage
from salesledger.operators import reports as RP
from salesledger.plans import archive_stats, conversion, learned, loading, streams

WRITTEN = dt.datetime(2016, 9, 14, 8, 0)
RUN = dt.date(2016, 9, 16)
NOON = 1473768000  # 2016-09-13 12:00 UTC


def lines_table(spark, reports):
    rows = [row for path, layout, texts in reports for row in report_rows(path, layout, texts)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def tables(spark, reports, rates=(("USD", NOON, 1.25),)) -> str:
    folder = tempfile.mkdtemp(prefix="tables-")
    files = [(path, 100, WRITTEN) for path, *_ in reports]
    for name, frame in {
        "report_lines": lines_table(spark, reports),
        "report_files": spark.createDataFrame(files, FILES_SCHEMA),
        "accounts": spark.createDataFrame([(1, "7", "A", dt.date(2016, 9, 12), None)], ACCOUNTS_SCHEMA),
        "exchange_rates": spark.createDataFrame(list(rates), RATES_SCHEMA),
    }.items():
        frame.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def inbox(day: dt.date) -> str:
    return f"inbox/S_D_7_{day:%Y%m%d}.txt.gz"


DAY = dt.date(2016, 9, 13)
V1 = archive_path("v1", dt.date(2015, 9, 13), "7")
V4 = archive_path("v4", DAY, "7")


def test_number_before_a_carriage_return_is_a_violation(spark):
    found = RP.load_violations(lines_table(spark, [(V4, "v4", [line("v4", units="5\r")])])).collect()
    assert [(r["column"], r["reason"]) for r in found] == [("units", "type")]


def test_lines_of_an_unknown_layout_are_not_judged(spark):
    odd = spark.createDataFrame([("elsewhere/file.txt", 2, "a\tb")], LINES_SCHEMA)
    assert RP.load_violations(odd).count() == 0


def test_broken_line_of_a_layout_without_devices_fails_the_device_report(spark):
    folder = tables(spark, [(V1, "v1", [line("v1", units="abc")]), (V4, "v4", [line("v4")])])
    with pytest.raises(Exception, match="breaks its layout"):
        archive_stats.units_by_device(spark, folder).collect()


def test_sales_without_a_date_share_a_month_of_their_own(spark):
    sales = spark.createDataFrame([(None, "US", 3.0), (None, "DE", 1.0), (DAY, "US", 2.0)], "date date, country_code string, eur_amount double")
    got = {(r["month"], r["country_code"]): r["share"] for r in reporting.country_share(sales).collect()}
    assert got == {(None, "US"): 0.75, (None, "DE"): 0.25, (dt.date(2016, 9, 1), "US"): 1.0}


def test_sale_after_the_last_quote_has_no_calendar_rate(spark):
    folder = tables(spark, [(V4, "v4", [line("v4", begin_date="09/15/2016")])])
    row = conversion.compare_rate_methods(spark, folder).first()
    assert (row["flagship_null"], row["asof_null"], row["differing_rows"]) == (1, 1, 0)


def deliveries(spark) -> str:
    """A filed report in the oldest and the newest layout, a clean and a broken delivery."""
    return tables(
        spark,
        [
            (V1, "v1", [line("v1", title="old")]),
            (archive_path("v4", dt.date(2016, 9, 12), "7"), "v4", [line("v4", title="first")]),
            (inbox(DAY), "v4", [line("v4", title="new", customer_price="2.50")]),
            (inbox(dt.date(2016, 9, 14)), "v4", [line("v4", units="abc")]),
        ],
    )


def test_log_of_many_batches_is_merged(spark):
    root = tempfile.mkdtemp(prefix="log-")
    for n in range(4):
        version = storage.new_version()
        spark.range(n, n + 1).write.parquet(f"{storage.version_path(root, version)}/ids")
        storage.commit(spark, root, version)
    storage.merge_batches(spark, root, {"ids": "id long"}, most=3)
    assert len(storage.committed_versions(spark, root)) == 1
    assert sorted(r["id"] for r in storage.read_all(spark, root, "id long", "ids").collect()) == [0, 1, 2, 3]


def test_streams_judge_reports_that_arrive_in_parts(spark):
    """Each source file holds every other line of every report, and is a batch of its own."""
    reports = [
        (V4, "v4", [line("v4", title=t) for t in "abcd"]),
        (archive_path("v4", dt.date(2016, 9, 14), "7"), "v4", [line("v4"), line("v4", units="abc"), line("v4")]),
        (inbox(DAY), "v4", [line("v4"), line("v4")]),
        (inbox(dt.date(2016, 9, 14)), "v4", [line("v4"), line("v4"), line("v4", units="1.5")]),
    ]
    folder, lines = tempfile.mkdtemp(prefix="parts-"), lines_table(spark, reports)
    for rest in (0, 1):
        lines.where(f"line_no % 2 = {rest}").coalesce(1).write.mode("append").parquet(f"{folder}/report_lines.parquet")
    typed = streams.stream_report_ingest(spark, folder, max_files=1)
    whole = lines.where(f"file_path = '{V4}'")
    assert spark_rows(typed) == spark_rows(RP.typed_report_lines(whole))
    verdicts = streams.stream_inbox_validation(spark, folder, max_files=1).collect()
    assert sorted((r["data_lines"], r["bad_lines"], r["verdict"]) for r in verdicts) == [(2, 0, "clean"), (3, 1, "bad")]


def daily_sales(spark, amounts: list[float]):
    first = dt.date(2016, 1, 4)
    rows = [("EUR", first + dt.timedelta(days=i), x) for i, x in enumerate(amounts)]
    return spark.createDataFrame(rows, "customer_currency string, date date, eur_amount double")


def test_old_sales_count_in_the_forecast(spark):
    recent = [10.0] * 60
    low, high = (
        {r["date"]: r["forecast_eur"] for r in learned.forecast_revenue(daily_sales(spark, [old] * 60 + recent), 7).collect()}
        for old in (1.0, 20.0)
    )
    assert all(not math.isclose(low[d], high[d], rel_tol=1e-3) for d in low)


def test_forecast_beats_repeating_the_last_week(spark):
    """A weekly pattern with noise; the last four weeks are held out."""
    noise = [((i * 7919) % 101) / 101 - 0.5 for i in range(140)]
    amounts = [20 + 5 * (i % 7) + 0.1 * i + 8 * noise[i] for i in range(140)]
    got = sorted(learned.forecast_revenue(daily_sales(spark, amounts[:112]), 28).collect(), key=lambda r: r["date"])
    held_out = amounts[112:]
    error = sum(abs(r["forecast_eur"] - x) for r, x in zip(got, held_out))
    assert error < sum(abs(amounts[105 + i % 7] - x) for i, x in enumerate(held_out))


def test_imputed_rates_beat_carrying_the_last_one(spark, sf001):
    """Every fifth day's quotes are hidden and compared with what fills them."""
    rates = spark.read.parquet(f"{sf001}/exchange_rates.parquet")
    hidden = "floor(timestamp / 86400) % 5 = 3"
    truth = {(r["currency"], r["day"]): r["rate"] for r in learned.impute_rates(rates).where("method = 'quoted'").collect()}
    filled = learned.impute_rates(rates.where(f"not ({hidden})")).where("method = 'interpolated' and rate > 0").collect()
    pairs = [(r["rate"], r["carried_rate"], truth[r["currency"], r["day"]]) for r in filled if (r["currency"], r["day"]) in truth]
    assert len(pairs) > 100
    imputed, carried = (sum(abs(p[i] / p[2] - 1) for p in pairs if p[2]) for i in (0, 1))
    assert imputed < carried


def test_new_app_is_held_against_all_apps(spark):
    rows = [("app", dt.date(2016, 1, 1) + dt.timedelta(days=i), 1) for i in range(60) for _ in range(5)]
    rows += [("new", dt.date(2016, 2, 1), u) for u in (1, -1, -1, -1)]
    typed = spark.createDataFrame(rows, "apple_id string, report_day date, units int")
    assert [r["apple_id"] for r in learned.refund_anomalies(typed).collect()] == ["new"]


def scans_of_lines(df) -> int:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return len(re.findall(r"FileScan parquet \[[^]]*\bline#", plan))


def test_archive_is_read_once(spark, sf0001):
    assert scans_of_lines(conversion.consolidate_sales(spark, sf0001)) == 1
    assert scans_of_lines(archive_stats.approx_heavy_hitter_apps(spark, sf0001)) == 1
    # These read saved sums of one pass.
    assert scans_of_lines(archive_stats.iap_units_by_parent(spark, sf0001)) == 0
    assert scans_of_lines(learned.forecast_daily_revenue(spark, sf0001)) == 0
    assert loading.typed_report_lines(spark, sf0001).count() > 0
