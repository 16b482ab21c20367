"""Calendar, routing and day status on made-up accounts and files."""

from __future__ import annotations

import datetime as dt

from builders import ACCOUNTS_SCHEMA, FILES_SCHEMA
from salesledger.operators import backfill as B

D = dt.date
T0 = dt.datetime(2016, 10, 1)


def test_routing_at_layout_boundaries(spark):
    days = [D(2015, 10, 25), D(2015, 10, 26), D(2016, 6, 13), D(2016, 6, 14), D(2016, 9, 11), D(2016, 9, 12)]
    df = spark.createDataFrame([(d,) for d in days], "report_day date")
    got = [r["layout"] for r in B.route_days(df).orderBy("report_day").collect()]
    assert got == ["v1", "v2", "v2", "v3", "v3", "v4"]


def test_inverted_range_is_empty(spark):
    acc = spark.createDataFrame([(1, "9", "A", D(2015, 1, 1), None)], ACCOUNTS_SCHEMA)
    assert B.expected_days(acc, D(2016, 10, 5), D(2016, 10, 5)).count() == 0
    assert B.expected_days(acc, D(2016, 10, 6), D(2016, 10, 5)).count() == 0
    assert B.expected_days(acc, D(2016, 10, 3), D(2016, 10, 5)).count() == 2


def test_account_dates_bound_the_calendar(spark):
    acc = spark.createDataFrame(
        [(1, "1", "A", D(2016, 9, 10), D(2016, 9, 12)), (2, "2", "B", D(2016, 12, 1), None)],
        ACCOUNTS_SCHEMA,
    )
    got = B.expected_days(acc, D(2016, 9, 1), D(2016, 10, 1)).collect()
    assert sorted((r["vendor_id"], r["report_day"]) for r in got) == [
        (1, D(2016, 9, 10)),
        (1, D(2016, 9, 11)),
        (1, D(2016, 9, 12)),
    ]


def test_day_status(spark):
    acc = spark.createDataFrame([(1, "7", "A", D(2016, 9, 1), None)], ACCOUNTS_SCHEMA)
    files = spark.createDataFrame(
        [
            ("archive/new_files_2/20160909/S_D_7_2016-09-09.txt.gz", 100, T0),  # landed
            ("archive/new_files_2/20160910/S_D_7_2016-09-10.txt.gz", 0, T0),  # zero bytes
            ("inbox/S_D_7_20160910.txt.gz", 50, T0),  # so ready
            ("archive/new_files_3/20160911/S_D_7_2016-09-11.txt.gz", 100, T0),  # wrong prefix
            ("archive/new_files_3/20160912/S_D_7_2016-09-12.txt.gz", 80, T0),  # header only, landed
            ("inbox/S_D_7_20160913.txt.gz", 0, T0),  # empty delivery
        ],
        FILES_SCHEMA,
    )
    expected = B.expected_days(acc, D(2016, 9, 9), D(2016, 9, 14))
    got = {r["report_day"]: r["status"] for r in B.day_status(expected, files).collect()}
    assert got == {
        D(2016, 9, 9): "landed",
        D(2016, 9, 10): "ready",
        D(2016, 9, 11): "unavailable",
        D(2016, 9, 12): "landed",
        D(2016, 9, 13): "unavailable",
    }
    missing = B.missing_days(expected, B.landed_days(files))
    keys = {r["report_day"]: r for r in B.report_keys(missing).collect()}
    assert keys[D(2016, 9, 10)]["delivered_name"] == "S_D_7_20160910.txt.gz"
    assert keys[D(2016, 9, 11)]["archive_key"] == "archive/new_files_2/20160911/S_D_7_2016-09-11.txt.gz"
