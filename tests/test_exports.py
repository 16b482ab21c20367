"""Load files read back without loss, and the export before stays when a new one fails."""

from __future__ import annotations

import datetime as dt
import gzip
from decimal import Decimal
from pathlib import Path

import pytest

from salesledger.operators.reporting import subscription_schedule
from salesledger.sources import warehouse_files as W

SCHEMA = "title string, units int, price decimal(18,2), date date, eur double"


def rows_read(spark, target, schema):
    return sorted(map(repr, W.read_load_files(spark, target, schema).collect()))


def test_load_files_keep_every_value(spark, tmp_path):
    # Titles made up for the test.
    titles = ["", None, " spaces ", 'a "quoted" one', "back\\slash", "carriage\rreturn\r", "漢字", "NULL", "\\", "#", "title"]
    rows = [(t, i, Decimal("-0.50"), dt.date(2015, 1, 1), 0.1 * i) for i, t in enumerate(titles)]
    rows += [(None, None, None, None, None), rows[0], rows[0]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    target = f"{tmp_path}/export"
    W.write_load_files(table, target)
    assert rows_read(spark, target, table.schema) == sorted(map(repr, table.collect()))
    listed = W.manifest(spark, target)
    assert sum(e["rows"] for e in listed) == len(rows)
    for entry in listed:
        lines = gzip.decompress(Path(entry["url"]).read_bytes()).decode().split("\n")
        assert lines[0] == "title\tunits\tprice\tdate\teur" and lines[-1] == ""
        assert len(lines) == entry["rows"] + 2


def test_a_failed_export_leaves_the_old_one(spark, tmp_path):
    target = f"{tmp_path}/export"
    old = spark.createDataFrame([("old", 1, None, None, None)], SCHEMA)
    W.write_load_files(old, target)
    before = rows_read(spark, target, old.schema)
    for text in ("tab\there", "line\nfeed", "\\N"):
        with pytest.raises(Exception, match="can't be written to a load file"):
            W.write_load_files(spark.createDataFrame([(text, 1, None, None, None)], SCHEMA), target)
        assert rows_read(spark, target, old.schema) == before
    W.write_load_files(old.limit(0), target)
    assert rows_read(spark, target, old.schema) == []


def test_terms_of_subscriptions(spark):
    day = dt.date
    rows = [
        ("a", "New", day(2015, 1, 31), "1 Month", 28.0),  # until 27 February
        ("b", "Renewal", day(2015, 1, 30), "7 Days", 7.0),
        ("c", "New", day(2015, 12, 31), "week", 3.0),
        ("c", "New", day(2015, 12, 31), None, -1.0),
        ("d", "new", day(2015, 1, 1), "7 Days", 9.0),
        ("e", "New", day(2016, 2, 29), "1 Year", 365.0),  # until 27 February: the next 28th starts anew
    ]
    sales = spark.createDataFrame(rows, "apple_id string, subscription string, date date, period string, eur_amount double")
    found = {(r[0], r[1].isoformat()[:7]): tuple(round(x, 6) for x in r[2:]) for r in subscription_schedule(sales).collect()}
    assert found["a", "2015-01"] == (28.0, 1.0, 27.0) and found["a", "2015-02"] == (0.0, 27.0, 0.0)
    assert found["b", "2015-01"] == (7.0, 2.0, 5.0) and found["b", "2015-02"] == (0.0, 5.0, 0.0)
    assert found["c", "2015-12"] == (2.0, 2.0, 0.0)
    assert found["e", "2016-02"] == (365.0, 1.0, 364.0) and found["e", "2017-02"] == (0.0, 27.0, 0.0)
    assert len(found) == 2 + 2 + 1 + 13
