"""Reading report lines: raw fields, typing and load violations on made-up lines."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import LINES_SCHEMA, archive_path, header, line
from salesledger.operators import reports as RP

DAY = dt.date(2016, 9, 13)


def _store(spark, rows):
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_fields_kept_verbatim(spark):
    path = archive_path("v4", DAY)
    text = line("v4", title='"whole"', version="", promo_code=" x ", parent_id="\\N")
    df = _store(spark, [(path, 1, header("v4")), (path, 2, text)])
    raw = RP.scan_reports(df).collect()
    assert len(raw) == 1 and raw[0]["field_count"] == 27
    typed = RP.typed_report_lines(df).collect()[0]
    assert typed["title"] == '"whole"'
    assert typed["version"] == ""
    assert typed["promo_code"] == " x "
    assert typed["parent_id"] is None
    assert typed["layout"] == "v4" and typed["report_day"] == DAY
    assert typed["device"] == "iPhone"


def test_trailing_empty_fields_count(spark):
    path = archive_path("v1", DAY)
    text = line("v1", cmb="", category="")
    raw = RP.scan_reports(_store(spark, [(path, 2, text)])).collect()[0]
    assert raw["field_count"] == 22 and raw["fields"][-1] == ""


def test_money_is_exact(spark):
    path = archive_path("v2", DAY)
    rows = [(path, 2, line("v2", customer_price="0.99", developer_proceeds="-1.99", units="-3"))]
    typed = RP.typed_report_lines(_store(spark, rows)).collect()[0]
    assert str(typed["customer_price"]) == "0.99"
    assert str(typed["developer_proceeds"]) == "-1.99"
    assert typed["units"] == -3
    whole = RP.typed_report_lines(_store(spark, rows), whole_units=True).collect()[0]
    assert str(whole["customer_price"]) == "0.00"
    assert str(whole["developer_proceeds"]) == "-1.00"


def test_violations(spark):
    inbox = "inbox/S_D_7_20160913.txt.gz"  # a v4 day
    rows = [
        (inbox, 1, header("v4")),
        (inbox, 2, line("v4", units="abc")),
        (inbox, 3, line("v4", units="1.5", customer_price="1.999")),
        (inbox, 4, line("v4", country_code="ABCDEF")),
        (inbox, 5, line("v4", country_code="ééé")),  # 6 bytes in UTF-8
        (inbox, 6, line("v3")),  # the neighbouring layout's field count
        (inbox, 7, line("v4", units="", parent_id="", customer_price="\\N")),
        (inbox, 8, line("v4", units="99999999999")),
    ]
    got = {
        (r["line_no"], r["column"], r["reason"], r["value"])
        for r in RP.load_violations(_store(spark, rows)).collect()
    }
    assert got == {
        (2, "units", "type", "abc"),
        (3, "units", "type", "1.5"),
        (3, "customer_price", "type", "1.999"),
        (4, "country_code", "width", "ABCDEF"),
        (5, "country_code", "width", "ééé"),
        (6, "*", "field_count", "25"),
        (8, "units", "type", "99999999999"),
    }


def test_typed_load_fails_on_violation(spark):
    path = archive_path("v3", DAY)
    rows = [(path, 2, line("v4"))]
    with pytest.raises(Exception, match="breaks its layout"):
        RP.typed_report_lines(_store(spark, rows)).collect()


def test_header_and_inbox_are_not_typed(spark):
    path = archive_path("v4", DAY)
    rows = [(path, 1, header("v4")), ("inbox/S_D_1_20160913.txt.gz", 2, line("v4", units="abc"))]
    assert RP.typed_report_lines(_store(spark, rows)).count() == 0
