"""Plan shape of the flagship and independence from the session time zone."""

from __future__ import annotations

import datetime as dt
import re

from builders import LINES_SCHEMA, archive_path, line
from compare import spark_rows
from salesledger.operators import reports as RP
from salesledger.plans import conversion, rate_feed


def _plan(df) -> str:
    """The plan that ran, after adaptive changes."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    return plan.partition("== Initial Plan ==")[0]


def test_flagship_plan(spark, sf0001):
    plan = _plan(conversion.consolidate_sales(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # Only the small matched-quote table is windowed; sales are never sorted for it.
    assert plan.count("Window") == 1


def test_converted_sales_are_not_grouped_again(spark, sf0001):
    # Rows are distinct before the conversion; comparing them again moved the whole table once more.
    for build in (conversion.consolidate_sales, conversion.consolidate_sales_as_of):
        grouped = re.findall(r"Aggregate\(keys=\[([^\]]*)", _plan(build(spark, sf0001)))
        assert any("title" in keys for keys in grouped) and not any("eur_amount" in keys for keys in grouped)


def test_scan_prunes_and_pushes(spark, sf0001):
    df = conversion.consolidate_legacy_sales(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(file_path,arc" in text
    assert "GreaterThan(line_no,1)" in text


def test_results_do_not_depend_on_session_time_zone(spark, sf0001):
    before = spark_rows(conversion.consolidate_sales(spark, sf0001))
    days = spark_rows(rate_feed.daily_rates(spark, sf0001))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert spark_rows(conversion.consolidate_sales(spark, sf0001)) == before
        assert spark_rows(rate_feed.daily_rates(spark, sf0001)) == days
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_methods_that_type_lines_are_short_enough_to_compile(spark, capsys):
    lines = spark.createDataFrame([(archive_path("v4", dt.date(2016, 9, 13)), 2, line("v4"))], LINES_SCHEMA)
    RP.typed_report_lines(lines).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # Java interprets methods of more than 8,000 bytes for good, which made loading three times slower.
    assert sizes and max(sizes) < 8000
