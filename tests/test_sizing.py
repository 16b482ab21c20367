"""Steps over report lines run in tasks whose size doesn't grow with the archive (lines made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest

from builders import LINES_SCHEMA, archive_path, line, report_rows
from salesledger.functions import sizing
from salesledger.operators import reports as RP
from salesledger.operators import sales as S
from salesledger.plans import conversion, store_audits


@pytest.fixture
def tables(spark, tmp_path, monkeypatch) -> str:
    """Twenty reports of ten lines, in one file; a task takes fifty lines."""
    monkeypatch.setattr(sizing, "LINES_A_TASK", 50)
    rows = []
    for day in range(1, 21):
        texts = [line("v4", title=f"App {n // 2}") for n in range(9)]
        rows += report_rows(archive_path("v4", dt.date(2016, 10, day)), "v4", texts)
    spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/report_lines.parquet")
    return str(tmp_path)


def test_repeated_lines_and_merged_sales(spark, tables):
    repeated = store_audits.duplicate_lines_report(spark, tables)
    assert repeated.rdd.getNumPartitions() == 4
    assert repeated.count() == 20 * 4
    merged = conversion.distinct_loss_audit(spark, tables)
    assert merged.rdd.getNumPartitions() == 4
    assert sorted(r["lines"] for r in merged.collect()) == [20, 40, 40, 40, 40]


def test_sale_rows(spark, tables):
    lines = RP.dealt_lines(conversion.T.report_lines(spark, tables))
    rows = S.sale_rows(RP.typed_report_lines(lines), counted=True, tasks=sizing.line_tasks(lines))
    assert rows.rdd.getNumPartitions() == 4
    assert sorted(r["lines"] for r in rows.collect()) == [20, 40, 40, 40, 40]
