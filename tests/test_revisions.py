"""Revisions of closed months against a rebuild of the sales table for each date."""

from __future__ import annotations

import pytest

from compare import spark_rows
from pyspark.sql import functions as F
from salesledger.operators import reports as RP
from salesledger.operators import sales as S
from salesledger.plans import revisions
from salesledger.sources import tables as T


@pytest.mark.parametrize("data", ["odd", "sf0001"])
def test_revisions_equal_rebuilds(spark, request, data):
    tables = request.getfixturevalue(data)
    lines, files, rates = T.report_lines(spark, tables), T.report_files(spark, tables), T.exchange_rates(spark, tables)
    want = []
    for day in revisions.CLOSING_DAYS:
        known = files.where(F.col("modified_at") < F.lit(f"{day} 00:00:00").cast("timestamp_ntz")).select("file_path")
        sales = S.consolidate(RP.typed_report_lines(lines.join(known, "file_path", "left_semi")), rates)
        want += spark_rows(
            sales.groupBy(F.trunc("date", "month"), F.lit(day)).agg(F.count("*"), F.sum("units"), F.sum("eur_amount"))
        )
    assert len(revisions.CLOSING_DAYS) == 14
    assert spark_rows(revisions.month_close_revisions(spark, tables)) == sorted(want) and want
