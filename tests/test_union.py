"""Stacking separate per-layout tables keeps each row's layout."""

from __future__ import annotations

from salesledger.operators.sales import union_layouts


def test_union_layouts_tags_and_aligns(spark):
    v1 = spark.createDataFrame([("a", 1)], "title string, units int")
    v4 = spark.createDataFrame([("b", 2, "iPad")], "title string, units int, device string")
    rows = sorted(tuple(r) for r in union_layouts({"v1": v1, "v4": v4}).select("layout", "title", "device").collect())
    assert rows == [("v1", "a", None), ("v4", "b", "iPad")]
