"""Streaming jobs: batching, arrival order and restarts do not change results."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from compare import spark_rows
from salesledger.operators import rates as R
from salesledger.operators import storage as ST
from salesledger.plans import conversion, loading, store_audits, streams
from salesledger.sources import tables as T
from salesledger.streaming import sales


def _stage_lines(spark, tables_dir: str, parts: int) -> tuple[str, list[str]]:
    """Re-lay report_lines as several Parquet files, each holding whole report files."""
    root = tempfile.mkdtemp(prefix="stream-src-")
    lines = T.report_lines(spark, tables_dir)
    staged = os.path.join(root, "staged")
    lines.repartition(parts, "file_path").write.parquet(staged)
    return root, sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))


def test_ingest_in_many_batches_with_restart(spark, sf0001):
    root, files = _stage_lines(spark, sf0001, 6)
    table_dir = os.path.join(root, "tables")
    os.makedirs(os.path.join(table_dir, "report_lines.parquet"))
    state = tempfile.mkdtemp(prefix="stream-state-")
    units_state = tempfile.mkdtemp(prefix="stream-units-")
    # First half of the files, then the rest, resuming from the same checkpoints.
    for name in files[:3]:
        os.link(os.path.join(root, "staged", name), os.path.join(table_dir, "report_lines.parquet", name))
    streams.stream_report_ingest(spark, table_dir, state_dir=state, max_files=1)
    streams.stream_daily_units(spark, table_dir, state_dir=units_state, max_files=1)
    for name in files[3:]:
        os.link(os.path.join(root, "staged", name), os.path.join(table_dir, "report_lines.parquet", name))
    got = streams.stream_report_ingest(spark, table_dir, state_dir=state, max_files=2)
    assert spark_rows(got) == spark_rows(loading.typed_report_lines(spark, sf0001))
    assert streams.ingest_violations(spark, state).count() == 0

    units = streams.stream_daily_units(spark, table_dir, state_dir=units_state, max_files=1)
    typed = loading.typed_report_lines(spark, sf0001)
    from salesledger.functions import columns as C

    want = typed.groupBy("report_day", C.product_type("product_types").alias("product_type")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units")
    )
    assert spark_rows(units) == spark_rows(want)


def test_inbox_stream_equals_batch_validation(spark, sf001):
    got = streams.stream_inbox_validation(spark, sf001)
    want = store_audits.validate_inbox_deliveries(spark, sf001).where("verdict != 'empty'")
    assert spark_rows(got) == spark_rows(want)


def test_rate_stream_any_order(spark, sf0001):
    root = tempfile.mkdtemp(prefix="rates-src-")
    rates = T.exchange_rates(spark, sf0001)
    rates.orderBy(F.rand(7)).repartition(5).write.parquet(os.path.join(root, "exchange_rates.parquet"))
    got = streams.stream_rate_feed(spark, root, max_files=2)
    best = R.best_daily_quote(rates).select("currency", "day", "rate", "quotes")
    assert spark_rows(got) == spark_rows(best)


def test_sales_stream_corrects_rows_after_each_batch(spark, sf0001):
    root, files = _stage_lines(spark, sf0001, 4)
    table_dir = os.path.join(root, "tables")
    os.makedirs(os.path.join(table_dir, "report_lines.parquet"))
    shutil.copy(os.path.join(sf0001, "exchange_rates.parquet"), table_dir)
    state = tempfile.mkdtemp(prefix="stream-state-")
    for name in files[::-1]:
        os.link(os.path.join(root, "staged", name), os.path.join(table_dir, "report_lines.parquet", name))
        got = streams.stream_sales_table(spark, table_dir, state_dir=state, max_files=1)
        assert spark_rows(got) == spark_rows(conversion.consolidate_sales(spark, table_dir))
    assert sales.change_log(spark, f"{state}/sales").where("change < 0").count() > 0
    # A batch that comes again after a stop changes nothing.
    lines, rates = T.report_lines(spark, table_dir), T.exchange_rates(spark, table_dir)
    sales.apply_batch(lines, rates, f"{state}/sales", 3)
    assert len(ST.committed_versions(spark, f"{state}/sales")) == 4
