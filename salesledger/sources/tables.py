"""Readers for the input tables.

The report store is given as two tables: ``report_lines`` (one row per text
line of a stored report file, with its path and 1-based line number) and
``report_files`` (one row per stored file with its compressed size and write
time). ``accounts`` lists the reporting vendors and ``exchange_rates`` is the
daily rate feed. Each lives as ``<tables_dir>/<name>.parquet``.

Only the columns a job names are read: Parquet column pruning and filter
pushdown do the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPORT_LINES = "report_lines"
REPORT_FILES = "report_files"
ACCOUNTS = "accounts"
EXCHANGE_RATES = "exchange_rates"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REPORT_LINES).select("file_path", "line_no", "line")


def report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REPORT_FILES).select(
        "file_path", "size_bytes", "modified_at"
    )


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ACCOUNTS).select(
        "vendor_id", "vendor_number", "account_name", "opened_on", "closed_on"
    )


def exchange_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EXCHANGE_RATES).select("currency", "timestamp", "rate")


def stream_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A path a file stream can watch for a table: its folder, or a glob naming its one file."""
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    # A file stream watches a folder or glob; a one-character class keeps the
    # glob to exactly this file.
    return path[:-1] + "[" + path[-1] + "]"
