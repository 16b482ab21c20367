"""Jobs over the raw report lines: scanning, typing, validation and code decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.layouts import ARCHIVE_ROOT
from salesledger.operators import reports as RP
from salesledger.sources import tables as T


def scan_reports(spark: SparkSession, tables_dir: str, prefix: str | None = ARCHIVE_ROOT) -> DataFrame:
    """Raw TAB-split fields of every data line under ``prefix`` (default: the whole archive)."""
    return RP.scan_reports(T.report_lines(spark, tables_dir), prefix)


def typed_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive data line typed by its prefix's layout; fails on any violation."""
    return RP.typed_report_lines(T.report_lines(spark, tables_dir))


def load_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every archive or inbox data line that breaks its layout."""
    return RP.load_violations(T.report_lines(spark, tables_dir))


def product_type_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw product-type code of the archive, its readable label and its line count."""
    typed = RP.typed_report_lines(T.report_lines(spark, tables_dir))
    return (
        typed.groupBy("product_types")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("product_types", C.product_type("product_types").alias("product_type"), "lines")
    )


def unparseable_report_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines whose begin_date is NULL or not a real ``MM/dd/yyyy`` day."""
    typed = RP.typed_report_lines(T.report_lines(spark, tables_dir))
    return typed.where(C.report_date("begin_date").isNull()).select(
        "file_path", "line_no", "begin_date"
    )
