"""Handing the sales table to other systems as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesledger.plans.conversion import consolidate_sales
from salesledger.plans.refresh import job_state
from salesledger.sources.warehouse_files import read_load_files, write_load_files


def export_sales_for_warehouse(
    spark: SparkSession, tables_dir: str, target: str | None = None, table: str | None = None
) -> DataFrame:
    """Write the sales table as gzipped text files for a warehouse's bulk load; returns what a load reads.

    Sales come from the published ``table``, or are rebuilt without one. Without
    a ``target`` the files go to the job's state folder.
    """
    sales = spark.table(table) if table else consolidate_sales(spark, tables_dir)
    target = job_state(spark, target, "warehouse_export")
    write_load_files(sales, target)
    return read_load_files(spark, target, sales.schema)
