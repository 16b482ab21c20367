"""What the corpus operators share: reading tables, text facts, and saving small intermediate tables."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.functions.sizing import broadcast_if_small
from salesledger.sources.tables import read_table

# A word is a run of anything but the ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"
ASCII_SPACE = " \t\n\x0b\f\r"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text; none for a missing one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def broadcast_if_counted_small(saved_table: DataFrame, limit: int = 500_000) -> DataFrame:
    """Mark a saved table for broadcast when its counted rows are within ``limit``."""
    return broadcast_if_small(saved_table, saved_table.count(), limit)


def text_parts(text: str, border: re.Pattern[str], size: int = 1_000_000) -> Iterator[str]:
    """A long text in parts of about ``size`` characters, cut at matches of ``border``, which are left out."""
    start = 0
    while len(text) - start > size and (found := border.search(text, start + size)):
        yield text[start : found.start()]
        start = found.end()
    yield text[start:]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the calling run wrote itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
