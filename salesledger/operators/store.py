"""File-level views of the report store: data lines per file and file comparisons.

Per-file facts are aggregated from the lines first (a count per file), so the
join to the file table moves one row per file rather than one per line.
Comparisons of file contents are exact multiset comparisons done by grouping
on (file pair, line text), never by collecting a file's lines into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.operators.reports import fields_of

LEGACY_FIELDS = 22


def data_line_counts(lines: DataFrame) -> DataFrame:
    """(file_path, data_lines): lines after the header, per file that has any line."""
    return lines.groupBy("file_path").agg(
        F.count(F.when(F.col("line_no") > 1, 1)).alias("data_lines")
    )


def with_data_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``data_lines`` (0 for files without lines) to a file table."""
    counts = data_line_counts(lines)
    return files.join(counts, "file_path", "left").withColumn(
        "data_lines", F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint")
    )


def cut_fields(line: str, n: int = LEGACY_FIELDS) -> F.Column:
    """A line cut to its first ``n`` TAB-separated fields."""
    return F.array_join(F.slice(fields_of(line), 1, n), "\t")


def same_multisets(
    members: DataFrame, tagged: DataFrame, group: list[str], member: str, text: str
) -> DataFrame:
    """Per group: whether every member holds the same multiset of ``text`` values.

    ``members`` lists (group, member) once each, ``tagged`` has one row per
    occurrence of a text in a member. A group is equal when each text occurs
    in every member of the group and equally often in each.
    """
    members = members.groupBy(*group).agg(F.count(F.lit(1)).alias("_members"))
    per_text = (
        tagged.groupBy(*group, text, member)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*group, text)
        .agg(
            F.count(F.lit(1)).alias("_holders"),
            F.min("_n").alias("_lo"),
            F.max("_n").alias("_hi"),
        )
    )
    judged = per_text.join(members, group).groupBy(*group).agg(
        F.bool_and((F.col("_holders") == F.col("_members")) & (F.col("_lo") == F.col("_hi"))).alias(
            "same"
        )
    )
    # A group whose members hold no text at all is absent from ``judged``: equal.
    return members.join(judged, group, "left").select(
        *group, F.coalesce(F.col("same"), F.lit(True)).alias("same")
    )
