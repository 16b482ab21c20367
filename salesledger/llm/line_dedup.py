"""Dropping lines that other documents hold already, without moving texts to find them.

Each line that counts becomes a narrow row: a 128-bit hash of its key, its
document and its position. The hashes are range-partitioned and sorted by
document and position, so that the first row of a hash is its first
occurrence, and every row of another document is a repeat. A line that a third
of all documents share would fill one task; so the first round looks within
slices of the documents, and the second compares only what was first in its
slice. The result is one small bitmap per document, which says the lines to
keep. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesledger.llm.corpus import ASCII_SPACE, documents

# Shorter lines, such as list marks and blank lines, are never repeats.
LEAST_LENGTH = 10
# Documents are dealt into this many slices in the first round.
SLICES = 1_024
BITS = 64

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends and with A-Z lower-cased."""
    bare = F.btrim(line, F.lit(ASCII_SPACE))
    # lower() also changes letters beyond ASCII, so it serves pure ASCII lines only.
    ascii_only = F.length(bare) == F.octet_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _text_version(text: Column) -> Column:
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64(text)


def _mark_repeats(rows: DataFrame, *group: str) -> DataFrame:
    """Marks the rows of a group whose document isn't the first one there."""
    in_order = Window.partitionBy(*group).orderBy(F.col("doc_id").asc_nulls_last(), "position")
    first = F.first("doc_id").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.repartitionByRange(*group).withColumn("repeat", F.col("repeat") | ~F.col("doc_id").eqNullSafe(first))


def repeated_lines(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(doc_id, version, position) of each line whose key an earlier document holds."""
    lines = docs.select("doc_id", _text_version(F.col("text")).alias("version"), F.posexplode(_lines(F.col("text"))))
    keyed = lines.select("doc_id", "version", F.col("pos").alias("position"), line_key(F.col("col")).alias("key"))
    rows = keyed.where(F.length("key") >= least_length).select(
        "doc_id",
        "version",
        "position",
        F.xxhash64("key").alias("hash"),
        F.xxhash64(F.lit("second half"), "key").alias("hash2"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("slice"),
        F.lit(False).alias("repeat"),
    )
    in_slices = _mark_repeats(rows, "hash", "hash2", "slice")
    # Known repeats stay in their slice; the rest of a hash meets in one group.
    between_slices = in_slices.withColumn("slice", F.when(F.col("repeat"), F.col("slice")).otherwise(F.lit(-1)))
    return _mark_repeats(between_slices, "hash", "hash2", "slice").where("repeat").select(
        "doc_id", "version", "position"
    )


def keep_bitmaps(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Per document with repeated lines: ``words``, an array of (word, dropped) in order of ``word``.

    Bit b of ``dropped`` stands for line 64 * word + b; words without a
    dropped line are left out, as are documents that keep every line.
    """
    word = (F.col("position") / BITS).cast("int")
    bit = F.expr(f"shiftleft(1L, position % {BITS})")
    return (
        repeated_lines(docs, least_length)
        .groupBy("doc_id", "version", word.alias("word"))
        .agg(F.bit_or(bit).alias("dropped"))
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_list(F.struct("word", "dropped"))).alias("words"))
    )


def _unpacked(words: str) -> Column:
    """The bitmap as one number for each 64 lines up to the last dropped one."""
    return F.expr(
        f"flatten(transform({words}, (w, i) -> concat("
        f"array_repeat(0L, w.word - if(i = 0, -1, {words}[i - 1].word) - 1), array(w.dropped))))"
    )


def with_kept_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """doc_id and text of ``docs`` with ``lines``, ``kept_lines``: all lines, and those that the bitmaps keep."""
    docs = docs.select("doc_id", "text")
    named = bitmaps.select(F.col("doc_id").alias("map_id"), F.col("version").alias("map_version"), "words")
    joined = docs.join(
        named.hint("shuffle_hash"),
        docs["doc_id"].eqNullSafe(named["map_id"]) & (_text_version(docs["text"]) == named["map_version"]),
        "left",
    )
    return (
        joined.withColumn("lines", _lines(F.col("text")))
        .withColumn("bits", F.when(F.col("words").isNotNull(), _unpacked("words")))
        .withColumn(
            "kept_lines",
            F.when(F.col("bits").isNull(), F.col("lines")).otherwise(
                F.expr(
                    f"filter(lines, (l, i) -> (shiftright(coalesce(get(bits, cast(i / {BITS} as int)), 0L), i % {BITS}) & 1) = 0)"
                )
            ),
        )
        .drop("map_id", "map_version", "words", "bits")
    )


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many are dropped as repeats, and the SHA-256 of what stays.

    A line is dropped if a document with a smaller id holds one with the same
    key of 10 or more code points; repeats within that document stay. Missing
    and empty texts have one empty line. Rows that share an id count as one
    document where lines are compared.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return with_kept_lines(docs, keep_bitmaps(docs)).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept_lines")).cast("long").alias("n_dropped"),
        F.sha2(F.array_join("kept_lines", "\n"), 256).alias("kept_sha256"),
    )
