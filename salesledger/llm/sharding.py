"""Dealing a corpus into shards of nearly equal bytes, equal texts always together.

Texts are gathered into at most 65,536 atomic groups by their checksum, so
equal texts share a group. The groups' byte sums fit the driver at any corpus
size. There the smallest capacity at which the ordered groups still fit the
wanted number of consecutive runs is found by binary search with a greedy
check, and the runs are cut within that capacity, each as near as possible to
an even share of what is left. The documents then get their shard from a
small lookup, without moving. Of a few fixed orders of the groups the one that
gives the most equal shards is used, which matters when a corpus is small.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesledger.llm.corpus import documents, text_bytes
from salesledger.session import saved

GROUPS = 65_536
# The cuts are tried on this many orders of the groups.
ORDERS = 16
# Rows of a shard are numbered in this many independent cells.
CELLS = 4_096
# Bytes a document takes in a shard beside its text.
ROW_OVERHEAD = 8


def text_checksum(text: str = "text") -> Column:
    """Unsigned CRC-32 of the UTF-8 text; a missing text counts as empty."""
    return F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def runs_needed(ends: list[int], capacity: int) -> int:
    """Consecutive runs of at most ``capacity`` that a greedy pass makes; ``ends`` are running sums."""
    runs, used = 0, 0
    while used < ends[-1]:
        used = ends[bisect_right(ends, used + capacity) - 1]
        runs += 1
    return runs


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity at which ``sizes``, in order, fit into ``shards`` consecutive runs."""
    ends = list(accumulate(sizes))
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if runs_needed(ends, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut(sizes: list[int], shards: int) -> list[int]:
    """The shard of each of the ordered group ``sizes`` (all positive).

    No shard exceeds the smallest capacity. Within it each cut goes to the
    group border nearest to an even share of the rest, as long as the groups
    behind it still fit the shards left.
    """
    if not sizes:
        return []
    capacity = smallest_capacity(sizes, shards)
    starts = [0, *accumulate(sizes)]
    total, count = starts[-1], len(sizes)
    # earliest[k]: the first border from which the rest fits k shards.
    earliest = [count]
    for _ in range(shards):
        earliest.append(bisect_left(starts, starts[earliest[-1]] - capacity))
    out: list[int] = []
    at = 0
    for shard in range(shards):
        left = shards - shard
        goal = starts[at] + (total - starts[at]) / left
        border = bisect_left(starts, goal)
        if border > at + 1 and goal - starts[border - 1] < starts[min(border, count)] - goal:
            border -= 1
        reach = bisect_right(starts, starts[at] + capacity) - 1
        border = min(max(border, earliest[left - 1]), reach, count)
        out += [shard] * (border - at)
        at = border
    return out


def most_even(sums: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each group, from the group order whose shards differ least.

    Groups heavier than half an even share come first in every order, so that
    what follows them can still be cut evenly.
    """
    heavy = sum(sums.values()) / (2 * shards)
    large = sorted((g for g in sums if sums[g] > heavy), key=lambda g: (-sums[g], g))
    small = [g for g in sums if sums[g] <= heavy]
    best: tuple[int, dict[int, int]] | None = None
    for turn in range(ORDERS):
        # An odd factor permutes the group numbers.
        order = large + sorted(small, key=lambda g: g * (2_654_435_761 * turn * 2 + 1) % GROUPS)
        placed = dict(zip(order, cut([sums[g] for g in order], shards)))
        filled = [0] * shards
        for group, shard in placed.items():
            filled[shard] += sums[group]
        spread = max(filled) - min(filled)
        if best is None or spread < best[0]:
            best = spread, placed
    return best[1]


def shard_lookup(facts: DataFrame, shards: int) -> DataFrame:
    """(text_group, shard_of_group) for the text groups of ``facts`` (text_crc32, size): at most 65,536 rows."""
    group = (F.col("text_crc32") % GROUPS).cast("int").alias("text_group")
    sums = {r["text_group"]: r["bytes"] for r in facts.groupBy(group).agg(F.sum("size").alias("bytes")).collect()}
    rows = sorted(most_even(sums, shards).items())
    return F.broadcast(facts.sparkSession.createDataFrame(rows, "text_group int, shard_of_group int"))


def sized(text: str = "text") -> Column:
    return (text_bytes(text) + ROW_OVERHEAD).alias("size")


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``docs`` with a column ``shard`` (0 to ``shards`` - 1), replacing one of that name.

    Missing and empty texts weigh the fixed overhead and share one group;
    repeated rows go to the same shard; an empty table stays empty. Rows are
    not moved between tasks.
    """
    lookup = shard_lookup(docs.select(text_checksum().alias("text_crc32"), sized()), shards)
    kept = [c for c in docs.columns if c != "shard"]
    joined = docs.join(lookup, (text_checksum() % GROUPS).cast("int") == lookup["text_group"])
    return joined.select(*[docs[c] for c in kept], lookup["shard_of_group"].alias("shard"))


def number_rows(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Adds ``slot``, counting each shard's rows from 0 without gaps.

    A shard is numbered in cells by a hash of ``key``: each row's place in its
    cell plus the rows of the cells before it. No task sees a whole shard.
    """
    celled = rows.withColumn("cell", F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    # At most shards x cells rows.
    offsets = celled.groupBy("shard", "cell").count().select(
        "shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy(key))
    return (
        celled.withColumn("place", place)
        .join(F.broadcast(offsets), ["shard", "cell"])
        .withColumn("slot", (F.col("offset") + F.col("place") - 1).cast("long"))
        .drop("cell", "place", "offset")
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard and its slot there, shards having nearly equal bytes."""
    facts = saved(documents(spark, tables_dir).select("doc_id", sized(), text_checksum().alias("text_crc32")))
    lookup = shard_lookup(facts, shards)
    placed = facts.join(lookup, (F.col("text_crc32") % GROUPS).cast("int") == F.col("text_group"))
    return number_rows(placed.withColumnRenamed("shard_of_group", "shard")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
