"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

To find fingerprints within k bits without comparing all pairs, the 64 bits are
cut into k + 1 segments in a ring. If two fingerprints differ in at most k
bits, then from some segment on every chain of consecutive segments keeps to
its proportional share: the first segment is equal, the first two differ in at
most one bit, the first three in at most two, and so on round the ring.

So fingerprints meet where a segment and one half of the next are equal, and
pairs whose chain exceeds its share are pruned before all bits count. Equal
fingerprints are merged beforehand, and where many meet only links that span
each group are given out, never all pairs. Groups are then the connected
components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.corpus import documents
from salesledger.session import saved

SHINGLE_WORDS = 4
MOST_BITS = 4
_SEED = 42
# Shingles whose bits are counted at once.
_CHUNK = 100_000
# Tasks that the rows of one group are dealt to.
_SHARES = 32


def simhash(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text: bits set in over half the XXH64 hashes of its word shingles.

    Words are split at ASCII white space and A-Z lower-cased. A shorter text is
    one shingle; a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(first), _CHUNK):
        spans = zip(first[at : at + _CHUNK], last[at : at + _CHUNK])
        hashes = np.array([xxh64_intdigest(joined[a:b], _SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS, *others: Column) -> DataFrame:
    """(doc_id, others, fingerprint) of every document; a missing text has no words."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t or b"", width) for t in texts], np.uint64).view(np.int64))

    return saved(docs.select("doc_id", *others, fingerprint(F.col("text").cast("binary")).alias("fingerprint")))


class Ring:
    """The segments of a fingerprint, and what chains of them may differ in."""

    def __init__(self, most_bits: int) -> None:
        count = most_bits + 1
        borders = [64 * i // count for i in range(count + 1)]
        self.segments = list(zip(borders, borders[1:]))
        masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in self.segments]
        # chains[s][n]: the bits of n + 2 segments from s on; they may differ in n + 1 bits.
        self.chains = np.array(
            [[sum(masks[(s + i) % count] for i in range(n)) for n in range(2, count + 1)] for s in range(count)], np.uint64
        ).reshape(count, -1)

    def keys(self) -> list[tuple[int, list[tuple[int, int]]]]:
        """(start, bit ranges) of each key: a segment and either half of the next."""
        out = []
        for start, own in enumerate(self.segments):
            low, high = self.segments[(start + 1) % len(self.segments)]
            middle = (low + high) // 2
            out += [(start, [own, (low, middle)]), (start, [own, (middle, high)])]
        return out

    def near(self, start: np.ndarray | int, difference: np.ndarray) -> np.ndarray:
        """Which differences keep every chain from ``start`` on within its share."""
        chains = self.chains[start]
        ok = np.ones(len(difference), bool)
        for n in range(self.chains.shape[1]):
            ok &= np.bitwise_count(difference & chains[..., n]) <= n + 1
        return ok


def _spanning_links(ring: Ring, start: int, prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever near pairs connect; a print that is linked isn't compared again."""
    links = []
    left = np.arange(len(prints))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = ring.near(start, prints[one] ^ prints[left])
            found = left[near]
            links += [(one, other) for other in found]
            reached += list(found)
            left = left[~near]
    return links


def _links_of_keys(ring: Ring, keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
    """Links among the rows of each key; the rows are sorted by key."""
    borders = np.flatnonzero(np.diff(keys)) + 1
    begins, ends = np.concatenate(([0], borders)), np.concatenate((borders, [len(keys)]))
    starts = (keys[begins] >> 60).astype(int) & 15
    pairs = ends - begins == 2
    one = begins[pairs]
    near = ring.near(starts[pairs], prints[one] ^ prints[one + 1])
    a, b = [nodes[one[near]]], [nodes[one[near] + 1]]
    for which in np.flatnonzero(ends - begins > 2):
        rows = slice(begins[which], ends[which])
        links = np.array(_spanning_links(ring, starts[which], prints[rows]), int).reshape(-1, 2)
        a.append(nodes[rows][links[:, 0]])
        b.append(nodes[rows][links[:, 1]])
    a, b = np.concatenate(a), np.concatenate(b)
    return pa.record_batch([np.maximum(a, b), np.minimum(a, b)], ["child", "parent"])


def near_links(nodes: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(child, parent) links between nodes (fingerprint, node) at most ``most_bits`` (1 to 14) apart."""
    ring = Ring(most_bits)

    def key(start: int, ranges: list[tuple[int, int]]) -> str:
        parts, at = [f"shiftleft({start}L, 60)"], 0
        for low, high in ranges:
            parts.append(f"shiftleft(shiftrightunsigned(fingerprint, {low}) & {(1 << high - low) - 1}L, {at})")
            at += high - low
        return " | ".join(parts)

    numbered = [f"({key(s, r)}) | shiftleft({i % 2}L, 59)" for i, (s, r) in enumerate(ring.keys())]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 3
        for batch in batches:
            columns = [np.concatenate((r, c.to_numpy())) for r, c in zip(rest, batch.columns)]
            # The last key may go on in the next batch.
            last = np.searchsorted(columns[0], columns[0][-1]) if len(columns[0]) else 0
            rest = [c[last:] for c in columns]
            if last:
                yield links([c[:last] for c in columns])
        if len(rest[0]):
            yield links(rest)

    def links(columns: list[np.ndarray]) -> pa.RecordBatch:
        keys, prints, ids = columns
        return _links_of_keys(ring, keys, prints.view(np.uint64), ids)

    return (
        nodes.select(F.explode(F.expr(f"array({', '.join(numbered)})")).alias("key"), "fingerprint", "node")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(find, "child long, parent long")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """(node, component): for every linked node the smallest one it reaches.

    ``links`` are (child, parent) with child > parent. Each round hangs a
    node's larger neighbours, then its parents, on the smallest node it sees,
    until every component is a star round its smallest node. Rounds are saved,
    and nothing but a count and a checksum goes to the driver.
    """

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("child", "parent"))).first())

    links = saved(links)
    now, before = state(links), None
    while now != before:
        both = links.union(links.select("parent", "child")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select(F.col("node").alias("seer"), F.least("node", "least").alias("least"))
        hung = both.where("other > node").join(least, F.col("node") == F.col("seer"))
        links = hung.select(F.col("other").alias("child"), F.col("least").alias("parent")).distinct()
        least = links.groupBy("child").agg(F.min("parent").alias("least")).withColumnRenamed("child", "seer")
        moved = links.join(least, F.col("child") == F.col("seer")).where("parent > least")
        links = saved(
            moved.select(F.col("parent").alias("child"), F.col("least").alias("parent"))
            .union(least.toDF("child", "parent"))
            .distinct()
        )
        now, before = state(links), now
    return links.toDF("node", "component")


def near_copy_groups(docs: DataFrame, width: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id): the group of each document, named by its smallest id.

    Missing and empty texts have fingerprint 0 and link like any other.
    Documents without an id get the group of their fingerprint, if it has one.
    """
    prints = fingerprints(docs, width)
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("node")))
    groups = components(near_links(nodes.where("node is not null"), most_bits))
    named = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with exactly one row of each group, the one with the smallest id.

    Rows without an id come after all others. Ids may repeat: groups are made of
    fingerprints here, and rows are told apart by id and text. Of rows that are
    equal in both, any one stays.
    """
    row = F.xxhash64("doc_id", "text")
    prints = fingerprints(docs, width, row.alias("row_hash"))
    nodes = saved(prints.select("fingerprint").distinct().withColumn("node", F.col("fingerprint")))
    groups = components(near_links(nodes, most_bits)).withColumnRenamed("node", "fingerprint")
    rows = saved(
        prints.groupBy("fingerprint", "doc_id", "row_hash")
        .agg(F.count(F.lit(1)).alias("times"))
        .join(groups, "fingerprint", "left")
        .select(F.coalesce("component", "fingerprint").alias("component"), "doc_id", "row_hash", "times")
    )
    in_order = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_hash")
    first = rows.groupBy("component").agg(F.min(in_order)["row_hash"].alias("first"), F.sum("times").alias("size"))
    # A large group's rows are dealt to several tasks, each with its own copy of the group's first.
    copies = first.where("size > 1").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))))
    members = saved(
        rows.withColumn("share", F.pmod("row_hash", F.lit(_SHARES)).cast("int")).join(copies, ["component", "share"]).select("row_hash", "times", F.expr("row_hash = first").alias("stays"))
    )
    apart = members.where("not stays or times > 1")
    repeated = members.where("stays and times > 1")
    once = docs.join(apart, row == apart["row_hash"], "left_anti")
    return once.union(docs.join(repeated, row == repeated["row_hash"], "left_semi").dropDuplicates(["doc_id", "text"]))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    return near_copy_groups(documents(spark, tables_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
