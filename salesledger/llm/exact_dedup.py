"""Exact de-duplication by an index of live text digests.

Texts are equal when their SHA-256 without ASCII white space is. Digests are
dealt over tasks; each task keeps a cuckoo filter of the digests it has seen,
which says at once that a text is new. A hit is verified against the full
digests stored in the same buckets, so a filter's false alarm never merges
texts. Digests can be withdrawn, and a full filter is rebuilt at twice the
size from the stored digests. Digests arrive in order, so a task needs an index
of only a stretch of them at a time, whatever the size of its partition.

Copies are first merged within slices of the documents, so that a text which a
third of all rows repeat reaches its index as a few rows.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.corpus import ASCII_SPACE, documents
from salesledger.session import saved

SLICES = 64
# Digests that an index holds before a task goes on with an empty one, about 80 MB.
MOST_KEYS = 200_000
_SLOTS = 4
_MOST_MOVES = 200


class CuckooIndex:
    """Digests in buckets of four slots, found by a 16-bit fingerprint, each stored with a value."""

    def __init__(self, buckets: int = 1_024) -> None:
        self._clear(buckets)
        self.size = 0

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.fingerprints = array("H", bytes(2 * buckets * _SLOTS))
        self.entries: list[tuple[bytes, list] | None] = [None] * (buckets * _SLOTS)

    def __len__(self) -> int:
        return self.size

    def items(self) -> Iterator[tuple[bytes, list]]:
        return filter(None, self.entries)

    def _places(self, key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[:2], "little") or 1
        first = int.from_bytes(key[2:10], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def _slot(self, key: bytes) -> int | None:
        """The slot of a stored key. Only slots with its fingerprint are compared in full."""
        mark, *buckets = self._places(key)
        for bucket in buckets:
            for slot in range(bucket * _SLOTS, (bucket + 1) * _SLOTS):
                if self.fingerprints[slot] == mark and self.entries[slot][0] == key:
                    return slot
        return None

    def get(self, key: bytes) -> list | None:
        slot = self._slot(key)
        return None if slot is None else self.entries[slot][1]

    def insert(self, key: bytes, value: list) -> None:
        """Stores a key that the index doesn't hold."""
        self.size += 1
        if homeless := self._place((key, value)):
            self._grow(homeless)

    def delete(self, key: bytes) -> bool:
        slot = self._slot(key)
        if slot is None:
            return False
        self.fingerprints[slot], self.entries[slot] = 0, None
        self.size -= 1
        return True

    def _put(self, bucket: int, mark: int, entry: tuple[bytes, list]) -> bool:
        for slot in range(bucket * _SLOTS, (bucket + 1) * _SLOTS):
            if not self.fingerprints[slot]:
                self.fingerprints[slot], self.entries[slot] = mark, entry
                return True
        return False

    def _place(self, entry: tuple[bytes, list]) -> tuple[bytes, list] | None:
        """Stores an entry, moving others to their second bucket; the one left without a slot, if any."""
        mark, bucket, second = self._places(entry[0])
        if self._put(bucket, mark, entry) or self._put(second, mark, entry):
            return None
        for move in range(_MOST_MOVES):
            slot = bucket * _SLOTS + move % _SLOTS
            mark, self.fingerprints[slot] = self.fingerprints[slot], mark
            entry, self.entries[slot] = self.entries[slot], entry
            bucket = self._other(bucket, mark)
            if self._put(bucket, mark, entry):
                return None
        return entry

    def _grow(self, homeless: tuple[bytes, list]) -> None:
        """Twice the buckets, or more if need be, filled again from the stored keys."""
        stored = [*self.items(), homeless]
        size = 2 * (self.mask + 1)
        self._clear(size)
        while any(map(self._place, stored)):
            size *= 2
            self._clear(size)


def digest(text: str = "text") -> Column:
    """SHA-256 of the text without ASCII white space; a missing text counts as empty."""
    bare = reduce(lambda t, c: F.replace(t, F.lit(c)), ASCII_SPACE, F.coalesce(F.col(text), F.lit("")))
    return F.unhex(F.sha2(bare, 256))


_LIVE = "digest binary, keep_id long, group_size long"


def _live_rows(index: CuckooIndex) -> Iterator[pa.RecordBatch]:
    live = index.items()
    while part := list(islice(live, 10_000)):
        yield pa.record_batch(
            [
                pa.array([k for k, _ in part], pa.binary()),
                pa.array([v[1][3] for _, v in part], pa.int64()),
                pa.array([v[0] for _, v in part], pa.int64()),
            ],
            ["digest", "keep_id", "group_size"],
        )


def _index_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The live digests of rows sorted by digest. A full index is handed on at the next new digest."""
    index, last = CuckooIndex(), None
    for batch in batches:
        for key, withdrawn, copies, rank in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if key != last and len(index) >= MOST_KEYS:
                yield from _live_rows(index)
                index = CuckooIndex()
            last = key
            if withdrawn:
                index.delete(key)
                continue
            known = index.get(key)
            best = (rank["shorter"], rank["no_id"], rank["doc_id"] or 0, rank["doc_id"])
            if known is None:
                index.insert(key, [copies, best])
            else:
                known[0] += copies
                known[1] = min(known[1], best)
    yield from _live_rows(index)


def live_digests(rows: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """Per distinct text of ``rows`` (digest, code_points, doc_id): the document to keep and the copies.

    The longest original text stays, then the smallest id. ``withdrawn``
    (digest) lists texts to take out of the index again.
    """
    rank = F.struct(
        (-F.col("code_points")).alias("shorter"),
        F.col("doc_id").isNull().alias("no_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
    )
    merged = (
        rows.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min(rank).alias("best"))
        .select("digest", F.lit(False).alias("withdrawn"), "copies", "best")
    )
    if withdrawn is not None:
        blank = F.lit(None).cast(merged.schema["best"].dataType)
        merged = merged.union(withdrawn.select("digest", F.lit(True), F.lit(0).cast("long"), blank))
    # A digest's withdrawal comes after all its copies.
    in_order = merged.repartition("digest").sortWithinPartitions("digest", "withdrawn")
    return in_order.mapInArrow(_index_digests, _LIVE)


def digest_rows(docs: DataFrame) -> DataFrame:
    length = F.coalesce(F.length("text"), F.lit(0)).alias("code_points")
    return saved(docs.select("doc_id", digest().alias("digest"), length))


def find_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the document that stays of its equal texts, and how many they are.

    Missing and empty texts are equal. Repeated rows count as copies, and all
    rows with the id that stays are ``kept``. An empty table gives an empty result.
    """
    rows = digest_rows(documents(spark, tables_dir))
    return rows.join(live_digests(rows), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
