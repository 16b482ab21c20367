"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components become integers first, so every sum and distance is exact. The
nearest entry is found without comparing all of them. For each dimension the
entries' coordinates are sorted, and for every prefix of that order a 64-bit
mask tells which entries it holds. The distance to some entry near by is a radius
that the nearest one can't exceed. In each dimension it cuts a range out of the
sorted coordinates, whose entries are the difference of two prefix masks. What
all dimensions' masks have in common is compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesledger.llm.corpus import broadcast_if_counted_small
from salesledger.session import saved
from salesledger.sources.tables import read_table

PARTS = 16
# Entries of each part's codebook: one bit of a mask for each.
ENTRIES = 64
ROUNDS = 2
# A component x becomes floor(SCALE * x).
SCALE = 256
# Larger integers could overflow the sums of their squares.
_LARGEST = 1 << 24


class Codebook:
    """The entries of one part, sorted in every dimension."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        order = np.argsort(entries, axis=0)
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.uint64(1) << order.astype(np.uint64)
        self.prefixes = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        self.prefixes[1:] = np.bitwise_or.accumulate(bits, axis=0)
        self.order = order

    def _distances(self, vectors: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return ((vectors - self.entries[numbers]) ** 2).sum(axis=1)

    def candidates(self, vectors: np.ndarray) -> np.ndarray:
        """A mask for each vector, of all entries that may be its nearest."""
        width, last = vectors.shape[1], len(self.entries) - 1
        squares = np.full(len(vectors), np.iinfo(np.int64).max)
        for d in range(width):
            beside = np.searchsorted(self.sorted[:, d], vectors[:, d]).clip(max=last)
            squares = np.minimum(squares, self._distances(vectors, self.order[beside, d]))
        radius = np.ceil(np.sqrt(squares)).astype(np.int64)
        masks = np.full(len(vectors), np.iinfo(np.uint64).max)
        for d in range(width):
            low = np.searchsorted(self.sorted[:, d], vectors[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], vectors[:, d] + radius, "right")
            masks &= self.prefixes[high, d] ^ self.prefixes[low, d]
        return masks

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest entry, the first of equals, and its squared distance."""
        masks = self.candidates(vectors)
        best = np.zeros(len(vectors), np.int64)
        least = np.full(len(vectors), np.iinfo(np.int64).max)
        rows = np.arange(len(vectors))
        while len(rows):
            rest = masks[rows] - np.uint64(1)
            numbers = np.bitwise_count(~masks[rows] & rest).astype(np.int64)
            squares = self._distances(vectors[rows], numbers)
            nearer = squares < least[rows]
            best[rows[nearer]], least[rows[nearer]] = numbers[nearer], squares[nearer]
            masks[rows] &= rest
            rows = rows[masks[rows] != 0]
        return best, least


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is there and has finite components only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False)))


def _integers(column: pa.Array, width: int, parts: int) -> np.ndarray:
    """Vectors as integers, by part; short ones end in zeros."""
    lengths = column.value_lengths().to_numpy()
    found = np.zeros((len(column), width), np.int64)
    scaled = np.floor(column.flatten().to_numpy().astype(np.float64) * SCALE)
    if np.abs(scaled).max(initial=0) > _LARGEST:
        raise ValueError(f"vectors need components within {_LARGEST // SCALE} of zero")
    found[np.arange(width) < lengths[:, None]] = scaled
    return found.reshape(len(column), parts, width // parts)


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries have moved to the mean of the parts nearest to them, rounded down."""
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(book) for book in codebooks]
        count, total = np.zeros((parts, entries, 1), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            own = _integers(batch.column(0), parts * width, parts)
            for part, book in enumerate(books):
                numbers, _ = book.nearest(own[:, part])
                np.add.at(count[part], numbers, 1)
                np.add.at(total[part], numbers, own[:, part])
        used = np.flatnonzero(np.broadcast_to(count, total.shape))
        columns = [used, total.reshape(-1)[used], np.broadcast_to(count, total.shape).reshape(-1)[used]]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["place", "total", "count"])

    # One row for each component of the codebooks at most.
    found = vectors.select("embedding").mapInArrow(sums, "place long, total long, count long")
    moved = codebooks.reshape(-1).copy()
    for row in found.groupBy("place").agg(F.sum("total").alias("total"), F.sum("count").alias("times")).collect():
        moved[row["place"]] = row["total"] // row["times"]
    return moved.reshape(codebooks.shape)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for (vec_id, embedding), learned from all vectors.

    They start as the parts of the vectors with the smallest ids. With fewer
    vectors than ``entries`` (64 at most) the codebooks are smaller. Vectors of
    different length are filled up with zeros.
    """
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-longest // parts) * parts
    first = vectors.select("vec_id", F.col("embedding").cast("array<double>")).orderBy("vec_id", "embedding").limit(entries)
    rows = pa.array([r["embedding"] for r in first.collect()], pa.list_(pa.float64()))
    codebooks = _integers(rows, width, parts).transpose(1, 0, 2)
    for _ in range(rounds if len(rows) else 0):
        codebooks = _moved(vectors, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with ``code`` and ``error`` in the place of ``embedding``.

    The code has two hex digits for each part; the error is the squared
    distance between the integer vector and the entries that its code names.
    """
    parts, _, width = codebooks.shape
    kept = vectors.drop("embedding").schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(book) for book in codebooks]
        for batch in batches:
            own = _integers(batch.column(0), parts * width, parts)
            numbers, squares = zip(*(book.nearest(own[:, part]) for part, book in enumerate(books)))
            codes = [row.tobytes().hex() for row in np.stack(numbers, 1).astype(np.uint8)]
            columns = [*batch.columns[1:], pa.array(codes, pa.string()), pa.array(np.sum(squares, axis=0))]
            yield pa.record_batch(columns, [*kept.names, "code", "error"])

    schema = StructType([*kept, *StructType.fromDDL("code string, error long")])
    return vectors.select("embedding", *kept.names).mapInArrow(encode, schema)


def codebook_digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every whole vector of ``embeddings``, with its error and the error of all vectors of its label.

    Vectors that are missing, or hold a missing or infinite component, have no
    row. Rows without a label count as one label; repeated rows each count.
    """
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding"))
    codebooks = learn_codebooks(vectors)
    coded = saved(encode_vectors(vectors, codebooks))
    totals = saved(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    return coded.join(broadcast_if_counted_small(totals), F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
