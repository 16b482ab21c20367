"""Passages that several documents share, by a sparse suffix array over all texts.

Only suffixes at content-selected places take part: in every stretch of WINDOW
runs of RUN words, the run with the smallest hash. Equal passages select equal
places, and one of the least length holds at least one. Of these, places whose
run no other document has are dropped by hash; what is left is sorted by the
words that follow, and suffixes that begin with the same run are compared with
each other. A match is extended to the left and right of its place, and the
matches of a document are joined into passages.

Where a run stands in more places than can be compared in pairs, as in a notice
that many documents end with, every stretch of the least length whose smallest
run it is gets a hash of its own, and those that another document has are
looked up. So each shared stretch is found in one of the two ways.

The words around a place travel as 32-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesledger.llm.corpus import documents
from salesledger.session import saved

LEAST_WORDS = 50
RUN = 16
WINDOW = LEAST_WORDS - RUN + 1
# Places of one run up to which all their suffixes are compared.
MOST_COMPARED = 32
# Upper bound of the runs that are looked up without a shuffle.
MOST_FREQUENT = 10_000
_BEFORE = LEAST_WORDS - RUN
# Runs that together hold all words of a stretch of the least length.
_COVERING = (*range(0, LEAST_WORDS - RUN, RUN), LEAST_WORDS - RUN)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words between ASCII white space."""
    from xxhash import xxh3_64_intdigest

    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``size`` neighbouring values."""
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = pick(values[:-step], values[step:])
        covered += step
    return values


def run_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each RUN consecutive words, mixed so that its order is random."""
    total = np.zeros(max(len(words) - RUN + 1, 0), np.uint64)
    for n in range(RUN if len(total) else 0):
        total = total * _FACTOR + words[n : n + len(total)]
    return (total ^ total >> np.uint64(31)) * _FACTOR


def selected_places(runs: np.ndarray) -> np.ndarray:
    """Places whose run is the smallest of some WINDOW neighbouring runs; a short text is one window.

    Inside a stretch of equal runs, as of one word repeated, only the ends count.
    """
    if not len(runs):
        return np.empty(0, np.int64)
    size = min(WINDOW, len(runs))
    least = _slide(runs, size, np.minimum)
    edge = np.zeros(size - 1, np.uint64)
    chosen = runs <= _slide(np.concatenate((edge, least, edge)), size, np.maximum)
    chosen[1:-1] &= (runs[1:-1] != runs[:-2]) | (runs[1:-1] != runs[2:])
    return np.flatnonzero(chosen)


def _find_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, rows, places = [], [], []
        for row, text in enumerate(batch.column("text")):
            runs = run_hashes(word_hashes(text.as_py() or b""))
            at = selected_places(runs)
            hashes.append(runs[at].view(np.int64))
            rows.append(np.full(len(at), row))
            places.append(at.astype(np.int32))
        if rows:
            version = batch.column("version").take(pa.array(np.concatenate(rows)))
            found = [pa.array(np.concatenate(hashes)), pa.array(np.concatenate(places))]
            yield pa.record_batch([version, *found], ["version", "run", "place"])


def _stretches(runs: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of the stretches of LEAST_WORDS words whose smallest run is in ``common``.

    Those that start at neighbouring words are in one array; the first result
    is where each array starts.
    """
    if len(runs) < WINDOW or not len(common):
        return np.empty(0, np.int64), []
    at = np.flatnonzero(np.isin(_slide(runs, WINDOW, np.minimum), common))
    hashes = np.zeros(len(at), np.uint64)
    for offset in _COVERING:
        hashes = hashes * _FACTOR + runs[at + offset]
    borders = np.flatnonzero(np.diff(at) > 1) + 1
    return at[np.concatenate(([0], borders))[: len(at)]], np.split(hashes.view(np.int64), borders) if len(at) else []


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each place its run, the words after that, and the words before it from the nearest on.

    For the text's common runs there are rows with the hashes of ``stretches`` instead.
    """
    for batch in batches:
        for row in range(batch.num_rows):
            places = np.array(batch.column("places")[row].as_py(), int)
            common = np.array(batch.column("common")[row].as_py(), np.int64).view(np.uint64)
            words = word_hashes(batch.column("text")[row].as_py())
            runs = run_hashes(words)
            # Beyond the text's ends stand values that match no other text's.
            ends = np.random.default_rng(batch.column("version")[row].as_py() & 0xFFFFFFFF)
            around = ends.integers(0, 1 << 32, len(words) + _BEFORE + LEAST_WORDS, np.uint32)
            around[_BEFORE : _BEFORE + len(words)] = words
            after = around[places[:, None] + _BEFORE + np.arange(RUN, LEAST_WORDS)]
            before = around[places[:, None] + _BEFORE - 1 - np.arange(_BEFORE)]
            starts, stretches = _stretches(runs, common)
            more = [None] * len(starts)
            ids = batch.slice(row, 1).select(["doc_id", "version"]).take(pa.array(np.zeros(len(places) + len(starts), int)))
            columns = [
                pa.array(np.concatenate((places, starts)).astype(np.int32)),
                pa.array(runs[places].view(np.int64).tolist() + more, pa.int64()),
                *(pa.array([x.tobytes() for x in part] + more, pa.binary()) for part in (after, before)),
                pa.array([None] * len(places) + stretches, pa.list_(pa.int64())),
            ]
            yield pa.record_batch([*ids.columns, *columns], ["doc_id", "version", "place", "run", "after", "before", "stretches"])


def _equal_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words two rows have in common from their start."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def _matches(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The most words before and after each place that are part of a match of the least length.

    All places of a run are compared; they stand together.
    """
    after, before = (
        np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint32).reshape(rows.num_rows, -1) for c in ("after", "before")
    )
    version, run = rows.column("version").to_numpy(), rows.column("run").to_numpy()
    left, right = np.zeros((2, rows.num_rows), np.int64)
    for distance in range(1, rows.num_rows):
        same_run = run[:-distance] == run[distance:]
        if not same_run.any():
            break
        one = np.flatnonzero(same_run & (version[:-distance] != version[distance:]))
        other = one + distance
        ahead = _equal_words(after[one], after[other]) + RUN
        behind = _equal_words(before[one], before[other])
        good = ahead + behind >= LEAST_WORDS
        for own in (one, other):
            left[own] = np.maximum(left[own], behind * good)
            right[own] = np.maximum(right[own], ahead * good)
    return left, right


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The matched words round each place; the rows are sorted by run."""

    def matched(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        left, right = _matches(rows)
        hit = np.flatnonzero(right)
        place = rows.column("place").to_numpy()[hit]
        ids = rows.select(["doc_id", "version"]).take(pa.array(hit))
        spans = [pa.array((place + x).astype(np.int32)) for x in (-left[hit], right[hit])]
        yield from pa.table([*ids.columns, *spans], ["doc_id", "version", "start", "end"]).to_batches()

    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        # The last run may go on in the next batch.
        run = rows.column("run").to_numpy()
        last = int(np.searchsorted(run, run[-1]))
        rest = rows.slice(last)
        if last:
            yield from matched(rows.slice(0, last))
    if rest is not None:
        yield from matched(rest)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end) of each stretch of 50 words or more that another document has as well.

    ``start`` and ``end`` count words between ASCII white space; a passage has
    the words from ``start`` up to ``end``. All documents that share a passage
    are listed, each with its own place. Repeats within one text, and rows with
    equal texts and ids, are no repeats across documents. Missing, empty and
    shorter texts have none. Of a long stretch of one word repeated on the
    spot only the ends are covered.
    """
    texts = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("version"), F.col("text").cast("binary").alias("text")
    ).where("text is not null")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    key = f"doc_id {id_type}, version long"
    places = saved(texts.select("version", "text").mapInArrow(_find_places, "version long, run long, place int"))
    few = F.col("times") <= MOST_COMPARED
    wanted = (
        shared_places(places)
        .groupBy("version")
        .agg(F.collect_set(F.when(few, F.col("place"))).alias("places"), F.collect_set(F.when(~few, F.col("run"))).alias("common"))
    )
    suffix = f"{key}, place int, run long, after binary, before binary, stretches array<long>"
    suffixes = saved(texts.join(wanted.hint("shuffle_hash"), "version").mapInArrow(_suffixes, suffix))
    compared = (
        suffixes.where("run is not null")
        .drop("stretches")
        .repartitionByRange("run")
        .sortWithinPartitions("run", "after", "before", "version", "place")
        .mapInArrow(_compare, f"{key}, start int, end int")
    )
    stretches = (
        suffixes.where("run is null")
        .select("doc_id", "version", "place", F.posexplode("stretches").alias("nth", "run"))
        .select("doc_id", "version", "run", (F.col("place") + F.col("nth")).alias("start"))
    )
    looked_up = shared_places(stretches).select("doc_id", "version", "start", (F.col("start") + LEAST_WORDS).alias("end"))
    return joined_spans(compared.union(looked_up))


def shared_places(places: DataFrame) -> DataFrame:
    """The rows of ``places`` whose run another document has, too, and how many ``times`` the run occurs.

    Runs with more than a 10,000th of all places, which can't be 10,000, are
    looked up without a shuffle; so a run that most documents share burdens no
    single task.
    """
    runs = saved(
        places.groupBy("run")
        .agg(F.min("version").alias("low"), F.max("version").alias("high"), F.count(F.lit(1)).alias("times"))
        .where("low != high")
        .select("run", "times")
    )
    frequent = F.col("times") > places.count() / MOST_FREQUENT
    common, others = F.broadcast(runs.where(frequent)), runs.where(~frequent)
    rare = places.join(common, "run", "left_anti").join(others, "run")
    return places.join(common, "run").union(rare)


def joined_spans(spans: DataFrame) -> DataFrame:
    """Overlapping and touching spans of a document (doc_id, version) as one."""
    in_order = Window.partitionBy("version").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") <= F.col("reached"), 0).otherwise(1)
    return (
        spans.withColumn("reached", reached)
        .withColumn("number", F.sum(begins).over(in_order))
        .groupBy("doc_id", "version", "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("doc_id", "start", "end")
    )


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages that documents share with others, with their length in words."""
    found = repeated_passages(documents(spark, tables_dir))
    return found.withColumn("n_words", F.col("end") - F.col("start"))
