"""Stretches of a text that repeat a phrase over and over.

A run is a stretch of words with a smallest period (words that far apart are
identical) that no neighbouring word extends. Every run holds a copy of its
phrase that is the longest Lyndon word at its place, for one of the two
orders of words. So the runs of a text are found by going through its longest
Lyndon words and extending each in both directions. How far two places agree is
read in constant time from a suffix tree of the words: it is the depth of the
lowest common ancestor of two leaves, the least depth on the tree's Euler tour
between them. A second tree, of the reversed words, answers to the left.

Runs that repeat often enough show without a tree where they may lie: in them,
sequences of words come back within a period. Trees are built of those
stretches only, so that a text without repeats costs little more than reading it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The shortest run in words, and how often it repeats its phrase at least.
LEAST_WORDS = 24
LEAST_REPEATS = 3
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class SuffixTree:
    """Ukkonen's suffix tree of numbers from 1 on, to compare what starts at any two places."""

    def __init__(self, numbers: list[int]) -> None:
        # The closing 0 is found nowhere else and comes before all others.
        self.depths, self.leaves = self._tour(*self._build([*numbers, 0]))

    @staticmethod
    def _build(text: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
        """Edges (node x width + first number: child), and the text span that leads to each node."""
        size, width = len(text), max(text) + 1
        child: dict[int, int] = {}
        begin, end, link = [0], [0], [0]

        def node_for(first: int, last: int) -> int:
            begin.append(first)
            end.append(last)
            link.append(0)
            return len(begin) - 1

        node = edge = length = waiting = 0
        for at, number in enumerate(text):
            unlinked = 0
            waiting += 1
            while waiting:
                if not length:
                    edge = at
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = node_for(at, size)
                    link[unlinked], unlinked = node, 0
                else:
                    span = min(end[below], at + 1) - begin[below]
                    if length >= span:
                        edge, length, node = edge + span, length - span, below
                        continue
                    middle = begin[below] + length
                    if text[middle] == number:
                        link[unlinked] = node
                        length += 1
                        break
                    child[key] = split = node_for(begin[below], middle)
                    child[split * width + number] = node_for(at, size)
                    child[split * width + text[middle]] = below
                    begin[below] = middle
                    link[unlinked], unlinked = split, split
                link[0] = 0
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        return child, begin, end, width

    @staticmethod
    def _tour(child: dict[int, int], begin: list[int], end: list[int], width: int) -> tuple[np.ndarray, np.ndarray]:
        """The depth in words at every step of the Euler tour, and each suffix's step, in order of suffixes."""
        keys = np.fromiter(child, np.int64, len(child))
        order = np.argsort(keys)
        below = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
        borders = np.searchsorted(keys[order], np.arange(len(begin) + 1) * width).tolist()
        depth = [0] * len(begin)
        tour, leaves = [], []
        # A negative entry steps back to its node after a child.
        steps = [0]
        while steps:
            node = steps.pop()
            if node < 0:
                tour.append(depth[~node])
                continue
            first, last = borders[node], borders[node + 1]
            if first == last:
                leaves.append((node, len(tour)))
            own = depth[node]
            tour.append(own)
            for other in reversed(below[first:last]):
                depth[other] = own + end[other] - begin[other]
                steps += (~node, other)
        # Leaves were made in the order of their suffixes.
        return np.array(tour), np.array([step for _, step in sorted(leaves)])

    def agree(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """For how many words the text agrees from each pair of places on."""
        one, other = self.leaves[one], self.leaves[other]
        low, high = np.minimum(one, other), np.maximum(one, other) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        # Least depths of 1, 2, 4, .. steps; each level replaces the one before.
        least = self.depths
        for power in range(level.max(initial=-1) + 1):
            now = np.flatnonzero(level == power)
            found[now] = np.minimum(least[low[now]], least[high[now] - (1 << power)])
            least = np.minimum(least[: -(1 << power)], least[1 << power :])
        return found


def _next_smaller(ranks: list[int]) -> np.ndarray:
    """For each place the next one with a smaller rank, or the end."""
    found = [len(ranks)] * len(ranks)
    open_places: list[int] = []
    for at, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            found[open_places.pop()] = at
        open_places.append(at)
    return np.array(found)


def runs_of(numbers: np.ndarray, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> np.ndarray:
    """(start, length, period) of the runs in a sequence of numbers from 1 on, by start and period.

    ``repeats`` is 2 at least.
    """
    size = len(numbers)
    tree = SuffixTree(numbers.tolist())
    places = np.arange(size)
    one, other = [], []
    for ranks in (tree.leaves[:size], -tree.leaves[:size]):
        ends = _next_smaller(ranks.tolist())
        one.append(places[ends < size])
        other.append(ends[ends < size])
    one, other = np.concatenate(one), np.concatenate(other)
    right = tree.agree(one, other)
    # A run's first such word is followed by all the repeats but one.
    enough = right >= (repeats - 2) * (other - one) + 1
    one, other, right = one[enough], other[enough], right[enough]
    if not len(one):
        return np.empty((0, 3), np.int64)
    del tree
    left = SuffixTree(numbers[::-1].tolist()).agree(size - one, size - other)
    period, start = other - one, one - left
    length = other + right - start
    long = (length >= least) & (length >= repeats * period)
    return np.unique(np.stack((start, length, period), 1)[long], axis=0)


def stretches_with_repeats(numbers: np.ndarray, least: int, repeats: int) -> list[tuple[int, int]]:
    """Stretches outside which no run can lie.

    Words a period apart agree for ``least * (1 - 1 / repeats)`` words at least,
    so sequences of that length come back within a period all along a run.
    """
    width = math.ceil(least * (repeats - 1) / repeats)
    if len(numbers) < least:
        return []
    mixed = numbers.astype(np.uint64)
    hashes = np.zeros(len(numbers) - width + 1, np.uint64)
    for i in range(width):
        hashes = hashes * _FACTOR + mixed[i : i + len(hashes)]
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    place, again = order[:-1][same], order[1:][same]
    by_place = np.argsort(place)
    place, again = place[by_place], again[by_place]
    while len(place):
        reach = np.maximum.accumulate(again + width)
        begins = np.concatenate(([0], np.flatnonzero(place[1:] >= reach[:-1]) + 1))
        ends = np.append(begins[1:], len(place))
        low, high = place[begins], reach[ends - 1]
        # A sequence that comes back later than this isn't within any run of its stretch.
        near = (again - place) * repeats <= np.repeat(high - low, ends - begins)
        if near.all():
            return [(a, b) for a, b in zip(low.tolist(), high.tolist()) if b - a >= least]
        place, again = place[near], again[near]
    return []


def runs_in_words(words: list[bytes], least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> np.ndarray:
    """(start, length, period) of a text's runs, by start and period."""
    known = {word: number for number, word in enumerate(dict.fromkeys(words), 1)}
    numbers = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    found = [np.empty((0, 3), np.int64)]
    for low, high in stretches_with_repeats(numbers, least, repeats):
        own = np.unique(numbers[low:high], return_inverse=True)[1] + 1
        found.append(runs_of(own, least, repeats) + (low, 0, 0))
    return np.concatenate(found)


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not len(runs):
        return words
    covers = np.zeros(len(words) + 1, np.int64)
    np.add.at(covers, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covers, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(covers[:-1]) == 0)]


def find_runs(docs: DataFrame, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> DataFrame:
    """(doc_id, runs, collapsed): each document's runs, and its words with every phrase said once.

    A run has ``start`` (number of its first word, from 0), ``length`` and
    ``period`` in words. Words are split at ASCII white space; ``collapsed``
    joins them by one space. A missing or blank text has no runs and nothing
    to collapse. Repeated rows and rows without an id give a row each; other
    columns are not read.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, collapsed = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                runs = runs_in_words(words, least, repeats)
                found.append(runs)
                collapsed.append(b" ".join(without_repeats(words, runs)))
            borders = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            flat = pa.StructArray.from_arrays(list(np.concatenate(found).T.copy()), fields=list(run)) if found else pa.array([], run)
            columns = [batch.column(0), pa.ListArray.from_arrays(borders, flat), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.record_batch(columns, ["doc_id", "runs", "collapsed"])

    columns = StructType.fromDDL("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    schema = StructType([*docs.select("doc_id").schema, *columns])
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(find, schema)


def strongest_run(runs: str) -> Column:
    """The run that repeats its phrase most often, part of a phrase included; the first of equals."""

    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.get(F.col(runs), F.lit(0)), stronger)


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its strongest run, and digests of all runs and of the collapsed text."""
    best = F.col("best")
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find_runs(docs).withColumn("best", strongest_run("runs")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
