"""Finding benchmark items in training documents.

The test items are put into a BM25 index and every passage of every document
is a query against it. A score is given as a share of what the item scores
against itself, so one threshold serves all items. As in block-max WAND, the
postings of a passage's common terms are skipped at first: what these weigh at
most can't reach the threshold without one of the others. The others' highest
weights bound the score for each block of items, and only passages and blocks
that can reach the threshold are scored. All items above it are then verified
by the word shingles of their question and their answer that the document holds.

The index travels to the tasks and the documents stay where they are. A large
set of items is searched in several indexes, one after the other.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.corpus import documents, text_parts
from salesledger.sources.tables import read_table

# Every run of STRIDE words lies within one passage.
PASSAGE, STRIDE = 128, 64
SHINGLE_WORDS = 5
LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.8
# Bytes of test items in one index, which takes some ten times as much memory.
BYTES_PER_INDEX = 8_000_000
_BLOCK = 8
# Characters of a text that are searched at once.
_PART = 200_000
# Postings that are looked at together.
_POSTINGS = 1_000_000
# Longer lines aren't compared with items of fewer than five words.
_SHORT_LINE = 1_000
_K1, _B = 1.2, 0.75

# Scripts written without spaces, where each character counts as a word: Thai and
# Lao, Myanmar, Khmer, Japanese kana, and Chinese characters.
_ALONE = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD, _LONE_CHARACTER = re.compile(r"\w+"), re.compile(f"[{_ALONE}]")
_WORD_OR_CHARACTER = re.compile(rf"[^\W{_ALONE}]+|[{_ALONE}]")
_SPACE = re.compile(r"\s")


def words_of(text: str) -> list[str]:
    # Most texts have no such script, and the simple pattern is much faster.
    simple = text.isascii() or not _LONE_CHARACTER.search(text)
    return (_WORD if simple else _WORD_OR_CHARACTER).findall(text.lower())


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; a shorter text is one run."""
    return {tuple(words[i : i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))} if words else set()


@dataclass
class Item:
    """A test item: the shingles of its question and of its answer, which may be missing."""

    key: str | None
    question: set[tuple[str, ...]]
    answer: set[tuple[str, ...]]


class Postings:
    """Per term the places (items or blocks) it occurs in and its weight there."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.ends = np.cumsum([0] + [len(places) for places, _ in rows])
        self.places = np.concatenate([np.empty(0, int)] + [places for places, _ in rows])
        self.weights = np.concatenate([np.empty(0)] + [weights for _, weights in rows])

    def counts(self, terms: np.ndarray) -> np.ndarray:
        return self.ends[terms + 1] - self.ends[terms]

    def of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The postings of all ``terms``: which of them, place and weight."""
        lengths = self.counts(terms)
        which = np.repeat(np.arange(len(terms)), lengths)
        at = np.arange(len(which)) + (self.ends[terms] - (np.cumsum(lengths) - lengths))[which]
        return which, self.places[at], self.weights[at]


class ItemIndex:
    """BM25 postings of pieces of test items, with the highest weights per term and per block."""

    def __init__(self, texts: list[tuple[str | None, str, str]]) -> None:
        """``texts`` are (key, question, answer). Items of fewer than five words are only looked for as whole lines."""
        self.short: dict[tuple[str, ...], list[str | None]] = defaultdict(list)
        self.items: list[Item] = []
        self.item_of: list[int] = []
        pieces: list[list[str]] = []
        for key, question, answer in texts:
            words = words_of(f"{question} {answer}")
            if len(words) < SHINGLE_WORDS:
                if words:
                    self.short[tuple(words)].append(key)
                continue
            parts = -(-len(words) // STRIDE)
            for n in range(parts):
                pieces.append(words[len(words) * n // parts : len(words) * (n + 1) // parts])
                self.item_of.append(len(self.items))
            self.items.append(Item(key, shingles(words_of(question)), shingles(words_of(answer))))
        self._weigh(pieces)

    def _weigh(self, pieces: list[list[str]]) -> None:
        found = defaultdict(list)
        pieces_with = Counter(w for p in pieces for w in set(p))
        average = sum(map(len, pieces)) / max(len(pieces), 1)
        for number, piece in enumerate(pieces):
            weights = {}
            for word, n in Counter(piece).items():
                rarity = math.log(1 + (len(pieces) - pieces_with[word] + 0.5) / (pieces_with[word] + 0.5))
                weights[word] = rarity * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * len(piece) / average))
            whole = sum(weights.values())
            for word, weight in weights.items():
                found[word].append((number, weight / whole))
        self.terms = {word: n for n, word in enumerate(found)}
        pieces, blocks = [], []
        for postings in found.values():
            places, weights = np.array([p for p, _ in postings]), np.array([w for _, w in postings])
            starts = np.flatnonzero(np.diff(places // _BLOCK, prepend=-1))
            pieces.append((places, weights))
            blocks.append((places[starts] // _BLOCK, np.maximum.reduceat(weights, starts)))
        self.pieces, self.blocks = Postings(pieces), Postings(blocks)
        self.highest = np.array([weights.max() for _, weights in pieces])

    def search(self, words: list[str], least: float) -> Iterator[tuple[int, int, float]]:
        """(passage, piece, score) of every passage of ``words`` that scores at least ``least`` against a piece.

        Passage n starts at word n * STRIDE.
        """
        unknown = len(self.terms)
        terms = np.fromiter(map(self.terms.get, words, repeat(unknown)), np.int64, len(words))
        at = np.flatnonzero(terms < unknown)
        last = max(len(words) - STRIDE - 1, 0) // STRIDE
        stride = at // STRIDE
        # A word lies in the passage that starts in its stride and in the one before.
        inside = np.concatenate((np.minimum(stride, last), np.maximum(stride - 1, 0)))
        passages, terms = np.divmod(np.unique(inside * unknown + np.tile(terms[at], 2)), max(unknown, 1))
        # Sums in another order differ in the last bits.
        promising = np.bincount(passages, self.highest[terms], 1)[passages] >= least - 1e-9
        passages, terms = passages[promising], terms[promising]
        if not len(terms):
            return
        # Passages stay whole, as many at a time as have a bounded number of postings.
        begins = np.flatnonzero(np.diff(passages, prepend=-1))
        group = np.cumsum(self.pieces.counts(terms))[begins] // _POSTINGS
        for first, end in pairwise([*begins[np.flatnonzero(np.diff(group, prepend=-1))], len(terms)]):
            yield from self._score(passages[first:end], terms[first:end], least)

    def _score(self, passages: np.ndarray, terms: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
        """Results for passages given by their distinct terms, in order of passages."""
        start, count = passages[0], len(self.item_of) // _BLOCK + 1
        passages = passages - start
        highest = self.highest[terms]
        # A passage's common terms stay below the threshold even together.
        common = highest < least / (2 * PASSAGE)
        slack = np.bincount(passages, highest * common, passages[-1] + 1)
        which, blocks, weights = self.blocks.of(terms[~common])
        bounds = np.bincount(passages[~common][which] * count + blocks, weights, len(slack) * count)
        can_reach = (bounds > 0) & (bounds + np.repeat(slack, count) >= least - 1e-9)
        hopeful = can_reach.reshape(-1, count).any(axis=1)[passages]
        passages, terms = passages[hopeful], terms[hopeful]
        which, pieces, weights = self.pieces.of(terms)
        scored = can_reach[passages[which] * count + pieces // _BLOCK]
        pairs, which = np.unique((passages[which] * len(self.item_of) + pieces)[scored], return_inverse=True)
        scores = np.bincount(which, weights[scored], len(pairs))
        for n in np.flatnonzero(scores >= least):
            passage, piece = divmod(int(pairs[n]), len(self.item_of))
            yield passage + int(start), piece, float(scores[n])

    def leaks(self, text: str, least_score: float, least_overlap: float) -> list[tuple[str, float, float, float | None]]:
        """(item, score, question overlap, answer overlap) of the items that a document holds."""
        best: dict[int, float] = {}
        held: dict[int, set[tuple[str, ...]]] = defaultdict(set)
        carried: list[str] = []
        for part in text_parts(text, _SPACE, _PART):
            words = carried + words_of(part)
            carried = words[-STRIDE:]
            for passage, piece, score in self.search(words, least_score):
                item = self.item_of[piece]
                best[item] = max(best.get(item, 0.0), score)
                held[item] |= shingles(words[passage * STRIDE : passage * STRIDE + PASSAGE])
        found = []
        if self.short:
            lines = {tuple(words_of(line)) for line in text.split("\n") if len(line) <= _SHORT_LINE}
            found += [(key, 1.0, 1.0, None) for words in lines & self.short.keys() for key in self.short[words]]
        for number, score in best.items():
            item = self.items[number]
            question, answer = (overlap(part, held[number]) for part in (item.question, item.answer))
            if min(o for o in (question, answer) if o is not None) >= least_overlap:
                found.append((item.key, score, question, answer))
        return found


def overlap(part: set[tuple[str, ...]], held: set[tuple[str, ...]]) -> float | None:
    """The share of a question's or answer's shingles that a passage holds; shorter ones may lie anywhere in it."""
    if not part:
        return None
    length = len(next(iter(part)))
    if length < SHINGLE_WORDS:
        held = {h[i : i + length] for h in held for i in range(len(h) - length + 1)}
    return len(part & held) / len(part)


_LEAKS = "array<struct<item: string, score: double, question_overlap: double, answer_overlap: double>>"


def leaks_of(index: ItemIndex, text: Column, least_score: float, least_overlap: float) -> Column:
    @F.pandas_udf(_LEAKS)
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("item", "score", "question_overlap", "answer_overlap")
        for batch in texts:
            found = (index.leaks(t or "", least_score, least_overlap) for t in batch)
            yield pd.Series([[dict(zip(names, leak)) for leak in leaks] for leaks in found], dtype=object)

    return find(text)


def item_indexes(items: DataFrame, per_index: int = BYTES_PER_INDEX) -> Iterator[ItemIndex]:
    """Indexes of the test items (item_id, text), each of about ``per_index`` bytes of text.

    What follows the last question mark of an item is its answer.
    """
    usable = items.where("text is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    count = -(-(usable.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // per_index)
    for part in range(count):
        rows = usable.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == part).distinct().collect()
        texts = []
        for item, text in sorted(map(tuple, rows), key=lambda row: (row[0] or "", row[1])):
            question, mark, answer = text.rpartition("?")
            texts.append((item, question, answer) if mark and words_of(question) else (item, text, ""))
        yield ItemIndex(texts)


def find_leaks(
    docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE, least_overlap: float = LEAST_OVERLAP
) -> DataFrame:
    """One row per document of ``docs`` and test item in it: doc_id, item_id, score and both overlaps.

    Missing and empty texts hold nothing. Repeated documents give a row each
    time; of items with equal id and text one counts. An item without an id is
    found like any other. One without an answer has no answer overlap. Items of
    fewer than five words are found where a line says the same and nothing else.
    """
    columns = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
    item_type = items.schema["item_id"].dataType
    found = [
        docs.select("doc_id", F.inline(leaks_of(index, F.col("text"), least_score, least_overlap)))
        .withColumn("item_id", F.col("item").cast(item_type))
        .select(*columns)
        for index in item_indexes(items)
    ]
    if not found:
        nothing = docs.where("false").select("doc_id", F.lit(None).cast(item_type).alias("item_id"))
        return nothing.select("*", *[F.lit(None).cast("double").alias(c) for c in columns[2:]])
    return reduce(DataFrame.union, found)


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a test item. Texts are not moved between tasks."""
    for index in item_indexes(items):
        docs = docs.where(F.size(leaks_of(index, docs["text"], LEAST_SCORE, LEAST_OVERLAP)) == 0)
    return docs


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items found in the documents."""
    return find_leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
