"""A quality classifier: random-indexing word vectors, pooled per text, and a small network.

Each word of the vocabulary has a sparse random vector. A word's own vector is
the sum of its neighbours' random vectors over the sample texts, so words in
like surroundings get like vectors. Words outside the vocabulary share the
vector of their shape, and a word repeated on the spot counts as a word of its
own. A text is the mean of its words' vectors; a two-layer network turns it
into a probability, whose temperature is set on texts the network didn't see.
"""

from __future__ import annotations

import operator
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.corpus import documents, text_parts
from salesledger.sources.tables import read_table

# Labelled texts that the model is made from; longer ones aren't drawn.
SAMPLE = 4_000
LONGEST_SAMPLE_BYTES = 200_000
DIMENSIONS = 64
ACCEPTED_FROM = 0.3
# Less frequent words of the sample have the vector of their shape.
LEAST_TEXTS = 5
MOST_WORDS = 20_000
_NONZERO = 8
_WINDOW = 2
_HIDDEN = 32
_STEPS = 400
# A short text is drawn toward the average text by so many words.
_AVERAGE_WORDS = 5

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_SPACE = re.compile(r"\s")
_SHAPES = ("symbols", "digits", "capitals", "capitalised", "letters", "mixed")
_REPEATED = "repeated"


def shape(word: str) -> str:
    if not word[0].isalnum():
        return "symbols"
    if word.isdigit():
        return "digits"
    if len(word) > 1 and word.isupper():
        return "capitals"
    if word[0].isupper():
        return "capitalised"
    return "letters" if word.isalpha() else "mixed"


@dataclass
class WordVectors:
    numbers: dict[str, int]
    special: dict[str, int]
    vectors: np.ndarray
    average: np.ndarray

    def pooled(self, text: str) -> np.ndarray:
        total, count = _AVERAGE_WORDS * self.average, _AVERAGE_WORDS
        for part in text_parts(text, _SPACE):
            numbers = word_numbers(_TOKEN.findall(part), self.numbers, self.special)
            total = total + self.vectors[numbers].sum(axis=0)
            count += len(numbers)
        return total / count


def word_numbers(words: list[str], numbers: dict[str, int], special: dict[str, int]) -> np.ndarray:
    found = np.fromiter((numbers[w] if w in numbers else special[shape(w)] for w in words), np.int64, len(words))
    again = np.fromiter(map(operator.eq, words, words[1:]), bool, max(len(words) - 1, 0))
    found[1:][again] = special[_REPEATED]
    return found


def index_words(texts: list[str], seed: int = 1) -> WordVectors:
    """Random-indexing vectors from the words up to two places away in ``texts``."""
    texts_with = Counter(w for text in texts for w in set(_TOKEN.findall(text)))
    known = [w for w, n in sorted(texts_with.items(), key=lambda x: (-x[1], x[0])) if n >= LEAST_TEXTS][:MOST_WORDS]
    numbers = {w: n for n, w in enumerate(known)}
    special = {s: len(known) + n for n, s in enumerate((*_SHAPES, _REPEATED))}
    size = len(numbers) + len(special)
    random = np.random.default_rng(seed)
    places = random.integers(0, DIMENSIONS, (size, _NONZERO))
    signs = random.choice([-1.0, 1.0], (size, _NONZERO))
    # The words are split again rather than kept, which would take many times the texts' memory.
    sequences = [word_numbers(_TOKEN.findall(text), numbers, special) for text in texts]
    sums = np.zeros(size * DIMENSIONS)
    for distance in range(1, _WINDOW + 1):
        left = np.concatenate([s[:-distance] for s in sequences])
        right = np.concatenate([s[distance:] for s in sequences])
        for word, near in ((left, right), (right, left)):
            for n in range(_NONZERO):
                sums += np.bincount(word * DIMENSIONS + places[near, n], signs[near, n], size * DIMENSIONS)
    vectors = sums.reshape(size, DIMENSIONS)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    used = np.bincount(np.concatenate(sequences), minlength=size)
    return WordVectors(numbers, special, vectors.astype(np.float32), used @ vectors / max(used.sum(), 1))


@dataclass
class Network:
    """tanh layer and logistic output; ``temperature`` divides the output's logit."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        inner, inner_bias, outer, bias = self.weights
        return np.tanh((x - self.centre) / self.scale @ inner + inner_bias) @ outer + bias

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _logistic(self.logits(x) / self.temperature)


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, seed: int = 1) -> Network:
    """Trains on four fifths of the rows by Adam and sets the temperature on the rest."""
    unseen = np.arange(len(y)) % 5 == 4
    random = np.random.default_rng(seed)
    weights = [
        random.normal(0, DIMENSIONS**-0.5, (x.shape[1], _HIDDEN)),
        np.zeros(_HIDDEN),
        random.normal(0, _HIDDEN**-0.5, _HIDDEN),
        np.zeros(1),
    ]
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-6, weights)
    rows, wanted = (x[~unseen] - net.centre) / net.scale, y[~unseen]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, _STEPS + 1):
        hidden = np.tanh(rows @ weights[0] + weights[1])
        error = (_logistic(hidden @ weights[2] + weights[3]) - wanted) / len(wanted)
        back = np.outer(error, weights[2]) * (1 - hidden**2)
        slopes = [rows.T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error + 1e-4 * weights[2], error.sum()]
        for w, m, s, slope in zip(weights, means, squares, slopes):
            m += 0.1 * (slope - m)
            s += 0.001 * (slope**2 - s)
            w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    if unseen.any():
        logits, truth = net.logits(x[unseen]), y[unseen]
        loss = lambda t: -np.log(_logistic(np.where(truth > 0, logits, -logits) / t) + 1e-12).mean()
        net.temperature = float(min(np.geomspace(0.5, 8, 33), key=loss))
    return net


@dataclass
class QualityModel:
    words: WordVectors
    network: Network

    def scores(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        return self.network.probabilities(np.stack([self.words.pooled(t) for t in texts]))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Fits on about ``sample`` of the ``labels`` (doc_id, quality 0 or 1), drawn by a hash of their ids.

    Only the drawn texts of ``docs`` go to the driver. Without labelled texts
    there is no model.
    """
    usable = labels.where("quality in (0, 1)").select(F.col("doc_id").alias("labelled_id"), "quality")
    share = min(1.0, sample / max(usable.count(), 1))
    drawn = usable.where(F.pmod(F.xxhash64(F.lit("sample"), "labelled_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = (
        docs.select("doc_id", "text")
        .where(F.octet_length("text") <= LONGEST_SAMPLE_BYTES)
        .join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled_id"))
        .toPandas()
        .sort_values(["doc_id", "text"])
    )
    if rows.empty:
        return None
    words = index_words(rows["text"].tolist())
    pooled = np.stack([words.pooled(t) for t in rows["text"]])
    return QualityModel(words, train_network(pooled, rows["quality"].to_numpy(float)))


def quality_score(model: QualityModel | None, text: Column) -> Column:
    """The probability that a text is good. A missing text counts as empty; without a model all are 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.scores(batch.fillna("").tolist()), dtype=float)

    return score(text)


def _held_out(key: str) -> Column:
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def only_good(docs: DataFrame, labels: DataFrame, least: float = ACCEPTED_FROM) -> DataFrame:
    """``docs`` without those whose score is below ``least``. Texts are not moved between tasks."""
    model = learn_quality(docs, labels)
    return docs.where(quality_score(model, docs["text"]) >= least)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document.

    The model learns from four fifths of the labels by a checksum of their
    ids; documents of the last fifth are marked as held out.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, tables_dir, "labels").where(~_held_out("doc_id")))
    scored = docs.select("doc_id", _held_out("doc_id").alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_FROM).cast("int"))
