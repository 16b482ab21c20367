"""Language identification by the nearest of several centroids per language.

A text's vector holds its letter trigrams, hashed to a fixed number of
dimensions, with damped counts weighted by inverse document frequency and
scaled to length one. The sample texts of each language are clustered, so that
one language may have several centres. A text gets the language of the centroid
with the highest cosine; one farther from it than nearly all of the texts the
centroid was made from is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.corpus import documents

DIMENSIONS = 4_096
CENTROIDS = 4
# Texts of each language that the centroids are made from.
SAMPLE = 1_000
# The share of its own sample texts that a centroid may reject.
REJECTED_SHARE = 0.005
UNDETERMINED = "und"

_KEPT = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
_ROWS = 256
_CHUNK = 1 << 20


def trigram_counts(text: str) -> np.ndarray:
    """Hashed counts of byte trigrams over the letters of a text; runs of other ASCII characters are one space."""
    letters = b" " + b" ".join(text.encode("utf-8", "replace").translate(_KEPT).split()) + b" "
    counts = np.zeros(DIMENSIONS, np.int64)
    for at in range(0, len(letters) - 2, _CHUNK):
        codes = np.frombuffer(letters[at : at + _CHUNK + 2], np.uint8).astype(np.uint32)
        grams = codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16
        counts += np.bincount(grams * np.uint32(2_654_435_761) >> 20, minlength=DIMENSIONS)
    return counts


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts.astype(np.float32)) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, count: int, turns: int = 10) -> np.ndarray:
    """Unit centroids of unit vectors by cosine; starts from vectors far from each other."""
    chosen = [0]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centres = vectors[chosen]
    for _ in range(turns):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) for c in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centres)
    return centres


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]  # of each centroid
    least: np.ndarray  # the cosine below which each centroid rejects a text

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether the text is rejected."""
        cosines = weighted(np.stack([trigram_counts(t) for t in texts]), self.idf) @ self.centroids.T
        nearest = cosines.argmax(axis=1)
        best = cosines[np.arange(len(texts)), nearest]
        return [self.languages[n] for n in nearest], best.clip(0, 1), best < self.least[nearest]


def fit(counts: dict[str, np.ndarray]) -> LanguageModel:
    """The model of the sample texts' trigram counts by language."""
    seen = sum((c > 0).sum(axis=0) for c in counts.values())
    idf = np.log((1 + sum(map(len, counts.values()))) / (1 + seen)).astype(np.float32) + 0.1
    centroids, languages, least = [], [], []
    for language, own in sorted(counts.items()):
        vectors = weighted(own, idf)
        centres = cluster(vectors, CENTROIDS)
        cosines = vectors @ centres.T
        for n, centre in enumerate(centres):
            members = cosines[cosines.argmax(axis=1) == n, n]
            centroids.append(centre)
            languages.append(language)
            least.append(np.quantile(members, REJECTED_SHARE) if len(members) else 0.0)
    return LanguageModel(idf, np.stack(centroids), languages, np.array(least))


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Fits on about ``sample`` texts of each language in ``labelled`` (doc_id, text, lang).

    Which texts depends on a hash of their ids. Only trigram counts go to the
    driver. Without labelled texts there is no model.
    """
    usable = labelled.where("lang is not null and text rlike '\\\\p{L}'")
    sizes = {r["lang"]: r["count"] for r in labelled.where("lang is not null").groupBy("lang").count().collect()}
    if not sizes:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: trigram_counts(t).clip(0, 65_535).astype("<u2").tobytes())

    rows = usable.where(drawn).select("lang", packed("text").alias("counts")).toPandas()
    counts = {
        str(lang): np.stack([np.frombuffer(c, "<u2") for c in own]) for lang, own in rows.groupby("lang")["counts"]
    }
    return fit(counts) if counts else None


def language_of(model: LanguageModel | None, text: Column) -> Column:
    """A struct of lang, score (0 to 1) and rejected. Texts without a letter, or without a model, are ``und``."""

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            parts = [model.predict(batch[at : at + _ROWS].fillna("").tolist()) for at in range(0, len(batch), _ROWS)]
            languages = [lang for part in parts for lang in part[0]]
            score, rejected = (np.concatenate([p[i] for p in parts] or [[]]) for i in (1, 2))
            yield pd.DataFrame({"lang": languages, "score": score.astype(float), "rejected": rejected.astype(bool)})

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if model is None:
        return nothing
    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(nothing)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document.

    The model learns from three quarters of the documents by a checksum of
    their ids; the others are marked as held out.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(model, F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        F.coalesce("held_out", F.lit(False)).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.rejected").alias("rejected"),
    )
