"""Token counts of whole texts by a SentencePiece model, without making token ids.

No piece of such a vocabulary reaches over the start of a word, so a text's
count is the sum over its pre-tokens: runs of spaces with the word after them.
Within a task each distinct pre-token is split into pieces once; a document's
pre-token frequencies are joined to those counts and summed. The join stays in
the task because the frequencies of all documents are as large as the corpus.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesledger.llm.corpus import documents, text_bytes, text_parts

MODEL = "piece_bpe_32k.model"
WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# A space after something else than a space starts a pre-token; the library
# puts one in front of every text it encodes, so that space is left out.
_BREAK = re.compile(f"(?<=[^ {WORD_START}])[ {WORD_START}]")
# Distinct pre-tokens that a task remembers before it starts afresh.
_REMEMBERED = 500_000


class PieceCounter:
    """Counts a text's pieces from the counts of its pre-tokens."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.encode = SentencePieceProcessor(model_proto=model).encode
        # A space at the end of a text is a pre-token without a word.
        self.last_space = len(self.encode("a ")) - len(self.encode("a"))
        self.pieces: dict[str, int] = {"": self.last_space}

    def count(self, text: str) -> int:
        if not text:
            return 0
        return sum(self._count(part) for part in text_parts(text, _BREAK))

    def _count(self, part: str) -> int:
        frequencies = Counter(_BREAK.split(part))
        if new := [t for t in frequencies if t not in self.pieces]:
            if len(self.pieces) > _REMEMBERED:
                self.pieces = {"": self.last_space}
                new = [t for t in frequencies if t]
            self.pieces.update(zip(new, map(len, self.encode(new, num_threads=1))))
        return sum(n * self.pieces[t] for t, n in frequencies.items())


def crossing_pieces(model: bytes) -> list[str]:
    """Pieces that reach over the start of a word; counting by pre-token needs a model without any."""
    from sentencepiece import SentencePieceProcessor

    known = SentencePieceProcessor(model_proto=model)
    return [p for p in map(known.id_to_piece, range(known.get_piece_size())) if WORD_START in p.lstrip(WORD_START)]


def token_counter(model: bytes) -> Callable[[str], Column]:
    """A column function: the tokens of a text column. The model travels with the tasks."""
    if crossing := crossing_pieces(model):
        raise ValueError(f"the model has pieces over word borders, such as {crossing[0]!r}")

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(model)
        for batch in texts:
            yield pd.Series([counter.count(t or "") for t in batch], dtype="int64")

    return tokens


def with_token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of each document.

    A missing or empty text has no tokens. Repeated rows are counted alike, and
    other columns are not read. ``model_path`` is read once, where this is called.
    """
    with open(model_path, "rb") as file:
        tokens = token_counter(file.read())
    counted = docs.select("doc_id", text_bytes().alias("n_bytes"), tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def count_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; the model's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return with_token_counts(documents(spark, tables_dir), os.path.join(folder, MODEL))
