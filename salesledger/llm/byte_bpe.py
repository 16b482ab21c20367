"""Token ids of whole texts by a byte-level BPE vocabulary, and texts back from ids.

A text is split into pre-tokens, and BPE works within each of them, so equal
pre-tokens have equal ids. The corpus's distinct pre-tokens are counted by one
shuffle. Those that repeat most are encoded once, on the cluster, and shared as
a table of bounded size. Texts are then split again where they are, the shared
ids are joined to their pre-tokens, and the ids are put together by position.
Only pre-tokens too rare for the table are encoded by the tasks that meet them.

Splitting works on arrays of characters. Letters and digits are told by the
``regex`` library's version of Unicode.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesledger.llm.corpus import documents
from salesledger.session import saved

VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokens whose ids are shared with all tasks, at most: some 20 MB.
MOST_SHARED = 200_000
# Characters that are split at once; a longer text is split by itself.
_SLICE = 1_000_000
_LETTER, _DIGIT, _OTHER, _SPACE, _EDGE = range(5)


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a vocabulary file: a token's bytes in base64 and its id on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every character."""
    import regex

    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "!" for c in range(sys.maxunicode + 1))
    found = np.full(len(every), _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_DIGIT, r"\p{N}+"), (_SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            found[run.start() : run.end()] = kind
    return found


def pre_tokens(texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
    """The pre-tokens of texts, and where among them each text ends.

    A pre-token is a run of letters, of digits or of other visible characters,
    with the one space in front of it if there is one; an English contraction's
    ending ('s, 't, 're, 've, 'm, 'll, 'd) that no space or symbol precedes; or
    what white space is left. Each text is followed by one more entry, which
    belongs to no text.
    """
    joined = "\n".join([*texts, ""])
    char = np.frombuffer((joined + "\n\n").encode("utf-32-le"), np.uint32)
    kind = _classes()[char]
    edges = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    kind[edges] = kind[-2:] = _EDGE

    start = np.empty(len(char), bool)
    start[0] = True
    np.not_equal(kind[1:], kind[:-1], out=start[1:])
    # The last of several spaces before something visible stands apart; a blank goes with what follows.
    start[:-1] |= (kind[:-1] == _SPACE) & (kind[1:] < _SPACE)
    start[1:] &= (char[:-1] != ord(" ")) | (kind[1:] >= _SPACE)
    start[edges] = True
    quotes = np.flatnonzero((char[:-2] == ord("'")) & start[:-2])
    for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
        found = quotes[char[quotes + 1] == ord(ending[0])]
        if len(ending) == 2:
            found = found[char[found + 2] == ord(ending[1])]
        start[found + 1] = False
        start[found + 1 + len(ending)] = True

    start = start[:-2]
    width = 1 + (char > 0x7F).astype(np.uint8) + (char > 0x7FF) + (char > 0xFFFF)
    ends = np.cumsum(width[:-2], dtype=np.int32)
    offsets = np.append((ends - width[:-2])[start], ends[-1:]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(joined.encode()))
    return words, np.cumsum(start)[edges] - 1


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The batch (.., text) in slices of not much over a bounded number of characters."""
    first, size, texts = 0, 0, []
    for at, text in enumerate(batch.column(batch.num_columns - 1), 1):
        texts.append(text.as_py() or "")
        size += len(texts[-1]) + 1
        if size > _SLICE or at == batch.num_rows:
            yield batch.slice(first, at - first), texts
            first, size, texts = at, 0, []


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, times) of every distinct pre-token of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _slices(batch):
                words, ends = pre_tokens(texts)
                inside = np.ones(len(words), bool)
                inside[ends] = False
                found = words.filter(pa.array(inside)).value_counts()
                yield pa.record_batch(found.flatten(), ["word", "times"])

    found = docs.select("text").mapInArrow(count, "word string, times long")
    return found.groupBy("word").agg(F.sum("times").alias("times"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The words (word, times) that repeat most, at most ``most`` of them; equal counts stay together."""
    counts = saved(counts.where("times > 1").withColumn("level", F.floor(8 * F.log2("times")).cast("int")))
    # A few hundred levels at most.
    levels = sorted(((r["level"], r["count"]) for r in counts.groupBy("level").count().collect()), reverse=True)
    sizes = np.cumsum([n for _, n in levels])
    taken = [level for (level, _), size in zip(levels, sizes) if size <= most]
    return counts.where(F.col("level") >= taken[-1] if taken else F.lit(False)).select("word", "times")


def word_encoder(ranks: dict[bytes, int]) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """A function that gives the ids of pre-tokens, one after the other, and how many each has."""
    from tiktoken import Encoding

    def encoding(pieces: str) -> Encoding:
        return Encoding("pieces", pat_str=pieces, mergeable_ranks=ranks, special_tokens={})

    # The pre-tokens are encoded in one call, with a zero byte between them.
    joined_words, border = encoding(r"[^\x00]+|\x00"), ranks[b"\0"]

    def ids_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "\0".join(words)
        if joined.count("\0") >= max(len(words), 1):
            # A pre-token holds a zero byte itself.
            whole = encoding(r"[\s\S]+")
            found = [np.array(whole.encode_ordinary(w), np.int32) for w in words]
            return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))
        ids = np.array(joined_words.encode_ordinary(joined), np.int32)
        ends = np.append(np.flatnonzero(ids == border), len(ids))
        return ids[ids != border], (np.diff(ends, prepend=-1) - 1)[: len(words)]

    return ids_of


def shared_ids(docs: DataFrame, ranks: dict[bytes, int], most: int) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """The corpus's most frequent pre-tokens, numbered, with their ids and how many each has."""

    @F.pandas_udf("binary")
    def ids(words: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids_of = word_encoder(ranks)
        for batch in words:
            flat, lengths = ids_of(batch.tolist())
            ends = np.cumsum(lengths)
            yield pd.Series([flat[a:b].tobytes() for a, b in zip(ends - lengths, ends)], dtype=object)

    rows = most_frequent(word_counts(docs), most).select("word", ids("word").alias("ids")).collect()
    flat = np.frombuffer(b"".join(r["ids"] for r in rows), np.int32)
    lengths = np.fromiter((len(r["ids"]) // 4 for r in rows), np.int64, len(rows))
    return {r["word"]: i for i, r in enumerate(rows)}, flat, lengths


def encode(docs: DataFrame, ranks: dict[bytes, int], most_shared: int = MOST_SHARED) -> DataFrame:
    """(doc_id, token_ids) of each document.

    A missing or empty text has no tokens. Repeated rows and rows without an id
    stay apart; other columns are not read. Strings of special tokens are
    ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shared_ids(docs, ranks, most_shared))

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_ids, known_lengths = shared.value
        ids_of = word_encoder(ranks)
        for batch in batches:
            for rows, texts in _slices(batch):
                words, ends = pre_tokens(texts)
                distinct = words.dictionary_encode()
                different = distinct.dictionary.to_pylist()
                place = np.fromiter((known.get(w, -1) for w in different), np.int64, len(different))
                rare = np.flatnonzero(place < 0)
                rare_ids, rare_lengths = ids_of([different[i] for i in rare])
                place[rare] = len(known) + np.arange(len(rare))
                ids, lengths = np.concatenate((known_ids, rare_ids)), np.concatenate((known_lengths, rare_lengths))
                starts = np.cumsum(lengths) - lengths

                place = place[np.delete(distinct.indices.to_numpy(), ends)]
                borders = np.concatenate(([0], np.cumsum(lengths[place])))
                # Within each pre-token the ids run on from its first.
                taken = np.repeat(starts[place] - borders[:-1], lengths[place]) + np.arange(borders[-1])
                text_borders = np.concatenate(([0], borders[ends - np.arange(len(ends))]))
                tokens = pa.ListArray.from_arrays(pa.array(text_borders, pa.int32()), pa.array(ids[taken]))
                yield pa.record_batch([rows.column(0), tokens], ["doc_id", "token_ids"])

    schema = StructType([*docs.select("doc_id").schema, *StructType.fromDDL("token_ids array<int>")])
    return docs.select("doc_id", "text").mapInArrow(put_together, schema)


def decoder(ranks: dict[bytes, int]) -> Callable[[str], Column]:
    """A column function: the bytes that a column of token ids stands for.

    The vocabulary is joined to the ids in the task; an id outside it is an error.
    """

    @F.pandas_udf("binary")
    def decoded(token_ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token_bytes = {rank: token for token, rank in ranks.items()}
        for batch in token_ids:
            yield pd.Series([b"".join(map(token_bytes.__getitem__, ids.tolist())) for ids in batch], dtype=object)

    return decoded


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the texts decoded from these.

    The vocabulary's folder defaults to TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    listed = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode(documents(spark, tables_dir), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decoder(ranks)("token_ids"), 256).alias("decoded_sha256"),
    )
