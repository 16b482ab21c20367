"""Byte-level BPE ids against the tokenizer library, and back to the texts (characters made up for the test)."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import regex
import tiktoken
from corpora import odd_rows, table

from salesledger.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = [*"'rsl aZé5²!", "'s", "'t", "'re", "'ll", "'v", "ve", "  ", "\n", "\t", "\0", "\x1c", "\xa0", "\N{GRINNING FACE}", "中"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))


def odd_texts(count: int) -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(count)]


def test_pre_tokens_equal_the_split_pattern():
    texts, split = odd_texts(5_000), regex.compile(PATTERN).findall
    for at in range(0, len(texts), 3):
        words, ends = byte_bpe.pre_tokens(texts[at : at + 3])
        starts = [0, *(end + 1 for end in ends)]
        found = [words[a:b].to_pylist() for a, b in zip(starts, ends)]
        assert found == [split(text) for text in texts[at : at + 3]]


@pytest.mark.parametrize("most_shared", [0, 20, 100_000])
def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, most_shared):
    library = tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = odd_rows() + [(1_000 + i, t, "en", "s") for i, t in enumerate(odd_texts(500))] + [(None, "no id", None, None)] * 2
    found = byte_bpe.encode(table(spark, rows).repartition(5), ranks, most_shared)
    found = found.select("doc_id", "token_ids", byte_bpe.decoder(ranks)("token_ids").alias("text")).collect()
    want = [(row[0], library.encode_ordinary(row[1] or ""), (row[1] or "").encode()) for row in rows]
    assert sorted((r["doc_id"] or -1, r["token_ids"], bytes(r["text"])) for r in found) == sorted((i or -1, *rest) for i, *rest in want)


def test_report_and_empty_table(spark, tmp_path):
    for name, rows in (("some", odd_rows()), ("none", [])):
        table(spark, rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    assert byte_bpe.encode_documents(spark, f"{tmp_path}/none").collect() == []
    found = byte_bpe.encode_documents(spark, f"{tmp_path}/some").collect()
    texts = {row[0]: (row[1] or "").encode() for row in odd_rows()}
    assert len(found) == len(odd_rows())
    assert all(r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]]).hexdigest() for r in found)
