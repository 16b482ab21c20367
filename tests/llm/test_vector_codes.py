"""Vector codes against comparing every vector with every codebook entry (vectors made up for the test)."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from salesledger.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error long"


def test_nearest_entries_and_their_masks():
    rng = np.random.default_rng(6)
    for _ in range(60):
        width, entries = rng.integers(1, 6), rng.integers(1, 65)
        book = vector_codes.Codebook(rng.integers(-9, 9, (entries, width)))
        vectors = rng.integers(-30, 30, (80, width))
        squares = ((vectors[:, None] - book.entries) ** 2).sum(2)
        numbers, least = book.nearest(vectors)
        assert (numbers == squares.argmin(1)).all() and (least == squares.min(1)).all()
        nearest = (squares == squares.min(1, keepdims=True)) @ (np.uint64(1) << np.arange(entries, dtype=np.uint64))
        assert (book.candidates(vectors) & nearest == nearest).all()


def codes_by_hand(rows: list[tuple]) -> tuple[dict, str]:
    width = max(len(r[1]) for r in rows)
    width += -width % 16
    vectors = {r[0]: [math.floor(256 * x) for x in r[1]] + [0] * (width - len(r[1])) for r in rows}
    size, ids = width // 16, sorted(vectors)
    parts = {i: [v[k * size : k * size + size] for k in range(16)] for i, v in vectors.items()}
    books = [[parts[i][k] for i in ids[:64]] for k in range(16)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(2):
        for k, book in enumerate(books):
            members = defaultdict(list)
            for i in ids:
                members[nearest(parts[i][k], book)[1]].append(parts[i][k])
            books[k] = [[sum(c) // len(c) for c in zip(*members[n])] if n in members else e for n, e in enumerate(book)]
    found = {i: [nearest(p, book) for p, book in zip(parts[i], books)] for i in ids}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{n:02x}" for _, n in f), sum(s for s, _ in f)) for i, f in found.items()}, digest


@pytest.mark.parametrize("count, width", [(150, 32), (20, 16), (70, 21)])
def test_codes_of_odd_vectors(spark, tmp_path, count, width):
    rng = np.random.default_rng(count)
    rows = [(i, rng.normal(0, 0.3, width).tolist(), [None, 1, 2][i % 3]) for i in range(count)]
    rows += [(1_000 + i, rows[3][1], 1) for i in range(40)] + [(2_000, rows[4][1][: width - 3], 5)]
    rows = [(i, np.float32(v).tolist(), label) for i, v, label in rows]
    odd = [(3_000, None, 1), (3_001, [None] * width, 1), (3_002, [math.nan] * width, 2), (3_003, [1.0, -math.inf], 2)]
    spark.createDataFrame([(*r, "x", 0) for r in rows + odd], SCHEMA).repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, digest = codes_by_hand(rows)
    totals = defaultdict(int)
    for i, _, label in rows:
        totals[label] += want[i][1]
    found = {r["vec_id"]: tuple(r)[1:] for r in vector_codes.compress_vectors(spark, str(tmp_path)).collect()}
    assert found == {i: (*want[i], totals[label], digest) for i, _, label in rows}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.compress_vectors(spark, str(tmp_path)).collect() == []
