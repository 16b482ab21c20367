"""Runs of repeated phrases against comparing all words a period apart (texts made up for the test)."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from corpora import odd_rows, table

from salesledger.llm import periodic_runs


def runs_by_hand(words: list, least: int, repeats: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least, repeats * period):
                inside = words[start : start + length]
                if all(inside[p:] != inside[:-p] for p in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found)


@pytest.mark.parametrize("least, repeats", [(24, 3), (6, 3), (4, 2), (12, 4)])
def test_runs_of_random_phrases(least, repeats):
    rng = random.Random(least)
    for _ in range(700):
        words, letters = [], rng.choice([1, 2, 3, 9])
        for _ in range(rng.randint(0, 6)):
            phrase = [b"%d" % rng.randrange(letters) for _ in range(rng.randint(1, 9))]
            words += (phrase * rng.randint(1, 6))[: rng.randint(1, 50)]
        want = runs_by_hand(words, least, repeats)
        assert list(map(tuple, periodic_runs.runs_in_words(words, least, repeats).tolist())) == want
        if words:
            numbers = np.unique(words, return_inverse=True)[1] + 1
            assert list(map(tuple, periodic_runs.runs_of(numbers, least, repeats).tolist())) == want


def test_report_on_odd_rows(spark):
    phrase = "again and again it says the same".split()
    rows = odd_rows() + [(900, " ".join(["x", *phrase * 5, "again", "y"]), "en", "s"), (None, "a " * 30, None, None)]
    report = periodic_runs.run_report(table(spark, rows))
    found = {r["doc_id"]: r for r in report.collect()}
    assert report.count() == len(rows)
    for doc_id, text, _, _ in rows:
        words = (text or "").encode().split()
        runs = runs_by_hand(words, 24, 3) if len(words) < 5_000 else None
        if runs is None:
            continue
        row = found[doc_id]
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        kept = b" ".join(w for at, w in enumerate(words) if at not in dropped)
        assert row["collapsed_sha256"] == hashlib.sha256(kept).hexdigest()
        assert row["runs_sha256"] == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
    assert found[900]["period"] == 7 and found[900]["exponent_milli"] == 36_000 // 7
    assert periodic_runs.run_report(table(spark, [])).collect() == []
