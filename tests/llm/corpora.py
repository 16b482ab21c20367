"""Small corpora made up for the tests, with the odd rows that every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, size string, version string, key string"
SPACES = " \t\n\x0b\f\r"


def table(spark, rows):
    """Documents (doc_id, text, lang, source) with extra columns named like columns the operators use."""
    return spark.createDataFrame([(*row, "a", "b", "c") for row in rows], SCHEMA)


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


def odd_rows(seed: int = 1, plain: int = 40) -> list[tuple]:
    """Plain texts, then copies, ties, missing values, blank, symbol-only and very long ones."""
    rng = random.Random(seed)
    rows = [(i, sentence(rng, rng.randint(20, 120)), "en", f"s{i % 3}") for i in range(plain)]
    copied = rows[3][1]
    rows += [
        (100, copied, "en", "s1"),
        (101, copied, "en", "s1"),
        (101, copied, "en", "s1"),
        (102, copied.replace(" ", "\n  ", 3) + "\t", "en", None),
        (103, None, None, None),
        (104, "", "en", "s0"),
        (105, SPACES, None, "s2"),
        (106, "!? 12 --", "en", "s2"),
        (107, "\N{LATIN SMALL LETTER E WITH ACUTE}t\N{LATIN SMALL LETTER E WITH ACUTE} \N{GRINNING FACE}", "fr", "s2"),
        (108, sentence(rng, 30_000), "en", "s0"),
        (109, "word " * 3_000, "en", "s0"),
        (110, "x" * 200_000, "en", "s1"),
        (111, "\n".join(["one line that comes again and again"] * 50), "en", "s1"),
        (112, "ONE line that comes again and again \nshort\nshort", "en", "s1"),
    ]
    return rows
