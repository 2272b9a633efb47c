"""Small made-up tables for the corpus tests, with the odd rows that every operation has to take."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def words():
    """A function that makes up ``n`` words from a seed."""

    def make(seed: int, n: int) -> list[str]:
        r = random.Random(seed)
        return ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(n)]

    return make


@pytest.fixture(scope="session")
def odd_docs(spark, words):
    """Null, empty, blank, one-word, very long and repeated texts; null columns; clashing column names."""
    text = " ".join(words(1, 60))
    rows = [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \n\t ", None, "a"),
        (4, "word", "en", None),
        (5, " ".join(words(2, 60_000)), "en", "a"),
        (6, text, "en", "a"),
        (6, text, "en", "a"),
        (7, text, None, "b"),
        (None, text, "fr", "b"),
    ]
    schema = "doc_id long, text string, lang string, source string"
    clash = "score double, component_id long, id string, repeat int, n int, tokens int, host string, words string"
    names = [c.split() for c in clash.split(", ")]
    return spark.createDataFrame(rows, schema).selectExpr("*", *(f"cast(null as {t}) as {c}" for c, t in names))
