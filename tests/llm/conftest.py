"""Small document tables that the tests build, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, batch string, bits string"


@pytest.fixture(scope="session")
def odd_documents():
    """Made-up documents: copies, near copies, shared passages, nulls, repeated rows."""
    rng = random.Random(5)
    words = ["the", "old", "house", "Über", "naïve", "river", "stone", "a", "of", "green", "walks", "日本"]

    def prose(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(n))

    passage = prose(40)
    copied = prose(120)
    texts = [prose(rng.choice([3, 20, 90])) for _ in range(25)]
    texts += [prose(9) + passage + prose(rng.randint(0, 20)) for _ in range(12)]
    texts += [copied] * 5 + [copied.replace("river", "lake", 1), copied + " end", passage, passage * 3]
    texts += [None, "", " ", "\n\t ", "x", "x" * 400, "ab" * 300, prose(4000), "a b", "a b"]
    rng.shuffle(texts)
    rows = [(i, t, None if i % 7 == 0 else "en", None, None, "own", None) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[8], (None, passage, None, None, None, None, None)]


@pytest.fixture(scope="session")
def documents(spark, odd_documents):
    return spark.createDataFrame(odd_documents, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
