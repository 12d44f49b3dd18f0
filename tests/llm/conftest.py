"""Small document tables for the text operators.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone market winter garden letter window bridge summer forest paper silver morning travel kitchen".split()


def prose(seed: int, n: int = 80) -> str:
    """Readable words without repeated triples to speak of."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text), with a column that clashes with many results."""
    def build(rows, lang="en", source="web"):
        return spark.createDataFrame(
            [(i, t, lang, source, 0, "mine") for i, t in rows],
            "doc_id bigint, text string, lang string, source string, n_words int, kept string")

    return build
