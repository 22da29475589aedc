"""Small document tables with odd rows, made up for the tests."""

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ("ba", "ri", "ton", "el", "mu", "sha", "ne", "ko")


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="session")
def prose():
    """``prose(seed, words)``: a made-up text, the same for the same seed."""
    return lambda seed, words=60: sentence(random.Random(seed), words)


@pytest.fixture(scope="session")
def table(spark):
    """``table(texts)``: a documents table with ids 0, 1, ..."""

    def make(texts):
        rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make
