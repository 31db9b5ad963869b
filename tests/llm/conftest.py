"""Small documents that the tests make up, odd ones included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, size string, spans string, units string"


def frame(spark, rows):
    """Documents with further columns whose names the operators also use."""
    full = [(i, t, "en", s, len(t or ""), "kept", "kept", "kept", "kept") for i, t, s in rows]
    return spark.createDataFrame(full, SCHEMA)


def prose(seed: int, words: int) -> str:
    """Made-up sentences of random syllables."""
    rng = random.Random(seed)
    made = ["".join(rng.choice(["ba", "ko", "li", "mer", "su", "tan", "vo"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]
    return "".join(w + (".\n" if n % 31 == 30 else ". " if n % 9 == 8 else " ") for n, w in enumerate(made)).strip()


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank and very long texts, null sources, and repeated rows and texts."""
    long = prose(1, 60_000)
    rows = [(n, prose(n + 10, 20 + 7 * n), f"s{n % 5}") for n in range(60)]
    rows += [(100, None, "s1"), (101, "", "s2"), (102, " \n\t ", None), (103, "word", None), (104, long, "s0"), (105, "é漢字 Ünï 😀  x", "s3")]
    rows += [(200 + n, rows[3][1], "s0") for n in range(40)] + [(106, "same row", "s1")] * 2
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return frame(spark, odd_rows).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
