"""Small document tables made up for these tests."""

from __future__ import annotations

import random

import pytest

# Extra columns named like columns the operators use on the way must pass through untouched.
ODD_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size string, doc string, block int"
WORDS = "the of and harbour river stone light window engine garden paper signal quiet copper winter market".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + (str(pick.randrange(99)) if pick.random() < 0.5 else "") for _ in range(words))


def odd_rows() -> list[tuple]:
    texts = [prose(n, 5 + 7 * n) for n in range(30)]
    texts += [None, "", " ", None, "\t\n", "a  b", "a b", "a\r\nb", "a b", texts[3], texts[3] + " ", texts[4].upper()]
    texts += [prose(99, 40_000), "x" * 50_000, "漢字 かな", "|||", "THE THE THE"]
    rows = [(n, text, "en", [None, "s1", "s2", "", "\U0001f600"][n % 5 if n % 3 else 1], n, "r", "s", "d", 7) for n, text in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, "no id", None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), ODD_SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ODD_SCHEMA)
