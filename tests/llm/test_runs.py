"""Periodic runs of words against a search that tries every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest

from trajspark.llm import queries, runs


def plain(words: list, least_length: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """All runs, found by extending equal words for each period in turn."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    kept = [(s, n, p) for (s, n), p in found.items() if n >= max(least_length, least_repeats * p)]
    return sorted(kept, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("limits", [(2, 2), (3, 3), (6, 4)])
def test_all_runs_of_short_series(limits):
    pick = np.random.default_rng(0)
    for n in range(700):
        series = pick.integers(0, pick.integers(1, 4), pick.integers(1, 40))
        if n % 3 == 0:
            start = pick.integers(0, len(series))
            series[start:] = np.resize(series[start : start + pick.integers(1, 6)], len(series) - start)
        assert list(map(tuple, runs.find_runs(series, *limits).tolist())) == plain(series.tolist(), *limits)


def test_texts(spark, odd_docs, no_docs):
    rows = odd_docs.collect()
    pick = random.Random(2)
    # made up for the test: short series of few words, so that runs overlap, touch and nest
    texts = ["\n".join(pick.choice("ab") for _ in range(pick.randrange(60))) for _ in range(200)] + ["a b c " * 500 + "d " * 9]
    docs = odd_docs.unionByName(spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "doc_id long, text string"), True)
    got = runs.repeated_words(docs, docs.columns).collect()
    assert len(got) == len(rows) + len(texts)
    seen = 0
    for row in got:
        words = (row.doc.text or "").encode().split()
        found = plain(words, 6, 4) if len(words) < 2000 else []
        assert list(map(tuple, row.runs)) == found
        repeated = {n for start, length, period in found for n in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(word for n, word in enumerate(words) if n not in repeated)
        seen += len(found)
    assert seen > 50
    assert runs.repeated_words(no_docs, ["doc_id"]).collect() == []


def test_most_periods_first_of_equals(spark):
    text = "x " + "a b " * 5 + "y " + "c " * 7 + "z " + "d " * 7
    rows = queries.run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    best = {row.doc_id: (row.n_runs, row.start, row.length, row.period, row.exponent_milli) for row in rows}
    assert best == {1: (3, 12, 7, 1, 7000), 2: (0, None, None, None, None)}
    assert all(row.runs_sha256 and row.collapsed_sha256 for row in rows)
