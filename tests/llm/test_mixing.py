"""Source mixing: targets by repeated resharing, amounts near them, and stable reruns."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from trajspark.llm import mixing


def reshared(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    """Targets found step by step: whoever is above its cap is held there, the others share what is left."""
    names = sorted(sizes, key=lambda x: (x is None, (x or "").encode()))
    weight = {x: weights[n % len(weights)] for n, x in enumerate(names)}
    held = {}
    while True:
        left = sum(sizes.values()) - sum(held.values())
        open_weight = sum(weight[x] for x in names if x not in held)
        share = {x: left * weight[x] / open_weight for x in names if x not in held}
        above = {x: most * sizes[x] for x in share if share[x] > most * sizes[x]}
        if not above:
            return held | share
        held |= above


def check(docs):
    rows = mixing.mix_sources(docs, ["doc_id", "text", "source"]).collect()
    assert len(rows) == docs.count()
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0d]+", r.doc.text or ""))
        assert 0 <= r.copies <= 3 and (r["size"] or not r.copies)
        sizes[r.doc.source] += r["size"]
        taken[r.doc.source] += r["size"] * r.copies
        longest[r.doc.source] = max(longest[r.doc.source], r["size"])
    targets = reshared(sizes)
    for r in rows:
        assert r.source_size == sizes[r.doc.source]
        assert r.target == pytest.approx(targets[r.doc.source])
    slack = max(longest.values(), default=0)
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= longest[source] + slack
    assert sum(taken.values()) <= sum(sizes.values())
    return sorted((str(r.doc), r.copies) for r in rows)


def test_odd_rows(odd_docs):
    assert check(odd_docs) == check(odd_docs.repartition(3))


def test_uneven_sources(spark):
    rows = [(n, "word " * (n % 40), "big" if n % 10 else f"small{n % 7}") for n in range(3000)]
    check(spark.createDataFrame(rows, "doc_id long, text string, source string"))


def test_empty_table(no_docs):
    assert mixing.mix_sources(no_docs, no_docs.columns).collect() == []
