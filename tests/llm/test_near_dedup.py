"""Near-duplicates against a comparison of all pairs, and connected components against a plain search."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.conftest import prose
from trajspark.llm import near_dedup
from trajspark.llm.components import connected_components


def joined(nodes, edges) -> dict:
    """The smallest node that each node is connected to."""
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    name = {}
    for root in sorted(nodes):
        queue = [] if root in name else [root]
        while queue:
            node = queue.pop()
            if node not in name:
                name[node] = root
                queue += near[node]
    return name


def shingles(text: str) -> Counter:
    words = (text or "").lower().split()
    seen = Counter(tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))) if words else {}
    return Counter({s: 1 + int(math.log(n + 1e-9, 8)) for s, n in seen.items()})


def all_pairs(rows: list[tuple[int, str]], least: float) -> tuple[dict, set]:
    """Classes by comparing all pairs, and the pairs so close to the limit that hashing may decide either way."""
    sets = {i: shingles(t) for i, t in rows}
    edges, close = [], set()
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j:
                alike = 1.0 if a == b else (a & b).total() / (a | b).total()
                edges += [(i, j)] * (alike >= least)
                close |= {(i, j)} if 0.8 <= alike < 0.82 else set()
    return joined(sets, edges), close


def edited(words: list[str], pick: random.Random, edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"edit{pick.randrange(10**6)}"
    return " ".join(words)


def test_classes_equal_those_of_all_pairs(spark):
    pick, rows = random.Random(4), []
    passage = prose(1, 60)
    for family in range(25):
        base = prose(100 + family, 150 + 10 * family).split()
        rows += [edited(base, pick, edits) for edits in (0, 0, 1, 1, 2, 30)]
    rows += [f"{prose(900 + n, 120)} {passage}" for n in range(60)] + [f"{prose(n, 20)} {'again and ' * 400}" for n in range(20)] + ["", None, " \n", "two words", "Two  words", "x"]
    rows = list(enumerate(pick.sample(rows, len(rows))))
    want, close = all_pairs(rows, 0.8)
    assert not {want[i] for i, _ in close} & {want[j] for i, j in close if want[i] != want[j]}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = near_dedup.near_duplicates(docs).collect()
    assert {r.id: r.class_id for r in got} == want
    assert {r.id: r.class_size for r in got} == {i: Counter(want.values())[c] for i, c in want.items()}


def test_family_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 40)
    pick, base = random.Random(2), prose(5, 200).split()
    rows = [(n, edited(base, pick, 1)) for n in range(300)] + [(1000 + n, prose(n, 80)) for n in range(50)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.class_id for r in got} == {n: 0 if n < 1000 else n for n, _ in rows}


def test_samples_agree_as_often_as_sets_are_alike():
    weights = np.random.default_rng(0).uniform(0.5, 9, 1 << near_dedup.SLOT_BITS)
    agree, alike = [], []
    for n in range(120):
        pick = random.Random(n)
        base = prose(n, 300).split()
        found, repeat, counts, _ = near_dedup.shingle_sets([" ".join(base), edited(base, pick, 8)])
        found, counts = near_dedup.items(found, repeat, counts)
        a, b = near_dedup.samples(found, counts, weights)
        agree.append(np.mean(a == b))
        one, two = set(found[: counts[0]].tolist()), set(found[counts[0] :].tolist())
        weigh = lambda x: sum(weights[i >> (32 - near_dedup.SLOT_BITS)] for i in x)
        alike.append(weigh(one & two) / weigh(one | two))
    assert np.mean(agree) == pytest.approx(np.mean(alike), abs=0.02)


def test_components(spark):
    pick = random.Random(9)
    edges = [(n, n + 1) for n in range(0, 200)] + [(1000, n) for n in range(1001, 1400)] + [(pick.randrange(2000, 3000), pick.randrange(2000, 3000)) for _ in range(600)] + [(5, 5), (7, 6)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = joined({x for e in edges for x in e}, edges)
    alone = {n for n in want if all(n not in e or e[0] == e[1] for e in edges)}
    assert {r.node: r.component for r in rows} == {n: c for n, c in want.items() if n not in alone}
    assert len(rows) == len({r.node for r in rows})
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_odd_rows(odd_docs, no_docs):
    rows = near_dedup.near_duplicates(odd_docs).collect()
    assert sorted(r.id for r in rows) == sorted({r.doc_id for r in odd_docs.collect()} - {None})
    assert near_dedup.near_duplicates(no_docs).collect() == []
