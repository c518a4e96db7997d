"""Nearest neighbours: recall and exact scores against brute force, and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from trajspark.llm import neighbours


def brute_force(ids, vectors, query_ids, k):
    scores = vectors.astype(float) @ vectors.astype(float).T
    out = {}
    for n in np.flatnonzero(np.isin(ids, query_ids)):
        others = np.flatnonzero(ids != ids[n])
        order = others[np.lexsort((ids[others], -scores[n, others]))][:k]
        out[int(ids[n])] = [(int(ids[m]), scores[n, m]) for m in order]
    return out


@pytest.mark.parametrize("kind", ["spread", "clusters", "lengths"])
def test_recall_over_shards(spark, kind):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(3000, 24))
    if kind == "clusters":
        vectors = draw.normal(size=(6, 24))[draw.integers(0, 6, 3000)] + 0.01 * vectors
    if kind == "lengths":
        vectors *= draw.uniform(0.2, 2, (3000, 1))
    vectors = vectors.astype(np.float32)
    ids = np.arange(3000) * 3
    table = spark.createDataFrame([(int(i), v.tolist(), "x") for i, v in zip(ids, vectors)], "vec_id long, embedding array<float>, shard string")
    index = neighbours.build_index(table, k=10, shard_rows=1000)
    assert index.count() == 3
    rows = neighbours.search(index, table.where("vec_id % 20 = 0"), k=10).collect()
    want = brute_force(ids, vectors, ids[ids % 20 == 0], 10)
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        assert r["rank"] == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append((r.vec_id, r.score))
    assert got.keys() == want.keys() and all(len(x) == 10 for x in got.values())
    found = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 10 for q in want]
    assert np.mean(found) >= 0.95
    exact = {(q, i): vectors[q // 3].astype(float) @ vectors[i // 3].astype(float) for q in got for i, _ in got[q]}
    assert all(s == pytest.approx(exact[q, i], abs=1e-12) for q in got for i, s in got[q])


@pytest.mark.parametrize("size", [25, 34, 36, 50, 100])
def test_recall_in_groups_of_nearly_equal_vectors(size):
    """A point's nearest candidates all lie in its own group here, so other links have to lead out."""
    draw = np.random.default_rng(size)
    vectors = np.repeat(draw.normal(size=(6000 // size, 32)), size, axis=0)
    vectors = (vectors + 0.001 * draw.normal(size=vectors.shape)).astype(np.float32)
    ids = np.arange(len(vectors))
    graph = neighbours.build_shard(ids, vectors, 21)
    asked = ids % 20 == 0
    found = neighbours.search_shard(*graph, ids[asked], vectors[asked], 20, 128)
    want = brute_force(ids, vectors, ids[asked], 20)
    got = {query: set(found[1][found[0] == query].tolist()) for query in want}
    assert np.mean([len(got[query] & {i for i, _ in rows}) / 20 for query, rows in want.items()]) > 0.95


def test_odd_vectors_and_ties(spark):
    good = [(n, [1.0, float(n % 3)]) for n in range(12)]
    odd = [(20, None), (21, [0.0, 0.0]), (22, [1.0, None]), (23, [float("nan"), 1.0]), (24, [float("inf"), 1.0]), (None, [1.0, 1.0]), good[4]]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>")
    rows = neighbours.search(neighbours.build_index(table, k=3), table, k=3).orderBy("query_id", "rank").collect()
    want = brute_force(np.arange(12), np.array([v for _, v in good]), range(12), 3)
    assert [(r.query_id, r.vec_id, r.score) for r in rows] == [(q, i, s) for q in sorted(want) for i, s in want[q]]


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    for rows, want in (([], 0), ([(1, [1.0, 2.0])], 0), ([(1, [1.0, 2.0]), (2, [0.5, 0.0])], 2)):
        table = spark.createDataFrame(rows, schema)
        assert neighbours.search(neighbours.build_index(table), table).count() == want
