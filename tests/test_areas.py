"""Dense areas and connected components against searches that look at every pair."""

from __future__ import annotations

import random

import pytest

from trajspark.operators.areas import dense_areas
from trajspark.operators.components import connected_components


def components(nodes, edges) -> dict:
    """The smallest node within reach of each node."""
    name = {n: n for n in nodes}
    moved = True
    while moved:
        moved = False
        for a, b in edges:
            low = min(name[a], name[b])
            moved |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_components(spark):
    pick = random.Random(1)
    chain = list(range(300, 400))
    pick.shuffle(chain)
    edges = [(pick.randrange(200), pick.randrange(200)) for _ in range(130)] + list(zip(chain, chain[1:]))
    edges += [(500, n) for n in range(501, 560)] + [(7, 7), (3, 4), (4, 3)]
    nodes = [*range(200), *chain, *range(500, 560)]
    rows = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(edges, "a long, b long"))
    assert dict(map(tuple, rows.collect())) == components(nodes, edges)
    # the estimated size must not be multiplied from round to round
    assert rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**40
    none = connected_components(spark.createDataFrame([], "node long"), spark.createDataFrame([], "a long, b long"))
    assert none.count() == 0


@pytest.mark.parametrize("radius,least,spread", [(10, 3, 60), (5, 4, 25), (1, 1, 12)])
def test_areas_equal_a_search_of_all_pairs(spark, radius, least, spread):
    pick = random.Random(radius)
    points = [(n, pick.randrange(-spread, spread), pick.randrange(-spread, spread)) for n in range(160)]
    # a long chain, a crowd on one spot, and a point that two areas share
    points += [(200 + n, 1000 + n * radius, 0) for n in range(20)] + [(300 + n, 500, 500) for n in range(50)]
    points += [(400 + n, 800 + x, 800) for n, x in enumerate([0, 0, 0, 0, radius, 2 * radius, 2 * radius, 2 * radius, 2 * radius])]
    near = {a[0]: [b[0] for b in points if (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 <= radius**2] for a in points}
    core = {n for n, others in near.items() if len(others) >= least}
    name = components(core, [(a, b) for a in core for b in near[a] if b in core])
    want = {}
    for n, others in near.items():
        for other in [n] if n in core else [b for b in others if b in core]:
            want.setdefault(name[other], set()).add((n, n in core))
    got = {}
    for row in dense_areas(spark.createDataFrame(points, "id long, x long, y long"), radius, least).collect():
        got.setdefault(row.area, []).append((row.id, row.core))
    assert all(len(rows) == len(set(rows)) for rows in got.values())
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))
