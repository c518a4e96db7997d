"""Hot cubes, clocks, chains and forecasts against plain versions on small rows."""

from __future__ import annotations

import heapq
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from trajspark.operators.chains import shortest_chains
from trajspark.operators.clock import on_clock
from trajspark.operators.forecast import forecast_hours
from trajspark.operators.hot_cubes import hot_cubes


def test_hot_cubes_count_all_neighbours(spark):
    pick = random.Random(1)
    shape = (6, 5, 4)
    rows = [tuple(pick.randrange(-1, size + 1) for size in shape) for _ in range(60)] + [(5, 4, 0)] * 30
    counts = np.zeros(shape)
    for row in rows:
        if all(0 <= place < size for place, size in zip(row, shape, strict=True)):
            counts[row] += 1
    padded = np.pad(counts, 1)
    near = sum(padded[a:a + 6, b:b + 5, c:c + 4] for a, b, c in itertools.product(range(3), repeat=3))
    size = counts.size
    z = (near - 27 * counts.mean()) / (counts.std() * np.sqrt((27 * size - 729) / (size - 1)))
    points = spark.createDataFrame(rows, "a int, b int, c int")
    found = {(r.a, r.b, r.c): (r.n, r.near, round(r.z, 9)) for r in hot_cubes(points, ["a", "b", "c"], shape, 0.5).collect()}
    assert found == {at: (counts[at], near[at], round(z[at], 9)) for at in map(tuple, np.argwhere(z > 0.5).tolist())}
    assert any(n == 0 for n, *_ in found.values())
    assert hot_cubes(points.limit(0), ["a", "b", "c"], shape, 0.5).collect() == []


def test_clock_at_ties_gaps_and_negative_times(spark):
    rows = [(1, -15, 1, 0.0), (1, 5, 2, 20.0), (1, 10, 4, 7.0), (1, 10, 3, 9.0), (1, 100, 5, 1.0), (1, 101, 6, 2.0), (2, 3, 7, 5.0)]
    samples = spark.createDataFrame([(*row, -row[3]) for row in rows], "taxi_id long, t long, line_id long, lon double, lat double")
    found = sorted(map(tuple, on_clock(samples, 10, 30).collect()))
    # of the two samples at 10 the later line counts; nothing between 10 and 100, as they are too far apart
    assert found == [(1, -10, 5.0, -5.0), (1, 0, 15.0, -15.0), (1, 10, 7.0, -7.0), (1, 100, 1.0, -1.0)]
    assert on_clock(samples.limit(0), 10, 30).collect() == []


def test_shortest_chains_equal_a_search_from_each_place(spark):
    pick = random.Random(2)
    links = {(pick.randrange(25), pick.randrange(25)): float(pick.randrange(30)) for _ in range(45)}
    links |= {(n, n + 1): 1.0 for n in range(30, 38)}
    onward = defaultdict(list)
    for (a, b), length in links.items():
        onward[a].append((b, length))
    want = {}
    for start in list(onward):
        queue, done = [(0.0, start)], {}
        while queue:
            length, place = heapq.heappop(queue)
            if place not in done:
                done[place] = length
                for there, more in onward[place]:
                    heapq.heappush(queue, (length + more, there))
        want |= {(start, place): length for place, length in done.items() if place != start}
    given = spark.createDataFrame([(*pair, length) for pair, length in links.items()], "a long, b long, secs double")
    assert {(r.a, r.b): r.secs for r in shortest_chains(given, "a", "b", "secs").collect()} == want
    assert shortest_chains(given.limit(0), "a", "b", "secs").collect() == []


def test_forecast_follows_the_rhythm_and_ignores_what_comes(spark):
    """Places with a peak at eight o'clock; the week to come is either like the past or wild."""
    pick = np.random.default_rng(3)
    rows = [(place, hour, int(pick.poisson(place * (5 if hour % 24 == 8 else 0.5)))) for place in range(1, 6) for hour in range(24 * 12)]
    wild = [(place, hour, 1000 if hour >= 240 else n) for place, hour, n in rows]
    places = spark.createDataFrame([(n,) for n in [*range(1, 7), 1, None]], "place long")
    frames = [forecast_hours(spark.createDataFrame(r, "place long, hour int, n long"), places, "place", 10, 2, 10.0).toPandas() for r in (rows, wild)]
    like, other = (f.sort_values(["place", "hour"], ignore_index=True) for f in frames)
    assert like.forecast.tolist() == pytest.approx(other.forecast.tolist())
    assert Counter(like.place) == dict.fromkeys(range(1, 7), 48)
    assert (like.forecast >= 0).all() and (like[like.place == 6].forecast == 0).all()
    past = Counter()
    for place, hour, n in rows:
        past[place] += n * (hour < 240) / 240
    plain = like.place.map(lambda place: past[place])
    assert ((like.forecast - like.n) ** 2).mean() < 0.5 * ((plain - like.n) ** 2).mean()
