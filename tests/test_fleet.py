"""Fleet operators against searches that look at every pair, and tracks against their thinning step by step."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from trajspark.operators.encounters import meetings
from trajspark.operators.inside import boxes_inside
from trajspark.operators.nearest_moving import nearest_moving
from trajspark.operators.raster import cover_counts
from trajspark.operators.simplify import shape_samples, simplify_tracks


def test_crowded_places_lose_no_meeting(spark):
    pick = random.Random(3)
    rows = [(pick.randrange(9), pick.randrange(-40, 40), pick.choice([5, 5, 5, pick.randrange(-50, 50)]), pick.choice([7, 7, pick.randrange(-50, 50)])) for _ in range(400)]
    want = Counter(
        (min(a[0], b[0]), max(a[0], b[0]), min(a[1], b[1]), max(a[1], b[1])) for n, a in enumerate(rows) for b in rows[:n]
        if a[0] != b[0] and abs(a[1] - b[1]) <= 6 and (a[2] - b[2]) ** 2 + (a[3] - b[3]) ** 2 <= 100)
    samples = spark.createDataFrame(rows, "taxi_id long, t long, x long, y long")
    for crowd in (3, 10_000):
        assert Counter(map(tuple, meetings(samples, 10, 6, crowd).collect())) == want


def test_nearest_by_last_position(spark):
    pick = random.Random(4)
    rows = [(pick.randrange(40), pick.randrange(300), n, round(pick.random() ** 4, 2), round(pick.random(), 1)) for n in range(500)]
    points = [(n, pick.uniform(-1, 2), pick.random(), pick.randrange(-20, 400)) for n in range(60)]
    points += [(90, math.nan, 0.5, 100), (91, math.inf, 0.5, 100), (92, None, 0.5, 100), (93, 500.0, -500.0, 100)]
    want = set()
    for probe, x, y, at in points:
        last = {}
        for taxi, t, line, lon, lat in sorted(rows, key=lambda r: (r[1], r[2])):
            if at - 50 <= t <= at:
                last[taxi] = (t, lon, lat)
        if x is not None and math.isfinite(x):
            near = sorted((math.sqrt((x - lon) ** 2 + (y - lat) ** 2), taxi, t) for taxi, (t, lon, lat) in last.items())
            want |= {(probe, rank, taxi, t) for rank, (_, taxi, t) in enumerate(near[:3], 1)}
    asked = spark.createDataFrame(points, "probe_id long, lon double, lat double, t long")
    samples = spark.createDataFrame(rows, "taxi_id long, t long, line_id long, lon double, lat double")
    found = nearest_moving(asked, samples, 3, 50)
    assert {(r.probe_id, r["rank"], r.taxi_id, r.t) for r in found.collect()} == want
    assert nearest_moving(asked, samples.limit(0), 3, 50).collect() == []


def test_boxes_inside_edges_included(spark):
    pick = random.Random(5)

    def box(size: int) -> tuple:
        low = [pick.randrange(20), pick.randrange(20), pick.randrange(4) * 43_200]
        high = [v + pick.randrange(size) * unit for v, unit in zip(low, (1, 1, 43_200), strict=True)]
        return (*map(float, (low[0], low[1], high[0], high[1])), low[2], high[2])

    names = "x1 double, y1 double, x2 double, y2 double, t1 long, t2 long"
    windows = [(n, *box(25)) for n in range(60)] + [(60, -1e9, -1e9, 1e9, 1e9, -10**7, 10**7)]
    boxes = [(n, *box(4)) for n in range(200)]
    inside = lambda w, b: w[1] <= b[1] and w[2] <= b[2] and b[3] <= w[3] and b[4] <= w[4] and w[5] <= b[5] and b[6] <= w[6]
    want = sorted((w[0], b[0]) for w in windows for b in boxes if inside(w, b))
    asked, given = spark.createDataFrame(windows, f"w long, {names}"), spark.createDataFrame(boxes, f"b long, {names}")
    assert sorted(map(tuple, boxes_inside(asked, given).collect())) == want
    assert boxes_inside(asked, given.limit(0)).collect() == []


def test_cover_counts_equal_drawing(spark):
    pick = random.Random(6)
    rects = [(x, y, x + pick.randrange(9), y + pick.randrange(9)) for x, y in ((pick.randrange(-12, 22), pick.randrange(-12, 14)) for _ in range(50))]
    rects += [(3, 3, 3, 3), (-100, -100, 100, 100), rects[0]]
    drawn = Counter((x, y) for a, b, c, d in rects for x in range(max(a, 0), min(c, 19) + 1) for y in range(max(b, 0), min(d, 11) + 1))
    found = cover_counts(spark.createDataFrame(rects, "px1 long, py1 long, px2 long, py2 long"), 20, 12).collect()
    assert {(r.px, r.py): r.n for r in found} == drawn


def thinned(track: list, tolerance: float) -> list:
    """The kept places of one track, split part by part."""
    kept, parts = {0, len(track) - 1}, [(0, len(track) - 1)]
    while parts:
        a, b = parts.pop()
        (ax, ay), (bx, by) = track[a], track[b]
        length = (bx - ax) ** 2 + (by - ay) ** 2
        most, at = tolerance, None
        for n in range(a + 1, b):
            x, y = track[n]
            share = min(1, max(0, ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / length)) if length else 0
            far = math.sqrt((x - ax - share * (bx - ax)) ** 2 + (y - ay - share * (by - ay)) ** 2)
            if far > most:
                most, at = far, n
        if at is not None:
            kept.add(at)
            parts += [(a, at), (at, b)]
    return sorted(kept)


def test_tracks_keep_their_shape(spark):
    pick = random.Random(7)
    rows, want = [], {}
    for taxi in range(50):
        track, x, y = [], 0.0, 0.0
        for _ in range(pick.choice([1, 2, 3, 50, 400])):
            x, y = x + pick.choice([0, 1, 2.5]), y + pick.uniform(-3, 3)
            track.append((x, y))
        rows += [(taxi % 7, taxi // 7, n // 2, taxi * 1000 + n, *place) for n, place in enumerate(track)]
        want |= {taxi * 1000 + n: pos for pos, n in enumerate(thinned(track, 2.0))}
    pick.shuffle(rows)
    samples = spark.createDataFrame(rows, "taxi_id long, day long, t long, line_id long, lon double, lat double")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for batch in ("7", size):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
            found = simplify_tracks(samples, ["taxi_id", "day"], 2.0)
            assert {r.line_id: r.pos for r in found.collect()} == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert simplify_tracks(samples.where(F.lit(False)), ["taxi_id", "day"], 2.0).collect() == []


def test_long_spiral_needs_no_recursion():
    turn = np.linspace(0, 60, 20_000)
    first = np.arange(len(turn)) == 0
    keep = shape_samples(turn * np.cos(turn), turn * np.sin(turn), first, 0.01)
    assert 100 < keep.sum() < 10_000
