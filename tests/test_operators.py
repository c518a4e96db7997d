"""Operator tests on small hand-built rows, including edge and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trajspark.functions import geometry as G
from trajspark.functions.keys import pack_split_key, row_key, unpack_bucket, unpack_cell
from trajspark.functions.timefmt import relative_seconds
from trajspark.operators.blocks import latest_block_at, blocks_beginning_between, blocks_selected_by_scan
from trajspark.operators.locate import locate_cells
from trajspark.operators.ordinal import add_ordinal
from trajspark.sources.gps_lines import classify_lines

CELLS = [(1, 0.0, 0.0, 1.0, 1.0), (2, 1.0, 0.0, 2.0, 1.0), (3, 0.0, 1.0, 1.0, 2.0),
         (4, 1.0, 1.0, 1.5, 1.5), (5, 1.5, 1.0, 2.0, 1.5)]


def cells_df(spark):
    return spark.createDataFrame(CELLS, "cell_id bigint, x1 double, y1 double, x2 double, y2 double")


def test_rectangle_rules(spark):
    df = spark.createDataFrame([(0.0, 0.0, 3.0, 6.0, 4.0, 7.0, 6.0, 9.0), (0.0, 0.0, 1.0, 1.0, 1.0, 0.0, 2.0, 1.0),
                                (0.0, 0.0, 2.0, 2.0, 1.0, 1.0, 3.0, 3.0)],
                               "ax1 double, ay1 double, ax2 double, ay2 double, bx1 double, by1 double, bx2 double, by2 double")
    a, b = G.Rect.of("ax1", "ay1", "ax2", "ay2"), G.Rect.of("bx1", "by1", "bx2", "by2")
    got = [tuple(r) for r in df.select(G.intersects(a, b), G.gap_dist(a, b)).collect()]
    assert got[0][0] is False and abs(got[0][1] - 2 ** 0.5) < 1e-12
    assert got[1] == (False, 0.0)
    assert got[2][0] is True


def test_point_on_edges_goes_up_and_right(spark):
    pts = spark.createDataFrame([(1, 1.0, 0.5), (2, 1.0, 1.0), (3, 2.0, 0.5), (4, 0.5, 2.0), (5, 1.75, 1.25),
                                 (6, 1.2, 1.7), (7, float("nan"), 0.0), (8, None, None)],
                                "id int, lon double, lat double")
    got = {r["id"]: r["cell_id"] for r in locate_cells(pts, cells_df(spark)).collect()}
    assert got == {1: 2, 2: 4, 3: -1, 4: -1, 5: 5, 6: -1, 7: -1, 8: -1}


def test_grid_join_equals_brute_force(spark):
    rnd = random.Random(7)
    pts = [(i, rnd.choice([0.0, 0.5, 1.0, 1.5, 2.0, rnd.uniform(-0.1, 2.1)]),
            rnd.choice([0.0, 1.0, 1.5, rnd.uniform(-0.1, 2.1)])) for i in range(400)]
    df = spark.createDataFrame(pts, "id int, lon double, lat double")
    got = {r["id"]: r["cell_id"] for r in locate_cells(df, cells_df(spark)).collect()}
    for i, x, y in pts:
        want = [c for c, x1, y1, x2, y2 in CELLS if x1 <= x < x2 and y1 <= y < y2]
        assert got[i] == (want[0] if want else -1)


def test_ordinal_matches_row_number_with_hot_group(spark):
    rnd = random.Random(3)
    rows = [(0 if rnd.random() < 0.4 else rnd.randint(1, 20), rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, t int, u int")
    got = add_ordinal(df, ["t", "u"], ["g"], num_partitions=16).select("u", "idx")
    want = df.select("u", (F.row_number().over(Window.partitionBy("g").orderBy("t", "u")) - 1).alias("idx"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    glob = add_ordinal(df, ["t", "u"], num_partitions=5).select("u", "idx").collect()
    ordered = sorted(rows, key=lambda r: (r[1], r[2]))
    assert {r["u"]: r["idx"] for r in glob} == {r[2]: i for i, r in enumerate(ordered)}


def test_keys_round_trip_and_order(spark):
    rows = [(c, b, tid, t) for c, b, tid, t in
            [(-1, 3, 5, 7), (0, 0, 0, 0), (71, 6, 4000000000, 12), (5, 1, 2, -4), (5, 1, 2, 3)]]
    df = spark.createDataFrame(rows, "cell bigint, b bigint, taxi bigint, t bigint")
    k = df.select("*", pack_split_key("cell", "b").alias("k"))
    assert all(r["c"] == r["cell"] and r["bb"] == r["b"] for r in
               k.select("cell", "b", unpack_cell("k").alias("c"), unpack_bucket("k").alias("bb")).collect())
    keys = df.where("cell >= 0 AND t >= 0").select("cell", "taxi", "t", row_key("cell", "taxi", "t").alias("rk"))
    rk = [r["rk"] for r in keys.orderBy("cell", "taxi", "t").collect()]
    assert rk == sorted(rk) and all(len(x) == 40 for x in rk)


def test_relative_seconds_and_casts(spark):
    df = spark.createDataFrame([("20250301000000",), ("20250228235959",), ("20250230000000",),
                                ("2025-03-01 000000",), ("20250301240000",), (None,)], "s string")
    got = [r[0] for r in df.select(relative_seconds("s")).collect()]
    assert got == [0, -1, None, None, None, None]


def test_classify_reasons(spark):
    # Made-up GPS lines covering each rejection rule.
    lines = [
        (1, "f", "20250301000010,000001,116.5,39.9,12.9,-3.7,3,1,0,20250301000011\r"),
        (2, "f", None),
        (3, "f", ""),
        (4, "f", "20250230000010,000001,116.5,39.9,1,1,0,0,0,20250301000011"),
        (5, "f", "20250301000010,1,116.5,39.9,1,1,0,0,0,20250301000011"),
        (6, "f", "20250301000010, 000001 ,116.5,39.9,NA,1,0,0,0,20250301000011"),
        (7, "f", "20250301000010,000001,116.5,39.9,1,1,9,0,0,20250301000011"),
        (8, "f", "20250301000010,000001,116.5,39.9,1,1,0,0,0,20250301000011,"),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, file string, line string")
    ids = spark.createDataFrame([("000001", 42)], "raw_id string, dense_id bigint")
    cells = spark.createDataFrame([(9, 116.0, 39.5, 117.0, 40.5)], "cell_id bigint, x1 double, y1 double, x2 double, y2 double")
    got = {r["line_id"]: r for r in classify_lines(df, ids, cells).collect()}
    assert [got[i]["reason"] for i in range(1, 9)] == [None, "null", "arity", "time", "id", "number", "flag", "arity"]
    ok = got[1]
    assert (ok["taxi_id"], ok["t"], ok["end_t"], ok["speed"], ok["angle"], ok["cell_id"]) == (42, 10, 11, 12, -3, 9)


def _manifest(spark, begins):
    rows = [(1, 0, i, b, b + 5, 1, 1, 100) for i, b in enumerate(begins)]
    return spark.createDataFrame(rows, "cell_id bigint, car_hash int, chunk int, begin_t bigint, end_t bigint, "
                                       "n_samples bigint, n_taxis bigint, bytes bigint")


def test_floor_and_range_lookups(spark):
    m = _manifest(spark, list(range(0, 100, 9)))
    pts = spark.createDataFrame([(1, 1, 101), (2, 1, 80), (3, 1, -1), (4, 1, 9)], "pid int, cell_id bigint, t bigint")
    got = {r["pid"]: r["begin_t"] for r in latest_block_at(pts, m, width=20).collect()}
    assert got == {1: 99, 2: 72, 4: 9}
    wc = spark.createDataFrame([(1, 1, 79, 99), (2, 1, 500, 600), (3, 1, -50, 5)],
                               "window_id int, cell_id bigint, t1 bigint, t2 bigint")
    between = sorted((r["window_id"], r["begin_t"]) for r in blocks_beginning_between(wc, m, width=20).collect())
    assert between == [(1, 81), (1, 90), (1, 99), (3, 0)]
    scan = sorted((r["window_id"], r["begin_t"]) for r in blocks_selected_by_scan(wc, m).collect())
    # the floor block of window 2 is selected although it ends before t1
    assert scan == [(1, 72), (1, 81), (1, 90), (1, 99), (2, 99), (3, 0)]


def _greedy(rows, threshold):
    out, by_key = {}, {}
    for k, o, size, t in sorted(rows):
        by_key.setdefault(k, []).append((size, t))
    for k, items in by_key.items():
        chunk, acc = 0, 0
        for size, t in items:
            if acc >= threshold:
                chunk, acc = chunk + 1, 0
            acc += size
            n, s, lo, hi = out.get((k, chunk), (0, 0, t, t))
            out[(k, chunk)] = (n + 1, s + size, min(lo, t), max(hi, t))
    return out


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_greedy_chunks_match_sequential_rule(spark, batch_rows):
    from trajspark.operators.chunks import greedy_chunks
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)

    rnd = random.Random(11)
    rows = []
    for i in range(6000):
        k = 0 if rnd.random() < 0.5 else rnd.randint(1, 30)
        rows.append((k, i, rnd.choice([1, 5, 40, 90, 300]), rnd.randint(0, 10 ** 6)))
    df = spark.createDataFrame(rows, "k long, o long, size long, t long")
    for threshold in (100, 1000, 7):
        got = {(r["key"], r["chunk"]): (r["n"], r["size"], r["begin_t"], r["end_t"])
               for r in greedy_chunks(df, "k", ["o"], "size", "t", threshold, num_partitions=13).collect()}
        assert got == _greedy(rows, threshold)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def _nearest_brute(points, cells, k):
    out = {}
    for pid, x, y in points:
        if any(v is None or v != v or abs(v) == float("inf") for v in (x, y)):
            continue
        d = []
        for cid, x1, y1, x2, y2 in cells:
            dx, dy = max(x1 - x, 0.0, x - x2), max(y1 - y, 0.0, y - y2)
            d.append(((dx * dx + dy * dy) ** 0.5, cid))
        out[pid] = [c for _, c in sorted(d)[:k]]
    return out


def test_nearest_cells_equal_brute_force(spark):
    from trajspark.operators.nearest import nearest_cells

    rng = random.Random(7)
    cells = CELLS + [(10 + i, 3.0 + i, 3.0, 3.25 + i, 3.5) for i in range(6)]
    # Points inside, on edges and corners, far outside the cells, and unusable ones.
    points = [(i, rng.uniform(-2.0, 10.0), rng.uniform(-2.0, 6.0)) for i in range(60)]
    points += [(100, 1.0, 1.0), (101, 1.5, 1.5), (102, -50.0, 80.0), (103, 2.0, 0.0),
               (104, float("nan"), 0.5), (105, None, 0.5), (106, float("inf"), 1.0)]
    pdf = spark.createDataFrame(points, "probe_id bigint, lon double, lat double")
    cdf = spark.createDataFrame(cells, "cell_id bigint, x1 double, y1 double, x2 double, y2 double")
    for k in (1, 3, 20):
        got = {}
        for r in nearest_cells(pdf, cdf, k).collect():
            got.setdefault(r["probe_id"], []).append((r["rank"], r["cell_id"]))
        got = {p: [c for _, c in sorted(v)] for p, v in got.items()}
        assert got == _nearest_brute(points, cells, k)


def test_overlapping_cells_equal_brute_force(spark):
    from trajspark.operators.locate import overlapping_cells

    rng = random.Random(11)
    rects = [(0, 0.5, 0.5, 1.0, 1.0), (1, 1.0, 0.0, 2.0, 1.0), (2, -5.0, -5.0, 50.0, 50.0),
             (3, 1.2, 1.2, 1.3, 1.3), (4, 2.0, 0.0, 3.0, 1.0), (5, 10.0, 10.0, 11.0, 11.0),
             (6, 0.999, 0.999, 1.001, 1.001)]
    for i in range(7, 80):
        x, y = rng.uniform(-0.5, 2.2), rng.uniform(-0.5, 2.2)
        w, h = rng.choice([0.01, 0.2, 0.7, 3.0]), rng.choice([0.01, 0.3, 1.1])
        rects.append((i, x, y, x + w, y + h))
    df = spark.createDataFrame(rects, "window_id int, x1 double, y1 double, x2 double, y2 double")
    got = sorted((r["window_id"], r["cell_id"]) for r in overlapping_cells(df, cells_df(spark)).collect())
    want = sorted(
        (i, c) for i, x1, y1, x2, y2 in rects for c, a1, b1, a2, b2 in CELLS
        if x1 < a2 and a1 < x2 and y1 < b2 and b1 < y2
    )
    assert got == want
