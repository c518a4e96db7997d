"""Block store behaviour beyond the reference statements."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trajspark.operators import blocks as B
from trajspark.plans import blockq


def test_incremental_update_equals_full_build(spark):
    base = data_dir("sf0.01")
    inc = blockq.incremental_block_update(spark, base, "2025-03-19", "2025-03-20")
    full = blockq.build_store(spark, base, F.col("file") < F.lit("2025-03-21"), tag="full-0320")
    cols = list(B.MANIFEST_COLUMNS)
    a = sorted(map(tuple, inc.select(*cols).collect()))
    b = sorted(map(tuple, full.manifest(spark).select(*cols).collect()))
    assert a == b
    assert inc.where("updated").count() > 0
    store_rows = blockq.store_of(spark, base, "incremental-2025-03-19")
    s1 = sorted(map(tuple, store_rows.samples(spark).select("line_id", "cell_id", "car_hash", "chunk").collect()))
    s2 = sorted(map(tuple, full.samples(spark).select("line_id", "cell_id", "car_hash", "chunk").collect()))
    assert s1 == s2


def test_incremental_update_takes_in_all_files(spark):
    base = data_dir("sf0.01")
    rows = lambda manifest: sorted(map(tuple, manifest.select(*B.MANIFEST_COLUMNS).collect()))
    updated = blockq.incremental_block_update(spark, base)
    assert rows(updated) == rows(blockq.build_blocks(spark, base))
    assert updated.where("updated").count() > 0


def test_failed_merge_leaves_the_store(spark, tmp_path):
    cells = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0)], "cell_id long, x1 double, y1 double, x2 double, y2 double")
    rows = spark.createDataFrame(
        [(n, 3, n, n, 0.5, 0.5, 0, 0, 0, 0, 0, cell) for n, cell in ((1, 1), (2, 1), (3, 7))],
        "line_id long, taxi_id long, t long, end_t long, lon double, lat double, speed int, angle int, a1 int, a2 int, "
        "a3 int, cell_id long")
    store = B.write_block_store(rows.where("line_id = 1"), cells, str(tmp_path / "store"))
    with pytest.raises(ValueError, match="7"):
        B.merge_into_store(store, rows.where("line_id > 1"), cells)
    lines = lambda: sorted(r.line_id for r in store.samples(spark).collect())
    assert lines() == [1]
    B.merge_into_store(store, rows.where("line_id = 2"), cells)
    assert lines() == [1, 2]
    assert store.manifest(spark).first().n_samples == 2


def test_store_lasts_and_follows_the_data(spark, tmp_path):
    for name in blockq.SOURCE_TABLES:
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    base = str(tmp_path)
    built = blockq.block_store(spark, base)
    manifests = os.listdir(built.manifests_path)
    assert blockq.block_store(spark, base) == built
    assert os.listdir(built.manifests_path) == manifests
    shutil.copyfile(f"{data_dir('sf0.01')}/gps_lines.parquet", tmp_path / "gps_lines.parquet")
    assert blockq.store_of(spark, base) != built


def test_window_query_pushes_time_into_the_scan(spark, capsys):
    blockq.st_query(spark, data_dir("sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(t," in plan and "LessThanOrEqual(t," in plan
    assert "dynamicpruning" in plan


def test_unknown_cell_fails(spark):
    m = spark.createDataFrame([(999999, 0, 0, 1, 2, 3, 1, 100)],
                              "cell_id bigint, car_hash int, chunk int, begin_t bigint, end_t bigint, "
                              "n_samples bigint, n_taxis bigint, bytes bigint")
    cells = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0)], "cell_id bigint, x1 double, y1 double, x2 double, y2 double")
    try:
        B.require_known_cells(m, cells)
    except ValueError as e:
        assert "999999" in str(e)
    else:
        raise AssertionError("unknown cell accepted")
