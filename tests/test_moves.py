"""How often the block and trajectory jobs move their samples between tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trajspark.operators import blocks as B
from trajspark.operators import ordinal
from trajspark.plans import blockq, ingest

SAMPLE = ("line_id long, taxi_id long, t long, end_t long, lon double, lat double, speed int, angle int, a1 int, a2 int, "
          "a3 int, cell_id long")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_blocks_take_repeats_once_and_move_samples_once(spark, capsys, monkeypatch):
    plans, saved = [], ordinal.saved
    monkeypatch.setattr(ordinal, "saved", lambda df, name: plans.append(plan_of(df, capsys)) or saved(df, name))
    rows = spark.createDataFrame([(n, 3, n // 2, n, 0.5, 0.5, n, 0, 0, 0, 0, 1) for n in range(10)], SAMPLE)
    found = B.assign_blocks(rows, block_samples=2).select("line_id", "speed", "chunk").collect()
    assert sorted(map(tuple, found)) == [(0, 0, 0), (2, 2, 0), (4, 4, 1), (6, 6, 1), (8, 8, 2)]
    assert plans[0].count("Exchange") == 1


def test_parsed_lines_are_written_unsorted(spark, tmp_path, capsys):
    samples = ingest.parse_to_tables(spark, data_dir("sf0.001"), str(tmp_path))
    rejects = ingest.quarantine(spark, str(tmp_path))
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/gps_lines.parquet").count()
    assert samples.count() + rejects.count() == lines and rejects.where("reason is null or line is null and reason <> 'null'").count() == 0
    # a folder for each kind would need a sort in every task
    assert not [x.name for x in (tmp_path / "parsed").iterdir() if x.is_dir()]


def test_late_lines_are_parsed_once(spark, capsys, monkeypatch):
    plans, merge = [], B.merge_into_store
    monkeypatch.setattr(B, "merge_into_store", lambda store, new, cells: plans.append(plan_of(new, capsys)) or merge(store, new, cells))
    blockq.incremental_block_update(spark, data_dir("sf0.001"))
    assert "gps_lines" not in plans[0]


@pytest.mark.parametrize("job", [blockq.taxis_in_window])
def test_windows_are_grouped_where_their_samples_are(spark, capsys, job):
    assert "hashpartitioning(window_id" not in plan_of(job(spark, data_dir("sf0.001")), capsys)


def test_more_tasks_for_more_samples_in_windows(spark):
    pairs = spark.createDataFrame([(0, 99, 0, 49, 10), (50, 149, 0, 99, 10)], "t1 long, t2 long, begin_t long, end_t long, n_samples long")
    assert B.window_load(pairs) == 15
    assert B.window_load(pairs.where(F.lit(False))) == 0
