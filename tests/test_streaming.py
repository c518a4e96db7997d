"""Stream behaviour: restart without lost or doubled writes, replayed batches, running counts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from trajspark.operators.kvtable import KeyedTable, as_writes, latest_writes
from trajspark.plans import streamq
from trajspark.session import run_dir
from trajspark.sources.messages import classify_messages
from trajspark.sources.tables import read_table
from trajspark.streaming.files import running_result
from trajspark.streaming.zones import STEPS, crossings


def _rows(df):
    cols = ["region", "taxi_id", "t", "lo", "la", "s", "written_at"]
    return sorted(map(tuple, df.select(*cols).collect()))


def test_restart_resumes_without_loss_or_doubles(spark):
    base = data_dir("sf0.01")
    out = run_dir(spark, "restart-test")
    msgs = read_table(spark, base, "stream_msgs")
    cut = msgs.approxQuantile("msg_id", [0.5], 0.0)[0]
    msgs.where(F.col("msg_id") <= cut).repartition(4).write.parquet(f"{out}/input")
    stream = lambda: streamq.ingest_positions_stream(spark, base, out, messages=f"{out}/input", batch_bytes=1)
    _, table = stream()
    first = table.current(spark).count()
    # a later delivery arrives while the stream is stopped
    msgs.where(F.col("msg_id") > cut).repartition(4).write.mode("append").parquet(f"{out}/input")
    stream()
    # restarting with nothing new changes nothing
    stream()
    final = table.current(spark)
    batch = streamq.upsert_messages_batch(spark, base)
    assert first > 0
    assert _rows(final) == _rows(batch)
    n_batches = spark.read.parquet(f"{out}/positions/deltas").select("batch_id").distinct().count()
    assert n_batches == 8


def test_replayed_batch_changes_nothing(spark):
    base = data_dir("sf0.01")
    table = KeyedTable(f"{run_dir(spark, 'replay-test')}/positions")
    table.create_if_absent(spark, read_table(spark, base, "position_store"))
    assert not table.create_if_absent(spark, read_table(spark, base, "position_store"))
    writes = as_writes(read_table(spark, base, "position_store").limit(50).withColumn(
        "written_at", F.col("written_at") + F.expr("INTERVAL 1 DAY")).withColumn("msg_id", F.lit(7).cast("bigint")), 1)
    table.write_delta(writes, 0)
    once = _rows(table.current(spark))
    table.write_delta(writes, 0)
    assert _rows(table.current(spark)) == once


def test_running_counts_go_on_after_a_restart(spark):
    base, out = data_dir("sf0.01"), run_dir(spark, "counts-test")
    msgs = read_table(spark, base, "stream_msgs")
    for part in range(3):
        msgs.where(F.col("msg_id") % 3 == part).repartition(2).write.mode("append").parquet(f"{out}/input")
        totals = streamq.region_counts(streamq._message_stream(spark, base, f"{out}/input", batch_bytes=1))
        found = running_result(totals, ["region"], out)
        so_far = streamq.region_counts(classify_messages(msgs.where(F.col("msg_id") % 3 <= part), read_table(spark, base, "space_cells")))
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, so_far.collect()))
    assert spark.read.parquet(f"{out}/changes").select("batch_id").distinct().count() == 6


def test_replay_puts_cut_seconds_together(spark):
    base = data_dir("sf0.001")
    whole, cut = (streamq.stream_replay(spark, base, size).orderBy("seq").collect() for size in (10**9, 1))
    assert whole == cut
    assert [r["seq"] for r in cut] == list(range(len(cut)))
    assert all(a["t"] < b["t"] for a, b in zip(cut, cut[1:]))


def test_parse_messages_keeps_malformed_apart(spark, tmp_path):
    base = data_dir("sf0.01")
    out = str(tmp_path / "messages")
    good = streamq.parse_messages_to_tables(spark, base, out)
    bad = streamq.message_quarantine(spark, out)
    assert good.count() + bad.count() == read_table(spark, base, "stream_msgs").count()
    assert bad.join(good, "msg_id").isEmpty()


def test_killed_writes_do_not_block_a_restart(spark):
    base = data_dir("sf0.001")
    out = run_dir(spark, "killed-test")
    # What a killed write leaves behind: a folder without a commit marker.
    os.makedirs(f"{out}/positions/versions/00000000-dead/_temporary")
    _, table = streamq.ingest_positions_stream(spark, base, out)
    assert _rows(table.current(spark)) == _rows(streamq.upsert_messages_batch(spark, base))


def test_flushed_rows_leave_the_table(spark):
    base = data_dir("sf0.01")
    out = run_dir(spark, "flush-test")
    streamq.region_flush_stream(spark, base, out, 20)
    moved, left = streamq.flushed_rows(spark, out), streamq.unflushed_rows(spark, out)
    assert moved.count() > 0
    assert left.groupBy("region").count().where("count >= 20").isEmpty()
    # A key can be written again after its first row has moved; the newest row of each key is the batch result.
    both = as_writes(moved, 0).unionByName(as_writes(left, 0))
    assert _rows(latest_writes(both)) == _rows(streamq.upsert_messages_batch(spark, base))
    # Every logged flush has moved the rows of a full region, corrected rows counting once.
    assert moved.groupBy("region", "flush_batch").count().where("count < 10").isEmpty()


def test_zone_events_go_on_after_a_stop(spark, tmp_path):
    """The messages arrive in four files, the last two after a restart; the events are those of one run over all."""
    base, out = data_dir("sf0.01"), run_dir(spark, "zone-test")
    messages = read_table(spark, base, "stream_msgs").orderBy("msg_id").toArrow()
    size = -(-len(messages) // 4)
    for run_no in range(2):
        for n in range(2 * run_no, 2 * run_no + 2):
            path = tmp_path / f"{n}.parquet"
            pq.write_table(messages.slice(n * size, size), path)
            os.utime(path, (1_000_000 + n, 1_000_000 + n))
        events = streamq.zone_event_stream(spark, base, out, str(tmp_path), 1)
    assert len(os.listdir(f"{out}/events")) >= 4
    assert_same(events, duck(base), streamq.STREAM_ZONE_EVENTS_SQL)
    kinds = {}
    for e in sorted(events.collect(), key=lambda e: e.t):
        assert e.kind == ("leave" if kinds.get((e.window_id, e.taxi_id)) == "enter" else "enter")
        kinds[e.window_id, e.taxi_id] = e.kind
    assert kinds


def test_a_window_that_holds_both_messages_of_a_step_gives_no_event(spark):
    windows = spark.createDataFrame([(1, 0.0, 0.0, 4.0, 4.0, 0, 100), (2, 2.0, 0.0, 4.0, 4.0, 0, 100)], "window_id bigint, x1 double, y1 double, x2 double, y2 double, t1 bigint, t2 bigint")
    steps = [(7, 1, 10, 1.0, 1.0, None, None, None), (7, 2, 20, 3.0, 1.0, 10, 1.0, 1.0), (7, 3, 30, 4.0, 1.0, 20, 3.0, 1.0)]
    events = crossings(spark.createDataFrame(steps, STEPS), windows)
    assert sorted(map(tuple, events.collect())) == [(1, 7, 1, 10, "enter"), (1, 7, 3, 30, "leave"), (2, 7, 2, 20, "enter"), (2, 7, 3, 30, "leave")]
    # each step is judged where it meets the window: no rows are gathered by window
    assert "Aggregate" not in events._jdf.queryExecution().executedPlan().toString()
