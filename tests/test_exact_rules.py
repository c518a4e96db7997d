"""Lines, messages and lookups at their edges, and cells through text and quadtree."""

from __future__ import annotations

import re

import pytest

from tests.conftest import data_dir
from trajspark.functions.timefmt import relative_seconds
from trajspark.operators.locate import first_zone, locate_cells
from trajspark.plans import ingest
from trajspark.sources.gps_lines import parse_fields, split_fields
from trajspark.sources.messages import classify_messages
from trajspark.sources.tables import read_table

CELL = "cell_id bigint, x1 double, y1 double, x2 double, y2 double"


def test_text_after_a_line_end_counts(spark):
    good = "20250301000000,000001,116.5,40.0,1.0,2.0,1,0,1,20250301000001"
    # deliberately damaged lines
    lines = [good, good + "\r", good + "\r\r", good + "\n", good.replace("116.5", "116.5\n"), good.replace("0000,0", "0000\n,0")]
    df = spark.createDataFrame([(n, "f", x) for n, x in enumerate(lines)], "line_id bigint, file string, line string")
    fields = split_fields(df)
    assert {r.line_id: r.f_end for r in fields.collect()}[2].endswith("\r")
    got = {r.line_id: r for r in parse_fields(fields).collect()}
    assert got[0]._lon == got[1]._lon == 116.5 and got[4]._lon is None
    times = spark.createDataFrame([("20250301000001",), ("20250301000001\n",)], "t string")
    assert [r[0] for r in times.select(relative_seconds("t")).collect()] == [1, None]


def test_message_with_a_final_line_end_is_malformed(spark):
    rows = [(1, None, "5\t7,0.5,0.5,3"), (2, None, "5\t7,0.5,0.5,3\n")]
    msgs = spark.createDataFrame(rows, "msg_id bigint, received_at timestamp, line string")
    cells = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0)], CELL)
    assert {r.msg_id: r.valid for r in classify_messages(msgs, cells).collect()} == {1: True, 2: False}


def test_point_just_inside_the_upper_edge(spark):
    cells = spark.createDataFrame([(1, 0.1, 0.1, 0.4, 0.7), (2, 0.4, 0.1, 0.7, 0.7)], CELL)
    points = spark.createDataFrame([(0.6999999999999998, 0.6999999999999998), (0.7, 0.5), (0.75, 0.5)], "lon double, lat double")
    assert [r.cell_id for r in locate_cells(points, cells).orderBy("lon").collect()] == [2, -1, -1]


def test_first_of_overlapping_zones_wins(spark):
    zones = spark.createDataFrame([(5, 0.0, 0.0, 10.0, 10.0), (3, 2.0, 2.0, 4.0, 4.0), (9, 9.0, 9.0, 12.0, 12.0)], CELL)
    points = [(1.0, 1.0, 5), (3.0, 3.0, 3), (4.0, 4.0, 5), (9.5, 9.5, 5), (11.0, 11.0, 9), (12.0, 12.0, -1), (float("nan"), 1.0, -1), (None, 1.0, -1)]
    df = spark.createDataFrame(points, "lon double, lat double, want bigint")
    got = first_zone(df, zones).collect()
    assert len(got) == len(points) and all(r.zone_id == r.want for r in got)


def test_gps_files_by_pattern(spark, tmp_path):
    # Made-up lines; the first ends in a carriage return, the last holds letters.
    line = "20250301000010,000001,0.5,0.5,1.0,2.0,0,1,0,20250301000020"
    for name, text in (("2025-03-01/Info-01", f"{line}\r\n{line}\n"), ("2025-03-02/Info-02", "abc\n"), ("other/Info-01", line)):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(text.encode())
    ids = spark.createDataFrame([("000001", 5)], "raw_id string, dense_id long")
    cells = spark.createDataFrame([(1, 0.0, 0.0, 1.0, 1.0)], "cell_id long, x1 double, y1 double, x2 double, y2 double")
    rows = ingest.load_gps_files(f"{tmp_path}/2025-*/Info-*", ids, cells, str(tmp_path / "out")).collect()
    assert [(r.file, r.taxi_id, r.t, r.cell_id) for r in rows] == [("2025-03-01/Info-01", 5, 10, 1)] * 2
    bad = ingest.quarantine(spark, str(tmp_path / "out")).collect()
    assert [(r.file, r.reason) for r in bad] == [("2025-03-02/Info-02", "arity")]


def test_position_far_off_the_raster(spark, tmp_path):
    # made up for the test: a longitude that lost its decimal point
    lines = [(n, "f", f"20250301000000,000001,{lon},39.9,1.0,2.0,1,0,1,20250301000001") for n, lon in enumerate(["116475285.0", "116.4"])]
    spark.createDataFrame(lines, "line_id bigint, file string, line string").write.parquet(f"{tmp_path}/gps_lines.parquet")
    spark.createDataFrame([("000001", 1)], "raw_id string, dense_id bigint").write.parquet(f"{tmp_path}/taxi_map.parquet")
    read_table(spark, data_dir("sf0.01"), "space_cells").write.parquet(f"{tmp_path}/space_cells.parquet")
    assert [tuple(r) for r in ingest.raster_density(spark, str(tmp_path)).collect()] == [(230, 141, 1)]


@pytest.mark.parametrize("job", [ingest.samples, ingest.classified, ingest.clean, ingest.unknown_taxi_ids])
def test_parsing_is_small_enough_to_be_compiled(spark, capsys, job):
    # the JVM only ever interprets methods of 8000 bytes or more, which is many times slower
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        job(spark, data_dir("sf0.01")).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
