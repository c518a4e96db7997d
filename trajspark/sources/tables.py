"""Reading the Parquet tables a dataset folder holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "gps_lines": "line_id bigint, file string, line string",
    "taxi_map": "raw_id string, dense_id bigint",
    "space_cells": "cell_id bigint, path string, x1 double, y1 double, x2 double, y2 double",
    "stream_msgs": "msg_id bigint, received_at timestamp_ntz, line string",
    "position_store": "region bigint, taxi_id bigint, t bigint, lo float, la float, s int, written_at timestamp_ntz",
    "query_windows": "window_id bigint, x1 double, y1 double, x2 double, y2 double, t1 bigint, t2 bigint",
    "point_probes": "probe_id bigint, lon double, lat double, t bigint",
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its schema, so no file is opened to find one out."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
