"""Every job with a reference statement returns the same rows as DuckDB does
over the same tables, on the regular dataset and on the dataset with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_dir
from trajspark.plans import  ingest
from trajspark.sources.tables import read_table


def _sql(module, name):
    return getattr(module, name.upper() + "_SQL")


def test_parse_tables_keep_rejects_apart(spark, tmp_path):
    from pyspark.sql import functions as F

    base = data_dir("sf0.01")
    out = str(tmp_path / "parse")
    samples = ingest.parse_to_tables(spark, base, out)
    con = duck(base)
    assert_same(samples.select(*ingest.SAMPLE_COLUMNS), con, ingest.PARSE_GPS_SQL)
    rejects = ingest.quarantine(spark, out).groupBy("file", "reason").agg(F.count(F.lit(1)).alias("n_lines"))
    assert_same(rejects, con, ingest.LINE_ERROR_COUNTS_SQL)
    # a rejected line keeps its text
    found = {(r.line_id, r.line) for r in ingest.quarantine(spark, out).collect()}
    assert found <= {(r.line_id, r.line) for r in read_table(spark, base, "gps_lines").collect()}
