"""The corpus pipeline on odd rows: each stage takes effect, and clean documents stay."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from trajspark.llm.tables import settle
from trajspark.session import run_dir


def test_stages(spark, odd_docs):
    # made-up insults and copies
    more = [(1000 + n, prose(2000 + n, 60) + " you grumbling twerp" * (n % 2), "en", f"s{n % 3}", 1, "r", "s", "d", 1) for n in range(120)]
    more += [(2000, prose(2000, 60).replace(" ", "\t ", 1), "en", "s0", 1, "r", "s", "d", 1), (2001, prose(2002, 60) + " end", "en", "s0", 1, "r", "s", "d", 1)]
    docs = odd_docs.union(spark.createDataFrame(more, odd_docs.schema))
    folder = run_dir(spark, "pipeline-input")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1000 + n, n % 2) for n in range(90)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = settle(stage(spark, docs, folder), "stage")
        assert name == "packing" or docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = {1000 + n for n in range(0, 120, 2)}
    assert clean <= kept[0] and not kept[0] & {1001 + n for n in range(0, 120, 2)}
    assert clean <= kept[1] and 2000 not in kept[1] and 2001 in kept[1]
    assert clean <= kept[2] and 2001 not in kept[2]
    assert kept[4] == kept[3] <= kept[2]


def test_whole_run_on_empty_tables(spark, no_docs):
    folder = run_dir(spark, "pipeline-input")
    no_docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).agg(F.count("*")).first()[0] == 0
