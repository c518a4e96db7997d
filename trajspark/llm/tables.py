"""Helpers shared by the text operators: settled tables, running totals over blocks, batches of bounded size."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trajspark.session import hadoop_path, run_dir


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    Later steps start from the written rows, so nothing above is computed twice and a lost executor costs no
    more than its running tasks.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Tables between the steps of one job, each written once and removed when no later step reads it.

    Once a table is written, the shuffle files that led to it are of no more use, so they go too.
    """

    CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession):
        self.spark, self.paths = spark, {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = run_dir(self.spark, name)
        before = self.spark.conf.get(self.CLEANUP, "false")
        self.spark.conf.set(self.CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(self.CLEANUP, before)
        self.paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Remove tables that this job saved; other names are passed over."""
        for name in names:
            if path := self.paths.pop(name, None):
                fs, folder = hadoop_path(self.spark, path)
                fs.delete(folder, True)


def source_key(source: Column) -> Column:
    """Text key of a source that is never null and sorts by code point, null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def running_total(
    rows: DataFrame, name: str, value: str, block: str, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and including this one, and ``whole``: over all rows.

    With ``within``, both sums are over the rows that share those columns.

    ``block`` is a non-null number that never falls along ``order``. One task sorts one block; what came before a
    block is read from a table with one row per block, so no key is ever sorted whole, however many rows it has.
    """
    keys = [*within, block]
    earlier = Window.partitionBy(*within).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy(*keys)
        .agg(F.sum(value).alias("_sum"))
        .select(
            *keys,
            F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
            F.sum("_sum").over(Window.partitionBy(*within)).alias("whole"),
        )
    )
    here = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(before, keys)
        .withColumn(name, F.col("_before") + F.sum(value).over(here))
        .drop("_before")
    )


def portions(batch: pa.RecordBatch, text: str, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text, so memory doesn't follow the batch."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[text]), 0), dtype=np.int64)
    part = np.cumsum(sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for start, end in itertools.pairwise(edges):
        if end > start:
            yield batch.slice(start, end - start)
