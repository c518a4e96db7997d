"""Skew-safe 0-based position of each row within its group (or globally).

``row_number() over (partition by g order by k)`` sends a whole group to one
task; a key holding a third of the rows would make that task hold a third of
the data.  Here the rows are range-partitioned on (g, k), so a hot group is
spread over many partitions in order.  Each row then learns its position in
its partition (``monotonically_increasing_id`` after the sort), the first
position of its group in that partition, and how many rows of its group lie
in earlier partitions (a running sum over a small per-partition summary).
The sum of the two gives the exact group position.

The tagged rows are written under the shared root and read back, so the
positions are fixed once and survive executor loss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trajspark.session import broadcast_if_small, saved

_LOW33 = (1 << 33) - 1


def add_ordinal(
    df: DataFrame,
    order_cols: list[str],
    group_cols: list[str] | tuple = (),
    name: str = "idx",
    num_partitions: int | None = None,
    checkpoint: bool = True,
    in_ranges: bool = False,
) -> DataFrame:
    """Add ``name`` (bigint): 0-based rank of the row in ``group_cols`` by ``order_cols``.

    ``order_cols`` must make the order strict within a group (add a unique
    column as the last key), otherwise ties get an arbitrary order.  With
    ``in_ranges`` the partitions of ``df`` already hold one range of that order
    after the other, and its rows are not moved again.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    keys = group_cols + list(order_cols)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        (df if in_ranges else df.repartitionByRange(n, *keys))
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_LOW33)))
        .drop("_mid")
    )
    if checkpoint:
        tagged = saved(tagged, "ordinals")
    spans = tagged.groupBy("_pid", *group_cols).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    if group_cols:
        w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1
        )
    spans = spans.withColumn(
        "_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).cast("bigint")
    ).select(
        F.col("_pid").alias("_s_pid"),
        *[F.col(g).alias(f"_s_{g}") for g in group_cols],
        "_first", "_before",
    )
    cond = [F.col("_pid") == F.col("_s_pid")] + [
        F.col(g).eqNullSafe(F.col(f"_s_{g}")) for g in group_cols
    ]
    joined = tagged.join(broadcast_if_small(spans), on=reduce(lambda a, b: a & b, cond))
    return joined.withColumn(
        name, F.col("_before") + F.col("_pos") - F.col("_first")
    ).drop("_pid", "_pos", "_s_pid", "_first", "_before", *[f"_s_{g}" for g in group_cols])
