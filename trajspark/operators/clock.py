"""Tracks put on one clock: the position of each moving thing at every full interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajspark.operators.segments import with_neighbour


def on_clock(samples: DataFrame, every: int, longest_gap: int, key: str = "taxi_id") -> DataFrame:
    """(key, t, lon, lat) for every multiple ``t`` of ``every`` seconds at which the position is known.

    Between two samples at most ``longest_gap`` seconds apart it lies on the straight line between them. Otherwise it is
    known only at a sample's own time; of samples at the same time the last by ``line_id`` counts. A sample answers for the
    moments until the next one, at most ``longest_gap / every`` + 1 of them, so no range of time is filled in for gaps.
    """
    linked = with_neighbour(samples.select(key, "t", "line_id", "lon", "lat"), ["t", "lon", "lat"], "next", step=1, key=key)
    gap = F.col("next.t") - F.col("t")
    # the last second that this sample answers for; before its own time if the next sample has the same
    until = F.when(gap <= longest_gap, F.col("next.t") - 1).otherwise(F.col("t"))
    first = F.ceil(F.col("t") / every) * every
    moments = linked.withColumns({"gap": gap, "first": first, "until": until}).where("first <= until").withColumn(
        "moment", F.explode(F.sequence("first", "until", F.lit(every).cast("bigint"))))
    share = (F.col("moment") - F.col("t")) / F.col("gap")
    between = lambda c: F.when(F.col("moment") == F.col("t"), F.col(c)).otherwise(F.col(c) + (F.col(f"next.{c}") - F.col(c)) * share)
    return moments.select(key, F.col("moment").alias("t"), between("lon").alias("lon"), between("lat").alias("lat"))
