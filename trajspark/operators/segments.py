"""Each sample next to the one before or after it on the same taxi's way.

``lag() over (partition by taxi)`` would sort a taxi's whole history in one task. Here a window holds one taxi for one
span of time, so the samples move once and a busy taxi is spread over many tasks. Only the samples at the edge of a span
look further, in a table with one row for each taxi and span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trajspark.functions import geometry as G
from trajspark.session import saved

DAY = 86_400


def with_neighbour(
    samples: DataFrame, cols: list[str], name: str, step: int = -1, key: str = "taxi_id",
    order: tuple[str, ...] = ("t", "line_id"), span: int = DAY,
) -> DataFrame:
    """Add ``name``: a struct of ``cols`` of the sample before (``step`` -1) or after (1) within ``key``; null where there
    is none. ``order`` starts with a time in seconds, and ``span`` is how much of it one window holds."""
    near = Window.partitionBy(key, "_span").orderBy(*order)
    beside, beyond = (F.lag, F.lead) if step < 0 else (F.lead, F.lag)
    tagged = saved(samples.withColumn("_span", F.floor(F.col(order[0]) / span)).select(
        "*", beside(F.struct(*cols)).over(near).alias(name), beyond(F.lit(True)).over(near).isNull().alias("_edge")
    ), "neighbours")
    spans = Window.partitionBy(key).orderBy("_span")
    edges = tagged.where("_edge").select(key, "_span", F.struct(*cols).alias("_own"))
    edges = edges.select(key, "_span", beside("_own").over(spans).alias("_far"))
    inner = tagged.where(F.col(name).isNotNull())
    outer = tagged.where(F.col(name).isNull()).join(edges, [key, "_span"]).withColumn(name, F.col("_far"))
    return inner.select(*samples.columns, name).unionByName(outer.select(*samples.columns, name))


def consecutive_pairs(samples: DataFrame, cols: list[str], key: str = "taxi_id") -> DataFrame:
    """Each sample that has a predecessor (by (t, line_id) within ``key``), with
    the predecessor's ``cols`` as ``prev_<col>``."""
    linked = with_neighbour(samples, cols, "_before", key=key).where("_before is not null")
    return linked.select(*samples.columns, *(F.col(f"_before.{c}").alias(f"prev_{c}") for c in cols))


def segment_measures(pairs: DataFrame) -> DataFrame:
    """Time gap, planar distance and space-time distance of each pair."""
    return pairs.select(
        "*",
        (F.col("t") - F.col("prev_t")).alias("dt"),
        G.dist_flat("lon", "lat", "prev_lon", "prev_lat").alias("dist"),
        G.dist_3d("lon", "lat", "t", "prev_lon", "prev_lat", "prev_t").alias("dist3"),
    )
