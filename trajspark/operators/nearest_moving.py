"""The nearest moving objects to a point at a time, each at its last known position.

A sample is its object's last known position from its own time until the next sample, or until it is too old. So the
question becomes one about samples that are valid at a moment: they meet the points on a slot of time and a square of
space. Points that find too few near them try again with larger squares.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trajspark.functions.geometry import dist_flat
from trajspark.operators.segments import with_neighbour
from trajspark.session import shared_root

# Squares grow by this factor from one try to the next.
GROWTH = 4
# Only what lies clearly within the searched distance counts as found, whatever the rounding.
MARGIN = 1 - 1e-9


def valid_positions(samples: DataFrame, max_age: int) -> DataFrame:
    """Samples that are ever the last known ones of their taxi, with ``until``, the last second they are."""
    linked = with_neighbour(samples.select("taxi_id", "t", "line_id", "lon", "lat"), ["t"], "next", step=1)
    until = F.least(F.col("t") + max_age, F.col("next.t") - 1)
    return linked.withColumn("until", until).where("until >= t").drop("next", "line_id")


def nearest_moving(points: DataFrame, samples: DataFrame, k: int, max_age: int) -> DataFrame:
    """Per point (probe_id, lon, lat, t) its ``k`` nearest taxis: probe_id, rank, taxi_id, t, lon, lat, dist.

    A taxi counts with its latest sample by (t, line_id) up to the point's time, if that is at most ``max_age`` seconds
    old. Ties go to the smaller taxi_id. Points with a coordinate that is no finite number have no distance to anything.
    """
    shared_root(points.sparkSession)
    slots = F.sequence(F.floor(F.col("t") / max_age), F.floor(F.col("until") / max_age))
    valid = valid_positions(samples, max_age).withColumn("slot", F.explode(slots)).checkpoint()
    finite = lambda c: (F.abs(c) < math.inf) & ~F.isnan(c)
    left = points.where(finite("lon") & finite("lat")).select(
        "probe_id", F.col("lon").alias("x"), F.col("lat").alias("y"), F.col("t").alias("at"), F.floor(F.col("t") / max_age).alias("slot"))

    extent = valid.agg(
        (F.max("lon") - F.min("lon")).alias("width"), (F.max("lat") - F.min("lat")).alias("height"),
        F.try_divide(F.count("*"), F.countDistinct("slot")).alias("taxis")).first()
    if not extent.taxis:
        return valid.select(F.lit(0).cast("long").alias("probe_id"), F.lit(0).alias("rank"), "taxi_id", "t", "lon", "lat", F.lit(0.0).alias("dist"))
    whole = max(extent.width, extent.height)
    # a square that holds k taxis where they are spread evenly
    side = max(math.sqrt(k * extent.width * extent.height / extent.taxis), whole / 2**20)
    found = []
    while True:
        last = side >= whole
        key = lambda c, step=0: F.lit(0) if last else F.floor(F.col(c) / side) + step
        around = F.explode(F.array(*map(F.lit, (0,) if last else (-1, 0, 1))))
        asked = left.withColumn("i", around).withColumn("j", around).withColumn("kx", key("x", F.col("i"))).withColumn("ky", key("y", F.col("j")))
        here = valid.withColumn("kx", key("lon")).withColumn("ky", key("lat"))
        pairs = asked.join(here, ["slot", "kx", "ky"]).where("at between t and until")
        pairs = pairs.select("probe_id", "taxi_id", "t", "lon", "lat", dist_flat("x", "y", "lon", "lat").alias("dist"))
        if not last:
            pairs = pairs.where(F.col("dist") <= side * MARGIN)
        order = Window.partitionBy("probe_id").orderBy("dist", "taxi_id")
        ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if last:
            found.append(ranked)
            break
        ranked = ranked.checkpoint()
        done = ranked.where(F.col("rank") == k).select("probe_id")
        found.append(ranked.join(done, "probe_id", "left_semi"))
        left = left.join(done, "probe_id", "left_anti").checkpoint()
        side *= GROWTH
    return reduce(DataFrame.unionByName, found).select("probe_id", "rank", "taxi_id", "t", "lon", "lat", "dist")
