"""Areas of any shape where points lie densely.

A point is a core point when at least ``least`` points, itself included, lie within ``radius``. Core points within the
radius of each other share an area, and so do all along a chain of them.

Points are keyed on a grid whose keys are so small that all points of a key are near each other. A key with ``least``
points or more needs no distances at all: they are core points of one area. So chains run between keys, not points, and
of two keys only those points are compared that can be nearest to the other: the outermost of each row or column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajspark.operators.components import connected_components
from trajspark.session import saved


def _near(radius: int) -> Column:
    dx, dy = F.col("x") - F.col("to_x"), F.col("y") - F.col("to_y")
    return dx * dx + dy * dy <= radius * radius


def _beside(points: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    """``points`` once for each key at one of ``offsets`` from their own, as (to_kx, to_ky)."""
    steps = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in offsets)))
    return points.withColumn("_step", steps).select(
        *points.columns, (F.col("kx") + F.col("_step.i")).alias("to_kx"), (F.col("ky") + F.col("_step.j")).alias("to_ky"))


def _other(points: DataFrame, *cols: str) -> DataFrame:
    return points.select(*(F.col(c).alias(f"to_{c}") for c in ("kx", "ky", "x", "y", *cols)))


def dense_areas(points: DataFrame, radius: int, least: int) -> DataFrame:
    """Rows of ``points`` with ``area`` and ``core``, for every area that a point belongs to; none for the others.

    ``points`` has whole numbers ``x``, ``y`` and a unique ``id``. Points that are not core points themselves belong to
    all areas with a core point within ``radius``. An area is named by one of its keys.
    """
    side = max(1, math.isqrt(radius * radius // 2))
    reach = radius // side + 1
    steps = [(i, j) for i in range(-reach, reach + 1) for j in range(-reach, reach + 1)]
    keyed = points.select("*", F.floor(F.col("x") / side).alias("kx"), F.floor(F.col("y") / side).alias("ky"))
    crowds = keyed.groupBy("kx", "ky").agg(F.count("*").alias("crowd"))
    keyed = saved(keyed.join(crowds, ["kx", "ky"]), "areas")

    place = ["to_kx", "to_ky"]
    sparse = keyed.where(F.col("crowd") < least)
    met = _beside(sparse, steps).join(_other(keyed), place).where(_near(radius))
    counted = met.groupBy("id").agg((F.count("*") >= least).alias("core"))
    judged = saved(keyed.join(counted, "id", "left").withColumn("core", F.coalesce("core", F.lit(True))), "areas")

    # points of the key on the left or below that can be nearest to the other key, and the other way round
    core = judged.where("core")
    ends = lambda low, row, col: core.groupBy("kx", "ky", row).agg((F.min if low else F.max)(col).alias(col)).select("kx", "ky", "x", "y")
    sideways = _beside(ends(False, "y", "x"), [(i, j) for i, j in steps if i > 0]).join(_other(ends(True, "y", "x")), place)
    upwards = _beside(ends(False, "x", "y"), [(i, j) for i, j in steps if i == 0 and j > 0]).join(_other(ends(True, "x", "y")), place)
    key = lambda kx, ky: F.shiftleft(F.col(kx), 32) + F.col(ky)
    links = sideways.unionByName(upwards).where(_near(radius)).select(key("kx", "ky").alias("a"), key("to_kx", "to_ky").alias("b"))
    areas = connected_components(core.select(key("kx", "ky").alias("node")), links)
    core = saved(core.withColumn("node", key("kx", "ky")).join(areas, "node").withColumnRenamed("component", "area"), "areas")

    border = _beside(judged.where("not core"), steps).join(_other(core, "area"), place).where(_near(radius))
    border = border.withColumnRenamed("to_area", "area").dropDuplicates(["id", "area"])
    return core.select(*points.columns, "area", "core").unionByName(border.select(*points.columns, "area", "core"))
