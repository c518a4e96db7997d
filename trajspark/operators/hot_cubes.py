"""Cubes of space and time with significantly more points around them than elsewhere (Getis-Ord Gi*)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_cubes(points: DataFrame, axes: Sequence[str], shape: Sequence[int], least_z: float) -> DataFrame:
    """One row per cube whose score ``z`` is above ``least_z``: its place on the axes, own points ``n``, ``near`` and ``z``.

    ``points`` has a whole number for each axis, from 0 up to the axis's length in ``shape``; points outside are left out.
    ``near`` counts the cube and all that touch it, also at a corner. A cube without points has a row too when those around
    it are busy. Points are counted per cube first, so what follows is bounded by the number of cubes.
    """
    inside = " and ".join(f"{axis} >= 0 and {axis} < {size}" for axis, size in zip(axes, shape, strict=True))
    counts = points.where(inside).groupBy(*axes).agg(F.count("*").alias("n")).checkpoint()
    exact = F.col("n").cast("decimal(19,0)")
    total, squares = (int(x or 0) for x in counts.agg(F.sum("n"), F.sum(exact * exact)).first())
    cubes, block = math.prod(shape), 3 ** len(shape)
    # the mean and deviation over all cubes, empty ones included, from whole numbers
    spread = math.sqrt(cubes * squares - total * total) / cubes
    scale = spread * math.sqrt((block * cubes - block**2) / (cubes - 1))

    around = counts.withColumn("own", F.lit(True))
    for axis in axes:
        moves = F.explode(F.array(*(F.struct((F.col(axis) + step).alias("at"), F.lit(step == 0).alias("same")) for step in (-1, 0, 1))))
        around = around.withColumn("move", moves).withColumns({axis: F.col("move.at"), "own": F.col("own") & F.col("move.same")}).drop("move")
    sums = around.where(inside).groupBy(*axes).agg(F.sum(F.when(F.col("own"), F.col("n")).otherwise(0)).alias("n"), F.sum("n").alias("near"))
    if not scale:
        return sums.withColumn("z", F.lit(0.0)).where(F.lit(False))
    return sums.withColumn("z", (F.col("near") - F.lit(block * total / cubes)) / F.lit(scale)).where(F.col("z") > least_z)
