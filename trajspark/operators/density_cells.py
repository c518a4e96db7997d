"""A new quadtree cell set from the samples themselves: small cells where they are dense, large ones elsewhere."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajspark.session import shared_root


def midpoints(low: float, high: float, levels: int) -> np.ndarray:
    """Ends of the parts that ``levels`` halvings of a range leave, each middle taken as (low + high) / 2."""
    ends = np.array([low, high])
    for _ in range(levels):
        ends = np.insert(ends, np.arange(1, len(ends)), (ends[:-1] + ends[1:]) / 2)
    return ends


def density_cells(points: DataFrame, root: tuple[float, float, float, float], parts: int = 100, levels: int = 16) -> DataFrame:
    """Leaves of the quadtree over ``root`` whose nodes are split while they hold more than 1 / ``parts`` of its points
    (lon, lat) and lie above level ``levels``: path, level, x1, y1, x2, y2, n. Empty leaves are rows too.

    Points are counted once, on the finest keys. Those counts are added up for all levels, and a leaf is a child of a split
    node that isn't split itself. At most ``parts`` nodes of a level are split, so the tree stays small.
    """
    spark = points.sparkSession
    shared_root(spark)
    ends = {"x": midpoints(root[0], root[2], levels), "y": midpoints(root[1], root[3], levels)}

    def place(axis: str):
        return F.pandas_udf(lambda values: pd.Series(np.searchsorted(ends[axis], values, side="right") - 1), "long")

    size = 2**levels
    keyed = points.select(place("x")("lon").alias("kx"), place("y")("lat").alias("ky"))
    finest = keyed.where(f"kx >= 0 and ky >= 0 and kx < {size} and ky < {size}").groupBy("kx", "ky").agg(F.count("*").alias("n"))
    higher = lambda key: F.expr(f"shiftright({key}, {levels} - level)").alias(key)
    nodes = finest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels)))).select("level", higher("kx"), higher("ky"), "n")
    nodes = nodes.groupBy("level", "kx", "ky").agg(F.sum("n").alias("n")).checkpoint()
    total = nodes.where("level = 0").select(F.col("n").alias("total"))
    split = nodes.where(F.col("level") < levels).join(F.broadcast(total)).where(f"{parts} * n > total").select("level", "kx", "ky")

    quarters = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (0, 1) for j in (0, 1))))
    children = split.withColumn("q", quarters).select(
        (F.col("level") + 1).alias("level"), (2 * F.col("kx") + F.col("q.i")).alias("kx"), (2 * F.col("ky") + F.col("q.j")).alias("ky"))
    top = spark.range(1).select(F.lit(0).alias("level"), F.col("id").alias("kx"), F.col("id").alias("ky"))
    keys = ["level", "kx", "ky"]
    leaves = top.unionByName(children).join(split, keys, "left_anti").join(nodes, keys, "left")

    corners = spark.createDataFrame(pd.DataFrame({"at": np.arange(size + 1), **ends}))
    for axis in ("x", "y"):
        for n in (1, 2):
            found = corners.select(F.col("at").alias("_at"), F.col(axis).alias(f"{axis}{n}"))
            at = F.expr(f"shiftleft(k{axis} + {n - 1}, {levels} - level)")
            leaves = leaves.join(found, at == F.col("_at")).drop("_at")
    # 0 NW, 1 NE, 2 SW, 3 SE
    bit = lambda key, n: F.expr(f"shiftright({key}, level - {n}) & 1")
    digits = F.concat(*(F.when(F.col("level") >= n, (2 * (1 - bit("ky", n)) + bit("kx", n)).cast("string")).otherwise("") for n in range(1, levels + 1)))
    return leaves.select(F.concat(F.lit("q"), digits).alias("path"), "level", "x1", "y1", "x2", "y2", F.coalesce("n", F.lit(0)).alias("n"))
