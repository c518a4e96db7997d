"""Counting on a raster: how many rectangles cover each pixel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pixel(value: str, low: float, size: float, pixels: int):
    """The pixel of a coordinate, rounded half up."""
    return F.floor((F.col(value) - F.lit(low)) * F.lit(pixels) / F.lit(size) + F.lit(0.5))


def cover_counts(rects: DataFrame, width: int, height: int) -> DataFrame:
    """(px, py, n) for each pixel that ``n`` >= 1 of ``rects`` cover.

    ``rects`` has the pixels px1, py1, px2, py2 of its corners, both covered. A rectangle only marks where counts change:
    up at its lower corner, down behind its edges. Running sums along rows, then columns, give the counts, so a
    rectangle costs the same whatever its size.
    """
    inside = rects.where(f"px1 < {width} and py1 < {height} and px2 >= 0 and py2 >= 0").select(
        F.greatest("px1", F.lit(0)).alias("x"), F.greatest("py1", F.lit(0)).alias("y"), (F.col("px2") + 1).alias("x_end"), (F.col("py2") + 1).alias("y_end"))
    corner = lambda x, y, change: F.struct(F.col(x).alias("px"), F.col(y).alias("py"), F.lit(change).alias("change"))
    corners = F.explode(F.array(corner("x", "y", 1), corner("x_end", "y", -1), corner("x", "y_end", -1), corner("x_end", "y_end", 1)))
    changes = inside.select(corners.alias("corner")).groupBy("corner.px", "corner.py").agg(F.sum("corner.change").alias("change"))

    pixels = rects.sparkSession.range(width * height).select((F.col("id") % width).alias("px"), F.floor(F.col("id") / width).alias("py"))
    along = lambda fixed, moving: Window.partitionBy(fixed).orderBy(moving).rowsBetween(Window.unboundedPreceding, 0)
    rows = pixels.join(changes, ["px", "py"], "left").withColumn("row", F.sum(F.coalesce("change", F.lit(0))).over(along("py", "px")))
    counts = rows.withColumn("n", F.sum("row").over(along("px", "py")))
    return counts.where("n > 0").select(F.col("px").cast("int").alias("px"), F.col("py").cast("int").alias("py"), "n")
