"""Boxes in space and time that lie within other boxes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajspark.functions.geometry import contains_box
from trajspark.session import broadcast_if_small

DAY = 86_400
# Halvings from the extent of all boxes down to the finest keys.
LEVELS = 8


def boxes_inside(windows: DataFrame, boxes: DataFrame) -> DataFrame:
    """(window, box) pairs where the box lies within the window, edges included.

    Both sides have x1, y1, x2, y2, t1, t2; the result has the windows' other columns and those of the boxes, which must
    differ. A box lies where its lower corner does, and that is one key on each level of a pyramid of grids and one day. A
    window looks on the level whose keys are at least its size, at no more than 2 x 2 of them for each of its days.
    """
    frame = boxes.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("x1", "y1", "t1") for f in (F.min, F.max))).first()
    if frame.min_x1 is None:
        return windows.limit(0).drop("x1", "y1", "x2", "y2", "t1", "t2").join(boxes.drop("x1", "y1", "x2", "y2", "t1", "t2"))
    size = max(frame.max_x1 - frame.min_x1, frame.max_y1 - frame.min_y1, 1e-9)
    step = F.lit(size) / F.pow(F.lit(2), F.col("level"))
    day = lambda t: F.floor(t / DAY)
    place = lambda value, low: F.floor((value - F.lit(low)) / step)

    placed = boxes.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))).select(
        "*", place(F.col("x1"), frame.min_x1).alias("kx"), place(F.col("y1"), frame.min_y1).alias("ky"), day(F.col("t1")).alias("day_key"))

    def span(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(low, high))

    # only the part of a window where boxes begin matters
    cut = windows.select(
        "*", *(F.greatest(c, F.lit(frame[f"min_{c}"])).alias(f"low_{c}") for c in ("x1", "y1", "t1")),
        *(F.least(high, F.lit(frame[f"max_{low}"])).alias(f"high_{low}") for low, high in (("x1", "x2"), ("y1", "y2"), ("t1", "t2"))),
    ).where("low_x1 <= high_x1 and low_y1 <= high_y1 and low_t1 <= high_t1")
    extent = F.greatest(F.expr("high_x1 - low_x1"), F.expr("high_y1 - low_y1"), F.lit(size / 2**LEVELS))
    asked = cut.withColumn("level", F.greatest(F.floor(F.log2(F.lit(size) / extent)), F.lit(0)).cast("int"))
    asked = asked.withColumn("kx", span(place(F.col("low_x1"), frame.min_x1), place(F.col("high_x1"), frame.min_x1)))
    asked = asked.withColumn("ky", span(place(F.col("low_y1"), frame.min_y1), place(F.col("high_y1"), frame.min_y1)))
    asked = asked.withColumn("day_key", span(day(F.col("low_t1")), day(F.col("high_t1"))))

    edges = ("x1", "y1", "x2", "y2", "t1", "t2")
    keys = ["level", "kx", "ky", "day_key"]
    own = [c for c in windows.columns if c not in edges]
    asked = asked.select(*keys, *own, *(F.col(c).alias(f"w_{c}") for c in edges))
    return placed.join(broadcast_if_small(asked), keys).where(contains_box("w_", "")).select(*own, *(c for c in boxes.columns if c not in edges))
