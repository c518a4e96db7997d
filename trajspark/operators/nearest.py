"""Exact k nearest cells of each point, found through a pyramid of grid keys.

Distances are planar, from the point to the closed cell rectangle (0 inside
or on the edge).  Pairing every point with every cell would make the work
grow with points x cells, so the search runs level by level on coarser and
coarser copies of the location grid (see ``locate.Grid.coarser``):

* at level j a key is ``2^j`` base keys wide, and the search radius ``r`` is
  the smaller key side, so the square ``[x-r, x+r] x [y-r, y+r]`` of a point
  touches at most 3 x 3 keys; each cell is listed under every key it
  overlaps (a small dimension table, broadcast after a size check);
* point keys and cell keys meet in an equi-join; a (point, cell) pair that
  shares several keys is kept only at the lowest shared key, so no pair is
  emitted twice and nothing is shuffled to remove repeats;
* every cell within distance ``r`` overlaps the square, so it is among the
  candidates.  When at least ``k`` candidates lie within ``r`` (with a small
  margin for rounding), the ``k`` best candidates are the exact answer.
  Otherwise the point moves on to the next level.  At the coarsest level
  one key covers all cells, so every point is answered.

The first level is the one whose search square would hold about ``k`` cells
if the cells were spread evenly; where they are not, points simply move on.

Per level, only the points still open are processed; each level's answers
and the open points are checkpointed to the shared folder, which cuts the
lineage of the loop.  Points whose coordinates are null, NaN or infinite
have no distance to anything and get no rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trajspark.functions.geometry import Rect, is_valid, max_dist_point, min_dist_point
from trajspark.operators.locate import grid_for, grid_index
from trajspark.session import broadcast_if_small, shared_root

# Candidates count as inside the search radius only below this share of it,
# so that rounding in the distance can never drop a cell the square missed.
_MARGIN = 1.0 - 1e-9


def _span_in_grid(lo: Column, hi: Column, origin: float, step: float, n: int):
    """Key columns (or rows) of [lo, hi], moved into 0..n-1 (a square beside
    the grid keeps its nearest edge key, which only adds candidates)."""
    def clamp(v: Column) -> Column:
        return F.least(F.greatest(v, F.lit(0)), F.lit(n - 1)).cast("int")

    a = F.floor((lo - F.lit(origin)) / F.lit(step))
    b = F.floor((hi - F.lit(origin)) / F.lit(step))
    return clamp(a), clamp(b)


def _first_level(base, n_cells: int, k: int) -> int:
    """Lowest level whose search square would hold ``k`` evenly spread cells."""
    area = base.dx * base.nx * base.dy * base.ny
    want = math.sqrt(k * area / (4.0 * max(n_cells, 1)))
    level = 0
    while min(base.dx, base.dy) * (1 << level) < want and (1 << level) < max(base.nx, base.ny):
        level += 1
    return level


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def nearest_cells(
    points: DataFrame,
    cells: DataFrame,
    k: int,
    id_col: str = "probe_id",
    x: str = "lon",
    y: str = "lat",
) -> DataFrame:
    """Per point, its ``k`` nearest cells ranked by (dmin, cell_id).

    Returns ``id_col, rank (1..k), cell_id, dmin, dmax`` where ``dmax`` is
    the distance to the farthest corner.  Fewer than ``k`` rows come back
    only when there are fewer than ``k`` usable cells.  Point ids must be
    unique.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = points.sparkSession
    shared_root(spark)
    base = grid_for(cells)
    levels = max(base.nx, base.ny).bit_length() + 1
    start = _first_level(base, cells.where(is_valid(Rect.of())).count(), k)
    pending = (
        points.where(_finite(F.col(x)) & _finite(F.col(y)))
        .select(F.col(id_col).alias("_id"), F.col(x).alias("_px"), F.col(y).alias("_py"))
        .checkpoint(eager=True)
    )
    answers = []
    for level in range(start, levels):
        g = base.coarser(level)
        last = level == levels - 1 or (g.nx == 1 and g.ny == 1)
        r = min(g.dx, g.dy)
        ax, bx = _span_in_grid(F.col("_px") - r, F.col("_px") + r, g.x0, g.dx, g.nx)
        ay, by = _span_in_grid(F.col("_py") - r, F.col("_py") + r, g.y0, g.dy, g.ny)
        keyed = (
            pending.select("*", ax.alias("_ax"), bx.alias("_bx"), ay.alias("_ay"), by.alias("_by"))
            .withColumn("_covers", F.lit(last) | (
                (F.col("_ax") == 0) & (F.col("_bx") == g.nx - 1)
                & (F.col("_ay") == 0) & (F.col("_by") == g.ny - 1)))
            .withColumn("_kx", F.explode(F.sequence("_ax", "_bx")))
            .withColumn("_ky", F.explode(F.sequence("_ay", "_by")))
            .withColumn("_pkey", F.col("_kx").cast("bigint") * g.ny + F.col("_ky"))
        )
        index = broadcast_if_small(grid_index(cells, g, keep_span=True))
        first_shared = (
            (F.col("_kx") == F.greatest("_ax", "_cax")) & (F.col("_ky") == F.greatest("_ay", "_cay"))
        )
        rect = Rect(F.col("_cx1"), F.col("_cy1"), F.col("_cx2"), F.col("_cy2"))
        pairs = keyed.join(index, (F.col("_pkey") == F.col("_gkey")) & first_shared).select(
            "_id", "_covers", F.col("_cell_id").alias("cell_id"),
            min_dist_point(rect, "_px", "_py").alias("dmin"),
            max_dist_point(rect, "_px", "_py").alias("dmax"),
        )
        by_point = Window.partitionBy("_id")
        ranked = (
            pairs.withColumn("rank", F.row_number().over(by_point.orderBy("dmin", "cell_id")))
            .withColumn("_near", F.count_if(F.col("dmin") <= F.lit(r * _MARGIN)).over(by_point))
            .where(F.col("rank") <= k)
            .withColumn("_done", F.col("_covers") | (F.col("_near") >= k))
            .checkpoint(eager=True)
        )
        done = ranked.where("_done")
        answers.append(done.select(F.col("_id").alias(id_col), "rank", "cell_id", "dmin", "dmax"))
        if last:
            break
        pending = pending.join(
            done.where(F.col("rank") == 1).select("_id"), on="_id", how="left_anti"
        ).checkpoint(eager=True)
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, answers)
