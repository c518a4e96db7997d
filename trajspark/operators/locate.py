"""Point-in-cell location as a hash join on a uniform grid key.

A bare range condition (``x1 <= lon < x2 and ...``) plans as a nested-loop
join.  Instead every cell is expanded to the keys of a uniform grid it
overlaps, each point computes its own grid key, and the two sides meet in an
equi-join; the exact half-open containment stays as the residual predicate.
The grid index is derived from the cell table (a dimension table) and is
broadcast only after its row count is checked; the point side is streamed and
never shuffled.

Because subtraction, division by a positive constant and ``floor`` are
monotone in floating point, a point inside a cell always gets a key inside the
cell's inclusive key range, so the join finds exactly the cells a brute-force
scan finds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajspark.functions.geometry import Rect, contains_point, intersects, is_valid
from trajspark.session import broadcast_if_small

# Finest grid side; the index has at most MAX_SIDE^2 keys plus edge overlaps.
MAX_SIDE = 1024


@dataclass(frozen=True)
class Grid:
    x0: float
    y0: float
    dx: float
    dy: float
    nx: int
    ny: int

    def key(self, x: Column, y: Column) -> Column:
        """Grid key of a point; null outside the grid.

        Division can round a point just inside the upper edge up to the next
        key, so the first key past the edge counts as the last one.
        """
        kx = F.floor((x - F.lit(self.x0)) / F.lit(self.dx))
        ky = F.floor((y - F.lit(self.y0)) / F.lit(self.dy))
        inside = (kx >= 0) & (kx <= self.nx) & (ky >= 0) & (ky <= self.ny)
        kx, ky = F.least(kx, F.lit(self.nx - 1)), F.least(ky, F.lit(self.ny - 1))
        return F.when(inside, kx * self.ny + ky).cast("bigint")

    def coarser(self, level: int) -> "Grid":
        """The grid whose keys each cover 2^level by 2^level keys of this one."""
        f = 1 << level
        return Grid(self.x0, self.y0, self.dx * f, self.dy * f,
                    -(-self.nx // f), -(-self.ny // f))


def grid_for(cells: DataFrame, max_side: int = MAX_SIDE) -> Grid:
    """Choose a grid over the cells' bounding box, fine enough for the smallest cell."""
    r = Rect.of()
    row = (
        cells.where(is_valid(r))
        .agg(
            F.min("x1").alias("x0"), F.min("y1").alias("y0"),
            F.max("x2").alias("xe"), F.max("y2").alias("ye"),
            F.min(F.col("x2") - F.col("x1")).alias("w"),
            F.min(F.col("y2") - F.col("y1")).alias("h"),
        )
        .first()
    )
    if row is None or row["x0"] is None:
        return Grid(0.0, 0.0, 1.0, 1.0, 1, 1)
    nx = max(1, min(max_side, math.ceil((row["xe"] - row["x0"]) / row["w"])))
    ny = max(1, min(max_side, math.ceil((row["ye"] - row["y0"]) / row["h"])))
    return Grid(row["x0"], row["y0"], (row["xe"] - row["x0"]) / nx,
                (row["ye"] - row["y0"]) / ny, nx, ny)


def key_span(lo: Column, hi: Column, origin: float, step: float, n: int):
    """First and last grid column (or row) overlapped by the closed range [lo, hi]."""
    a = F.floor((lo - F.lit(origin)) / F.lit(step))
    b = F.floor((hi - F.lit(origin)) / F.lit(step))
    return F.greatest(a, F.lit(0)).cast("int"), F.least(b, F.lit(n - 1)).cast("int")


def grid_index(cells: DataFrame, grid: Grid, keep_span: bool = False) -> DataFrame:
    """One row per (grid key, cell overlapping that key).

    With ``keep_span`` the first column and row of the cell's key range are
    kept as ``_cax`` and ``_cay``.
    """
    ax, bx = key_span(F.col("x1"), F.col("x2"), grid.x0, grid.dx, grid.nx)
    ay, by = key_span(F.col("y1"), F.col("y2"), grid.y0, grid.dy, grid.ny)
    return (
        cells.where(is_valid(Rect.of()))
        .select("cell_id", "x1", "y1", "x2", "y2",
                ax.alias("ax"), bx.alias("bx"), ay.alias("ay"), by.alias("by"))
        .where((F.col("ax") <= F.col("bx")) & (F.col("ay") <= F.col("by")))
        .withColumn("kx", F.explode(F.sequence("ax", "bx")))
        .withColumn("ky", F.explode(F.sequence("ay", "by")))
        .select(
            (F.col("kx").cast("bigint") * grid.ny + F.col("ky")).alias("_gkey"),
            F.col("cell_id").alias("_cell_id"),
            F.col("x1").alias("_cx1"), F.col("y1").alias("_cy1"),
            F.col("x2").alias("_cx2"), F.col("y2").alias("_cy2"),
            *([F.col("ax").alias("_cax"), F.col("ay").alias("_cay")] if keep_span else []),
        )
    )


def locate_cells(
    points: DataFrame,
    cells: DataFrame,
    x: Column | str = "lon",
    y: Column | str = "lat",
    out: str = "cell_id",
    keep_bounds: bool = False,
) -> DataFrame:
    """Add ``out``: the id of the cell holding (x, y) half-open, or -1.

    ``cells`` needs ``cell_id, x1, y1, x2, y2``; cells are expected not to
    overlap (see ``check_cells``).  With ``keep_bounds`` the matched cell's
    corners are kept as ``cell_x1 .. cell_y2`` (null when unlocated).
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    grid = grid_for(cells)
    index = broadcast_if_small(grid_index(cells, grid))
    keyed = points.withColumn("_px", xc).withColumn("_py", yc).withColumn(
        "_pkey", grid.key(F.col("_px"), F.col("_py"))
    )
    cond = (F.col("_pkey") == F.col("_gkey")) & contains_point(
        Rect(F.col("_cx1"), F.col("_cy1"), F.col("_cx2"), F.col("_cy2")),
        F.col("_px"), F.col("_py"),
    )
    joined = keyed.join(index, on=cond, how="left").withColumn(
        out, F.coalesce(F.col("_cell_id"), F.lit(-1).cast("bigint"))
    )
    if keep_bounds:
        joined = (
            joined.withColumnRenamed("_cx1", "cell_x1").withColumnRenamed("_cy1", "cell_y1")
            .withColumnRenamed("_cx2", "cell_x2").withColumnRenamed("_cy2", "cell_y2")
        )
    return joined.drop("_px", "_py", "_pkey", "_gkey", "_cell_id", "_cx1", "_cy1", "_cx2", "_cy2")


def first_zone(points: DataFrame, zones: DataFrame, x: str = "lon", y: str = "lat",
               out: str = "zone_id", side: int = 64) -> DataFrame:
    """Add ``out``: the smallest id of the overlapping ``zones`` (cell_id, x1,
    y1, x2, y2) that hold (x, y) half-open, or -1; always one row per point.

    Each key of a coarse grid lists its zones in order, up to the first that
    covers the whole key: no later one can win there.  A point reads the list
    of its key, so it never meets all zones and needs no aggregation.
    """
    grid = grid_for(zones, side)
    keys = grid_index(zones, grid)
    kx, ky = F.floor(F.col("_gkey") / grid.ny), F.col("_gkey") % grid.ny
    slack = 1e-6

    def covers(lo: str, hi: str, k: Column, origin: float, step: float) -> Column:
        return (F.col(lo) <= F.lit(origin) + (k - slack) * step) & (F.col(hi) >= F.lit(origin) + (k + 1 + slack) * step)

    whole = covers("_cx1", "_cx2", kx, grid.x0, grid.dx) & covers("_cy1", "_cy2", ky, grid.y0, grid.dy)
    last = keys.groupBy("_gkey").agg(F.min(F.when(whole, F.col("_cell_id"))).alias("_last"))
    listed = (
        keys.join(last, "_gkey")
        .where(F.col("_last").isNull() | (F.col("_cell_id") <= F.col("_last")))
        .groupBy("_gkey")
        .agg(F.sort_array(F.collect_list(F.struct("_cell_id", "_cx1", "_cy1", "_cx2", "_cy2"))).alias("_zones"))
    )
    keyed = points.withColumn("_pkey", grid.key(F.col(x), F.col(y)))
    holding = F.filter("_zones", lambda z: contains_point(
        Rect(z["_cx1"], z["_cy1"], z["_cx2"], z["_cy2"]), F.col(x), F.col(y)))
    joined = keyed.join(broadcast_if_small(listed), F.col("_pkey") == F.col("_gkey"), "left")
    return joined.withColumn(
        out, F.coalesce(F.get(holding, 0)["_cell_id"], F.lit(-1).cast("bigint"))
    ).drop("_pkey", "_gkey", "_zones")


def _level_spans(lo_x: Column, hi_x: Column, lo_y: Column, hi_y: Column, grid: Grid, level: Column):
    """Key columns and rows of a rectangle on the pyramid level given per row,
    moved into the level's grid, plus the level's row count (for packing)."""
    scale = F.pow(F.lit(2), level).cast("bigint")

    def span(lo: Column, hi: Column, origin: float, step: float, n: int):
        nj = F.floor((F.lit(n) + scale - 1) / scale)
        width = F.lit(step) * scale

        def clamp(v: Column) -> Column:
            return F.least(F.greatest(v, F.lit(0)), nj - 1).cast("int")

        return clamp(F.floor((lo - F.lit(origin)) / width)), clamp(F.floor((hi - F.lit(origin)) / width)), nj

    ax, bx, _ = span(lo_x, hi_x, grid.x0, grid.dx, grid.nx)
    ay, by, ny = span(lo_y, hi_y, grid.y0, grid.dy, grid.ny)
    return ax, bx, ay, by, ny


def _explode_keys(df: DataFrame, key: str) -> DataFrame:
    return (
        df.withColumn("_kx", F.explode(F.sequence("_ax", "_bx")))
        .withColumn("_ky", F.explode(F.sequence("_ay", "_by")))
        .withColumn(key, F.col("_kx").cast("bigint") * F.col("_ny") + F.col("_ky"))
    )


def overlapping_cells(rects: DataFrame, cells: DataFrame) -> DataFrame:
    """All (rectangle, cell) pairs whose interiors overlap, as a grid-key equi-join.

    ``rects`` needs valid ``x1, y1, x2, y2`` (x1 < x2, y1 < y2); the result is
    every rectangle column plus ``cell_id, cx1, cy1, cx2, cy2``.

    Each rectangle is keyed on the pyramid level (see ``Grid.coarser``) whose
    keys are at least as wide and tall as the rectangle, so it touches at most
    2 x 2 keys whatever its size.  The cells are listed under the keys they
    overlap on every level (a dimension table, broadcast after a size check).
    Two rectangles that overlap share a key on every level; a pair is kept
    only at its lowest shared key, so it comes out once and nothing is
    shuffled.  The exact open-overlap test stays as the residual predicate.
    """
    base = grid_for(cells)
    top = max(base.nx, base.ny).bit_length()
    c = cells.where(is_valid(Rect.of())).select(
        F.col("cell_id").alias("_cell_id"), F.col("x1").alias("_cx1"), F.col("y1").alias("_cy1"),
        F.col("x2").alias("_cx2"), F.col("y2").alias("_cy2"),
    ).withColumn("_ilvl", F.explode(F.sequence(F.lit(0), F.lit(top))))
    cax, cbx, cay, cby, cny = _level_spans(
        F.col("_cx1"), F.col("_cx2"), F.col("_cy1"), F.col("_cy2"), base, F.col("_ilvl"))
    index = _explode_keys(
        c.select("*", cax.alias("_ax"), cbx.alias("_bx"), cay.alias("_ay"), cby.alias("_by"), cny.alias("_ny")),
        "_gkey",
    ).select("_ilvl", "_gkey", "_cell_id", "_cx1", "_cy1", "_cx2", "_cy2",
             F.col("_ax").alias("_cax"), F.col("_ay").alias("_cay"))
    index = broadcast_if_small(index)

    def level_for(size: Column, step: float) -> Column:
        return F.ceil(F.log2(size / F.lit(step)))

    lvl = F.least(F.greatest(
        level_for(F.col("x2") - F.col("x1"), base.dx), level_for(F.col("y2") - F.col("y1"), base.dy),
        F.lit(0)), F.lit(top)).cast("int")
    keyed = rects.withColumn("_lvl", lvl)
    ax, bx, ay, by, ny = _level_spans(F.col("x1"), F.col("x2"), F.col("y1"), F.col("y2"), base, F.col("_lvl"))
    keyed = _explode_keys(
        keyed.select("*", ax.alias("_ax"), bx.alias("_bx"), ay.alias("_ay"), by.alias("_by"), ny.alias("_ny")),
        "_wkey",
    )
    cell = Rect(F.col("_cx1"), F.col("_cy1"), F.col("_cx2"), F.col("_cy2"))
    cond = (
        (F.col("_lvl") == F.col("_ilvl")) & (F.col("_wkey") == F.col("_gkey"))
        & (F.col("_kx") == F.greatest("_ax", "_cax")) & (F.col("_ky") == F.greatest("_ay", "_cay"))
        & intersects(Rect.of(), cell)
    )
    return keyed.join(index, cond).select(
        *rects.columns, F.col("_cell_id").alias("cell_id"),
        F.col("_cx1").alias("cx1"), F.col("_cy1").alias("cy1"),
        F.col("_cx2").alias("cx2"), F.col("_cy2").alias("cy2"),
    )
