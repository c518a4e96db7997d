"""Geometry as Spark Column expressions.

Rectangles are (x1, y1, x2, y2) with x1 <= x2 and y1 <= y2; boxes add a time
axis (t1, t2).  Three boundary rules are kept apart on purpose:

* a point lies in a rectangle half-open: ``x1 <= x < x2`` and ``y1 <= y < y2``;
* two rectangles intersect when their interiors overlap (open, touching edges
  do not count);
* containment of one rectangle in another is closed (edges included).

All functions build JVM-side expressions, so they run inside whole-stage
codegen; none of them calls Python per row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.col(v)


class Rect(NamedTuple):
    """Four Column expressions of a rectangle."""

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @classmethod
    def of(cls, x1="x1", y1="y1", x2="x2", y2="y2", table: str | None = None) -> "Rect":
        if table:
            return cls(*(F.col(f"{table}.{n}") for n in (x1, y1, x2, y2)))
        return cls(_c(x1), _c(y1), _c(x2), _c(y2))


def contains_point(r: Rect, x, y) -> Column:
    """Half-open point-in-rectangle test."""
    x, y = _c(x), _c(y)
    return (r.x1 <= x) & (x < r.x2) & (r.y1 <= y) & (y < r.y2)


def contains_rect(outer: Rect, inner: Rect) -> Column:
    """Closed containment of ``inner`` in ``outer``."""
    return (
        (outer.x1 <= inner.x1) & (inner.x2 <= outer.x2)
        & (outer.y1 <= inner.y1) & (inner.y2 <= outer.y2)
    )


def intersects(a: Rect, b: Rect) -> Column:
    """Open overlap of two rectangles (shared edges do not count)."""
    return (a.x1 < b.x2) & (b.x1 < a.x2) & (a.y1 < b.y2) & (b.y1 < a.y2)


def clip(a: Rect, b: Rect) -> Rect:
    """Overlap rectangle: greatest of the lower corners, least of the upper ones."""
    return Rect(
        F.greatest(a.x1, b.x1), F.greatest(a.y1, b.y1),
        F.least(a.x2, b.x2), F.least(a.y2, b.y2),
    )


def center(r: Rect) -> tuple[Column, Column]:
    return (r.x1 + r.x2) / 2.0, (r.y1 + r.y2) / 2.0


def width(r: Rect) -> Column:
    return r.x2 - r.x1


def height(r: Rect) -> Column:
    return r.y2 - r.y1


def buffer(r: Rect, dw, dh) -> Rect:
    """Grow a rectangle by ``dw`` left and right and ``dh`` below and above."""
    dw, dh = F.lit(dw), F.lit(dh)
    return Rect(r.x1 - dw, r.y1 - dh, r.x2 + dw, r.y2 + dh)


def translate(r: Rect, dx, dy) -> Rect:
    dx, dy = F.lit(dx), F.lit(dy)
    return Rect(r.x1 + dx, r.y1 + dy, r.x2 + dx, r.y2 + dy)


def is_valid(r: Rect) -> Column:
    """A rectangle is usable when no corner is NaN or null and it is not inverted."""
    no_nan = ~(F.isnan(r.x1) | F.isnan(r.y1) | F.isnan(r.x2) | F.isnan(r.y2))
    return F.coalesce(no_nan & (r.x1 < r.x2) & (r.y1 < r.y2), F.lit(False))


def min_dist_point(r: Rect, x, y) -> Column:
    """Distance from a point to the nearest point of the closed rectangle."""
    x, y = _c(x), _c(y)
    dx = F.greatest(r.x1 - x, F.lit(0.0), x - r.x2)
    dy = F.greatest(r.y1 - y, F.lit(0.0), y - r.y2)
    return F.sqrt(dx * dx + dy * dy)


def max_dist_point(r: Rect, x, y) -> Column:
    """Distance from a point to the farthest corner of the rectangle."""
    x, y = _c(x), _c(y)
    dx = F.greatest(F.abs(x - r.x1), F.abs(x - r.x2))
    dy = F.greatest(F.abs(y - r.y1), F.abs(y - r.y2))
    return F.sqrt(dx * dx + dy * dy)


def gap_dist(a: Rect, b: Rect) -> Column:
    """Gap between two rectangles; 0 when they touch or overlap."""
    gx = F.greatest(F.lit(0.0), b.x1 - a.x2, a.x1 - b.x2)
    gy = F.greatest(F.lit(0.0), b.y1 - a.y2, a.y1 - b.y2)
    return F.sqrt(gx * gx + gy * gy)


def span_dist(a: Rect, b: Rect) -> Column:
    """Diagonal of the smallest rectangle holding both."""
    dx = F.greatest(a.x2, b.x2) - F.least(a.x1, b.x1)
    dy = F.greatest(a.y2, b.y2) - F.least(a.y1, b.y1)
    return F.sqrt(dx * dx + dy * dy)


def dist_flat(x1, y1, x2, y2) -> Column:
    """Planar distance in degrees."""
    dx, dy = _c(x1) - _c(x2), _c(y1) - _c(y2)
    return F.sqrt(dx * dx + dy * dy)


def dist_3d(x1, y1, z1, x2, y2, z2) -> Column:
    """Euclidean distance over x, y and time."""
    dx, dy, dz = _c(x1) - _c(x2), _c(y1) - _c(y2), (_c(z1) - _c(z2)).cast("double")
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def time_overlaps(a1, a2, b1, b2) -> Column:
    """Closed overlap of two time ranges."""
    return (_c(a1) <= _c(b2)) & (_c(b1) <= _c(a2))


def grid_cell(lon, lat, left: float, down: float, right: float, top: float, n: int):
    """Uniform n-by-n grid cell of a point; (-1, -1) outside [left, right) x [down, top)."""
    lon, lat = _c(lon), _c(lat)
    inside = (lon >= left) & (lon < right) & (lat >= down) & (lat < top)
    gx = F.floor((lon - F.lit(left)) / F.lit((right - left) / n)).cast("int")
    gy = F.floor((lat - F.lit(down)) / F.lit((top - down) / n)).cast("int")
    return (
        F.when(inside, gx).otherwise(F.lit(-1)),
        F.when(inside, gy).otherwise(F.lit(-1)),
    )


def contains_box(outer: str, inner: str) -> Column:
    """Closed containment of one box in space and time in another; each is named by the prefix of its columns."""
    rect = lambda prefix: Rect.of(*(f"{prefix}{c}" for c in ("x1", "y1", "x2", "y2")))
    times = (F.col(f"{outer}t1") <= F.col(f"{inner}t1")) & (F.col(f"{inner}t2") <= F.col(f"{outer}t2"))
    return contains_rect(rect(outer), rect(inner)) & times
