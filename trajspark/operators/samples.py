"""Sample-level operators: repeat removal, record text, flag unpivot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_KEY = ("taxi_id", "t", "lon", "lat")


def dedupe_samples(samples: DataFrame, key=SAMPLE_KEY, keep_min: str = "line_id") -> DataFrame:
    """One row per ``key``: the row with the smallest ``keep_min``.

    ``keep_min`` must be unique and not null.  Each other column is taken
    with ``min_by(column, keep_min)``, so all columns come from the same row.
    The buffers are fixed-width, so Spark plans a code-generated hash
    aggregate that combines map-side before the shuffle; a heavily repeated
    key never gathers its copies in one place, and nothing is sorted.
    """
    key = list(key)
    rest = [c for c in samples.columns if c not in key and c != keep_min]
    agg = samples.groupBy(*key).agg(
        F.min(keep_min).alias(keep_min),
        *[F.min_by(c, keep_min).alias(c) for c in rest],
    )
    return agg.select(*samples.columns)


def fixed6(c) -> Column:
    """Decimal text with exactly six decimals."""
    return F.format_string("%.6f", F.col(c) if isinstance(c, str) else c)


RECORD_COLUMNS = ("taxi_id", "lon", "lat", "speed", "angle", "a1", "a2", "a3", "end_t")


def record_text(prefix_cols: tuple = (), of: str = "") -> Column:
    """Sample as comma text: [prefix,] then RECORD_COLUMNS, whose names may begin with ``of``."""
    parts = [F.col(c).cast("string") for c in prefix_cols] + [
        fixed6(f"{of}{c}") if c in ("lon", "lat") else F.col(f"{of}{c}").cast("string") for c in RECORD_COLUMNS
    ]
    return F.concat_ws(",", *parts)


def unpivot_flags(samples: DataFrame) -> DataFrame:
    """Each sample as three rows (flag number, value)."""
    return samples.select(F.expr("stack(3, 1, a1, 2, a2, 3, a3) as (flag, value)"))
