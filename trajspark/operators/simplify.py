"""Thin tracks to the samples that keep their shape.

A track keeps its ends; between two kept samples the one farthest from the straight line is kept too if it is farther than
the tolerance, and so on. Spark brings each track together in order; inside a task all tracks of a batch, and all their
open parts, advance together, so nothing recurses however long a track is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shape_samples(x: np.ndarray, y: np.ndarray, first: np.ndarray, tolerance: float) -> np.ndarray:
    """Which samples of tracks laid end to end are kept; ``first`` marks the first sample of each track."""
    keep = first | np.append(first[1:], True)
    left_out = np.flatnonzero(~keep)
    while len(left_out):
        kept = np.flatnonzero(keep)
        after = np.searchsorted(kept, left_out)
        a, b = kept[after - 1], kept[after]
        along_x, along_y = x[b] - x[a], y[b] - y[a]
        off_x, off_y = x[left_out] - x[a], y[left_out] - y[a]
        length = along_x**2 + along_y**2
        share = np.clip((off_x * along_x + off_y * along_y) / np.where(length > 0, length, 1), 0, 1)
        far = np.sqrt((off_x - share * along_x) ** 2 + (off_y - share * along_y) ** 2)
        starts = np.flatnonzero(np.diff(a, prepend=-1))
        part = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(a)))
        most = np.maximum.reduceat(far, starts)
        # the first of equally far samples
        farthest = np.flatnonzero(far == most[part])
        farthest = farthest[np.diff(part[farthest], prepend=-1) > 0]
        bent = most > tolerance
        keep[left_out[farthest[bent]]] = True
        left_out = left_out[bent[part]]
        left_out = left_out[~keep[left_out]]
    return keep


def whole_tracks(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join and cut batches so that no track is split; each table comes with the marks of its first samples."""
    waiting: list[pa.Table] = []
    for batch in (*batches, None):
        if batch is None:
            ready, waiting = waiting, []
        else:
            table = pa.Table.from_batches([batch])
            last = len(table) - 1 if len(table) else None
            if last is None:
                continue
            same = np.logical_and.reduce([np.asarray(table[k]) == table[k][last].as_py() for k in keys])
            cut = int(np.argmax(same))
            joins = cut == 0 and (not waiting or all(waiting[-1][k][-1] == table[k][0] for k in keys))
            if joins:
                waiting.append(table)
                continue
            ready, waiting = [*waiting, table.slice(0, cut)], [table.slice(cut)]
        if sum(map(len, ready)):
            rows = pa.concat_tables(ready)
            changed = [np.diff(np.asarray(rows[k]), prepend=np.asarray(rows[k][:1]) - 1) != 0 for k in keys]
            yield rows, np.logical_or.reduce(changed)


def simplify_tracks(samples: DataFrame, keys: list[str], tolerance: float) -> DataFrame:
    """The kept rows of ``samples`` with ``pos``, their 0-based place among the kept ones of their track.

    A track is all samples that share ``keys`` (whole numbers, never null), in the order of (t, line_id). Its samples come
    together in one task, so keys should bound a track, for example to a taxi's day.
    """
    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, first in whole_tracks(batches, keys):
            keep = shape_samples(np.asarray(rows["lon"]), np.asarray(rows["lat"]), first, tolerance)
            count = np.cumsum(keep) - 1
            pos = count - np.repeat(count[first], np.diff(np.flatnonzero(first), append=len(first)))
            yield from rows.append_column("pos", pa.array(pos)).filter(pa.array(keep)).combine_chunks().to_batches()

    ordered = samples.repartition(*keys).sortWithinPartitions(*keys, "t", "line_id")
    return ordered.mapInArrow(thin, samples.withColumn("pos", F.lit(0).cast("long")).schema)
