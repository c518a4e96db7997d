"""Greedy size-bounded chunks per key: a chunk closes once its size reaches a
threshold, and the next line opens a new one.

The rule is sequential within a key, so a key that holds a large share of the
rows cannot simply go to one task.  Instead:

1. rows are range-partitioned on (key, order) and checkpointed, so every
   partition holds a sorted, contiguous stretch and a hot key spans many
   partitions;
2. each partition summarises how it would continue a key it did not start:
   for every possible size of the chunk still open when it begins, the first
   close position follows from prefix sums, and the rest of the stretch is
   determined by that position; the summary has one row per distinct first
   close (at most threshold / smallest line + 1 rows) plus one for its last key,
   and is carried on from batch to batch, so a task holds one batch at a time;
3. the summaries of each key are chained in partition order, one task per key,
   to find the open size and chunk number each partition starts with;
4. each partition, joined with its start, emits chunk pieces batch by batch, and
   pieces of a chunk that crosses a boundary are combined by an aggregate.

Per-partition work runs on Arrow batches with numpy; Spark does the
partitioning, ordering and the final aggregation.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajspark.session import shared_root

# The per-partition functions travel to the Python workers by value, so the
# workers need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = ("pid long, key long, part string, c_lo long, c_hi long, "
                  "closes long, c_out long")
START_SCHEMA = "_pid long, _open long, _chunk long"
PIECE_SCHEMA = "key long, chunk long, n long, size long, begin_t long, end_t long"


def _runs(keys: np.ndarray) -> list[tuple[int, int]]:
    cut = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    starts = np.concatenate([[0], cut])
    ends = np.concatenate([cut, [len(keys)]])
    return list(zip(starts.tolist(), ends.tolist()))


class _Run:
    """Greedy chunking over one key's stretch of sizes inside a partition."""

    def __init__(self, sizes: np.ndarray, threshold: int):
        self.p = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        self.n = len(sizes)
        self.t = threshold
        self.memo: dict[int, tuple[int, int]] = {}

    def close_from(self, start: int, acc: int) -> int:
        """Index of the line closing the chunk that has ``acc`` bytes before ``start``; n if none."""
        need = self.t - acc + self.p[start]
        return int(np.searchsorted(self.p, need, side="left")) - 1 if need <= self.p[-1] else self.n

    def fresh(self, start: int) -> tuple[int, int]:
        """(closes, open size at the end) starting with an empty chunk at ``start``."""
        chain = []
        pos = start
        while pos < self.n and pos not in self.memo:
            chain.append(pos)
            j = self.close_from(pos, 0)
            pos = j + 1 if j < self.n else self.n
        closes, c_out = self.memo.get(pos, (0, 0)) if pos < self.n else (0, 0)
        for s in reversed(chain):
            j = self.close_from(s, 0)
            if j < self.n:
                closes, c_out = closes + 1, c_out
            else:
                closes, c_out = 0, int(self.p[self.n] - self.p[s])
            self.memo[s] = (closes, c_out)
        return self.memo[start] if start < self.n else (0, 0)

    def after(self, j: int) -> tuple[int, int]:
        return (0, 0) if j + 1 >= self.n else self.fresh(j + 1)

    def entries(self):
        """Rows (c_lo, c_hi, closes, c_out) for incoming open sizes 0..threshold-1."""
        total = int(self.p[-1])
        out = []
        j0 = self.close_from(0, 0)
        for j in range(0, min(j0, self.n - 1) + 1):
            lo = self.t - int(self.p[j + 1])
            hi = self.t - int(self.p[j]) - 1
            lo, hi = max(lo, 0), min(hi, self.t - 1)
            if lo > hi:
                continue
            closes, c_out = self.after(j)
            out.append((lo, hi, closes + 1, c_out))
        if total < self.t:
            out.append((0, self.t - total - 1, 0, -total))
        return out


def _extend(entries: list[tuple], run: _Run) -> list[tuple]:
    """Carry a summary over the next lines of the same key.

    An entry says what follows from open sizes ``c_lo`` to ``c_hi``: how many chunks close, and the size of the one open
    then. While none has closed, that size depends on the one at the start, so minus the bytes added is kept instead.
    """
    further, total, out = None, int(run.p[-1]), []
    for lo, hi, closes, c_out in entries:
        if closes == 0:
            further = run.entries() if further is None else further
            for low, high, more, end in further:
                first, last = max(lo, low + c_out), min(hi, high + c_out)
                if first <= last:
                    out.append((first, last, more, end if more else end + c_out))
            continue
        j = run.close_from(0, c_out)
        if j < run.n:
            more, end = run.after(j)
            out.append((lo, hi, closes + 1 + more, end))
        else:
            out.append((lo, hi, closes, c_out + total))
    return out


def _summarise(threshold: int):
    def run(batches):
        pid = key = None
        first_key, first = None, []
        for pdf in batches:
            if not len(pdf):
                continue
            keys, sizes = pdf["_key"].to_numpy(), pdf["_size"].to_numpy(dtype=np.int64)
            if pid is None:
                pid, key = int(pdf["_pid"].iloc[0]), keys[0]
                first_key, entries = key, [(0, threshold - 1, 0, 0)]
            runs = _runs(keys)
            for s, e in runs:
                if keys[s] != key:
                    if key == first_key:
                        first = entries
                    # a key that starts here starts with an empty chunk
                    key, entries = keys[s], [(0, 0, 0, 0)]
                if key == first_key or e == len(keys):
                    entries = _extend(entries, _Run(sizes[s:e], threshold))
        if pid is not None:
            ends = [("first", first_key, first), ("last", key, entries)] if key != first_key else [("first", key, entries)]
            rows = [(pid, int(k), part, *entry) for part, k, found in ends for entry in found]
            yield pd.DataFrame(rows, columns=["pid", "key", "part", "c_lo", "c_hi", "closes", "c_out"])
    return run


def _starts(summary: pd.DataFrame) -> pd.DataFrame:
    """For each partition that begins with this key: the size of the chunk open there, and its number."""
    starts = []
    size, chunk = 0, 0
    for pid, rows in summary.groupby("pid", sort=True):
        if rows["part"].iloc[0] == "first":
            starts.append((pid, size, chunk))
        hit = rows[(rows["c_lo"] <= size) & (rows["c_hi"] >= size)].iloc[0]
        size = int(hit["c_out"] if hit["closes"] else size - hit["c_out"])
        chunk += int(hit["closes"])
    return pd.DataFrame(starts, columns=["_pid", "_open", "_chunk"])


def _pieces(threshold: int):
    def run(batches):
        key = None
        for pdf in batches:
            if not len(pdf):
                continue
            if key is None:
                key, acc, chunk = (int(pdf[c].iloc[0]) for c in ("_key", "_open", "_chunk"))
            keys = pdf["_key"].to_numpy()
            sizes = pdf["_size"].to_numpy(dtype=np.int64)
            ts = pdf["_t"].to_numpy(dtype=np.int64)
            out = []
            for s, e in _runs(keys):
                if keys[s] != key:
                    key, acc, chunk = int(keys[s]), 0, 0
                r = _Run(sizes[s:e], threshold)
                pos = 0
                while pos < r.n:
                    j = r.close_from(pos, acc)
                    stop = min(j, r.n - 1)
                    seg = slice(s + pos, s + stop + 1)
                    size = int(sizes[seg].sum())
                    out.append((key, chunk, stop - pos + 1, size, int(ts[seg].min()), int(ts[seg].max())))
                    acc, chunk = (0, chunk + 1) if j < r.n else (acc + size, chunk)
                    pos = stop + 1
            yield pd.DataFrame(out, columns=["key", "chunk", "n", "size", "begin_t", "end_t"])
    return run


def greedy_chunks(df: DataFrame, key: str, order_cols: list[str], size_col: str, t_col: str,
                  threshold: int, num_partitions: int | None = None) -> DataFrame:
    """One row per (key, chunk): n lines, size, min and max of ``t_col``."""
    spark = df.sparkSession
    shared_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    prepared = (
        df.select(F.col(key).alias("_key"), F.col(size_col).cast("long").alias("_size"),
                  F.col(t_col).cast("long").alias("_t"), *order_cols)
        .repartitionByRange(n, "_key", *order_cols)
        .sortWithinPartitions("_key", *order_cols)
        .withColumn("_pid", F.spark_partition_id().cast("long"))
        .select("_pid", "_key", "_size", "_t")
        .checkpoint(eager=True)
    )
    starts = prepared.mapInPandas(_summarise(threshold), SUMMARY_SCHEMA).groupBy("key").applyInPandas(_starts, START_SCHEMA)
    # One row per partition, so the broadcast is small; it leaves the rows in their order.
    pieces = prepared.join(F.broadcast(starts), "_pid").mapInPandas(_pieces(threshold), PIECE_SCHEMA)
    return pieces.groupBy("key", "chunk").agg(
        F.sum("n").alias("n"), F.sum("size").alias("size"),
        F.min("begin_t").alias("begin_t"), F.max("end_t").alias("end_t"))
