"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words that keeps a period (words that far apart are equal) and can't be extended. Every run ends in
a square, the same words twice, that would break if moved one word on: its halves share exactly their own length with
what follows. So both halves start in one interval of the suffix array, as deep as the period, but in different children
of it, and trying the suffixes of all children but the largest finds every such square. Moved back as far as it holds, a
square gives its run. All documents of a portion go through this together, as words of different documents never match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trajspark.llm.tables import portions

RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})


def sort_suffixes(symbols: np.ndarray, least: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and for each k the ranks of all suffixes by their first 2^k symbols, equal where those are.

    Symbols that occur less than ``least`` times count as different from each other.
    """
    size = len(symbols)
    order = np.argsort(symbols, kind="stable")
    new = np.diff(symbols[order], prepend=-1) != 0
    slots = np.flatnonzero(np.diff(np.flatnonzero(new), append=size).repeat(np.diff(np.flatnonzero(new), append=size)) >= least)
    rank = np.empty(size, np.int64)
    rank[order] = np.arange(size)
    rank[order[slots]] = np.maximum.accumulate(np.where(new, np.arange(size), 0))[slots]
    ranks, reach = [rank], 1
    while len(slots):
        items = order[slots]
        ahead = items + reach
        key = rank[items] * (size + 1) + np.where(ahead < size, rank[np.minimum(ahead, size - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        order[slots] = items = items[by]
        new = np.diff(key[by], prepend=-1) != 0
        rank = rank.copy()
        rank[items] = np.maximum.accumulate(np.where(new, slots, 0))
        ranks.append(rank)
        slots = slots[~(new & np.append(new[1:], True))]
        reach *= 2
    return order, ranks


def shared(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int = 1) -> np.ndarray:
    """How many symbols are equal from ``a`` and ``b`` on; with ``step`` -1, how many before them."""
    size, length = len(ranks[0]), np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks))):
        move = length if step > 0 else -length - 2**k
        x, y = a + move, b + move
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < size)
        length += (inside & (ranks[k][x % size] == ranks[k][y % size])).astype(np.int64) << k
    return length


def edge(lows: list[np.ndarray], at: np.ndarray, depth: np.ndarray, step: int) -> np.ndarray:
    """The nearest place before (``step`` -1) or after each of ``at`` whose common prefix is below ``depth``."""
    size = len(lows[0])
    here = at if step < 0 else at + 1
    for k in reversed(range(len(lows))):
        start = here - 2**k if step < 0 else here
        inside = (start >= 0) & (start + 2**k <= size)
        here = here + step * ((inside & (lows[k][start % size] >= depth)).astype(np.int64) << k)
    return here - 1 if step < 0 else here


def find_squares(symbols: np.ndarray, least: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Ranks as of ``sort_suffixes``, and start and period of every square that can't move on by one symbol and whose
    words occur in at least ``least`` places."""
    order, ranks = sort_suffixes(symbols, least)
    size = len(order)
    prefix = np.zeros(size + 1, np.int64)
    alike = 1 + np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]])
    prefix[alike] = shared(ranks, order[alike - 1], order[alike])
    # lows[k]: the least common prefix of 2^k places in a row
    stretch = np.diff(np.flatnonzero(prefix == 0), append=size + 1).max(initial=1)
    lows = [prefix]
    for k in range(int(stretch).bit_length()):
        lows.append(np.append(np.minimum(lows[k][: -(2**k)], lows[k][2**k :]), np.zeros(2**k, np.int64)) if 2**k <= size else np.zeros_like(prefix))

    depth = prefix[alike]
    low, high = edge(lows, alike, depth, -1), edge(lows, alike, depth, 1)
    wide = high - low >= least
    at, depth, low, high = alike[wide], depth[wide], low[wide], high[wide]
    # each place closes the child before it; the last one of an interval also opens the child behind it
    before = edge(lows, at, depth + 1, -1)
    last = edge(lows, at, depth + 1, 1) == high
    start, end = np.concatenate([before, at[last]]), np.concatenate([at, high[last]])
    low, high, depth = (np.concatenate([x, x[last]]) for x in (low, high, depth))
    by = np.lexsort((end - start, high, low))
    largest = np.append((low[by][1:] != low[by][:-1]) | (high[by][1:] != high[by][:-1]), True)[: len(by)]
    child = by[~largest]
    width = (end - start)[child]
    child = child.repeat(width)
    suffix = order[np.arange(len(child)) - (np.cumsum(width) - width).repeat(width) + start[child]]
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    found = []
    for other in (suffix + depth[child], suffix - depth[child]):
        inside = (other >= 0) & (other < size)
        there = place[other % max(size, 1)]
        inside &= (there >= low[child]) & (there < high[child]) & ~((there >= start[child]) & (there < end[child]))
        found.append(np.stack([np.minimum(suffix, other)[inside], depth[child][inside]]))
    return ranks, *np.concatenate(found, axis=1)


def find_runs(symbols: np.ndarray, least_length: int, least_repeats: int) -> np.ndarray:
    """Runs as rows (start, length, period), by start, then period."""
    if len(symbols) < least_length:
        return np.zeros((0, 3), np.int64)
    ranks, start, period = find_squares(symbols, least_repeats)
    back = shared(ranks, start, start + period, -1)
    runs = np.stack([start - back, 2 * period + back, period], 1)
    runs = runs[runs[:, 1] >= np.maximum(least_length, least_repeats * period)]
    runs = runs[np.lexsort(runs.T[::-1])]
    # squares of several periods end in the same stretch: the smallest one counts
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(
    docs: DataFrame, carry: list[str], least_length: int = 6, least_repeats: int = 4, text_col: str = "text"
) -> DataFrame:
    """Rows ``doc`` (the columns in ``carry``), ``runs`` and ``collapsed``.

    ``runs`` lists start (a word number from 0), length and period of each run of at least ``least_length`` words and
    ``least_repeats`` periods (2 or more), by start, then period. ``collapsed`` holds the text's words, joined by one
    space, without those that a run repeats. Words are separated by ASCII white space. Null and empty texts have no runs
    and collapse to an empty text; repeated rows give repeated results. Memory follows the longest single text.
    """
    rows = docs.select(F.struct(*carry).alias("doc"), F.col(text_col).cast("binary").alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                texts = [(text or b"").split() for text in part["text"].to_pylist()]
                sizes = np.array([len(words) for words in texts], np.int64)
                edges = np.append(0, np.cumsum(sizes))
                words = [word for text in texts for word in text]
                numbers: dict[bytes, int] = defaultdict(count().__next__)
                codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                runs = find_runs(np.arange(len(texts)).repeat(sizes) * len(numbers) + codes, least_length, least_repeats)
                # +1 where a run starts to repeat its first period, -1 behind its end
                change = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(words) + 1) - np.bincount(runs[:, :2].sum(1), minlength=len(words) + 1)
                kept = (np.cumsum(change) == 0).tolist()
                owner = np.searchsorted(edges, runs[:, 0], side="right") - 1
                runs[:, 0] -= edges[owner]
                cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
                found = pa.StructArray.from_arrays([pa.array(x) for x in runs.T], fields=list(RUN))
                collapsed = [b" ".join(compress(text, kept[start:end])) for text, (start, end) in zip(texts, pairwise(edges.tolist()), strict=True)]
                columns = [part["doc"], pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), found), pa.array(collapsed, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "runs", "collapsed"])

    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType([rows.schema["doc"], T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])
    return rows.mapInArrow(search, schema)
