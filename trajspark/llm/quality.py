"""Quality scores by histogram gradient-boosted trees over document statistics.

Each text becomes a row of statistics. Trees are grown on binned values, so a split is found from sums per bin, and
are kept as flat arrays in heap order: all documents step down all trees together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trajspark.llm.labelled import labelled_sample
from trajspark.llm.tables import portions

STATISTICS = (
    "bytes", "words", "bytes_per_word", "upper", "digits", "symbols", "top_symbol", "not_ascii", "distinct_words",
    "top_word", "repeated_words", "symbol_ends", "capitalised", "lines", "words_per_line", "repeated_lines", "entropy",
)
UPPER, DIGIT = np.arange(65, 91), np.arange(48, 58)
SYMBOL = np.array([n for n in range(33, 127) if not chr(n).isalnum()])


def statistics(text: str | None) -> list[float]:
    """The values of STATISTICS for a whole text; an empty text has zeros."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [float(len(data))] + [0.0] * (len(STATISTICS) - 1)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size, number = len(data), len(words)
    lines = [x for x in data.split(b"\n") if x.strip()]
    tally = Counter(words)
    share = counts[counts > 0] / size
    ends = sum(map((lambda x: not (x[-1:].isalnum() or x[-1] > 127)), words))
    return [
        np.log1p(size), np.log1p(number), size / number, counts[UPPER].sum() / size, counts[DIGIT].sum() / size,
        counts[SYMBOL].sum() / size, counts[SYMBOL].max() / size, counts[128:].sum() / size, len(tally) / number**0.8,
        max(tally.values()) / number, sum(map(bytes.__eq__, words, words[1:])) / number, ends / number,
        sum(map(bytes.istitle, words)) / number, np.log1p(len(lines)), number / len(lines), 1 - len(set(lines)) / len(lines),
        float(-(share * np.log(share)).sum()),
    ]


@dataclass
class BoostedTrees:
    """Complete trees of one depth: inner node ``n`` has children ``2n+1`` and ``2n+2``; ``values`` are of the leaves."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities for rows of statistics."""
        trees = np.arange(len(self.features))
        node = np.zeros((len(rows), len(trees)), np.int64)
        inner = self.features.shape[1]
        for _ in range(int(np.log2(inner + 1))):
            value = np.take_along_axis(rows, self.features[trees, node], axis=1)
            node = 2 * node + 1 + (value > self.thresholds[trees, node])
        raw = self.base + self.values[trees, node - inner].sum(1)
        return 1 / (1 + np.exp(-np.clip(raw, -40, 40)))


def fit(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
    calm: float = 5.0,
) -> BoostedTrees:
    """Boost ``trees`` trees on the log loss; ``calm`` is added to the curvature of every leaf."""
    inner = 2**depth - 1
    base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    values = np.zeros((trees, inner + 1))
    if len(labels) == 0:
        return BoostedTrees(base, features, thresholds, values)
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(edges[f], rows[:, f], side="left") for f in range(rows.shape[1])], 1)
    raw = np.full(len(labels), base)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-raw))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            place = (node - first)[:, None] * bins + binned
            sums = [
                np.stack([np.bincount(place[:, f], x, width * bins).reshape(width, bins).cumsum(1) for f in range(rows.shape[1])], 1)
                for x in (slope, curve)
            ]
            gain = 0
            for s, c in ((sums[0], sums[1]), (sums[0][..., -1:] - sums[0], sums[1][..., -1:] - sums[1])):
                gain = gain + s**2 / (c + calm)
            gain = gain - sums[0][..., -1:] ** 2 / (sums[1][..., -1:] + calm)
            best = gain[..., :-1].reshape(width, -1).argmax(1)
            at, cut = np.divmod(best, bins - 1)
            split = gain[np.arange(width), at, cut] > 1e-9
            own = np.arange(first, first + width)
            features[tree, own] = at
            thresholds[tree, own] = np.where(split, edges[at, cut], np.inf)
            value = rows[np.arange(len(rows)), features[tree, node]]
            node = 2 * node + 1 + (value > thresholds[tree, node])
        leaf = node - inner
        steps = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + calm)
        values[tree] = rate * steps
        raw += values[tree][leaf]
    return BoostedTrees(base, features, thresholds, values)


def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for part in portions(batch, "text"):
            yield part, np.array([statistics(text) for text in part["text"].to_pylist()], float)


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text",
    label: str = "quality",
) -> BoostedTrees:
    """Fit on the statistics of at most ``max_rows`` labelled documents.

    Executors compute the statistics; the driver gets those numbers only. Without labels every score is 0.5.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in measured(batches):
            yield pa.RecordBatch.from_arrays([pa.array(found.tolist(), pa.list_(pa.float64())), part["label"]], ["found", "label"])

    sample = labelled_sample(docs, labels, label, max_rows, id_col, text_col)
    found = sample.mapInArrow(measure, "found array<double>, label double").orderBy("found", "label").toArrow()
    rows = np.array(found["found"].to_pylist(), float).reshape(-1, len(STATISTICS))
    return fit(rows, np.asarray(found["label"], dtype=float))


def score_quality(docs: DataFrame, model: BoostedTrees, carry: list[str], text_col: str = "text") -> DataFrame:
    """Rows ``doc`` (the columns in ``carry``) and ``score``, from 0 to 1. A null text counts as empty."""
    rows = docs.select(F.struct(*carry).alias("doc"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in measured(batches):
            yield pa.RecordBatch.from_arrays([part["doc"], pa.array(model.score(found), pa.float64())], ["doc", "score"])

    return rows.mapInArrow(score, rows.select("doc", F.lit(0.0).alias("score")).schema)
