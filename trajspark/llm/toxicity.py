"""Toxicity scores by a factorization machine over hashed terms.

The terms of a text are its words and their beginnings, which catches inflected and altered forms. Besides a weight,
each term has a short vector; the inner product of two vectors says what both terms together add, so an insult next
to a mention of a group can count for more than the two apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trajspark.llm.labelled import labelled_sample
from trajspark.llm.tables import portions, settle

WORD = re.compile(r"\w+")
BEGINNINGS = (4, 5, 6)
# A term needs this many labelled rows, and this log-likelihood ratio, which one in a thousand passes if it says nothing. The
# ratio rises with the number of terms tried, so that hardly any useless one gets in.
LEAST_ROWS, TELLING = 3, 10.8
# A pair has to explain this share of the labels on top of what its terms do: in any language, and in longer texts, many
# common terms go together a little.
EXPLAINED = 0.05
# Pairs are tried of terms that occur in this share of the rows, and are missing from as many.
COMMON = 0.1
# Words whose terms a worker remembers.
REMEMBERED = 300_000


def word_terms(word: str) -> list[int]:
    """32-bit hashes of a lower-case word and of its beginnings."""
    return [crc32(word.encode()), *(crc32(f"{word[:n]}*".encode()) for n in BEGINNINGS if len(word) >= n)]


def text_terms(text: str | None) -> np.ndarray:
    """The distinct terms of a text."""
    words = set(WORD.findall((text or "").lower()))
    return np.unique(np.array([term for word in words for term in word_terms(word)], np.uint32))


@dataclass
class FactorizationMachine:
    """``terms`` are sorted hashes; row ``n`` of ``weights`` and ``factors`` belongs to ``terms[n]``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    known: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def score(self, present: np.ndarray) -> np.ndarray:
        """Probabilities for rows of 0/1 columns, one for each term."""
        return 1 / (1 + np.exp(-np.clip(self.raw(present), -40, 40)))

    def raw(self, present: np.ndarray) -> np.ndarray:
        sums = present @ self.factors
        pairs = (sums**2).sum(1) - present @ (self.factors**2).sum(1)
        return self.bias + present @ self.weights + pairs / 2

    def score_texts(self, texts: Iterable[str | None]) -> np.ndarray:
        """Scores of whole texts."""
        place = {term: n for n, term in enumerate(self.terms.tolist())}
        out = []
        for text in texts:
            hits: set[int] = set()
            for word in set(WORD.findall((text or "").lower())):
                own = self.known.get(word)
                if own is None:
                    own = tuple(place[x] for x in word_terms(word) if x in place)
                    if len(self.known) < REMEMBERED:
                        self.known[word] = own
                if own:
                    hits.update(own)
            rows = sorted(hits)
            sums = self.factors[rows].sum(0)
            out.append(self.bias + self.weights[rows].sum() + ((sums**2).sum() - (self.factors[rows] ** 2).sum()) / 2)
        return 1 / (1 + np.exp(-np.clip(np.array(out, float), -40, 40)))


def likelihood(seen, toxic):
    """Log-likelihood of the labels of ``seen`` rows of which ``toxic`` have label 1, under their own share."""
    part = lambda some: np.where(some > 0, some * np.log(np.maximum(some, 1) / np.maximum(seen, 1)), 0)
    return part(toxic) + part(seen - toxic)


def count_terms(rows: DataFrame, count: int, positive: float) -> tuple[np.ndarray, np.ndarray]:
    """Terms of rows (terms, label) worth a look, sorted by hash, and which of them say something about the label alone.

    That is judged by the log-likelihood ratio of a term's presence, from counts over all rows. The others are frequent
    enough to say something in pairs.
    """
    terms = rows.select(F.explode("terms").alias("term"), "label").groupBy("term").agg(F.count("*").alias("seen"), F.sum("label").alias("toxic"))
    seen, toxic = F.col("seen"), F.col("toxic")

    def part(some: Column, total: Column) -> Column:
        return F.when(some > 0, some * F.ln(some / total)).otherwise(0.0)

    with_term = part(toxic, seen) + part(seen - toxic, seen)
    without = part(positive - toxic, count - seen) + part(count - seen - positive + toxic, count - seen)
    tried = terms.where(seen >= LEAST_ROWS).count()
    ratio = 2 * (with_term + without - float(likelihood(count, positive)))
    telling = (seen >= LEAST_ROWS) & (ratio > TELLING + 2 * float(np.log(max(tried, 1))))
    frequent = seen.between(COMMON * count, (1 - COMMON) * count)
    found = terms.select("term", telling.alias("telling"), frequent.alias("frequent")).where("telling or frequent").toArrow()
    hashes = np.asarray(found["term"], dtype=np.int32).view(np.uint32)
    order = np.argsort(hashes)
    return hashes[order], np.asarray(found["telling"], dtype=bool)[order]


def telling_pairs(present: list[np.ndarray], labels: np.ndarray, terms: int) -> np.ndarray:
    """Which terms say much more about the label together with another one than both do apart.

    Counts of all pairs come from products of the 0/1 table of rows and terms, a block of rows at a time.
    """
    both, toxic = np.zeros((2, terms, terms), np.float32)
    for start in range(0, len(present), 1024):
        block = present[start : start + 1024]
        x = np.zeros((len(block), terms), np.float32)
        x[np.repeat(np.arange(len(block)), [len(r) for r in block]), np.concatenate(block)] = 1
        both += x.T @ x
        toxic += x.T @ (x * labels[start : start + 1024, None].astype(np.float32))
    seen, bad = both.diagonal().copy(), toxic.diagonal().copy()
    rows, positive = len(labels), labels.sum()
    unknown = likelihood(rows, positive)
    alone = likelihood(seen, bad) + likelihood(rows - seen, positive - bad)
    out = np.zeros(terms, bool)
    for n in range(terms):
        joint = likelihood(both[n], toxic[n]) + likelihood(seen[n] - both[n], bad[n] - toxic[n])
        joint += likelihood(seen - both[n], bad - toxic[n])
        joint += likelihood(rows - seen - seen[n] + both[n], positive - bad - bad[n] + toxic[n])
        out[n] = (joint - alone - alone[n] + unknown > -EXPLAINED * unknown).any()
    return out


def fit(
    present: list[np.ndarray], labels: np.ndarray, terms: np.ndarray, rank: int = 4, epochs: int = 12, rate: float = 0.05,
    shrink: float = 1e-4, seed: int = 7,
) -> FactorizationMachine:
    """Fit by AdaGrad on the log loss. ``present`` lists each row's columns of ``terms``."""
    draw = np.random.default_rng(seed)
    model = FactorizationMachine(
        terms, float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))),
        np.zeros(len(terms)), draw.normal(0, 0.1, (len(terms), rank)),
    )
    squares = [1e-6, np.full(len(terms), 1e-6), np.full((len(terms), rank), 1e-6)]
    for _ in range(epochs if len(terms) else 0):
        order = draw.permutation(len(labels))
        for start in range(0, len(order), 256):
            rows = order[start : start + 256]
            x = np.zeros((len(rows), len(terms)))
            x[np.repeat(np.arange(len(rows)), [len(present[r]) for r in rows]), np.concatenate([present[r] for r in rows])] = 1
            error = (model.score(x) - labels[rows]) / len(rows)
            pulled = x.T @ error
            slopes = [
                error.sum(),
                pulled + shrink * model.weights,
                x.T @ (error[:, None] * (x @ model.factors)) - pulled[:, None] * model.factors + shrink * model.factors,
            ]
            for n, slope in enumerate(slopes):
                squares[n] = squares[n] + slope**2
            steps = [rate * slope / np.sqrt(square) for slope, square in zip(slopes, squares, strict=True)]
            model.bias -= float(steps[0])
            model.weights -= steps[1]
            model.factors -= steps[2]
    return model


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text", label: str = "toxic"
) -> FactorizationMachine:
    """Fit on at most ``max_rows`` labelled documents, with all terms of their whole texts that tell something about the
    label, alone or in pairs.

    Executors turn texts into terms and count them; the driver gets the terms worth a look and where they occur. Without
    labels of both kinds there are no terms, and every score is the share of label 1 (0.5 without any label).
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                terms = [text_terms(text).view(np.int32) for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(terms, pa.list_(pa.int32())), part["label"]], ["terms", "label"])

    sample = labelled_sample(docs, labels, label, max_rows, id_col, text_col)
    # copies of a text would lend weight to everything in it
    rows = settle(sample.mapInArrow(hashed, "terms array<int>, label double").distinct(), "labelled-terms")
    terms, telling = count_terms(rows, *rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first())

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [np.flatnonzero(np.isin(terms, np.asarray(x.values).view(np.uint32))).astype(np.int32) for x in batch["terms"]]
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.list_(pa.int32())), batch["label"]], ["places", "label"])

    table = rows.mapInArrow(found, "places array<int>, label double").orderBy("places", "label").toArrow()
    present, marks = [np.asarray(x.values) for x in table["places"]], np.asarray(table["label"], dtype=float)
    if 0 < marks.sum() < len(marks):
        telling = telling | telling_pairs(present, marks, len(terms))
    place = np.cumsum(telling) - 1
    return fit([place[row[telling[row]]] for row in present], marks, terms[telling])


def score_toxicity(docs: DataFrame, model: FactorizationMachine, carry: list[str], text_col: str = "text") -> DataFrame:
    """Rows ``doc`` (the columns in ``carry``) and ``score``, from 0 to 1. Null and empty texts get the score of no term."""
    rows = docs.select(F.struct(*carry).alias("doc"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                found = model.score_texts(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["doc"], pa.array(found, pa.float64())], ["doc", "score"])

    return rows.mapInArrow(score, rows.select("doc", F.lit(0.0).alias("score")).schema)
