"""Quality rules: which texts read more like the corpus at large than like texts that are trusted.

Runs of three bytes are hashed into buckets. Two multinomials over those buckets, one of trusted texts and one of the whole
corpus, give each bucket a log-likelihood ratio, and a text's score is its mean ratio, so long and short texts compare.
Every text is held against one fixed threshold; nothing is drawn by chance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trajspark.llm.tables import portions

BUCKET_BITS = 16
# Weight, in runs of bytes, of the belief that trusted texts are like the corpus; it matters while few of them are known.
PRIOR = 2**16
SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def buckets(text: bytes) -> np.ndarray:
    """The bucket of every three bytes in a row; none for a shorter text."""
    grams = np.ndarray(max(len(text) - 2, 0), "<u4", text + b"\0" if len(text) > 2 else bytes(4), strides=(1,))
    return ((grams & np.uint32(0xFFFFFF)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all rows (text); each task adds up its own rows first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2**BUCKET_BITS, np.int64)
        for batch in batches:
            for part in portions(batch, "text"):
                found = [buckets(text) for text in part["text"].to_pylist() if text]
                total += np.bincount(np.concatenate([np.zeros(0, np.uint32), *found]), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(add, "bucket long, n long")
    found = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(2**BUCKET_BITS)
    out[np.asarray(found["bucket"])] = np.asarray(found["n"])
    return out


def learn_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of each bucket, from the whole texts of rows (text) of both tables.

    The trusted shares lean on those of the corpus, with the weight of PRIOR. Buckets that the corpus lacks have ratio 0,
    and so have all without any trusted text.
    """
    corpus, target = gram_counts(docs), gram_counts(trusted)
    usual = corpus / max(corpus.sum(), 1)
    expected = usual * (target.sum() + PRIOR)
    return np.log(np.divide(target + PRIOR * usual, expected, out=np.ones(len(corpus)), where=corpus > 0))


def measure(text: bytes) -> list[int]:
    """The values of COUNTS for a whole text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(*(words[n:] for n in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = Counter(windows)
        starts = np.flatnonzero([often[window] > 1 for window in windows])
        repeated = len(np.unique(starts[:, None] + np.arange(WINDOW)))
    chars = len(b"".join(words).decode(errors="replace"))
    return [len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated]


def apply_rules(
    docs: DataFrame, ratios: np.ndarray, carry: list[str], threshold: float = -0.25, least_words: int = 10,
    most_repeats: int = 20, text_col: str = "text",
) -> DataFrame:
    """Rows ``doc`` (the columns in ``carry``), COUNTS, ``base_failed``, ``score`` and ``kept``.

    A text fails the base rules with fewer than ``least_words`` words, or if more than ``most_repeats`` percent of them lie
    in runs of WINDOW words that occur twice or more. Of the others, those stay whose ``score``, the mean of ``ratios`` over
    the text, is at least ``threshold``. A null text is empty; its score is 0, as that of all texts below three bytes.
    Repeated rows give repeated results.
    """
    rows = docs.select(F.struct(*carry).alias("doc"), F.col(text_col).cast("binary").alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text"):
                texts = [text or b"" for text in part["text"].to_pylist()]
                counts = np.array([measure(text) for text in texts], np.int64).T
                score = np.array([ratios[buckets(text)].mean() if len(text) > 2 else 0.0 for text in texts])
                failed = (counts[0] < least_words) | (100 * counts[-1] > most_repeats * counts[0])
                columns = [part["doc"], *map(pa.array, (*counts, failed, score, ~failed & (score >= threshold)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", *COUNTS, "base_failed", "score", "kept"])

    kinds = {**dict.fromkeys(COUNTS, T.LongType()), "base_failed": T.BooleanType(), "score": T.DoubleType(), "kept": T.BooleanType()}
    return rows.mapInArrow(judge, T.StructType([rows.schema["doc"], *(T.StructField(name, kind) for name, kind in kinds.items())]))
