"""Quality rules: counts against plain regular expressions, ratios against plain counting, and held-out texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import prose
from trajspark.llm import rules


def plain(text: str) -> tuple:
    """The counts of a text, straight from their definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {n + k for n, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    dup = sum(line in set(lines[:n]) for n, line in enumerate(lines)) if len(lines) < 500 else None
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def test_counts_and_verdicts(spark, odd_docs, no_docs):
    extra = ["a b c d e f a b c d e g\na b\na b \na b", "x y\r\nx y\n\n \n#*$%&|<> é\x85\xa0é " + "go " * 40, "one two three four five " * 3]
    docs = odd_docs.unionByName(spark.createDataFrame([(n, text) for n, text in enumerate(extra)], "doc_id long, text string"), True)
    rows = rules.apply_rules(docs, np.zeros(2**16), docs.columns).collect()
    assert len(rows) == docs.count()
    for row in rows:
        want = plain(row.doc.text or "")
        assert tuple(row[name] for name in rules.COUNTS) == want
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert row.kept == (not row.base_failed) and row.score == 0
    assert rules.apply_rules(no_docs, np.zeros(2**16), ["doc_id"]).collect() == []


def test_ratios_equal_plain_counts(spark, odd_docs, no_docs):
    texts = [text.encode() for (text,) in odd_docs.select("text").collect() if text and len(text) < 1000]
    docs = spark.createDataFrame([(bytearray(text),) for text in texts], "text binary").repartition(3)
    ratios = rules.learn_ratios(docs, docs.limit(4))
    trusted = [bytes(text) for (text,) in docs.limit(4).collect()]

    def counts(texts: list[bytes]) -> Counter:
        grams = (int.from_bytes(text[n : n + 3], "little") for text in texts for n in range(len(text) - 2))
        return Counter((gram * 0x9E3779B1 % 2**32) >> 16 for gram in grams)

    corpus, target = counts(texts), counts(trusted)
    for n, ratio in enumerate(ratios):
        usual = corpus[n] / corpus.total()
        want = np.log((target[n] + 2**16 * usual) / (target.total() + 2**16) / usual) if usual else 0
        assert ratio == pytest.approx(want)
    assert not rules.learn_ratios(docs, no_docs).any() and not rules.learn_ratios(no_docs, docs).any()


def test_held_out_texts(spark):
    """Texts made up for the test: every third one is full of symbols."""
    texts = [(n, prose(n, 30 + n % 50) if n % 3 else prose(n, 30 + n % 50).replace(" ", "&&& ")) for n in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    ratios = rules.learn_ratios(docs, docs.where("doc_id % 3 > 0 and doc_id < 300"))
    rows = rules.apply_rules(docs.where("doc_id >= 300"), ratios, ["doc_id"]).collect()
    assert np.mean([row.kept == (row.doc.doc_id % 3 > 0) for row in rows]) > 0.99
