"""Exact copies against grouping in Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from trajspark.llm import exact_dedup


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    out = []
    for text, ids in groups.items():
        keep = min((x for x in ids if x is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(x, keep, len(ids), digest) for x in ids]
    return sorted(out, key=str)


def result(df):
    rows = exact_dedup.mark_exact_copies(df, ["doc_id"]).collect()
    kept = [(r.doc.doc_id, r.text_sha256) for r in rows if r.kept]
    assert len({digest for _, digest in kept}) == len(kept) == len({r.text_sha256 for r in rows})
    assert all(r.doc.doc_id == r.keep_id for r in rows if r.kept)
    return sorted(((r.doc.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows), key=str)


def test_odd_rows(odd_docs):
    assert result(odd_docs) == expected([(r.doc_id, r.text) for r in odd_docs.collect()])


def test_text_with_most_of_the_copies(spark):
    rows = [(n, "same  text" if n % 3 else f"text {n}") for n in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert exact_dedup.crowded_texts(docs, "doc_id", "text").count() == 1
    assert result(docs) == expected(rows)


def test_empty_table(no_docs):
    assert exact_dedup.mark_exact_copies(no_docs, no_docs.columns).collect() == []
