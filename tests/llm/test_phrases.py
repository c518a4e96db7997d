"""Phrases against a count of every occurrence in plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from tests.llm.conftest import ODD_SCHEMA, odd_rows
from trajspark.llm import phrases


def plain(rows, least, covered, top):
    """All phrases of rows (lang, text), counted one by one."""
    found, sizes = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        own = found.setdefault(lang, Counter())
        text = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in (1, 2, 3):
                own.update(tuple(words[n : n + size]) for n in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in often.items():
            if any(100 * b >= covered * a and p in (q[:2], q[1:]) for q, b in often.items() if len(p) == 2 < len(q)):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def texts():
    """Odd rows, and rows made up for the test with phrases of several strengths in two languages."""
    rows = [(r[2], r[1]) for r in odd_rows()]
    for n in range(40):
        rows.append((["en", "de", None][n % 3], f"New York{'.' * (n % 2)} city hall, the\tharbour the harbour!the {n} of of of of \x1f x\x0bnew york"))
    return rows


def test_equals_a_plain_count(spark, monkeypatch):
    rows = texts()
    docs = spark.createDataFrame([(n, text, lang, *[None] * 6) for n, (lang, text) in enumerate(rows)], ODD_SCHEMA).repartition(4)
    for least, covered, top in ((3, 50, 2000), (10, 80, 7)):
        got = phrases.mine_phrases(docs, least, covered, top).collect()
        assert sorted(map(tuple, got)) == plain(rows, least, covered, top) and got
    monkeypatch.setattr(phrases, "MERGED", 50)
    assert sorted(map(tuple, phrases.mine_phrases(docs, 3).collect())) == plain(rows, 3, 50, 2000)


def test_empty_table(spark, no_docs):
    assert phrases.mine_phrases(no_docs).collect() == []


def test_permutation_and_packing_lose_nothing():
    draw = np.random.default_rng(5)
    for bits in (1, 7, 20, 32):
        words = draw.integers(0, 2**bits, (3, 1000), dtype=np.uint64)
        assert (phrases.restore(*phrases.permute(words, bits), bits) == words).all()
    for top in (1, 255, 256, 2**40, 2**63):
        numbers = draw.integers(0, top, 100, dtype=np.uint64)
        assert (phrases.unpack(phrases.pack(numbers)) == numbers).all()


def test_scores_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    a, left, right = 3_000_000_000_001, 5_000_000_000_003, 7_000_000_000_009
    row = spark.range(1).select(phrases.exact_score(F.lit(a), F.lit(left), F.lit(right)).alias("score")).first()
    assert row.score == 10**6 * a * a // (left * right)
