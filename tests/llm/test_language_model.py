"""Language model: probabilities that sum to one, plain word counts, and better predictions of held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from trajspark.llm import language_model
from trajspark.session import shared_root
from tests.llm.conftest import odd_rows


def two_tongues(seed: int) -> str:
    """Made-up text in one of two vocabularies, each with its own frequent word."""
    pick = random.Random(seed)
    frequent, stem = [("the", "en"), ("der", "de")][seed % 2]
    return " ".join(frequent if pick.random() < 0.3 else f"{stem}{int(pick.paretovariate(0.7)) % 500}" for _ in range(120))


def test_probabilities_sum_to_one(spark):
    """After every word, over all known words and the unseen one."""
    texts = [two_tongues(n) for n in range(200)]
    model = language_model.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    gains = {r.key: r.value for r in model.values.where("not alone").collect()}
    shares = model.shares.toPandas().set_index("word")
    assert len(shares) == model.words == len({word for text in texts for word in text.split()}) + 1
    for before in language_model.numbered([b"the", b"der", b"en1", b"de7", language_model.END]):
        pairs = language_model.pair_keys(np.repeat(before, len(shares)), shares.index.to_numpy())
        together = 10 ** np.array([gains.get(pair, 0.0) for pair in pairs.tolist()])
        assert shares.left[before] * ((shares.parent * together).sum() + 10**model.unseen) == pytest.approx(1, abs=1e-3)


def test_counts_and_both_ways_of_scoring(spark, odd_docs):
    rows = [(r[0], r[1]) for r in odd_rows()]
    model = language_model.train(odd_docs.where("doc_id % 3 = 0"))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = lambda text: [x for x in (text or "").translate(lower).encode().split()] + [b""]
    seen = Counter(w for i, text in rows if i is not None and i % 3 == 0 for w in words(text))
    assert model.total == seen.total()
    want = sorted(
        (str(i), len(words(t)), sum(w in seen for w in words(t)), round(sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in words(t)), 5))
        for i, t in rows
    )
    scores = []
    for near in (0, 10**6):
        got = language_model.score(odd_docs, model, ["doc_id"], near_words=near).collect()
        assert sorted((str(r.doc.doc_id), r.n_tokens, r.n_known, round(r.base_score, 5)) for r in got) == want
        scores.append(sorted((str(r.doc.doc_id), r.score) for r in got))
    for (_, a), (_, b) in zip(*scores, strict=True):
        assert a == pytest.approx(b, rel=1e-5) and a < 0


def test_held_out_texts_are_predicted_better(spark):
    docs = spark.createDataFrame([(n, two_tongues(n)) for n in range(600)], "doc_id long, text string")
    rows = language_model.score(docs.where("doc_id >= 500"), language_model.train(docs.where("doc_id < 500")), ["doc_id"]).collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows) * 0.95


def test_the_word_right_before_counts(spark):
    """Made-up texts in which rare words come in fixed pairs; the same words in another order are much less likely."""
    pick = random.Random(5)
    text = lambda: " ".join(f"the a{n} b{n}" for n in (pick.randrange(300) for _ in range(60)))
    model = language_model.train(spark.createDataFrame([(n, text()) for n in range(200)], "doc_id long, text string"))
    asked = [(0, " ".join(f"the a{n} b{n}" for n in range(50))), (1, " ".join(f"the a{n} b{(n + 1) % 50}" for n in range(50)))]
    kept, mixed = [r.score for r in language_model.score(spark.createDataFrame(asked, "doc_id long, text string"), model, ["doc_id"]).orderBy("doc.doc_id").collect()]
    assert kept > mixed + 50


def test_packed_keys_come_back():
    keys = np.sort(np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 5000))
    for parts in (1, 7, 300):
        order = np.lexsort((keys, keys % parts))
        rows = pa.table(language_model.packed(keys[order] % parts, key=language_model.key_steps(keys[order], parts)))
        assert (language_model.unpack_keys(rows, parts) == keys[order]).all()


def test_training_keeps_only_the_model(spark, monkeypatch):
    """Tables between the steps go, and near and far words lead to the same model, in one part or in many."""
    docs = spark.createDataFrame([(n, two_tongues(n)) for n in range(300)], "doc_id long, text string")
    folder = Path(shared_root(spark).removeprefix("file:")) / "runs"
    scores = []
    for near, tokens in ((0, 10**6), (400, 10**6), (10**6, 5000)):
        monkeypatch.setattr(language_model, "PART_TOKENS", tokens)
        before = set(folder.glob("*"))
        model = language_model.train(docs, near_words=near)
        assert {x.name.split("-")[0] for x in set(folder.glob("*")) - before} == {"counted", "state", "values"}
        assert model.values.count() == model.words + len({pair for n in range(300) for pair in pairwise(["", *two_tongues(n).split(), ""])})
        rows = language_model.score(docs, model, ["doc_id"], near_words=50).orderBy("doc.doc_id").collect()
        scores.append([r.score for r in rows])
    assert scores[0] == pytest.approx(scores[1], rel=0.01) and scores[0] == pytest.approx(scores[2], rel=0.01)


def test_empty_tables(spark, odd_docs, no_docs):
    nothing = language_model.train(no_docs)
    assert all(r.score == 0 and r.n_known == 0 for r in language_model.score(odd_docs, nothing, ["doc_id"]).collect())
    assert language_model.score(no_docs, nothing, ["doc_id"]).collect() == []
