"""Toxicity and quality classifiers: held-out accuracy on made-up texts, interactions, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from trajspark.llm import labelled, quality, toxicity


def labelled_texts(spark, change, bad: int):
    """600 texts made up for the test; ``change`` spoils every third one."""
    rows, labels = [], []
    for n in range(600):
        text = prose(n, 20 + n % 50)
        rows.append((n, change(text, random.Random(n)) if n % 3 == 0 else text))
        labels.append((n, bad if n % 3 == 0 else 1 - bad))
    labels += [(None, 1), (5, None), (10_000, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int").withColumn("quality", F.col("toxic"))


def accuracy(scores, labels) -> float:
    rows = scores.join(labels, F.col("doc.doc_id") == labels["doc_id"]).where(labelled.fold(F.col("doc.doc_id"), 3) == 1)
    return rows.agg(F.avg(((F.col("score") > 0.5) == (F.col("toxic") == 1)).cast("double"))).first()[0]


def test_toxicity_on_held_out_texts(spark):
    insult = lambda text, pick: f"{text} You grumbl{pick.choice(['er', 'ing', 'ed'])} {pick.choice(['oaf', 'twerp'])}!"
    docs, labels = labelled_texts(spark, insult, 1)
    model = toxicity.train(docs, labels.where(labelled.fold(F.col("doc_id"), 3) != 1))
    assert accuracy(toxicity.score_toxicity(docs, model, ["doc_id"]), labels) > 0.98


def test_interaction_that_no_sum_of_weights_can_learn():
    pick = np.random.default_rng(1)
    x = pick.integers(0, 2, (4000, 2))
    labels = (x[:, 0] ^ x[:, 1]).astype(float)
    model = toxicity.fit([np.flatnonzero(r) for r in x], labels, np.array([1, 2], np.uint32), epochs=60, rate=0.1)
    assert (np.round(model.score(x.astype(float))) == labels).all()


def test_terms_that_only_matter_in_pairs(spark):
    """Texts made up for the test: bad with exactly one of two words, so neither word says anything alone."""
    pick = random.Random(8)
    rows = []
    for n in range(2400):
        one, other = pick.random() < 0.5, pick.random() < 0.5
        rows.append((n, prose(n, 30) + " zebra" * one + " yonder" * other, int(one != other)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(8)
    labels = docs.select("doc_id", "toxic")
    model = toxicity.train(docs.drop("toxic"), labels.where(labelled.fold(F.col("doc_id"), 3) != 1))
    assert accuracy(toxicity.score_toxicity(docs, model, ["doc_id"]), labels) > 0.98


def test_scores_of_texts_equal_scores_of_rows():
    texts = ["one two three", "two", "", None, "Three, THREE! onestop"]
    terms = np.sort(toxicity.text_terms("one two three onestop"))
    draw = np.random.default_rng(0)
    model = toxicity.FactorizationMachine(terms, 0.3, draw.normal(size=len(terms)), draw.normal(size=(len(terms), 3)))
    present = np.array([np.isin(terms, toxicity.text_terms(t)) for t in texts], float)
    assert model.score_texts(texts) == pytest.approx(model.score(present))


def test_quality_on_held_out_texts(spark):
    docs, labels = labelled_texts(spark, lambda text, pick: text[: len(text) // 3] + " BUY!! NOW!!" * pick.randrange(3, 30), 0)
    model = quality.train(docs, labels.where(labelled.fold(F.col("doc_id"), 3) != 1))
    assert accuracy(quality.score_quality(docs, model, ["doc_id"]), labels) > 0.98


def test_trees_fit_a_step_and_an_interaction():
    x = np.random.default_rng(3).random((3000, 4))
    labels = ((x[:, 1] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = quality.fit(x[:2000], labels[:2000])
    assert np.mean((model.score(x[2000:]) > 0.5) == labels[2000:]) > 0.97


@pytest.mark.parametrize("module,score", [(toxicity, toxicity.score_toxicity), (quality, quality.score_quality)])
def test_odd_rows_and_no_labels(spark, odd_docs, no_docs, module, score):
    labels = spark.createDataFrame([(n, n % 2, n % 2) for n in range(30)], "doc_id long, toxic int, quality int")
    model = module.train(odd_docs, labels)
    rows = score(odd_docs, model, odd_docs.columns).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if not (r.doc.text or "").strip(" ")}) == 1 or module is quality
    assert len({r.score for r in rows if not r.doc.text}) == 1
    assert score(no_docs, model, ["doc_id"]).collect() == []
    for empty in (module.train(odd_docs, labels.limit(0)), module.train(no_docs, labels)):
        assert {r.score for r in score(odd_docs, empty, ["doc_id"]).collect()} == {0.5}
