"""The sentiment model: its test part, its registration, and the same answers in a stream."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

import numpy as np
import pytest
from revsight.operators import sentiment_model as sm
from revsight.plans import retraining

SCHEMA = "row_no long, score int, true_label string, text string"


def _reviews(spark, n: int, noise: float = 0.0):
    """Made-up reviews whose words tell the rating, but for a share ``noise``."""
    chance = random.Random(5)
    rows = []
    for i in range(n):
        score = chance.choice([1, 3, 5, 5])
        told = chance.choice([1, 3, 5]) if chance.random() < noise else score
        word = {1: "awful", 3: "average", 5: "lovely"}[told]
        filler = " ".join(chance.choice(["tea", "box", "<br>", "Dog", "snack"]) for _ in range(6))
        rows.append((i, score, {1: "Negative", 3: "Neutral", 5: "Positive"}[score], f"{filler} {word}! {i % 7}"))
    return spark.createDataFrame(rows, SCHEMA)


def _run(reviews, registry=None, **options):
    run = tempfile.mkdtemp(prefix="retraining-")
    registry = registry or f"{run}/registry"
    return retraining.train_and_register(reviews, run, registry, **options), run, registry


def test_a_poor_model_is_not_registered_and_the_old_one_stays(spark):
    _, first, registry = _run(_reviews(spark, 300))
    _, run, _ = _run(_reviews(spark, 300, noise=0.9), registry)
    decision = spark.read.json(f"{run}/decision").first()
    assert not decision.registered and decision.accuracy < 0.8
    assert retraining.registered_model(spark, registry).cache_key[1].startswith(first)
    with pytest.raises(LookupError):
        retraining.registered_model(spark, f"{run}/empty")


def test_reviews_of_one_class(spark):
    result, _, registry = _run(_reviews(spark, 80).where("score = 5"))
    assert {(r.prediction, r.confidence) for r in result.collect()} == {("Positive", 1.0)}
    logits = retraining.registered_model(spark, registry)()(["awful", ""])
    assert logits.argmax(axis=1).tolist() == [2, 2]


@pytest.mark.parametrize("copies", [[], [700], [900, 800, 300, 200, 200], [5] * 400])
def test_equal_texts_share_a_part_of_even_size(spark, copies):
    texts = [f"own {i}" for i in range(1200)] + [f"copy {k}" for k, n in enumerate(copies) for _ in range(n)]
    rows = sm.with_test_part(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len({(r.text, r.part) for r in rows}) == len(set(texts))
    assert 0.15 <= Counter(r.part for r in rows)["test"] / len(texts) <= 0.25


def test_terms_are_words_and_pairs(spark):
    texts = spark.createDataFrame([("not good not good",), ("",), ("tea",)], "text string")
    found = [r[0] for r in texts.select(sm.text_terms("text")).collect()]
    assert found == [["not", "good", "not good", "good not"], [], ["tea"]]


def test_laws_hold_on_the_review_export(spark, sf001):
    result = retraining.retrain_sentiment_model(spark, sf001).toPandas()
    test = result[result.part == "test"]
    assert 0.15 <= len(test) / len(result) <= 0.25
    right = test.prediction == test.true_label
    assert right.mean() >= test.true_label.value_counts(normalize=True).iloc[0] - 0.05
    f1 = [2 * (right & (test.true_label == c)).sum() / ((test.prediction == c).sum() + (test.true_label == c).sum())
          for c in ("Negative", "Neutral", "Positive")]
    assert np.mean(f1) >= 0.4
    assert result.confidence.between(1 / 3, 1).all()
