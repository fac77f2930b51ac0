"""The backlog run: who is scored, what is stored, and what a second run does."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from revsight.plans.backlog import STORED_PREDICTIONS_SQL, score_backlog
from tests.oracle import assert_same


class PickyScorer:
    """Fails on texts whose length is a multiple of ``broken``."""

    def __init__(self, broken: int):
        self.broken = broken
        self.cache_key = ("picky-scorer", broken)

    def __call__(self):
        def score(texts: list) -> pd.DataFrame:
            if any(len(t) % self.broken == 0 for t in texts):
                raise RuntimeError("service is down")
            return pd.DataFrame({"cleaned_text": texts, "prediction": "neutral", "class_id": 1, "confidence": 0.5})
        return score


@pytest.mark.parametrize("name", ["sf001", "odd"])
def test_only_reviews_without_a_prediction_are_scored(spark, request, name):
    folder = request.getfixturevalue(name)
    found = score_backlog(spark, folder)
    new = found.where("source = 'new'")
    assert new.count() == new.where("class_id IN (0, 1, 2) AND confidence >= 0.333 AND error IS NULL").count() > 0
    stored = [F.when(F.col("source") == "stored", F.col(c)).alias(c) for c in ("prediction", "class_id", "confidence")]
    assert_same(found.select("review_id", "row_no", "source", *stored), folder, STORED_PREDICTIONS_SQL)
