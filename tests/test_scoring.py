"""Chunked scoring with retries, model scores and probability columns."""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from revsight.functions.probs import argmax_class, softmax, top_confidence


class EchoScorer:
    """Stand-in scorer: every reply positive; records the chunk sizes."""
    cache_key = "echo-scorer-test"

    def __call__(self):
        def score(texts):
            n = len(texts)
            return pd.DataFrame({"cleaned_text": texts, "prediction": ["positive"] * n,
                                 "class_id": [2] * n, "confidence": [float(n)] * n})
        return score


class AlwaysFails:
    cache_key = "always-fails-test"

    def __call__(self):
        def score(texts):
            raise RuntimeError("service unavailable")
        return score


def test_softmax_and_argmax(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0],), ([0.4, 0.4, 0.2],)], "l array<double>")
    rows = df.select(softmax("l").alias("p")).select(
        "p", argmax_class("p").alias("k"), top_confidence("p").alias("c")).collect()
    p0 = np.exp([1.0, 2.0, 3.0]) / np.exp([1.0, 2.0, 3.0]).sum()
    assert np.allclose(rows[0].p, p0) and rows[0].k == 2
    assert abs(sum(rows[1].p) - 1) < 1e-12
    probs = spark.createDataFrame([([0.4, 0.4, 0.2],)], "p array<double>")
    r = probs.select(argmax_class("p").alias("k"), top_confidence("p").alias("c")).first()
    assert (r.k, r.c) == (0, 0.4)
