"""Evaluation, metrics, history merge and histogram edge cases."""

from __future__ import annotations

import pytest
import datetime as dt

from pyspark.sql import functions as F

from revsight.operators import evaluate, history, reports
from revsight.operators.histogram import equal_width_histogram


def test_report_example(spark):
    # truth Neg, Neu, Pos, Pos; predicted Neg, Pos, Pos, Pos
    df = spark.createDataFrame([(1, 0), (3, 2), (5, 2), (4, 2)], "score int, class_id int")
    rep = {r.label: r for r in evaluate.classification_report(evaluate.confusion_counts(df)).collect()}
    assert rep["accuracy"].f1 == 0.75
    assert [round(rep[k].f1, 6) for k in ("Negative", "Neutral", "Positive")] == [1.0, 0.0, 0.8]
    assert round(rep["weighted avg"].f1, 6) == 0.65 and round(rep["macro avg"].f1, 6) == 0.6
    assert rep["weighted avg"].recall == rep["accuracy"].recall


def test_confusion_keeps_zero_cells_and_failures(spark):
    df = spark.createDataFrame([(1, -1), (5, 2), (None, 0)], "score int, class_id int")
    cells = evaluate.confusion_counts(df).collect()
    assert len(cells) == 12 and sum(c.n for c in cells) == 2
    assert [c.predicted for c in cells if c.n and c.truth == "Negative"] == ["Unknown"]


def test_quality_gate_rounding(spark):
    def gate(correct, total):
        rows = [(5, 2)] * correct + [(5, 0)] * (total - correct)
        df = spark.createDataFrame(rows, "score int, class_id int")
        return evaluate.quality_gate(evaluate.confusion_counts(df)).first()
    assert gate(79996, 100000).passed is True
    assert gate(7999, 10000).passed is False
    empty = spark.createDataFrame([], "score int, class_id int")
    g = evaluate.quality_gate(evaluate.confusion_counts(empty)).first()
    assert g.accuracy is None and g.passed is False and g.n == 0


def test_history_merge_and_routing(spark):
    df = spark.createDataFrame(
        [(1, "r1", 7, "timeout"), (2, "r1", 7, None), (3, "r1", 8, ""), (4, "r2", 7, "x")],
        "row_id long, review_id string, batch_id long, error string")
    merged = history.merge_history(df)
    assert sorted(r.row_id for r in merged.collect()) == [2, 3, 4]
    assert sorted(r.row_id for r in history.scored_view(merged).collect()) == [2, 3]
    assert [r.row_id for r in history.failed_view(merged).collect()] == [4]
    again = history.merge_history(merged)
    assert sorted(r.row_id for r in again.collect()) == [2, 3, 4]


def test_trailing_window_is_strict_and_range_inclusive(spark):
    t0 = dt.datetime(2026, 3, 1, 12, 0)
    rows = [(1, t0), (2, t0 - dt.timedelta(minutes=5)), (3, t0 - dt.timedelta(minutes=4)),
            (4, t0 - dt.timedelta(minutes=30))]
    df = spark.createDataFrame(rows, "row_id long, processed_at timestamp")
    assert reports.live_rate(df).first().n == 2
    assert sorted(r.row_id for r in reports.time_range(df, 30).collect()) == [1, 2, 3, 4]


def test_low_confidence_boundary(spark):
    t0 = dt.datetime(2026, 3, 1, 12, 0)
    df = spark.createDataFrame(
        [(1, t0, "positive", 0.60, 5, "a"), (2, t0, "unknown", 0.0, 1, "b" * 200)],
        "row_id long, processed_at timestamp, prediction string, confidence double, "
        "score int, text string")
    out = reports.low_confidence(df).collect()
    assert [r.row_id for r in out] == [2] and len(out[0].text) == 120


def test_histogram_constant_and_max(spark):
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    h = equal_width_histogram(const, "x", 10).collect()
    assert len(h) == 10 and h[0].n == 2 and sum(r.n for r in h) == 2
    vals = spark.createDataFrame([(float(v),) for v in range(11)], "x double")
    h = equal_width_histogram(vals, F.col("x"), 10).collect()
    assert h[-1].n == 2 and sum(r.n for r in h) == 11


def test_join_scores_left_and_inner(spark):
    scores = spark.createDataFrame([(1, 0.5), (2, -0.1)], "row_no long, compound double")
    reviews = spark.createDataFrame([(1, 5, "a")], "row_no long, score int, text string")
    left = {r.row_no: r for r in evaluate.join_scores(scores, reviews).collect()}
    assert set(left) == {1, 2} and left[2].score is None and left[1].text == "a"
    inner = evaluate.join_scores(scores, reviews, how="inner").collect()
    assert [r.row_no for r in inner] == [1]


def test_report_variants(spark):
    t0 = dt.datetime(2026, 3, 2, 10, 30)
    rows = [(1, t0, "positive", 0.9), (2, t0 - dt.timedelta(days=1), "negative", 0.5),
            (3, t0, None, 0.0)]
    df = spark.createDataFrame(rows, "row_id long, processed_at timestamp, prediction string, "
                                     "confidence double")
    assert {r.prediction for r in reports.sentiment_distribution(df, keep_null=False).collect()} \
        == {"positive", "negative"}
    assert {r.prediction for r in reports.sentiment_distribution(df, minutes=60).collect()} == \
        {"positive", None}
    days = reports.confidence_trend(df, hours=None, unit="day").collect()
    assert [str(r.day) for r in days] == ["2026-03-01", "2026-03-02"]
    assert [r.day for r in reports.processed_rate(df, unit="day").collect()] == \
        ["2026-03-01", "2026-03-02"]
    assert [r.hour for r in reports.processed_rate(df, hours=2).collect()] == ["2026-03-02 10:00"]


def test_history_merge_with_a_hot_key(spark):
    # one (review, batch) key written as often as all others together
    rows = [(i, "hot", 1, f"p{i}") for i in range(3000)] + \
           [(3000 + i, f"r{i}", i % 7, "x") for i in range(3000)]
    df = spark.createDataFrame(rows, "row_id long, review_id string, batch_id long, "
                                     "prediction string").repartition(9)
    merged = {(r.review_id, r.batch_id): r for r in history.merge_history(df).collect()}
    assert len(merged) == 3001
    assert merged[("hot", 1)].row_id == 2999 and merged[("hot", 1)].prediction == "p2999"


def test_panel_variants(spark):
    t0 = dt.datetime(2026, 3, 2, 10, 30)
    rows = [(i, f"r{i}", 1, 5, 0.123456, 12.3456, t0 - dt.timedelta(minutes=i), "x" * 150,
             "positive", "P") for i in range(60)]
    df = spark.createDataFrame(rows, "row_id long, review_id string, batch_id long, score int, "
                                     "confidence double, api_latency_ms double, "
                                     "processed_at timestamp, text string, prediction string, "
                                     "product_id string")
    panel = reports.confidence_vs_rating(df, limit=5, places=2).collect()
    assert len(panel) == 5 and all(r.confidence == 0.12 for r in panel)
    assert reports.confidence_vs_rating(df).count() == 60
    api = reports.latest_predictions(df, n=10, rounded=False, text_chars=None).collect()
    assert [r.row_id for r in api] == list(range(10)) and len(api[0].text) == 150
    ranged = reports.latest_predictions(df, minutes=30).collect()
    assert len(ranged) == 31 and len(ranged[0].text) == 100 and ranged[0].confidence == 0.123


def test_exact_quantiles_of_extreme_values(spark):
    import numpy as np
    from revsight.operators.quantiles import exact_quantiles
    values = {"spread": [10.0 ** i for i in range(-300, 300, 7)], "one": [3.0], None: [-0.5] * 40 + [1e9 + i / 7 for i in range(90)],
              "ends": [-np.inf, -1.0, 0.0, 2.0, np.inf]}
    df = spark.createDataFrame([(g, x) for g, xs in values.items() for x in [*xs, None]], "g string, x double")
    qs = [0.0, 0.25, 0.5, 0.99]
    found = {(r.g, r.q): r.quantile for r in exact_quantiles(df, "g", "x", qs).collect()}
    assert len(found) == 4 * len(values)
    for g, xs in values.items():
        for q in qs[:3]:
            place = q * (len(xs) - 1)  # at a value itself nothing is interpolated, which numpy can't do beside an infinite one
            expected = sorted(xs)[int(place)] if place.is_integer() else np.quantile(xs, q)
            assert found[g, q] == pytest.approx(expected, rel=1e-12)
    assert exact_quantiles(df.limit(0), "g", "x", qs).count() == 0
