"""Reporting jobs over the prediction and metric logs against DuckDB SQL."""

from __future__ import annotations

import pytest

from revsight.plans import prediction_reports as pr
from tests.oracle import assert_same

CASES = [
    (pr.dedupe_prediction_history, pr.MERGED_HISTORY_SQL),
    (pr.scored_reviews_view, pr.SCORED_REVIEWS_SQL),
    (pr.failed_records_view, pr.FAILED_RECORDS_SQL),
    (pr.realtime_view, pr.REALTIME_VIEW_SQL),
    (pr.total_predictions, pr.TOTAL_PREDICTIONS_SQL),
    (pr.live_rate, pr.LIVE_RATE_SQL),
    (pr.avg_confidence, pr.AVG_CONFIDENCE_SQL),
    (pr.avg_latency, pr.AVG_LATENCY_SQL),
    (pr.max_confidence, pr.MAX_CONFIDENCE_SQL),
    (pr.sentiment_distribution, pr.SENTIMENT_DISTRIBUTION_SQL),
    (pr.sentiment_distribution_24h, pr.SENTIMENT_DISTRIBUTION_24H_SQL),
    (pr.predictions_per_minute, pr.PREDICTIONS_PER_MINUTE_SQL),
    (pr.confidence_trend, pr.CONFIDENCE_TREND_SQL),
    (pr.latency_trend, pr.LATENCY_TREND_SQL),
    (pr.confidence_by_sentiment, pr.CONFIDENCE_BY_SENTIMENT_SQL),
    (pr.sentiment_over_time, pr.SENTIMENT_OVER_TIME_SQL),
    (pr.hourly_counts, pr.HOURLY_COUNTS_SQL),
    (pr.latest_predictions, pr.LATEST_PREDICTIONS_SQL),
    (pr.low_confidence, pr.LOW_CONFIDENCE_SQL),
    (pr.processed_rate, pr.PROCESSED_RATE_SQL),
    (pr.confidence_trend_daily, pr.CONFIDENCE_TREND_DAILY_SQL),
    (pr.analytics_summary, pr.ANALYTICS_SUMMARY_SQL),
    (pr.error_rate, pr.ERROR_RATE_SQL),
    (pr.sentiment_by_rating, pr.SENTIMENT_BY_RATING_SQL),
    (pr.confidence_histogram, pr.CONFIDENCE_HISTOGRAM_SQL),
    (pr.latency_histogram, pr.LATENCY_HISTOGRAM_SQL),
    (pr.confidence_vs_rating, pr.CONFIDENCE_VS_RATING_SQL),
    (pr.high_confidence, pr.HIGH_CONFIDENCE_SQL),
    (pr.sentiment_by_entity, pr.SENTIMENT_BY_ENTITY_SQL),
    (pr.label_distribution, pr.LABEL_DISTRIBUTION_SQL),
    (pr.confusion_matrix, pr.CONFUSION_MATRIX_SQL),
    (pr.classification_report, pr.CLASSIFICATION_REPORT_SQL),
    (pr.flat_metrics, pr.FLAT_METRICS_SQL),
    (pr.quality_gate, pr.QUALITY_GATE_SQL),
    (pr.batch_metrics, pr.BATCH_METRICS_SQL),
    (pr.metrics_status, pr.METRICS_STATUS_SQL),
    (pr.metrics_series, pr.METRICS_SERIES_SQL),
    (pr.latest_metrics, pr.LATEST_METRICS_SQL),
    (pr.failure_reasons, pr.FAILURE_REASONS_SQL),
    (pr.replay_report, pr.REPLAY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
