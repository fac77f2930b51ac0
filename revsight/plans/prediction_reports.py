"""Jobs over the stored prediction log and metric log.

``rt`` is every logged prediction row, ``history`` the log merged on
(review_id, batch_id) with the last write winning, ``scored`` and
``failed`` the two halves of the history. The SQL constants state the same
results for an independent engine; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsight.operators import evaluate, history, metrics, reports
from revsight.sources import sinks, tables
from revsight.session import run_folder

HISTORY_COLUMNS = ["row_id", "review_id", "batch_id", "prediction", "class_id",
                   "confidence", "error", "processed_at"]


def _rt(spark, folder) -> DataFrame:
    return tables.prediction_log(spark, folder)


def _history(spark, folder) -> DataFrame:
    return history.merge_history(_rt(spark, folder))


def _scored(spark, folder) -> DataFrame:
    return history.scored_view(_history(spark, folder))


def _failed(spark, folder) -> DataFrame:
    return history.failed_view(_history(spark, folder))


# ---- the history -------------------------------------------------------------

MERGED_HISTORY_SQL = """
SELECT row_id, review_id, batch_id, prediction, class_id, confidence, error, processed_at
FROM prediction_log
QUALIFY row_number() OVER (PARTITION BY review_id, batch_id ORDER BY row_id DESC) = 1
"""


def dedupe_prediction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the log into the history table and return the merged rows."""
    merged = _history(spark, folder)
    target = run_folder(spark, "prediction_history")
    sinks.upsert_history(merged, target, unique=True)
    return sinks.read_history(spark, target, merged.schema).select(*HISTORY_COLUMNS)


SCORED_REVIEWS_SQL = """
SELECT row_id, review_id, batch_id, score, prediction, class_id, confidence, api_latency_ms, processed_at
FROM prediction_log
QUALIFY row_number() OVER (PARTITION BY review_id, batch_id ORDER BY row_id DESC) = 1
    AND coalesce(error, '') = ''
"""


def scored_reviews_view(spark: SparkSession, folder: str) -> DataFrame:
    """Merged history rows whose error is null or empty."""
    return _scored(spark, folder).select(
        "row_id", "review_id", "batch_id", "score", "prediction", "class_id",
        "confidence", "api_latency_ms", "processed_at")


FAILED_RECORDS_SQL = """
SELECT row_id, review_id, batch_id, error, api_latency_ms, processed_at
FROM prediction_log
QUALIFY row_number() OVER (PARTITION BY review_id, batch_id ORDER BY row_id DESC) = 1
    AND coalesce(error, '') <> ''
"""


def failed_records_view(spark: SparkSession, folder: str) -> DataFrame:
    """Merged history rows that carry a non-empty error message."""
    return _failed(spark, folder).select(
        "row_id", "review_id", "batch_id", "error", "api_latency_ms", "processed_at")


REALTIME_VIEW_SQL = """
SELECT row_id, batch_id, review_id, product_id, user_id, score, true_label, text, cleaned_text,
       prediction, class_id, confidence, api_latency_ms, processed_at
FROM prediction_log
"""


def realtime_view(spark: SparkSession, folder: str) -> DataFrame:
    """Append the log in the real-time row shape to the store and read it back."""
    rows = history.realtime_view(_rt(spark, folder))
    target = run_folder(spark, "realtime_predictions")
    sinks.append_rows(rows, target, partition_by=["batch_id"], spread_by=("review_id",))
    return sinks.read_rows(spark, target, rows.schema).select(*history.REALTIME_COLUMNS)


# ---- single figures over rt ------------------------------------------------------

TOTAL_PREDICTIONS_SQL = "SELECT count(*) AS total FROM prediction_log"


def total_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored prediction rows."""
    return reports.total_predictions(_rt(spark, folder))


LIVE_RATE_SQL = """
SELECT count(*) AS n FROM prediction_log
WHERE processed_at > (SELECT max(processed_at) FROM prediction_log) - INTERVAL 5 MINUTE
"""


def live_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written in the five minutes before the newest row."""
    return reports.live_rate(_rt(spark, folder))


AVG_CONFIDENCE_SQL = "SELECT round(avg(confidence), 3) AS avg_confidence FROM prediction_log"


def avg_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Mean confidence of all stored rows (failures count 0.0), to 3 places."""
    return reports.avg_confidence(_rt(spark, folder))


AVG_LATENCY_SQL = "SELECT round(avg(api_latency_ms), 2) AS avg_latency_ms FROM prediction_log"


def avg_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Mean scoring latency of rows that have one, to 2 places."""
    return reports.avg_latency(_rt(spark, folder))


MAX_CONFIDENCE_SQL = "SELECT max(confidence) AS max_confidence FROM prediction_log"


def max_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Largest stored confidence."""
    return reports.max_confidence(_rt(spark, folder))


# ---- distributions and trends over rt ----------------------------------------------

SENTIMENT_DISTRIBUTION_SQL = """
SELECT prediction, count(*) AS n FROM prediction_log GROUP BY prediction ORDER BY n DESC, prediction
"""


def sentiment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per predicted label, largest first."""
    return reports.sentiment_distribution(_rt(spark, folder))


SENTIMENT_DISTRIBUTION_24H_SQL = """
SELECT prediction, count(*) AS n FROM prediction_log
WHERE processed_at > (SELECT max(processed_at) FROM prediction_log) - INTERVAL 24 HOUR
GROUP BY prediction ORDER BY n DESC, prediction
"""


def sentiment_distribution_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per predicted label over the last 24 hours, largest first."""
    rt = _rt(spark, folder)
    return reports.sentiment_distribution(reports.trailing(rt, 24 * 60))


PREDICTIONS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', processed_at) AS minute, count(*) AS n FROM prediction_log
WHERE processed_at > (SELECT max(processed_at) FROM prediction_log) - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY 1
"""


def predictions_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per minute over the last 24 hours; empty minutes are absent."""
    return reports.predictions_per_minute(_rt(spark, folder))


CONFIDENCE_TREND_SQL = """
SELECT date_trunc('minute', processed_at) AS minute, avg(confidence) AS avg_confidence
FROM prediction_log
WHERE processed_at > (SELECT max(processed_at) FROM prediction_log) - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY 1
"""


def confidence_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean confidence per minute over the last 24 hours."""
    return reports.confidence_trend(_rt(spark, folder))


LATENCY_TREND_SQL = """
SELECT date_trunc('minute', processed_at) AS minute, avg(api_latency_ms) AS avg_latency_ms
FROM prediction_log
WHERE processed_at > (SELECT max(processed_at) FROM prediction_log) - INTERVAL 24 HOUR
  AND api_latency_ms IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def latency_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean latency per minute over the last 24 hours, skipping rows without one."""
    return reports.latency_trend(_rt(spark, folder))


CONFIDENCE_BY_SENTIMENT_SQL = """
SELECT prediction, count(*) AS n, round(avg(confidence), 3) AS avg_confidence
FROM prediction_log GROUP BY prediction ORDER BY prediction
"""


def confidence_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and mean confidence (3 places) per predicted label."""
    return reports.confidence_by_sentiment(_rt(spark, folder))


SENTIMENT_OVER_TIME_SQL = """
SELECT date_trunc('minute', processed_at) AS minute, prediction, count(*) AS n
FROM prediction_log
WHERE processed_at BETWEEN (SELECT max(processed_at) FROM prediction_log) - INTERVAL 30 MINUTE
                       AND (SELECT max(processed_at) FROM prediction_log)
GROUP BY 1, 2 ORDER BY 1, 2
"""


def sentiment_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per minute and label in the 30 minutes up to the newest row."""
    return reports.sentiment_over_time(_rt(spark, folder))


HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', processed_at) AS hour, count(*) AS n
FROM prediction_log GROUP BY 1 ORDER BY 1 DESC LIMIT 72
"""


def hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the 72 newest hours that have rows."""
    return reports.hourly_counts(_rt(spark, folder))


LATEST_PREDICTIONS_SQL = """
SELECT row_id, processed_at, review_id, product_id, score, prediction,
       round(confidence, 3) AS confidence, round(api_latency_ms, 2) AS api_latency_ms,
       substr(text, 1, 100) AS text
FROM prediction_log ORDER BY processed_at DESC, row_id DESC LIMIT 50
"""


def latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 newest rows with rounded confidence and latency and cut text."""
    return reports.latest_predictions(_rt(spark, folder))


LOW_CONFIDENCE_SQL = """
SELECT row_id, processed_at, prediction, confidence, score, substr(text, 1, 120) AS text
FROM prediction_log
WHERE processed_at BETWEEN (SELECT max(processed_at) FROM prediction_log) - INTERVAL 30 MINUTE
                       AND (SELECT max(processed_at) FROM prediction_log)
  AND confidence < 0.60
ORDER BY processed_at DESC, row_id DESC LIMIT 30
"""


def low_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 newest rows below 0.60 confidence in the last 30 minutes."""
    return reports.low_confidence(_rt(spark, folder))


# ---- over the merged history ---------------------------------------------------------

_HIST_CTE = """
WITH h AS (
  SELECT * FROM prediction_log
  QUALIFY row_number() OVER (PARTITION BY review_id, batch_id ORDER BY row_id DESC) = 1),
s AS (SELECT * FROM h WHERE coalesce(error, '') = ''),
f AS (SELECT * FROM h WHERE coalesce(error, '') <> '')
"""

PROCESSED_RATE_SQL = _HIST_CTE + """
SELECT strftime(processed_at, '%Y-%m-%d %H:00') AS hour, count(*) AS n
FROM s WHERE processed_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def processed_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows per processing hour, oldest first."""
    return reports.processed_rate(_scored(spark, folder))


CONFIDENCE_TREND_DAILY_SQL = _HIST_CTE + """
SELECT CAST(processed_at AS DATE) AS day, count(*) AS n, avg(confidence) AS avg_confidence
FROM s WHERE processed_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def confidence_trend_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean confidence of scored rows per processing day."""
    return reports.confidence_trend_daily(_scored(spark, folder))


ANALYTICS_SUMMARY_SQL = _HIST_CTE + """
SELECT (SELECT count(*) FROM s) AS scored, (SELECT count(*) FROM f) AS failed,
       coalesce(round((SELECT avg(confidence) FROM s WHERE confidence IS NOT NULL), 3), 0.0)
         AS avg_confidence,
       coalesce(round((SELECT avg(api_latency_ms) FROM s WHERE confidence IS NOT NULL), 2), 0.0)
         AS avg_latency_ms
"""


def analytics_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Scored and failed counts with mean confidence and latency of scored rows."""
    return reports.analytics_summary(_history(spark, folder))


ERROR_RATE_SQL = _HIST_CTE + """
SELECT CASE WHEN (SELECT count(*) FROM h) = 0 THEN NULL
            ELSE 100.0 * (SELECT count(*) FROM f) / (SELECT count(*) FROM h) END AS error_rate_pct
"""


def error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of merged predictions that failed."""
    return reports.error_rate(_history(spark, folder))


SENTIMENT_BY_RATING_SQL = _HIST_CTE + """
SELECT score, prediction, count(*) AS n FROM s GROUP BY 1, 2 ORDER BY score NULLS LAST, prediction
"""


def sentiment_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows per star rating and predicted label."""
    return reports.sentiment_by_rating(_scored(spark, folder))


def _histogram_sql(column: str, bins: int) -> str:
    return _HIST_CTE + f"""
, v AS (SELECT CAST({column} AS DOUBLE) AS x FROM s WHERE {column} IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {bins}.0 AS w FROM v),
c AS (SELECT CASE WHEN b.hi = b.lo THEN 1
                  ELSE least(CAST(floor((v.x - b.lo) / b.w) AS BIGINT) + 1, {bins}) END AS bin,
             count(*) AS n
      FROM v, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * b.w AS bin_start,
       b.lo + g.bin * b.w AS bin_end, coalesce(c.n, 0) AS n
FROM range(1, {bins} + 1) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
ORDER BY 1
"""


CONFIDENCE_HISTOGRAM_SQL = _histogram_sql("confidence", 10)


def confidence_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width bins of scored confidence."""
    return reports.confidence_histogram(_scored(spark, folder))


LATENCY_HISTOGRAM_SQL = _histogram_sql("api_latency_ms", 20)


def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty equal-width bins of scored latency."""
    return reports.latency_histogram(_scored(spark, folder))


CONFIDENCE_VS_RATING_SQL = _HIST_CTE + """
SELECT review_id, batch_id, score, confidence, prediction FROM s WHERE score IS NOT NULL
"""


def confidence_vs_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Rating, confidence and label of every rated scored row."""
    return reports.confidence_vs_rating(_scored(spark, folder))


HIGH_CONFIDENCE_SQL = _HIST_CTE + """
SELECT review_id, batch_id, score, prediction, confidence FROM s WHERE confidence >= 0.8
"""


def high_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows with confidence of at least 0.8."""
    return reports.high_confidence(_scored(spark, folder))


SENTIMENT_BY_ENTITY_SQL = _HIST_CTE + """
SELECT product_id,
       count(*) FILTER (WHERE prediction = 'negative') AS negative,
       count(*) FILTER (WHERE prediction = 'neutral') AS neutral,
       count(*) FILTER (WHERE prediction = 'positive') AS positive,
       count(*) FILTER (WHERE prediction = 'unknown') AS unknown,
       count(*) AS total
FROM s GROUP BY product_id
"""


def sentiment_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted-label counts per product, one column per label."""
    return reports.sentiment_by_entity(_scored(spark, folder))


# ---- evaluation against rating labels ---------------------------------------------------

LABEL_DISTRIBUTION_SQL = _HIST_CTE + """
SELECT kind, label, n FROM (
  SELECT 'truth' AS kind,
         CASE WHEN score < 3 THEN 'Negative' WHEN score = 3 THEN 'Neutral' ELSE 'Positive' END AS label,
         count(*) AS n
  FROM h WHERE score IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'prediction', prediction, count(*) FROM h WHERE prediction IS NOT NULL GROUP BY 2)
ORDER BY kind, n DESC, label
"""


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of rating labels and of stored predictions in the merged history."""
    return evaluate.label_distribution(_history(spark, folder))


_TRUTH_PRED_CTE = _HIST_CTE + """
, tp AS (
  SELECT CASE WHEN score < 3 THEN 'Negative' WHEN score = 3 THEN 'Neutral' ELSE 'Positive' END AS truth,
         CASE class_id WHEN 0 THEN 'Negative' WHEN 1 THEN 'Neutral' WHEN 2 THEN 'Positive'
                       ELSE 'Unknown' END AS predicted
  FROM h WHERE score IS NOT NULL)
"""

CONFUSION_MATRIX_SQL = _TRUTH_PRED_CTE + """
SELECT t.truth, p.predicted, count(tp.truth) AS n
FROM (VALUES ('Negative'), ('Neutral'), ('Positive')) t(truth)
CROSS JOIN (VALUES ('Negative'), ('Neutral'), ('Positive'), ('Unknown')) p(predicted)
LEFT JOIN tp ON tp.truth = t.truth AND tp.predicted = p.predicted
GROUP BY 1, 2 ORDER BY 1, 2
"""


def _counts(spark, folder) -> DataFrame:
    return evaluate.confusion_counts(_history(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Rating label against predicted class, failures as their own column."""
    return _counts(spark, folder).select("truth", "predicted", "n")


CLASSIFICATION_REPORT_SQL = _TRUTH_PRED_CTE + """
, cls AS (
  SELECT l.label,
         count(*) FILTER (WHERE tp.truth = l.label AND tp.predicted = l.label) AS tpos,
         count(*) FILTER (WHERE tp.predicted = l.label) AS npred,
         count(*) FILTER (WHERE tp.truth = l.label) AS support
  FROM (VALUES ('Negative', 0), ('Neutral', 1), ('Positive', 2)) l(label, k), tp
  GROUP BY l.label),
m AS (
  SELECT label, support,
         CASE WHEN npred = 0 THEN 0.0 ELSE tpos / npred END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tpos / support END AS recall, tpos
  FROM cls),
r AS (
  SELECT label, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
         support, tpos FROM m),
t AS (SELECT sum(tpos) AS correct, sum(support) AS total FROM r)
SELECT 'model' AS model, label, precision, recall, f1, support FROM r
UNION ALL
SELECT 'model', 'accuracy', correct / total, correct / total, correct / total, total FROM t
UNION ALL
SELECT 'model', 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM r
UNION ALL
SELECT 'model', 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support) FROM r
"""


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    return evaluate.classification_report(_counts(spark, folder))


FLAT_METRICS_SQL = "WITH rep AS (" + CLASSIFICATION_REPORT_SQL + """)
SELECT 'model_accuracy' AS metric, round(f1, 4) AS value FROM rep WHERE label = 'accuracy'
UNION ALL SELECT 'model_weighted_f1', round(f1, 4) FROM rep WHERE label = 'weighted avg'
UNION ALL SELECT 'model_weighted_precision', round(precision, 4) FROM rep WHERE label = 'weighted avg'
UNION ALL SELECT 'model_weighted_recall', round(recall, 4) FROM rep WHERE label = 'weighted avg'
UNION ALL SELECT 'model_f1_' || lower(label), round(f1, 4) FROM rep
          WHERE label IN ('Negative', 'Neutral', 'Positive')
UNION ALL SELECT 'model_precision_' || lower(label), round(precision, 4) FROM rep
          WHERE label IN ('Negative', 'Neutral', 'Positive')
UNION ALL SELECT 'model_recall_' || lower(label), round(recall, 4) FROM rep
          WHERE label IN ('Negative', 'Neutral', 'Positive')
UNION ALL SELECT 'model_support_' || lower(label), CAST(support AS DOUBLE) FROM rep
          WHERE label IN ('Negative', 'Neutral', 'Positive')
"""


def flat_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the report into tracker metrics and write them, with the run's
    parameters, as JSON; returns the metrics."""
    flat = evaluate.flat_metrics(evaluate.classification_report(_counts(spark, folder)))
    params = {"population": "merged prediction history", "truth": "rating label",
              "failed_rows": "counted wrong", "round_places": 4}
    sinks.write_run_json(flat, params, run_folder(spark, "evaluation_metrics"))
    return flat


QUALITY_GATE_SQL = _TRUTH_PRED_CTE + """
SELECT round(CAST(count(*) FILTER (WHERE truth = predicted) AS DOUBLE) / nullif(count(*), 0), 4)
         AS accuracy,
       0.80 AS threshold,
       coalesce(round(CAST(count(*) FILTER (WHERE truth = predicted) AS DOUBLE)
                      / nullif(count(*), 0), 4) >= 0.80, false) AS passed,
       count(*) AS n
FROM tp
"""


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the 0.80 accuracy gate and record the decision with the run."""
    gate = evaluate.quality_gate(_counts(spark, folder))
    target = run_folder(spark, "quality_gate")
    sinks.write_json(gate, target)
    return sinks.read_json(spark, target, gate.schema)


# ---- per-batch metrics and the metric store ----------------------------------------------

BATCH_METRICS_SQL = """
WITH g AS (
  SELECT batch_id, max(processed_at) AS metric_time, count(*) AS n, count(error) AS n_failed,
         avg(coalesce(confidence, 0.0)) AS avg_conf, coalesce(avg(api_latency_ms), 0.0) AS avg_lat
  FROM prediction_log GROUP BY batch_id)
SELECT batch_id, metric_time, 'reviews_per_batch' AS metric_name, CAST(n AS DOUBLE) AS metric_value,
       CAST(NULL AS VARCHAR) AS sentiment FROM g
UNION ALL SELECT batch_id, metric_time, 'failed_inference_count', n_failed, NULL FROM g
UNION ALL SELECT batch_id, metric_time, 'average_confidence', avg_conf, NULL FROM g
UNION ALL SELECT batch_id, metric_time, 'avg_api_latency_ms', avg_lat, NULL FROM g
UNION ALL
SELECT p.batch_id, g.metric_time, 'sentiment_count', count(*), p.prediction
FROM prediction_log p JOIN g USING (batch_id) GROUP BY p.batch_id, g.metric_time, p.prediction
"""


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-batch metrics and append them to a metric store."""
    out = metrics.batch_metrics(_rt(spark, folder))
    target = run_folder(spark, "streaming_metrics")
    sinks.append_rows(out, target)
    return sinks.read_rows(spark, target, out.schema)


METRICS_STATUS_SQL = """
SELECT count(DISTINCT batch_id) AS batches, count(*) AS metric_rows FROM metric_log
"""


def metrics_status(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct batches and rows of the metric store."""
    return reports.metrics_status(tables.metric_log(spark, folder))


METRICS_SERIES_SQL = """
SELECT metric_row_id, metric_time AS time, metric_value AS value, metric_name FROM metric_log
WHERE metric_time > (SELECT max(metric_time) FROM metric_log) - INTERVAL 1 HOUR
ORDER BY time, metric_row_id
"""


def metrics_series(spark: SparkSession, folder: str) -> DataFrame:
    """Metric values of the last hour, oldest first."""
    return reports.metrics_series(tables.metric_log(spark, folder))


LATEST_METRICS_SQL = """
SELECT metric_row_id, batch_id, metric_time, metric_name, metric_value, sentiment
FROM metric_log ORDER BY metric_time DESC, metric_row_id DESC LIMIT 50
"""


def latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 newest metric rows."""
    return reports.latest_metrics(tables.metric_log(spark, folder))


FAILURE_REASONS_SQL = """
WITH f AS (
  SELECT CASE WHEN regexp_matches(error, '^\\s*$') THEN 'empty_message'
              WHEN regexp_matches(error, '(?i)timed?[ -]?out') THEN 'timeout'
              WHEN regexp_matches(error, '^5\\d\\d\\b') THEN 'server_error'
              WHEN regexp_matches(error, '^4\\d\\d\\b') THEN 'client_error'
              WHEN regexp_matches(error, '(?i)inference failed|model') THEN 'model_error'
              ELSE 'other' END AS error_kind, processed_at
  FROM prediction_log WHERE error IS NOT NULL)
SELECT error_kind, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct,
       min(processed_at) AS first_seen, max(processed_at) AS last_seen
FROM f GROUP BY error_kind ORDER BY n DESC, error_kind
"""


def failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Failed writes of the scoring stream grouped by error kind."""
    return reports.failure_reasons(_rt(spark, folder))


REPLAY_REPORT_SQL = """
WITH k AS (
  SELECT review_id, batch_id, count(*) AS writes,
         arg_min(prediction, row_id) AS p0, arg_max(prediction, row_id) AS p1,
         arg_min(CASE WHEN coalesce(error, '') <> '' THEN 1 ELSE 0 END, row_id) AS f0,
         arg_max(CASE WHEN coalesce(error, '') <> '' THEN 1 ELSE 0 END, row_id) AS f1
  FROM prediction_log GROUP BY review_id, batch_id)
SELECT batch_id, count(*) AS keys, count(*) FILTER (WHERE writes > 1) AS rewritten_keys,
       count(*) FILTER (WHERE writes > 1 AND (p0 IS DISTINCT FROM p1 OR f0 <> f1)) AS changed_keys,
       sum(writes) AS rows
FROM k GROUP BY batch_id ORDER BY batch_id
"""


def replay_report(spark: SparkSession, folder: str) -> DataFrame:
    """Batches whose predictions were written more than once, and whether a
    rewrite changed the outcome."""
    return history.replay_report(_rt(spark, folder))
