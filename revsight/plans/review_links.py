"""Jobs that bring reviews and the scoring service's records together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.operators import history, prepare
from revsight.operators.scoring import FAILED_CLASS, FAILED_PREDICTION
from revsight.plans.preparation import REVIEW_EVENTS_SQL
from revsight.sources import tables

REPLY_COLUMNS = ["cleaned_text", "prediction", "class_id", "confidence", "error", "api_latency_ms"]

_REVIEW_ID = "coalesce(CAST(id AS VARCHAR), CAST(row_no AS VARCHAR))"

LATEST_REPLIES_SQL = f"""
WITH replies AS (
    SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY row_id DESC) = 1)
SELECT e.row_no, e.review_id, r.row_id AS reply_row_id, r.cleaned_text,
       coalesce(r.prediction, 'unknown') AS prediction, coalesce(r.class_id, -1) AS class_id,
       coalesce(r.confidence, 0.0) AS confidence, r.error, r.api_latency_ms
FROM ({REVIEW_EVENTS_SQL}) e
LEFT JOIN replies r USING (review_id) WHERE e.text <> ''
"""


def attach_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Give every review with text the service's latest reply for its id, and
    mark the reviews whose reply was lost (``unknown``, -1, 0.0)."""
    reviews = prepare.build_events(tables.review_export(spark, folder)).where("text <> ''")
    replies = (tables.prediction_log(spark, folder).groupBy("review_id")
               .agg(F.max_by(F.struct("row_id", *REPLY_COLUMNS), "row_id").alias("reply")))
    lost = {"prediction": FAILED_PREDICTION, "class_id": FAILED_CLASS, "confidence": 0.0}
    return (reviews.select("row_no", "review_id").join(replies, "review_id", "left")
            .select("row_no", "review_id", F.col("reply.row_id").alias("reply_row_id"),
                    *(F.coalesce(f"reply.{c}", F.lit(lost[c])).alias(c) if c in lost else F.col(f"reply.{c}")
                      for c in REPLY_COLUMNS)))


SCORES_WITH_REVIEWS_SQL = f"""
WITH scores AS (
    SELECT review_id, batch_id, prediction, class_id, confidence FROM (
        SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY review_id, batch_id ORDER BY row_id DESC) = 1)
    WHERE coalesce(error, '') = '')
SELECT s.*, e.row_no, e.product_id, e.user_id, e.helpfulness_numerator, e.helpfulness_denominator, e.score,
       e.review_time, e.summary, e.text
FROM scores s LEFT JOIN review_export e ON s.review_id = {_REVIEW_ID}
"""


def join_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored score beside the exported reviews with its id; scores
    without a review keep one row."""
    scores = history.scored_view(history.merge_history(tables.prediction_log(spark, folder)))
    reviews = tables.review_export(spark, folder).select(
        F.coalesce(F.col("id").cast("string"), F.col("row_no").cast("string")).alias("review_id"), "row_no",
        "product_id", "user_id", "helpfulness_numerator", "helpfulness_denominator", "score", "review_time",
        "summary", "text")
    return (scores.select("review_id", "batch_id", "prediction", "class_id", "confidence")
            .join(reviews, "review_id", "left"))


CONFIDENCE_CALIBRATION_SQL = """
SELECT CAST(least(floor(confidence * 10), 9) AS INT) AS band, count(*) AS n, avg(confidence) AS mean_confidence,
       avg(CASE WHEN class_id = CASE WHEN score < 3 THEN 0 WHEN score = 3 THEN 1 ELSE 2 END THEN 1.0 ELSE 0.0 END)
           AS accuracy
FROM (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY review_id, batch_id ORDER BY row_id DESC) = 1)
WHERE coalesce(error, '') = '' AND score IS NOT NULL AND class_id IN (0, 1, 2) AND confidence BETWEEN 0 AND 1
GROUP BY ALL
"""


def confidence_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of right predictions per tenth of confidence."""
    scored = history.scored_view(history.merge_history(tables.prediction_log(spark, folder)))
    truth = F.when(F.col("score") < 3, 0).when(F.col("score") == 3, 1).otherwise(2)
    return (scored.where("score IS NOT NULL AND class_id IN (0, 1, 2) AND confidence BETWEEN 0 AND 1")
            .groupBy(F.least(F.floor(F.col("confidence") * 10), F.lit(9)).cast("int").alias("band"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("confidence").alias("mean_confidence"),
                 F.avg((F.col("class_id") == truth).cast("double")).alias("accuracy")))


SERVICE_HISTORY_DAILY_SQL = """
WITH latest AS (
    SELECT * FROM metric_log m WHERE batch_id NOT IN (SELECT batch_id FROM prediction_log)
    QUALIFY metric_time = max(metric_time) OVER (PARTITION BY batch_id)),
one AS (SELECT * FROM latest
    QUALIFY row_number() OVER (PARTITION BY batch_id, metric_name, sentiment ORDER BY metric_row_id DESC) = 1),
old AS (
    SELECT CAST(max(metric_time) AS DATE) AS day,
        coalesce(max(metric_value) FILTER (metric_name = 'reviews_per_batch'), 0) AS reviews,
        coalesce(max(metric_value) FILTER (metric_name = 'failed_inference_count'), 0) AS failed,
        coalesce(max(metric_value) FILTER (metric_name = 'sentiment_count' AND sentiment = 'negative'), 0) AS negative,
        coalesce(max(metric_value) FILTER (metric_name = 'sentiment_count' AND sentiment = 'neutral'), 0) AS neutral,
        coalesce(max(metric_value) FILTER (metric_name = 'sentiment_count' AND sentiment = 'positive'), 0) AS positive,
        coalesce(max(metric_value) FILTER (metric_name = 'sentiment_count' AND sentiment = 'unknown'), 0) AS unknown,
        coalesce(max(metric_value) FILTER (metric_name = 'average_confidence'), 0) AS mean
    FROM one GROUP BY batch_id),
new AS (
    SELECT CAST(processed_at AS DATE) AS day, 1.0 AS reviews, CAST(error IS NOT NULL AS INT) AS failed,
        CAST(prediction = 'negative' AS INT) AS negative, CAST(prediction = 'neutral' AS INT) AS neutral,
        CAST(prediction = 'positive' AS INT) AS positive, CAST(prediction = 'unknown' AS INT) AS unknown, confidence AS mean
    FROM prediction_log QUALIFY row_number() OVER (PARTITION BY review_id, batch_id ORDER BY row_id DESC) = 1)
SELECT day, CAST(sum(reviews) AS DOUBLE) AS reviews, CAST(sum(failed) AS DOUBLE) AS failed,
    CAST(sum(negative) AS DOUBLE) AS negative, CAST(sum(neutral) AS DOUBLE) AS neutral,
    CAST(sum(positive) AS DOUBLE) AS positive, CAST(sum(unknown) AS DOUBLE) AS unknown,
    CASE WHEN sum(reviews) > 0 THEN sum(mean * reviews) / sum(reviews) END AS average_confidence
FROM (SELECT * FROM old UNION ALL SELECT * FROM new) GROUP BY day
"""


def service_history_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume, failures, sentiments and mean confidence over the service's
    whole life: old batches from their metrics, newer ones from the predictions."""
    log = tables.prediction_log(spark, folder)
    labels = ["negative", "neutral", "positive", "unknown"]
    # per batch only its latest write counts; of a metric repeated in it, the last row
    name = F.when(F.col("metric_name") == "sentiment_count", F.col("sentiment")).otherwise(F.col("metric_name"))
    values = (tables.metric_log(spark, folder).join(log.select("batch_id").distinct(), "batch_id", "left_anti")
              .groupBy("batch_id", name.alias("name"))
              .agg(F.max(F.struct("metric_time", "metric_row_id", "metric_value")).alias("m")))
    batches = values.groupBy("batch_id").agg(F.max("m.metric_time").alias("at"), F.collect_list(
        F.struct("name", "m.metric_time", "m.metric_value")).alias("rows"))  # seven metrics at most

    def metric(which: str) -> F.Column:
        same = F.filter("rows", lambda r: (r["name"] == which) & (r["metric_time"] == F.col("at")))
        return F.coalesce(F.get(same, F.lit(0))["metric_value"], F.lit(0.0))

    old = batches.select(F.to_date("at").alias("day"), metric("reviews_per_batch").alias("reviews"),
                         metric("failed_inference_count").alias("failed"), *(metric(x).alias(x) for x in labels),
                         (metric("average_confidence") * metric("reviews_per_batch")).alias("total"))
    new = history.merge_history(log).select(
        F.to_date("processed_at").alias("day"), F.lit(1.0).alias("reviews"),
        F.col("error").isNotNull().cast("double").alias("failed"),
        *((F.col("prediction") == x).cast("double").alias(x) for x in labels), F.col("confidence").alias("total"))
    return (old.unionByName(new).groupBy("day")
            .agg(*(F.sum(c).alias(c) for c in ["reviews", "failed", *labels]), F.sum("total").alias("total"))
            .select("day", "reviews", "failed", *labels,
                    F.try_divide("total", "reviews").alias("average_confidence")))
