"""Scoring the exported reviews that the scoring service has missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.operators import history, prepare
from revsight.operators.scoring import FAILED_PREDICTION, ScorerLoader
from revsight.plans.preparation import REVIEW_EVENTS_SQL
from revsight.plans.streaming_jobs import default_scorer, read_history
from revsight.session import run_folder
from revsight.sources import sinks, tables
from revsight.streaming.scoring_stream import ScoringOptions, ScoringSinks, score_and_store

ANSWER_COLUMNS = ["prediction", "class_id", "confidence"]

# which reviews have a stored prediction, and what it is
STORED_PREDICTIONS_SQL = f"""
WITH reviews AS (
    SELECT * FROM ({REVIEW_EVENTS_SQL}) WHERE text <> ''
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY row_no DESC) = 1),
history AS (
    SELECT * FROM prediction_log
    QUALIFY row_number() OVER (PARTITION BY review_id, batch_id ORDER BY row_id DESC) = 1),
stored AS (
    SELECT * FROM history WHERE coalesce(error, '') = '' AND prediction <> 'unknown'
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY row_id DESC) = 1)
SELECT r.review_id, r.row_no, CASE WHEN s.review_id IS NULL THEN 'new' ELSE 'stored' END AS source,
       s.prediction, s.class_id, s.confidence
FROM reviews r LEFT JOIN stored s USING (review_id)
"""


def score_backlog(spark: SparkSession, folder: str, load_scorer: ScorerLoader | None = None,
                  targets: ScoringSinks | None = None,
                  options: ScoringOptions = ScoringOptions(run_name="backlog")) -> DataFrame:
    """Score every exported review without a successful prediction, and return
    all reviews with their stored or new prediction.

    The prediction log is only read. New results go to the stores ``targets``
    (new ones by default) as one batch with an unused number: history, real-time
    rows and metrics. A later run with the same stores scores what failed in
    this one. In the history, ``msg_seq`` is the review's line in the export.
    """
    if targets is None:
        work = run_folder(spark, "backlog")
        targets = ScoringSinks(f"{work}/history", f"{work}/realtime", f"{work}/metrics")
    log = tables.prediction_log(spark, folder)
    columns = ["review_id", "batch_id", "row_id", "error", *ANSWER_COLUMNS]
    known = history.merge_history(log).select(*columns)
    last_batch = log.agg(F.max("batch_id")).first()[0]
    if sinks.path_exists(spark, targets.history):
        added = read_history(spark, targets).withColumn("row_id", F.lit(-1).cast("long")).select(*columns)
        last_batch = max((b for b in (last_batch, added.agg(F.max("batch_id")).first()[0]) if b is not None),
                         default=None)
        known = known.unionByName(added.where(F.col("batch_id") <= last_batch))  # not what this run writes
    answers = (history.scored_view(known).where(F.col("prediction") != FAILED_PREDICTION).groupBy("review_id")
               .agg(F.max_by(F.struct(*ANSWER_COLUMNS), F.struct("row_id", "batch_id")).alias("answer")))

    events = prepare.build_events(tables.review_export(spark, folder)).where("text <> ''")
    reviews = history.latest_per_key(events, ["review_id"], "row_no").join(answers, "review_id", "left")
    backlog = (prepare.normalize_reviews(reviews.where("answer IS NULL").drop("answer"))
               .withColumn("msg_seq", F.col("row_no")).withColumn("broker_ts", F.lit(None).cast("timestamp")))
    scored = score_and_store(backlog, 0 if last_batch is None else last_batch + 1,
                             load_scorer or default_scorer(spark, folder), targets, options)
    return (reviews.where("answer IS NOT NULL")
            .select("review_id", "row_no", F.lit("stored").alias("source"), "answer.*",
                    F.lit(None).cast("string").alias("error"))
            .unionByName(scored.select("review_id", F.col("msg_seq").alias("row_no"), F.lit("new").alias("source"),
                                       *ANSWER_COLUMNS, "error")))
