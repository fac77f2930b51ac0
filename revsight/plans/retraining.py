"""Retraining of the sentiment model and the registry that scoring streams load it from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.functions.labels import truth_class
from revsight.functions.text import clean_for_model
from revsight.operators import evaluate
from revsight.operators import sentiment_model as sm
from revsight.operators.parallel import spread
from revsight.operators.prepare import label_reviews, validate_reviews
from revsight.session import run_folder
from revsight.sources import sinks, tables

REGISTRY_SCHEMA = "model_path string, accuracy double, registered_at timestamp"
MIN_ACCURACY = 0.80


def train_and_register(reviews: DataFrame, run: str, registry: str, threshold: float = MIN_ACCURACY) -> DataFrame:
    """Train on labelled ``reviews`` (``row_no, score, true_label, text``), test on
    unseen texts and register the model if it is good enough.

    Under ``run`` are written the fitted ``model``, the ``predictions`` of all
    rows, ``metrics`` and ``params`` of the test part, and the ``decision`` with
    accuracy and threshold. ``registry`` gets a row for each registered model.
    Returns ``row_no, part, true_label, prediction, confidence``.
    """
    spark = reviews.sparkSession
    rows = (sm.with_test_part(reviews).withColumn("cleaned", clean_for_model("text"))
            .select("row_no", "part", "score", "true_label", truth_class("score").alias("class_id"),
                    sm.text_terms("cleaned").alias("terms")))
    rows = sinks.stage_parquet(rows, run_folder(spark, "review_terms"))
    vocabulary = sm.frequent_terms(rows.where("part = 'train'"))
    vectors = sm.vectorizer(vocabulary).transform(rows).drop("terms")
    model = sm.fit_sentiment(vectors.where("part = 'train'"))
    sm.model_table(spark, vocabulary, model).coalesce(1).write.parquet(f"{run}/model")

    scored = sinks.stage_parquet(
        sm.predict_sentiment(model, vectors.drop("class_id")).drop("features"), f"{run}/predictions")
    counts = evaluate.confusion_counts(scored.where("part = 'test'"))
    report = evaluate.flat_metrics(evaluate.classification_report(counts))
    sinks.write_run_json(report, {"threshold": threshold, "terms": len(vocabulary)}, run)
    gate = evaluate.quality_gate(counts, threshold=threshold)
    decision = gate.first()
    sinks.write_json(gate.withColumnRenamed("passed", "registered"), f"{run}/decision")
    if decision["passed"]:
        now = dt.datetime.now(dt.timezone.utc)
        sinks.append_rows(spark.createDataFrame([(f"{run}/model", decision["accuracy"], now)], REGISTRY_SCHEMA), registry)
    return scored.select("row_no", "part", "true_label", "prediction", "confidence")


def registered_model(spark: SparkSession, registry: str) -> sm.TrainedModelLoader:
    """Loader of the newest registered model, for scoring jobs and streams."""
    newest = None
    if sinks.path_exists(spark, registry):
        newest = (spark.read.schema(REGISTRY_SCHEMA).parquet(registry)
                  .orderBy(F.col("registered_at").desc(), "model_path").first())
    if newest is None:
        raise LookupError(f"no model is registered in {registry}")
    return sm.TrainedModelLoader(spark, newest["model_path"])


def retrain_sentiment_model(spark: SparkSession, folder: str, registry: str | None = None) -> DataFrame:
    """Train the sentiment model anew on all labelled reviews with text, and
    return its prediction for each of them."""
    run = run_folder(spark, "retraining")
    labelled = label_reviews(validate_reviews(spread(tables.review_export(spark, folder)))).where("text <> ''")
    return train_and_register(labelled, run, registry or f"{run}/registry")
