"""Scoring jobs: model scores, the serving contract, both scorers side by
side, and the weekly batch evaluation with its quality gate.

The model is supplied as a loader (see ``revsight.models``). The jobs
default to the lexicon-derived model so they run without weights; pass
``load_model`` to use a trained network instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.functions.labels import label_from_score
from revsight.functions.text import clean_for_model
from revsight.models import ModelLoader, lexicon_model_loader
from revsight.operators import evaluate, lexicon, prepare, scoring
from revsight.session import run_folder
from revsight.sources import sinks, tables

MODEL_COLUMNS = ["model_neg", "model_neu", "model_pos", "model_prediction", "model_confidence"]


def _loader(spark, folder, load_model: ModelLoader | None,
            max_len: int | None = None) -> ModelLoader:
    return load_model or lexicon_model_loader(tables.lexicon(spark, folder), max_len)


def _with_model(df: DataFrame, loader: ModelLoader, text: str = "text") -> DataFrame:
    scored = scoring.model_scores(df, loader, text=text)
    return scored.withColumn("model_prediction", F.initcap("model_label"))


def model_sentiment_scores(spark: SparkSession, folder: str,
                           load_model: ModelLoader | None = None) -> DataFrame:
    """Raw review text through the model (input cut to 512 tokens by the
    model); rows the model fails on are kept with null scores."""
    reviews = tables.review_texts(spark, folder).select("row_no", "text")
    scored = _with_model(reviews, _loader(spark, folder, load_model, max_len=512))
    return scored.select("row_no", *MODEL_COLUMNS, F.col("model_error").alias("error"))


def predict_sentiment_service(spark: SparkSession, folder: str,
                              load_model: ModelLoader | None = None) -> DataFrame:
    """Serving contract: clean the text, score the cleaned text, take the top
    class, and add the lexicon compound of the raw text. Blank texts are
    rejected row by row."""
    reviews = tables.review_texts(spark, folder).where(F.col("text").isNotNull()) \
                    .select("row_no", "text")
    checked = prepare.reject_blank_text(reviews)
    ok = checked.where("valid").withColumn("cleaned_text", clean_for_model("text"))
    scored = scoring.model_scores(ok, _loader(spark, folder, load_model), text="cleaned_text")
    with_lex = lexicon.lexicon_scores(scored, tables.lexicon(spark, folder))
    served = with_lex.select(
        "row_no", "text", "cleaned_text", F.col("model_label").alias("prediction"),
        F.col("model_class").alias("class_id"), F.col("model_confidence").alias("confidence"),
        "lexicon_compound", F.col("model_error").alias("error"))
    rejected = checked.where(~F.col("valid")).select(
        "row_no", "text", F.lit(None).cast("string").alias("cleaned_text"),
        F.lit(None).cast("string").alias("prediction"), F.lit(None).cast("int").alias("class_id"),
        F.lit(None).cast("double").alias("confidence"),
        F.lit(None).cast("double").alias("lexicon_compound"), "error")
    return served.unionByName(rejected)


def both_scorers(df: DataFrame, lexicon_table: DataFrame, loader: ModelLoader,
                 keep_failed: bool = True) -> DataFrame:
    scored = _with_model(lexicon.lexicon_scores(df, lexicon_table), loader)
    if not keep_failed:
        scored = scored.where(F.col("model_error").isNull())
    return scored


def score_with_both_scorers(spark: SparkSession, folder: str, keep_failed: bool = True,
                            load_model: ModelLoader | None = None) -> DataFrame:
    """Lexicon scores and model scores side by side per review."""
    reviews = tables.review_texts(spark, folder).select("row_no", "score", "text")
    scored = both_scorers(reviews, tables.lexicon(spark, folder),
                          _loader(spark, folder, load_model), keep_failed)
    return scored.select("row_no", "score", *lexicon.SCORE_COLUMNS, *MODEL_COLUMNS,
                         F.col("model_error").alias("model_error"))


def batch_evaluation_run(spark: SparkSession, folder: str, sample: int | None = 100,
                         threshold: float = 0.80, load_model: ModelLoader | None = None) -> DataFrame:
    """The weekly evaluation: validate, take the first ``sample`` rows in
    file order, label by rating, score with both scorers, report per class
    and apply the accuracy gate to the model. Stages, the report, the
    parameters and the gate decision are written under one run folder."""
    target = run_folder(spark, "evaluation_run")
    reviews = tables.review_texts(spark, folder)
    valid = prepare.validate_reviews(reviews)
    checked = prepare.validation_counts(reviews).first()
    raw = sinks.stage_parquet(prepare.first_n(valid, sample), f"{target}/raw")
    sinks.stage_parquet(prepare.label_reviews(raw), f"{target}/preprocessed")
    # both scorers read the raw review text, as the batch pipeline does; the
    # label needs only the rating, so no join back to the stripped stage
    labelled = raw.withColumn("true_label", label_from_score("score"))
    scored = both_scorers(labelled, tables.lexicon(spark, folder),
                          _loader(spark, folder, load_model))
    scored = sinks.stage_parquet(scored, f"{target}/scored")
    counts = evaluate.confusion_counts(scored, predictions={
        "lexicon": evaluate.label_class("lexicon_prediction"),
        "model": F.coalesce(F.col("model_class"), F.lit(-1))})
    report = evaluate.classification_report(counts)
    gate = evaluate.quality_gate(counts, model="model", threshold=threshold)
    params = {"sample": sample, "threshold": threshold, "gate_metric": "accuracy",
              "label_rule": "score <3 Negative, 3 Neutral, >3 Positive",
              "lexicon_thresholds": [lexicon.DEFAULT_RULES.neg_threshold,
                                     lexicon.DEFAULT_RULES.pos_threshold],
              "rows_in": checked["rows_in"], "rows_dropped": checked["dropped"]}
    sinks.write_run_json(report, params, f"{target}/report")
    sinks.write_json(gate, f"{target}/gate")
    gate_row = sinks.read_json(spark, f"{target}/gate", gate.schema)
    return report.withColumns({"gate_passed": gate_row.select("passed").scalar(),
                               "gate_accuracy": gate_row.select("accuracy").scalar()})
