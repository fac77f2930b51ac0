"""Jobs built on the lexicon scorer: per-review scores, their relation to
ratings, disagreements with ratings, scorer comparison and the scored
export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsight.functions.labels import label_from_score
from revsight.models import lexicon_model_loader
from revsight.operators import evaluate, history, lexicon, prepare, scoring
from revsight.session import run_folder
from revsight.sources import sinks, tables


def scored_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows with text, with the five lexicon score columns."""
    return lexicon.lexicon_scores(tables.review_texts(spark, folder),
                                  tables.lexicon(spark, folder))


def lexicon_sentiment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon shares, compound and label of each review text."""
    return scored_reviews(spark, folder).select("row_no", *lexicon.SCORE_COLUMNS)


def scores_by_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean compound and shares per rating, with the compound's standard error."""
    s = scored_reviews(spark, folder).where(F.col("score").isNotNull())
    return (s.groupBy("score").agg(
                F.count(F.lit(1)).alias("n"),
                F.avg("lexicon_compound").alias("mean_compound"),
                F.avg("lexicon_pos").alias("mean_pos"),
                F.avg("lexicon_neu").alias("mean_neu"),
                F.avg("lexicon_neg").alias("mean_neg"),
                (F.stddev_samp("lexicon_compound") / F.sqrt(F.count(F.lit(1))))
                .alias("se_compound"))
             .orderBy("score"))


def contradicting_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The most positive one-star and the most negative five-star review.

    A rank-1 window per kind: Spark applies the group limit on each
    partition before the shuffle, so only a handful of rows move.
    """
    s = scored_reviews(spark, folder)
    cand = s.where(F.col("score").isin(1, 5)).select(
        F.when(F.col("score") == 1, "positive_1_star").otherwise("negative_5_star").alias("kind"),
        "row_no", "score",
        F.when(F.col("score") == 1, F.col("lexicon_pos")).otherwise(F.col("lexicon_neg"))
         .alias("value"), "text")
    w = Window.partitionBy("kind").orderBy(F.col("value").desc(), F.col("row_no").asc())
    top = cand.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return top.select(F.lit("lexicon").alias("scorer"), "kind", "row_no",
                      F.col("score").cast("long").alias("score"), "value", "text")


def f1_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """F1 per class of the stored model predictions and of the lexicon
    scorer on the same texts, over the merged prediction history."""
    merged = history.merge_history(tables.prediction_log(spark, folder))
    scored = lexicon.lexicon_scores(merged, tables.lexicon(spark, folder), key="row_id")
    counts = evaluate.confusion_counts(scored, predictions={
        "model": F.col("class_id"),
        "lexicon": evaluate.label_class("lexicon_prediction")})
    return evaluate.f1_long(evaluate.classification_report(counts)) \
                   .orderBy("label", "scorer")


def scorer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation, per star rating, between each lexicon output
    (compound, pos, neu, neg) and each model probability (pos, neu, neg)."""
    s = scored_reviews(spark, folder).where(F.col("score").isNotNull())
    both = scoring.model_scores(s, lexicon_model_loader(tables.lexicon(spark, folder)))
    lex_cols = ["lexicon_compound", "lexicon_pos", "lexicon_neu", "lexicon_neg"]
    mod_cols = ["model_pos", "model_neu", "model_neg"]
    aggs = []
    for a in lex_cols:
        for b in mod_cols:
            aggs += [F.regr_sxy(b, a).alias(f"xy_{a}_{b}"), F.regr_sxx(b, a).alias(f"xx_{a}_{b}"),
                     F.regr_syy(b, a).alias(f"yy_{a}_{b}"), F.regr_count(b, a).alias(f"n_{a}_{b}")]
    g = both.groupBy("score").agg(*aggs)
    cells = []
    for a in lex_cols:
        for b in mod_cols:
            xy, xx, yy = F.col(f"xy_{a}_{b}"), F.col(f"xx_{a}_{b}"), F.col(f"yy_{a}_{b}")
            cells.append(F.struct(F.lit(a).alias("lexicon_output"), F.lit(b).alias("model_output"),
                                  F.col(f"n_{a}_{b}").alias("n"),
                                  F.when((xx > 0) & (yy > 0), xy / F.sqrt(xx * yy)).alias("r")))
    return g.select("score", F.inline(F.array(*cells))).orderBy("score", "lexicon_output",
                                                                  "model_output")


EXPORT_COLUMNS = ["row_no", "score", "true_label", "summary", "text", "lexicon_compound",
                  "lexicon_prediction"]


def export_scored_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lexicon-scored evaluation table as CSV (with the run's
    parameters and report as JSON) and return the file read back."""
    valid = prepare.validate_reviews(tables.review_texts(spark, folder))
    labelled = valid.withColumn("true_label", label_from_score("score"))
    scored = lexicon.lexicon_scores(labelled, tables.lexicon(spark, folder))
    table = scored.select(*EXPORT_COLUMNS)
    target = run_folder(spark, "scored_export")
    sinks.write_csv(table, f"{target}/scored_csv")
    counts = evaluate.confusion_counts(scored, predictions={
        "lexicon": evaluate.label_class("lexicon_prediction")})
    report = evaluate.classification_report(counts)
    params = {"scorer": "lexicon", "label_rule": "score <3 Negative, 3 Neutral, >3 Positive",
              "thresholds": {"positive": lexicon.DEFAULT_RULES.pos_threshold,
                             "negative": lexicon.DEFAULT_RULES.neg_threshold}}
    sinks.write_run_json(report, params, f"{target}/run")
    return sinks.read_csv(spark, f"{target}/scored_csv", table.schema)


def lexicon_agreement_report(spark: SparkSession, folder: str) -> DataFrame:
    """How well does text sentiment agree with the star rating? Validated
    export rows, labelled by rating, scored by the lexicon, and reported per
    class with accuracy and macro and weighted means."""
    valid = prepare.validate_reviews(tables.review_texts(spark, folder))
    scored = lexicon.lexicon_scores(valid, tables.lexicon(spark, folder))
    counts = evaluate.confusion_counts(scored, predictions={
        "lexicon": evaluate.label_class("lexicon_prediction")})
    return evaluate.classification_report(counts)


def product_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and review year (UTC): review count, mean rating and mean
    lexicon compound, to follow products whose text sentiment drifts from
    their ratings. Rows without text or review time are left out."""
    from revsight.functions.labels import review_year
    s = scored_reviews(spark, folder).where(F.col("review_time").isNotNull())
    return (s.groupBy("product_id", review_year("review_time").alias("year"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
                  F.avg("lexicon_compound").alias("mean_compound"))
             .orderBy("product_id", "year"))


def rating_lexicon_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per star rating: rated reviews with text, and the share whose lexicon
    label has the opposite polarity to the rating label (Positive text on a
    Negative rating or the reverse)."""
    s = scored_reviews(spark, folder).where(F.col("score").isNotNull())
    truth = label_from_score("score")
    opposite = (((truth == "Negative") & (F.col("lexicon_prediction") == "Positive")) |
                ((truth == "Positive") & (F.col("lexicon_prediction") == "Negative")))
    return (s.groupBy("score").agg(F.count(F.lit(1)).alias("n"),
                                   F.count_if(opposite).alias("n_opposite"))
             .withColumn("opposite_pct", F.col("n_opposite") * 100.0 / F.col("n"))
             .orderBy("score"))
