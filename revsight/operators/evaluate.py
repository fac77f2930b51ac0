"""Model evaluation against rating labels.

Everything starts from one aggregation: confusion counts per
(model, truth class, predicted class). That table has at most
models x 3 x 4 rows, so the per-class report, the flat metric list and the
gate are computed from it without touching the reviews again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsight.functions.labels import TRUTH_LABELS, truth_class
from revsight.sources.lookups import collect_bounded

UNKNOWN = "Unknown"
PREDICTED_LABELS = TRUTH_LABELS + [UNKNOWN]


def class_name(class_id) -> Column:
    """0, 1, 2 to Negative, Neutral, Positive; anything else (a failure) to Unknown."""
    c = F.col(class_id) if isinstance(class_id, str) else class_id
    return (F.when(c == 0, "Negative").when(c == 1, "Neutral")
             .when(c == 2, "Positive").otherwise(UNKNOWN))


def label_class(label) -> Column:
    """Three-way label text (any case) to class id; other values to -1."""
    c = F.lower(F.col(label) if isinstance(label, str) else label)
    return (F.when(c == "negative", 0).when(c == "neutral", 1)
             .when(c == "positive", 2).otherwise(-1))


def _grid(spark, models: list[str]) -> DataFrame:
    rows = [(m, t, p) for m in models for t in TRUTH_LABELS for p in PREDICTED_LABELS]
    return spark.createDataFrame(rows, "model string, truth string, predicted string")


def confusion_counts(df: DataFrame, score: str = "score",
                     predictions: dict[str, Column] | None = None) -> DataFrame:
    """Counts per (model, truth, predicted), zero cells kept.

    ``predictions`` maps a model name to a class-id Column (0, 1, 2; any
    other value is a failure and always wrong). Rows with a null rating are
    left out. Models are unpivoted with ``stack`` so one scan serves all.
    """
    predictions = predictions or {"model": F.col("class_id")}
    models = list(predictions)
    stacked = df.where(F.col(score).isNotNull()).select(
        truth_class(score).alias("_t"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("model"), c.cast("int").alias("_p"))
                           for m, c in predictions.items()])))
    counts = (stacked.groupBy("model", class_name("_t").alias("truth"),
                              class_name("_p").alias("predicted"))
                     .agg(F.count(F.lit(1)).alias("n")))
    grid = _grid(df.sparkSession, models)
    table = (grid.join(F.broadcast(counts), ["model", "truth", "predicted"], "left")
                 .select("model", "truth", "predicted",
                         F.coalesce("n", F.lit(0)).cast("long").alias("n")))
    # The table has 12 rows per model. It is computed once and kept as a
    # small local frame, so the report's several aggregations over it do not
    # rescan and rescore the reviews.
    rows = collect_bounded(table, limit=12 * len(models))
    return df.sparkSession.createDataFrame(rows, table.schema)


def classification_report(counts: DataFrame) -> DataFrame:
    """Per class precision, recall, F1, support; then accuracy, macro and
    weighted averages. Any 0/0 is 0. Input: ``confusion_counts``."""
    per_class = (counts.groupBy("model", F.col("truth").alias("label"))
                       .agg(F.sum(F.when(F.col("truth") == F.col("predicted"), F.col("n"))
                                  .otherwise(0)).alias("tp"),
                            F.sum("n").alias("support")))
    predicted = (counts.groupBy("model", F.col("predicted").alias("label"))
                       .agg(F.sum("n").alias("n_pred")))
    cls = (per_class.join(predicted, ["model", "label"], "left")
                    .select("model", "label", "support",
                            F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_pred")),
                                       F.lit(0.0)).alias("precision"),
                            F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")),
                                       F.lit(0.0)).alias("recall"),
                            "tp"))
    cls = cls.withColumn(
        "f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                      F.col("precision") + F.col("recall")), F.lit(0.0)))
    totals = cls.groupBy("model").agg(
        F.sum("tp").alias("correct"), F.sum("support").alias("total"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("total")), F.lit(0.0))

    def w(c):
        return F.coalesce(F.try_divide(F.col(c), F.col("total").cast("double")), F.lit(0.0))

    summary = totals.select(
        "model",
        F.inline(F.array(
            F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"),
                     acc.alias("recall"), acc.alias("f1"), F.col("total").alias("support")),
            F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                     F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                     F.col("total").alias("support")),
            F.struct(F.lit("weighted avg").alias("label"), w("wp").alias("precision"),
                     w("wr").alias("recall"), w("wf").alias("f1"),
                     F.col("total").alias("support")))))
    order = {lab: i for i, lab in enumerate(TRUTH_LABELS + ["accuracy", "macro avg", "weighted avg"])}
    order_col = F.coalesce(*[F.when(F.col("label") == k, F.lit(v)) for k, v in order.items()])
    out = (cls.select("model", "label", "precision", "recall", "f1", "support")
              .unionByName(summary.select("model", "label", "precision", "recall", "f1",
                                          F.col("support").cast("long").alias("support"))))
    return (out.select("model", "label", "precision", "recall", "f1",
                       F.col("support").cast("long").alias("support"))
               .orderBy("model", order_col))


def flat_metrics(report: DataFrame) -> DataFrame:
    """Named metrics rounded to 4 places, as logged by an experiment tracker:
    ``{model}_accuracy``, ``{model}_weighted_{f1,precision,recall}`` and
    ``{model}_{f1,precision,recall,support}_{class}``."""
    cls = report.where(F.col("label").isin(*TRUTH_LABELS))
    per_class = cls.select(
        F.inline(F.array(*[
            F.struct(F.concat_ws("_", "model", F.lit(m), F.lower("label")).alias("metric"),
                     (F.col("support").cast("double") if m == "support"
                      else F.round(F.col(m), 4)).alias("value"))
            for m in ("f1", "precision", "recall", "support")])))
    acc = (report.where(F.col("label") == "accuracy")
                 .select(F.concat(F.col("model"), F.lit("_accuracy")).alias("metric"),
                         F.round("f1", 4).alias("value")))
    weighted = report.where(F.col("label") == "weighted avg").select(
        F.inline(F.array(*[
            F.struct(F.concat(F.col("model"), F.lit(f"_weighted_{m}")).alias("metric"),
                     F.round(F.col(m), 4).alias("value"))
            for m in ("f1", "precision", "recall")])))
    return acc.unionByName(weighted).unionByName(per_class)


def quality_gate(counts: DataFrame, model: str = "model", threshold: float = 0.80,
                 places: int = 4) -> DataFrame:
    """Pass when accuracy, rounded to ``places``, is at least ``threshold``.
    An empty population gives accuracy null and fails."""
    agg = (counts.where(F.col("model") == model)
                 .agg(F.sum(F.when(F.col("truth") == F.col("predicted"), F.col("n"))
                            .otherwise(0)).alias("correct"),
                      F.sum("n").alias("n")))
    acc = F.round(F.try_divide(F.col("correct").cast("double"), F.col("n")), places)
    return agg.select(acc.alias("accuracy"), F.lit(float(threshold)).alias("threshold"),
                      F.coalesce(acc >= F.lit(float(threshold)), F.lit(False)).alias("passed"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def f1_long(report: DataFrame) -> DataFrame:
    """Long table (label, scorer, f1) of the class rows."""
    return (report.where(F.col("label").isin(*TRUTH_LABELS))
                  .select("label", F.col("model").alias("scorer"), "f1"))


def label_distribution(df: DataFrame, score: str = "score",
                       prediction: str = "prediction") -> DataFrame:
    """Counts of rating labels (kind 'truth') and stored predictions
    (kind 'prediction'); both kinds from one scan via ``stack``."""
    from revsight.functions.labels import label_from_score
    long = df.select(F.inline(F.array(
        F.struct(F.lit("truth").alias("kind"), label_from_score(score).alias("label")),
        F.struct(F.lit("prediction").alias("kind"), F.col(prediction).alias("label")))))
    return (long.where(F.col("label").isNotNull())
                .groupBy("kind", "label").agg(F.count(F.lit(1)).alias("n"))
                .orderBy("kind", F.col("n").desc(), "label"))


def join_scores(scores: DataFrame, reviews: DataFrame, key: str = "row_no",
                how: str = "left") -> DataFrame:
    """Add review columns to per-review scores by ``key`` (left or inner).
    Columns present on both sides are taken from the scores."""
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    extra = [c for c in reviews.columns if c == key or c not in scores.columns]
    return scores.join(reviews.select(*extra), key, how)
