"""Corpus statistics of the review export: the tables behind its charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsight.functions.sql import sql_in
from revsight.functions.labels import helpfulness_ratio, label_from_score, review_year
from revsight.functions.text import n_chars, n_words, summary_terms
from revsight.operators.histogram import equal_width_histogram
from revsight.operators.quantiles import exact_quantiles
from revsight.session import run_folder
from revsight.sources.sinks import stage_parquet

PROFILE_COLUMNS = ["id", "helpfulness_numerator", "helpfulness_denominator", "score",
                   "review_time"]
QUARTILES = [0.25, 0.5, 0.75]


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) rows for the numeric columns, one scan."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns])))


def profile_columns(df: DataFrame, columns: list[str] = PROFILE_COLUMNS,
                    approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, non-null count, mean, sample deviation, min, quartiles, max.

    ``approx`` uses ``percentile_approx`` (rank error about 1/accuracy),
    which aggregates in one pass with bounded memory; otherwise quartiles
    are exact, by distributed rank selection.
    """
    long = _long(df, columns)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("non_null"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        *([F.percentile_approx("value", QUARTILES, accuracy).alias("_q")] if approx else []))
    if approx:
        quart = stats.select("*", *[F.col("_q")[i].alias(n)
                                    for i, n in enumerate(["p25", "p50", "p75"])]).drop("_q")
    else:
        q = exact_quantiles(long, "column_name", "value", QUARTILES)
        wide = q.groupBy("column_name").agg(
            *[F.max(F.when(F.col("q") == v, F.col("quantile"))).alias(n)
              for v, n in zip(QUARTILES, ["p25", "p50", "p75"])])
        quart = stats.join(wide, "column_name", "left")
    return quart.select("column_name", "rows", "non_null", "mean", "std", "min",
                        "p25", "p50", "p75", "max")


def score_distribution(df: DataFrame) -> DataFrame:
    return (df.groupBy("score").agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.col("score").asc_nulls_last()))


def sentiment_split(df: DataFrame) -> DataFrame:
    counts = (df.where(F.col("score").isNotNull())
                .groupBy(label_from_score("score").alias("true_label"))
                .agg(F.count(F.lit(1)).alias("n")))
    # the window runs over the three grouped rows, not over reviews
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.select("true_label", "n", (F.col("n") * 100.0 / total).alias("pct"))


def yearly_trend(df: DataFrame) -> DataFrame:
    """Per review year plus an overall row (year null), via rollup."""
    years = df.where(F.col("review_time").isNotNull()) \
              .select(review_year("review_time").alias("year"), "score")
    return (years.rollup("year").agg(F.count(F.lit(1)).alias("n"),
                                     F.avg("score").alias("mean_score"))
                 .orderBy(F.col("year").asc_nulls_last()))


def length_histogram(df: DataFrame, bins: int = 30) -> DataFrame:
    return equal_width_histogram(df.where(F.col("text").isNotNull()), n_chars("text"), bins)


def length_by_score(df: DataFrame) -> DataFrame:
    return (df.where(F.col("score").isNotNull() & F.col("text").isNotNull())
              .groupBy("score").agg(F.count(F.lit(1)).alias("n"),
                                    F.avg(n_chars("text")).alias("mean_chars"))
              .orderBy("score"))


def word_count_box(df: DataFrame) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers and outlier counts of word count per label."""
    rows = (df.where(F.col("score").isNotNull() & F.col("text").isNotNull())
              .select(label_from_score("score").alias("true_label"),
                      n_words("text").cast("double").alias("w")))
    # the texts are read once: everything follows from how often each count occurs
    counts = stage_parquet(rows.groupBy("true_label", "w").agg(F.count(F.lit(1)).alias("times")),
                           run_folder(df.sparkSession, "word_counts"))
    q = exact_quantiles(counts, "true_label", "w", QUARTILES, count="times")
    box = q.groupBy("true_label").agg(
        *[F.max(F.when(F.col("q") == v, F.col("quantile"))).alias(n)
          for v, n in zip(QUARTILES, ["q1", "median", "q3"])])
    box = box.withColumns({"lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                           "hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    # The broadcast side has one row per label. Whiskers are the extreme counts
    # inside the fences; since no count lies between a fence and its whisker,
    # outliers are the counts outside the fences.
    joined = counts.join(F.broadcast(box), "true_label")
    outside = (F.col("w") < F.col("lo")) | (F.col("w") > F.col("hi"))
    agg = joined.groupBy("true_label").agg(
        F.sum("times").alias("n"),
        F.min(F.when(F.col("w") >= F.col("lo"), F.col("w"))).alias("lower_whisker"),
        F.max(F.when(F.col("w") <= F.col("hi"), F.col("w"))).alias("upper_whisker"),
        F.sum(F.when(outside, F.col("times")).otherwise(0)).alias("n_outliers"))
    return (box.join(agg, "true_label")
               .select("true_label", "n", "q1", "median", "q3", "lower_whisker",
                       "upper_whisker", "n_outliers")
               .orderBy("true_label"))


def summary_terms_top(df: DataFrame, stop_words: list[str] | DataFrame, k: int = 200) -> DataFrame:
    """Top ``k`` terms of non-null summaries, stop words and 1-letter terms out."""
    terms = (df.where(F.col("summary").isNotNull())
               .select(F.explode(summary_terms("summary")).alias("term"))
               .where(F.char_length("term") >= 2))
    if isinstance(stop_words, DataFrame):
        terms = terms.join(stop_words, F.col("term") == F.col("word"), "left_anti")
    elif stop_words:
        terms = terms.where(F.expr(f"NOT {sql_in('term', stop_words)}"))
    top = (terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.col("n").desc(), F.col("term").asc()).limit(k))
    # ranking runs over the k surviving rows only
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("n").desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "term", "n")


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Pearson r for every ordered pair of score, helpfulness ratio, text
    length and word count over pairwise-complete rows; one aggregation."""
    vars_ = {
        "score": F.col("score").cast("double"),
        "helpfulness": helpfulness_ratio("helpfulness_numerator", "helpfulness_denominator"),
        "n_chars": n_chars("text").cast("double"),
        "n_words": n_words("text").cast("double"),
    }
    base = df.select(*[c.alias(n) for n, c in vars_.items()])
    names = list(vars_)
    aggs = []
    for i, a in enumerate(names):
        for b in names[i:]:
            aggs += [F.regr_sxy(b, a).alias(f"sxy_{a}_{b}"), F.regr_sxx(b, a).alias(f"sxx_{a}_{b}"),
                     F.regr_syy(b, a).alias(f"syy_{a}_{b}")]
    sums = base.agg(*aggs)
    cells = []
    for a in names:
        for b in names:
            x, y = (a, b) if names.index(a) <= names.index(b) else (b, a)
            sxy, sxx, syy = F.col(f"sxy_{x}_{y}"), F.col(f"sxx_{x}_{y}"), F.col(f"syy_{x}_{y}")
            valid = (sxx > 0) & (syy > 0)
            r = F.when(valid, F.lit(1.0) if a == b else sxy / F.sqrt(sxx * syy))
            cells.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                                  r.cast("double").alias("r")))
    return sums.select(F.inline(F.array(*cells)))


def top_products(df: DataFrame, k: int = 10) -> DataFrame:
    top = (df.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.col("n").desc(), F.col("product_id").asc()).limit(k))
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("n").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "n")


def text_stats(df: DataFrame) -> DataFrame:
    return df.select("row_no", n_chars("text").cast("int").alias("n_chars"),
                     n_words("text").cast("int").alias("n_words"))


def helpfulness(df: DataFrame) -> DataFrame:
    return df.select("row_no", helpfulness_ratio("helpfulness_numerator",
                                                 "helpfulness_denominator").alias("ratio"))
