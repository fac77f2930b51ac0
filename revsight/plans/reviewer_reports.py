"""Reports on who reviews what, when, and what they complain about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsight.functions.text import drop_words, word_tokens
from revsight.sources import tables
from revsight.sources.lookups import word_list

REVIEW_VELOCITY_SQL = """
WITH weeks AS (
    SELECT product_id, CAST(date_trunc('week', to_timestamp(review_time) AT TIME ZONE 'UTC') AS DATE) AS week_start,
           count(*) AS n
    FROM review_export WHERE review_time IS NOT NULL GROUP BY ALL)
SELECT product_id, week_start, n, sum(n) OVER (PARTITION BY product_id ORDER BY week_start
    RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW) / 4 AS trailing_mean
FROM weeks
"""


def review_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per product and week (from Monday, UTC) and the mean of the four
    weeks that end with it, to spot bursts on one product."""
    day = F.expr("review_time div 86400 - IF(review_time % 86400 < 0, 1, 0)")  # days since 1970-01-01, a Thursday
    weeks = (tables.review_export(spark, folder).where("review_time IS NOT NULL")
             .groupBy("product_id", F.floor((day + 3) / 7).alias("week")).agg(F.count(F.lit(1)).alias("n")))
    last_four = Window.partitionBy("product_id").orderBy("week").rangeBetween(-3, 0)
    return weeks.select("product_id", F.date_add(F.lit("1970-01-01").cast("date"), (F.col("week") * 7 - 3).cast("int"))
                        .alias("week_start"), "n", (F.sum("n").over(last_four) / 4).alias("trailing_mean"))


REVIEWER_BIAS_SQL = """
WITH r AS (SELECT user_id, product_id, score FROM review_export
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL),
own AS (SELECT user_id, product_id, count(*) AS n, sum(score) AS s FROM r GROUP BY ALL),
every AS (SELECT product_id, count(*) AS n, sum(score) AS s FROM r GROUP BY ALL)
SELECT user_id, CAST(sum(o.n) AS BIGINT) AS n, sum(o.s) / sum(o.n) AS mean_score,
       CAST(coalesce(sum(o.n) FILTER (e.n > o.n), 0) AS BIGINT) AS n_compared,
       round(sum(o.s - o.n * (e.s - o.s) / (e.n - o.n)) FILTER (e.n > o.n) / sum(o.n) FILTER (e.n > o.n), 6)
           AS mean_deviation
FROM own o JOIN every e USING (product_id) GROUP BY user_id
"""


def reviewer_bias(spark: SparkSession, folder: str) -> DataFrame:
    """How far each reviewer's ratings lie from other people's ratings of the
    same products, on average."""
    rows = tables.review_export(spark, folder).where(
        "user_id IS NOT NULL AND product_id IS NOT NULL AND score IS NOT NULL")
    own = rows.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"))
    every = own.groupBy("product_id").agg(F.sum("n").alias("all_n"), F.sum("s").alias("all_s"))
    others = F.expr("all_n - n")
    compared = F.when(others > 0, F.col("n"))
    deviation = F.when(others > 0, F.col("s") - F.col("n") * (F.col("all_s") - F.col("s")) / others)
    return (own.join(every, "product_id").groupBy("user_id")
            .agg(F.sum("n").alias("n"), (F.sum("s") / F.sum("n")).alias("mean_score"),
                 F.coalesce(F.sum(compared), F.lit(0)).alias("n_compared"),
                 F.round(F.sum(deviation) / F.sum(compared), 6).alias("mean_deviation")))


def complaint_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Words in each product's negative reviews, with the share of these reviews
    that hold them against the share over all products."""
    reviews = (tables.review_texts(spark, folder)
               .where("product_id IS NOT NULL AND text IS NOT NULL AND score < 3")
               .select("row_no", "product_id", word_tokens("text").alias("words")))
    terms = (drop_words(reviews, "words", word_list(tables.stop_words(spark, folder)), "terms")
             .select("product_id", F.explode(F.array_distinct("terms")).alias("term"))
             .groupBy("product_id", "term").agg(F.count(F.lit(1)).alias("n_reviews")))
    sizes = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("size"))
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    overall = terms.groupBy("term").agg((F.sum("n_reviews") / F.lit(max(total, 1))).alias("overall_share"))
    return (terms.join(sizes, "product_id").join(overall, "term")
            .withColumn("share", F.col("n_reviews") / F.col("size"))
            .select("product_id", "term", "n_reviews", "share", "overall_share",
                    (F.col("share") / F.col("overall_share")).alias("lift")))
