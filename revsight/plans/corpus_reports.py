"""Corpus statistics of the review export.

The SQL constants state each result for an independent engine (DuckDB);
tests compare them with the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsight.operators import explore
from revsight.sources import tables
from revsight.sources.lookups import word_list

# Whitespace as Python's str.isspace() sees it, and its complement, in RE2.
SQL_WS = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\pZ]"
SQL_NON_WS = r"[^\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\pZ]"
SQL_N_WORDS = f"len(regexp_extract_all(text, '{SQL_NON_WS}+'))"
SQL_LABEL = ("CASE WHEN score < 3 THEN 'Negative' WHEN score = 3 THEN 'Neutral' "
             "WHEN score > 3 THEN 'Positive' END")


def _reviews(spark, folder) -> DataFrame:
    return tables.review_export(spark, folder)


def _profile_sql(quartile: str) -> str:
    parts = []
    for c in explore.PROFILE_COLUMNS:
        parts.append(f"""
SELECT '{c}' AS column_name, count(*) AS rows, count({c}) AS non_null,
       avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS std,
       CAST(min({c}) AS DOUBLE) AS min,
       {quartile.format(c=c, q=0.25)} AS p25, {quartile.format(c=c, q=0.5)} AS p50,
       {quartile.format(c=c, q=0.75)} AS p75, CAST(max({c}) AS DOUBLE) AS max
FROM review_export""")
    return " UNION ALL ".join(parts)


PROFILE_REVIEWS_SQL = _profile_sql("quantile_cont(CAST({c} AS DOUBLE), {q})")


def profile_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, mean, deviation, extremes and exact quartiles of the numeric columns."""
    return explore.profile_columns(_reviews(spark, folder))


def profile_reviews_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The same profile with one-pass approximate quartiles for large data."""
    return explore.profile_columns(_reviews(spark, folder), approx=True)


SCORE_DISTRIBUTION_SQL = """
SELECT score, count(*) AS n FROM review_export GROUP BY score ORDER BY score NULLS LAST
"""


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per star rating, null included."""
    return explore.score_distribution(_reviews(spark, folder))


SENTIMENT_SPLIT_SQL = f"""
SELECT {SQL_LABEL} AS true_label, count(*) AS n,
       100.0 * count(*) / (SELECT count(*) FROM review_export WHERE score IS NOT NULL) AS pct
FROM review_export WHERE score IS NOT NULL GROUP BY 1
"""


def sentiment_split(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of reviews per rating label."""
    return explore.sentiment_split(_reviews(spark, folder))


YEARLY_TREND_SQL = """
SELECT CAST(year(to_timestamp(review_time)) AS INTEGER) AS year, count(*) AS n,
       avg(score) AS mean_score
FROM review_export WHERE review_time IS NOT NULL
GROUP BY ROLLUP (1)
"""


def yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Review count and mean rating per review year, plus an overall row."""
    return explore.yearly_trend(_reviews(spark, folder))


LENGTH_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(length(text) AS DOUBLE) AS x FROM review_export WHERE text IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30.0 AS w FROM v),
c AS (SELECT CASE WHEN b.hi = b.lo THEN 1
                  ELSE least(CAST(floor((v.x - b.lo) / b.w) AS BIGINT) + 1, 30) END AS bin,
             count(*) AS n
      FROM v, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * b.w AS bin_start,
       b.lo + g.bin * b.w AS bin_end, coalesce(c.n, 0) AS n
FROM range(1, 31) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin ORDER BY 1
"""


def length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty equal-width bins of text length."""
    return explore.length_histogram(_reviews(spark, folder))


LENGTH_BY_SCORE_SQL = """
SELECT score, count(*) AS n, avg(length(text)) AS mean_chars FROM review_export
WHERE score IS NOT NULL AND text IS NOT NULL GROUP BY score ORDER BY score
"""


def length_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Mean text length per star rating."""
    return explore.length_by_score(_reviews(spark, folder))


WORD_COUNT_BOX_SQL = f"""
WITH r AS (SELECT {SQL_LABEL} AS true_label, CAST({SQL_N_WORDS} AS DOUBLE) AS w
           FROM review_export WHERE score IS NOT NULL AND text IS NOT NULL),
q AS (SELECT true_label, count(*) AS n, quantile_cont(w, 0.25) AS q1,
             quantile_cont(w, 0.5) AS median, quantile_cont(w, 0.75) AS q3
      FROM r GROUP BY 1),
k AS (SELECT q.*, min(w) FILTER (WHERE w >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(w) FILTER (WHERE w <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM q JOIN r USING (true_label) GROUP BY ALL)
SELECT k.true_label, k.n, k.q1, k.median, k.q3, k.lower_whisker, k.upper_whisker,
       count(*) FILTER (WHERE r.w < k.lower_whisker OR r.w > k.upper_whisker) AS n_outliers
FROM k JOIN r USING (true_label)
GROUP BY ALL ORDER BY 1
"""


def word_count_box(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outliers of word count per rating label."""
    return explore.word_count_box(tables.review_texts(spark, folder))


SUMMARY_TERMS_SQL = """
WITH t AS (SELECT unnest(regexp_extract_all(lower(summary), '[\\pL'']+')) AS term
           FROM review_export WHERE summary IS NOT NULL),
c AS (SELECT term, count(*) AS n FROM t
      WHERE length(term) >= 2 AND term NOT IN (SELECT word FROM stop_words) GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
FROM c ORDER BY n DESC, term LIMIT 200
"""


def summary_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 most frequent summary terms without stop words."""
    stop = word_list(tables.stop_words(spark, folder))
    return explore.summary_terms_top(_reviews(spark, folder), stop)


def _corr_sql() -> str:
    names = ["score", "helpfulness", "n_chars", "n_words"]
    base = f"""WITH v AS (SELECT CAST(score AS DOUBLE) AS score,
       CAST(helpfulness_numerator AS DOUBLE)
         / CASE WHEN helpfulness_denominator = 0 THEN 1 ELSE helpfulness_denominator END AS helpfulness,
       CAST(length(text) AS DOUBLE) AS n_chars, CAST({SQL_N_WORDS} AS DOUBLE) AS n_words
FROM review_export)
"""
    parts = []
    for a in names:
        for b in names:
            r = "1.0" if a == b else f"regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))"
            parts.append(f"SELECT '{a}' AS var_a, '{b}' AS var_b, CASE WHEN regr_sxx({b}, {a}) > 0 "
                         f"AND regr_syy({b}, {a}) > 0 THEN {r} END AS r FROM v")
    return base + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations of rating, helpfulness, length and word count."""
    return explore.correlation_matrix(_reviews(spark, folder))


TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, product_id) AS INTEGER) AS rank, product_id, n
FROM (SELECT product_id, count(*) AS n FROM review_export GROUP BY product_id)
ORDER BY n DESC, product_id LIMIT 10
"""


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most reviewed products."""
    return explore.top_products(_reviews(spark, folder))


TEXT_STATS_SQL = f"""
SELECT row_no, CAST(length(text) AS INTEGER) AS n_chars, CAST({SQL_N_WORDS} AS INTEGER) AS n_words
FROM review_export
"""


def text_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Character and word count of each review text."""
    return explore.text_stats(_reviews(spark, folder))


HELPFULNESS_RATIO_SQL = """
SELECT row_no, CAST(helpfulness_numerator AS DOUBLE)
       / CASE WHEN helpfulness_denominator = 0 THEN 1 ELSE helpfulness_denominator END AS ratio
FROM review_export
"""


def helpfulness_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Helpful share of votes per review (a zero denominator counts as one)."""
    return explore.helpfulness(_reviews(spark, folder))
