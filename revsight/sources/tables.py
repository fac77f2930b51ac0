"""Readers for the review tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. Readers
return lazy DataFrames; Catalyst prunes columns and pushes filters into
the scan, so callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsight.operators.parallel import spread
from revsight.session import use_utc

REVIEW_EXPORT = "review_export"
TOPIC_MESSAGES = "topic_messages"
PREDICTION_LOG = "prediction_log"
METRIC_LOG = "metric_log"
HOLDOUT_TEXTS = "holdout_texts"
LEXICON = "lexicon"
LEMMAS = "lemmas"
STOP_WORDS = "stop_words"

# Columns every review export must carry; profile_name is optional.
REQUIRED_EXPORT_COLUMNS = [
    "id", "product_id", "user_id", "helpfulness_numerator",
    "helpfulness_denominator", "score", "review_time", "summary", "text",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def review_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REVIEW_EXPORT)


def review_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The review export for jobs that work on the texts: a small file is dealt
    over all cores."""
    return spread(review_export(spark, folder))


def topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TOPIC_MESSAGES)


def prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PREDICTION_LOG)


def metric_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, METRIC_LOG)


def holdout_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HOLDOUT_TEXTS)


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LEXICON)


def lemmas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LEMMAS)


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STOP_WORDS)


# Header names of the review CSV export and the column each one becomes.
CSV_COLUMNS = {
    "Id": "id", "ProductId": "product_id", "UserId": "user_id", "ProfileName": "profile_name",
    "HelpfulnessNumerator": "helpfulness_numerator",
    "HelpfulnessDenominator": "helpfulness_denominator", "Score": "score", "Time": "review_time",
    "Summary": "summary", "Text": "text",
}
_CSV_LONGS = {"id", "helpfulness_numerator", "helpfulness_denominator", "score", "review_time"}


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the review CSV export (UTF-8, header, quoted fields that may hold
    doubled quotes, commas and newlines) into the export's columns.

    All fields are read as text and cast afterwards, so a bad number becomes
    null instead of failing the file; ``NA`` stays text; an unquoted empty
    field is null and a quoted empty field is the empty string. ``row_no`` is the
    file's column of that name or else the position of the line in the file. A multi-line CSV cannot be split, so
    convert it to Parquet once and read that afterwards.
    """
    from pyspark.sql import functions as F
    from revsight.operators.ordering import with_positions
    use_utc(spark)
    from revsight.sources.sinks import CSV_READ
    raw = (spark.read.options(**CSV_READ).option("mode", "PERMISSIVE").csv(path)
           .withColumn("_line", F.monotonically_increasing_id()))
    missing = [c for c in CSV_COLUMNS if c not in raw.columns and c != "ProfileName"]
    if missing:
        raise ValueError("review CSV lacks columns: " + ", ".join(missing))
    cols = []
    for src, dst in CSV_COLUMNS.items():
        c = F.col(f"`{src}`") if src in raw.columns else F.lit(None).cast("string")
        cols.append(c.try_cast("bigint").alias(dst) if dst in _CSV_LONGS else c.alias(dst))
    if "row_no" in raw.columns:
        return raw.select(F.col("row_no").try_cast("bigint").alias("row_no"), *cols)
    typed = raw.select("_line", *cols)
    return with_positions(typed, "_line", "row_no").select(
        (F.col("row_no") - 1).alias("row_no"), *CSV_COLUMNS.values())
