"""Preparing reviews: validation, event building, parsing and cleaning.

These are row-local transforms (no shuffle). They run the same way on a
batch table and inside a streaming micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revsight.functions.labels import label_from_score
from revsight.functions.text import collapse_ws, is_blank, strip_ws
from revsight.sources.tables import REQUIRED_EXPORT_COLUMNS

# The review event carried by the scoring topic, field order as published.
EVENT_FIELDS = [
    ("review_id", T.StringType()), ("product_id", T.StringType()),
    ("user_id", T.StringType()), ("profile_name", T.StringType()),
    ("helpfulness_numerator", T.IntegerType()), ("helpfulness_denominator", T.IntegerType()),
    ("score", T.IntegerType()), ("review_time", T.LongType()),
    ("summary", T.StringType()), ("text", T.StringType()), ("event_time", T.StringType()),
]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])
EVENT_COLUMNS = [n for n, _ in EVENT_FIELDS]

# The feature event of the second topic.
FEATURE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("feature1", T.DoubleType()),
    T.StructField("feature2", T.DoubleType()), T.StructField("label", T.DoubleType()),
])

BLANK_TEXT_ERROR = "text must not be empty"


class MissingColumnsError(ValueError):
    pass


def require_columns(df: DataFrame, required=REQUIRED_EXPORT_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError("review export lacks required columns: " + ", ".join(missing))


def _has_text_and_rating():
    return F.col("text").isNotNull() & F.col("score").isNotNull()


def validate_reviews(df: DataFrame) -> DataFrame:
    """Keep rows with text and a rating; score becomes an integer.

    Fails when a required column is missing.
    """
    require_columns(df)
    if "profile_name" not in df.columns:
        df = df.withColumn("profile_name", F.lit(None).cast("string"))
    return df.where(_has_text_and_rating()).withColumn("score", F.col("score").try_cast("int"))


def validation_counts(df: DataFrame) -> DataFrame:
    """One row: rows_in, rows_out and dropped for ``validate_reviews``; one
    aggregation over the two columns the check reads."""
    return (df.agg(F.count(F.lit(1)).alias("rows_in"),
                   F.count_if(_has_text_and_rating()).alias("rows_out"))
              .withColumn("dropped", F.col("rows_in") - F.col("rows_out")))


def build_events(df: DataFrame) -> DataFrame:
    """Review events from export lines.

    The id falls back to the line number, vote counts default to 0 (also
    where they don't fit an integer; such a score becomes null), and
    summary and text are stripped of outer whitespace (null becomes '').
    """
    return df.select(
        "row_no",
        F.coalesce(F.col("id").cast("string"), F.col("row_no").cast("string")).alias("review_id"),
        "product_id", "user_id", "profile_name",
        F.coalesce(F.col("helpfulness_numerator").try_cast("int"), F.lit(0)).alias("helpfulness_numerator"),
        F.coalesce(F.col("helpfulness_denominator").try_cast("int"), F.lit(0)).alias("helpfulness_denominator"),
        F.col("score").try_cast("int").alias("score"),
        F.col("review_time").try_cast("long").alias("review_time"),
        strip_ws(F.coalesce(F.col("summary"), F.lit(""))).alias("summary"),
        strip_ws(F.coalesce(F.col("text"), F.lit(""))).alias("text"))


def publishable_events(events: DataFrame, max_rows: int | None = 1000,
                       order_col: str = "row_no") -> DataFrame:
    """Events with non-empty text; then the first ``max_rows`` in file order."""
    kept = events.where(F.col("text") != "")
    if max_rows:
        kept = kept.orderBy(order_col).limit(max_rows)
    return kept


def is_json_object(payload) -> F.Column:
    """True when the text is valid JSON whose top level is an object."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.try_parse_json(p).isNotNull() & p.rlike(r"^[ \t\n\r]*\{")


def parse_events(messages: DataFrame, schema: T.StructType = EVENT_SCHEMA,
                 payload: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """Parse JSON payloads with a fixed schema.

    Rows whose payload is not a JSON object are dropped. A field that is
    absent, null or of another JSON type becomes null on its own.
    """
    keep = keep or []
    parsed = messages.where(is_json_object(payload)).select(
        *keep, F.from_json(F.col(payload), schema).alias("_e"))
    return parsed.select(*keep, *[F.col("_e")[f.name].alias(f.name) for f in schema.fields])


def parse_review_events(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Review events with a review id and a text (blank text kept)."""
    return (parse_events(messages, EVENT_SCHEMA, keep=keep)
            .where(F.col("review_id").isNotNull() & F.col("text").isNotNull()))


def normalize_reviews(df: DataFrame) -> DataFrame:
    """Collapse whitespace in text and summary, drop empty texts and add the
    rating label. A null summary stays null."""
    return (df.withColumn("text", collapse_ws("text"))
              .withColumn("summary", collapse_ws("summary"))
              .where(F.col("text").isNotNull() & (F.col("text") != ""))
              .withColumn("true_label", label_from_score("score")))


def strip_text(df: DataFrame) -> DataFrame:
    """Text and summary: null becomes '', then outer whitespace is removed."""
    return (df.withColumn("text", strip_ws(F.coalesce(F.col("text"), F.lit(""))))
              .withColumn("summary", strip_ws(F.coalesce(F.col("summary"), F.lit("")))))


def label_reviews(validated: DataFrame) -> DataFrame:
    return strip_text(validated).withColumn("true_label", label_from_score("score"))


def reject_blank_text(df: DataFrame, text: str = "text") -> DataFrame:
    """Flag texts that are not valid model input (null, empty, whitespace)."""
    blank = is_blank(text)
    return (df.withColumn("valid", ~blank)
              .withColumn("error", F.when(blank, F.lit(BLANK_TEXT_ERROR))))


def first_n(df: DataFrame, n: int | None, order_col: str = "row_no") -> DataFrame:
    """The first ``n`` rows in file order; null or 0 means all rows."""
    if not n:
        return df
    return df.orderBy(order_col).limit(n)


def stamp_batch(df: DataFrame, batch_id, now=None) -> DataFrame:
    """Add ``processed_at`` (the batch clock) and ``batch_id``."""
    ts = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return df.withColumn("processed_at", ts).withColumn("batch_id", F.lit(batch_id).cast("long"))
