"""Reporting queries over stored predictions and metrics.

Two populations appear: ``rt`` is every stored prediction row (failures
and repeated writes included), ``scored`` is the merged history without
failures. Functions take the population as a DataFrame. Time windows are
relative to ``as_of``; when it is not given it is the newest timestamp of
the population, evaluated as a scalar subquery so nothing is collected.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsight.functions.time import minute_bucket, hour_bucket, hour_label
from revsight.operators.histogram import equal_width_histogram

TS = "processed_at"


def resolve_as_of(df: DataFrame, as_of=None, ts: str = TS) -> Column:
    """``as_of`` as a Column: given value, or max(ts) of ``df``."""
    if as_of is None:
        return df.select(F.max(ts)).scalar()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, (_dt.datetime, str)):
        return F.lit(as_of).cast("timestamp")
    raise TypeError("as_of must be a datetime, a string or a Column")


def _interval(minutes: float) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(minutes)), F.lit(0))


def trailing(df: DataFrame, minutes: float, as_of=None, ts: str = TS) -> DataFrame:
    """Rows with ts > as_of - minutes; no upper bound."""
    a = resolve_as_of(df, as_of, ts)
    return df.where(F.col(ts) > a - _interval(minutes))


def time_range(df: DataFrame, minutes: float = 30, as_of=None, ts: str = TS) -> DataFrame:
    """Rows with as_of - minutes <= ts <= as_of (a dashboard range)."""
    a = resolve_as_of(df, as_of, ts)
    return df.where((F.col(ts) >= a - _interval(minutes)) & (F.col(ts) <= a))


# ---- single figures over rt ----------------------------------------------

def total_predictions(rt: DataFrame) -> DataFrame:
    return rt.agg(F.count(F.lit(1)).alias("total"))


def live_rate(rt: DataFrame, as_of=None, minutes: float = 5) -> DataFrame:
    return trailing(rt, minutes, as_of).agg(F.count(F.lit(1)).alias("n"))


def avg_confidence(rt: DataFrame) -> DataFrame:
    return rt.agg(F.round(F.avg("confidence"), 3).alias("avg_confidence"))


def avg_latency(rt: DataFrame) -> DataFrame:
    return rt.agg(F.round(F.avg("api_latency_ms"), 2).alias("avg_latency_ms"))


def max_confidence(rt: DataFrame) -> DataFrame:
    return rt.agg(F.max("confidence").alias("max_confidence"))


# ---- distributions and trends ---------------------------------------------

def sentiment_distribution(df: DataFrame, minutes: float | None = None, as_of=None,
                           keep_null: bool = True) -> DataFrame:
    """Rows per prediction value, largest first; optionally only the last
    ``minutes`` before ``as_of``, and without the null group."""
    if minutes is not None:
        df = trailing(df, minutes, as_of)
    if not keep_null:
        df = df.where(F.col("prediction").isNotNull())
    return (df.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.col("n").desc(), F.col("prediction").asc()))


def predictions_per_minute(rt: DataFrame, as_of=None, hours: float = 24) -> DataFrame:
    w = trailing(rt, hours * 60, as_of)
    return (w.groupBy(minute_bucket(TS).alias("minute"))
             .agg(F.count(F.lit(1)).alias("n")).orderBy("minute"))


def confidence_trend(rt: DataFrame, as_of=None, hours: float | None = 24,
                     unit: str = "minute") -> DataFrame:
    """Mean confidence per minute (or per day) over the last ``hours``
    (None: all history)."""
    w = trailing(rt, hours * 60, as_of) if hours is not None else rt
    bucket = minute_bucket(TS) if unit == "minute" else F.to_date(TS)
    return (w.groupBy(bucket.alias(unit))
             .agg(F.avg("confidence").alias("avg_confidence")).orderBy(unit))


def confidence_trend_daily(scored: DataFrame) -> DataFrame:
    return (scored.where(F.col(TS).isNotNull())
                  .groupBy(F.to_date(TS).alias("day"))
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.avg("confidence").alias("avg_confidence"))
                  .orderBy("day"))


def latency_trend(rt: DataFrame, as_of=None, hours: float = 24) -> DataFrame:
    w = trailing(rt, hours * 60, as_of).where(F.col("api_latency_ms").isNotNull())
    return (w.groupBy(minute_bucket(TS).alias("minute"))
             .agg(F.avg("api_latency_ms").alias("avg_latency_ms")).orderBy("minute"))


def confidence_by_sentiment(df: DataFrame, rounded: bool = True) -> DataFrame:
    """Mean confidence and count per prediction: rounded to 3 places and
    ordered by label, or unrounded with the highest mean first."""
    agg = df.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"),
                                       F.avg("confidence").alias("avg_confidence"))
    if rounded:
        return agg.withColumn("avg_confidence", F.round("avg_confidence", 3)).orderBy("prediction")
    return agg.orderBy(F.col("avg_confidence").desc(), "prediction")


def sentiment_over_time(rt: DataFrame, as_of=None, minutes: float = 30) -> DataFrame:
    w = time_range(rt, minutes, as_of)
    return (w.groupBy(minute_bucket(TS).alias("minute"), "prediction")
             .agg(F.count(F.lit(1)).alias("n")).orderBy("minute", "prediction"))


def processed_rate(scored: DataFrame, unit: str = "hour", hours: float | None = None,
                   as_of=None) -> DataFrame:
    """Scored rows per processing hour label (or day), oldest first; all
    history by default, or only the last ``hours``."""
    df = scored.where(F.col(TS).isNotNull())
    if hours is not None:
        df = trailing(df, hours * 60, as_of)
    label = hour_label(TS) if unit == "hour" else F.date_format(TS, "yyyy-MM-dd")
    return df.groupBy(label.alias(unit)).agg(F.count(F.lit(1)).alias("n")).orderBy(unit)


def hourly_counts(rt: DataFrame, n: int = 72) -> DataFrame:
    """Counts of the ``n`` newest hours that have rows (a top-k report)."""
    return (rt.groupBy(hour_bucket(TS).alias("hour"))
              .agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.col("hour").desc()).limit(n))


# ---- service summary ---------------------------------------------------------

def analytics_summary(history: DataFrame) -> DataFrame:
    """Scored and failed counts plus mean confidence and latency of scored
    rows that have a confidence, in one pass over the merged history."""
    from revsight.operators.history import is_failure
    ok = ~is_failure()
    has_conf = ok & F.col("confidence").isNotNull()
    agg = history.agg(
        F.count_if(ok).alias("scored"),
        F.count_if(~ok).alias("failed"),
        F.avg(F.when(has_conf, F.col("confidence"))).alias("_c"),
        F.avg(F.when(has_conf, F.col("api_latency_ms"))).alias("_l"))
    return agg.select("scored", "failed",
                      F.coalesce(F.round("_c", 3), F.lit(0.0)).alias("avg_confidence"),
                      F.coalesce(F.round("_l", 2), F.lit(0.0)).alias("avg_latency_ms"))


def error_rate(history: DataFrame) -> DataFrame:
    """Percentage of merged predictions that failed; null for no rows."""
    from revsight.operators.history import is_failure
    agg = history.agg(F.count_if(is_failure()).alias("f"), F.count(F.lit(1)).alias("t"))
    return agg.select(F.try_divide(F.col("f") * 100.0, F.col("t").cast("double"))
                       .alias("error_rate_pct"))


def sentiment_by_rating(scored: DataFrame) -> DataFrame:
    return (scored.groupBy("score", "prediction").agg(F.count(F.lit(1)).alias("n"))
                  .orderBy(F.col("score").asc_nulls_last(), "prediction"))


def confidence_histogram(scored: DataFrame, bins: int = 10) -> DataFrame:
    return equal_width_histogram(scored, "confidence", bins)


def latency_histogram(scored: DataFrame, bins: int = 20) -> DataFrame:
    return equal_width_histogram(scored, "api_latency_ms", bins)


def confidence_vs_rating(scored: DataFrame, limit: int | None = None,
                         places: int | None = None) -> DataFrame:
    """(rating, confidence, prediction) of rated rows: all of them, or a
    panel's ``limit`` rows (first by review and batch) with confidence
    rounded to ``places``."""
    rated = scored.where(F.col("score").isNotNull())
    conf = F.round("confidence", places) if places is not None else F.col("confidence")
    out = rated.select("review_id", "batch_id", "score", conf.alias("confidence"), "prediction")
    if limit:
        out = out.orderBy("review_id", "batch_id").limit(limit)
    return out


def high_confidence(scored: DataFrame, threshold: float = 0.8) -> DataFrame:
    return (scored.where(F.col("confidence") >= threshold)
                  .select("review_id", "batch_id", "score", "prediction", "confidence"))


def sentiment_by_entity(scored: DataFrame, key: str = "product_id",
                        labels=("negative", "neutral", "positive", "unknown")) -> DataFrame:
    """Prediction counts per entity, one column per label (a fixed pivot)."""
    counts = [F.count_if(F.col("prediction") == lab).alias(lab) for lab in labels]
    return scored.groupBy(key).agg(*counts, F.count(F.lit(1)).alias("total"))


# ---- newest rows ----------------------------------------------------------------

def latest_predictions(rt: DataFrame, n: int = 50, rounded: bool = True,
                       text_chars: int | None = 100, minutes: float | None = None,
                       as_of=None) -> DataFrame:
    """The ``n`` newest rows (ties by row_id): the dashboard's 50 with
    confidence to 3 and latency to 2 places and text cut to 100 characters,
    or the API's 10 / the card's 100 whole rows, optionally within a range."""
    df = time_range(rt, minutes, as_of) if minutes is not None else rt
    conf = F.round("confidence", 3) if rounded else F.col("confidence")
    lat = F.round("api_latency_ms", 2) if rounded else F.col("api_latency_ms")
    text = F.substring("text", 1, text_chars) if text_chars else F.col("text")
    return (df.orderBy(F.col(TS).desc(), F.col("row_id").desc()).limit(n)
              .select("row_id", TS, "review_id", "product_id", "score", "prediction",
                      conf.alias("confidence"), lat.alias("api_latency_ms"), text.alias("text")))


def low_confidence(rt: DataFrame, as_of=None, minutes: float = 30,
                   threshold: float = 0.60, n: int = 30) -> DataFrame:
    w = time_range(rt, minutes, as_of).where(F.col("confidence") < threshold)
    return (w.orderBy(F.col(TS).desc(), F.col("row_id").desc()).limit(n)
             .select("row_id", TS, "prediction", "confidence", "score",
                     F.substring("text", 1, 120).alias("text")))


# ---- metric store ----------------------------------------------------------------

def metrics_status(metrics: DataFrame) -> DataFrame:
    return metrics.agg(F.count_distinct("batch_id").alias("batches"),
                       F.count(F.lit(1)).alias("metric_rows"))


def metrics_series(metrics: DataFrame, as_of=None, minutes: float = 60) -> DataFrame:
    w = trailing(metrics, minutes, as_of, ts="metric_time")
    return (w.select("metric_row_id", F.col("metric_time").alias("time"),
                     F.col("metric_value").alias("value"), "metric_name")
             .orderBy("time", "metric_row_id"))


def latest_metrics(metrics: DataFrame, n: int = 50) -> DataFrame:
    return (metrics.orderBy(F.col("metric_time").desc(), F.col("metric_row_id").desc())
                   .limit(n)
                   .select("metric_row_id", "batch_id", "metric_time", "metric_name",
                           "metric_value", "sentiment"))


# Error kinds of failed predictions, tested in this order.
ERROR_KINDS = [
    ("empty_message", r"^\s*$"),
    ("timeout", r"(?i)timed?[ -]?out"),
    ("server_error", r"^5\d\d\b"),
    ("client_error", r"^4\d\d\b"),
    ("model_error", r"(?i)inference failed|model"),
]


def error_kind(error) -> Column:
    e = F.col(error) if isinstance(error, str) else error
    out = F.lit("other")
    for name, pattern in reversed(ERROR_KINDS):
        out = F.when(e.rlike(pattern), F.lit(name)).otherwise(out)
    return out


def failure_reasons(rt: DataFrame) -> DataFrame:
    """Failed writes (non-null error) per error kind: count, share of all
    failed writes, and the first and last time the kind was seen."""
    failed = rt.where(F.col("error").isNotNull())
    per_kind = failed.groupBy(error_kind("error").alias("error_kind")).agg(
        F.count(F.lit(1)).alias("n"), F.min(TS).alias("first_seen"), F.max(TS).alias("last_seen"))
    # the window runs over the handful of kinds, not over rows
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return (per_kind.select("error_kind", "n", (F.col("n") * 100.0 / total).alias("share_pct"),
                            "first_seen", "last_seen")
                    .orderBy(F.col("n").desc(), "error_kind"))
