"""The prediction history: upsert merge, success/failure routing, row shapes.

The scoring stream writes every prediction, failures included, to a log.
The history keeps one row per (review_id, batch_id): a later write of the
same key replaces the earlier one, while the same review in another batch
is a separate row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_KEY = ["review_id", "batch_id"]

# Columns of the real-time dashboard store (failures included).
REALTIME_COLUMNS = [
    "row_id", "batch_id", "review_id", "product_id", "user_id", "score",
    "true_label", "text", "cleaned_text", "prediction", "class_id",
    "confidence", "api_latency_ms", "processed_at",
]


def latest_per_key(df: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """Keep, for each key, the row with the largest ``order_col``.

    Planned as a rank-1 window: Spark inserts a partial group limit before
    the shuffle, so repeated writes collapse map-side and each key's group
    never needs more than one surviving row per partition.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))


def merge_history(log: DataFrame) -> DataFrame:
    """Replay the log as upserts on (review_id, batch_id); the last write wins."""
    return latest_per_key(log, HISTORY_KEY, "row_id")


def is_failure(error_col="error"):
    """A failure carries a non-empty error message."""
    e = F.col(error_col) if isinstance(error_col, str) else error_col
    return F.coalesce(e, F.lit("")) != ""


def scored_view(history: DataFrame) -> DataFrame:
    """Rows whose error is null or empty (lost replies count as scored)."""
    return history.where(~is_failure())


def failed_view(history: DataFrame) -> DataFrame:
    """Rows carrying a non-empty error message."""
    return history.where(is_failure())


def realtime_view(log: DataFrame) -> DataFrame:
    """Project predictions into the real-time store's row shape."""
    return log.select(*REALTIME_COLUMNS)


def replay_report(log: DataFrame) -> DataFrame:
    """Per batch: distinct (review_id, batch_id) keys, keys written more than
    once, and how many of those changed outcome (prediction or failure)
    between their first and last write. One aggregation per key, then one
    per batch; both combine map-side."""
    failed = is_failure().cast("int")
    per_key = log.groupBy(*HISTORY_KEY).agg(
        F.count(F.lit(1)).alias("writes"),
        F.min_by(F.struct(F.col("prediction"), failed.alias("f")), "row_id").alias("first"),
        F.max_by(F.struct(F.col("prediction"), failed.alias("f")), "row_id").alias("last"))
    changed = (F.col("writes") > 1) & ~F.col("first").eqNullSafe(F.col("last"))
    return (per_key.groupBy("batch_id").agg(
                F.count(F.lit(1)).alias("keys"),
                F.count_if(F.col("writes") > 1).alias("rewritten_keys"),
                F.count_if(changed).alias("changed_keys"),
                F.sum("writes").alias("rows"))
            .orderBy("batch_id"))
