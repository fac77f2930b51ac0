"""Reviews per product and hour, kept up to date by a stream.

Messages may be sent again and may come days late, so hours are never closed.
Each micro-batch writes the reviews it saw, one row per hour, product and
review, and counts the hours it touched again from all rows of those hours.
Both stores are partitioned so that a replayed micro-batch replaces what it
wrote before. Only the folders of touched hours are listed and read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revsight.operators.prepare import parse_review_events
from revsight.session import run_folder
from revsight.sources import sinks
from revsight.sources.messages import REVIEW_TOPIC

ISO_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
            r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")
SEEN_SCHEMA = "product_id string, review_id string, negative boolean, hour_no bigint, batch_id bigint"
HOURS_SCHEMA = "product_id string, hour_start timestamp, n_reviews bigint, n_negative bigint, hour_no bigint"


@dataclass(frozen=True)
class WatchStores:
    seen: str
    hours: str


def hour_number(text: str) -> Column:
    """Whole hours since 1970 (UTC) of an ISO 8601 date and time with offset; null for other text."""
    seconds = F.unix_seconds(F.when(F.col(text).rlike(ISO_TIME), F.col(text)).try_cast("timestamp"))
    return F.floor(seconds / 3600)


def reviews_by_hour(messages: DataFrame) -> DataFrame:
    """One row per hour, product and review; ``negative`` if any of its messages
    in that hour rates below 3."""
    events = parse_review_events(messages.where(F.col("topic_name") == REVIEW_TOPIC))
    return (events.withColumn("hour_no", hour_number("event_time")).where("hour_no IS NOT NULL")
            .groupBy("hour_no", "product_id", "review_id")
            .agg(F.max(F.coalesce(F.col("score") < 3, F.lit(False))).alias("negative")))


def update_hours(messages: DataFrame, batch_id: int, stores: WatchStores) -> None:
    """Add one micro-batch to the stores and correct the hours it touches."""
    spark = messages.sparkSession
    seen = sinks.stage_parquet(reviews_by_hour(messages).withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                               run_folder(spark, "watched_batch"))
    hours = [r[0] for r in seen.select("hour_no").distinct().collect()]  # as many as the batch spans
    if not hours:
        return
    sinks.overwrite_partitions(seen, stores.seen, ["hour_no", "batch_id"], key=["product_id", "review_id"])
    known = (spark.read.schema(SEEN_SCHEMA).option("basePath", stores.seen)
             .parquet(*[f"{stores.seen}/hour_no={h}" for h in hours]))
    counts = (known.groupBy("hour_no", "product_id", "review_id").agg(F.max("negative").alias("negative"))
              .groupBy("hour_no", "product_id")
              .agg(F.count(F.lit(1)).alias("n_reviews"), F.count_if("negative").alias("n_negative"))
              .withColumn("hour_start", F.timestamp_seconds(F.col("hour_no") * 3600)))
    sinks.overwrite_partitions(counts, stores.hours, "hour_no", key=["product_id"])


def start_product_watch(messages: DataFrame, stores: WatchStores, checkpoint: str, available_now: bool = False,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the watch; a restart with the same ``checkpoint`` goes on where it stopped."""
    writer = (messages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: update_hours(batch, batch_id, stores)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def with_usual_share(hours: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``usual_negative_share``: the share of ratings below 3 among the
    product's ``reviews`` with a rating, null if there are none. A null product
    is a product of its own."""
    usual = (reviews.where("score IS NOT NULL").groupBy(F.col("product_id").alias("usual_id"))
             .agg(F.avg((F.col("score") < 3).cast("double")).alias("usual_negative_share")))
    return (hours.join(usual, F.col("product_id").eqNullSafe(F.col("usual_id")), "left")
            .select("product_id", "hour_start", "n_reviews", "n_negative", "usual_negative_share"))
