"""Sinks: history upserts, append-only stores, stage outputs and exports.

Stores are Parquet folders. The prediction history is partitioned by
``batch_id`` and written with dynamic partition overwrite, so writing a
batch again (a replay after a failure) replaces that batch's rows instead
of adding to them. Append-only stores (real-time rows, metrics, archives)
are partitioned the same way, which makes a replayed micro-batch an
overwrite of its own partition as well.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revsight.operators.history import HISTORY_KEY, latest_per_key
from revsight.session import run_folder


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a stage's output and return it read back (cuts lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def upsert_history(updates: DataFrame, target: str, key=HISTORY_KEY,
                   order_col: str | None = "row_id", partition_col: str = "batch_id",
                   unique: bool = False, layout: str = "range") -> None:
    """Upsert whole records on ``key``; the latest record of a key wins.

    Only the partitions (batches) present in ``updates`` are rewritten.
    Existing rows of those partitions whose key is not updated are kept.
    ``unique`` declares that ``updates`` already holds one row per key.
    ``layout`` is passed to ``overwrite_partitions``.
    """
    spark = updates.sparkSession
    if unique:
        latest = updates
    elif order_col:
        latest = latest_per_key(updates, key, order_col)
    else:
        latest = updates.dropDuplicates(key)
    merged = latest
    if path_exists(spark, target):
        # read three times below: write it once
        latest = stage_parquet(latest, run_folder(spark, "history_updates"))
        existing = spark.read.schema(updates.schema).parquet(target).select(*updates.columns)
        touched = latest.select(partition_col).distinct()
        kept = (existing.join(touched, partition_col, "left_semi")
                        .join(latest.select(*key), key, "left_anti"))
        # Materialise before overwriting the folder that is also being read.
        merged = kept.unionByName(latest).checkpoint()
    overwrite_partitions(merged, target, partition_col, key, layout)


def overwrite_partitions(df: DataFrame, target: str, partition_col: str | list[str] = "batch_id",
                         key=None, layout: str = "range") -> None:
    """Replace the partitions present in ``df``; others are left alone.

    ``layout="range"`` range-partitions rows on (partition, key) first, so
    each of many batches lands in one or a few files and a batch holding
    most of the rows is still written by many tasks. ``layout="as_is"``
    writes the rows as they are partitioned, which suits a micro-batch that
    holds a single batch.
    """
    columns = [partition_col] if isinstance(partition_col, str) else partition_col
    if layout == "range":
        order = columns + [k for k in (key or []) if k not in columns]
        df = df.repartitionByRange(*order)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*columns).parquet(target))


def read_history(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(target)


def append_rows(df: DataFrame, target: str, partition_by: list[str] | None = None,
                spread_by: tuple[str, ...] = ()) -> None:
    """Append rows to a store; an empty input writes nothing. ``spread_by`` names
    columns that split a partition with very many rows over several files."""
    if partition_by:
        df.repartitionByRange(*partition_by, *spread_by).write.mode("append") \
          .partitionBy(*partition_by).parquet(target)
    else:
        df.write.mode("append").parquet(target)


def read_rows(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Read a store back with its declared schema (partition columns keep
    their type instead of being inferred)."""
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def write_json(df: DataFrame, target: str) -> None:
    df.coalesce(1).write.mode("overwrite").json(target)


def read_json(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(target)


def write_run_json(metrics: DataFrame, params: dict, target: str) -> None:
    """Write a run's metrics and parameters as JSON under ``target``."""
    spark = metrics.sparkSession
    metrics.coalesce(1).write.mode("overwrite").json(f"{target}/metrics")
    spark.createDataFrame([(json.dumps(params, sort_keys=True),)], "params string") \
         .coalesce(1).write.mode("overwrite").text(f"{target}/params")


# CSV options that keep text exact: doubled inner quotes, outer spaces kept,
# embedded newlines allowed. On write a null is an empty unquoted field and
# the empty string is "". On read the null marker is a character that never
# appears in text, so only an unquoted empty field (which the parser hands
# over as that marker) reads as null while "" stays the empty string.
CSV_COMMON = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_WRITE = {**CSV_COMMON, "nullValue": "", "emptyValue": '""'}
CSV_READ = {**CSV_COMMON, "nullValue": "\u0000", "emptyValue": ""}


def write_csv(df: DataFrame, target: str) -> None:
    df.write.mode("overwrite").options(**CSV_WRITE).csv(target)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10_000) -> None:
    """Append rows to a relational table over JDBC (at-least-once: a replayed
    micro-batch appends again, unlike the Parquet stores)."""
    (df.write.mode("append").option("batchsize", batch_size)
       .jdbc(url, table, properties=properties or {}))
