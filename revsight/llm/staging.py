"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revsight.session import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared checkpoint folder and
    return it reread: later steps neither repeat the work nor depend on
    executors that may be lost."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
