"""Spreading CPU-heavy row work over the cluster's cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, per_core: int = 2) -> DataFrame:
    """Round-robin repartition when the table scan ``df`` has fewer partitions
    than the cluster has cores; otherwise return it unchanged. Use it on scans
    only: counting the partitions of a shuffled frame would run its upstream work.

    A small table stored as one Parquet row group is read by a single task,
    which leaves text scoring on one core. Large inputs already arrive in
    many partitions and are not shuffled.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:
        # sessions without RDD access (Spark Connect) keep the input as it is
        return df
    if parts >= cores:
        return df
    return df.repartition(cores * per_core)
