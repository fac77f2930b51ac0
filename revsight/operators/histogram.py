"""Equal-width histograms over a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(df: DataFrame, value, bins: int) -> DataFrame:
    """Histogram with ``bins`` equal-width bins over [min, max].

    A value x lands in bin floor((x - lo) / width) + 1, the maximum in the
    last bin, and every value in bin 1 when lo equals hi. Empty bins are
    kept with n = 0. lo and hi are scalar subqueries, so the histogram is
    two distributed passes and never collects the values.
    """
    spark = df.sparkSession
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(v.cast("double").alias("x")).where(F.col("x").isNotNull())
    lo = vals.select(F.min("x")).scalar()
    hi = vals.select(F.max("x")).scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = (F.when(hi == lo, F.lit(1))
          .otherwise(F.least(F.floor((F.col("x") - lo) / width) + 1, F.lit(bins)))
          .cast("int"))
    counts = vals.groupBy(b.alias("bin")).agg(F.count("*").alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = (grid.join(F.broadcast(counts), "bin", "left")
               .select("bin",
                       (lo + (F.col("bin") - 1) * width).alias("bin_start"),
                       (lo + F.col("bin") * width).alias("bin_end"),
                       F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
    return out.orderBy("bin")
