"""Exact quantiles by counting, without sorting the values.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer, which does not scale to unique ids. Here each pass over the data
counts the values in a thousand bins between the smallest and the largest one
that are still possible, and goes on within the bin that holds the wanted rank.
It ends when a bin holds a single value, after a few passes; only bin counts are
exchanged and sent to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1000


def _bin_counts(values: DataFrame, ranges: list[tuple]) -> dict:
    """For each range (group, smallest, largest) its bins in ascending order:
    (number of values, smallest, largest). The ends of a range have bins of their
    own, so that every pass makes progress."""
    kind = values.schema["g"].dataType.simpleString()
    places = values.sparkSession.createDataFrame([(i, *r) for i, r in enumerate(ranges)],
                                                 f"place int, of {kind}, lo double, hi double")
    share = F.least((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo")), F.lit(1.0))
    inner = F.when(F.isnan(share), 1).otherwise(1 + F.floor(share * (BINS - 1)))
    # the ranges of a group don't overlap: each value falls into one at most
    rows = (values.join(F.broadcast(places), F.col("g").eqNullSafe(F.col("of"))).where("x BETWEEN lo AND hi")
            .groupBy("place", F.when(F.col("x") == F.col("lo"), 0).when(F.col("x") == F.col("hi"), BINS + 1)
                     .otherwise(inner).alias("bin"))
            .agg(F.sum("times").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).collect())
    found = {r: [] for r in ranges}
    for row in sorted(rows, key=lambda row: (row.place, row.bin)):
        found[ranges[row.place]].append((row.n, row.lo, row.hi))
    return found


def exact_quantiles(df: DataFrame, group: str, value: str, qs: list[float],
                    count: str | None = None) -> DataFrame:
    """Quantiles per group with linear interpolation at position q*(n-1).

    ``df`` holds (group, value); null values are ignored. ``count`` names a
    column that says how often a row counts. Returns (group, q, quantile) with
    one row per group and q. Groups should be few: the driver holds some bins
    for each of them.
    """
    times = F.col(count) if count else F.lit(1)
    values = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("x"), times.alias("times")) \
               .where(F.col("x").isNotNull())
    groups = values.groupBy("g").agg(F.sum("times").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).collect()
    at_rank: dict = {}
    # the ranks still looked for, by range, with the number of values below it
    wanted = {(r.g, r.lo, r.hi): (0, {f(q * (r.n - 1)) for q in qs for f in (math.floor, math.ceil)}) for r in groups}
    while wanted:
        open_ranges = []
        for (g, lo, hi), (_, ranks) in wanted.items():
            if lo == hi or lo != lo:
                at_rank.update({(g, rank): lo for rank in ranks})
            else:
                open_ranges.append((g, lo, hi))
        narrower = {}
        for key, bins in (_bin_counts(values, open_ranges) if open_ranges else {}).items():
            below, ranks = wanted[key]
            for n, lo, hi in bins:
                inside = {rank for rank in ranks if below <= rank < below + n}
                if inside:
                    narrower[key[0], lo, hi] = (below, inside)
                below += n
        wanted = narrower
    out = []
    for r in groups:
        for q in qs:
            p = q * (r.n - 1)
            low, high = at_rank[r.g, math.floor(p)], at_rank[r.g, math.ceil(p)]
            out.append((r.g, float(q), low if low == high else low + (p - math.floor(p)) * (high - low)))
    kind = df.schema[group].dataType.simpleString()
    return df.sparkSession.createDataFrame(out, f"`{group}` {kind}, q double, quantile double")
