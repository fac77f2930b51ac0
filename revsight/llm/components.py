"""Connected components of a link table, by joins and grouping alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.llm.staging import staged


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours point to its smallest one (or itself)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
    return (both.where("b > a").join(smallest, "a")
            .select(F.col("to").alias("a"), "b"))


def _among_smaller(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours point to the smallest of these."""
    smallest = links.groupBy("b").agg(F.min("a").alias("to"))
    moved = links.join(smallest, "b").where("a <> to").select(F.col("to").alias("a"), F.col("a").alias("b"))
    return moved.unionByName(smallest.select(F.col("to").alias("a"), "b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b`` long): the
    component is the smallest node that can be reached.

    Links are rewritten towards smaller nodes until each node has one link, to
    its component; the number of passes grows with the logarithm of the longest
    chain. Repeated links and links of a node to itself do no harm.
    """
    links = staged(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        links = staged(_among_smaller(_to_smallest(links).distinct()).distinct(), "links")
    return (links.select(F.col("b").alias("node"), F.col("a").alias("component"))
            .unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()))
