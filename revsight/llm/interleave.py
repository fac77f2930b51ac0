"""Training shards that all carry the corpus' mixture of sources.

Rows are shuffled within their source, every row gets its fractional rank
there (the middle of its share of the source), and the corpus is ordered by
that fraction: any stretch of the order then holds each source in proportion.
Cutting the order into equal stretches gives the shards.

No ordering passes through a single task. A rank is the number of rows in all
earlier buckets plus the place within the own bucket, and the buckets cut a
uniform key, so that a source with most of the rows has more of them, not
larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsight.llm.staging import staged

ROWS_PER_BUCKET = 20_000


def _ranked(df: DataFrame, groups: list[str], bucket: str, order: list[Column], rank: str) -> DataFrame:
    """Add ``rank``, from 0, in the order of ``bucket`` and then ``order``
    within ``groups``; ``bucket`` must never fall as ``order`` rises."""
    keys = [*groups, bucket]
    placed = df.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    earlier = (Window.partitionBy(*groups).orderBy(bucket)
               .rowsBetween(Window.unboundedPreceding, -1))
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    before = sizes.select(*(F.col(k).alias(f"_{k}") for k in keys),
                          F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (placed.join(before, same)
            .withColumn(rank, F.col("_before") + F.col("_place"))
            .drop("_before", "_place", *(f"_{k}" for k in keys)))


def interleaved_shards(rows: DataFrame, shards: int = 8, seed: int = 42, id_col: str = "doc_id",
                       source_col: str = "source", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Deal ``rows`` into ``shards`` of equal mixture: adds ``shard`` (from 0)
    and ``slot`` (the row's gapless place in it, from 0).

    Shard sizes differ by one row at most, and each source's rows per shard by
    about one from its exact share. All columns are carried through the
    shuffles, so pass ids and sizes rather than texts. Input columns named
    ``shard`` or ``slot`` are replaced. A null source is a source of its own;
    rows with null or repeated ids are ordinary rows; an empty table gives an
    empty result.
    """
    rows = staged(rows.drop("shard", "slot"), "shard-input")
    total = rows.count()
    buckets = max(1, -(-total // rows_per_bucket))
    others = [c for c in rows.columns if c not in (id_col, source_col)]
    # the shuffle: a seeded hash of the id; equal ids are told apart by their other columns
    mixed = (rows.withColumn("_source", F.col(source_col))
             .withColumn("_key", F.xxhash64(F.lit(seed), F.col(id_col), *others))
             .withColumn("_bucket", F.pmod(F.shiftrightunsigned("_key", 20), F.lit(buckets))))
    ranked = _ranked(mixed, ["_source"], "_bucket", [F.col("_key"), F.col(id_col)], "_rank")
    sizes = rows.groupBy(F.col(source_col).alias("_of")).agg(F.count(F.lit(1)).alias("_rows"))
    # a seeded offset within the row's own share keeps many tiny sources from meeting at one point
    offset = F.pmod(F.xxhash64(F.lit(seed + 1), "_key"), F.lit(1 << 20)) / float(1 << 20)
    spread = (ranked.join(sizes, F.col("_source").eqNullSafe(F.col("_of")))
              .withColumn("_part", (F.col("_rank") + offset) / F.col("_rows"))
              .withColumn("_bucket", F.floor(F.col("_part") * buckets)))
    spread = staged(spread.select(*rows.columns, "_part", "_bucket", "_key"), "shard-order")
    ordered = _ranked(spread.withColumn("_all", F.lit(0)), ["_all"], "_bucket",
                      [F.col("_part"), F.col("_key"), F.col(id_col)], "_at")
    return (ordered.withColumn("shard", F.expr(f"int(_at * {shards} div {max(total, 1)})"))
            .withColumn("slot", F.expr(f"_at - (shard * {total}L + {shards - 1}) div {shards}"))
            .select(*rows.columns, "shard", "slot"))
