"""Training texts from logged conversations.

A chat service logs the whole conversation at every turn, so a finished
conversation is there many times, each copy a little longer. Only maximal
conversations are kept: those that no longer conversation begins with, and one
of each set of equal ones. Conversations are compared by hashes of their
turn prefixes, and the hashes by equality joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SAME = "conv_id <=> other_id AND lone = other_lone"  # rows of one conversation


def _plain(text: Column) -> Column:
    """Text that cannot be taken for the template's own marks."""
    for mark in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(mark), F.lit(mark.replace("<|", "< |")))
    return text


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Columns ``conv_id, lone, pos, role, text, hash_a, hash_b``: the place of each
    turn in its conversation (from 1) and two 64-bit hashes of the conversation
    up to there. A turn without ``conv_id`` is a conversation of its own, told
    apart by ``lone``, a hash of the turn (0 for all others).

    Turns are ordered by ``turn`` (nulls first), then role and text. A turn
    logged twice (equal in all four columns) counts once.
    """
    rows = (turns.select("conv_id", "turn", "role", "text").distinct()
            .withColumn("lone", F.when(F.col("conv_id").isNull(), F.xxhash64(
                "turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text")).otherwise(0)))
    order = Window.partitionBy("conv_id", "lone").orderBy(*(F.col(c).asc_nulls_first() for c in ("turn", "role", "text")))
    said = [F.col("role").isNull(), F.coalesce("role", F.lit("")),
            F.col("text").isNull(), F.coalesce("text", F.lit(""))]
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("pos", F.row_number().over(order))
            .withColumn("hash_a", F.bit_xor(F.xxhash64("pos", *said)).over(so_far))
            .withColumn("hash_b", F.bit_xor(F.xxhash64(F.lit("second"), *said, "pos")).over(so_far))
            .drop("turn"))


def _as_other(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Rows to join by ``SAME``."""
    return df.select(F.col("conv_id").alias("other_id"), F.col("lone").alias("other_lone"), *columns)


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, lone, n_turns, n_equal`` of the conversations that no longer one
    begins with. Of equal conversations the one with the smallest id stays, one
    without an id only if all are; ``n_equal`` counts them."""
    prefixes = prefix_hashes(turns).select("conv_id", "lone", "pos", "hash_a", "hash_b")
    whole = (prefixes.groupBy("conv_id", "lone")
             .agg(F.max(F.struct("pos", "hash_a", "hash_b")).alias("end"))
             .select("conv_id", "lone", "end.*"))
    kinds = (whole.groupBy("pos", "hash_a", "hash_b")
             .agg(F.min(F.struct(F.col("conv_id").isNull().alias("no_id"), "conv_id", "lone")).alias("kept"),
                  F.count(F.lit(1)).alias("n_equal")))
    # one row per distinct proper prefix, however many conversations open with it
    ends = _as_other(whole, F.col("pos").alias("last"))
    shorter = (prefixes.join(ends, F.expr(SAME))
               .where(F.col("pos") < F.col("last")).select("pos", "hash_a", "hash_b").distinct())
    return (kinds.join(shorter, ["pos", "hash_a", "hash_b"], "left_anti")
            .select("kept.conv_id", "kept.lone", F.col("pos").alias("n_turns"), "n_equal"))


def chat_texts(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations of ``turns`` (``conv_id, turn, role,
    text``; other columns are ignored).

    Returns ``conv_id, n_turns, n_equal, text``; each turn reads
    ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line
    break. A null role is written as ``unknown``, a null text as an empty one;
    the marks are broken up where a logged role or text holds them. Each turn
    without a ``conv_id`` is a conversation of its own, as nothing tells which
    others it followed. An empty table gives an empty result.
    """
    kept = maximal_conversations(turns)
    turn = F.concat(F.lit(TURN_START), _plain(F.coalesce("role", F.lit("unknown"))), F.lit("\n"),
                    _plain(F.coalesce("text", F.lit(""))), F.lit(TURN_END), F.lit("\n"))
    texts = (prefix_hashes(turns).join(_as_other(kept), F.expr(SAME), "left_semi")
             .groupBy("conv_id", "lone")
             .agg(F.array_sort(F.collect_list(F.struct("pos", turn.alias("said")))).alias("turns")))
    texts = _as_other(texts, F.array_join("turns.said", "").alias("text"))
    return kept.join(texts, F.expr(SAME)).select("conv_id", "n_turns", "n_equal", "text")
