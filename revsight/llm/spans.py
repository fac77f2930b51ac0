"""Positions of regular-expression matches as plain column expressions."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES = "array<struct<start:int,end:int,match:string>>"
BLOCK = 256


def _add(state: Column, pair: Column) -> Column:
    start = state["at"] + F.length(pair["gap"])
    end = start + F.length(pair["match"])
    span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("match"))
    return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))


def match_spans(text: Column, pattern: str, *literals: str) -> Column:
    """Array of ``(start, end, match)`` for the leftmost non-overlapping
    matches of ``pattern`` in ``text``; positions count code points, the end is
    exclusive. ``pattern`` must not match the empty string. Where ``literals``
    are given, every match must hold one of them: texts without are passed over
    quickly.

    The stretches between the matches, which ``split`` returns, give the
    positions. They are added up in blocks, so the time stays in proportion to
    the number of matches.
    """
    none = F.array().cast(MATCHES)
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def add_block(state: Column, block: Column) -> Column:
        done = F.aggregate(block, F.struct(state["at"].alias("at"), none.alias("spans")), _add)
        return F.struct(done["at"].alias("at"),
                        F.concat(state["blocks"], F.array(done["spans"])).alias("blocks"))

    def in_blocks(pairs: Column) -> Column:
        # the last gap has no match after it
        blocks = F.transform(F.sequence(F.lit(1), F.size(pairs) - 1, F.lit(BLOCK)),
                             lambda at: F.slice(pairs, at, F.least(F.lit(BLOCK), F.size(pairs) - at)))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{MATCHES}>").alias("blocks"))
        return F.aggregate(blocks, start, add_block, lambda s: F.flatten(s["blocks"]))

    found = F.regexp_like(text, F.lit(pattern))
    if literals:
        found = reduce(or_, (F.contains(text, F.lit(x)) for x in literals)) & found
    # the lambda binds the pairs, so that they are made once
    return F.when(found, F.element_at(F.transform(F.array(pairs), in_blocks), 1)).otherwise(none)
