"""Bounded lookup tables shipped to executors inside expressions.

Lexicon, lemma and stop-word tables are reference data, not facts: they do
not grow with the reviews. They are still read with a size check, so a
table that outgrows the bound is rejected here and the caller takes the
join-based path instead of inlining it into every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Largest lookup table inlined into expressions. Above it, callers join.
MAX_INLINE_ROWS = 200_000


class LookupTooLarge(ValueError):
    pass


def collect_bounded(df: DataFrame, limit: int = MAX_INLINE_ROWS) -> list:
    """Collect at most ``limit`` rows, or raise LookupTooLarge."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise LookupTooLarge(f"lookup table has more than {limit} rows")
    return rows


def word_list(df: DataFrame, column: str = "word", limit: int = MAX_INLINE_ROWS) -> list[str] | DataFrame:
    """Distinct non-null values of one column: a list to write into expressions, or,
    where they are more than ``limit``, a table with the column ``word`` to join."""
    words = df.select(df[column].alias("word")).where("word IS NOT NULL").distinct()
    try:
        return sorted(r[0] for r in collect_bounded(words, limit))
    except LookupTooLarge:
        return words
