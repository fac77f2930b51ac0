"""Text expressions: whitespace handling, model-input cleaning, tokens, counts.

Every function returns a Column built from Spark's own string functions so
the work stays inside the JVM. The only Python step is HTML entity decoding,
which runs in an Arrow-batched pandas UDF and only sees rows that contain
an ampersand.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters Python's str.isspace() accepts: ASCII controls \t\n\v\f\r and
# \x1c-\x1f, \x85, and every Unicode space separator (Zs, Zl, Zp).
WS_CHARS = r"\s\x{1c}-\x{1f}\x{85}\p{Z}"
WS = f"[{WS_CHARS}]"
NON_WS = f"[^{WS_CHARS}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace of any kind; inner text unchanged."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


def collapse_ws(c) -> Column:
    """Turn every whitespace run into one space, then drop outer spaces."""
    return F.regexp_replace(F.regexp_replace(_col(c), f"{WS}+", " "), "^ | $", "")


def is_blank(c) -> Column:
    """True for null, empty or whitespace-only text."""
    c = _col(c)
    return c.isNull() | ~c.rlike(NON_WS)


def n_chars(c) -> Column:
    """Number of Unicode code points."""
    return F.char_length(_col(c))


def n_words(c) -> Column:
    """Number of maximal runs of non-whitespace characters."""
    return F.regexp_count(_col(c), F.lit(f"{NON_WS}+"))


@F.pandas_udf(T.StringType())
def _unescape_html(s: pd.Series) -> pd.Series:
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) else v)


def unescape_html(c) -> Column:
    """Decode named and numeric HTML entities the way a browser does.

    Rows without ``&`` cannot hold an entity; they bypass Python entirely
    (the UDF receives a null for them).
    """
    c = _col(c)
    has_amp = c.contains("&")
    return F.when(has_amp, _unescape_html(F.when(has_amp, c))).otherwise(c)


def clean_for_model(c) -> Column:
    """Model-input cleaning of review text.

    In order: decode entities; each tag ``<...>`` becomes a space; each run
    starting with ``http`` or ``www`` (case-sensitive) up to the next
    whitespace becomes a space; every character that is not an ASCII letter
    or whitespace becomes a space; lower-case; collapse whitespace; strip.
    """
    t = unescape_html(c)
    t = F.regexp_replace(t, "<[^>]+>", " ")
    t = F.regexp_replace(t, f"http{NON_WS}+|www{NON_WS}+", " ")
    t = F.regexp_replace(t, f"[^a-zA-Z{WS_CHARS}]", " ")
    t = F.lower(t)
    return F.regexp_replace(F.regexp_replace(t, f"{WS}+", " "), "^ | $", "")


def split_ws(c) -> Column:
    """Split on whitespace runs; empty or blank text gives an empty array."""
    t = strip_ws(c)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, f"{WS}+"))


def word_tokens(c) -> Column:
    """Lower-case, delete every character that is neither a word character
    (letter, digit, underscore) nor whitespace - so punctuation and markup
    symbols go and ``don't`` becomes ``dont`` - split on whitespace, and keep
    tokens made only of letters. Order and repeats are kept."""
    t = F.regexp_replace(F.lower(_col(c)), f"[^\\p{{L}}\\p{{N}}_{WS_CHARS}]", "")
    return F.filter(split_ws(t), lambda x: x.rlike(r"^\p{L}+$"))


def drop_words(df: DataFrame, column: str, words: list[str] | DataFrame, out: str | None = None,
               key: str = "row_no") -> DataFrame:
    """Remove from the array column ``column`` the tokens found in ``words``
    (order and repeats of the rest kept).

    ``IN`` over a literal list is planned as a hash-set lookup, so the cost per
    token does not grow with the list; the list is passed as SQL text, which is
    cheap to build. A table of words (column ``word``) is joined to the tokens, which
    then find back together by ``key``, unique in ``df``.
    """
    from revsight.functions.sql import sql_in
    out = out or column
    if isinstance(words, DataFrame):
        tokens = df.select(key, F.posexplode(column).alias("_place", "word"))
        kept = (tokens.join(words, "word", "left_anti").groupBy(key)
                .agg(F.array_sort(F.collect_list(F.struct("_place", "word"))).alias("_kept")))
        left = F.coalesce(F.col("_kept.word"), F.array().cast("array<string>"))
        return df.join(kept, key, "left").withColumn(out, F.when(F.col(column).isNotNull(), left)).drop("_kept")
    if not words:
        return df.withColumn(out, F.col(column))
    return df.withColumn(out, F.expr(f"filter({column}, x -> NOT {sql_in('x', words)})"))


def summary_terms(c) -> Column:
    """Maximal runs of letters and apostrophes of lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(r"[\p{L}']+"), 0)
