"""Label and ratio expressions derived from ratings and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Three-way rating labels and the served class names, in class-id order.
TRUTH_LABELS = ["Negative", "Neutral", "Positive"]
SERVED_LABELS = ["negative", "neutral", "positive"]
FAILED_LABEL = "unknown"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_from_score(score) -> Column:
    """Below 3 Negative, exactly 3 Neutral, above 3 Positive; null stays null."""
    s = _col(score)
    return (F.when(s < 3, "Negative").when(s == 3, "Neutral")
            .when(s > 3, "Positive"))


def truth_class(score) -> Column:
    """Class id 0, 1, 2 of the rating label; null for a null rating."""
    s = _col(score)
    return F.when(s < 3, 0).when(s == 3, 1).when(s > 3, 2)


def binary_label(score) -> Column:
    """1 for four stars or more, else 0 (null rating stays null)."""
    s = _col(score)
    return F.when(s >= 4, 1).when(s.isNotNull(), 0).cast("int")


def compound_label(c, pos: float = 0.05, neg: float = -0.05) -> Column:
    """Three-way label of a compound score."""
    x = _col(c)
    return (F.when(x >= pos, "Positive").when(x <= neg, "Negative")
            .when(x.isNotNull(), "Neutral"))


def helpfulness_ratio(num, den) -> Column:
    """numerator / denominator, a zero denominator counting as 1."""
    n, d = _col(num), _col(den)
    return n.cast("double") / F.when(d == 0, F.lit(1)).otherwise(d).cast("double")


def review_year(epoch_seconds) -> Column:
    """UTC calendar year of epoch seconds (session time zone is UTC)."""
    return F.year(F.timestamp_seconds(_col(epoch_seconds)))
