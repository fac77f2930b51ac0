"""Probability expressions over three-class logit arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revsight.functions.labels import SERVED_LABELS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def softmax(logits) -> Column:
    """Probabilities; the maximum is subtracted first for stability."""
    lg = _col(logits)
    m = F.array_max(lg)
    e = F.transform(lg, lambda x: F.exp(x - m))
    s = F.aggregate(e, F.lit(0.0), lambda a, x: a + x)
    return F.transform(e, lambda x: x / s)


def argmax_class(probs) -> Column:
    """0-based index of the largest probability; ties go to the first."""
    p = _col(probs)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def top_label(probs, labels=SERVED_LABELS) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), argmax_class(probs) + 1)


def top_confidence(probs) -> Column:
    return F.array_max(_col(probs))
