"""Time buckets for reports. The session time zone is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_bucket(ts) -> Column:
    return F.date_trunc("minute", _col(ts))


def hour_bucket(ts) -> Column:
    return F.date_trunc("hour", _col(ts))


def day_bucket(ts) -> Column:
    return F.to_date(_col(ts))


def hour_label(ts) -> Column:
    """Hour as text, e.g. ``2024-01-01 13:00``."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:00")


def parse_time(text) -> Column:
    """Text to timestamp; text that does not parse becomes null."""
    return F.try_to_timestamp(_col(text))
