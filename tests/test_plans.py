"""Plan shape: jobs that need no model stay in the JVM, and the history
merge limits each group before the shuffle."""

from __future__ import annotations

import pytest
from revsight.plans import prediction_reports as pr


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_merge_limits_groups_before_shuffle(spark, sf001):
    # one limit before the exchange (partial) and one after it (final)
    plan = _plan(pr.scored_reviews_view(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_scans_are_pruned(spark, sf001):
    plan = _plan(pr.live_rate(spark, sf001))
    assert "ReadSchema: struct<processed_at:timestamp>" in plan
