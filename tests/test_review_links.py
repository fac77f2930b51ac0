"""Reports over reviews and the service's records against DuckDB SQL, and
small tables with known answers."""

from __future__ import annotations

import pytest
from revsight.operators.lexicon import SCORE_COLUMNS, lexicon_scores
from revsight.operators.prepare import build_events
from revsight.plans import review_links as rl
from revsight.plans import reviewer_reports as rr
from revsight.sources.lookups import word_list
from tests.oracle import assert_same

CASES = [
    (rl.attach_predictions, rl.LATEST_REPLIES_SQL),
    (rl.join_scores, rl.SCORES_WITH_REVIEWS_SQL),
    (rl.confidence_calibration, rl.CONFIDENCE_CALIBRATION_SQL),
    (rl.service_history_daily, rl.SERVICE_HISTORY_DAILY_SQL),
    (rr.review_velocity, rr.REVIEW_VELOCITY_SQL),
    (rr.reviewer_bias, rr.REVIEWER_BIAS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same(job(spark, folder), folder, sql)


def test_complaint_terms_shares(spark, sf001):
    rows = rr.complaint_terms(spark, sf001).collect()
    assert rows and all(0 < r.share <= 1 and r.lift == pytest.approx(r.share / r.overall_share) for r in rows)


def test_numbers_out_of_range_become_defaults(spark):
    # a made-up export line
    line = spark.createDataFrame(
        [(0, 1, "P", "U", None, 3_000_000_000, 2, 9_000_000_000, 0, " s ", " t ")],
        "row_no long, id long, product_id string, user_id string, profile_name string, helpfulness_numerator long, "
        "helpfulness_denominator long, score long, review_time long, summary string, text string")
    event = build_events(line).first()
    assert (event.helpfulness_numerator, event.helpfulness_denominator, event.score) == (0, 2, None)


def test_long_stop_word_list(spark):
    words = spark.range(20_001).selectExpr("concat('w', id) AS word")
    assert len(word_list(words)) == 20_001


def test_scores_of_neutral_text(spark):
    lexicon = spark.createDataFrame([("good", 2.0, "word")], "token string, valence double, kind string")
    row = lexicon_scores(spark.createDataFrame([(1, "plain")], "row_no long, text string"), lexicon).first()
    assert row[SCORE_COLUMNS[-1]] == "Neutral"
