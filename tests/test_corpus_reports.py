"""Corpus statistics of the review export against DuckDB SQL."""

from __future__ import annotations

import pytest

from revsight.plans import corpus_reports as cr
from tests.oracle import assert_same, duck, spark_pdf

CASES = [
    (cr.profile_reviews, cr.PROFILE_REVIEWS_SQL),
    (cr.score_distribution, cr.SCORE_DISTRIBUTION_SQL),
    (cr.sentiment_split, cr.SENTIMENT_SPLIT_SQL),
    (cr.yearly_trend, cr.YEARLY_TREND_SQL),
    (cr.length_histogram, cr.LENGTH_HISTOGRAM_SQL),
    (cr.length_by_score, cr.LENGTH_BY_SCORE_SQL),
    (cr.word_count_box, cr.WORD_COUNT_BOX_SQL),
    (cr.summary_terms, cr.SUMMARY_TERMS_SQL),
    (cr.correlation_matrix, cr.CORRELATION_MATRIX_SQL),
    (cr.top_products, cr.TOP_PRODUCTS_SQL),
    (cr.text_stats, cr.TEXT_STATS_SQL),
    (cr.helpfulness_ratio, cr.HELPFULNESS_RATIO_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder_name, job, sql):
    import os
    from tests.conftest import data_root
    folder = os.path.join(data_root(), folder_name)
    assert_same(job(spark, folder), folder, sql)


def test_approx_profile_within_rank_error(spark, sf001):
    got = spark_pdf(cr.profile_reviews_approx(spark, sf001)).set_index("column_name")
    exact = duck(sf001, cr.PROFILE_REVIEWS_SQL).set_index("column_name")
    for col in got.index:
        for k in ("rows", "non_null", "min", "max"):
            assert got.loc[col, k] == exact.loc[col, k]
        vals = duck(sf001, f"SELECT CAST({col} AS DOUBLE) AS v FROM review_export "
                           f"WHERE {col} IS NOT NULL ORDER BY v")["v"].tolist()
        n = len(vals)
        for q, k in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got.loc[col, k]
            assert v in vals
            target = q * (n - 1)
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1
