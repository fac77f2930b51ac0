"""Lookup tables just above the size that is written into expressions give the
results of short ones: the joined plans agree with the inline ones."""

import pytest
from revsight.operators.lexicon import SCORE_COLUMNS, lexicon_scores
from revsight.sources.lookups import MAX_INLINE_ROWS

TEXTS = ["The tea is not very good, the tea is THE best!", "", None, "the the", "a1 b2", "Boxes arrived broken but ok"]


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "row_no long, text string")


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_lexicon(spark, reviews):
    short = spark.createDataFrame([("good", 1.9, "word"), ("best", 3.2, "word"), ("broken", -1.5, "word"),
                                   ("very", None, "booster"), ("not", None, "negator")],
                                  "token string, valence double, kind string")
    long = short.unionByName(spark.range(MAX_INLINE_ROWS).selectExpr("concat('filler', id) AS token", "1D AS valence",
                                                                    "'word' AS kind"))
    expected, found = (rows(lexicon_scores(reviews, table).select("row_no", *SCORE_COLUMNS)) for table in (short, long))
    assert found == expected and len(expected) == 5
