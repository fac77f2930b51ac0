"""Lexicon scorer: a plain-Python statement of the rules, applied row by
row, must agree with both Spark plans, on the tables and on made-up rows."""

from __future__ import annotations

import math
import os
import string

import pandas as pd
import pytest

from revsight.operators import lexicon as L
from tests.conftest import data_root
from tests.oracle import spark_pdf

PUNCT = string.punctuation


def py_score(text: str, lex: pd.DataFrame, rules=L.DEFAULT_RULES):
    # a word without a valence scores nothing
    words = {t.lower(): v for t, v, k in lex.itertuples(index=False)
             if k == "word" and v is not None and v == v}
    kinds = {t.lower(): k for t, v, k in lex.itertuples(index=False) if k != "word"}
    emoticons = {t for t in words if not t.isalpha()}
    toks = [t if t.lower() in emoticons else t.strip(PUNCT) for t in text.split()]
    low = [t.lower() for t in toks]
    has_lower = any(c.islower() for c in text)
    but = low.index("but") if "but" in low else -1
    scores = []
    for i, (t, lt) in enumerate(zip(toks, low)):
        v = words.get(lt)
        if v is None:
            scores.append(0.0)
            continue
        sgn = (v > 0) - (v < 0)
        if t.isupper() and has_lower:
            v += rules.caps_boost * sgn
        boost, negs = 0.0, 0
        for d, w in enumerate(rules.distance_weights, start=1):
            if i - d < 0:
                continue
            k = kinds.get(low[i - d])
            if k == "booster":
                boost += rules.booster * w
            elif k == "dampener":
                boost -= rules.booster * w
            elif k == "negator":
                negs += 1
        v = (v + boost * sgn) * rules.negation ** negs
        if but >= 0:
            v *= rules.but_before if i < but else rules.but_after if i > but else 1.0
        scores.append(v)
    s = sum(scores)
    if s != 0:
        s += math.copysign(1, s) * min(text.count("!"), rules.max_exclamations) * rules.exclamation
    compound = s / math.sqrt(s * s + rules.alpha)
    pos = sum(x + 1 for x in scores if x > 0)
    neg = sum(abs(x) + 1 for x in scores if x < 0)
    neu = sum(1 for x in scores if x == 0)
    tot = pos + neg + neu
    shares = [m / tot if tot else 0.0 for m in (neg, neu, pos)]
    return shares, compound


def _check(got: pd.DataFrame, texts: dict, lex: pd.DataFrame):
    for row_no, text in texts.items():
        (neg, neu, pos), comp = py_score(text, lex)
        g = got.loc[row_no]
        assert abs(g["lexicon_compound"] - comp) <= 5e-5 + 1e-9, (row_no, text)
        for name, want in (("lexicon_neg", neg), ("lexicon_neu", neu), ("lexicon_pos", pos)):
            assert abs(g[name] - want) <= 5e-4 + 1e-9, (row_no, name, text)
        r = round(comp, 4)
        label = "Positive" if r >= 0.05 else "Negative" if r <= -0.05 else "Neutral"
        if abs(abs(comp) - 0.05) > 1e-4:
            assert g["lexicon_prediction"] == label


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_python_rules_on_tables(spark, folder_name):
    folder = os.path.join(data_root(), folder_name)
    rev = spark.read.parquet(os.path.join(folder, "review_export.parquet"))
    lex_df = spark.read.parquet(os.path.join(folder, "lexicon.parquet"))
    lex = lex_df.select("token", "valence", "kind").toPandas()
    src = rev.select("row_no", "text").toPandas().dropna().set_index("row_no")["text"].to_dict()
    got = spark_pdf(L.lexicon_scores(rev, lex_df).select("row_no", *L.SCORE_COLUMNS)) \
        .set_index("row_no")
    assert set(got.index) == set(src)
    _check(got, src, lex)


def test_plans_agree(spark, sf001):
    rev = spark.read.parquet(os.path.join(sf001, "review_export.parquet"))
    lex = spark.read.parquet(os.path.join(sf001, "lexicon.parquet"))
    a = spark_pdf(L.lexicon_scores(rev, lex).select("row_no", *L.SCORE_COLUMNS)).set_index("row_no")
    b = spark_pdf(L.lexicon_scores_joined(rev, lex).select("row_no", *L.SCORE_COLUMNS)) \
        .set_index("row_no")
    pd.testing.assert_frame_equal(a.sort_index(), b.sort_index())


# Made-up review texts exercising each rule.
ODD_TEXTS = [
    "This is GOOD stuff", "not good", "very good", "not very good", "slightly bad",
    "good but bad", "but good", "GOOD!!!!!!", "great :) :D", "(good) [bad]", "", "   ",
    "...!!!", "Don't like it", "NOT GOOD AT ALL", "never so good", "good good good!",
    "extremely awful but really amazing!", "good\tbad\nnice", "kinda nice",
]


def test_rules_on_made_up_texts(spark, sf001):
    lex_df = spark.read.parquet(os.path.join(sf001, "lexicon.parquet"))
    lex = lex_df.select("token", "valence", "kind").toPandas()
    df = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "row_no long, text string")
    for plan in (L.lexicon_scores, L.lexicon_scores_joined):
        got = spark_pdf(plan(df, lex_df).select("row_no", *L.SCORE_COLUMNS)).set_index("row_no")
        _check(got, dict(enumerate(ODD_TEXTS)), lex)
    no_tokens = spark_pdf(L.lexicon_scores(df, lex_df)).set_index("row_no").loc[10]
    assert (no_tokens["lexicon_neg"], no_tokens["lexicon_neu"], no_tokens["lexicon_pos"],
            no_tokens["lexicon_compound"]) == (0.0, 0.0, 0.0, 0.0)


def test_added_lexicon_reports_match_pandas(spark, sf001):
    from revsight.plans import lexicon_jobs as lj
    scores = spark_pdf(lj.scored_reviews(spark, sf001).select(
        "row_no", "product_id", "score", "review_time", "lexicon_compound",
        "lexicon_prediction"))
    trend = spark_pdf(lj.product_sentiment_trend(spark, sf001))
    s = scores[scores["review_time"].notna()].copy()
    s["year"] = pd.to_datetime(s["review_time"], unit="s").dt.year
    want = s.groupby(["product_id", "year"]).agg(n=("row_no", "size"),
                                                mean_compound=("lexicon_compound", "mean"))
    got = trend.set_index(["product_id", "year"])
    assert len(got) == len(want)
    for k, row in want.iterrows():
        assert got.loc[k, "n"] == row["n"]
        assert abs(got.loc[k, "mean_compound"] - row["mean_compound"]) < 1e-9
    dis = spark_pdf(lj.rating_lexicon_disagreement(spark, sf001)).set_index("score")
    r = scores[scores["score"].notna()]
    for score, grp in r.groupby("score"):
        truth = "Negative" if score < 3 else "Neutral" if score == 3 else "Positive"
        opp = {"Negative": "Positive", "Positive": "Negative"}.get(truth)
        assert dis.loc[score, "n"] == len(grp)
        assert dis.loc[score, "n_opposite"] == int((grp["lexicon_prediction"] == opp).sum())
