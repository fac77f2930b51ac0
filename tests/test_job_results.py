"""Results of scoring, comparison and training jobs, worked out again by hand
from the lexicon scores and the cleaned texts, which have tests of their own."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest

from revsight.operators import lexicon
from revsight.plans import lexicon_jobs as lj
from revsight.plans import scoring_jobs
from revsight.sources import tables

LABELS = ["Negative", "Neutral", "Positive"]


def rating_label(score: pd.Series) -> pd.Series:
    return pd.Series(np.select([score < 3, score == 3, score > 3], LABELS, None), score.index)


def class_figures(truth: pd.Series, predicted: pd.Series) -> dict:
    """Precision, recall, F1 and support of each class."""
    out = {}
    for label in LABELS:
        hits = ((truth == label) & (predicted == label)).sum()
        precision = hits / max((predicted == label).sum(), 1)
        recall = hits / max((truth == label).sum(), 1)
        f1 = 2 * precision * recall / (precision + recall) if hits else 0.0
        out[label] = (precision, recall, f1, (truth == label).sum())
    return out


def by_length():
    """A made-up model: the length of a text decides its class."""
    return lambda texts: np.array([[4.0 * (len(t) % 3 == k) for k in range(3)] for t in texts])


def all_positive():
    """A made-up model that likes everything."""
    return lambda texts: np.array([[0.0, 0.0, 1.0]] * len(texts))


@pytest.fixture(scope="module")
def scored(spark, sf0001) -> pd.DataFrame:
    reviews = tables.review_export(spark, sf0001).toPandas()
    return reviews.merge(lj.lexicon_sentiment_scores(spark, sf0001).toPandas(), on="row_no").sort_values("row_no")


def test_scores_by_rating(spark, sf0001, scored):
    found = lj.scores_by_rating(spark, sf0001).toPandas().set_index("score")
    groups = scored[scored["score"].notna()].groupby("score")
    assert found["n"].to_dict() == groups.size().to_dict()
    for column, values in (("mean_compound", groups["lexicon_compound"].mean()), ("mean_pos", groups["lexicon_pos"].mean()),
                           ("mean_neg", groups["lexicon_neg"].mean()), ("mean_neu", groups["lexicon_neu"].mean()),
                           ("se_compound", groups["lexicon_compound"].sem())):
        np.testing.assert_allclose(found[column].astype(float), values, atol=1e-9)


def test_contradicting_reviews(spark, sf0001, scored):
    found = {r.kind: (r.row_no, r.value) for r in lj.contradicting_reviews(spark, sf0001).collect()}
    expected = {}
    for kind, score, column in (("positive_1_star", 1, "lexicon_pos"), ("negative_5_star", 5, "lexicon_neg")):
        best = scored[scored["score"] == score].sort_values([column, "row_no"], ascending=[False, True]).iloc[0]
        expected[kind] = (best["row_no"], best[column])
    assert found == expected


def test_agreement_with_ratings(spark, sf0001, scored):
    rated = scored[scored["score"].notna() & scored["text"].notna()]
    found = {r.label: (r.precision, r.recall, r.f1, r.support) for r in lj.lexicon_agreement_report(spark, sf0001).collect()}
    for label, figures in class_figures(rating_label(rated["score"]), rated["lexicon_prediction"]).items():
        assert found[label] == pytest.approx(figures)


def test_f1_comparison(spark, sf0001):
    log = lexicon.lexicon_scores(tables.prediction_log(spark, sf0001), tables.lexicon(spark, sf0001), key="row_id")
    rows = (log.select("row_id", "review_id", "batch_id", "score", "class_id", "lexicon_prediction").toPandas()
            .sort_values("row_id").drop_duplicates(["review_id", "batch_id"], keep="last"))
    rows = rows[rows["score"].notna()]
    truth = rating_label(rows["score"])
    expected = {(label, scorer): figures[2] for scorer, predicted in (
        ("model", rows["class_id"].map(dict(enumerate(LABELS)))), ("lexicon", rows["lexicon_prediction"]))
        for label, figures in class_figures(truth, predicted).items()}
    assert {(r.label, r.scorer): r.f1 for r in lj.f1_comparison(spark, sf0001).collect()} == pytest.approx(expected)


def test_both_scorers(spark, sf0001, scored):
    found = scoring_jobs.score_with_both_scorers(spark, sf0001, load_model=by_length).toPandas().set_index("row_no")
    rows = scored[scored["text"].notna()].set_index("row_no")
    assert len(found) == len(scored)
    assert (found.loc[rows.index, "model_prediction"] == rows["text"].str.len().map(lambda n: LABELS[n % 3])).all()
    np.testing.assert_allclose(found.loc[rows.index, "model_confidence"], math.exp(4) / (math.exp(4) + 2))
    np.testing.assert_allclose(found.loc[rows.index, "lexicon_compound"], rows["lexicon_compound"])


def test_scorer_agreement(spark, sf0001):
    both = scoring_jobs.score_with_both_scorers(spark, sf0001).toPandas()
    found = {(r.score, r.lexicon_output, r.model_output): r.r for r in lj.scorer_agreement(spark, sf0001).collect()}
    compared = 0
    for score, rows in both[both["score"].notna()].groupby("score"):
        for a in ("lexicon_compound", "lexicon_pos", "lexicon_neu", "lexicon_neg"):
            for b in ("model_pos", "model_neu", "model_neg"):
                if rows[a].std() > 1e-6 and rows[b].std() > 1e-6:
                    assert found[score, a, b] == pytest.approx(rows[a].corr(rows[b]), abs=1e-6)
                    compared += 1
    assert compared >= 12


def test_batch_evaluation(spark, sf0001, scored):
    found = scoring_jobs.batch_evaluation_run(spark, sf0001, sample=60, threshold=0.5, load_model=all_positive).toPandas()
    sample = scored[scored["score"].notna() & scored["text"].notna()].head(60)
    truth = rating_label(sample["score"])
    accuracy = round((truth == "Positive").mean(), 4)
    assert set(found["gate_accuracy"]) == {accuracy} and set(found["gate_passed"]) == {accuracy >= 0.5}
    rows = found.set_index(["model", "label"])[["precision", "recall", "f1", "support"]]
    for model, predicted in (("lexicon", sample["lexicon_prediction"]), ("model", pd.Series("Positive", sample.index))):
        for label, figures in class_figures(truth, predicted).items():
            assert tuple(rows.loc[(model, label)]) == pytest.approx(figures)


def test_scored_export(spark, sf0001, scored):
    found = lj.export_scored_csv(spark, sf0001).toPandas().set_index("row_no").sort_index()
    rows = scored[scored["score"].notna() & scored["text"].notna()].set_index("row_no")
    assert list(found.index) == list(rows.index)
    assert (found["text"] == rows["text"]).all() and (found["true_label"] == rating_label(rows["score"])).all()
    assert (found["lexicon_prediction"] == rows["lexicon_prediction"]).all()
    np.testing.assert_allclose(found["lexicon_compound"], rows["lexicon_compound"])


@pytest.fixture(scope="module")
def telling_words(tmp_path_factory) -> str:
    """Made-up reviews whose words give their rating away."""
    folder = tmp_path_factory.mktemp("reviews")
    words = {5: ["excellent", "tasty", "lovely"], 1: ["awful", "stale", "horrible"]}

    def text(i: int, score: int) -> str:
        return f"the item {words[score][i // 2 % 3]} {words[score][i // 6 % 3]}"

    scores = [5 if i % 2 else 1 for i in range(72)]
    reviews = pd.DataFrame({"row_no": range(72), "score": scores, "text": [text(i, s) for i, s in enumerate(scores)]})
    reviews.to_parquet(folder / "review_export.parquet")
    holdout = [(i * 3, text(i, 5 if i % 3 == 0 else 1)) for i in range(10)]
    pd.DataFrame(holdout, columns=["row_no", "text"]).to_parquet(folder / "holdout_texts.parquet")
    pd.DataFrame({"word": ["tasty"], "lemma": ["taste"]}).to_parquet(folder / "lemmas.parquet")
    pd.DataFrame({"word": ["the"]}).to_parquet(folder / "stop_words.parquet")
    return str(folder)
