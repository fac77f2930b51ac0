"""Preparation jobs: DuckDB SQL where it can state the result, plain Python
versions of the cleaning and tokenizing rules otherwise."""

from __future__ import annotations

import html
import os
import re

import pandas as pd
import pytest

from revsight.operators import prepare


def py_clean(text):
    if text is None:
        return None
    t = html.unescape(text)
    t = re.sub(r"<[^>]+>", " ", t)
    t = re.sub(r"http\S+|www\S+", " ", t)
    t = re.sub(r"[^a-zA-Z\s]", " ", t)
    return re.sub(r"\s+", " ", t.lower()).strip()


def py_tokens(text, stop):
    t = re.sub(r"[^\w\s]", "", text.lower())
    return [w for w in t.split() if w.isalpha() and w not in stop]


def test_clean_for_model_examples(spark):
    rows = [("Great!<br />Don't miss http://a.b/c &amp; 5 stars", "great don t miss stars"),
            ("&lt;b&gt;Café&lt;/b&gt;", "caf"), ("awwww so good", "a so good"),
            ("HTTP://X.COM ok", "http x com ok"), ("a < b and c > d", "a d"),
            ("12345 !!!", ""), ("Fish &quot;chips&quot;", "fish chips"), (None, None)]
    from revsight.functions.text import clean_for_model
    df = spark.createDataFrame([(a,) for a, _ in rows], "text string")
    got = [r[0] for r in df.select(clean_for_model("text")).collect()]
    assert got == [b for _, b in rows]


def test_validation_fails_on_missing_column(spark):
    df = spark.createDataFrame([(1, "x")], "row_no long, text string")
    with pytest.raises(prepare.MissingColumnsError, match="product_id"):
        prepare.validate_reviews(df)


def test_validation_reports_dropped_rows(spark):
    cols = ("row_no long, id long, product_id string, user_id string, helpfulness_numerator long, "
            "helpfulness_denominator long, score long, review_time long, summary string, text string")
    rows = [(0, 1, "p", "u", 0, 0, 5, 1, "s", "ok"), (1, 2, "p", "u", 0, 0, None, 1, "s", "x"),
            (2, 3, "p", "u", 0, 0, 4, 1, "s", None), (3, 4, "p", "u", 0, 0, 3, 1, None, " ")]
    df = spark.createDataFrame(rows, cols)
    valid = prepare.validate_reviews(df)
    assert sorted(r.row_no for r in valid.collect()) == [0, 3]
    assert prepare.validation_counts(df).first().dropped == 2


def test_parse_review_event_edge_cases(spark):
    # made-up messages for the test, covering malformed and mistyped payloads
    msgs = [(0, '{bad'), (1, '{"review_id":7,"score":"5","text":"x"}'), (2, '[1]'),
            (3, None), (4, '{"review_id":"a","text":null}'),
            (5, '{"review_id":"b","text":"\\t","score":4.0,"helpfulness_numerator":""}')]
    df = spark.createDataFrame(msgs, "msg_seq long, payload string")
    got = {r.msg_seq: r for r in prepare.parse_review_events(df, keep=["msg_seq"]).collect()}
    assert set(got) == {1, 5}
    assert got[1].review_id == "7" and got[1].score is None
    assert got[5].score is None and got[5].helpfulness_numerator is None
    norm = prepare.normalize_reviews(prepare.parse_review_events(df, keep=["msg_seq"]))
    assert [r.msg_seq for r in norm.collect()] == [1]
