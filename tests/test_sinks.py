"""Sinks: history upserts, CSV round trip, dense positions."""

from __future__ import annotations

import tempfile
from revsight.sources import sinks


def test_upsert_same_key_replaces_other_batch_adds(spark):
    target = tempfile.mkdtemp(prefix="hist-") + "/h"
    schema = "row_id long, review_id string, batch_id long, prediction string"
    sinks.upsert_history(spark.createDataFrame([(1, "r1", 1, "a"), (2, "r2", 1, "b")], schema),
                         target)
    sinks.upsert_history(spark.createDataFrame([(3, "r1", 1, "c"), (4, "r1", 2, "d")], schema),
                         target)
    got = sorted((r.review_id, r.batch_id, r.prediction)
                 for r in sinks.read_history(spark, target).collect())
    assert got == [("r1", 1, "c"), ("r1", 2, "d"), ("r2", 1, "b")]


def test_csv_round_trip_keeps_text_exact(spark):
    # made-up field values covering quoting, spaces, newlines and nulls
    rows = [(1, "plain"), (2, ""), (3, None), (4, '  lead, "quoted"\nnext line  '), (5, "naïve ☕")]
    df = spark.createDataFrame(rows, "k long, s string")
    target = tempfile.mkdtemp(prefix="csv-") + "/out"
    sinks.write_csv(df, target)
    back = sorted(tuple(r) for r in sinks.read_csv(spark, target, df.schema).collect())
    assert back == sorted(rows, key=lambda r: r[0])


def test_review_csv_round_trip(spark, sf0001):
    import os
    import pyspark.sql.functions as F
    from revsight.sources import tables
    src = tables.review_export(spark, sf0001)
    csv_cols = {v: k for k, v in tables.CSV_COLUMNS.items()}
    out = tempfile.mkdtemp(prefix="reviews-csv-") + "/csv"
    sinks.write_csv(src.orderBy("row_no").coalesce(1)
                       .select(*[F.col(c).alias(csv_cols[c]) for c in tables.CSV_COLUMNS.values()]),
                    out)
    back = tables.read_reviews_csv(spark, out)
    want = sorted(tuple(r) for r in src.select("row_no", *tables.CSV_COLUMNS.values()).collect())
    got = sorted(tuple(r) for r in back.collect())
    assert got == want
    assert os.path.isdir(out)


def test_review_csv_edge_cases(spark):
    import os
    from revsight.operators.prepare import build_events
    from revsight.sources import tables
    folder = tempfile.mkdtemp(prefix="reviews-edge-")
    # made-up export lines: quotes, comma and newline inside a field, NA text,
    # a decimal score and empty vote counts
    lines = [
        "Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,HelpfulnessDenominator,Score,Time,Summary,Text",
        '1,B01,A1,"Doe, ""J""",1,2,5,1300000000,Nice,"He said ""great"", then\nleft"',
        "2,B02,A2,NA,,,4.0,1300000001,,NA",
        ',B03,A3,X,0,0,3,1300000002,"  padded  ",""',
    ]
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = tables.read_reviews_csv(spark, folder)
    got = {r.row_no: r for r in df.collect()}
    assert sorted(got) == [0, 1, 2]
    assert got[0].profile_name == 'Doe, "J"' and got[0].text == 'He said "great", then\nleft'
    assert got[1].profile_name == "NA" and got[1].text == "NA" and got[1].score is None
    assert got[1].helpfulness_numerator is None and got[2].id is None and got[2].text == ""
    ev = {r.row_no: r for r in build_events(df).collect()}
    assert (ev[1].helpfulness_numerator, ev[1].score, ev[1].summary) == (0, None, "")
    assert ev[2].review_id == "2" and ev[2].summary == "padded"
