"""Whitespace handling agrees with Python's str.isspace() on random text."""

from __future__ import annotations

import random

from revsight.functions import text as T

# every character Python treats as whitespace, plus look-alikes that are not
SPACES = [c for c in map(chr, range(0x3001)) if c.isspace()]
NOT_SPACES = ["​", "᠎", "﻿", "_", "-"]
OTHER = list("abcXYZé日!?.,'\"<>&;0129") + NOT_SPACES


def _random_texts(n: int, seed: int = 7) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        k = rng.randint(0, 12)
        out.append("".join(rng.choice(SPACES if rng.random() < 0.4 else OTHER) for _ in range(k)))
    return out + ["", " ", "\t\n", " x　"]


def test_strip_collapse_split_match_python(spark):
    texts = _random_texts(600)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", T.strip_ws("t").alias("s"), T.collapse_ws("t").alias("c"),
                     T.split_ws("t").alias("p"), T.n_words("t").alias("w"),
                     T.is_blank("t").alias("b")).collect()
    for r in rows:
        t = texts[r.i]
        assert r.s == t.strip(), repr(t)
        assert r.c == " ".join(t.split()), repr(t)
        assert list(r.p) == t.split(), repr(t)
        assert r.w == len(t.split()), repr(t)
        assert r.b == (t.strip() == ""), repr(t)
