"""Repeated stretches, collocations and token files against brute force on small
made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revsight.llm.collocations import collocations
from revsight.llm.periodic import find_runs, periodic_runs
from revsight.llm.staging import staged
from revsight.llm.tokenfiles import TokenFile, WordIds, read_token_files, train_dictionary, write_token_files

# columns that the operators use themselves
DOCS = "doc_id long, text string, lang string, words string, n long, file string, start string"


def table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "x", 1, "y", "z") for i, text, lang in rows], DOCS)


def runs_of(words, shortest):
    """All runs, period by period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(2 * period, shortest):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=8), st.lists(st.integers(0, 3), max_size=40), st.integers(1, 12),
       st.integers(2, 14))
def test_runs_equal_brute_force(repeated, rest, times, shortest):
    words = rest[:20] + repeated * times + rest[20:]
    assert [tuple(r) for r in find_runs(np.array(words, dtype=np.int64), shortest).tolist()] == runs_of(words, shortest)


def test_texts_lose_their_repeats(spark):
    texts = [None, "", " \t\n", "la " * 50_000, "a b c " * 5 + "d", "Do not split \x0b" * 9, "one two three",
             "so so so so so so so so so so so so", "so " * 11]
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(None, "x y " * 6, None), (4, "repeated id", None)]
    found = {(r.doc_id, r.n_words): r for r in periodic_runs(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        expected = [(0, len(words), 1)] if len(words) > 1000 else runs_of(words, 12)
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        row = found[doc_id, len(words)]
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs(table(spark, rows).limit(0)).count() == 0


def counted_phrases(rows, longest, min_count, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for words in (re.findall("[^\x20\x09]+", piece) for piece in re.split("[.,;:!?\x0a-\x0d]", text)):
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= min_count}
        longer = Counter()
        for p, a in often.items():
            for part in {p[i:i + size] for size in range(2, len(p)) for i in range(len(p) - size + 1)}:
                longer[part] = max(longer[part], a)
        found = []
        for p, a in often.items():
            if not longer[p] or 100 * longer[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("longest, min_count, top", [(3, 3, 2000), (4, 2, 25), (2, 5, 10)])
def test_collocations_equal_brute_force(spark, longest, min_count, top):
    random.seed(3)
    some = ["New", "York", "new", "city", "é", "a", "b", "the", "of", " ", "of,", "the\n", "x.y", "\t", "  "]
    rows = [(i, " ".join(random.choices(some, k=random.randint(0, 60))), random.choice(["en", "de", "und", None]))
            for i in range(150)]
    rows += [(1, None, "en"), (2, "", None), (2, "new york " * 3000, "en"), (3, "...", "fr"), (None, "the end", "en")]
    found = collocations(table(spark, rows), longest, min_count, top)
    assert sorted(map(tuple, found.collect())) == counted_phrases(rows, longest, min_count, top)
    assert collocations(table(spark, rows).limit(0)).count() == 0


def test_windows_are_exchanged_as_numbers(spark, monkeypatch):
    written = {}

    def watched(df, name):
        written[name] = df
        return staged(df, name)

    monkeypatch.setattr("revsight.llm.collocations.staged", watched)
    collocations(table(spark, [(i, "a lengthy beginning of a sentence, " * 3, "en") for i in range(9)]), 3, 5).collect()
    plan = written["frequent-windows"]._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan
    assert {kind for _, kind in written["frequent-windows"].dtypes} == {"bigint", "int"}


@pytest.fixture(scope="module")
def definition():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def whole_ids(definition, text):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("text", [
    "It's Ünḯ ́x ä ẛ̣ ΑΣ ΑΣ. ΣΑ", "<|endoftext|> x<|startoftext|>y", "a\x1cb\x85c d e\x00f",
    "don't  STOP\t\n\x0b\x0c\rnow 123 4.5 … 🙂👍🏽", "'s 'll we'LL ''' --==", "ab" * 5000])
def test_words_give_the_ids_of_the_whole_text(definition, text):
    assert np.frombuffer(WordIds(definition, 2).encode([text.encode()])[0], "<u4").tolist() == whole_ids(definition, text)


@pytest.mark.parametrize("file_bytes", [32 << 20, 500])
def test_token_files_give_back_the_ids(spark, tmp_path, definition, file_bytes):
    random.seed(5)
    texts = {i: " ".join(random.choices("lorem ipsum Dolor sit, amet 12 é".split(), k=i)) for i in range(5, 90)}
    rows = [(i, t, None) for i, t in texts.items()] + [(2, None, None), (-3, "", None), (1 << 40, "last " * 40_000, None),
                                                      (7, "an id that occurs twice", None), (None, "no id", None)]
    docs, target = table(spark, rows), str(tmp_path / "tokens")
    dictionary = train_dictionary(docs, definition, 2)
    write_token_files(docs, target, definition, 2, dictionary, file_bytes=file_bytes)
    found = sorted(read_token_files(spark, target).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _, _ in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    ids = sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in found)
    assert ids == sorted((i or 0, whole_ids(definition, t)) for i, t, _ in rows)

    # single texts without Spark
    names = [f for f in sorted(os.listdir(f"{target}/files")) if f.startswith("part-")]
    assert len(names) == 1 if file_bytes > 500 else len(names) > 3
    with open(f"{target}/files/{names[-1]}", "rb") as file:
        last = TokenFile(file, dictionary)
        assert last.doc_ids[-1] == 1 << 40 and last[len(last.doc_ids) - 1].tolist() == whole_ids(definition, "last " * 40_000)
        with pytest.raises(ValueError, match="another dictionary"):
            TokenFile(file, b"12345678")


def test_an_empty_table_gives_no_tokens(spark, tmp_path, definition):
    docs = table(spark, [(1, "x", None)]).limit(0)
    dictionary = train_dictionary(docs, definition, 2)
    write_token_files(docs, str(tmp_path / "none"), definition, 2, dictionary)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_characters_give_the_ids_of_the_library(definition):
    from tokenizers import Tokenizer
    words = [before + chr(i) + after for i in range(0x21, 0x600) for before, after in (("a", "B"), ("1", ""), ("'", "s"))
             if not chr(i).isspace()]
    expected = Tokenizer.from_str(definition).encode_batch(words, add_special_tokens=False)
    found = WordIds(definition, 2).encode(word.encode() for word in words)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [e.ids + [2] for e in expected]
