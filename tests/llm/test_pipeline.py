"""Each stage of the pipeline on odd documents, and all of them in a row. Texts,
addresses and benchmark items are made up."""

import os
import random

import pytest

import corpus_pipeline as pipeline

# columns whose names the operators use themselves
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, rules string, fingerprint string, used int"
random.seed(11)
WORDS = {"en": "the quick brown fox jumps over lazy dogs while seven wizards brew strong tea by the old mill".split(),
         "de": "der schnelle braune fuchs springt über faule hunde während sieben zauberer starken tee kochen".split()}


def text(lang, n=60):
    return " ".join(random.choices(WORDS[lang], k=n))


ITEM = " ".join(f"question{i}" for i in range(40))
SHARED, OTHER = text("en"), text("de")


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "r", "f", 1) for i, t, lang in rows], COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(df, docs):
    assert df.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_languages(spark, folder):
    rows = [(i, text(lang), lang) for i in range(60) for lang in ("en", "de")]
    odd = [(900, None, "en"), (901, "", None), (902, "12 34 !", "en"), (903, "Съешь же ещё этих мягких булок " * 9, None),
           (None, text("en"), "en"), (1, text("de"), None)]
    docs = documents(spark, rows + odd)
    found = kept(pipeline.keep_known_languages(spark, docs, folder), docs)
    assert found == sorted([(i, t) for i, t, _ in rows + odd[4:]], key=repr)


def test_every_group_of_near_duplicates_keeps_one_row(spark, folder):
    # id 7 stands for two texts, and one of them copies document 1
    rows = [(1, SHARED, "en"), (7, SHARED, "en"), (7, OTHER, "de"), (8, OTHER.replace("a", "A"), None), (9, text("en"), "en"),
            (9, text("de"), "en"), (None, SHARED, None), (None, "no id", None), (10, None, None), (11, "", "en")]
    docs = documents(spark, rows)
    found = kept(pipeline.keep_one_of_near_duplicates(spark, docs, folder), docs)
    groups = [(t or "").lower() for _, t in found]
    assert sorted(groups) == sorted({(t or "").lower() for _, t, _ in rows})


def test_near_duplicates_are_linked_off_the_driver(spark, monkeypatch):
    from revsight.llm import fingerprints
    plans, components = [], fingerprints.connected_components

    def watched(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return components(links)

    monkeypatch.setattr(fingerprints, "connected_components", watched)
    docs = documents(spark, [(1, SHARED, "en"), (2, SHARED, "en"), (3, OTHER, "de")])
    assert {r.doc_id: r.component_id for r in fingerprints.near_duplicate_groups(docs).collect()} == {1: 1, 2: 1, 3: 3}
    assert len(plans) == 1 and "Broadcast" not in plans[0]


def test_benchmark_texts_go(spark, folder):
    docs = documents(spark, [(1, f"{text('en')} {ITEM} {text('en')}", "en"), (2, SHARED, "en"), (3, None, None), (4, "", None),
                             (None, SHARED, "en"), (5, ITEM[:60], "en"), (2, OTHER, "de")])
    found = kept(pipeline.drop_benchmark_texts(spark, docs, folder), docs)
    assert found == kept(docs.where("doc_id IS NULL OR doc_id <> 1"), docs)


def test_personal_data_is_redacted(spark, folder):
    docs = documents(spark, [(1, "mail jo@host.example.org now", "en"), (1, SHARED, "en"), (None, "ip 10.0.0.1", None),
                             (2, None, None), (3, "", None)])
    df = pipeline.redact_personal_data(spark, docs, folder)
    assert kept(df, docs) == sorted([(1, "mail [email] now"), (1, SHARED), (None, "ip [ip]"), (2, None), (3, "")], key=repr)
    assert all(r.n_chars == (len(r.text) if r.text is not None else None) for r in df.collect())


def test_stages_take_empty_tables(spark, folder):
    docs = documents(spark, [(1, "x", "en")]).limit(0)
    for _, stage in pipeline.STAGES[:-1]:
        assert kept(stage(spark, docs, folder), docs) == []


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_all_stages(spark, folder):
    rows = [(i, text(lang, 80), lang) for i in range(50) for lang in ("en", "de")]
    documents(spark, rows + [(990, ITEM, "en"), (991, rows[0][1], "en"), (992, None, None)]).write.parquet(
        f"{folder}/documents.parquet")
    sequences = pipeline.run(spark, folder).collect()
    packed = [i for s in sequences for i in s.doc_ids]
    # of document 991 and the one it copies, either stays
    assert sorted(i for i in packed if i not in (0, 991)) == sorted([*range(1, 50)] * 2)
    assert len(packed) == 100
    assert pipeline.pack_sequences(spark, documents(spark, rows).limit(0), folder).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
@pytest.mark.parametrize("blanks", [" " * 1_000_000, "\n" * 100_000 + " ", "\t 　" * 50_000 + "\n", " " * 99_999])
def test_very_long_white_space(blanks):
    import numpy as np
    from tokenizers import Tokenizer
    from revsight.llm.queries import vocabulary
    from revsight.llm.tokens import TextTokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = TextTokenizer(vocabulary())
    for some in (f"a{blanks}b", f"{blanks}!", f"12{blanks}", f"a{blanks}b  {blanks}'s"):
        assert np.frombuffer(tokens.encode(some), "<u4").tolist() == whole.encode(some, add_special_tokens=False).ids
