"""Ready-made runs over a folder of tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm import personal_data as pii
from revsight.llm.chat import chat_texts
from revsight.llm.collocations import collocations
from revsight.llm.contamination import benchmark_passages
from revsight.llm.credentials import ACCESS, ASSIGN, HEX, find_secrets
from revsight.llm.fingerprints import near_duplicate_groups
from revsight.llm.interleave import interleaved_shards
from revsight.llm.language import fit_language_models, held_out, predicted_language
from revsight.llm.neighbours import nearest_vectors
from revsight.llm.packing import packed_pieces
from revsight.llm.periodic import periodic_runs
from revsight.llm.repeats import without_repeats
from revsight.llm.tokenfiles import read_token_files, train_dictionary, write_token_files
from revsight.session import run_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
WORDS_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(folder: str | None = None) -> bytes:
    """The byte-level vocabulary in ``folder``, by default that of the
    environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents: fingerprints of four-word shingles that
    differ in at most four bits."""
    return near_duplicate_groups(table(spark, folder, "documents"), words_per_shingle=4, max_bits=4)


def chat_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Render the longest form of each logged conversation as training text."""
    return chat_texts(table(spark, folder, "conversations"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the documents into eight shards with the same mixture of sources
    and equal row counts; sizes are bytes of text plus one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return interleaved_shards(rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document: counts per kind, a digest of what
    the rules found and the list of all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = pii.personal_spans(docs, pii.fit_span_model(docs)).select("doc_id", "rules", "added")
    place = F.create_map(*(x for i, k in enumerate(pii.KINDS) for x in (F.lit(k), F.lit(i))))
    every = F.array_sort(F.transform(F.concat("rules", "added"), lambda s: F.struct(
        place[s["kind"]].alias("place"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", *(_number_of("rules", kind) for kind in pii.KINDS),
                        F.sha2(span_list(F.col("rules")), 256).alias("base_sha256"), span_list(every).alias("spans"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items that documents hold, exactly or nearly."""
    return benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in every document: counts per kind, a digest of those that
    show by their form, and the list of all spans, linked weak parts included."""
    found = find_secrets(table(spark, folder, "documents"))
    every = F.array_sort(F.concat("strong", "linked"), lambda a, b: (
        F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(0)))
    return found.select("doc_id", *(_number_of("strong", kind) for kind in (ASSIGN, ACCESS, HEX)),
                        F.sha2(span_list(F.col("strong")), 256).alias("base_sha256"), span_list(every).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Tell every document's language; a fifth of the documents is held out of
    the training to test the models on."""
    docs = table(spark, folder, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    models = fit_language_models(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", predicted_language(F.col("text"), models).alias("found")).select(
        "doc_id", "held_out", "found.*")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1024."""
    return packed_pieces(table(spark, folder, "documents"), vocabulary(), length=1024, keep_ids=False)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return (nearest_vectors(vectors, vectors.where("id % 100 = 0"), k=10)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every passage of 400 bytes or more that occurs twice: how much of
    each document went, and a digest of what is left."""
    removed = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return without_repeats(table(spark, folder, "documents"), length=400).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("runs").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Find what repeats itself in each text: the number of runs, the longest one,
    and digests of all runs and of the text without the repeats."""
    found = periodic_runs(docs).select("*", F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))).alias("best"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of two and three words in each language."""
    return collocations(table(spark, folder, "documents"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary files and read them back:
    where each document starts, its length and a checksum of its ids."""
    docs, target = table(spark, folder, "documents"), run_folder(spark, "token-files")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], WORDS_FILE), encoding="utf-8") as file:
        definition = file.read()
    dictionary = train_dictionary(docs, definition, END_OF_DOCUMENT)
    write_token_files(docs, target, definition, END_OF_DOCUMENT, dictionary)
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
