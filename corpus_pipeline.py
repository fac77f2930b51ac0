"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that its predecessor kept. All but the last
return documents with the columns they came with; the last returns sequences of
token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm.contamination import benchmark_passages
from revsight.llm.fingerprints import near_duplicate_groups
from revsight.llm.language import fit_language_models, predicted_language
from revsight.llm.packing import packed_pieces, packed_sequences
from revsight.llm.personal_data import fit_span_model, personal_spans, redacted
from revsight.llm.queries import table, vocabulary
from revsight.llm.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those that fit none of the languages
    that the documents are labelled with."""
    rejected = predicted_language(F.col("text"), fit_language_models(docs))["rejected"]
    return docs.where(~rejected)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Every row counts as a
    document of its own, whatever its id, so that each group keeps one row."""
    rows = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"), words_per_shingle=4, max_bits=4)
    others = staged(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row")), "near-duplicates")
    return rows.join(others, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, exactly or nearly."""
    found = staged(benchmark_passages(docs, table(spark, folder, "benchmark")).select("doc_id").distinct(),
                   "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets; ``n_chars`` follows."""
    found = personal_spans(docs, fit_span_model(docs))
    clean = found.withColumn("text", redacted(F.col("text"), F.concat("rules", "added"))).select(*docs.columns)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024."""
    return packed_sequences(packed_pieces(docs, vocabulary(), length=1024))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name}")
    return docs
