"""A three-way sentiment model trained on labelled reviews.

The model is linear: every known word and pair of neighbouring words of the
cleaned text adds its weight to each class. It is fitted by Spark and small
enough (``max_terms`` rows) to be kept as a table, from which a scoring stream
loads it.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.functions.labels import TRUTH_LABELS
from revsight.sources.lookups import collect_bounded

MAX_TERMS = 20_000
TEST_SHARE = 0.2
COMMON_TEXTS = 1000
SURE = 30.0  # logit of a class that is the only one seen in training


def text_terms(cleaned: str) -> Column:
    """Distinct words and neighbouring pairs of a cleaned text (words divided by one blank)."""
    return F.expr(f"element_at(transform(array(filter(split({cleaned}, ' '), x -> x <> '')), w -> array_distinct("
                  "concat(w, transform(slice(w, 2, size(w)), (x, i) -> concat(w[i], ' ', x))))), 1)")


def with_test_part(df: DataFrame, text: str = "text", share: float = TEST_SHARE, seed: int = 42) -> DataFrame:
    """Add ``part``: 'test' for about ``share`` of the rows, else 'train'. Rows
    with equal text are in the same part.

    Texts are dealt by their hash. The few that hold over a thousandth of the
    rows each would make the shares uneven; they are dealt first, largest first,
    and the others fill up the test part.
    """
    key = F.xxhash64(F.lit(seed), F.col(text))
    n = df.count()
    common = (df.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("rows"))
              .where(F.col("rows") > max(1.0, n / COMMON_TEXTS)).orderBy(F.col("rows").desc(), "key"))
    dealt = tested = 0
    in_test, in_train = [], []
    for row in collect_bounded(common, COMMON_TEXTS):
        dealt += row["rows"]
        if tested + row["rows"] <= share * dealt:
            tested += row["rows"]
            in_test.append(row["key"])
        else:
            in_train.append(row["key"])
    rest = min(1.0, (share * n - tested) / (n - dealt)) if n > dealt else 0.0
    steps = 1_000_000
    by_hash = F.pmod(F.xxhash64(F.lit("part"), key), F.lit(steps)) < int(rest * steps)
    test = F.when(key.isin(in_test), True).when(key.isin(in_train), False).otherwise(by_hash)
    return df.withColumn("part", F.when(test, "test").otherwise("train"))


def vectorizer(vocabulary: list[str], terms: str = "terms") -> PipelineModel:
    """Known terms of a text as a vector of length 1 in ``features``."""
    found = CountVectorizerModel.from_vocabulary(vocabulary or ["\u0000"], inputCol=terms, outputCol="_found")
    found.setBinary(True)
    return PipelineModel(stages=[found, Normalizer(p=2.0, inputCol="_found", outputCol="features")])


def frequent_terms(train: DataFrame, max_terms: int = MAX_TERMS, terms: str = "terms") -> list[str]:
    """The terms found in most texts, in two at least; ties by term."""
    counts = train.select(F.explode(terms).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    top = counts.where("n > 1").orderBy(F.col("n").desc(), "term").limit(max_terms)
    return [r["term"] for r in top.collect()]


def fit_sentiment(train: DataFrame, label: str = "class_id", regularisation: float = 0.002) -> LogisticRegressionModel:
    """Fit the terms' weights on ``features``. All classes count alike, however
    rare: a row's weight is the rows of the largest class over those of its own."""
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    if not counts:
        raise ValueError("there are no labelled reviews to train on")
    most = max(counts.values())
    weight = F.coalesce(*[F.when(F.col(label) == c, F.lit(most / n)) for c, n in counts.items()])
    data = train.select(F.col(label).cast("double").alias("label"), "features", weight.alias("weight"))
    return LogisticRegression(family="multinomial", weightCol="weight", regParam=regularisation,
                              standardization=False, maxIter=30).fit(data)


def predict_sentiment(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add ``class_id``, ``prediction`` (Negative, Neutral or Positive) and its probability ``confidence``."""
    names = F.array(*[F.lit(x) for x in TRUTH_LABELS])
    scored = model.setPredictionCol("_class").transform(df)
    return (scored.withColumn("class_id", F.col("_class").cast("int"))
            .withColumn("prediction", F.element_at(names, F.col("class_id") + 1))
            .withColumn("confidence", F.array_max(vector_to_array("probability")))
            .drop("_class", "_found", "rawPrediction", "probability"))


def model_table(spark: SparkSession, vocabulary: list[str], model: LogisticRegressionModel) -> DataFrame:
    """The model as rows ``term, weights``; the row without a term holds the classes' start values."""
    weights = np.zeros((len(TRUTH_LABELS), len(vocabulary)))
    start = np.full(len(TRUTH_LABELS), -SURE)  # for classes that training never saw
    seen = model.interceptVector.toArray()
    weights[:len(seen)] = model.coefficientMatrix.toArray()[:, :len(vocabulary)]
    start[:len(seen)] = np.clip(seen, -SURE, SURE)
    rows = [(None, start.tolist())] + [(t, w) for t, w in zip(vocabulary, weights.T.tolist())]
    return spark.createDataFrame(rows, "term string, weights array<double>")


class LinearTextModel:
    """Logits of cleaned texts, in the order negative, neutral, positive."""

    def __init__(self, start: np.ndarray, weights: dict):
        self.start = start
        self.weights = weights

    def __call__(self, texts: list) -> np.ndarray:
        out = np.tile(self.start, (len(texts), 1))
        for i, text in enumerate(texts):
            words = text.split()
            terms = {*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))}
            known = [self.weights[t] for t in sorted(terms) if t in self.weights]
            if known:
                out[i] += np.sum(known, axis=0) / len(known) ** 0.5
        return out


class TrainedModelLoader:
    """Picklable loader of a model written by ``model_table``."""

    def __init__(self, spark: SparkSession, path: str, max_terms: int = MAX_TERMS):
        rows = collect_bounded(spark.read.schema("term string, weights array<double>").parquet(path), max_terms + 1)
        self.weights = {r["term"]: np.array(r["weights"]) for r in rows}
        self.start = self.weights.pop(None)
        self.cache_key = ("trained-sentiment", path)

    def __call__(self) -> LinearTextModel:
        return LinearTextModel(self.start, self.weights)
