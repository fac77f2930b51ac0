"""Passages of benchmark items in training texts.

A text is contaminated where a stretch of it, as long as an item, shares most
of the item's five-word shingles. Stretches are taken where an item's shingles
occur, are compared with the items by 64-bit fingerprints of their words, and
the shingles of close pairs are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsight.llm.staging import staged

SHINGLE = 5


def words_of(text: Column) -> Column:
    """Lower-case words, separated by ASCII white space."""
    text = F.lower(F.coalesce(text, F.lit("")))
    for mark in "\t\n\r\x0b\x0c":
        text = F.replace(text, F.lit(mark), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")  # a single blank splits without a regular expression


def shingles(words: str, step: int = 1) -> Column:
    """Hashes of every ``step``-th run of five words in the column ``words``."""
    run = ", ".join(f"get({words}, i + {k})" for k in range(SHINGLE))
    return F.expr(f"CASE WHEN size({words}) >= {SHINGLE} THEN transform("
                  f"sequence(0, size({words}) - {SHINGLE}, {step}), i -> xxhash64({run})) ELSE array() END")


def word_fingerprint(words: str) -> Column:
    """64 bits, each set if over half of the words' hashes have it."""
    hashes = f"transform({words}, w -> xxhash64(w))"
    bit = "aggregate(h, 0, (n, x) -> n + CAST(getbit(x, b) AS INT)) * 2 > size(h)"
    return F.expr(f"element_at(transform(array({hashes}), h -> aggregate(sequence(0, 63), 0L, "
                  f"(f, b) -> IF({bit}, f | shiftleft(1L, b), f))), 1)")


def allowed_misses(count: int, similarity: float) -> int:
    """How many of ``count`` shingles a window of as many may lack."""
    return int(count - 2 * similarity * count / (1 + similarity) + 1e-9)


def _step(sizes: list[int], similarity: float) -> int:
    """The widest spacing of shingles that still meets one of every passage:
    more of them fall into the passage than it may lack."""
    step = 1
    while all(size // (step + 1) > allowed_misses(size, similarity) for size in sizes):
        step += 1
    return step


def _shared(a: str, b: str) -> Column:
    """Shared shingles over all shingles, each as often as it occurs."""
    common = (f"aggregate(array_distinct({a}), 0, (n, x) -> n + least("
              f"size(filter({a}, y -> y = x)), size(filter({b}, y -> y = x))))")
    return F.expr(f"element_at(transform(array({common}), c -> c / (size({a}) + size({b}) - c)), 1)")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                       radius: int = 21) -> DataFrame:
    """Where texts of ``docs`` (``doc_id, text``) hold items of ``benchmark``
    (``item_id, text``); other columns are ignored.

    Returns one row per text and item, ``doc_id, item_id, similarity, start,
    n_words``: the most similar window of the item's length, by its first word's
    place in the text (from 0), the earliest of equally similar ones. Windows
    count from ``similarity`` on (weighted Jaccard of five-word shingles) if their
    word fingerprints differ in at most ``radius`` bits; at the default that lost
    none of 40,000 simulated windows that barely reach 0.8, with words replaced or
    missing at the edges.

    Items with fewer than five words have no shingle and match nothing, and so
    do null texts. Repeated rows and items give one row per pair of ids.
    """
    items = staged(benchmark.select("item_id", words_of(F.col("text")).alias("words"))
                   .where(F.size("words") >= SHINGLE)
                   .withColumn("shingles", shingles("words"))
                   .withColumn("print", word_fingerprint("words")), "benchmark-items")
    sizes = [r[0] for r in items.select(F.size("shingles")).distinct().collect()]  # at most one per length
    suspects = staged(_holding_any(docs, items, _step(sizes, similarity) if sizes else 1), "suspect-texts")

    # each shingle that a text shares with an item says where the item would begin
    row = suspects.select("row", F.size("words").alias("length"), F.posexplode(shingles("words")).alias("at", "hash"))
    known = (items.select(F.size("words").alias("n_words"), F.posexplode("shingles").alias("offset", "hash"))
             .distinct())
    starts = (row.join(known, "hash").where(
        f"length - {SHINGLE - 1} >= {similarity} * (n_words - {SHINGLE - 1})")
              .select("row", "n_words", F.expr("greatest(0, least(at - offset, length - n_words))").alias("start"))
              .distinct().groupBy("row").agg(F.collect_list(F.struct("start", "n_words")).alias("windows")))
    windows = (suspects.join(starts, "row")
               .select("doc_id", F.explode(F.expr(
                   "transform(windows, w -> named_struct('start', w.start, 'n_words', w.n_words, "
                   "'part', slice(words, w.start + 1, w.n_words)))")).alias("w"))
               .select("doc_id", "w.*").withColumn("print", word_fingerprint("part"))
               .withColumn("shingles", shingles("part")))

    # radius + 1 blocks: fingerprints within the radius agree in one at least
    edges = [round(i * 64 / (radius + 1)) for i in range(radius + 2)]
    cut = [(a, (1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]
    blocks = F.expr("array(" + ", ".join(f"shiftrightunsigned(print, {a}) & {mask}L" for a, mask in cut) + ")")
    first = "CASE " + " ".join(f"WHEN shiftrightunsigned(w.print ^ i.print, {a}) & {mask}L = 0 THEN {k}"
                               for k, (a, mask) in enumerate(cut)) + " END"
    left = windows.select("*", F.posexplode(blocks).alias("block", "bits")).drop("part").alias("w")
    right = (items.select("item_id", F.size("words").alias("n_words"), "shingles", "print",
                          F.posexplode(blocks).alias("block", "bits")).alias("i"))
    close = left.join(right, F.expr(
        "w.n_words = i.n_words AND w.block = i.block AND w.bits = i.bits "
        f"AND bit_count(w.print ^ i.print) <= {radius} AND w.block = {first}"))
    return (close.select("doc_id", "item_id", "w.start", (F.size("w.shingles") + SHINGLE - 1).alias("n_words"),
                         _shared("w.shingles", "i.shingles").alias("similarity"))
            .where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("early"), "n_words")).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.early")).alias("start"), "best.n_words"))


def _holding_any(docs: DataFrame, items: DataFrame, step: int) -> DataFrame:
    """The texts, as words, of which any ``step``-th shingle is one of an item's.

    Texts meet the items' shingles in a join, which Spark broadcasts while these
    are few. Only the found texts' hashes come out of it, and the texts are picked
    by them; another text with the same hash is merely compared in vain.
    """
    key = F.xxhash64("doc_id", "text").alias("key")
    known = staged(items.select(F.explode("shingles").alias("hash")).distinct(), "benchmark-shingles")
    found = (docs.select(key, words_of(F.col("text")).alias("words"))
             .select("key", F.explode(shingles("words", step)).alias("hash"))
             .join(known, "hash").select("key").distinct())
    return (docs.select("doc_id", "text", key).join(staged(found, "suspect-keys"), "key", "left_semi")
            .select("doc_id", words_of(F.col("text")).alias("words"))
            .withColumn("row", F.monotonically_increasing_id()))
