"""Phrases whose words stand together far more often than their counts suggest.

Words are counted first. Those that occur too rarely for any phrase to report end a
window just as punctuation does; the others get numbers. Only the longest windows of
numbers are exchanged: one for every word, padded from where it ends. Each shorter phrase
begins some of them, and all windows that begin with the same two words meet in one
task, so that their sums need no further exchange.

Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsight.llm.staging import staged

# what ends a piece of text; phrases don't reach across
BREAKS = b".,;:!?\n\x0b\x0c\r"
END = b"\xff"  # no byte of UTF-8 text
TO_PIECES = bytes.maketrans(BREAKS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", END * len(BREAKS) + b"abcdefghijklmnopqrstuvwxyz")
WORDS_AT_ONCE = 1_000_000
ROWS_AT_ONCE = 50_000
NUMBER_BITS = 31
SCALE = 1_000_000
PARTS = 256


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, dict[bytes, int]], np.ndarray]]:
    """For some texts at a time a place for each word of each language, and the
    places of all words in order; 0 where a piece of text has ended."""
    def fresh() -> tuple:
        place = count(1).__next__
        return defaultdict(lambda: defaultdict(place, {END: 0})), []

    (langs, texts), held = fresh(), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            found = [END, *(text.as_py() or b"").translate(TO_PIECES).replace(END, b" " + END + b" ").split()]
            texts.append(np.fromiter(map(langs[lang].__getitem__, found), np.int64, len(found)))
            held += len(found)
            if held >= WORDS_AT_ONCE:
                yield langs, np.concatenate(texts)
                (langs, texts), held = fresh(), 0
    if texts:
        yield langs, np.concatenate(texts)


def _hashes(lang: str, words: dict[bytes, int]) -> np.ndarray:
    seed = xxhash.xxh3_64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words), np.uint64, len(words)).view(np.int64)


def _places(words: dict[bytes, int]) -> np.ndarray:
    return np.fromiter(words.values(), np.int64, len(words))


def _batches(columns: dict[str, np.ndarray | pa.Array]) -> Iterator[pa.RecordBatch]:
    yield from pa.table(columns).to_batches(max_chunksize=ROWS_AT_ONCE)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The row of ``END`` counts all words of the language."""
    for langs, places in _texts(batches):
        times = np.bincount(places)
        for lang, words in langs.items():
            n = times[_places(words)]
            n[0] = n[1:].sum()
            yield from _batches({"lang": pa.repeat(lang, len(n)), "word": pa.array(words, pa.binary()),
                                 "hash": _hashes(lang, words), "n": n})


def _number_words(known: np.ndarray):
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = np.searchsorted(known, batch.column("hash").to_numpy()) + 1
            yield pa.record_batch([pa.array(numbers), batch.column("lang"), batch.column("word")], ["number", "lang", "word"])

    return number


def _count_windows(known: np.ndarray, longest: int):
    """How often each window of two words or more occurs: ``pair`` holds the numbers
    of its first two words, ``word2`` and so on those of the others."""
    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, places in _texts(batches):
            numbers = np.zeros(sum(map(len, langs.values())) + 1, dtype=np.int64)
            for lang, words in langs.items():
                hashes = _hashes(lang, words)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                numbers[_places(words)] = np.where(known[at] == hashes, at + 1, 0)
            numbers[0] = 0
            leads = [numbers[places]]
            for i in range(1, longest):
                leads.append(np.where(leads[-1] > 0, np.append(leads[0][i:], [0] * i)[:len(places)], 0))
            leads = [lead[leads[1] > 0] for lead in leads]
            key, size = leads[0], len(known) + 1
            for lead in leads[1:]:
                if size * (len(known) + 1) >= 1 << 62:
                    size, key = len(key), np.unique(key, return_inverse=True)[1]
                key, size = key * (len(known) + 1) + lead, size * (len(known) + 1)
            _, first, times = np.unique(key, return_index=True, return_counts=True)
            yield from _batches({"pair": leads[0][first] << NUMBER_BITS | leads[1][first],
                                 **{f"word{i}": leads[i][first].astype(np.int32) for i in range(2, longest)}, "n": times})

    return count_windows


def phrase_counts(docs: DataFrame, longest: int = 3, min_count: int = 10) -> DataFrame:
    """``lang, words, count``: how often each phrase of up to ``longest`` words
    occurs, where that is ``min_count`` times or more. The row without words
    counts all words of the language."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    total = F.col("word") == F.lit(END)
    words = staged(texts.mapInArrow(_count_words, "lang string, word binary, hash long, n long")
                   .groupBy("lang", "word", "hash").agg(F.sum("n").alias("count"))
                   .where(total | (F.col("count") >= min_count)), "frequent-words")
    text = F.when(~total, F.col("word").cast("string"))
    single = words.select("lang", F.array_compact(F.array(text)).alias("words"), "count")
    frequent = words.where(~total)
    known = np.unique(frequent.select("hash").toArrow()["hash"].to_numpy())
    if not len(known):
        return single

    others = [f"word{i}" for i in range(2, longest)]
    windows = (texts.mapInArrow(_count_windows(known, longest), "pair long, " + "".join(f"{x} int, " for x in others) + "n long")
               .repartition("pair").groupBy("pair", *others).agg(F.sum("n").alias("count")))
    found = windows.where(F.col("count") >= min_count)
    for size in range(2, longest):
        found = found.unionByName(windows.groupBy("pair", *others[:size - 2]).agg(F.sum("count").alias("count"))
                                  .where(F.col("count") >= min_count), allowMissingColumns=True)
    # padded windows go after they are written: left out before, they would make Spark exchange the windows of each size anew
    found = staged(found, "frequent-windows").where(" AND ".join(["true", *(f"coalesce({x}, 1) > 0" for x in others)]))
    phrases = found.withColumns({"word0": F.shiftright("pair", NUMBER_BITS),
                                 "word1": F.col("pair").bitwiseAND(F.lit((1 << NUMBER_BITS) - 1))})
    texts_of = frequent.mapInArrow(_number_words(known), "number long, lang string, word binary")
    for i in range(longest):
        text = texts_of.select(F.col("number").alias(f"word{i}"), F.col("word").cast("string").alias(f"text{i}"),
                               *(["lang"] if i == 0 else []))
        phrases = phrases.join(text, f"word{i}", "left")
    return single.unionByName(phrases.select(
        "lang", F.array_compact(F.array(*(f"text{i}" for i in range(longest)))).alias("words"), "count"))


def _parts(words: Column, shortest: int, longest: int) -> Column:
    """All phrases of ``shortest`` to under ``longest`` words that lie in a longer one."""
    def of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
        return F.filter(F.transform(starts, lambda at: F.slice(words, at, F.lit(size))),
                        lambda part: F.size(part) < F.size(words))

    return F.flatten(F.array(*(of(size) for size in range(shortest, max(longest, shortest + 1)))))


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, top: int = 2000,
                 inner_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how tightly their words hold together.

    ``docs`` has ``lang`` and ``text``; other columns are ignored, a null language
    counts as ``und`` and a null text as empty. Words are cut at blanks and tabs,
    compared with A-Z in lower case, and don't reach over punctuation or line ends.
    A phrase of two to ``longest`` words that occurs a >= ``min_count`` times is cut
    in two in every way; its score is the lowest a * a / (l * r), in millionths,
    where l and r count its parts. A phrase is left out if a longer one around it
    occurs at least ``inner_percent`` percent as often. Returns ``lang, rank, phrase,
    a, l, r, n, score``, where n counts the language's words. Ties go to the more
    frequent phrase, then to the one that sorts first.
    """
    counts = staged(phrase_counts(docs, longest, min_count), "phrase-counts")
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("count", "a")

    around = (phrases.where(F.size("words") > 2)
              .select("lang", F.explode(_parts(F.col("words"), 2, longest)).alias("words"), "a")
              .groupBy("lang", "words").agg(F.max("a").alias("longer")))
    free = (phrases.join(around, ["lang", "words"], "left")
            .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * inner_percent)))

    cuts = free.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("first"),
        F.slice("words", F.col("k") + 1, F.size("words")).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("words").alias(part), F.col("count").alias(name)), ["lang", part])
    a, l, r = (F.col(name).cast("decimal(19,0)") for name in "alr")
    scored = cuts.withColumn("above", a * a * SCALE).withColumn("below", l * r).select(
        "lang", "words", "a", F.struct(F.expr("above div below").alias("score"), "k", "l", "r").alias("cut"))
    lowest = scored.groupBy("lang", "words").agg(F.first("a").alias("a"), F.min("cut").alias("cut")).select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")

    # the best of every part of a language first: no task sorts a whole language
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    best = lowest.withColumn("part", part)
    for keys in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    total = counts.where(F.size("words") == 0).select("lang", F.col("count").alias("n"))
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
