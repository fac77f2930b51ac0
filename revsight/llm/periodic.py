"""Stretches of a text that repeat themselves, such as a line copied ten times
in a row.

A square is a stretch of words followed at once by the same words. They are
caught while the text grows: once a block of 1, 2, 4, ... words is complete, it
waits for its next occurrence. Every appended word closes one suffix of each of
these lengths, which is compared with the two blocks that lie two to four block
lengths back. A match grows in both directions by whole blocks of halving length;
if it covers its own distance, it holds squares, and all squares of one period
that overlap form one run.

A text's words are appended together: each comparison is one step over all of
them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXTS_AT_ONCE = 256
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(RUN)),
                    ("collapsed", pa.binary())])


def block_names(words: np.ndarray) -> list[np.ndarray]:
    """For blocks of 1, 2, 4, ... words the number of the block that starts at
    each position; equal blocks have equal numbers. Ends before the length at
    which no block occurs twice."""
    names, size = [words], 1
    while len(names[-1]) > size:
        last = names[-1].astype(np.int64)
        found, longer = np.unique(last[:-size] * (last.max() + 1) + last[size:], return_inverse=True)
        if len(found) == len(longer):
            break
        names.append(longer.astype(np.int32))
        size *= 2
    return names


def _caught(names: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of blocks and of the suffixes that match them. Of neighbouring
    blocks that match at the same distance, the first is enough."""
    blocks, suffixes = [], []
    for level, name in enumerate(names):
        size = 1 << level
        here = np.arange(len(name))
        for back in (1, 2, 3) if size == 1 else (2, 3):
            block = (here // size - back) * size
            at, block = here[block >= 0], block[block >= 0]
            match = name[block] == name[at]
            at, block = at[match], block[match]
            first = (block < size) | (name[block - size] != name[at - size])
            blocks.append(block[first])
            suffixes.append(at[first])
    return np.concatenate(blocks), np.concatenate(suffixes)


def _grown(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, ahead: bool) -> np.ndarray:
    """How many words are equal from both positions on, or before both."""
    same = np.zeros(len(left), dtype=np.int64)
    for level in reversed(range(len(names))):
        size, name = 1 << level, names[level]
        a, b = (left + same, right + same) if ahead else (left - same - size, right - same - size)
        inside = (a >= 0) & (b < len(name))
        equal = name[np.where(inside, a, 0)] == name[np.where(inside, b, 0)]
        same += size * (inside & equal)
    return same


def find_runs(words: np.ndarray, shortest: int = 12) -> np.ndarray:
    """All runs of ``words`` (small non-negative numbers, equal for equal words)
    as rows (start, length, period), by start and then period.

    A run is a stretch that repeats itself with its smallest period, at least
    twice and over ``shortest`` words or more, and that no neighbour prolongs.
    """
    none = np.zeros((0, 3), dtype=np.int64)
    names = block_names(words) if len(words) else []
    if 1 << len(names) <= shortest // 2:  # no stretch of half that length occurs twice
        return none
    block, suffix = _caught(names)
    period = suffix - block
    before, after = _grown(names, block, suffix, False), _grown(names, block, suffix, True)
    start, length = block - before, before + after + period
    is_run = length >= np.maximum(2 * period, shortest)
    runs = np.stack([start, length, period], axis=1)[is_run]
    # a run also repeats itself at multiples of its period
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats, joined by one space."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def _finder(shortest: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                n_words, found, collapsed = [], [], []
                for text in some.column("text").to_pylist():
                    words = (text or b"").split()
                    known: dict[bytes, int] = {}
                    numbers = np.fromiter(map(known.setdefault, words, count()), np.int64, len(words))
                    runs = find_runs(numbers, shortest)
                    n_words.append(len(words))
                    found.append(runs)
                    collapsed.append(_without_repeats(words, runs))
                flat = np.concatenate(found)
                ends = np.cumsum([0] + [len(runs) for runs in found])
                runs = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(RUN))
                yield pa.record_batch([some.column("doc_id"), pa.array(n_words, pa.int64()),
                                       pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
                                       pa.array(collapsed, pa.binary())], schema=RESULT)

    return find


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Find the runs of words in each text of ``docs`` (``doc_id, text``; other
    columns are ignored).

    Words are separated by ASCII white space and numbered from 0. Returns
    ``doc_id, n_words, runs`` (start, length and period, see ``find_runs``) and
    ``collapsed``: the text's words, joined by one space, without those that a run
    contains after its first period. A null text counts as an empty one, and
    every row is a text of its own, also with a null or repeated id. Texts are
    judged one by one, without a shuffle; a text of n words takes n log n steps.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(_finder(shortest), "doc_id long, n_words long, runs array<struct<start:long,length:long,"
                                                "period:long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))
