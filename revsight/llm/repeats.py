"""Passages that occur more than once in a corpus, exactly and to the byte.

Every string of ``length`` bytes that also starts elsewhere is to go. Comparing
all suffixes of a corpus would shuffle it many times over, so suffixes start at
anchors only: in each such string, the 64 bytes with the smallest hash. Equal
strings have equal anchors at equal places, hence

1. each text lists its anchors and, around each, the segment that holds all
   strings with this anchor; anchors that are unique in the corpus are done with;
2. segments that occur twice as a whole are repeated as a whole;
3. the different segments of an anchor are sorted as suffixes, forwards and
   backwards from the anchor, and the common prefixes say which strings they share.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsight.llm.staging import staged
from revsight.llm.suffixes import BlindTrie, tied_groups

ANCHOR = 64
STARTS_AT_ONCE = 1 << 17
PLACE_BITS = np.uint64((1 << 20) - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)
SEGMENTS_PER_GROUP = 20_000
SEGMENTS_AT_ONCE = 20_000


def rolling_hashes(data: bytes) -> np.ndarray:
    """A hash of the 64 bytes from each position on."""
    h = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)) * MIX
    h ^= h >> np.uint64(29)
    for size in (8, 16, 32):
        h = h[:-size] * MIX + h[size:]
    h ^= h >> np.uint64(32)
    h *= MIX
    return h ^ (h >> np.uint64(29))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def anchored_segments(data: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """``(anchor hash, start, left, size)`` of each anchor's segment; the anchor
    lies ``left`` bytes after its start. Of equal hashes in a string the first is
    the anchor."""
    for first in range(0, len(data) - length + 1, STARTS_AT_ONCE):
        part = data[first:first + STARTS_AT_ONCE + length - 1]
        hashes = rolling_hashes(part)
        ordered = (hashes & ~PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        places = (_sliding_minimum(ordered, length - ANCHOR + 1) & PLACE_BITS).astype(np.int64)
        starts = np.concatenate([[0], np.flatnonzero(places[1:] != places[:-1]) + 1])
        ends = np.concatenate([starts[1:], [len(places)]])  # one past the last string's start
        anchors = places[starts]
        yield from zip(hashes[anchors].view(np.int64).tolist(), (starts + first).tolist(),
                       (anchors - starts).tolist(), (ends - starts + length - 1).tolist())


SEGMENT_FIELDS = [("doc_id", pa.int64()), ("print", pa.int64()), ("anchor", pa.int64()), ("kind", pa.int64()),
                  ("n", pa.int64()), ("start", pa.int64()), ("left", pa.int32()), ("size", pa.int32())]


def _segments(length: int):
    """Rows of ``SEGMENT_FIELDS``; ``kind`` is a hash of the segment's bytes and
    its anchor's place. A kind that a text repeats gives one row with its number;
    where it occurs is certain to go and follows without an anchor."""
    def list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, mark, data in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "print", "text"))):
                kinds: dict[tuple[int, int], list] = {}
                for anchor, start, left, size in anchored_segments(data or b"", length):
                    kind = xxhash.xxh3_64_intdigest(data[start:start + size], left) - (1 << 63)
                    known = kinds.get((anchor, kind))
                    if known is None:
                        kinds[anchor, kind] = [1, start, left, size, start, start + size]
                        continue
                    known[0] += 1
                    if start > known[5]:  # else the repeat goes on
                        rows.append((doc_id, mark, None, None, 0, known[4], 0, known[5] - known[4]))
                        known[4] = start
                    known[5] = start + size
                for (anchor, kind), (n, start, left, size, since, until) in kinds.items():
                    rows.append((doc_id, mark, anchor, kind, n, start, left, size))
                    if n > 1:
                        rows.append((doc_id, mark, None, None, 0, since, 0, until - since))
                if len(rows) > SEGMENTS_AT_ONCE:
                    yield _batch(rows, SEGMENT_FIELDS)
                    rows = []
            yield _batch(rows, SEGMENT_FIELDS)

    return list_segments


def _batch(rows: list[tuple], fields: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.record_batch([pa.array(c, type=t) for c, (_, t) in zip(columns, fields)], names=[n for n, _ in fields])


def shared_strings(lefts: list[bytes], rights: list[bytes], length: int) -> dict[int, tuple[int, int]]:
    """For segments cut at their anchors: which share strings of ``length``
    bytes with another of the same anchor, and how far before the anchor the
    latest and the earliest of these strings start."""
    found: dict[int, list[int]] = defaultdict(lambda: [length, -1])
    for group in tied_groups(rights, ANCHOR):
        if len(group) < 2:
            continue
        for depth, rows in BlindTrie(rights, group).shared_prefixes():
            before = length - min(depth, length)  # what is left of the string lies before the anchor
            for i in _equal(rows, lambda i: lefts[i][len(lefts[i]) - before:] if len(lefts[i]) >= before else None):
                found[i][0] = min(found[i][0], before)
        backwards = {i: lefts[i][::-1] for i in group}
        for before, rows in BlindTrie(backwards, group).shared_prefixes():
            after = length - before
            for i in _equal(rows, lambda i: rights[i][:after] if len(rights[i]) >= after else None):
                found[i][1] = max(found[i][1], before)
    return {i: (low, high) for i, (low, high) in found.items()}


def _equal(rows: list[int], key) -> Iterator[int]:
    """Those of ``rows`` whose key another one has too."""
    groups: dict[bytes, list[int]] = defaultdict(list)
    for i in rows:
        if (k := key(i)) is not None:
            groups[k].append(i)
    for group in groups.values():
        if len(group) > 1:
            yield from group


VERDICT_FIELDS = [("anchor", pa.int64()), ("kind", pa.int64()), ("low", pa.int32()), ("high", pa.int32())]


def _sort_suffixes(length: int):
    """Reads segments ordered by anchor and judges them some thousand at a time."""
    def judge(rows: list[tuple]) -> pa.RecordBatch:
        found = shared_strings([r[2] for r in rows], [r[3] for r in rows], length)
        return _batch([(*rows[i][:2], low, high) for i, (low, high) in found.items()], VERDICT_FIELDS)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "kind", "before", "after"))):
                if len(held) >= SEGMENTS_AT_ONCE and held[-1][0] != row[0]:
                    yield judge(held)
                    held = []
                held.append(row)
        yield judge(held)

    return sort


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [("anchor", pa.int64()), ("kind", pa.int64()), ("many", pa.bool_()), ("before", pa.binary()),
              ("after", pa.binary())]
    for batch in batches:
        for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
            data = text.as_py()
            yield _batch([(w["anchor"], w["kind"], w["many"], data[w["start"]:w["start"] + w["left"]],
                           data[w["start"] + w["left"]:w["start"] + w["size"]]) for w in wanted], fields)


def _single_strings(length: int):
    """Every string of the segments: its place before the anchor and its hash."""
    fields = [("anchor", pa.int64()), ("kind", pa.int64()), ("before", pa.int32()), ("string", pa.int64())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, kind, left, right in zip(*(batch.column(c).to_pylist()
                                                   for c in ("anchor", "kind", "before", "after"))):
                data = left + right
                yield _batch([(anchor, kind, len(left) - at, xxhash.xxh3_64_intdigest(data[at:at + length]) - (1 << 63))
                              for at in range(len(data) - length + 1)], fields)

    return cut


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, print, spans``: for each text with repeats the stretches
    (``start, end`` in bytes, in any order, overlapping) that strings of
    ``length`` bytes cover which also start elsewhere. ``docs`` has ``doc_id``,
    ``text`` as binary and ``print``, a hash of the text."""
    segments = staged(docs.select("doc_id", "print", "text").mapInArrow(
        _segments(length), "doc_id long, print long, anchor long, kind long, n long, start long, left int, size int"),
        "text-segments")
    anchored = segments.where("anchor IS NOT NULL")
    kinds = staged(anchored.groupBy("anchor", "kind").agg(
        F.sum("n").alias("n"), F.min(F.struct("doc_id", "print", "start", "left", "size")).alias("one")),
        "segment-kinds")
    rivals = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    wanted = (kinds.join(rivals, "anchor")
              .groupBy(F.col("one.doc_id").alias("id"), F.col("one.print").alias("mark"))
              .agg(F.collect_list(F.struct("anchor", "kind", (F.col("kinds") > SEGMENTS_PER_GROUP).alias("many"),
                                           "one.start", "one.left", "one.size")).alias("wanted")))
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("print") == F.col("mark")))
    cut = staged(texts.select("text", "wanted").mapInArrow(
        _cut_segments, "anchor long, kind long, many boolean, before binary, after binary"), "contested-segments")
    sort = (cut.where("NOT many").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_sort_suffixes(length), "anchor long, kind long, low int, high int"))
    # anchors with very many segments: their strings are counted one by one, by any number of tasks
    strings = cut.where("many").mapInArrow(_single_strings(length), "anchor long, kind long, before int, string long")
    same = ["anchor", "before", "string"]
    count = (strings.join(strings.groupBy(*same).agg(F.count(F.lit(1)).alias("times")).where("times > 1"), same)
             .groupBy("anchor", "kind").agg(F.min("before").alias("low"), F.max("before").alias("high")))
    whole = kinds.where("n > 1").select("anchor", "kind", F.lit(None).cast("int").alias("low"),
                                        F.lit(None).cast("int").alias("high"))
    partly = sort.unionByName(count).join(kinds.where("n = 1").select("anchor", "kind"), ["anchor", "kind"])
    judged = anchored.join(whole.unionByName(partly), ["anchor", "kind"])
    start = F.when(F.col("high").isNull(), F.col("start")).otherwise(F.expr("start + left - high"))
    end = F.when(F.col("low").isNull(), F.expr("start + size")).otherwise(F.expr(f"start + left - low + {length}"))
    certain = segments.where("anchor IS NULL").select("doc_id", "print", "start", F.expr("start + size").alias("end"))
    return (judged.select("doc_id", "print", start.alias("start"), end.alias("end")).unionByName(certain)
            .groupBy("doc_id", "print").agg(F.collect_set(F.struct("start", "end")).alias("spans")))


def merged_runs(spans: Column) -> Column:
    """Maximal runs of overlapping or touching ``(start, end)``, by start."""
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def add(runs: Column, span: Column) -> Column:
        last = F.try_element_at(runs, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] >= span["start"],
                      F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(joined))).otherwise(
            F.concat(runs, F.array(span)))

    return F.aggregate(F.array_sort(spans), empty, add)


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Take out of each text all bytes of strings of ``length`` bytes that also
    start anywhere else in ``docs`` (``doc_id, text``; other columns are ignored).

    Returns ``doc_id, n_bytes, runs`` (the removed stretches, ``start, end`` in
    bytes of UTF-8) and ``kept`` (the other bytes, binary). Strings are judged on
    the texts as given and never cross them; the first occurrence goes like all
    others. A null text counts as empty, a repeated row repeats its text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.cast("binary").alias("text"), F.xxhash64(text).alias("print"))
    spans = (repeated_spans(rows, length)
             .select(F.col("doc_id").alias("id"), F.col("print").alias("mark"), merged_runs(F.col("spans")).alias("runs")))
    found = rows.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("print") == F.col("mark")), "left")
    # the bytes before each run and after the last, as hexadecimal digits
    rest = F.expr("""concat(
        array_join(transform(runs, (r, i) -> hex(substring(text,
            int(IF(i = 0, 0, get(runs, i - 1).end) + 1), int(r.start - IF(i = 0, 0, get(runs, i - 1).end))))), ''),
        hex(substring(text, int(element_at(runs, -1).end + 1))))""")
    return found.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("runs", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("runs"),
        F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.unhex(rest)).alias("kept"))
