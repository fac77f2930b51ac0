"""Training sequences of fixed length, packed from tokenized texts.

Every partition is packed on its own in one pass: a text fills whole sequences
first, and what is left of it goes to the open sequence with the least room
that still takes it. Only a fixed number of sequences are open; when none has
room, the fullest is closed. The few that are open at the end of the partitions
are merged among themselves.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.llm.staging import staged
from revsight.llm.tokens import TextTokenizer

END_OF_TEXT = 0
TEXTS_AT_ONCE = 256
LEFTOVERS_PER_TASK = 20_000
FIELDS = {"doc_id": "long", "start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long",
          "sequence_id": "long", "offset": "long", "open": "boolean"}
ARROW = {"long": pa.int64(), "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32())}


class OpenSequences:
    """A bounded set of sequences that still have room, ordered by their room."""

    def __init__(self, length: int, limit: int, first_id: int):
        self.length, self.limit, self.next_id = length, limit, first_id
        self.rooms: list[tuple[int, int]] = []  # (room, sequence), ascending

    def place(self, size: int) -> tuple[int, int, int | None]:
        """Best fit for ``size`` tokens: the sequence, the offset in it, and the
        sequence that is closed to make way for a new one, if any."""
        closed = None
        at = bisect_left(self.rooms, (size, -1))
        if at < len(self.rooms):
            room, sequence = self.rooms.pop(at)
        else:
            if len(self.rooms) >= self.limit:
                closed = self.rooms.pop(0)[1]
            room, sequence = self.length, self.new()
        insort(self.rooms, (room - size, sequence))
        return sequence, self.length - room, closed

    def new(self) -> int:
        self.next_id += 1
        return self.next_id - 1


def _packer(vocabulary: bytes, length: int, limit: int, keep_ids: bool):
    schema = pa.schema([(name, ARROW[kind]) for name, kind in FIELDS.items()]
                       + ([("ids", ARROW["array<int>"])] if keep_ids else []))

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(schema)
        return pa.record_batch([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = TextTokenizer(vocabulary)
        sequences = OpenSequences(length, limit, TaskContext.get().partitionId() << 40)
        held: dict[int, list[tuple]] = {}  # the pieces of open sequences
        end = np.array([END_OF_TEXT], dtype="<u4").tobytes()

        def piece(doc_id, tokens: bytes, start: int, size: int, sequence: int, offset: int) -> tuple:
            part = tokens[4 * start:4 * (start + size)]
            row = (doc_id, start, size, zlib.crc32(part), len(tokens) // 4, sequence, offset)
            return (*row, np.frombuffer(part, dtype="<i4")) if keep_ids else row

        def flagged(row: tuple, is_open: bool) -> tuple:
            return (*row[:7], is_open, *row[7:])

        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            for at in range(0, len(ids), TEXTS_AT_ONCE):
                done = []
                some = texts.slice(at, TEXTS_AT_ONCE).to_pylist()
                for doc_id, text in zip(ids[at:at + TEXTS_AT_ONCE], some):
                    tokens = tokenizer.encode(text or "") + end
                    count = len(tokens) // 4
                    whole = count - count % length
                    done += [flagged(piece(doc_id, tokens, start, length, sequences.new(), 0), False)
                             for start in range(0, whole, length)]
                    if whole < count:
                        sequence, offset, closed = sequences.place(count - whole)
                        held.setdefault(sequence, []).append(
                            piece(doc_id, tokens, whole, count - whole, sequence, offset))
                        done += [flagged(row, False) for row in held.pop(closed, [])]
                yield table(done)
        yield table([flagged(row, True) for rows in held.values() for row in rows])

    return pack


def _merger(length: int, limit: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(length, limit, 0)
        target: dict[int, int] = {}  # the merged sequence keeps the id of its first part
        for batch in batches:
            olds, into, shift = batch.column("sequence_id").to_pylist(), [], []
            for old, used in zip(olds, batch.column("used").to_pylist()):
                sequence, offset, closed = sequences.place(used)
                target.pop(closed, None)
                into.append(target.setdefault(sequence, old))
                shift.append(offset)
            yield pa.record_batch([pa.array(olds, pa.int64()), pa.array(into, pa.int64()),
                                   pa.array(shift, pa.int64())], names=["old", "into", "shift"])

    return merge


def packed_pieces(docs: DataFrame, vocabulary: bytes, length: int = 1024, open_sequences: int = 64,
                  keep_ids: bool = True) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id, text``; other columns are ignored)
    into sequences of at most ``length`` tokens.

    ``vocabulary`` is the content of a rank file (see ``TextTokenizer``). A text is its
    token ids and one id 0; a null text counts as an empty one, and every row is
    a text of its own, also with a null or repeated id. Returns one row per piece
    of a text: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset`` and, with ``keep_ids``, the ``ids`` themselves. Start and offset count
    tokens, in the text and in the sequence; the pieces of a sequence lie in it
    without gaps.
    """
    schema = ", ".join(f"{name} {kind}" for name, kind in FIELDS.items()) + (", ids array<int>" if keep_ids else "")
    pieces = staged(docs.select("doc_id", "text").mapInArrow(
        _packer(vocabulary, length, open_sequences, keep_ids), schema), "packed-pieces")
    left = pieces.where("open").groupBy("sequence_id").agg(F.sum("length").alias("used"))
    tasks = 1 + left.count() // LEFTOVERS_PER_TASK
    merged = staged(left.repartition(tasks, "sequence_id").sortWithinPartitions(F.desc("used"), "sequence_id")
                    .mapInArrow(_merger(length, open_sequences), "old long, into long, shift long"), "merged-sequences")
    moved = (pieces.where("open").join(merged, F.col("sequence_id") == F.col("old"))
             .withColumn("sequence_id", F.col("into")).withColumn("offset", F.col("offset") + F.col("shift")))
    return pieces.where("NOT open").unionByName(moved.select(*pieces.columns)).drop("open")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences of ``packed_pieces`` with ids: ``sequence_id, n_tokens,
    doc_ids`` (of each piece, in order) and ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
            .select("sequence_id", "n_tokens", F.col("parts.doc_id").alias("doc_ids"),
                    F.flatten("parts.ids").alias("ids")))
