"""Binary files of token ids that give quick access to single short texts.

Every text is compressed on its own, with a dictionary trained on the ids of
other texts: short texts compress well and can be read without their neighbours.
A file consists of records, each followed by a line feed:

    head    FORMAT, SHA-256 of the dictionary
    texts   a zstandard frame each: the ids as little-endian 32-bit numbers
    index   for each text its id, the end of its frame, its number of ids (8 bytes
            each, little-endian) and whether its id is null (1 byte), by column
    foot    the file's number, position of the index, number of texts, number of ids
            (8 bytes each, big-endian), FORMAT

Spark writes and reads the files, so they can lie on any storage that it reaches,
and a task that is repeated replaces what it wrote. ``TokenFile`` also opens one
without Spark.
"""

from __future__ import annotations

import hashlib
import io
import json
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revsight.llm.staging import staged

FORMAT = b"TOKENS01"
HEAD, FOOT = "8s32s", ">QQQQ8s"
HEAD_SIZE, FOOT_SIZE = struct.calcsize(HEAD), struct.calcsize(FOOT)
TEXTS_AT_ONCE = 256
WORDS_KEPT = 500_000
# control characters and the start of special tokens
SPECIAL = re.compile(rb"[\0-\x1f\x7f]|<\|")
EUROPEAN = re.compile("[!-~\u00a1-\u052f]+")
DICTIONARY_BYTES = 112_640


def _token_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable ones for themselves, the others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordIds:
    """Ids of whole texts, by a byte-level tokenizer file whose tokens mark word
    ends and that drops white space; ``end`` closes every text.

    No token reaches over ASCII white space then, so that each word's ids can be
    kept. New words in European scripts are merged by rank, all at once; words in
    which the rules of the file's library could differ go through the library.
    """

    def __init__(self, definition: str, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        self.tokenizer = Tokenizer.from_str(definition)
        parts, known = json.loads(definition), _token_bytes()
        vocabulary = parts["model"]["vocab"]
        ranks = {bytes(known[c] for c in token.removesuffix("</w>")) + b"\0" * token.endswith("</w>"): rank
                 for token, rank in vocabulary.items()}
        self.merges = tiktoken.Encoding("words", pat_str=r"[^\x00 ]*\x00| ", mergeable_ranks=ranks, special_tokens={})
        self.pieces = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.blank = ranks[b" "]
        self.end = np.array([end], "<u4").tobytes()
        self.known: dict[bytes, bytes] = {}

    def _merged(self, text: str) -> list[bytes]:
        """The ids of each word in a normalised text, in which a blank follows every word."""
        ids = self.merges.encode_to_numpy(self.pieces.sub("\\g<0>\0", text)).astype("<u4")
        ends = (4 * np.flatnonzero(ids == self.blank)).tolist()
        data = ids.tobytes()
        return [data[start:stop] for start, stop in zip([0, *(e + 4 for e in ends)], ends)]

    def _learn(self, words: list[bytes]) -> None:
        """Keep the ids of new words."""
        if not words:
            return
        special = [word for word in words if SPECIAL.search(word)] if SPECIAL.search(b" ".join(words)) else []
        plain = set(words).difference(special)
        ascii_words = [word for word in plain if word.isascii()]
        self.known.update(zip(ascii_words, self._merged(b" ".join([*ascii_words, b""]).decode().lower())))
        others = {word: word.decode(errors="replace") for word in plain.difference(ascii_words)}
        european = [word for word, text in others.items() if EUROPEAN.fullmatch(text)]
        text = " ".join([*map(others.get, european), ""])
        self.known.update(zip(european, self._merged(self.tokenizer.normalizer.normalize_str(text))))
        rest = [*special, *others.keys() - european]
        found = self.tokenizer.encode_batch([word.decode(errors="replace") for word in rest], add_special_tokens=False)
        self.known.update((word, np.array(ids.ids, "<u4").tobytes()) for word, ids in zip(rest, found))

    def encode(self, texts: Iterable[bytes | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        texts = [(text or b"").split() for text in texts]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        self._learn(list(set().union(*texts) - self.known.keys()))
        return [b"".join([*map(self.known.__getitem__, words), self.end]) for words in texts]


def train_dictionary(docs: DataFrame, definition: str, end: int, sample: int = 2000,
                     longest: int = 20_000) -> bytes:
    """A zstandard dictionary for the ids of short texts, trained on about ``sample``
    texts of up to ``longest`` characters, picked by a hash. Where there are too few
    to train on, their ids themselves serve; without texts it is empty."""
    short = docs.where(F.length("text").between(1, longest)).select("doc_id", F.col("text").cast("binary").alias("text"))
    share = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 30) - 1)) / float(1 << 30)
    # the limit holds where many rows are equal and share a hash
    picked = short.where(share * short.count() < sample).select("text").limit(2 * sample)
    ids = WordIds(definition, end).encode(row.text for row in picked.collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, ids).as_bytes()
    except zstandard.ZstdError:
        return b"".join(ids)[-DICTIONARY_BYTES:]


def _codec(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def _compressor(definition: str, end: int, dictionary: bytes, level: int):
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordIds(definition, end)
        codec = zstandard.ZstdCompressor(level=level, **_codec(dictionary))
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                ids = tokens.encode(some.column("text").to_pylist())
                yield pa.record_batch([some.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                                       pa.array([codec.compress(i) for i in ids], pa.binary())],
                                      names=["doc_id", "n_tokens", "frame"])

    return compress


def _file_writer(digest: bytes):
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[bytes]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(rows, pa.binary())], names=["value"])

        yield batch([struct.pack(HEAD, FORMAT, digest)])
        at = HEAD_SIZE + 1
        doc_ids, nulls, ends, sizes = [], [], [], []
        for rows in batches:
            frames = rows.column("frame").to_pylist()
            lengths = np.fromiter((len(f) + 1 for f in frames), np.int64, len(frames))
            ends.append(at + np.cumsum(lengths) - 1)
            at += int(lengths.sum())
            doc_ids.append(rows.column("doc_id").fill_null(0).to_numpy())
            nulls.append(rows.column("doc_id").is_null().to_numpy(zero_copy_only=False))
            sizes.append(rows.column("n_tokens").to_numpy())
            yield batch(frames)
        columns = [np.concatenate([np.zeros(0, kind), *parts]).astype(kind)
                   for parts, kind in ((doc_ids, "<i8"), (ends, "<i8"), (sizes, "<i8"), (nulls, "u1"))]
        foot = struct.pack(FOOT, TaskContext.get().partitionId(), at, len(columns[0]), int(columns[2].sum()), FORMAT)
        yield batch([b"".join(c.tobytes() for c in columns), foot])

    return records


def write_token_files(docs: DataFrame, target: str, definition: str, end: int, dictionary: bytes,
                      level: int = 3, file_bytes: int = 16 << 20) -> None:
    """Write the ids of all texts of ``docs`` (``doc_id, text``; other columns are
    ignored) to new files in the folder ``target``, in ascending order of ``doc_id``
    over all files, null ids first.

    ``definition`` is the content of a tokenizer file (see ``WordIds``), ``end`` the id
    that closes each text. A null text counts as an empty one, and every row is a
    text of its own. Files hold about ``file_bytes``. The dictionary is stored in
    ``target``/dictionary; every file names it by its hash.
    """
    spark = docs.sparkSession
    frames = staged(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
        .mapInArrow(_compressor(definition, end, dictionary, level), "doc_id long, n_tokens long, frame binary")
        .withColumn("row", F.monotonically_increasing_id()), "token-frames")
    size = frames.agg(F.sum(F.length("frame"))).first()[0] or 0
    # rows of one id are told apart, so that they can lie in several files
    in_order = frames.repartitionByRange(1 + size // file_bytes, "doc_id", "row").sortWithinPartitions("doc_id", "row")
    digest = hashlib.sha256(dictionary).digest()
    (in_order.select("doc_id", "n_tokens", "frame").mapInArrow(_file_writer(digest), "value binary")
     .select(F.col("value").cast("string")).write.text(f"{target}/files"))
    spark.createDataFrame([(bytearray(dictionary),)], "dictionary binary").write.parquet(f"{target}/dictionary")


class TokenFile:
    """One file of token ids, open for reading: ``doc_ids`` (None for null),
    ``n_tokens`` and, by position, the ids of a text. Only the index and the asked
    texts are read."""

    def __init__(self, file, dictionary: bytes):
        self.file = file
        form, digest = struct.unpack(HEAD, self._read(0, HEAD_SIZE))
        if form != FORMAT:
            raise ValueError("not a file of token ids")
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError("the file was written with another dictionary")
        length = file.seek(0, io.SEEK_END)
        self.number, at, n, _, _ = struct.unpack(FOOT, self._read(length - FOOT_SIZE - 1, FOOT_SIZE))
        index = self._read(at, 25 * n)
        ids, self.ends, self.n_tokens = (np.frombuffer(index, "<i8", n, 8 * n * i) for i in range(3))
        self.doc_ids = [None if null else doc_id for doc_id, null in zip(ids.tolist(), index[24 * n:])]
        self.codec = zstandard.ZstdDecompressor(**_codec(dictionary))

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def __getitem__(self, place: int) -> np.ndarray:
        start = int(self.ends[place - 1]) + 1 if place else HEAD_SIZE + 1
        return np.frombuffer(self.codec.decompress(self._read(start, int(self.ends[place]) - start)), "<u4")


def _file_reader(dictionary: bytes):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c for batch in batches for c in batch.column("content")):
            file = TokenFile(pa.BufferReader(content.as_buffer()), dictionary)
            starts = np.cumsum(file.n_tokens) - file.n_tokens
            for at in range(0, len(file.doc_ids), TEXTS_AT_ONCE):
                places = range(at, min(at + TEXTS_AT_ONCE, len(file.doc_ids)))
                yield pa.record_batch(
                    [pa.array(file.doc_ids[at:places.stop], pa.int64()), pa.array([file.number] * len(places), pa.int64()),
                     pa.array(starts[at:places.stop]), pa.array(file.n_tokens[at:places.stop]),
                     pa.array([file[i].tobytes() for i in places], pa.binary())],
                    names=["doc_id", "file", "start", "n_tokens", "ids"])

    return read


def _foot_number(place: int) -> Column:
    """One of the numbers in a file's last record."""
    return F.conv(F.hex(F.substring("content", 8 * place - FOOT_SIZE - 1, 8)), 16, 10).cast("long")


def read_token_files(spark: SparkSession, target: str) -> DataFrame:
    """The texts in the files that ``write_token_files`` wrote to ``target``: ``doc_id,
    start, n_tokens, ids``. Start is the number of ids of all texts before, in all
    files; ids are little-endian 32-bit numbers."""
    dictionary = bytes(spark.read.parquet(f"{target}/dictionary").first().dictionary)
    files = spark.read.format("binaryFile").load(f"{target}/files").select("content")
    # one row per file, so the counts are small enough for every executor
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select(_foot_number(0).alias("file"), _foot_number(3).alias("size")).select(
        "file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    texts = files.mapInArrow(_file_reader(dictionary), "doc_id long, file long, start long, n_tokens long, ids binary")
    return texts.join(F.broadcast(before), "file").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")
