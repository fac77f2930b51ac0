"""Near-duplicate texts by 64-bit fingerprints.

Texts whose fingerprints differ in at most ``max_bits`` bits are linked, and
linked texts form groups. All links are found by equality joins: the
fingerprint is cut into so few segments that two linked ones agree, but for at
most one bit, in at least one of them. Each segment is indexed once per bit
with that bit blanked out, so two such segments meet under an equal key; the
full fingerprints then decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.llm.components import connected_components
from revsight.llm.staging import staged

BITS = 64
CHUNK = 1 << 16


def shingle_hashes(text: bytes, words_per_shingle: int) -> list[int]:
    """XXH64 (seed 42) of every run of ``words_per_shingle`` words, repeats
    included; of the whole sequence where the text has fewer words."""
    words = text.lower().split()  # of bytes: lowers A-Z and splits at ASCII white space only
    if not words:
        return []
    if len(words) <= words_per_shingle:
        return [xxhash.xxh64_intdigest(b" ".join(words), 42)]
    joined = b" ".join(words)
    starts = [0]
    for word in words:
        starts.append(starts[-1] + len(word) + 1)
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b - 1], 42) for a, b in zip(starts, starts[words_per_shingle:])]


def fingerprint(text: bytes, words_per_shingle: int = 4) -> int:
    """The bits that are set in over half of the text's shingle hashes; 0 for
    a text without words."""
    hashes = np.array(shingle_hashes(text, words_per_shingle), dtype="<u8")
    if not len(hashes):
        return 0
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), CHUNK):  # bounded memory for very long texts
        part = hashes[at:at + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def text_fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """``doc_id, print`` (the 64 bits as a signed long); a null text has no words."""
    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t or b"", words_per_shingle) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": values.view(np.int64)})

    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInPandas(prints, "doc_id long, print long"))


def segments(max_bits: int) -> list[tuple[int, int]]:
    """``(first bit, width)`` of the fewest segments of which one differs in at
    most one bit whenever the whole differs in at most ``max_bits``."""
    count = max_bits // 2 + 1
    edges = [round(i * BITS / count) for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """``a, b``: each pair of rows of ``prints`` (``node long, print long``,
    distinct prints) that differ in at most ``max_bits`` bits, once, ``a < b``."""
    cuts = segments(max_bits)
    cut = [f"shiftrightunsigned(print, {first}) & {(1 << width) - 1}L" for first, width in cuts]
    # the key: number of the blanked bit, then the segment without it
    keys = ", ".join(
        f"transform(sequence(0, {width - 1}), i -> (({part}) & ~shiftleft(1L, i)) | shiftleft(i + {first}L, 56))"
        for part, (first, width) in zip(cut, cuts))
    index = prints.select("node", "print", F.explode(F.expr(f"flatten(array({keys}))")).alias("key"))
    # two prints may meet under many keys: the pair counts under the first segment
    # that is close enough, at its differing bit or, without one, at its first bit
    differ = "(l.print ^ r.print)"
    first_key = "CASE"
    for first, width in cuts:
        part = f"(shiftrightunsigned({differ}, {first}) & {(1 << width) - 1}L)"
        first_key += (f" WHEN {part} = 0 THEN {first}L"
                      f" WHEN bit_count({part}) = 1 THEN {first}L + bit_count({part} - 1)")
    same_pair_once = f"shiftrightunsigned(l.key, 56) = {first_key} END"
    # Spark takes the index to be as small as the prints that it is made from, and
    # would send all of it through the driver: a merge join shuffles it
    return (index.alias("l").join(index.alias("r").hint("merge"), F.expr(
        f"l.key = r.key AND l.node < r.node AND bit_count({differ}) <= {max_bits} AND {same_pair_once}"))
        .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")))


def near_duplicate_groups(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id, text``; other columns are
    ignored): returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` that a chain of links reaches.

    Words are separated by ASCII white space and compared with A-Z in lower
    case. Null texts and texts without words have fingerprint zero and link
    like any other. Copies of a text share their fingerprint, so a group of
    copies costs one index entry however large it is. Repeated rows stay; rows
    with a null ``doc_id`` keep a null component and link nothing.
    """
    prints = staged(text_fingerprints(docs, words_per_shingle), "fingerprints")
    nodes = staged(prints.where("doc_id IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("node")),
                   "fingerprint-nodes")
    linked = connected_components(fingerprint_links(nodes, max_bits))
    groups = (nodes.join(linked, "node", "left")
              .select("print", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(groups, "print", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))
