"""Near-duplicate documents by SimHash, found with a binary trie joined to itself.

A fingerprint has 64 bits; bit i is 1 if it is set in more than half of the text's shingle hashes.
Two fingerprints are linked if at most ``MAX_BITS`` bits differ.

The trie of all fingerprints is split into subtrees that tasks can hold.  Cut into eight blocks of
eight bits, linked fingerprints differ in at most two blocks, so they agree on at least six.  Each
fingerprint therefore goes to 28 cells, one for every choice of six blocks.  A cell holds at most
2**16 distinct fingerprints, however many documents are alike.  In a cell, pairs of trie nodes are
traversed together from the top: each level adds the bit in which the two sides differ, and a pair
is dropped once it has too many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.llm.components import connected_components, smallest_reachable
from chargeline.llm.storage import read_table
from chargeline.llm.tasks import map_batches
from chargeline.session import cut_lineage

MAX_BITS, SHINGLE_WORDS = 2, 3
BLOCKS, BLOCK_BITS = 8, 8
HASHES_AT_ONCE = 100_000
FRONTIER = 2_000_000  # node pairs expanded together


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text.

    Words are separated by ASCII white space and A-Z are lower-cased.  A shingle is ``words`` words
    joined by a space, and repeats count.  A shorter text is one shingle; without words it is 0.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    words = min(words, len(parts))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(ends) - words + 1].tolist()
    ends = ends[words - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(ends), HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[i : i + HASHES_AT_ONCE], ends[i : i + HASHES_AT_ONCE], strict=True)], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        for j in range(0, len(bits), 255):  # sums of up to 255 bits fit a byte
            counts += bits[j : j + 255].sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(counts * 2 > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, run, "doc_id long, fingerprint long")


def trie_links(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within a cell that differ in at most ``max_bits`` bits.

    Rows are sorted by cell and then by fingerprint (unsigned), without repeats.  A trie node is a
    range of rows; node pairs are kept as the ends of their two ranges.
    """
    edges = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]])) if len(cells) else np.zeros(1, int)
    a0, a1 = edges[:-1], edges[1:]
    several = a1 - a0 > 1
    todo = [(63, a0[several], a1[several], a0[several], a1[several], np.zeros(several.sum(), np.int8))]
    found = [np.empty((2, 0), np.int64)]
    while todo:
        level, a0, a1, b0, b1, errors = todo.pop()
        while level >= 0 and len(a0):
            if len(a0) > FRONTIER:
                half = len(a0) // 2
                todo.append((level, a0[half:], a1[half:], b0[half:], b1[half:], errors[half:]))
                a0, a1, b0, b1, errors = a0[:half], a1[:half], b0[:half], b1[:half], errors[:half]
            ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(level)) & np.uint64(1), dtype=np.int64)])
            a, b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])  # where the ones of each range begin
            same, apart = a0 == b0, errors + 1
            other = ~same
            a0, a1, b0, b1, errors = (np.concatenate(x) for x in zip(
                (a0, a, b0, b, errors), (a, a1, b, b1, errors), (a0, a, b, b1, apart),
                (a[other], a1[other], b0[other], b[other], apart[other]), strict=True))
            keep = (a1 > a0) & (b1 > b0) & (errors <= max_bits) & ((a0 != b0) | (a1 - a0 > 1))
            a0, a1, b0, b1, errors = a0[keep], a1[keep], b0[keep], b1[keep], errors[keep]
            level -= 1
        found.append(np.stack([a0, b0]))
    return tuple(np.concatenate(found, axis=1))


def near_components(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint`` and ``component_id``, the smallest ``doc_id`` reachable by links, for every fingerprint.

    ``max_bits`` is at most 2.  Documents with equal fingerprints are one node, so a group of copies of any
    size costs one row.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits is 0 to {MAX_BITS}")
    nodes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))

    def mask(free: tuple[int, int]) -> int:
        bits = ~sum((2**BLOCK_BITS - 1) << (BLOCK_BITS * b) for b in free) & 0xFFFFFFFFFFFFFFFF
        return bits - 2**64 if bits >> 63 else bits

    cells = F.explode(F.array(*(F.struct(F.lit(i).cast("byte").alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask(free))).alias("shared"))
                                for i, free in enumerate(combinations(range(BLOCKS), 2)))))
    # The order of signed fingerprints is that of the trie once the sign bit is flipped, as shared bits are.
    rows = (nodes.where("doc_id is not null").select(cells.alias("cell"), "fingerprint", "doc_id").select("cell.*", "fingerprint", "doc_id")
            .repartition("choice", "shared").sortWithinPartitions("choice", "shared", "fingerprint"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of the last cell, which the next batch may continue
        for batch in batches:
            now = [batch.column(i).to_numpy() for i in range(4)]
            if held is not None:
                now = [np.concatenate(x) for x in zip(held, now, strict=True)]
            if not len(now[0]):
                continue
            last = (now[0] == now[0][-1]) & (now[1] == now[1][-1])
            held = [x[last] for x in now]
            yield from linked([x[~last] for x in now])
        if held is not None:
            yield from linked(held)

    def linked(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        choice, shared, prints, ids = columns
        if len(ids) < 2:
            return
        cell = np.cumsum(np.concatenate([[0], (choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1])]))
        a, b = trie_links(cell, prints.view(np.uint64) ^ np.uint64(1 << 63), max_bits)
        # Links within the batch are cut down to one per node that is not the first of its group.
        root = smallest_reachable(len(ids), a, b)
        moved = np.flatnonzero(root != np.arange(len(ids)))
        if len(moved):
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[root[moved]])], ["a", "b"])

    components = connected_components(map_batches(rows, join, "a long, b long"))
    return (nodes.join(components, F.col("doc_id") == F.col("node"), "left")
            .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Null texts are empty and have fingerprint 0, which links like any other.  Rows without an id get the
    component of their fingerprint, if a row with an id has it, and else null; they connect nothing.  Rows
    that repeat an id are one document.  Other columns are not read.
    """
    prints = cut_lineage(fingerprints(docs, words, id_col, text_col))
    key = F.bitwise_not("fingerprint").alias("key")  # exchanged anew, so that a hot fingerprint can be split
    components = near_components(prints, max_bits).select(key, "component_id")
    return prints.select("*", key).join(components, "key").drop("key")


def keep_one_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that are near copies of a document with a smaller id.

    All columns stay.  Rows without an id stay, and rows that repeat an id stay or go together.
    """
    groups = near_duplicates(docs, words, max_bits, id_col, text_col)
    copies = groups.where("component_id != doc_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs[id_col] == copies["copy_id"], "left_anti")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and near-duplicate group of every document."""
    return (near_duplicates(read_table(spark, tables_dir, "documents"))
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
