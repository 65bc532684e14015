"""Document fingerprints by MinHash over shingles of five words, and a search for near copies with them.

A fingerprint holds, for each of 120 universal hash functions, 16 bits of the smallest value that the
hashes of the text's shingles take.  Two texts agree in a place with the probability of their Jaccard
similarity, the share of shingles they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from chargeline.llm.tasks import map_batches

WORDS, HASHES, BAND = 5, 120, 5
MIN_SIMILARITY = 0.8
BLOCK_BYTES = 1_000_000  # bytes that are hashed together
PRIME = np.uint64(1_099_511_628_211)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(PRIME), -1, 2**64))
_rng = np.random.default_rng(20_240_229)
FACTORS = _rng.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(count - 1, base)]).cumprod(dtype=np.uint64)


POWERS, INVERSES = _powers(PRIME, 2 * BLOCK_BYTES), _powers(INVERSE, 2 * BLOCK_BYTES)


def shingle_hashes(words: bytes, size: int = WORDS) -> np.ndarray:
    """32-bit hash of every run of ``size`` words, which single spaces separate; of all words if there are fewer.

    The hash of a run is a polynomial in its bytes, taken from running sums over the whole block.
    """
    codes = np.frombuffer(words, np.uint8)
    if not len(codes):
        return np.empty(0, np.uint32)
    powers, inverses = (POWERS, INVERSES) if len(codes) <= len(POWERS) else (_powers(PRIME, len(codes)), _powers(INVERSE, len(codes)))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((codes + np.uint64(1)) * powers[: len(codes)], dtype=np.uint64)])
    spaces = np.flatnonzero(codes == 0x20)
    starts, ends = np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(codes)]])
    size = min(size, len(starts))
    starts, ends = starts[: len(starts) - size + 1], ends[size - 1 :]
    mixed = (sums[ends] - sums[starts]) * inverses[starts]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)  # spreads every bit over the upper half
    return (mixed >> np.uint64(32)).astype(np.uint32)


def _shingles(text: str | None, size: int = WORDS) -> Iterator[np.ndarray]:
    """Hashes of all shingles of a text, in blocks that share ``size`` - 1 words."""
    words = b" ".join((text or "").encode().split())
    at = 0
    while len(words) - at > BLOCK_BYTES:
        end = words.find(b" ", at + BLOCK_BYTES)
        while end > 0 and words.count(b" ", at, end) < size - 1:  # very long words; a block holds one shingle at least
            end = words.find(b" ", end + 1)
        if end < 0:
            break
        yield shingle_hashes(words[at:end], size)
        for _ in range(size - 1):
            end = words.rfind(b" ", at, end)
        at = end + 1
    yield shingle_hashes(words[at:], size)


def signatures(texts: list[str | None]) -> np.ndarray:
    """Fingerprints of whole texts, (texts, HASHES) of 16 bits.  All texts without words have the same one."""
    lowest = np.full((len(texts), HASHES), 0xFFFFFFFF, np.uint32)
    parts, owners, held = [], [], 0

    def flush():
        hashes, starts = np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])])
        found = np.empty((len(parts), HASHES), np.uint32)
        for k in range(HASHES):
            found[:, k] = np.minimum.reduceat(hashes * FACTORS[k] + SHIFTS[k], starts)
        np.minimum.at(lowest, owners, found)

    for i, text in enumerate(texts):
        for hashes in _shingles(text):
            if len(hashes):
                parts.append(hashes)
                owners.append(i)
                held += len(hashes)
            if held > 30_000:  # few enough to stay in the processor's cache
                flush()
                parts, owners, held = [], [], 0
    if parts:
        flush()
    return (lowest ^ (lowest >> np.uint32(16))).astype(np.uint16)


def add_fingerprint(rows: DataFrame, text_col: str, name: str) -> DataFrame:
    """``rows`` with the fingerprint of a text column added, four hexadecimal digits for each hash function.

    Null texts count as empty.  All rows and columns stay; ``name`` must be a new one.
    """
    at = rows.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([s.astype(">u2").tobytes().hex() for s in signatures(batch.column(at).to_pylist())], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, prints], [*batch.schema.names, name])

    return map_batches(rows, run, StructType([*rows.schema.fields, StructField(name, StringType())]))


def add_likeness(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """``rows`` with, for each new column of ``pairs``, the share of places in which two fingerprints agree (null if one is null)."""
    places = {name: (rows.columns.index(a), rows.columns.index(b)) for name, (a, b) in pairs.items()}

    def likeness(a: str | None, b: str | None) -> float | None:
        if a is None or b is None:
            return None
        a, b = (np.frombuffer(bytes.fromhex(x), np.uint16) for x in (a, b))
        return float((a == b).mean())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [pa.array(list(map(likeness, batch.column(a).to_pylist(), batch.column(b).to_pylist())), pa.float64()) for a, b in places.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*batch.schema.names, *places])

    return map_batches(rows, run, StructType([*rows.schema.fields, *(StructField(n, DoubleType()) for n in places)]))


def find_near_copies(queries: DataFrame, docs: DataFrame, min_similarity: float = MIN_SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``query_id``, ``doc_id`` and ``similarity`` of all documents nearly equal to one of the query documents.

    Fingerprints are cut into bands of five places.  Pairs that share a band, as 99.99 % of those with a
    similarity of 0.8 do, are compared by the exact Jaccard similarity of their shingles.  A document does
    not find itself.  Null texts are empty, and empty texts find each other.  Rows without an id are left out.

    The queries are a stated set that is small beside ``docs``; a query finds every copy there is.
    """
    def banded(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias(name), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where(F.col(name).isNotNull())
        prints = add_fingerprint(rows, "text", "print")
        bands = F.array(*(F.xxhash64(F.lit(i), F.substring("print", 1 + i * BAND * 4, BAND * 4)) for i in range(HASHES // BAND)))
        return prints.select(name, "text", bands.alias("bands"))

    left, right = banded(queries, "query_id"), banded(docs, "doc_id")
    pairs = (left.select("query_id", F.explode("bands").alias("band")).join(right.select("doc_id", F.explode("bands").alias("band")), "band")
             .where("query_id != doc_id").select("query_id", "doc_id").distinct())
    pairs = pairs.join(left.select("query_id", F.col("text").alias("a")), "query_id").join(right.select("doc_id", F.col("text").alias("b")), "doc_id")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for query_id, doc_id, a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                a, b = (np.unique(np.concatenate(list(_shingles(t)))) for t in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                either = len(a) + len(b) - common
                found.append((query_id, doc_id, common / either if either else 1.0))
            found = [f for f in found if f[2] >= min_similarity]
            yield pa.RecordBatch.from_pydict({n: [f[i] for f in found] for i, n in enumerate(("query_id", "doc_id", "similarity"))},
                                             pa.schema([("query_id", pa.int64()), ("doc_id", pa.int64()), ("similarity", pa.float64())]))

    return map_batches(pairs.select("query_id", "doc_id", "a", "b"), verify, "query_id long, doc_id long, similarity double")
