"""Benchmark passages in training documents, found with an FM-index over each shard of the documents.

A shard is a run of documents whose words are numbered by the benchmark's vocabulary; every other word ends a
stretch, as no passage goes across it.  The index holds the words before all sorted suffixes (the Burrows-Wheeler
transform) in a wavelet tree, and every sixteenth suffix position.  Backward search finds the suffixes that
start with a window of a benchmark item, from its last word to its first, for all windows at once.  Their positions
follow from the sampled ones, and overlapping occurrences are merged into spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from chargeline.llm.storage import read_table
from chargeline.llm.tasks import map_batches
from chargeline.session import cut_lineage

WINDOW_WORDS = 10
SHARD_WORDS = 1_000_000  # words in one index, at most 2**20 - 2
SAMPLED = 16  # every so many positions are stored
PHRASE_CHARS = 20_000_000  # characters of benchmark text that are searched for at once

SPANS = "array<struct<start:int,end:int,first_word:int,words:int>>"

# Letters, digits and everything beyond ASCII belong to words; A to Z count as a to z.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in order, in UTF-8."""
    return (text or "").encode().translate(WORD_BYTES).split()


class Bits:
    """A row of bits that tells how many ones are before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0


class WaveletTree:
    """A sequence of symbols, split by one bit of theirs at each level, zeros before ones."""

    def __init__(self, symbols: np.ndarray, depth: int):
        self.levels = []
        for bit in reversed(range(depth)):
            ones = (symbols >> bit) & 1 != 0
            symbols = np.concatenate([zeros := symbols[~ones], symbols[ones]])
            self.levels.append((bit, Bits(ones), len(zeros)))

    def follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where places end up at the lowest level if they take the way of given symbols."""
        for bit, ones, zeros in self.levels:
            n = ones.rank(at)
            at = np.where((symbols >> bit) & 1 != 0, n + zeros, at - n)
        return at

    def get(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols at some places, and where these places end up at the lowest level."""
        symbols = np.zeros(len(at), np.int64)
        for bit, ones, zeros in self.levels:
            one, n = ones.get(at), ones.rank(at)
            symbols |= one.astype(np.int64) << bit
            at = np.where(one, n + zeros, at - n)
        return symbols, at


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes in order; ``text`` ends with 0.

    A 0 ends a suffix, and suffixes that are equal up to there are ordered by position.  The prefix that is
    compared doubles each round, and only suffixes that still have an equal are sorted again.
    """
    stops, at = np.flatnonzero(text == 0), np.flatnonzero(text)
    left = stops[np.searchsorted(stops, at)] - at  # words until the suffix ends
    length = max(1, 40 // depth)  # compared at once at first
    key = np.zeros(len(at), np.int64)
    for k in range(length):
        key = key << depth | np.where(left > k, text[np.minimum(at + k, len(text) - 1)], 0)
    order = np.argsort(key, kind="stable")
    at, left, key = at[order], left[order], key[order]
    group = np.zeros(len(text) + 1, np.int64)  # by position: 1 + the first place of the equal suffixes; 0 for an end
    first = np.concatenate([[True], key[1:] != key[:-1]])[: len(at)]
    places = np.arange(len(at))
    while len(places):
        starts = np.maximum.accumulate(np.where(first, places, 0))
        group[at[places]] = starts + 1
        same = ~first | np.concatenate([~first[1:], [False]])
        again = same & (left[places] >= length)
        places, starts = places[again], starts[again]
        some = at[places]
        key = starts << 40 | group[some + length] << 20 | np.arange(len(some))
        key.sort()
        moved = key & (1 << 20) - 1
        at[places], left[places] = some[moved], left[places][moved]
        first = np.concatenate([[True], key[1:] >> 20 != key[:-1] >> 20])[: len(places)]
        length *= 2
    return np.concatenate([stops, at])


class ShardIndex:
    """FM-index over numbered words, in which 0 ends a stretch."""

    def __init__(self, text: np.ndarray, symbols: int):
        depth = max(1, (symbols - 1).bit_length())
        order = sorted_suffixes(text, depth)
        before = text[order - 1]  # the last word, a 0, is before the first
        self.size = len(text)
        self.tree = WaveletTree(before, depth)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])[:symbols]
        self.starts -= self.tree.follow(np.arange(symbols), np.zeros(symbols, np.int64))
        # Positions after an end are stored as well, so that no search for one goes across it.
        stored = (order % SAMPLED == 0) | (before == 0)
        self.stored, self.positions = Bits(stored), order[stored]

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last but one suffix that starts with each window of word numbers, a row each."""
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), self.size, np.int64)
        alive = np.arange(len(windows))
        for words in windows.T[::-1]:
            c = words[alive]
            low[alive], high[alive] = (self.starts[c] + self.tree.follow(c, x[alive]) for x in (low, high))
            alive = alive[low[alive] < high[alive]]
        found = np.zeros(len(windows), bool)
        found[alive] = True
        return low, np.where(found, high, low)

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Positions of suffixes, by going back word by word to a stored one."""
        out, left, steps = np.empty(len(places), np.int64), np.arange(len(places)), 0
        while len(left):
            known = self.stored.get(places)
            out[left[known]] = self.positions[self.stored.rank(places[known])] + steps
            left, (symbols, places) = left[~known], self.tree.get(places[~known])
            places, steps = places + self.starts[symbols], steps + 1
        return out


class Phrases:
    """All windows of benchmark items as word numbers, by their length, with the items that have each."""

    def __init__(self, ids: list, texts: list[str | None], window: int):
        self.vocabulary: dict[bytes, int] = {}
        found: dict[tuple[int, ...], list] = {}
        for item, text in zip(ids, texts, strict=True):
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                found.setdefault(tuple(words[at : at + window]), []).append(item)
        self.groups = []
        for length in sorted({len(w) for w in found}):
            some = [w for w in found if len(w) == length]
            self.groups.append((np.array(some, np.int64), [found[w] for w in some]))

    def number(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))


def _covered(texts: list[np.ndarray], phrases: Phrases) -> tuple[list[np.ndarray], list[set]]:
    """For each text of word numbers: which words lie in an occurrence, and the items that occur."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    joined = np.zeros(ends[-1], np.int64)
    for end, text in zip(ends, texts, strict=True):
        joined[end - 1 - len(text) : end - 1] = text
    index, change, items = ShardIndex(joined, len(phrases.vocabulary) + 1), np.zeros(len(joined) + 1, np.int64), [set() for _ in texts]
    for windows, owners in phrases.groups:
        low, high = index.search(windows)
        n = high - low
        which = np.repeat(np.arange(len(windows)), n)
        at = index.locate(np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n))
        change += np.bincount(at, minlength=len(change)) - np.bincount(at + windows.shape[1], minlength=len(change))
        pairs = np.unique(np.searchsorted(ends, at, side="right") * len(windows) + which)
        for text, window in zip(*(x.tolist() for x in np.divmod(pairs, len(windows))), strict=True):
            items[text].update(owners[window])
    hit = np.cumsum(change)[:-1] > 0
    return [hit[end - 1 - len(text) : end - 1] for end, text in zip(ends, texts, strict=True)], items


def _spans(text: str, hit: np.ndarray) -> list[dict]:
    """Covered words that follow each other, as parts of the text."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    if not len(edges):
        return []
    words = [m.span() for m in WORD.finditer(text)]
    return [{"start": words[a][0], "end": words[b - 1][1], "first_word": a, "words": b - a} for a, b in edges.reshape(-1, 2).tolist()]


def _search(phrases: Phrases, window: int, shard_words: int, schema: pa.Schema):
    """Adds what a block of benchmark items covers to what earlier blocks did, and gives the columns of ``schema``.

    A text longer than a shard is indexed in overlapping parts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            numbered = [phrases.number(words_of(t)) for t in texts]
            hits, items = [np.zeros(len(t), bool) for t in numbered], [set(x or ()) for x in batch.column("items").to_pylist()]
            for hit, spans in zip(hits, batch.column("spans").to_pylist(), strict=True):
                for span in spans or ():
                    hit[span["first_word"] : span["first_word"] + span["words"]] = True
            parts, held = [], 0

            def flush():
                covered, found = _covered([numbered[i][a:b] for i, a, b in parts], phrases)
                for (i, a, b), hit, some in zip(parts, covered, found, strict=True):
                    hits[i][a:b] |= hit
                    items[i] |= some

            for i, text in enumerate(numbered):
                for a in range(0, max(1, len(text) - window + 1), shard_words - window + 1):
                    part = (i, a, min(a + shard_words, len(text)))
                    if parts and held + part[2] - a + 1 > shard_words:
                        flush()
                        parts, held = [], 0
                    parts.append(part)
                    held += part[2] - a + 1
            if parts:
                flush()
            out = {"id": batch.column("id"), "text": batch.column("text"), "n_words": list(map(len, numbered)),
                   "spans": [_spans(t or "", h) for t, h in zip(texts, hits, strict=True)], "items": [sorted(x, key=str) for x in items]}
            yield pa.RecordBatch.from_pydict({name: out[name] for name in schema.names}, schema)

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", shard_words: int = SHARD_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``spans`` and ``items`` of every document, one row for each row of ``docs``.

    A passage is ``window`` consecutive words of a benchmark item, or the whole item if it is shorter.  ``spans``
    are the parts of the text that passages cover: ``start`` and ``end`` in characters, the number
    of the first word, and how many ``words``.
    ``items`` are the ids of the items that they come from, sorted as text.  Null texts and texts without words
    have and match none; items without an id count under no id.  Each text is searched whole, however long.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // PHRASE_CHARS) or 1  # a block of items is sent to all tasks, so its size is bounded
    kind = items.schema["item"].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(None).cast(SPANS).alias("spans"),
                       F.lit(None).cast(ArrayType(kind)).alias("items"))
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        last = block == blocks - 1
        fields = [rows.schema["id"], *([] if last else [rows.schema["text"]]), StructField("n_words", LongType()), rows.schema["spans"], rows.schema["items"]]
        phrases = Phrases(some["item"].to_pylist(), some["text"].to_pylist(), window)
        rows = map_batches(rows, _search(phrases, window, shard_words, to_arrow_schema(StructType(fields))), StructType(fields))
        rows = rows if last else cut_lineage(rows)
    return rows.withColumnRenamed("id", "doc_id")


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` of every document, without the parts that benchmark passages cover.  Null texts stay null."""
    spans = find_passages(docs.select(F.struct(id_col, text_col).alias("doc"), F.col(text_col).alias("text")), benchmark, window, "doc", "text")
    spans = spans.withColumnRenamed("doc_id", "doc")
    text, n = F.col(f"doc.{text_col}"), F.size("spans")
    end_before = lambda i: F.when(i == 0, 0).otherwise(F.get("spans", i - 1)["end"])
    start = lambda i: F.when(i == n, F.length(text)).otherwise(F.get("spans", i)["start"])
    kept = F.transform(F.sequence(F.lit(0), n), lambda i: F.substring(text, end_before(i) + 1, start(i) - end_before(i)))
    return spans.select(F.col(f"doc.{id_col}").alias("doc_id"), F.when(text.isNotNull(), F.array_join(kept, "")).alias("text"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document benchmark passages cover, and a digest of the items that they come from."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
