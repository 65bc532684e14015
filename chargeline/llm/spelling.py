"""Spelling variants of words: which word a rarer one is most likely a misspelling of.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  To find near words
without comparing all pairs, every letter is hashed to one of a few symbols.  Near words have reduced words
that are equal or one edit apart, and over so few symbols all reduced words one edit away can be listed.
They are joined with the reduced vocabulary, and the words behind each match are compared letter by letter.

A reduced word is held as a number: a polynomial in its symbols, modulo 2**64.  Those of its neighbours follow
from running sums, and a chance match of two numbers only costs one comparison more.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeline.llm.tasks import map_batches
from chargeline.session import cut_lineage

MIN_LENGTH, MIN_COUNT = 5, 3
MIN_RATIO = 2  # a form occurs at least so many times as often as its variant
SYMBOLS = 5
BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"  # dealt to the symbols in turn, so that these are used about equally
TALLY_WORDS = 200_000  # different words that a task counts before it hands them on
BLOCK_KEYS = 2_000_000  # neighbours that are listed together
BASE = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(BASE, -1, 2**64))

# Latin letters by their Latin-1 code, A to Z in lower case; everything else separates words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def word_runs(text: str) -> list[bytes]:
    """All longest runs of Latin letters in a text, in order, as Latin-1 with A to Z in lower case."""
    return text.encode("latin-1", "replace").translate(LETTERS).split(b" ")


def tally_words(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", change: Callable[[object, bytes], bytes] | None = None) -> DataFrame:
    """``word`` and ``n``: how often words occur in whole texts, counted in parts, so that a word can have several rows.

    ``change`` may alter each word, given the id of its document, before it is counted.  Null texts have no words.
    """
    def rows(tally: Counter) -> pa.RecordBatch:
        tally.pop(b"", None)
        return pa.RecordBatch.from_pydict({"word": [w.decode("latin-1") for w in tally], "n": pa.array(tally.values(), pa.int64())},
                                          pa.schema([("word", pa.string()), ("n", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if change is None:
                    tally.update(word_runs(text or ""))
                else:
                    for word, n in Counter(word_runs(text or "")).items():
                        if word:
                            tally[change(doc_id, word)] += n
                if len(tally) > TALLY_WORDS:
                    yield rows(tally)
                    tally = Counter()
        yield rows(tally)

    return map_batches(docs.select(id_col, text_col), run, "word string, n long")


def _symbols(codes: np.ndarray) -> np.ndarray:
    """Symbol of each letter, from 1."""
    table = np.arange(256) % SYMBOLS
    table[[ord(c) for c in BY_FREQUENCY]] = np.arange(len(BY_FREQUENCY)) % SYMBOLS
    return (np.where(codes < 256, table[codes % 256], codes % SYMBOLS) + 1).astype(np.uint64)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of equal length together: their places, their symbols, and the powers that go with these."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        every = np.flatnonzero(lengths == length)
        powers = np.array([1, *[BASE] * (length + 1)], np.uint64).cumprod(dtype=np.uint64)
        step = max(1, BLOCK_KEYS // (2 * SYMBOLS * (length + 1)))
        for at in np.split(every, range(step, len(every), step)):
            codes = np.frombuffer("".join(words[i] for i in at).encode("utf-32-le"), np.uint32).reshape(len(at), length)
            yield at, _symbols(codes), powers


def reduced_keys(words: list[str]) -> np.ndarray:
    """The number that stands for each reduced word."""
    keys = np.zeros(len(words), np.uint64)
    for at, symbols, powers in _by_length(words):
        keys[at] = (symbols * powers[: symbols.shape[1]]).sum(axis=1, dtype=np.uint64)
    return keys.view(np.int64)


def neighbour_keys(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words with the numbers of their reduced words and of all reduced words one edit away, each once."""
    for at, symbols, powers in _by_length(words):
        length = symbols.shape[1]
        sums = np.concatenate([np.zeros((len(at), 1), np.uint64), (symbols * powers[:length]).cumsum(axis=1, dtype=np.uint64)], axis=1)
        own = sums[:, -1:]
        yield at, own[:, 0].view(np.int64)
        before = np.concatenate([np.zeros((len(at), 1), np.uint64), symbols], axis=1)  # the symbol before each place
        step = max(1, BLOCK_KEYS // len(at))
        for i in range(0, length + 1, step):
            j, k = min(i + step, length), min(i + step, length + 1)
            deleted = sums[:, i:j] + (own - sums[:, i + 1 : j + 1]) * INVERSE
            edits = [(deleted, symbols[:, i:j] != before[:, i:j])]  # of equal symbols in a row only the first goes
            for s in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
                edits.append((own + (s - symbols[:, i:j]) * powers[i:j], symbols[:, i:j] != s))
                edits.append((sums[:, i:k] + s * powers[i:k] + (own - sums[:, i:k]) * np.uint64(BASE), before[:, i:k] != s))
            for keys, new in edits:
                yield at[np.nonzero(new)[0]], keys[new].view(np.int64)


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` of all pairs of near words, in both directions."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reduced_keys(batch.column(0).to_pylist()))], ["word", "n", "key"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for at, keys in neighbour_keys(batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(own[at]), pa.array(keys)], ["key", "near_key"])

    vocabulary = cut_lineage(map_batches(counts.select("word", "n"), reduce, "word string, n long, key long"))
    # Pairs of reduced words first: these are fewer than the words, as many words share one.
    keys = cut_lineage(vocabulary.groupBy("key").agg(F.min("word").alias("word")))
    pairs = map_batches(keys, spread, "key long, near_key long").join(keys.select(F.col("key").alias("near_key")), "near_key", "left_semi")
    near = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("key").alias("near_key"))
    return (vocabulary.join(pairs, "key").join(near, "near_key")
            .where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` of all words with a form: the last word on the way from form to form.

    Each round doubles the steps taken.  A form is more frequent than its variant, so the way ends.
    """
    ways = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = cut_lineage(ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ways = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return ways


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, min_ratio: float = MIN_RATIO) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word with ``min_length`` letters and ``min_count`` occurrences or more.

    ``words`` has the columns ``word`` and ``n``, which is summed (see :func:`tally_words`).  The form is the most
    frequent near word (of equal ones the first in code-point order) if it occurs at least ``min_ratio`` times as
    often, else null.  The root is found by following forms to the last; a word without a form is its own.  Null
    words are left out, and without words there are no rows.
    """
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    counts = cut_lineage(counts)
    best = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = counts.join(best, "word", "left").withColumn("frequent", -F.col("best.less") >= min_ratio * F.col("n"))
    found = cut_lineage(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                     F.when(F.col("frequent"), F.col("best.near")).alias("form"), F.when(F.col("frequent"), -F.col("best.less")).alias("form_n")))
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
