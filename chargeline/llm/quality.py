"""Text quality from raw bytes: a small convolutional network, trained and applied with numpy.

Learned filters look at windows of eight bytes that start every two bytes, over the whole text.
Each filter keeps its strongest answer (max-pooling), and a logistic unit turns these into the
probability that a text is good.  Bytes are one-hot, so a filter is a table of weights by place and
byte, and its answer is a sum of looked-up rows.  Each byte has one more input: whether the word
before has the same byte at the same place, which shows words that are repeated over and over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.llm.storage import read_table
from chargeline.llm.tasks import map_batches

WIDTH, STRIDE, FILTERS = 8, 2, 16
CHUNK_BYTES = 500_000  # bytes filtered together
FIT_ROWS, FIT_CHARS = 4000, 20_000  # labelled texts used for fitting, and the longest of them
KEEP_SCORE = 0.3
FLAGS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.float64)  # by pattern


def _padded(text: bytes) -> bytes:
    """The text with zero bytes at its end, so that windows cover it exactly."""
    return text.ljust(WIDTH + -(-max(0, len(text) - WIDTH) // STRIDE) * STRIDE, b"\0")


def _repeats_within(codes: np.ndarray) -> np.ndarray:
    """For each byte: 1 if the word before it has the same byte at the same place, else 0.  No word is before the first."""
    starts = np.concatenate([[0], np.flatnonzero((codes == 0x20) | (codes == 0x0A)) + 1, [len(codes)]])
    lengths = np.diff(starts)
    before = np.repeat(np.concatenate([[0], lengths[:-1]]), lengths)  # length of the word before
    at = np.arange(len(codes))
    return ((codes[at - before] == codes) & (at - np.repeat(starts[:-1], lengths) < before)).astype(np.uint8)


def _repeats(codes: np.ndarray) -> np.ndarray:
    """The same for a text of any length, in runs of whole words, of which each also looks at the word before it."""
    if len(codes) <= CHUNK_BYTES:
        return _repeats_within(codes)
    starts = np.concatenate([[0], np.flatnonzero((codes == 0x20) | (codes == 0x0A)) + 1])
    starts = starts[starts < len(codes)]
    ends = np.append(starts[1:], len(codes))
    out, k = np.zeros(len(codes), np.uint8), 0
    while k < len(starts):
        last = max(k, int(np.searchsorted(ends, starts[k] + CHUNK_BYTES, side="right")) - 1)
        if last > k:
            out[starts[k] : ends[last]] = _repeats_within(codes[starts[k] : ends[last]])
        if k:
            n = min(ends[k] - starts[k], starts[k] - starts[k - 1])
            out[starts[k] : starts[k] + n] = codes[starts[k] : starts[k] + n] == codes[starts[k - 1] : starts[k - 1] + n]
        k = last + 1
    return out


def _patterns(flags: np.ndarray) -> np.ndarray:
    """The flags of every window as one number."""
    twos = np.packbits(flags.reshape(-1, 2), axis=1, bitorder="little")[:, 0]
    count = len(twos) - WIDTH // 2 + 1
    return sum(twos[j : j + count] << np.uint8(2 * j) for j in range(WIDTH // 2))


def _chunks(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and repeats of parts of a text, which overlap so that every window lies in one of them."""
    codes = np.frombuffer(_padded(text), np.uint8)
    repeats = _repeats(codes)
    for at in range(0, len(codes) - WIDTH + STRIDE, CHUNK_BYTES):
        part = slice(at, at + CHUNK_BYTES + WIDTH - STRIDE)
        yield codes[part], repeats[part]


@dataclass
class ByteNetwork:
    filters: np.ndarray  # (WIDTH, 256, FILTERS)
    repeats: np.ndarray  # (WIDTH, FILTERS), added for bytes that repeat the word before
    weights: np.ndarray  # (FILTERS,)
    bias: float

    @cached_property
    def pairs(self) -> np.ndarray:
        """Answers by place and pair of bytes: windows start at even places, so bytes are read in twos."""
        first, second = self.filters[0::2], self.filters[1::2]
        return (second[:, :, None] + first[:, None, :]).reshape(WIDTH // 2, 65_536, -1).astype(np.float32)

    @cached_property
    def patterns(self) -> np.ndarray:
        """Answers to the repeats of a window, whose eight flags form a number."""
        return (FLAGS @ self.repeats).astype(np.float32)

    def answers(self, parts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Answer of every filter to every window of parts that follow each other."""
        codes = np.concatenate([codes for codes, _ in parts]).view("<u2")
        count = len(codes) - WIDTH // 2 + 1
        out = self.pairs[0][codes[:count]]
        for j in range(1, WIDTH // 2):
            out += self.pairs[j][codes[j : j + count]]
        out += self.patterns[_patterns(np.concatenate([repeats for _, repeats in parts]))]
        return out

    def strongest(self, texts: list[bytes]) -> np.ndarray:
        """Max-pooled answers of whole texts, (texts, FILTERS)."""
        best = np.full((len(texts), self.filters.shape[2]), -np.inf, np.float32)
        parts, owners, held = [], [], 0

        def flush():
            ends = np.cumsum([len(codes) for codes, _ in parts]) // 2
            starts = np.concatenate([[0], ends[:-1]])
            cuts = np.stack([starts, ends - WIDTH // 2 + 1], axis=1).ravel()  # windows across two parts are left out
            np.maximum.at(best, owners, np.maximum.reduceat(self.answers(parts), cuts[:-1], axis=0)[::2])

        for i, text in enumerate(texts):
            for chunk in _chunks(text):
                parts.append(chunk)
                owners.append(i)
                held += len(chunk[0])
                if held >= CHUNK_BYTES:
                    flush()
                    parts, owners, held = [], [], 0
        if parts:
            flush()
        return best

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        logits = np.maximum(self.strongest(texts), 0).astype(np.float64) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, steps: int = 1500, batch: int = 32, rate: float = 0.01, seed: int = 11) -> ByteNetwork:
    """Fit a network to texts and labels (1: good) by Adam on the log loss.

    Through max-pooling, only the window with the strongest answer of each filter gets a gradient.
    With labels of one kind only, the score is the same for all texts.
    """
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    net = ByteNetwork(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)), rng.normal(0, 0.1, (WIDTH, FILTERS)), rng.normal(0, 0.3, FILTERS), float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        net.weights[:] = 0
        return net
    inputs = [np.frombuffer(_padded(t), np.uint8) for t in texts]
    inputs = [(codes, _patterns(_repeats(codes))) for codes in inputs]
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (net.filters, net.repeats, net.weights, np.zeros(1))]
    order: list[int] = []
    for step in range(1, steps + 1):
        if len(order) < batch:
            order += rng.permutation(len(texts)).tolist()
        chosen, order = order[:batch], order[batch:]
        places, repeated, best = [], [], []
        filters, answers = net.filters.astype(np.float32), (FLAGS @ net.repeats).astype(np.float32)
        for i in chosen:
            codes, patterns = inputs[i]
            windows = np.arange(len(patterns)) * STRIDE
            out = sum(filters[j][codes[windows + j]] for j in range(WIDTH))
            out += answers[patterns]
            top = out.argmax(axis=0)
            best.append(out[top, np.arange(FILTERS)])
            places.append(codes[top[None, :] * STRIDE + np.arange(WIDTH)[:, None]])  # the bytes of those windows
            repeated.append(FLAGS[patterns[top]])
        best, places = np.array(best, np.float64), np.array(places)
        shown = np.maximum(best, 0)
        error = (1 / (1 + np.exp(-(shown @ net.weights + net.bias))) - labels[chosen]) / len(chosen)
        back = error[:, None] * net.weights * (best > 0)
        change = np.zeros_like(net.filters)
        np.add.at(change, (np.arange(WIDTH)[None, :, None], places, np.arange(FILTERS)[None, None, :]), back[:, None, :])
        speed = rate * (1 - step / (steps + 1))
        moves = []
        for (mean, square), g in zip(state, (change, np.einsum("df,dfw->wf", back, np.array(repeated)), shown.T @ error, np.array([error.sum()])), strict=True):
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            moves.append(speed * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8))
        net.filters -= moves[0]
        net.repeats -= moves[1]
        net.weights -= moves[2]
        net.bias -= float(moves[3][0])
    return net


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, by their id, that no network learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                rows: int = FIT_ROWS, chars: int = FIT_CHARS) -> ByteNetwork:
    """Fit on at most ``rows`` labelled texts that are not held out, of at most ``chars`` characters each.

    The rows are drawn by a hash of their id.  Only texts and labels are learned from.  Labels that are null,
    or whose document is missing, are not used.  Without any, every text scores one half.
    """
    known = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
             .where(F.col("id").isNotNull() & F.col("label").isin(0, 1) & ~held_out("id")))
    drawn = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(rows))  # at most ``rows`` ids and labels
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where(F.length("text") <= chars)
    sample = texts.join(drawn, "id").orderBy("id", "text").limit(rows).select("text", "label").toArrow()
    return train([t.encode() for t in sample["text"].to_pylist()], np.array(sample["label"].to_pylist(), float))


def _scores(net: ByteNetwork, texts: pa.Array) -> np.ndarray:
    return net.score([t or b"" for t in texts.cast(pa.binary()).to_pylist()])


def score_quality(docs: DataFrame, net: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row, from its whole text.

    Null texts score as empty ones.  Null and repeated ids are kept as they are, one row each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(net, batch.column(1)))], ["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, run, "doc_id long, score double")


def keep_good(docs: DataFrame, net: ByteNetwork, min_score: float = KEEP_SCORE, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores ``min_score`` or more, with all their columns."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(net, batch.column(at)) >= min_score))

    return map_batches(docs, run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score_quality(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
