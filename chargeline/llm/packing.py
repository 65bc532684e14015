"""Packing of documents into training sequences of several context sizes.

Every document becomes its token ids and an end id.  Full windows are cut off first.  What is left
is routed to a tier, the smallest context size that holds it.  The longest tier is packed first:
each of its windows takes one remainder, and shorter tiers fill its gap, the best fit first and a
cut piece last, so the window is full.  Shorter tiers are then packed among themselves the same
way.  The few tokens left at the end of a task become sequences whose lengths are powers of two, so
no sequence needs padding.

Each task packs the documents it reads in blocks of bounded size: nothing is shuffled, and a hot
source or a very long document adds no skew beyond its own text.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.llm.storage import read_table
from chargeline.llm.tasks import map_batches
from chargeline.llm.tokenizer import WORD_TOKENIZER, read_tokenizer, word_encoder

TIERS = (256, 512, 1024, 2048)
STEP_SEQUENCES = 64  # sequences that one training step takes
BLOCK_TOKENS = 4_000_000  # tokens that a task packs together
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "sequence_tokens long, step_group long, tokens binary")


@dataclass(order=True)
class Piece:
    """A run of one document's ids that lies in one sequence."""

    length: int
    doc: int = field(compare=False)  # position among the documents of the block
    start: int = field(compare=False)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return Piece(length, self.doc, self.start), Piece(self.length - length, self.doc, self.start + length)


class TierPacker:
    """Packs pieces into windows; what does not fill a window yet waits for the next block."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tiers
        self.waiting: dict[int, list[Piece]] = {t: [] for t in tiers}  # by tier, shortest first
        self.tokens = dict.fromkeys(tiers, 0)

    def _put(self, piece: Piece) -> None:
        tier = next(t for t in self.tiers if t >= piece.length)
        insort(self.waiting[tier], piece)
        self.tokens[tier] += piece.length

    def _take(self, tier: int, at: int = -1) -> Piece:
        piece = self.waiting[tier].pop(at)
        self.tokens[tier] -= piece.length
        return piece

    def route(self, doc: int, length: int) -> Iterator[list[Piece]]:
        """Full windows of a document; its remainder goes to the smallest tier that holds it."""
        top = self.tiers[-1]
        for start in range(0, length - top + 1, top):
            yield [Piece(top, doc, start)]
        if rest := length % top:
            self._put(Piece(rest, doc, length - rest))

    def _fill(self, window: list[Piece], gap: int, tiers: tuple[int, ...]) -> None:
        """Fill the gap from ``tiers``, which hold enough: the longest pieces that fit, then a cut one."""
        for tier in reversed(tiers):
            while gap and (at := bisect_right(self.waiting[tier], gap, key=lambda p: p.length)):
                window.append(self._take(tier, at - 1))
                gap -= window[-1].length
        if gap:  # every piece left is longer than the gap
            head, tail = self._take(next(t for t in tiers if self.waiting[t]), 0).cut(gap)
            window.append(head)
            self._put(tail)

    def windows(self) -> Iterator[list[Piece]]:
        """Full windows of the waiting pieces, from the longest tier to the shortest."""
        for i in range(len(self.tiers) - 1, -1, -1):
            size, fillers = self.tiers[i], self.tiers[: i + 1]
            while self.waiting[size] and sum(self.tokens[t] for t in fillers) >= size:
                window = [self._take(size)]
                self._fill(window, size - window[0].length, fillers)
                yield window

    def rest(self) -> Iterator[list[Piece]]:
        """All pieces still waiting, in sequences whose lengths are falling powers of two."""
        pieces = [p for t in reversed(self.tiers) for p in reversed(self.waiting[t])]
        self.__init__(self.tiers)
        left = sum(p.length for p in pieces)
        while left:
            size = min(self.tiers[-1], 1 << (left.bit_length() - 1))
            window, gap = [], size
            while gap:
                piece = pieces.pop(0)
                if piece.length > gap:
                    piece, tail = piece.cut(gap)
                    pieces.insert(0, tail)
                window.append(piece)
                gap -= piece.length
            yield window
            left -= size


def step_groups(windows: list[list[Piece]], per_step: int = STEP_SEQUENCES) -> list[int]:
    """Step of each window.  Steps get equally many windows, and nearly equal attention work.

    The work of a window is the sum of its pieces' squared lengths; the heaviest window left goes to
    the lightest step that has room.
    """
    count = -(-len(windows) // per_step)
    work = [sum(p.length**2 for p in w) for w in windows]
    steps, out = [(0, 0, s) for s in range(count)], [0] * len(windows)
    for i in sorted(range(len(windows)), key=lambda i: -work[i]):
        load, held, step = heapq.heappop(steps)
        out[i] = step
        if held + 1 < per_step:
            heapq.heappush(steps, (load + work[i], held + 1, step))
    return out


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, tiers: tuple[int, ...] = TIERS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents; one row per piece, with its ids as little-endian unsigned 32-bit ``tokens``.

    ``sequence_tokens`` is the length of the piece's sequence: one of ``tiers`` or, at the end of a
    task, a smaller power of two.  ``step_group`` numbers the training steps.  ``tiers`` are powers of
    two, in ascending order.

    Null texts are empty and hold the end id alone.  A null id stays null, and rows that repeat an id
    are packed one by one.  Other columns are not read.  An empty table gives no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(shared.value), TierPacker(tiers)
        # Sequences and steps are numbered within the task, which owns 2**40 numbers.
        sequence = step = TaskContext.get().partitionId() << 40
        held: dict[int, tuple[int | None, np.ndarray]] = {}
        windows: list[list[Piece]] = []
        tokens = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, step, held, windows, tokens
            steps = step_groups(windows)
            for at in range(0, len(windows), 2000):
                rows = []
                for window, group in zip(windows[at : at + 2000], steps[at : at + 2000], strict=True):
                    offset, size = 0, sum(p.length for p in window)
                    for p in window:
                        doc_id, ids = held[p.doc]
                        rows.append((doc_id, p.start, p.length, len(ids), sequence, offset, size, step + group,
                                     ids[p.start : p.start + p.length].tobytes()))
                        offset += p.length
                    sequence += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [*[pa.int64()] * 8, pa.binary()], strict=True)], names)
            step += max(steps, default=-1) + 1
            waiting = {p.doc for pool in packer.waiting.values() for p in pool}
            held, windows, tokens = {d: held[d] for d in waiting}, [], 0

        number = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.ids(batch.column(1).to_pylist()), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
                held[number] = doc_id, ids
                windows += packer.route(number, len(ids))
                number, tokens = number + 1, tokens + len(ids)
                if tokens >= BLOCK_TOKENS:
                    windows += packer.windows()
                    yield from flush()
        windows += [*packer.windows(), *packer.rest()]
        yield from flush()

    names = [c.split()[0] for c in PIECES.split(", ")]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, pack, PIECES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with the CRC-32 of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), read_tokenizer(WORD_TOKENIZER), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_tokens", "step_group")
