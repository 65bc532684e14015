"""Token ids of whole texts, put together from the ids of their distinct pieces.

Most pieces (words) of a corpus repeat, so each Python worker encodes a piece once and gathers
the rest with numpy.  This is exact where the tokenizer never joins characters across the places
at which a text is cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np

# Characters that are cut and looked up together; longer texts go through in parts of this size.
BLOCK_CHARS = 2_000_000


class _Slots(dict):
    """Piece -> position in the tables of ids.  Once ``keep`` pieces are held, further ones last for one block."""

    def __init__(self, keep: int):
        self.keep, self.passing, self.new = keep, {}, []

    def __missing__(self, piece: str) -> int:
        slot = self.passing.get(piece)
        if slot is None:
            slot = len(self) + len(self.passing)
            (self if len(self) < self.keep else self.passing)[piece] = slot
            self.new.append(piece)
        return slot


def gather(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``flat[starts[i] : starts[i] + counts[i]]``, one after the other."""
    before = np.cumsum(counts) - counts
    return flat[np.repeat(starts - before, counts) + np.arange(int(counts.sum()))]


class PieceEncoder:
    """Encodes texts by their pieces.

    ``cut`` splits a text into pieces, ``encode`` returns the ids of each of a list of pieces, and
    ``part_end`` gives the first place from a position on where a long text may be cut (or -1).
    """

    def __init__(self, cut: Callable[[str], list[str]], encode: Callable[[list[str]], Iterable[list[int]]],
                 part_end: Callable[[str, int], int], keep: int = 800_000):
        self.cut, self.encode, self.part_end = cut, encode, part_end
        self.slots = _Slots(keep)
        self.flat, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _block(self, texts: list[str]) -> list[np.ndarray]:
        slots = self.slots
        cuts = [self.cut(t) for t in texts]
        sizes = np.fromiter(map(len, cuts), np.int64, len(cuts))
        found = np.fromiter(map(slots.__getitem__, chain.from_iterable(cuts)), np.int64, int(sizes.sum()))
        if slots.new:
            ids = list(self.encode(slots.new))
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            self.counts = np.concatenate([self.counts, counts])
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(ids), np.uint32, int(counts.sum()))])
            slots.new = []
        starts = np.cumsum(self.counts) - self.counts
        counts = self.counts[found]
        out = gather(self.flat, starts[found], counts)
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(sizes)]
        if slots.passing:
            slots.passing = {}
            self.counts = self.counts[: len(slots)]
            self.flat = self.flat[: int(self.counts.sum())].copy()
        return np.split(out, ends[:-1])

    def _parts(self, text: str) -> Iterator[str]:
        at = 0
        while len(text) - at > BLOCK_CHARS and (end := self.part_end(text, at + BLOCK_CHARS)) > 0:
            yield text[at:end]
            at = end
        yield text[at:]

    def ids(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of every text, in order; a null text is empty."""
        block, chars = [], 0
        for text in texts:
            text = text or ""
            if block and chars + len(text) > BLOCK_CHARS:
                yield from self._block(block)
                block, chars = [], 0
            if len(text) > BLOCK_CHARS:
                yield np.concatenate([self._block([part])[0] for part in self._parts(text)])
            else:
                block.append(text)
                chars += len(text)
        if block:
            yield from self._block(block)
