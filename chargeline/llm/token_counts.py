"""Greedy word-piece lengths of whole texts, without building the pieces.

A word is split greedily: at each place the longest vocabulary entry that matches.  The vocabulary
is a trie.  Where a node has no edge for the next byte, its failure link leads to the node where
matching goes on, and the node holds how many tokens are finished ("popped") on the way, so a word
takes time linear in its length.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.llm.bpe import BYTE_TOKENIZER, token_bytes
from chargeline.llm.pieces import PieceEncoder
from chargeline.llm.storage import read_table
from chargeline.llm.tasks import map_batches
from chargeline.llm.tokenizer import read_tokenizer

ROOT, NONE = 0, -1


class LongestMatch:
    """Counts the greedy pieces of words over a vocabulary of byte strings."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.edges: list[dict[int, int]] = [{}]
        whole = set()
        for token in filter(None, vocabulary):
            node = ROOT
            for b in token:
                if b not in self.edges[node]:
                    self.edges[node][b] = len(self.edges)
                    self.edges.append({})
                node = self.edges[node][b]
            whole.add(node)
        self.fail, self.popped = [NONE] * len(self.edges), [0] * len(self.edges)
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for b, node in self.edges[parent].items():
                queue.append(node)
                if node in whole:
                    self.fail[node], self.popped[node] = ROOT, 1
                    continue
                at, popped = self.fail[parent], self.popped[parent]
                while at != NONE and b not in self.edges[at]:
                    popped += self.popped[at]
                    at = self.fail[at]
                if at != NONE:
                    self.fail[node], self.popped[node] = self.edges[at][b], popped

    def count(self, word: bytes) -> int:
        """Pieces of a word; 1 (the unknown token) if greedy matching gets stuck."""
        edges, fail, popped = self.edges, self.fail, self.popped
        node = pieces = 0
        for b in word:
            while (follow := edges[node].get(b)) is None:
                pieces += popped[node]
                node = fail[node]
                if node == NONE:
                    return 1
            node = follow
        while node != ROOT:
            pieces += popped[node]
            node = fail[node]
            if node == NONE:
                return 1
        return pieces


@lru_cache(maxsize=2)
def word_counter(definition: str) -> PieceEncoder:
    """Counter for a byte-level vocabulary, where a word follows a space.  One per worker process."""
    match = LongestMatch(token_bytes(json.loads(definition)).values())
    return PieceEncoder(str.split, lambda words: ([match.count(b" " + w.encode())] for w in words), lambda text, at: text.find(" ", at))


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every row, over its whole text.

    Words are what white space separates.  Null and empty texts count 0; null or repeated ids are kept as
    they are, one row each, and other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = word_counter(shared.value)
        for batch in batches:
            counts = [(len(c), int(c.sum(dtype=np.int64))) for c in counter.ids(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1))],
                                             ["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(rows, count, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return count_tokens(read_table(spark, tables_dir, "documents"), read_tokenizer(BYTE_TOKENIZER))
