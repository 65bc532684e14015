"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one last token in its BPE encoding.  An automaton over
the vocabulary lists the tokens that end at each byte; of these, the last token is the one that is
compatible with the last token of the prefix before it.  Following the stored tokens back from the
end gives the exact ids, in time linear in the length, without merging pairs.

Two neighbours are compatible if merging their joined bytes gives the same two tokens again.  That
is decided by undoing their merges, latest first, and asking at each step whether the two symbols
that touch would have been merged with each other sooner.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from chargeline.llm.pieces import PieceEncoder
from chargeline.llm.storage import read_table
from chargeline.llm.tasks import map_batches
from chargeline.llm.tokenizer import read_tokenizer

BYTE_TOKENIZER = "byte_bpe_50k.json"

# How the byte-level pre-tokenizer splits text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# No token of SPLIT reaches from a character that is no white space into white space after it.
CHUNK = regex.compile(r"\s*\S+|\s+")
CHUNK_END = regex.compile(r"(?<=\S)\s")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take U+0100 onwards in turn.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


def token_bytes(parts: dict) -> dict[int, bytes]:
    """The bytes of every id in the vocabulary of a parsed tokenizer file."""
    to_byte = {s: b for b, s in enumerate(byte_symbols())}
    return {i: bytes(to_byte[c] for c in token) for token, i in parts["model"]["vocab"].items()}


class BytePairEncoder:
    """Encoder for one byte-level BPE vocabulary, from the content of its tokenizer file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        ids = parts["model"]["vocab"]
        self.bytes_of = token_bytes(parts)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None

        # Merges in order: the pair (left, right) becomes a token; a byte has order -1 and no parts.
        self.order, self.left, self.right, self.merged = {}, {}, {}, {}
        for order, pair in enumerate(parts["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            token = ids[a + b]
            self.merged[ids[a], ids[b]] = order
            self.order[token], self.left[token], self.right[token] = order, ids[a], ids[b]
        self.automaton = ahocorasick.Automaton()
        # Only tokens that merging their own bytes gives can come out; parts precede wholes in merge order.
        exact = {i for token, i in ids.items() if len(token) == 1 and i not in self.special.values()}
        for i, order in self.order.items():
            if self.left[i] in exact and self.right[i] in exact and self.fit(self.left[i], self.right[i], order):
                exact.add(i)
        self.exact = {self.bytes_of[i].decode("latin-1"): i for i in exact}
        for data, i in self.exact.items():
            self.automaton.add_word(data, (i, len(data)))
        self.automaton.make_automaton()
        self.compatible: dict[int, bool] = {}  # by both tokens in one number
        self.pieces = PieceEncoder(CHUNK.findall, self.encode_chunks, lambda text, at: m.start() if (m := CHUNK_END.search(text, at)) else -1,
                                   keep=250_000)

    def fit(self, a: int, b: int, until: int | None = None) -> bool:
        """Whether the BPE encoding of the joined bytes of tokens ``a`` and ``b`` is just ``a, b``.

        With ``until``, only merges before that one are carried out.
        """
        until = len(self.merged) if until is None else until  # when the two symbols that touch stop touching
        while self.merged.get((a, b), until) >= until:
            made_a, made_b = self.order.get(a, -1), self.order.get(b, -1)
            if made_a < 0 and made_b < 0:
                return True
            if made_a > made_b:
                until, a = made_a, self.right[a]
            else:  # of equal merges the leftmost goes first, so one across the border precedes b's
                until, b = made_b + 1, self.left[b]
        return False

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece of SPLIT."""
        data = piece.encode().decode("latin-1")  # a character for each byte
        if (whole := self.exact.get(data)) is not None:
            return [whole]
        last, starts = [-1] * (len(data) + 1), [0] * (len(data) + 1)
        known = self.compatible
        for end, (token, size) in self.automaton.iter(data):
            end += 1
            if last[end] >= 0:
                continue
            if size < end:
                pair = last[end - size] << 32 | token
                if (good := known.get(pair)) is None:
                    good = known[pair] = self.fit(last[end - size], token)
                if not good:
                    continue
            last[end], starts[end] = token, end - size
        ids, at = [], len(data)
        while at:
            ids.append(last[at])
            at = starts[at]
        ids.reverse()
        return ids

    def encode_chunks(self, chunks: list[str]) -> Iterator[list[int]]:
        if len(self.compatible) > 2_000_000:
            self.compatible.clear()
        for chunk in chunks:
            yield [i for piece in SPLIT.findall(chunk) for i in self.encode_piece(piece)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of every text.  Special tokens spelled out in a text get their own id, and null is empty."""
        texts = ["" if t is None else t for t in texts]
        for text, ids in zip(texts, self.pieces.ids("" if self._special_in(t) else t for t in texts), strict=True):
            if self._special_in(text):
                parts, at = [], 0
                for found in self.specials.finditer(text):
                    parts += [*self.pieces.ids([text[at : found.start()]]), np.array([self.special[found[0]]], np.uint32)]
                    at = found.end()
                ids = np.concatenate([*parts, *self.pieces.ids([text[at:]])])
            yield ids

    def _special_in(self, text: str) -> bool:
        return any(s in text for s in self.special)


@lru_cache(maxsize=2)
def codec(definition: str) -> BytePairEncoder:
    """One encoder per worker process."""
    return BytePairEncoder(definition)


@lru_cache(maxsize=2)
def all_bytes(definition: str) -> dict[int, bytes]:
    """The bytes of every id, special tokens included."""
    parts = json.loads(definition)
    return token_bytes(parts) | {t["id"]: t["content"].encode() for t in parts["added_tokens"]}


def decode(ids: np.ndarray, table: dict[int, bytes]) -> str:
    """Text of the ids; bytes that form no character become U+FFFD."""
    return b"".join(map(table.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _map_column(docs: DataFrame, id_col: str, column: str, tokenizer: str, out: str, kind: DataType, convert) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(column).alias("value"))
    schema = StructType([rows.schema["doc_id"], StructField(out, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), convert(shared.value, batch.column(1))], ["doc_id", out])

    return map_batches(rows, run, schema)


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row.

    Null and empty texts have no ids; null or repeated ids of documents are kept as they are, and other
    columns are not read.
    """
    def convert(definition: str, texts: pa.Array) -> pa.Array:
        ids = list(codec(definition).encode(texts.to_pylist()))
        ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*ids, np.empty(0, np.uint32)]).astype(np.int32)))

    return _map_column(docs, id_col, text_col, tokenizer, "ids", ArrayType(IntegerType()), convert)


def decode_ids(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id`` and ``text`` of every row of ids; null ids give an empty text."""
    def convert(definition: str, ids: pa.Array) -> pa.Array:
        table = all_bytes(definition)
        values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        return pa.array([decode(values[a:b], table) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())

    return _map_column(encoded, id_col, ids_col, tokenizer, "text", StringType(), convert)


def encoding_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: number of ids, and digests of the ids and of the decoded text."""
    tokenizer = read_tokenizer(BYTE_TOKENIZER)
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), tokenizer)
    digests = encoded.select(F.struct("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                                      F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256")).alias("row"), "ids")
    decoded = decode_ids(digests, tokenizer, id_col="row")
    return decoded.select("doc_id.*", F.sha2("text", 256).alias("decoded_sha256"))
