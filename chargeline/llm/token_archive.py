"""Token ids of a corpus as seekable Zstandard files.

A file holds one independent Zstandard frame per document, with a content checksum, then an index
frame with the document ids, then the seek table of the public seekable format: for each frame
its compressed size, its plain size and the low 32 bits of its XXH64.  Both trailing frames are
skippable, so any Zstandard tool still unpacks the whole file, while a reader that wants some
documents reads the tail and then only their frames.

Ids are little-endian unsigned integers, of two bytes where the vocabulary allows it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeline.llm.storage import file_system, new_folder, read_table
from chargeline.llm.tasks import map_batches
from chargeline.llm.tokenizer import WORD_TOKENIZER, read_tokenizer, word_encoder

SKIPPABLE, SEEK_TABLE = 0x184D2A50, 0x184D2A5E
SEEK_MAGIC = 0x8F92EAB1
CHECKSUMS = 0x80  # descriptor bit: entries hold checksums
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
INDEX = np.dtype([("doc_id", "<i8"), ("known", "u1"), ("width", "u1")])
FILES = "file string, part long, first_doc long, last_doc long, documents long, tokens long"
TOKENS = "doc_id long, start long, n_tokens long, tokens binary"


def write_archive(out, documents: Iterable[tuple[int | None, np.ndarray]], width: int) -> tuple[int, int]:
    """Write documents (id, token ids) to an open binary file; returns how many documents and tokens."""
    pack = zstandard.ZstdCompressor(level=1, write_checksum=True)
    entries, index, tokens = [], [], 0
    for doc_id, ids in documents:
        plain = ids.astype(f"<u{width}").tobytes()
        frame = pack.compress(plain)
        out.write(frame)
        entries.append((len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        index.append((doc_id or 0, doc_id is not None, width))
        tokens += len(ids)
    rows = pack.compress(np.array(index, INDEX).tobytes())
    out.write(struct.pack("<II", SKIPPABLE, len(rows)) + rows)
    entries.append((len(rows) + 8, 0, 0))
    table = np.array(entries, ENTRY).tobytes()
    out.write(struct.pack("<II", SEEK_TABLE, len(table) + 9) + table + struct.pack("<IBI", len(entries), CHECKSUMS, SEEK_MAGIC))
    return len(index), tokens


def read_archive(source, size: int, doc_ids: set[int] | None = None) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Documents of an open archive: id, tokens before it in the file, its token ids.

    Reads the tail and then the frames of ``doc_ids`` (default: all).  A damaged frame raises.
    """
    source.seek(size - 9)
    count, descriptor, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEK_MAGIC or descriptor != CHECKSUMS:
        raise ValueError("not a seekable token archive")
    source.seek(size - 9 - count * ENTRY.itemsize)
    entries = np.frombuffer(source.read(count * ENTRY.itemsize), ENTRY)
    ends = np.cumsum(entries["packed"], dtype=np.int64)
    unpack = zstandard.ZstdDecompressor()
    source.seek(int(ends[-2]) + 8 if count > 1 else 8)
    index = np.frombuffer(unpack.decompress(source.read(int(entries["packed"][-1]) - 8)), INDEX)
    before, at = 0, -1
    for row, entry, end in zip(index, entries[:-1], ends[:-1], strict=True):
        n = int(entry["plain"]) // int(row["width"])
        doc_id = int(row["doc_id"]) if row["known"] else None
        if doc_ids is None or doc_id in doc_ids:
            start = int(end) - int(entry["packed"])
            if start != at:
                source.seek(start)
            plain = unpack.decompress(source.read(int(entry["packed"])), max_output_size=int(entry["plain"]))
            if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != entry["checksum"]:
                raise ValueError(f"frame of document {doc_id} is damaged")
            at = int(end)
            yield doc_id, before, np.frombuffer(plain, f"<u{int(row['width'])}")
        before += n


def write_token_archives(docs: DataFrame, folder: str, tokenizer: str, end_id: int, vocabulary: int = 65_536,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids under ``folder`` in ascending id order.

    Returns one row per file written (also stored as ``folder/files``).  Null texts are empty; null
    ids come first; rows that repeat an id are stored one after the other.  ``tokenizer`` is the
    content of a tokenizer file whose ids, like ``end_id``, are below ``vocabulary``.

    Documents are split by ranges of their ids, one file per task.  A task that runs again writes a
    new file, and only files of finished tasks are listed, so lost executors do no harm.
    """
    width = 2 if vocabulary <= 65_536 else 4
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(shared.value), TaskContext.get().partitionId()
        bounds: list[int | None] = []

        def documents():
            for batch in batches:
                ids = batch.column(0).to_pylist()
                if ids:
                    bounds[:] = [*(bounds or ids[:1])[:1], ids[-1]]
                for doc_id, tokens in zip(ids, encoder.ids(batch.column(1).to_pylist()), strict=True):
                    yield doc_id, np.append(tokens, np.uint32(end_id))

        storage, top = file_system(folder)
        storage.create_dir(top, recursive=True)
        name = f"{part:08d}-{uuid.uuid4().hex}.zst"
        with storage.open_output_stream(f"{top}/{name}", compression=None) as out:
            count, tokens = write_archive(out, documents(), width)
        if count:
            yield pa.RecordBatch.from_pylist([{"file": name, "part": part, "first_doc": bounds[0], "last_doc": bounds[1],
                                               "documents": count, "tokens": tokens}], schema=FILES_SCHEMA)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    in_order = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(in_order, write, FILES).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


FILES_SCHEMA = pa.schema([("file", pa.string()), *((c, pa.int64()) for c in ("part", "first_doc", "last_doc", "documents", "tokens"))])


def read_token_archives(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents stored by ``write_token_archives``: ``doc_id``, ``start`` (tokens of all documents before
    it), ``n_tokens`` and ``tokens`` (the ids as little-endian unsigned 32-bit integers).

    With ``doc_ids``, only files whose range can hold one are opened, and only their frames are read.
    """
    files = spark.read.parquet(f"{folder}/files")
    # One row per file: its first position in the whole token stream.
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.withColumn("before", F.coalesce(before, F.lit(0)))
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        ids = F.array(*map(F.lit, sorted(wanted))).cast("array<bigint>")
        files = files.where(F.exists(ids, lambda i: i.between(F.col("first_doc"), F.col("last_doc"))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, top = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with storage.open_input_file(f"{top}/{row['file']}") as source:
                    rows, held = [], 0
                    for doc_id, start, ids in read_archive(source, source.size(), wanted):
                        tokens = ids.astype("<u4").tobytes()
                        rows.append((doc_id, row["before"] + start, len(ids), tokens))
                        held += len(tokens)
                        if held > 16_000_000:
                            yield _tokens_batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _tokens_batch(rows)

    # A file is a task's worth of work, so files are dealt out one by one.
    return map_batches(files.select("file", "before").repartition(max(1, files.count())), read, TOKENS)


def _tokens_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "tokens": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds.values(), strict=True)], list(kinds))


def token_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all documents as token archives and read them back: place, length and CRC-32 of each document's ids."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_folder(spark, tables_dir, "token_archives")
    write_token_archives(docs, folder, read_tokenizer(WORD_TOKENIZER), end_id=2)
    return read_token_archives(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
