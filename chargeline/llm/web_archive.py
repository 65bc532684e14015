"""Web archives packaged as ZIP files: WARC records that are read where they lie.

An archive (the public WACZ layout) is a ZIP file with ``archive/data.warc.gz`` and
``indexes/index.cdxj``, both stored without ZIP compression.  Every WARC record is a gzip member of
its own, and the index names its place.  So a reader fetches the end of the file, the directory and
the index, and then only the byte ranges of records; nothing is unpacked.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeline.llm.storage import file_system, new_folder, read_table
from chargeline.llm.tasks import map_batches

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
RUN_BYTES = 8_000_000  # neighbouring records that are fetched together
FULL = 0xFFFFFFFF  # a 32-bit field whose value stands in the ZIP64 extra field
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"


@dataclass
class Member:
    name: str
    method: int
    size: int
    packed: int
    header: int


def zip_members(source, size: int) -> list[Member]:
    """The members of an open ZIP file, from its central directory and, for large files, the ZIP64 one."""
    tail = min(size, 22 + 65_535 + 20)  # end record, longest comment, ZIP64 locator
    source.seek(size - tail)
    data = source.read(tail)
    at = data.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HLL", data, at + 10)
    if at >= 20 and data[at - 20 : at - 16] == b"PK\6\7":
        source.seek(struct.unpack_from("<Q", data, at - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", source.read(56), 32)
    source.seek(start)
    data, at, members = source.read(length), 0, []
    for _ in range(count):
        if data[at : at + 4] != b"PK\1\2":
            raise ValueError("damaged ZIP directory")
        method = struct.unpack_from("<H", data, at + 10)[0]
        packed, plain, name, extra, comment = struct.unpack_from("<LLHHH", data, at + 20)
        header = struct.unpack_from("<L", data, at + 42)[0]
        fields, end = at + 46 + name, at + 46 + name + extra
        while fields + 4 <= end:
            kind, n = struct.unpack_from("<HH", data, fields)
            if kind == 1:
                large = iter(struct.unpack_from(f"<{n // 8}Q", data, fields + 4))
                plain, packed, header = (next(large) if v == FULL else v for v in (plain, packed, header))
            fields += 4 + n
        members.append(Member(data[at + 46 : at + 46 + name].decode(), method, plain, packed, header))
        at = end + comment
    return members


def member_start(source, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed, so its records can't be read in place")
    source.seek(member.header)
    name, extra = struct.unpack_from("<HH", source.read(30), 26)
    return member.header + 30 + name + extra


def warc_record(record_id: str, url: str | None, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A response record, or a revisit record without payload if it refers to another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    if url:
        fields["WARC-Target-URI"] = url
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in lines}, rest


def parse_record(data: bytes) -> dict:
    """Fields of one WARC record.  A response whose payload does not have its digest raises an error."""
    fields, rest = _headers(data)
    http, payload = _headers(rest[: int(fields["content-length"])])
    revisit = fields["warc-type"] == "revisit"
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
    refers = fields.get("warc-refers-to")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"),
            "payload_bytes": int(http["content-length"]), "payload_digest": digest, "refers_to": refers and refers.strip("<>"),
            "payload": None if revisit else payload}


RECORD = "record_id string, record_type string, url string, payload_bytes long, payload_digest string, refers_to string, payload binary"
RECORD_ARROW = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]]) for c in RECORD.split(", ")])


def write_web_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for every page to archives under ``folder``; returns their paths (also in ``folder/files``).

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the smallest id is
    a response and the others revisit it.  Null html is an empty payload.  Pages that repeat the smallest
    id are all responses, and pages without an id revisit like others but are never revisited, unless no
    copy has an id: then all are responses.  Null urls are left out, and characters that urls can't hold
    are escaped.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "utf-8")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = (rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    # Keyed by the reversed digest, so that both sides are exchanged anew and a payload of many pages can be split.
    rows = rows.withColumn("key", F.reverse("digest")).join(first.select(F.reverse("digest").alias("key"), "first"), "key", "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, top = file_system(folder)
        storage.create_dir(top, recursive=True)
        name, index, total, hashed = f"{uuid.uuid4().hex}.wacz", [], 0, hashlib.sha256()
        with storage.open_output_stream(f"{top}/{name}", compression=None) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                for batch in batches:
                    for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                        record_id = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"{PAGE_ID}{page_id}"
                        url = url and quote(url, safe="%/:=&?~#+!$,;'@()*[]")
                        digest = base64.b32encode(bytes.fromhex(digest)).decode()
                        gzip = zlib.compressobj(6, wbits=31)
                        refers_to = None if refers_to is None else f"{PAGE_ID}{refers_to}"
                        data = gzip.compress(warc_record(record_id, url, date, payload, digest, refers_to)) + gzip.flush()
                        records.write(data)
                        hashed.update(data)
                        place = {"url": url, "digest": f"sha1:{digest}", "offset": total, "length": len(data), "filename": "data.warc.gz"}
                        index.append(f"{url or record_id} {date.translate({ord(c): None for c in '-:TZ'})} {json.dumps(place)}\n")
                        total += len(data)
            package.writestr(INDEX, "".join(sorted(index)))
            resource = {"name": "data.warc.gz", "path": RECORDS, "hash": f"sha256:{hashed.hexdigest()}", "bytes": total}
            package.writestr("datapackage.json", json.dumps({"profile": "data-package", "wacz_version": "1.1.1", "resources": [resource]}))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

    map_batches(rows.select("page_id", "url", "payload", "digest", refers.alias("refers_to")), write, "path string, records long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def read_web_archives(archives: DataFrame, path_col: str = "path") -> DataFrame:
    """All records of the archives named in ``path_col``, one row each; the payload of a revisit is null.

    First the indexes are read, then runs of neighbouring records are dealt out to all tasks, so the
    records of one large archive are read in parallel.  Null paths are skipped; a repeated path is read again.
    """
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                storage, inner = file_system(path)
                with storage.open_input_file(inner) as source:
                    members = {m.name: m for m in zip_members(source, source.size())}
                    start = member_start(source, members[RECORDS])
                    source.seek(member_start(source, members[INDEX]))
                    lines = source.read(members[INDEX].size).decode().splitlines()
                places = sorted((int(p["offset"]), int(p["length"])) for p in (json.loads(line[line.index("{") :]) for line in lines))
                runs: list[list[tuple[int, int]]] = []
                for offset, length in places:
                    if not runs or offset + length - runs[-1][0][0] > RUN_BYTES:
                        runs.append([])
                    runs[-1].append((offset, length))
                if runs:
                    yield pa.RecordBatch.from_pydict({"path": [path] * len(runs), "start": [start + r[0][0] for r in runs],
                                                      "places": [[[o - r[0][0], n] for o, n in r] for r in runs]})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                storage, inner = file_system(run["path"])
                with storage.open_input_file(inner) as source:
                    source.seek(run["start"])
                    data = source.read(sum(run["places"][-1]))
                rows, held = [], 0
                for offset, length in run["places"]:
                    rows.append(parse_record(zlib.decompress(data[offset : offset + length], wbits=31)))
                    held += len(rows[-1]["payload"] or b"")
                    if held > RUN_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_ARROW)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_ARROW)

    paths = archives.select(F.col(path_col).alias("path")).where("path is not null")
    tasks = archives.sparkSession.sparkContext.defaultParallelism * 4
    runs = map_batches(paths.repartition(tasks), locate, "path string, start long, places array<array<long>>")
    return map_batches(runs.repartition(tasks), read, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all crawled pages, and list them as read back from the archives."""
    archives = write_web_archives(read_table(spark, tables_dir, "pages"), new_folder(spark, tables_dir, "web_archives"))
    page = lambda c: F.when(F.col(c).startswith(PAGE_ID), F.substring(c, len(PAGE_ID) + 1, 20)).cast("long")
    return read_web_archives(archives).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                              page("refers_to").alias("refers_to"), "url")
