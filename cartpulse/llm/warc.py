"""WARC archives: a gzip member per record, written by Spark tasks and read back sequentially.

A reader task walks through one archive: it decompresses member by member in small steps,
takes the content by its declared length and verifies its digests, so it holds one record at a time.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from cartpulse.llm.stored import new_folder, stored

STEP = 1 << 16
BATCH_BYTES = 8 << 20
MIN_REVISIT_BYTES = 100
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("verified", pa.bool_())])
RECORDS_SQL = "record_id string, record_type string, uri string, refers_to string, payload binary, payload_bytes bigint, payload_digest string, verified boolean"


def header_value(text: str) -> str:
    """``text`` on one line: control characters are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def record_bytes(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One uncompressed record: a response with its payload, or a revisit that names the record holding the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    content = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{header_value(record_id)}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri and header_value(uri),
        "WARC-Profile": refers_to and IDENTICAL,
        "WARC-Refers-To": refers_to and f"<{header_value(refers_to)}>",
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(payload).hexdigest(),
        "WARC-Block-Digest": "sha256:" + hashlib.sha256(content).hexdigest(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(content)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return f"WARC/1.1\r\n{head}\r\n".encode() + content + b"\r\n\r\n"


def members(stream: BinaryIO, name: str) -> Iterator[bytes]:
    """The content of each gzip member in turn, decompressed step by step."""
    rest = stream.read(STEP)
    while rest:
        unpacker, content = zlib.decompressobj(31), bytearray()
        while not unpacker.eof:
            if not rest and not (rest := stream.read(STEP)):
                raise EOFError(f"{name} ends inside a record")
            content += unpacker.decompress(rest)
            rest = unpacker.unused_data
        yield bytes(content)
        rest = rest or stream.read(STEP)


def parse_fields(lines: bytes) -> dict[str, str]:
    """Header lines after the first, by lower-case name."""
    pairs = (line.partition(":") for line in lines.decode().split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def parse_record(record: bytes, name: str) -> tuple:
    """A record's values in the order of ``RECORDS``; ``verified`` is false where a digest doesn't match its content."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = parse_fields(head)
    length = int(fields["content-length"])
    content = rest[:length]
    if not head.startswith(b"WARC/") or len(content) < length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{name} has a record whose content is not {length} bytes long")
    http, _, payload = content.partition(b"\r\n\r\n")
    stated = fields["warc-payload-digest"].removeprefix("sha256:")
    verified = fields["warc-block-digest"] == "sha256:" + hashlib.sha256(content).hexdigest()
    revisit = fields["warc-type"] == "revisit"
    digest = stated if revisit else hashlib.sha256(payload).hexdigest()
    size = int(parse_fields(http)["content-length"]) if revisit else len(payload)
    ids = [fields[k].strip("<>") if k in fields else None for k in ("warc-record-id", "warc-refers-to")]
    return ids[0], fields["warc-type"], fields.get("warc-target-uri"), ids[1], None if revisit else payload, size, digest, verified and digest == stated


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write (record_id, uri, payload, refers_to) as one archive per partition; returns (path, n_records).

    Only archives of tasks that succeeded are listed; files of lost attempts have names of their
    own and are never read. A null payload is empty. A record with ``refers_to`` becomes a revisit.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, n, date = f"{uuid4().hex}.warc.gz", 0, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for record_id, uri, payload, refers_to in zip(*batch.columns, strict=True):
                    out.write(gzip.compress(record_bytes(record_id.as_py(), uri.as_py(), payload.as_py() or b"", refers_to.as_py(), date), 6))
                    n += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": pa.array([n], pa.int64())})

    rows = records.select(F.col("record_id").cast("string"), F.col("uri").cast("string"), F.col("payload").cast("binary"), F.col("refers_to").cast("string"))
    return stored(rows.mapInArrow(write, "path string, n_records bigint"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives listed in ``path``, with its payload; one task reads an archive from start to end.

    Columns are those of ``RECORDS``. A revisit has no payload but its length and digest.
    An archive that is cut off or wrongly framed is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            store, place = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(place, compression=None) as stream:
                for record in members(stream, path):
                    rows.append(parse_record(record, path))
                    held += len(record)
                    if held > BATCH_BYTES:
                        yield to_batch(rows)
                        rows, held = [], 0
            yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], field.type) for i, field in enumerate(RECORDS)], schema=RECORDS)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, RECORDS_SQL)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) in ``folder`` and list the archives.

    Of pages with equal html of at least ``MIN_REVISIT_BYTES`` bytes, the one with the smallest page_id is
    written in full and the others as revisits of it. Null html is empty. Every row is a
    record, repeated rows too; rows that share the smallest page_id are all written in full, and
    a missing page_id ranks last.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    named = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string").alias("uri"), html.alias("payload"), F.sha2(html, 256).alias("digest"))
    firsts = named.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.count("*").alias("n"), F.min("page_id").alias("first")).where("n > 1 AND first IS NOT NULL")
    record_id = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    rows = named.join(stored(firsts, "firsts"), "digest", "left").select(record_id("page_id").alias("record_id"), "uri", "payload", F.when(F.expr("NOT page_id <=> first AND first IS NOT NULL"), record_id("first")).alias("refers_to"))
    return write_archives(rows, folder)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder, read them back and report each record."""
    archives = archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), new_folder(spark, "warc"))
    page = lambda c: F.expr(f"try_cast(substring({c}, 10) AS bigint)")
    return read_archives(archives).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "verified")
