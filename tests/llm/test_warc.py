"""Archives read back exactly as written, and damaged ones noticed."""

import gzip
import hashlib
import io

import pytest

from cartpulse.llm import warc

SCHEMA = "page_id bigint, url string, html string, payload string"


def test_round_trip(spark, scratch):
    long = "é" * 60
    pages = [(7, "http://a/", long, "clash"), (3, None, long, None), (9, "u\r\nX: y", "short", None), (10, "u", "short", None), (11, "u", None, None), (None, "u", long, None), (12, "u", "x\r\n\r\ny" * 20_000, None), (12, "u", "x\r\n\r\ny" * 20_000, None)]
    archives = warc.archive_pages(spark.createDataFrame(pages, SCHEMA).repartition(3), scratch)
    got = warc.read_archives(archives).collect()
    found = {(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload), r.verified) for r in got}
    expected = set()
    for page_id, _, html, _ in pages:
        raw, first = (html or "").encode(), "urn:page:3" if html == long and page_id != 3 else None
        name = f"urn:page:{'none' if page_id is None else page_id}"
        expected.add((name, "revisit" if first else "response", first, len(raw), hashlib.sha256(raw).hexdigest(), None if first else raw, True))
    assert len(got) == len(pages) and found == expected
    assert warc.read_archives(warc.archive_pages(spark.createDataFrame([], SCHEMA), scratch)).count() == 0


def test_damaged_archives():
    record = warc.record_bytes("urn:1", "http://a/", b"payload", None, "2024-01-01T00:00:00Z")
    packed = gzip.compress(record)
    assert list(warc.members(io.BytesIO(packed * 3), "x")) == [record] * 3
    with pytest.raises(EOFError):
        list(warc.members(io.BytesIO(packed + packed[:-9]), "x"))
    assert warc.parse_record(record, "x")[-1] and not warc.parse_record(record.replace(b"payload\r", b"PAYLOAD\r"), "x")[-1]
    with pytest.raises(ValueError):
        warc.parse_record(record.replace(b"payload\r", b"pay\r"), "x")
