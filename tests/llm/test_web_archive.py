"""Web archives: pages come back as they were, whole or selected through the index."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
from collections import defaultdict

from odd_rows import with_clashes

from tidewatt.llm import web_archive
from tidewatt.llm.web_archive import read_records, write_archives

PAGES = [
    (1, "http://a.org/", "<p>one</p>"), (2, "http://a.org/2", "<p>one</p>"), (3, None, "<p>one</p>"),
    (4, "http://b.org/\r\nEvil: header", "line\r\n\r\nWARC/1.1\r\n\r\n"), (5, "http://b.org/é 漢", "Ünï 🙂"), (6, "", None), (7, "http://c.org", ""),
    (8, "http://long.org", "0123456789" * 500_000), (9, "x", "twice"), (9, "x", "twice"), (None, "http://no.id", "alone"), (None, "y", "twice"),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected(pages: list[tuple], least: int = 0) -> list[tuple]:
    latest = defaultdict(lambda: None)
    for page_id, _, html in pages:
        if page_id is not None and len((html or "").encode()) >= least:
            latest[html or ""] = max(page_id, latest[html or ""] or page_id)
    out = []
    for page_id, _, html in pages:
        target = latest[html or ""]
        payload = (html or "").encode()
        revisit = target is not None and target != page_id
        out.append((page_id, len(payload), digest(html), "revisit" if revisit else "response", target if revisit else None, None if revisit else payload))
    return sorted(out, key=repr)


COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")


def written(spark, folder: str, pages: list[tuple], least: int = 0):
    return write_archives(with_clashes(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)), folder, least)


def read(index, folder: str) -> list[tuple]:
    rows = read_records(index, folder).select(*COLUMNS).collect()
    return sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in rows), key=repr)


def test_round_trip(spark, scratch):
    for least in (0, 6):
        folder = os.path.join(scratch, str(least))
        assert read(written(spark, folder, PAGES, least), folder) == expected(PAGES, least)


def test_only_selected_records_are_read(spark, scratch):
    pages = [(i, f"http://site{i % 7}.org/{i}", f"page {i} " * (i % 50)) for i in range(500)]
    index = written(spark, scratch, pages)
    rows = read(index.filter("url like 'http://site3.org/%'"), scratch)
    assert [row for row in expected(pages) if row[0] % 7 == 3] == rows
    assert read(index.filter("false"), scratch) == []


def test_archives_are_standard_members_at_their_offsets(spark, scratch):
    """Each index row names a gzip member that is one whole WARC record."""
    for row in written(spark, scratch, PAGES).collect():
        with open(os.path.join(scratch, row["file"]), "rb") as file:
            file.seek(row["offset"])
            data = gzip.decompress(file.read(row["length"]))
        head, _, block = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert data.startswith(b"WARC/1.1\r\nWARC-Type: re")
        assert len(block) == int(fields["Content-Length"]) + 4 and block.endswith(b"\r\n\r\n")
        assert "Evil" not in fields


def test_no_pages(spark, scratch):
    assert read(written(spark, scratch, []), scratch) == []


def test_addresses_of_object_stores_and_mounts():
    names = ["s3a://bucket/a s3a:b", "s3n://bucket/a", "s3://bucket/a", "dbfs:/tmp/a", "dbfs:///tmp/a", "hdfs://host:8020/a", "/tmp/a", "file:///tmp/a"]
    assert [web_archive.arrow_address(name) for name in names] == [
        "s3://bucket/a s3a:b", "s3://bucket/a", "s3://bucket/a", "/dbfs/tmp/a", "/dbfs/tmp/a", "hdfs://host:8020/a", "/tmp/a", "file:///tmp/a",
    ]
