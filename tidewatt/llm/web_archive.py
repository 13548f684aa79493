"""Web archives (WARC files) with an index of their records.

Writing gives one archive for each task and an index row for each record: file, offset, length, url
and payload digest. Each record is compressed for itself, so that it can be read alone. Archives of
tasks that were lost or repeated are in no index row and so are never read.

Reading starts from the index: the selected rows are sorted by file and offset, and neighbouring
records are fetched together in one range of bytes.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatt.llm.tables import corpus_table, saved
from tidewatt.sources.sinks import work_folder

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Ranges are joined over gaps of up to GAP_BYTES, as long as they stay under READ_BYTES.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
# Compressed bytes that a task reads. The index is small, so its own size would put it all in one task.
TASK_BYTES = 32 << 20
ROWS_PER_BATCH = 256
INDEX = "page_id long, url string, digest string, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def sha1_base32(data: Column) -> Column:
    """SHA-1 as 32 base32 letters; five hex digits make four letters."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record(page_id, url: str | None, digest: str, refers_to, payload: bytes, size: int, date: str) -> bytes:
    """One record as it stands in an archive; a revisit has no payload of its own."""
    block = HTTP_HEAD + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": refers_to if refers_to is None else PROFILE,
        "Page-ID": page_id,
        "Page-Refers-To": refers_to,
        "Page-Payload-Length": size,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 5)


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Fields and payload of a record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def arrow_address(folder: str) -> str:
    """A folder's address for Arrow, which knows S3 by one scheme only and mounted file systems by their path."""
    folder = re.sub(r"^s3[an]:", "s3:", folder)
    return re.sub(r"^dbfs:/+", "/dbfs/", folder)


def writer(folder: str, date: str):
    """(page_id, url, digest, refers_to, payload, size) to INDEX rows of the archive written."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(arrow_address(folder))
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        index = []
        for batch in batches:
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                for row in batch.slice(start, ROWS_PER_BATCH).to_pylist():
                    data = record(*row.values(), date)
                    out.write(data)
                    index.append((row["page_id"], row["url"], row["digest"], name, offset, len(data)))
                    offset += len(data)
        if out:
            out.close()  # before any index row leaves
        for start in range(0, len(index), 10_000):
            columns = zip(*index[start : start + 10_000], strict=True)
            names = ["page_id", "url", "digest", "file", "offset", "length"]
            kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return write


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0) -> DataFrame:
    """Write a record for each page into archives under `folder`, and return their index.

    The payload is the html in UTF-8; null is empty. Of pages with equal payloads of at least
    `least_revisit` bytes, the one with the largest page_id is a response and the others are revisits
    that refer to it. Rows that repeat that page_id are responses too. Pages without an id are
    revisits if any page with an id has their payload. An empty table gives an empty index.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload"))
    pages = pages.withColumns({"digest": sha1_base32(F.col("payload")), "size": F.octet_length("payload").cast("long")})
    shared = (
        pages.filter(F.col("size") >= least_revisit).groupBy("digest")
        .agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).filter("n > 1 and latest is not null")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("latest")), F.col("latest"))
    records = pages.join(shared.select("digest", "latest"), "digest", "left").withColumn("refers_to", refers_to)
    own = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    rows = records.select("page_id", "url", "digest", "refers_to", own.alias("payload"), "size")
    store, root = fs.FileSystem.from_uri(arrow_address(folder))
    store.create_dir(root)
    return saved(rows.mapInArrow(writer(folder, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")), INDEX), "archive-index")


def ranges(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Index rows, sorted by file and offset, in lists that are read at once."""
    part: list[dict] = []
    for row in rows:
        if part and (
            row["file"] != part[-1]["file"]
            or row["offset"] > part[-1]["offset"] + part[-1]["length"] + GAP_BYTES
            or row["offset"] + row["length"] > part[0]["offset"] + READ_BYTES
        ):
            yield part
            part = []
        part.append(row)
    if part:
        yield part


def reader(folder: str):
    """(file, offset, length), sorted, to RECORD rows."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(arrow_address(folder))
        name, source = None, None
        for part in ranges(row for batch in batches for row in batch.to_pylist()):
            if part[0]["file"] != name:
                name = part[0]["file"]
                source = store.open_input_file(f"{root}/{name}")
            start = part[0]["offset"]
            data = source.read_at(part[-1]["offset"] + part[-1]["length"] - start, start)
            for first in range(0, len(part), ROWS_PER_BATCH):
                found = (parse(data[r["offset"] - start :][: r["length"]]) for r in part[first : first + ROWS_PER_BATCH])
                rows = [
                    {
                        "page_id": f.get("Page-ID") and int(f["Page-ID"]),
                        "url": f.get("WARC-Target-URI"),
                        "record_type": f["WARC-Type"],
                        "refers_to": f.get("Page-Refers-To") and int(f["Page-Refers-To"]),
                        "payload_digest": f["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "payload_bytes": int(f["Page-Payload-Length"]),
                        "payload": payload if f["WARC-Type"] == "response" else None,
                    }
                    for f, payload in found
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)

    return read


RECORD_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the index rows name: all of them, or those that a filter on the index selects.

    Returns page_id, url (blanks and control characters percent-encoded), record_type, refers_to,
    payload_digest and payload_bytes (both of the full payload) and payload, which revisits leave null.
    """
    size = index.agg(F.sum("length")).first()[0] or 0
    parts = max(index.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    rows = index.select("file", "offset", "length").repartitionByRange(parts, "file", "offset")
    return rows.sortWithinPartitions("file", "offset").mapInArrow(reader(folder), RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages, written into archives and read back from them."""
    archives = work_folder(spark, "archives")
    index = write_archives(corpus_table(spark, folder, "pages"), archives)
    records = read_records(index, archives)
    full = F.when(F.col("record_type") == "response", sha1_base32(F.col("payload"))).otherwise(F.col("payload_digest"))
    return records.select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        full.alias("payload_digest"), "record_type", "refers_to",
    )
