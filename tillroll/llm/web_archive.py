"""Web archives (WARC 1.1) with an index that is written first and read by.

Each task writes its pages to an archive file of its own, one gzip member per
record, and returns an index row per record: file, offset, length, URL, digest.
The index is stored as a table. Reading starts from index rows, as many as are
asked for: they are sorted by position, neighbouring byte ranges are read
together, and only those bytes are fetched.

A page whose payload equals that of an earlier page is stored as a short
*revisit* record that refers to it. Archives go to the shared folder, or any
folder that pyarrow's file systems can reach from all executors (local or
mounted, HDFS, S3, GCS). A task that is run again writes a new file, so a file
that a lost task left half written is never in the index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tables import ship_library, stored
from tillroll.session import run_dir

INDEX = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("payload_digest", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("archive", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("length", T.LongType()),
])
RECORDS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("payload_bytes", T.LongType()),
    T.StructField("payload_digest", T.StringType()),
    T.StructField("refers_to", T.LongType()),
    T.StructField("payload", T.BinaryType()),
])
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_URN = re.compile(r"<urn:page:(-?\d+)>")
_LINE_BREAKS = re.compile(r"[\r\n]+")


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to another page's response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    record_id = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url is not None:
        headers.append(f"WARC-Target-URI: {_LINE_BREAKS.sub(' ', url)}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    block = http + payload if refers_to is None else http
    headers.append(f"Content-Length: {len(block)}")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> dict[str, str]:
    lines = data.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> tuple:
    """A record's row of `RECORDS`. A response's size and digest are taken from its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    page, target = _PAGE_URN.fullmatch(warc["warc-record-id"]), _PAGE_URN.fullmatch(warc.get("warc-refers-to", ""))
    if warc["warc-type"] == "response":
        size, digest = len(payload), digest_of(payload)
    else:
        size, digest, payload = int(_headers(http)["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:"), None
    return (page and int(page[1]), warc.get("warc-target-uri"), warc["warc-type"], size, digest, target and int(target[1]), payload)


def _with_first_copy(pages: DataFrame, min_bytes: int) -> DataFrame:
    """page_id, url, html and refers_to: the smallest page_id with an equal payload, null for that page itself.

    Only ids and digests are grouped; a payload that fills a third of all pages is
    counted on each executor first.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keys = stored(
        pages.filter(F.col("page_id").isNotNull() & (F.octet_length("html") >= min_bytes)).select(
            "page_id", F.unhex(F.sha1(F.encode("html", "utf-8"))).alias("digest")
        ),
        "page-digests",
    )
    firsts = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    copies = keys.join(firsts, "digest").filter("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    own_digest = F.unhex(F.sha1(F.encode("html", "utf-8")))
    copies = stored(copies.select(F.col("page_id").alias("copy"), F.col("digest").alias("copied"), "refers_to"), "page-copies")
    matches = (F.col("page_id") == F.col("copy")) & (own_digest == F.col("copied"))
    return pages.join(copies, matches, "left").select("page_id", "url", "html", "refers_to")


def write_archives(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0, file_bytes: int = 256 << 20) -> DataFrame:
    """Write each row of `pages` (page_id, url, html) as a WARC record; returns the stored index.

    The payload is the html in UTF-8; a null html is an empty payload. Of pages with
    equal payloads of at least `min_revisit_bytes` bytes, the one with the smallest
    page_id is a response and the others revisit it. Smaller pages and pages without
    an id are always responses. Other columns are ignored. A new file is begun after
    `file_bytes`.
    """
    ship_library()
    folder = folder or run_dir(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        out = None
        try:
            for batch in batches:
                rows = []
                for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                    if out is None or offset >= file_bytes:
                        if out:
                            out.close()
                        system.create_dir(path, recursive=True)
                        name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{path}/{name}", compression=None)
                    payload = html.encode()
                    digest = digest_of(payload)
                    record = gzip.compress(warc_record(page_id, url, payload, digest, refers_to), 4, mtime=0)
                    out.write(record)
                    kind = "response" if refers_to is None else "revisit"
                    rows.append((page_id, url, digest, kind, name, offset, len(record)))
                    offset += len(record)
                yield _batch(rows, INDEX)
        finally:
            if out:
                out.close()

    return stored(_with_first_copy(pages, min_revisit_bytes).mapInArrow(write, INDEX).withColumn(
        "archive", F.concat(F.lit(folder.rstrip("/") + "/"), "archive")), "archive-index")


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    types = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    columns = list(zip(*rows)) or [()] * len(schema)
    arrays = [pa.array(column, types[field.dataType.simpleString()]) for column, field in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema.names)


def coalesced(ranges: list[tuple[int, int]], max_gap: int, max_bytes: int) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """Join sorted (offset, length) ranges that lie at most `max_gap` apart, up to `max_bytes`: start, end, ranges."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (offset > sum(group[-1]) + max_gap or offset + length - group[0][0] > max_bytes):
            yield group[0][0], sum(group[-1]), group
            group = []
        group.append((offset, length))
    if group:
        yield group[0][0], sum(group[-1]), group


def read_records(index: DataFrame, max_gap: int = 64 << 10, max_bytes: int = 8 << 20) -> DataFrame:
    """Read the records that `index` rows (archive, offset, length) point to, with their payloads.

    Rows are spread by file and position and sorted, and ranges at most `max_gap`
    bytes apart are fetched with one read of at most `max_bytes` (or one record).
    Returns page_id, url, record_type, payload_bytes, payload_digest, refers_to and
    payload (null for revisits). An empty index gives no rows.
    """
    ship_library()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, current = None, None
        for batch in batches:
            places: dict[str, list[tuple[int, int]]] = {}
            for archive, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                places.setdefault(archive, []).append((offset, length))
            for archive, ranges in places.items():
                if archive != current:
                    system, path = fs.FileSystem.from_uri(archive)
                    source, current = system.open_input_file(path), archive
                for start, end, group in coalesced(ranges, max_gap, max_bytes):
                    data = source.read_at(end - start, start)
                    rows = [parse_record(gzip.decompress(data[at - start : at - start + size])) for at, size in group]
                    yield _batch(rows, RECORDS)

    # The index is small, so the number of tasks follows the bytes that it points to.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // (2 * max_bytes)
    stretch = F.floor(F.col("offset") / (2 * max_bytes))
    placed = index.select("archive", "offset", "length").withColumn("stretch", stretch)
    return placed.repartition(tasks, "archive", "stretch").sortWithinPartitions("archive", "offset").drop("stretch").mapInArrow(read, RECORDS)
