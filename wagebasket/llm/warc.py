"""Write web pages to WARC archives and read archives that may be corrupt.

Reads and writes use Spark's built-in file sources, so they work on any file system Spark supports,
and failed or re-executed tasks leave no partial or duplicate archives. Tasks open an archive
directly only when it is too large to buffer in memory.
"""

import gzip
import math
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import MapType, StringType, StructType

from wagebasket.llm.batches import SLICE_BYTES, slice_batches
from wagebasket.llm.expressions import text_or_empty
from wagebasket.llm.joins import lookup
from wagebasket.llm.warc_ranges import ByteRange, plan_task_ranges
from wagebasket.llm.warc_records import (
    Gap,
    Record,
    format_warc_record,
    recover_records,
    sha1_label,
)
from wagebasket.storage.arrow_files import can_open
from wagebasket.storage.files import Folder
from wagebasket.storage.scratch import create_scratch_folder, stage

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 64 * 2**20
COMPRESSION_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Archives are written in chunks of about this size, so no process holds a whole one in memory.
PIECE_BYTES = 2**17

# Larger files are streamed in byte ranges. A typical 1 GB crawl file fits in one range.
MAX_BUFFERED_BYTES = 2 * ARCHIVE_BYTES
RANGE_BYTES = 3 * 2**29

ENTRY_SCHEMA = (
    StructType()
    .add("file", "string")
    .add("offset", "long")
    .add("length", "long")
    .add("record_type", "string")
    .add("headers", MapType(StringType(), StringType()))
    .add("payload", "binary")
    .add("damage", "string")
    .add("unpacked", StructType().add("offset", "long").add("length", "long"))
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to the new folder ``path``.

    Output files are ``*.warc.gz`` of up to roughly ``archive_bytes``, with one gzip member per
    record. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is stored as a response record and the others as revisit records. The extension
    fields ``Page-ID``, ``Payload-Length`` and ``Refers-To-Page-ID`` make revisits self-describing.
    Duplicate detection shuffles digests rather than payloads.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. Spaces,
    control characters and non-ASCII characters in URLs are percent-encoded. Pages without an id and
    duplicates of a response row are always written as responses. Other columns are ignored. Empty
    input produces no records.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    can_deduplicate = (F.length(payload) >= min_revisit_bytes) & F.col(
        "page_id"
    ).isNotNull()
    content_hash = F.when(can_deduplicate, F.unhex(F.sha2(payload, 256))).alias(
        "content"
    )
    pages = pages.select("page_id", "url", payload.alias("payload"), content_hash)
    originals = (
        pages.groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("content").alias("rows"),
        )
        .where(F.col("rows") > 1)
        .drop("rows")
    )
    chunks_per_file = math.ceil(archive_bytes / PIECE_BYTES)

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in slice_batches(batches) for row in batch.to_pylist())
        records = (_page_record(date, **row) for row in rows)
        for chunk in _pieces(
            records, archive_bytes // chunks_per_file, chunks_per_file
        ):
            yield pa.record_batch([pa.array([chunk], pa.binary())], ["piece"])

    with create_scratch_folder(spark, "warc") as folder:
        originals = stage(originals, f"{folder}/originals")
        (
            lookup(pages, originals, "content", F.col("page_id"), "left")
            .drop("content")
            .mapInArrow(serialize_pages, "piece binary")
            .select(F.col("piece").cast("string"))
            .write.option("maxRecordsPerFile", chunks_per_file)
            .text(path, compression="none", lineSep="\0")
        )
    Folder(spark, path).change_suffixes(".txt", ".warc.gz")


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the ``*.warc[.gz]`` files at ``path`` into one row per valid record or quarantined gap.

    Every row has ``file``, ``offset`` and ``length``. Records also have ``record_type``,
    ``headers`` with lowercase keys, and ``payload``. Gaps instead have ``damage``, which names the
    failed check; filter on that column to list them. Records after a gap are recovered. Entries
    that share a gzip member report the member's offset and length, with their own in ``unpacked``.

    There is no limit on compressed or decompressed size. Large files are streamed with one task per
    ``range_bytes``, and a gap that spans ranges is reported as multiple rows. Every range except a
    file's last is read twice, first to find its end offset. Streaming requires a file system that
    Arrow can open. Otherwise each compressed file is loaded into memory, and Spark raises an error
    for files over 2 GB. Empty files produce no rows.
    """

    def parse_buffered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_files = (
            file for batch in slice_batches(batches) for file in batch.to_pylist()
        )
        return _entry_batches(
            (file["path"], recover_records(file["content"])) for file in buffered_files
        )

    def parse_streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = (ByteRange(**row) for batch in batches for row in batch.to_pylist())
        return _entry_batches(
            (byte_range.file, byte_range.entries()) for byte_range in ranges
        )

    def read_buffered(files: DataFrame) -> DataFrame:
        return files.select("path", "content").mapInArrow(parse_buffered, ENTRY_SCHEMA)

    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    is_large = F.col("length") > min(MAX_BUFFERED_BYTES, range_bytes)
    file_sizes = dict(files.where(is_large).select("path", "length").collect())
    if not file_sizes or not can_open(min(file_sizes)):
        return read_buffered(files)
    ranges = plan_task_ranges(spark, file_sizes, range_bytes)
    streamed = ranges.mapInArrow(parse_streamed, ENTRY_SCHEMA)
    return read_buffered(files.where(~is_large)).union(streamed)


def _entry_batches(
    files: Iterable[tuple[str, Iterable[Record | Gap]]],
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(pa.array, zip(*rows), schema.types)), schema=schema
        )

    schema, rows, batch_bytes = to_arrow_schema(ENTRY_SCHEMA), [], 0
    for file, entries in files:
        for entry in entries:
            if isinstance(entry, Gap):
                details = None, None, None, entry.reason
            else:
                details = entry.headers["warc-type"], entry.headers, entry.payload, None
                batch_bytes += (entry.unpacked or entry).length + len(entry.block)
            rows.append((file, entry.offset, entry.length, *details, entry.unpacked))
            if batch_bytes >= SLICE_BYTES:
                yield to_record_batch(rows)
                rows, batch_bytes = [], 0
    if rows:
        yield to_record_batch(rows)


def _page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = sha1_label(payload)
    is_revisit = original is not None and original["page_id"] != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _target(url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
        "Payload-Length": len(payload),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, digest, **original),
            "WARC-Refers-To-Target-URI": _target(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return format_warc_record(
        headers, HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )


def _target(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _record_id(date: str, digest: str, page_id: int | None, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {date} {digest}').urn}>"


def _pieces(
    records: Iterable[bytes], chunk_bytes: int, chunks_per_file: int
) -> Iterator[bytes]:
    """Yield chunks of gzip members without the final zero byte, which the line separator restores.

    A gzip member ends with the most significant byte of its uncompressed size. If a chunk's last
    member is so large that this byte is nonzero, an empty member is appended. When a record spans
    several chunks' worth of bytes, empty members are emitted as placeholders for the extra chunks,
    so each file of ``chunks_per_file`` chunks exceeds its target size by at most one record.
    """
    empty_member = gzip.compress(b"", mtime=0)

    def finalize_chunk(members: bytes) -> bytes:
        return (members if members.endswith(b"\0") else members + empty_member)[:-1]

    buffer, file_bytes, n_chunks = [], 0, 0
    for record in records:
        buffer.append(gzip.compress(record, COMPRESSION_LEVEL, mtime=0))
        file_bytes += len(buffer[-1])
        while n_chunks < min(file_bytes // chunk_bytes, chunks_per_file):
            yield finalize_chunk(b"".join(buffer))
            buffer, n_chunks = [], n_chunks + 1
        if n_chunks == chunks_per_file:
            file_bytes = n_chunks = 0
    if buffer:
        yield finalize_chunk(b"".join(buffer))
