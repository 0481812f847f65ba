"""Read and write web pages as Zstandard-compressed WARC archives. Each archive is processed by a single task."""

import io
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from rehome.files import FileSystem
from rehome.llm.warc_format import (
    EMPTY_FRAME,
    MAX_RECORD_BYTES,
    ArchiveEncoder,
    ArchiveError,
    ArchiveReader,
    base32_digest,
    format_record,
    parse_record,
)
from rehome.operators.skew import hot_keys, salted_join
from rehome.runtime import checkpoint, run_concurrently, shuffle_partitions

# Target uncompressed sizes of an archive, its dictionary training sample, and an output batch.
ARCHIVE_BYTES = 128 << 20
SAMPLE_BYTES = 1 << 19
BATCH_BYTES = 4 << 20

# Each archive is passed to Spark's writer as this many rows; a task holds one in memory at a time.
CHUNKS_PER_ARCHIVE = 32

ARCHIVE_SUFFIX = ".warc.zst"

PAGE_URN_PREFIX = "urn:x-page:"

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    base_dir: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each ``page_id``, ``url`` and ``html``; return the archives as ``find_archives`` does.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the lowest id become response
    records and the rest become revisit records. Null html is written as an empty payload, and a null URL as
    'about:blank'. Duplicate rows are all written, a page with a null id is always a response, other columns are
    ignored, and empty input produces no archive.

    Files are written by Spark's own writer to a new subdirectory of ``base_dir``, so any file system available to
    the session is supported, and lost or retried tasks leave no orphaned archives.
    """
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select(col("page_id").cast("bigint"), "url", payload.alias("payload"))
    df = df.withColumn("content", sha2("payload", 256))
    digests = checkpoint(
        df.where(length("payload") >= min_revisit_bytes).select("page_id", "content")
    )
    id_ranges = digests.groupBy("content").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")
    )
    originals = checkpoint(id_ranges.where("first < last").drop("last"))
    records = salted_join(
        df, originals, "content", hot_keys(digests, "content"), "left"
    ).select(
        "page_id",
        "url",
        "payload",
        when(col("first") < col("page_id"), col("first")).alias("original"),
    )
    chunks = records.mapInArrow(
        partial(_encode_partition, date=date, archive_bytes=archive_bytes),
        "chunk binary",
    )
    output_dir = f"{base_dir.rstrip('/')}/pages-{uuid.uuid4().hex}"
    _store(chunks, output_dir)
    return find_archives(pages.sparkSession, output_dir)


def find_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``content`` of archives under ``base_dir``. Content is read only if used."""
    files = spark.read.load(
        base_dir,
        "binaryFile",
        pathGlobFilter=f"*{ARCHIVE_SUFFIX}",
        recursiveFileLookup=True,
    )
    return files.select("path", "length", "content")


def read_archives(
    archives: DataFrame, strict: bool = False, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the archives into one row per record, with the columns of ``RECORD_SCHEMA``.

    ``archives`` has ``path`` and ``content`` columns, as returned by ``find_archives``. For archives too large for
    a row, omit ``content``: each file is then streamed from its path, which pyarrow must be able to open. Null paths
    are skipped; duplicate paths are read again.

    A revisit record has no payload, but carries the digest and length of the original. A record that is invalid or
    exceeds ``max_record_bytes`` when decompressed yields a row with only ``path``, ``offset`` and ``error``. So does a
    corrupt frame, which also makes the rest of that archive unreadable. With ``strict``, any of these fails the job.
    """
    archives_with_path = archives.where("path IS NOT NULL")
    if "content" in archives.columns:
        sources = archives_with_path.select("path", "content")
    else:
        sources = archives_with_path.select("path").repartition(
            shuffle_partitions(archives.sparkSession)
        )
    read_fn = partial(_read_partition, strict=strict, max_record_bytes=max_record_bytes)
    return sources.mapInArrow(read_fn, from_arrow_schema(RECORD_SCHEMA))


def _store(chunks: DataFrame, output_dir: str) -> None:
    """Concatenate chunks into archives. The text writer preserves raw bytes; an empty frame is the line separator."""
    lines = chunks.select(col("chunk").cast("string"))
    lines.write.option("maxRecordsPerFile", CHUNKS_PER_ARCHIVE).text(
        output_dir, "none", EMPTY_FRAME.decode()
    )
    filesystem = FileSystem(chunks.sparkSession, output_dir)

    def rename_part_file(name: str) -> None:
        if name.endswith(".txt") and filesystem.size(f"{output_dir}/{name}"):
            filesystem.move(
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}{ARCHIVE_SUFFIX}",
            )

    run_concurrently(
        chunks.sparkSession, rename_part_file, filesystem.children(output_dir)
    )


def _encode_partition(
    batches: Iterator[pa.RecordBatch], date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the chunks of each archive in order. Only the last archive can have fewer than ``CHUNKS_PER_ARCHIVE``."""
    records = (
        _format_page_record(date=date, **page)
        for batch in batches
        for page in batch.to_pylist()
    )
    chunk_bytes = -(-archive_bytes // CHUNKS_PER_ARCHIVE)
    while samples := list(_take_until_size(records, min(SAMPLE_BYTES, archive_bytes))):
        encoder = ArchiveEncoder(samples)
        pending = chain(samples, records)
        for chunk_idx in range(CHUNKS_PER_ARCHIVE):
            if frames := encoder.frames(_take_until_size(pending, chunk_bytes)):
                yield pa.record_batch(
                    {"chunk": [frames if chunk_idx else encoder.opening + frames]}
                )


def _take_until_size(records: Iterable[bytes], size: int) -> Iterator[bytes]:
    """Yield records until their total length reaches or exceeds ``size`` bytes."""
    for record in records:
        yield record
        size -= len(record)
        if size <= 0:
            return


def _format_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>"
            if page_id is None
            else f"<{PAGE_URN_PREFIX}{page_id}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{base32_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None:
        return format_record(headers, http_headers + payload)
    headers |= {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": f"<{PAGE_URN_PREFIX}{original}>",
    }
    return format_record(headers, http_headers)


def _read_partition(
    batches: Iterator[pa.RecordBatch], strict: bool, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for source in (source for batch in batches for source in batch.to_pylist()):
        with _open_archive(source) as stream:
            for offset, row in _read_records(ArchiveReader(stream, max_record_bytes)):
                if strict and "error" in row:
                    raise ArchiveError(
                        f"{source['path']} at byte {offset}: {row['error']}"
                    )
                rows.append({"path": source["path"], "offset": offset, **row})
                buffered_bytes += len(row.get("payload") or b"") + 512
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _open_archive(source: dict) -> BinaryIO:
    if source.get("content") is not None:
        return io.BytesIO(source["content"])
    filesystem, path = fs.FileSystem.from_uri(source["path"])
    return filesystem.open_input_stream(path, compression=None, buffer_size=1 << 20)


def _read_records(reader: ArchiveReader) -> Iterator[tuple[int, dict]]:
    try:
        for content in reader.frames():
            yield reader.offset, (
                {"error": "the record is too large"}
                if content is None
                else _record_to_row(content)
            )
    except ArchiveError as error:
        yield reader.offset, {"error": str(error)}


def _record_to_row(content: bytes) -> dict:
    try:
        record = parse_record(content)
    except ArchiveError as error:
        return {"error": str(error)}
    headers, (http_headers, payload) = record.headers, record.http_parts()
    row = {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"].strip("<>"),
        "url": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": headers.get("warc-payload-digest"),
    }
    if headers["warc-type"] != "revisit":
        return row | {"payload": payload, "payload_bytes": len(payload)}
    content_length = http_headers.get("content-length", "")
    return row | {
        "payload_bytes": (
            int(content_length)
            if content_length.isdecimal() and len(content_length) < 19
            else None
        )
    }
