"""Tests for reading and writing WARC archives. All pages and corrupt archives are synthetic."""

import base64
import hashlib
import io
import random

import pytest
import zstandard
from pyspark.errors import PythonException

from rehome.llm.archives import (
    PAGE_URN_PREFIX,
    find_archives,
    read_archives,
    write_archives,
)
from rehome.llm.warc_format import (
    DICTIONARY_FRAME,
    ArchiveError,
    ArchiveReader,
    format_record,
    parse_record,
)
from tests.llm.corpora import edge_case_rows, random_text
from tests.support import assert_rows_equal, create_df

PAGES_SCHEMA = "page_id bigint, url string, html string, content string"

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}
RECORD = format_record(HEADERS, b"one\r\n\r\ntwo")


def skippable_frame(magic, content):
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


@pytest.mark.parametrize("packed", [bytes, zstandard.compress])
def test_loads_raw_or_compressed_dictionary_and_ignores_other_skippable_frames(packed):
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(RECORD)
    )
    frames = [
        skippable_frame(DICTIONARY_FRAME, packed(RECORD)),
        compressor.compress(RECORD),
        skippable_frame(0x184D2A50, b"note"),
    ]
    reader = ArchiveReader(io.BytesIO(b"".join([*frames, frames[1]])))
    offsets = [len(frames[0]), sum(map(len, frames))]
    assert [(reader.offset, content) for content in reader.frames()] == [
        (offset, RECORD) for offset in offsets
    ]


def test_parses_folded_headers_and_blank_lines_in_block():
    record = parse_record(
        RECORD.replace(b"WARC-Type: resource", b"warc-type:resource\r\nNote: a\r\n\tb")
    )
    assert (record.headers["warc-type"], record.headers["note"], record.block) == (
        "resource",
        "a b",
        b"one\r\n\r\ntwo",
    )


@pytest.mark.parametrize(
    "content, problem",
    [
        (b"", "no WARC header"),
        (RECORD.replace(b"WARC/1.1", b"WARC/9.9"), "no WARC header"),
        (RECORD.replace(b"WARC-Date", b"Date"), "missing header warc-date"),
        (RECORD.replace(b"WARC-Type:", b"WARC-Type"), "no name"),
        (RECORD.replace(b"Length: 10", b"Length: 9"), "stated length"),
        (RECORD.replace(b"Length: 10", b"Length: ten"), "stated length"),
        (RECORD + RECORD, "stated length"),
        (RECORD.replace(b"two", b"too"), "block-digest"),
    ],
)
def test_invalid_records_raise_descriptive_errors(content, problem):
    with pytest.raises(ArchiveError, match=problem):
        parse_record(content)


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_round_trip(spark, as_if_large, tmp_path, min_revisit_bytes):
    rng = random.Random(0)
    bodies = [f"<p>{random_text(rng, 150)}</p>\r\n\r\nWARC/1.1" for _ in range(200)]
    rows = [*enumerate(bodies + [bodies[3]] * 100), *edge_case_rows()]
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, "http://a.example/\r\né" if html else None, html, "")
            for page_id, html in rows
        ],
    )
    archives = write_archives(
        pages, str(tmp_path), min_revisit_bytes, archive_bytes=100_000
    )

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        duplicate_ids = [
            other_id
            for other_id, body in rows
            if (body or "") == (html or "") and other_id != page_id
        ]
        earlier_ids = [other_id for other_id in duplicate_ids if other_id < page_id]
        digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
        common_fields = (
            "http://a.example/%0D%0A%C3%A9" if html else "about:blank",
            digest,
            len(payload),
        )
        if earlier_ids and len(payload) >= min_revisit_bytes:
            return (
                "revisit",
                f"{PAGE_URN_PREFIX}{min(earlier_ids)}",
                None,
                *common_fields,
            )
        return "response", None, payload, *common_fields

    columns = [
        "record_type",
        "refers_to",
        "payload",
        "url",
        "payload_digest",
        "payload_bytes",
    ]
    assert_rows_equal(
        read_archives(archives, strict=True).select(*columns),
        [build_expected_row(*row) for row in rows],
    )
    magic_numbers = [path.read_bytes()[:4] for path in tmp_path.glob("*/*.warc.zst")]
    assert (
        len(magic_numbers) > 2
        and DICTIONARY_FRAME.to_bytes(4, "little") in magic_numbers
    )


def test_corruption_is_reported_by_default_and_raises_in_strict_mode(spark, tmp_path):
    valid = zstandard.compress(RECORD)
    corrupt = zstandard.compress(RECORD[:-1])
    (tmp_path / "cut.warc.zst").write_bytes(valid + corrupt + valid + valid[:-3])
    (tmp_path / "other.warc.zst").write_bytes(b"plain text")
    files = find_archives(spark, str(tmp_path))
    assert_rows_equal(
        read_archives(files).select("offset", "error"),
        [
            (0, None),
            (len(valid), "the block does not have the stated length"),
            (len(valid + corrupt), None),
            (len(valid + corrupt + valid), "the archive ends within a frame"),
            (0, "no Zstandard frame"),
        ],
    )
    with pytest.raises(PythonException, match="at byte"):
        read_archives(files.select("path"), strict=True).collect()


def test_reports_oversized_record_and_continues_reading(spark, tmp_path):
    valid = zstandard.compress(RECORD)
    oversized = zstandard.compress(bytes(100 << 20))
    (tmp_path / "swollen.warc.zst").write_bytes(oversized + valid)
    records = read_archives(
        find_archives(spark, str(tmp_path)), max_record_bytes=len(RECORD)
    )
    assert_rows_equal(
        records.select("offset", "error"),
        [(0, "the record is too large"), (len(oversized), None)],
    )


def test_single_task_writes_multiple_archives_to_hadoop_filesystem(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("fs.viewfs.mounttable.archives.link./crawl", tmp_path.as_uri())
    rows = [(page_id, None, random_text(rng, 100), "") for page_id in range(600)]
    write_archives(
        create_df(session, PAGES_SCHEMA, rows).coalesce(1),
        "viewfs://archives/crawl",
        archive_bytes=100_000,
    )
    archives = find_archives(session, "viewfs://archives/crawl")
    assert archives.count() > 2
    assert_rows_equal(
        read_archives(archives, strict=True).select("payload"),
        [(row[2].encode(),) for row in rows],
    )


def test_empty_input(spark, tmp_path):
    assert (
        read_archives(
            write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path))
        ).collect()
        == []
    )
    assert read_archives(create_df(spark, "path string", [(None,)])).collect() == []
