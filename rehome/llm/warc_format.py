"""Read and write Zstandard WARC archives: a skippable dictionary frame followed by one frame per record."""

import base64
import hashlib
import io
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

import zstandard

# Magic numbers for a data frame, the skippable dictionary frame, and any skippable frame.
DATA_FRAME = 0xFD2FB528
DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)

VERSIONS = (b"WARC/1.0", b"WARC/1.1")
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
LINE_END, BLANK_LINE = b"\r\n", b"\r\n\r\n"

READ_BYTES = 1 << 14
DICTIONARY_BYTES = 1 << 15
LEVEL = 3

# Frames are decompressed in chunks of this size, which limits the output per chunk to roughly 32 MB.
READ_CHUNK_BYTES = 1 << 10

MAX_RECORD_BYTES = 512 << 20
MAX_DICTIONARY_BYTES = 32 << 20

# An empty skippable frame, which every reader ignores. All its bytes are ASCII.
EMPTY_FRAME = SKIPPABLE_FRAMES[0].to_bytes(4, "little") + bytes(4)


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record's headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes

    def http_parts(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and payload. For a non-HTTP record, the whole block is the payload."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self.block
        head, _, payload = self.block.partition(BLANK_LINE)
        return (
            _fields(
                line
                for line in head.split(LINE_END)[1:]
                if b":" in line and not line[:1].isspace()
            ),
            payload,
        )


def base32_digest(content: bytes, algorithm: str = "sha1") -> str:
    return base64.b32encode(hashlib.new(algorithm, content).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's digest and length to the given headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{base32_digest(block)}",
        "Content-Length": len(block),
    }
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}".encode() for name, value in fields.items()),
    ]
    return LINE_END.join(lines) + BLANK_LINE + block + BLANK_LINE


def parse_record(content: bytes) -> WarcRecord:
    """Parse ``content`` as a single WARC record, validating its version, headers, length and digests."""
    head, blank_line, rest = content.partition(BLANK_LINE)
    version, *lines = head.split(LINE_END)
    if version not in VERSIONS or not blank_line:
        raise ArchiveError("no WARC header")
    headers = _fields(lines)
    if missing := [name for name in REQUIRED_HEADERS if not headers.get(name)]:
        raise ArchiveError(f"missing header {missing[0]}")
    length = len(rest) - len(BLANK_LINE)
    if headers["content-length"].lstrip("0") != str(length).lstrip(
        "0"
    ) or not rest.endswith(BLANK_LINE):
        raise ArchiveError("the block does not have the stated length")
    record = WarcRecord(headers, rest[:length])
    _check_digest(record, "warc-block-digest", record.block)
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(record, "warc-payload-digest", record.http_parts()[1])
    return record


class ArchiveEncoder:
    """Compresses one archive's records into frames, with a dictionary trained on ``samples`` if there are enough.

    ``opening`` holds the dictionary frame, if any, and must be written at the start of the archive.
    """

    def __init__(self, samples: list[bytes]):
        try:
            dictionary = zstandard.train_dictionary(
                DICTIONARY_BYTES, samples, k=256, d=8, level=LEVEL
            )
        except zstandard.ZstdError:
            dictionary, self.opening = None, b""
        else:
            content = zstandard.compress(dictionary.as_bytes())
            self.opening = (
                DICTIONARY_FRAME.to_bytes(4, "little")
                + len(content).to_bytes(4, "little")
                + content
            )
        self._compressor = zstandard.ZstdCompressor(
            LEVEL, dictionary, write_checksum=True
        )

    def frames(self, records: Iterable[bytes]) -> bytes:
        return b"".join(map(self._compressor.compress, records))


class ArchiveReader:
    """Decompresses a stream frame by frame, buffering one record at a time. ``offset`` is the latest frame's start."""

    def __init__(self, stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES):
        self._stream = stream
        self._most = max_record_bytes
        self._unread = b""
        self._taken = 0
        self.offset = 0

    def frames(self) -> Iterator[bytes | None]:
        """Yield each data frame's decompressed content, or None if it exceeds ``max_record_bytes``.

        Raises ``ArchiveError`` if a frame cannot be decoded.
        """
        decompressor = zstandard.ZstdDecompressor()
        try:
            while self._has_more():
                self.offset = self._taken - len(self._unread)
                magic = self._take(4)
                frame_type = int.from_bytes(magic, "little")
                if frame_type == DATA_FRAME:
                    yield self._decode(decompressor, magic)
                elif frame_type in SKIPPABLE_FRAMES:
                    content = self._take(int.from_bytes(self._take(4), "little"))
                    if frame_type == DICTIONARY_FRAME:
                        decompressor = zstandard.ZstdDecompressor(
                            _load_zstd_dictionary(content)
                        )
                else:
                    raise ArchiveError("no Zstandard frame")
        except zstandard.ZstdError as error:
            raise ArchiveError(f"damaged frame: {error}") from error

    def _has_more(self) -> bool:
        if not self._unread:
            self._unread = self._stream.read(READ_BYTES)
            self._taken += len(self._unread)
        return bool(self._unread)

    def _next_bytes(self, max_bytes: int = READ_BYTES) -> bytes:
        if not self._has_more():
            raise ArchiveError("the archive ends within a frame")
        chunk, self._unread = self._unread[:max_bytes], self._unread[max_bytes:]
        return chunk

    def _take(self, size: int) -> bytes:
        content = bytearray()
        while len(content) < size:
            content += self._next_bytes(size - len(content))
        return bytes(content)

    def _decode(
        self, decompressor: zstandard.ZstdDecompressor, magic: bytes
    ) -> bytes | None:
        decoder = decompressor.decompressobj()
        chunks, size = [decoder.decompress(magic)], 0
        while not decoder.eof:
            chunks.append(decoder.decompress(self._next_bytes(READ_CHUNK_BYTES)))
            size += len(chunks[-1])
            if size > self._most:
                chunks.clear()
        self._unread = decoder.unused_data + self._unread
        return b"".join(chunks) if size <= self._most else None


def _load_zstd_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    if int.from_bytes(content[:4], "little") == DATA_FRAME:
        content = next(
            ArchiveReader(io.BytesIO(content), MAX_DICTIONARY_BYTES).frames()
        )
    if content is None:
        raise ArchiveError("the dictionary is too large")
    return zstandard.ZstdCompressionDict(content)


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    fields, name = {}, None
    for line in (line.decode(errors="replace") for line in lines):
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
            continue
        name, colon, value = line.partition(":")
        if not (name and colon):
            raise ArchiveError("a header line has no name")
        name = name.strip().lower()
        fields[name] = value.strip()
    return fields


def _check_digest(record: WarcRecord, header: str, content: bytes) -> None:
    algorithm, _, expected = record.headers.get(header, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise ArchiveError(f"{header} does not match")
