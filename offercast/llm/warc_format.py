"""Serialize WARC 1.1 records as gzip members, and read them sequentially from a stream."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

CHUNK_BYTES = 16 * 1024
MAX_HEADER_BYTES = 16 * 2**20
GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcError(ValueError):
    """Raised when an archive is truncated, is malformed or fails digest verification."""


@dataclass(frozen=True)
class WarcRecord:
    """A verified record. Header names are lowercase."""

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def format_sha1_digest(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def gzip_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize one record as its own gzip member. Headers whose value is None are omitted."""
    block_headers = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    all_headers = {**headers, **block_headers}
    fields = [
        f"{key}: {value}" for key, value in all_headers.items() if value is not None
    ]
    raw_headers = "\r\n".join(["WARC/1.1", *fields]).encode()
    return zlib.compress(
        raw_headers + BLANK_LINE + block + BLANK_LINE, level, GZIP_WBITS
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a compressed archive, holding one in memory at a time.

    Blocks are delimited by Content-Length, regardless of content. Corrupt input raises WarcError.
    """
    reader = _GzipMemberReader(stream)
    while reader.has_more():
        offset = reader.member_offset
        raw_headers = reader.read_until(BLANK_LINE)
        headers = _parse_headers(raw_headers)
        length = headers.get("content-length", "")
        if not raw_headers.startswith(b"WARC/") or not length.isdecimal():
            raise WarcError(f"no record header with a length at byte {offset}")
        block = reader.read(int(length))
        if reader.read(len(BLANK_LINE)) != BLANK_LINE:
            raise WarcError(
                f"the record at byte {offset} does not end where its length says"
            )

        raw_http_headers, payload = b"", block
        if headers.get("content-type", "").startswith("application/http"):
            raw_http_headers, _, payload = block.partition(BLANK_LINE)
        _verify_digest(headers.get("warc-block-digest"), block, offset)
        # In revisit and segmented records, the payload digest covers bytes stored elsewhere.
        if (
            headers.get("warc-type") != "revisit"
            and "warc-segment-number" not in headers
        ):
            _verify_digest(headers.get("warc-payload-digest"), payload, offset)
        yield WarcRecord(offset, headers, _parse_headers(raw_http_headers), payload)


class _GzipMemberReader:
    """Buffered reader that decompresses concatenated gzip members on demand."""

    def __init__(self, stream: BinaryIO) -> None:
        self.member_offset = 0
        self._stream = stream
        self._bytes_read = 0
        self._compressed = b""
        self._member = None
        self._buffer = bytearray()

    def has_more(self) -> bool:
        while not self._buffer:
            if not self._inflate():
                return False
        return True

    def read(self, size: int) -> bytes:
        while len(self._buffer) < size:
            if not self._inflate():
                raise WarcError(f"the record at byte {self.member_offset} is cut short")
        data = bytes(self._buffer[:size])
        del self._buffer[:size]
        return data

    def read_until(self, delimiter: bytes) -> bytes:
        while (index := self._buffer.find(delimiter)) < 0:
            if len(self._buffer) > MAX_HEADER_BYTES or not self._inflate():
                raise WarcError(f"the header at byte {self.member_offset} has no end")
        return self.read(index + len(delimiter))[:index]

    def _inflate(self) -> bool:
        """Decompress the next bounded chunk into the buffer. Return False at end of stream."""
        if not self._compressed:
            self._compressed = self._stream.read(CHUNK_BYTES)
            self._bytes_read += len(self._compressed)
        if not self._compressed:
            if self._member:
                raise WarcError(
                    f"the gzip member at byte {self.member_offset} is cut short"
                )
            return False
        if not self._member:
            self._member = zlib.decompressobj(GZIP_WBITS)
            self.member_offset = self._bytes_read - len(self._compressed)
        try:
            self._buffer += self._member.decompress(self._compressed, 16 * CHUNK_BYTES)
        except zlib.error as error:
            raise WarcError(
                f"the gzip member at byte {self.member_offset}: {error}"
            ) from error
        if self._member.eof:
            self._compressed, self._member = self._member.unused_data, None
        else:
            self._compressed = self._member.unconsumed_tail
        return True


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse the header fields after the start line, unfolding indented continuation lines."""
    text = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _verify_digest(digest_header: str | None, data: bytes, offset: int) -> None:
    """Verify data against an ``algorithm:value`` digest in base32 or hex, if one is given."""
    if digest_header is None:
        return
    algorithm, _, expected = digest_header.lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in DIGEST_ALGORITHMS:
        raise WarcError(
            f"the record at byte {offset} has a digest of unknown kind: {digest_header}"
        )
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower().rstrip("=")
    if expected.rstrip("=") not in (base32_digest, digest.hex()):
        raise WarcError(
            f"the record at byte {offset} does not match its digest {digest_header}"
        )
