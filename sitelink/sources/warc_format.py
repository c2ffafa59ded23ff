"""Parse gzipped WARC records and the HTTP messages they contain."""

import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

# Larger records don't fit in a Spark row, so they are reported without a body.
MAX_RECORD_BYTES = 1 << 30

GZIP_MAGIC = b"\x1f\x8b\x08"
HTTP_RECORD_TYPES = ("request", "response", "revisit")

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CONTENT_CODINGS = {
    "gzip": (_GZIP_WBITS,),
    "x-gzip": (_GZIP_WBITS,),
    "deflate": (zlib.MAX_WBITS, -zlib.MAX_WBITS),
}
_READ_BYTES = 1 << 16
_EMPTY_LINE_PATTERN = re.compile(rb"\n\r?\n")
_CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
_STATUS_LINE_PATTERN = re.compile(r"HTTP/\S*\s+([0-9]{3})(?![0-9])", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")


class CorruptRecordError(Exception):
    """Raised when the input is not a complete, valid WARC record."""


class RecordTooLargeError(Exception):
    """Raised when a valid record or its decoded body exceeds MAX_RECORD_BYTES."""


def read_records(
    stream: BinaryIO,
) -> Iterator[tuple[int, dict[str, str], bytes | None]]:
    """Yield the compressed size, headers and content block of each gzip member.

    An oversized record is consumed, but its block is returned as None. Raises CorruptRecordError at the first
    member that is not a complete record.
    """
    pending = b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        compressed_size = 0
        is_too_large = False
        while not decompressor.eof:
            if not (pending := pending or stream.read(_READ_BYTES)):
                raise CorruptRecordError("cut_short")
            try:
                content += decompressor.decompress(pending)
            except zlib.error as error:
                raise CorruptRecordError("not_gzip") from error
            if is_too_large := is_too_large or len(content) > MAX_RECORD_BYTES:
                del content[_READ_BYTES:]
            compressed_size += len(pending) - len(decompressor.unused_data)
            pending = decompressor.unused_data
        if is_too_large and content.startswith(b"WARC/"):
            yield compressed_size, _split_message(bytes(content))[1], None
        else:
            yield compressed_size, *_split_record(bytes(content))


def split_block(
    rec_type: str | None, block: bytes | None
) -> tuple[int | None, dict[str, str], bytes]:
    """Parse a content block into its HTTP status, headers and decoded body.

    An incorrectly declared encoding is ignored. Raises RecordTooLargeError if the record or its body is oversized.
    """
    if block is None:
        raise RecordTooLargeError
    if rec_type not in HTTP_RECORD_TYPES:
        return None, {}, block
    first_line, headers, body = _split_message(block)
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    body = _decompress_body(body, headers.get("content-encoding", "").lower())
    status = _STATUS_LINE_PATTERN.match(first_line) if rec_type != "request" else None
    return int(status[1]) if status else None, headers, body


def _split_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Split a record into its headers and content block. The block is delimited only by Content-Length."""
    version, headers, rest = _split_message(member)
    declared_length = headers.get("content-length", "")
    if not version.startswith("WARC/") or not _CONTENT_LENGTH_PATTERN.fullmatch(
        declared_length
    ):
        raise CorruptRecordError("not_warc")
    length = int(declared_length)
    if len(rest) < length:
        raise CorruptRecordError("cut_short")
    if rest[length:].lstrip().startswith(b"WARC/"):
        raise CorruptRecordError("several_records_in_member")
    return headers, rest[:length]


def _split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its first line, headers keyed by lowercase name, and the bytes after the empty line."""
    head, *rest = _EMPTY_LINE_PATTERN.split(message, maxsplit=1)
    unfolded = head.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    first_line, *lines = unfolded.decode(errors="replace").split("\n")
    headers = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            headers.setdefault(name.strip().lower(), value.strip())
    return first_line, headers, b"".join(rest)


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    while header := _CHUNK_SIZE_PATTERN.match(body, position):
        position = min(header.end() + int(header[1], 16), len(body))
        if position == header.end():
            break
        chunks.append(body[header.end() : position])
    return b"".join(chunks) if position else body


def _decompress_body(body: bytes, content_encoding: str) -> bytes:
    for window_bits in _CONTENT_CODINGS.get(content_encoding, ()):
        decompressor = zlib.decompressobj(window_bits)
        try:
            decompressed = decompressor.decompress(body, MAX_RECORD_BYTES + 1)
        except zlib.error:
            continue
        if len(decompressed) > MAX_RECORD_BYTES:
            raise RecordTooLargeError
        return decompressed
    return body
