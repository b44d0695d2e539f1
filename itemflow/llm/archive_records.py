"""Streaming readers for ARC and WARC files that hold one record in memory at a time."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from itemflow.llm.task_files import open_file

# Header line patterns by ARC version. Legacy crawlers left unescaped spaces in URLs and content types.
_COMMON_FIELDS = rb"(?P<url>[\w.+-]+:.*?) (?P<ip>[\da-fA-F.:]+|-) (?P<date>\d{8,17}) (?P<content_type>.+?) "
_VERSION_2_FIELDS = rb"(?P<result_code>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<filename>\S+) "
_LENGTH = rb"(?P<length>\d{1,18})\r?\n"
ARC_HEADERS = {
    1: re.compile(_COMMON_FIELDS + _LENGTH),
    2: re.compile(_COMMON_FIELDS + _VERSION_2_FIELDS + _LENGTH),
}

_HTTP_HEADERS = re.compile(rb"HTTP/\d.*?\r?\n\r?\n", re.DOTALL)
_PRINTABLE = bytes(range(0x20, 0x7F))
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 1 << 20


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def extract_http_headers(block: bytes) -> bytes:
    """Return the status line, headers and trailing blank line, or empty bytes if the block is not an HTTP response."""
    match = _HTTP_HEADERS.match(block)
    return match[0] if match else b""


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open an archive as a binary stream, decompressing it if it is gzipped."""
    with open_file(uri) as file:
        stream = io.BufferedReader(file, _READ_BYTES)
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def iter_arc_records(
    stream: BinaryIO,
) -> Iterator[tuple[int, dict[str, str] | None, bytes]]:
    """Yield ``(block offset, header fields, block)`` for each record, using the ARC version the file declares.

    The last block of a truncated file may be shorter than its declared length. Unparseable bytes found where a
    header is expected are yielded as blocks with ``None`` for the fields, and parsing resumes at the next header.
    """
    version, unparsed = 1, bytearray()
    while True:
        line = stream.readline(_READ_BYTES)
        # The version is not yet known at the first header, but the version 1 pattern matches both formats.
        header = ARC_HEADERS[1 if line.startswith(b"filedesc:") else version].fullmatch(
            line
        )
        if header or not line or len(unparsed) >= _READ_BYTES:
            if unparsed.strip():
                yield stream.tell() - len(line) - len(unparsed), None, bytes(unparsed)
            unparsed.clear()
        if not line:
            return
        if not header:
            unparsed += line
            continue
        position = stream.tell()
        block = read_bytes(stream, int(header["length"]))
        if line.startswith(b"filedesc:"):
            version = 2 if block.startswith(b"2 ") else 1
            header = ARC_HEADERS[version].fullmatch(line) or header
        yield position, {
            name: quote(value, _PRINTABLE) for name, value in header.groupdict().items()
        }, block


def iter_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(header fields, block)`` for each record, with field names lowercased."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {stream.tell() - len(line)}")
        fields = {}
        while header_line := stream.readline().strip():
            name, _, value = header_line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, read_bytes(stream, int(fields["content-length"]))


def read_bytes(stream: BinaryIO, count: int) -> bytes:
    """Read up to ``count`` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while count and (chunk := stream.read(min(count, _READ_BYTES))):
        chunks.append(chunk)
        count -= len(chunk)
    return b"".join(chunks)
