"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINES = (b"\r\n", b"\n")
_STATUS_LINE = re.compile(rb"HTTP/\S+ +(\d{3})")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")


class FormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short error code."""


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields that are None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return gzip.compress(
        b"".join((header, block, b"\r\n\r\n")), compresslevel=1, mtime=0
    )


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record of a plain or gzipped archive, with lowercase keys."""
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if line in _BLANK_LINES:
                continue
            fields = _read_header_fields(stream)
            length = fields.get("content-length", "")
            if not (line.startswith(b"WARC/") and re.fullmatch("[0-9]{1,10}", length)):
                raise FormatError("bad_record")
            block = stream.read(int(length))
            if len(block) < int(length):
                raise FormatError("cut_off")
            yield fields, block
    except EOFError as error:
        raise FormatError("cut_off") from error
    except (gzip.BadGzipFile, zlib.error) as error:
        raise FormatError("bad_compression") from error


def payload_digest(payload: bytes) -> str:
    """Return the ``WARC-Payload-Digest`` value for a payload."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for an HTML payload, chunked if it exceeds ``chunk_bytes``."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if len(payload) <= chunk_bytes:
        return b"%sContent-Length: %d\r\n\r\n%s" % (header, len(payload), payload)
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    chunked_body = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )
    return b"%sTransfer-Encoding: chunked\r\n\r\n%s" % (header, chunked_body)


def parse_http_response(block: bytes) -> tuple[int, bytes]:
    """Return a response's status code and payload, decoding any chunked transfer encoding."""
    stream = io.BytesIO(block)
    status_match = _STATUS_LINE.match(stream.readline())
    if not status_match:
        raise FormatError("bad_response")
    is_chunked = (
        _read_header_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    )
    return int(status_match[1]), (
        b"".join(_read_chunks(stream)) if is_chunked else stream.read()
    )


def _read_chunks(stream: BinaryIO) -> Iterator[bytes]:
    while size_match := _CHUNK_SIZE.fullmatch(stream.readline()):
        if not int(size_match[1], 16):
            return
        yield stream.read(int(size_match[1], 16))
        if stream.readline() not in _BLANK_LINES:
            break
    raise FormatError("bad_chunking")


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the first blank line. An indented line continues the previous header."""
    fields, name = {}, None
    for line in stream:
        if line in _BLANK_LINES:
            break
        text = line.decode(errors="replace")
        if text[0] in " \t" and name is not None:
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields
