"""Serialization and parsing of WARC 1.1 records (ISO 28500) and HTTP chunked transfer coding (RFC 9112)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from uuid import NAMESPACE_URL, uuid5

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
READ_BYTES, MAX_HEAD_BYTES = 1 << 14, 4 << 20
# Matches the version line, the header lines (which must include Content-Length) and a blank line.
RECORD_HEADER = re.compile(
    rb"WARC/[\d.]++\r?\n"
    rb"((?:[^\r\n].*+\n)*?(?i:content-length):[ \t]*+(\d{1,15})[ \t]*+\r?\n(?:[^\r\n].*+\n)*+)"
    rb"\r?\n"
)
HEADER_CONTINUATION = re.compile(r"\n[ \t]+")
SHA1_IN_BASE32 = re.compile("sha1:([A-Z2-7]{32})")
CHUNK_SIZE_LINE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
LINE_END = re.compile(rb"\r?\n")
BLANK_LINE = re.compile(rb"\r?\n\r?\n")
CHUNKED = re.compile(
    rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)


def segment_record(
    headers: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield the serialized record, split into segments if its block is longer than `segment_bytes`."""
    if len(block) <= segment_bytes:
        yield format_record(headers, block)
        return
    yield format_record({**headers, "WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = headers["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{origin_id}#{segment_number}').urn}>",
            "WARC-Date": headers.get("WARC-Date"),
            "WARC-Target-URI": headers.get("WARC-Target-URI"),
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation_headers, block[start : start + segment_bytes])


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + CRLF * 2
    )


def parse_records(content: bytes) -> Iterator[tuple[bytes, bytes, str | None]]:
    """Yield (raw headers, block, error) for each record in an uncompressed or gzipped archive.

    A run of unparseable bytes yields one `malformed` entry, and parsing resumes at the next record. If the file
    ends early or decompression fails, the last entry is marked `truncated`.
    """
    return parse_stream(_iter_decompressed(content))


def parse_stream(chunks: Iterator[bytes]) -> Iterator[tuple[bytes, bytes, str | None]]:
    """Like `parse_records`, for an uncompressed archive in arbitrary chunks. Only the current record is buffered."""
    chunks, buffer, raw_headers = filter(None, chunks), bytearray(), b""

    def read_chunk() -> bool:
        buffer.extend(chunk := next(chunks, b""))
        return bool(chunk)

    try:
        while True:
            while not (header_match := RECORD_HEADER.search(buffer)):
                del buffer[:-MAX_HEAD_BYTES]
                if not read_chunk():
                    break
            if (buffer[: header_match.start()] if header_match else buffer).strip():
                yield b"", b"", "malformed"
            if not header_match:
                return
            raw_headers, start = bytes(header_match[1]), header_match.end()
            end = start + int(header_match[2])
            while len(buffer) < end:
                if not read_chunk():
                    raise EOFError
            yield raw_headers, bytes(buffer[start:end]), None
            raw_headers, buffer[:end] = b"", b""
    except (EOFError, zlib.error):
        yield raw_headers, b"", "truncated"


def parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse a record's header lines into a dict keyed by lowercase header name."""
    lines = HEADER_CONTINUATION.sub(
        " ", raw_headers.decode(errors="replace").replace("\r\n", "\n")
    ).split("\n")
    fields = (line.partition(":") for line in lines if line)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def extract_record_payload(
    headers: Mapping[str, str], block: bytes
) -> tuple[bytes | None, str | None]:
    """Return (payload, error) for a complete record, verifying its SHA-1 digest if it declares one."""
    if headers.get("warc-type") == "revisit":
        return None, None
    payload = (
        extract_http_payload(block)
        if headers.get("content-type", "").startswith("application/http")
        else block
    )
    if payload is None:
        return None, "bad_framing"
    digest_match = SHA1_IN_BASE32.fullmatch(headers.get("warc-payload-digest", ""))
    if (
        digest_match
        and base64.b32decode(digest_match[1]) != hashlib.sha1(payload).digest()
    ):
        return None, "digest_mismatch"
    return payload, None


def _iter_decompressed(content: bytes) -> Iterator[bytes]:
    """Yield the content in non-empty chunks, decompressing it if gzipped. Supports multi-member gzip."""
    chunks = (
        content[start : start + READ_BYTES]
        for start in range(0, len(content), READ_BYTES)
    )
    if not content.startswith(GZIP_MAGIC):
        yield from chunks
        return
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(zlib.MAX_WBITS | 16)
            if data := decompressor.decompress(chunk):
                yield data
            chunk = decompressor.unused_data
            decompressor = None if decompressor.eof else decompressor
    if decompressor:
        raise EOFError


def build_http_response(payload: bytes, chunk_bytes: int | None) -> bytes:
    """Build an HTTP response for an HTML page, in chunks of `chunk_bytes`, or unchunked if that is None."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if chunk_bytes is None:
        return b"%bContent-Length: %d\r\n\r\n%b" % (head, len(payload), payload)
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return b"%bTransfer-Encoding: chunked\r\n\r\n%b0\r\n\r\n" % (head, body)


def extract_http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body without chunk sizes, extensions and trailers, or None if the framing is invalid."""
    if not (blank_line := BLANK_LINE.search(message)):
        return None
    offset = blank_line.end()
    if not CHUNKED.search(message, 0, offset):
        return message[offset:]
    chunks = []
    while size_line := CHUNK_SIZE_LINE.match(message, offset):
        start = size_line.end()
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        if size > len(message) or not (
            line_end := LINE_END.match(message, start + size)
        ):
            break
        chunks.append(message[start : start + size])
        offset = line_end.end()
    return None
