"""Serialize WARC 1.1 records and parse them from byte streams."""

import base64
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Extension fields that link records to their source rows.
PAGE_FIELD = "Page-ID"
REFERRED_PAGE_FIELD = "Refers-To-Page-ID"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_COPY_BYTES = 1 << 20


class MalformedRecordError(ValueError):
    """Raised when a WARC record is invalid or truncated."""


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its raw bytes in bounded chunks."""

    fields: dict[str, str]
    parts: Iterator[bytes]


def base32_sha1(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used by WARC, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record (HTTP header only) if ``refers_to`` is set."""
    digest = base32_sha1(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": RESPONSE if refers_to is None else REVISIT,
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(refers_to, digest, date)
        fields[REFERRED_PAGE_FIELD] = refers_to
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def stream_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream.

    Each record's ``parts`` must be fully consumed before advancing to the next record.
    """
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecordError("A record does not start with a WARC version")
        header = bytearray(line)
        while line.strip():
            line = stream.readline(_MAX_HEADER_BYTES)
            header += line
            if not line.endswith(b"\n") or len(header) > _MAX_HEADER_BYTES:
                raise MalformedRecordError("A record's header does not end")
        fields = parse_fields(header)
        length = parse_int(fields.get("content-length"))
        if length is None or length < 0:
            raise MalformedRecordError("A record has no valid Content-Length")
        yield Record(fields, _parts(bytes(header), stream, length))


def split_payload(
    fields: Mapping[str, str], block: bytes
) -> tuple[dict[str, str], bytes]:
    """Split a record's content block into HTTP headers (empty if not HTTP) and payload."""
    if not fields.get("content-type", "").startswith("application/http"):
        return {}, block
    header, _, payload = block.partition(_BLANK_LINE)
    return parse_fields(header), payload


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line, lowercasing names and joining folded lines."""
    fields, name = {}, ""
    for line in header.decode(errors="replace").split("\n")[1:]:
        if line.startswith((" ", "\t")) and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def parse_int(value: str | None) -> int | None:
    """Parse a field value as an integer, returning None if it is missing or invalid."""
    digits = (value or "").removeprefix("-")
    return (
        int(value)
        if digits.isascii() and digits.isdigit() and len(digits) < 20
        else None
    )


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}').urn}>"


def _parts(header: bytes, stream: BinaryIO, remaining_bytes: int) -> Iterator[bytes]:
    yield header
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, _COPY_BYTES))
        if not chunk:
            raise MalformedRecordError("A record's block is cut off")
        remaining_bytes -= len(chunk)
        yield chunk
    yield _BLANK_LINE
