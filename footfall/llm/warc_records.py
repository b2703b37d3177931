"""Serialize and parse individual WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
from collections.abc import Mapping
from dataclasses import dataclass

HEADER_TERMINATOR = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"


def payload_digest(payload: bytes) -> str:
    """Return the conventional WARC payload digest: SHA-1 in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_headers(first_line: str, headers: Mapping[str, object]) -> bytes:
    """Format a WARC or HTTP header section, omitting headers whose value is ``None``."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + HEADER_TERMINATOR


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that it can be read independently."""
    header_bytes = format_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
    return gzip.compress(
        header_bytes + block + HEADER_TERMINATOR, compresslevel=1, mtime=0
    )


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    header_bytes, *body = re.split(rb"\r?\n\r?\n", message, maxsplit=1)
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header_bytes.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip(" \t\r") for name, _, value in fields}, b"".join(
        body
    )


@dataclass(frozen=True)
class Record:
    """A WARC record. ``payload`` is the raw HTTP body, or the whole block for non-HTTP records."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes

    @classmethod
    def parse(cls, data: bytes) -> Record:
        """Parse a single gzipped or uncompressed record."""
        data = gzip.decompress(data) if data.startswith(GZIP_MAGIC) else data
        headers, body = _parse_message(data)
        if not data.startswith(b"WARC/") or "content-length" not in headers:
            raise ValueError("not a WARC record")
        length = int(headers["content-length"])
        if not 0 <= length <= len(body):
            raise ValueError("the record is cut off")
        if headers.get("content-type", "").startswith("application/http"):
            return cls(headers, *_parse_message(body[:length]))
        return cls(headers, {}, body[:length])


def format_index_line(url: str, date: str, **fields: object) -> bytes:
    """Format a CDXJ line: a SURT-style URL key (reversed host), a 14-digit timestamp and JSON."""
    host, _, path = re.sub(r"^\w+://(www\.)?", "", url.lower()).partition("/")
    key = ",".join(reversed(host.split("."))) + ")/" + path
    timestamp = "".join(filter(str.isdigit, date))
    return f"{key} {timestamp[:14]} {json.dumps({'url': url, **fields})}\n".encode()


def index_entry(line: bytes) -> dict | None:
    """Parse a CDXJ line's URL, filename, offset and length; ``None`` for blank or header lines."""
    if not line.strip() or line.startswith((b"!meta", b"!OpenWayback")):
        return None
    fields = json.loads(line.split(b" ", 2)[-1])
    byte_range = {name: int(fields[name]) for name in ("offset", "length")}
    return {"url": fields.get("url"), "filename": fields["filename"], **byte_range}


def block_offset(line: bytes) -> int | None:
    """Return the gzip block offset from an index summary line, or ``None`` if it has none."""
    match = re.search(rb'[{,]\s*"offset":\s*"?([0-9]+)', line.split(b" ", 2)[-1])
    return int(match[1]) if match else None
