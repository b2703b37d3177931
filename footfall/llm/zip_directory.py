"""Locate the members of a ZIP file using a few range reads of its central directory.

Record layouts follow the ZIP specification (PKWARE APPNOTE, section 4.3). They are little-endian,
and unused fields are skipped.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class RecordLayout(NamedTuple):
    """The fixed-size part of a ZIP record: its signature and its fields' ``struct`` format."""

    signature: bytes
    format: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.format)

    def fields(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(
                f"no ZIP record {self.signature!r} where the directory places it"
            )
        return struct.unpack_from(self.format, data, offset + len(self.signature))


END_OF_CENTRAL_DIRECTORY = RecordLayout(b"PK\x05\x06", "<8xIIH")
ZIP64_LOCATOR = RecordLayout(b"PK\x06\x07", "<4xQ4x")
ZIP64_END = RecordLayout(b"PK\x06\x06", "<36xQQ")
CENTRAL_HEADER = RecordLayout(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
LOCAL_HEADER = RecordLayout(b"PK\x03\x04", "<22xHH")

ZIP64_FIELD = 1
IN_ZIP64_FIELD = 0xFFFFFFFF
LONGEST_COMMENT = 0xFFFF
ENCRYPTED_FLAG, UTF8_FLAG = 1, 1 << 11


class Member(NamedTuple):
    """A ZIP member's name, compression ``method``, data ``start`` offset and compressed ``size``."""

    name: str
    method: int
    start: int
    size: int


def _read_fields(file: pa.NativeFile, layout: RecordLayout, offset: int) -> tuple:
    return layout.fields(file.read_at(layout.size, min(offset, file.size())))


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the ZIP64 end record if present."""
    length = min(
        file.size(),
        ZIP64_LOCATOR.size + END_OF_CENTRAL_DIRECTORY.size + LONGEST_COMMENT,
    )
    tail = file.read_at(length, file.size() - length)
    offset = max(
        len(tail)
        - END_OF_CENTRAL_DIRECTORY.size
        + len(END_OF_CENTRAL_DIRECTORY.signature),
        0,
    )
    # The signature may also appear in the archive comment. The real record's comment ends at EOF.
    while (offset := tail.rfind(END_OF_CENTRAL_DIRECTORY.signature, 0, offset)) >= 0:
        size, start, comment_length = END_OF_CENTRAL_DIRECTORY.fields(tail, offset)
        if offset + END_OF_CENTRAL_DIRECTORY.size + comment_length != len(tail):
            continue
        locator_offset = offset - ZIP64_LOCATOR.size
        if locator_offset >= 0 and tail.startswith(
            ZIP64_LOCATOR.signature, locator_offset
        ):
            return _read_fields(
                file, ZIP64_END, *ZIP64_LOCATOR.fields(tail, locator_offset)
            )
        return size, start
    raise ValueError("no end of a ZIP directory")


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace overflowed 32-bit values, in order, with those from the ZIP64 extra field."""
    while len(extra) >= 4 and IN_ZIP64_FIELD in values:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == ZIP64_FIELD and min(length, len(extra) - 4) >= 8 * values.count(
            IN_ZIP64_FIELD
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(IN_ZIP64_FIELD)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == IN_ZIP64_FIELD else value
                for value in values
            ]
        extra = extra[4 + length :]
    return list(values)


def members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield members in directory order. Raise ``ValueError`` for corrupt or encrypted files."""
    remaining, start = _locate_central_directory(file)
    directory = io.BufferedReader(file.get_stream(start, remaining), 1 << 20)
    while remaining > 0:
        header = directory.read(CENTRAL_HEADER.size)
        flags, method, size, uncompressed_size, *lengths, offset = (
            CENTRAL_HEADER.fields(header)
        )
        name, extra, _ = map(directory.read, lengths)
        remaining -= len(header) + sum(lengths)
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"member {name!r} is encrypted")
        _, size, offset = _resolve_zip64_values(
            (uncompressed_size, size, offset), extra
        )
        # The local header has its own extra field, whose length is not in the central directory.
        offset += LOCAL_HEADER.size + sum(_read_fields(file, LOCAL_HEADER, offset))
        yield Member(
            name.decode("utf-8" if flags & UTF8_FLAG else "cp437"), method, offset, size
        )
