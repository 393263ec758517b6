"""Locate ZIP file members with a few range reads, following the ZIP specification (APPNOTE 6.3)."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _Structure(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ValueError(
                f"damaged ZIP file: expected a structure that begins with {self.signature!r}"
            )
        return struct.unpack_from(self.layout, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(file.read_at(self.size, offset))


# Signatures and layouts of the ZIP structures; ``x`` skips the fields that are not needed.
_END_OF_CENTRAL_DIRECTORY = _Structure(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _Structure(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _Structure(b"PK\x06\x06", "<40xQQ")
_DIRECTORY_ENTRY = _Structure(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _Structure(b"PK\x03\x04", "<26xHH")
_ZIP64_EXTRA_ID = 1
_IN_ZIP64_EXTRA = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800


class Member(NamedTuple):
    """An entry of the central directory. ``length`` is what the member takes up in the file."""

    name: str
    method: int
    length: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the offset of the member's data. This requires reading its variable-length local header."""
        return (
            self.header_offset
            + _LOCAL_HEADER.size
            + sum(_LOCAL_HEADER.read(file, self.header_offset))
        )

    def chunks(self, file: pa.NativeFile, chunk_size: int = 1 << 20) -> Iterator[bytes]:
        """Yield the uncompressed content of a stored or deflated member, reading ``chunk_size`` bytes at a time."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} is packed with the unsupported method {self.method}"
            )
        start = self.data_offset(file)
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        for bytes_read in range(0, self.length, chunk_size):
            chunk = file.read_at(
                min(chunk_size, self.length - bytes_read), start + bytes_read
            )
            yield decompressor.decompress(chunk) if self.method == DEFLATED else chunk


def list_members(file: pa.NativeFile) -> list[Member]:
    """The entries of the central directory, with the sizes and offsets that ZIP64 keeps elsewhere filled in."""
    directory = file.read_at(*_locate_directory(file))
    members, pos = [], 0
    while pos < len(directory):
        entry = _DIRECTORY_ENTRY.unpack(directory, pos)
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            offset,
        ) = entry
        name_pos = pos + _DIRECTORY_ENTRY.size
        extra_pos = name_pos + name_size
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        zip64_values = _zip64_values(directory[extra_pos : extra_pos + extra_size])
        values = [
            next(zip64_values, value) if value == _IN_ZIP64_EXTRA else value
            for value in (file_size, compressed_size, offset)
        ]
        members.append(Member(name, method, *values[1:]))
        pos = extra_pos + extra_size + comment_size
    return members


def _locate_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """The length and offset of the central directory."""
    tail_size = min(
        file.size(),
        _ZIP64_LOCATOR.size + _END_OF_CENTRAL_DIRECTORY.size + _LONGEST_COMMENT,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature, so look for the record whose comment ends at EOF.
    pos = tail.rfind(
        _END_OF_CENTRAL_DIRECTORY.signature,
        0,
        max(
            tail_size
            - _END_OF_CENTRAL_DIRECTORY.size
            + len(_END_OF_CENTRAL_DIRECTORY.signature),
            0,
        ),
    )
    while (
        pos >= 0
        and pos
        + _END_OF_CENTRAL_DIRECTORY.size
        + _END_OF_CENTRAL_DIRECTORY.unpack(tail, pos)[2]
        != tail_size
    ):
        pos = tail.rfind(_END_OF_CENTRAL_DIRECTORY.signature, 0, pos)
    if pos < 0:
        raise ValueError(
            "no end of a ZIP central directory; the file is cut short or of another kind"
        )
    locator_pos = pos - _ZIP64_LOCATOR.size
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR.signature, locator_pos):
        return _ZIP64_END.read(file, *_ZIP64_LOCATOR.unpack(tail, locator_pos))
    return _END_OF_CENTRAL_DIRECTORY.unpack(tail, pos)[:2]


def _zip64_values(extra: bytes) -> Iterator[int]:
    pos = 0
    while pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA_ID:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, pos + 4)
        pos += 4 + size
