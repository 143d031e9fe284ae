"""List the members of a ZIP file from its central directory, using a few random-access reads.

The record layouts follow the ZIP specification (PKWARE's APPNOTE), sections 4.3 and 4.5.3. Unused
fields are skipped.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Each structure's signature, and the layout that follows it.
_EOCD = b"PK\x05\x06", struct.Struct("<6xHIIH")
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct("<4xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<28xQQQ")
_CENTRAL_DIRECTORY_HEADER = b"PK\x01\x02", struct.Struct("<4xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<22xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11
_READ_BYTES = 1 << 18

Structure = tuple[bytes, struct.Struct]


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or uses a feature that prevents reading it in place."""


@dataclass(frozen=True)
class Member:
    """A file entry in a ZIP archive."""

    name: str
    method: int
    stored_bytes: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the data offset. Reads the local header, whose length is not recorded elsewhere."""
        header = file.read_at(_structure_size(_LOCAL_HEADER), self.header_offset)
        return self.header_offset + len(header) + sum(_unpack(_LOCAL_HEADER, header))

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Yield the member's content in chunks, decompressing it if needed."""
        if self.method not in (STORED, DEFLATED):
            raise ArchiveError(
                f"{self.name} uses the unsupported compression {self.method}."
            )
        stream = file.get_stream(self.data_offset(file), self.stored_bytes)
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        while chunk := stream.read(_READ_BYTES):
            yield decompressor.decompress(chunk) if self.method == DEFLATED else chunk


def list_members(file: pa.NativeFile) -> list[Member]:
    """Return the members in the central directory, with ZIP64 sizes and offsets applied."""
    count, size, offset = _find_central_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(count):
        flags, method, stored_size, file_size, *lengths, header_offset = _unpack(
            _CENTRAL_DIRECTORY_HEADER, directory, pos
        )
        name_pos = pos + _structure_size(_CENTRAL_DIRECTORY_HEADER)
        extra_pos = name_pos + lengths[0]
        pos = name_pos + sum(lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"{name} is encrypted.")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, stored_size, header_offset = _apply_zip64_extra(
            [file_size, stored_size, header_offset], extra
        )
        members.append(Member(name, method, stored_size, header_offset))
    return members


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_length = min(
        file.size(),
        _structure_size(_ZIP64_EOCD_LOCATOR)
        + _structure_size(_EOCD)
        + _MAX_COMMENT_BYTES,
    )
    tail = file.read_at(tail_length, file.size() - tail_length)
    # The archive comment may contain the signature, so require the EOCD record to end at EOF.
    for pos in range(tail_length - _structure_size(_EOCD), -1, -1):
        if tail.startswith(_EOCD[0], pos):
            count, size, offset, comment_length = _unpack(_EOCD, tail, pos)
            if pos + _structure_size(_EOCD) + comment_length == tail_length:
                break
    else:
        raise ArchiveError("There is no ZIP directory; the file may have been cut off.")
    locator_pos = pos - _structure_size(_ZIP64_EOCD_LOCATOR)
    if locator_pos >= 0 and tail.startswith(_ZIP64_EOCD_LOCATOR[0], locator_pos):
        (eocd_offset,) = _unpack(_ZIP64_EOCD_LOCATOR, tail, locator_pos)
        return _unpack(
            _ZIP64_EOCD, file.read_at(_structure_size(_ZIP64_EOCD), eocd_offset)
        )
    return count, size, offset


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace overflowed values, in order, with the 64-bit values from the ZIP64 extra field."""
    overflow_count = values.count(_ZIP64_SENTINEL)
    pos = 0
    while overflow_count and pos + 4 <= len(extra):
        field_id, length = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID and length >= 8 * overflow_count:
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + length
    return values


def _structure_size(structure: Structure) -> int:
    return len(structure[0]) + structure[1].size


def _unpack(structure: Structure, data: bytes, offset: int = 0) -> tuple:
    signature, layout = structure
    if not data.startswith(signature, offset) or len(data) < offset + _structure_size(
        structure
    ):
        raise ArchiveError(
            f"A ZIP structure with the signature {signature!r} is missing."
        )
    return layout.unpack_from(data, offset + len(signature))
