"""Locate ZIP file members using range reads, following the PKWARE APPNOTE specification."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordFormat(NamedTuple):
    """The signature of a ZIP record type and the ``struct`` format of the fields read from it."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, pos: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, pos) or len(data) < pos + self.size:
            raise ValueError("a ZIP record is not where its directory says")
        return struct.unpack_from(self.layout, data, pos)


_EOCD = _RecordFormat(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", "<40xQQ")
_CENTRAL_HEADER = _RecordFormat(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<26xHH")

_ZIP64_EXTRA_FIELD_ID = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_IS_ENCRYPTED, _IS_UTF8 = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 2**20


class ZipMember(NamedTuple):
    name: str
    method: int
    header_offset: int
    packed_size: int


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    """List the members in the central directory. Raise ValueError for an invalid, truncated or encrypted ZIP file."""
    size, offset = _find_directory(file)
    directory = file.read_at(size, offset)
    members = []
    pos = 0
    while pos < size:
        fields = _CENTRAL_HEADER.fields(directory, pos)
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        if flags & _IS_ENCRYPTED:
            raise ValueError("encrypted ZIP members cannot be read")
        pos += _CENTRAL_HEADER.size
        name = directory[pos : pos + name_size].decode(
            "utf-8" if flags & _IS_UTF8 else "cp437"
        )
        extra = directory[pos + name_size : pos + name_size + extra_size]
        _, compressed_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        members.append(ZipMember(name, method, header_offset, compressed_size))
        pos += name_size + extra_size + comment_size
    return members


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the offset of a member's data. Its local header may differ in length from its central directory entry."""
    header = file.read_at(_LOCAL_HEADER.size, member.header_offset)
    return member.header_offset + len(header) + sum(_LOCAL_HEADER.fields(header))


def iter_member_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member, which may itself be gzipped."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} is packed by the unsupported method {member.method}"
        )
    start = read_data_offset(file, member)
    end = start + member.packed_size
    chunks = (
        file.read_at(min(_CHUNK_BYTES, end - pos), pos)
        for pos in range(start, end, _CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _find_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Read the central directory's size and offset from the end of central directory (EOCD) records."""
    length = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(length, file.size() - length)
    # The archive comment may also contain the signature; the real EOCD record is the one whose comment ends at EOF.
    pos = max(length - _EOCD.size + len(_EOCD.signature), 0)
    while (pos := tail.rfind(_EOCD.signature, 0, pos)) >= 0:
        size, offset, comment_size = _EOCD.fields(tail, pos)
        if pos + _EOCD.size + comment_size != length:
            continue
        locator = tail[:pos][-_ZIP64_LOCATOR.size :]
        if not locator.startswith(_ZIP64_LOCATOR.signature):
            return size, offset
        return _ZIP64_EOCD.fields(
            file.read_at(_ZIP64_EOCD.size, *_ZIP64_LOCATOR.fields(locator))
        )
    raise ValueError("there is no ZIP directory at the end of the file")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace overflowed 32-bit values with the 64-bit values from the ZIP64 extra field, in order."""
    pos = 0
    while pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(struct.unpack_from(f"<{size // 8}Q", extra, pos + 4))
            return [
                next(zip64_values, value) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + size
    return values


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress a single stream or several concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
