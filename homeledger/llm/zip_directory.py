"""Locate the members of a ZIP file with a few range reads, following PKWARE's APPNOTE.TXT."""

import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs


class _RecordLayout(NamedTuple):
    """A ZIP record type's signature and the ``struct`` format of the fields read from it."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(f"Damaged ZIP file: expected a record {self.signature!r}")
        return struct.unpack_from(self.layout, data, offset)


# Constants defined by the ZIP specification.
STORED, DEFLATED = 0, 8
_EOCD = _RecordLayout(b"PK\x05\x06", "<12xLLH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<40xQQ")
_CENTRAL_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH8xLLHHH8xL")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800

_READ_BYTES = 1 << 20


class ZipMember(NamedTuple):
    """An archive member's name, compression method, local header offset and compressed size."""

    name: str
    method: int
    header_offset: int
    packed_size: int


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and path."""
    scheme_match = re.match(r"(\w+):(//[^/]*)?", uri)
    if not scheme_match or scheme_match[1] == "file":
        return fs.LocalFileSystem(), uri[scheme_match.end() if scheme_match else 0 :]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_archive(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def members(archive: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory."""
    size, offset = _locate_central_directory(archive)
    directory, pos = archive.read_at(size, offset), 0
    while pos < size:
        flags, method, compressed_size, file_size, *lengths, header_offset = (
            _CENTRAL_DIRECTORY_ENTRY.fields(directory, pos)
        )
        name_start = pos + _CENTRAL_DIRECTORY_ENTRY.size
        extra_start = name_start + lengths[0]
        pos = name_start + sum(lengths)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + lengths[1]]
        _, compressed_size, header_offset = _apply_zip64_extra(
            [file_size, compressed_size, header_offset], extra
        )
        yield ZipMember(name, method, header_offset, compressed_size)


def read_data_offset(archive: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. Its local header may be longer than its directory entry."""
    header_size = _LOCAL_HEADER.size
    lengths = _LOCAL_HEADER.fields(archive.read_at(header_size, member.header_offset))
    return member.header_offset + header_size + sum(lengths)


def iter_member_lines(archive: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the lines of a stored or deflated member, also decompressing ``.gz`` files."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} uses the unknown compression method {member.method}"
        )
    start = read_data_offset(archive, member)
    end = start + member.packed_size
    offsets = range(start, end, _READ_BYTES)
    chunks = (
        archive.read_at(min(_READ_BYTES, end - offset), offset) for offset in offsets
    )
    if member.method == DEFLATED:
        chunks = _decompress_streams(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _decompress_streams(chunks, zlib.MAX_WBITS | 16)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _locate_central_directory(archive: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the ZIP64 record if present."""
    tail_size = min(
        archive.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = archive.read_at(tail_size, archive.size() - tail_size)
    # The signature can also appear in the comment. The real EOCD record's comment ends at EOF.
    for pos in reversed(
        [match.start() for match in re.finditer(_EOCD.signature, tail)]
    ):
        if (
            pos + _EOCD.size > tail_size
            or pos + _EOCD.size + _EOCD.fields(tail, pos)[2] != tail_size
        ):
            continue
        locator = tail[:pos][-_ZIP64_EOCD_LOCATOR.size :]
        if not locator.startswith(_ZIP64_EOCD_LOCATOR.signature):
            return _EOCD.fields(tail, pos)[:2]
        return _ZIP64_EOCD.fields(
            archive.read_at(_ZIP64_EOCD.size, *_ZIP64_EOCD_LOCATOR.fields(locator))
        )
    raise ValueError(
        "No end of central directory: the file is cut short or not a ZIP file"
    )


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field."""
    pos = 0
    while _ZIP64_SENTINEL in values and pos + 4 <= len(extra):
        field_id, size = struct.unpack_from("<HH", extra, pos)
        if field_id == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_ZIP64_SENTINEL)}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + size
    return values


def _decompress_streams(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _READ_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(window_bits)
    yield decompressor.flush()
