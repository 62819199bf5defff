"""WARC 1.1 record parsing and serialization, and Zstandard framing for ``.warc.zst`` files.

A file may start with a skippable frame containing a raw or compressed dictionary. Each subsequent frame contains
exactly one record, so records can be read independently and a corrupt frame affects only its own record.
"""

import base64
import hashlib
import math
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"
VERSIONS = (b"WARC/1.0", b"WARC/1.1")
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"

MAX_DICTIONARY_BYTES = 32 << 20
READ_BYTES = 1 << 16


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize header fields and a content block as a WARC record, adding the content length and block digest."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}".encode() for name, value in fields.items()),
    ]
    return b"\r\n".join(lines) + BLANK_LINE + block + BLANK_LINE


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC digest field format: ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_digest(digest_field: str) -> tuple[str, bytes]:
    """Parse a base32 or hex digest field into its algorithm name and digest bytes."""
    algorithm, _, encoded = digest_field.partition(":")
    try:
        hasher = hashlib.new(algorithm.lower().replace("-", ""))
        if len(encoded) == 2 * hasher.digest_size and "=" not in encoded:
            return hasher.name, bytes.fromhex(encoded)
        return hasher.name, base64.b32decode(
            encoded + "=" * (-len(encoded) % 8), casefold=True
        )
    except ValueError as error:
        raise ArchiveError(f"unreadable digest {digest_field!r}") from error


def check_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    """Raise :class:`ArchiveError` if the digest field is present and does not match the data."""
    if name in fields:
        algorithm, digest = parse_digest(fields[name])
        if hashlib.new(algorithm, data).digest() != digest:
            raise ArchiveError(f"{name} does not match")


def parse_fields(header: bytes) -> tuple[bytes, dict[str, str]]:
    """Return a header's first line and fields keyed by lowercase name. Folded lines and repeated fields are joined."""
    first_line, *lines = (
        header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").split(b"\r\n")
    )
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.decode(errors="replace").partition(":")
        if not colon or not name or name != name.strip():
            raise ArchiveError(f"malformed header line {line[:80]!r}")
        name, value = name.lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first_line, fields


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its fields and block, validating the version, required fields, length and block digest."""
    header, separator, rest = data.partition(BLANK_LINE)
    if not separator or header.partition(b"\r\n")[0] not in VERSIONS:
        raise ArchiveError("no WARC header")
    _, fields = parse_fields(header)
    if missing := [name for name in REQUIRED_FIELDS if not fields.get(name)]:
        raise ArchiveError(f"missing {', '.join(missing)}")
    block = rest[: -len(BLANK_LINE)]
    if not rest.endswith(BLANK_LINE) or parse_length(fields["content-length"]) != len(
        block
    ):
        raise ArchiveError(
            f"content-length {fields['content-length']} does not match the {len(rest)} bytes after it"
        )
    check_digest(fields, "warc-block-digest", block)
    return fields, block


def parse_length(text: str) -> int | None:
    """Parse a length field, returning None if it is invalid."""
    return int(text) if text.isascii() and text.isdigit() and len(text) < 19 else None


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of an archive."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(content)) + content


def find_split_points(
    stream: BinaryIO, split_bytes: int, max_bytes: int
) -> Iterator[int]:
    """Yield frame offsets at least ``split_bytes`` apart by scanning block headers, without decompressing.

    Searching for the frame magic number would be unreliable, since an already compressed payload may contain it.
    """
    last_split = 0
    while magic := stream.read(len(FRAME_MAGIC)):
        offset = stream.tell() - len(magic)
        try:
            if (
                _next_frame(stream, magic, max(max_bytes, MAX_DICTIONARY_BYTES))
                and offset >= last_split + split_bytes
            ):
                yield (last_split := offset)
        except (ArchiveError, zstandard.ZstdError):
            _seek_frame(stream, offset + 1)


def iter_frames(
    stream: BinaryIO, max_bytes: int, start: int = 0, end: float = math.inf
) -> Iterator[tuple[int, bytes | ArchiveError]]:
    """Yield the offset and the content, or decoding error, of each frame that starts in ``[start, end)``.

    After a corrupt frame, reading resumes at the next frame magic number. Buffering is limited to about ``max_bytes``.
    """
    try:
        decompressor = zstandard.ZstdDecompressor(dict_data=_read_dictionary(stream))
    except (ArchiveError, zstandard.ZstdError) as error:
        if start == 0:
            yield 0, ArchiveError(f"unreadable dictionary: {error}")
        return
    stream.seek(max(start, stream.tell()))
    while (offset := stream.tell()) < end and (magic := stream.read(len(FRAME_MAGIC))):
        try:
            if frame := _next_frame(stream, magic, max_bytes):
                yield offset, _decompress_frame(decompressor, frame, max_bytes)
        except (ArchiveError, zstandard.ZstdError) as error:
            yield offset, ArchiveError(str(error))
            _seek_frame(stream, offset + 1)


def _next_frame(stream: BinaryIO, magic: bytes, max_bytes: int) -> bytearray | None:
    """Read the frame whose magic number was just consumed. Return None for a skippable frame."""
    if magic[1:] == DICTIONARY_FRAME_MAGIC[1:] and magic[0] >> 4 == 5:
        _read_skippable_content(stream, max_bytes)
        return None
    if magic != FRAME_MAGIC:
        raise ArchiveError("no Zstandard frame starts here")
    stream.seek(stream.tell() - len(magic))
    return _read_frame(stream, max_bytes)


def _read_dictionary(stream: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    if stream.read(len(DICTIONARY_FRAME_MAGIC)) != DICTIONARY_FRAME_MAGIC:
        stream.seek(0)
        return None
    content = _read_skippable_content(stream, MAX_DICTIONARY_BYTES)
    if content.startswith(FRAME_MAGIC):
        content = _decompress_frame(
            zstandard.ZstdDecompressor(), content, MAX_DICTIONARY_BYTES
        )
    return zstandard.ZstdCompressionDict(content)


def _read_skippable_content(stream: BinaryIO, max_bytes: int) -> bytes:
    (size,) = struct.unpack("<I", _read(stream, 4))
    if size > max_bytes:
        raise ArchiveError(f"skippable frame of over {max_bytes} bytes")
    return _read(stream, size)


def _read_frame(stream: BinaryIO, max_bytes: int) -> bytearray:
    """Read one frame, scanning its block headers to find the end (RFC 8878, section 3.1.1)."""
    frame = bytearray(_read(stream, len(FRAME_MAGIC) + 1))
    has_checksum = frame[-1] & 0b100
    frame += _read(stream, zstandard.frame_header_size(frame) - len(frame))
    is_last = False
    while not is_last:
        header = _read(stream, 3)
        header_bits = int.from_bytes(header, "little")
        is_last = header_bits & 1
        is_rle_block = header_bits >> 1 & 0b11 == 1
        frame += header + _read(stream, 1 if is_rle_block else header_bits >> 3)
        if len(frame) > max_bytes + READ_BYTES:
            raise ArchiveError(f"record of over {max_bytes} bytes")
    return frame + _read(stream, 4 if has_checksum else 0)


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        content += chunk
        if len(content) > max_bytes:
            raise ArchiveError(f"record of over {max_bytes} bytes")
    return bytes(content)


def _read(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise ArchiveError("the archive ends inside a frame")
    return data


def _seek_frame(stream: BinaryIO, offset: int) -> None:
    """Seek to the first frame magic number at or after ``offset``, or to EOF if there is none."""
    while True:
        stream.seek(offset)
        data = stream.read(READ_BYTES)
        if (magic_idx := data.find(FRAME_MAGIC)) >= 0:
            stream.seek(offset + magic_idx)
        if magic_idx >= 0 or len(data) < READ_BYTES:
            return
        offset += READ_BYTES - len(FRAME_MAGIC) + 1
