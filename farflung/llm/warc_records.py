"""Encode and parse Zstandard-compressed WARC 1.1 files: a dictionary, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

import zstandard

# Maximum record size, both compressed and decompressed. A Spark value cannot be much larger.
MAX_RECORD_BYTES = 1 << 30

_DATA_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"

# Archives store responses verbatim, and some servers use bare LF line endings.
_HTTP_BLANK_LINE = re.compile(rb"\r?\n\r?\n")

EMPTY_FRAME = struct.pack("<II", _SKIPPABLE_MAGICS[0], 0)


class CorruptArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


def base32_digest(data: bytes, algorithm: str = "sha1") -> str:
    """Return the digest of ``data`` in the WARC header format ``algorithm:base32``."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores ``dictionary`` at the start of an archive."""
    compressed = zstandard.compress(dictionary)
    return struct.pack("<II", _DICTIONARY_MAGIC, len(compressed)) + compressed


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the length and digest of ``block`` to the header ``fields``."""
    fields = {
        **fields,
        "WARC-Block-Digest": base32_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def read_records(archive: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield each data frame's ``offset`` with either its parsed record or an ``error``.

    Reading continues after a corrupt record, but stops with an error entry if the next frame
    cannot be located.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        for magic, frame in _iter_frames(archive):
            if magic == _DICTIONARY_MAGIC:
                decompressor = _make_decompressor(frame[8:])
            elif magic == _DATA_MAGIC:
                try:
                    yield {"offset": offset} | parse_record(
                        _decompress(decompressor, frame)
                    )
                except (CorruptArchiveError, zstandard.ZstdError) as error:
                    yield {"offset": offset, "error": str(error)}
            offset += len(frame)
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        yield {"offset": offset, "error": str(error)}


def parse_record(record: bytes) -> dict[str, Any]:
    """Validate version, required fields, length and digests; return headers and ``payload``."""
    header, _, rest = record.partition(_BLANK_LINE)
    version, _, lines = header.decode(errors="replace").partition("\r\n")
    _require(version in ("WARC/1.0", "WARC/1.1"), "not a WARC 1.0 or 1.1 record")
    fields = _parse_fields(lines)
    for name in _REQUIRED_FIELDS:
        _require(bool(fields.get(name)), f"{name} is missing")
    block = rest.removesuffix(_BLANK_LINE)
    _require(len(block) < len(rest), "the record does not end in a blank line")
    declared_length = fields["content-length"].lstrip("0") or "0"
    _require(
        declared_length == str(len(block)),
        f"content-length is {declared_length}, not {len(block)}",
    )
    _check_digest(fields, "warc-block-digest", block)

    http_header, payload = None, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        head, *body = _HTTP_BLANK_LINE.split(block, maxsplit=1)
        http_header = head.decode("latin-1")
        payload = b"".join(body)
    # The digest covers the full decoded payload, which these records do not store verbatim.
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    is_encoded = "transfer-encoding" in (http_header or "").lower()
    if not (is_partial or is_encoded or fields["warc-type"] == "revisit"):
        _check_digest(fields, "warc-payload-digest", payload)
    return {"headers": fields, "http_header": http_header, "payload": payload}


def _parse_fields(lines: str) -> dict[str, str]:
    """Map lowercase field names to values, comma-joining the distinct values of repeated fields."""
    fields: dict[str, list[str]] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", lines).split("\r\n"):
        name, colon, value = line.partition(":")
        _require(bool(colon), "a header line has no colon")
        fields.setdefault(name.strip().lower(), []).append(value.strip(" \t"))
    return {name: ", ".join(dict.fromkeys(values)) for name, values in fields.items()}


def _iter_frames(archive: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield ``(magic, frame)`` pairs, using block headers to find frame boundaries (RFC 8878)."""
    frame = bytearray()

    def read_into_frame(n_bytes: int) -> bytes:
        _require(len(frame) + n_bytes <= MAX_RECORD_BYTES, "the frame is too large")
        data = archive.read(n_bytes)
        _require(len(data) == n_bytes, "the archive ends within a frame")
        frame.extend(data)
        return data

    while magic_bytes := archive.read(4):
        frame[:] = magic_bytes
        magic = int.from_bytes(magic_bytes, "little")
        if magic in _SKIPPABLE_MAGICS:
            read_into_frame(int.from_bytes(read_into_frame(4), "little"))
        else:
            _require(magic == _DATA_MAGIC, "no Zstandard frame starts here")
            has_checksum = read_into_frame(1)[0] & 4
            is_last = False
            read_into_frame(zstandard.frame_header_size(frame) - len(frame))
            while not is_last:
                block_header = int.from_bytes(read_into_frame(3), "little")
                is_last = block_header & 1
                is_rle = block_header >> 1 & 3 == 1
                size = block_header >> 3
                read_into_frame(1 if is_rle else size)
            read_into_frame(4 if has_checksum else 0)
        yield magic, bytes(frame)


def _make_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if int.from_bytes(dictionary[:4], "little") == _DATA_MAGIC:
        dictionary = _decompress(zstandard.ZstdDecompressor(), dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decompress(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    """Decompress a frame incrementally, since its declared size may be missing or incorrect."""
    decompressed = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        decompressed += chunk
        _require(len(decompressed) <= MAX_RECORD_BYTES, "the record is too large")
    return bytes(decompressed)


def _check_digest(fields: Mapping[str, str], field_name: str, data: bytes) -> None:
    """Verify a base 16, 32 or 64 digest, skipping missing digests and unsupported algorithms."""
    algorithm, _, declared_digest = fields.get(field_name, "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        encoders = (
            base64.b32encode,
            base64.b16encode,
            base64.b64encode,
            base64.urlsafe_b64encode,
        )
        encoded_digests = (
            encode(digest).decode().lower().rstrip("=") for encode in encoders
        )
        _require(
            declared_digest.rstrip("=") in encoded_digests,
            f"{field_name} does not match",
        )


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise CorruptArchiveError(message)
