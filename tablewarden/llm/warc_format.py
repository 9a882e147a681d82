"""WARC 1.1 records in Zstandard archives: an optional dictionary frame, then a frame per record."""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

MAX_RECORD_BYTES = 2**30

# Magic numbers for a Zstandard frame, the 16 skippable frame types, and the dictionary frame.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_DICTIONARY_BYTES = 2**16
_TRAINING_BYTES = 2**20

_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_TYPES_WITH_TARGET_URI = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)


class InvalidArchive(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """A record parsed at ``offset``, with lowercase header names, or the ``error`` found there.

    ``payload_digest`` is the payload's hex SHA-1, or the declared digest for a revisit record.
    """

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    payload_digest: str | None = None
    error: str | None = None


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding its ``Content-Length`` header."""
    lines = [
        "WARC/1.1",
        *map(": ".join, headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))


def write_archive(records: Iterable[bytes], sink: BinaryIO) -> None:
    """Write one compressed frame per record, training a dictionary on the first ones if possible."""
    records = iter(records)
    samples = []
    sampled_bytes = 0
    while sampled_bytes < _TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sampled_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=1024, d=8, steps=1
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        sink.write(
            struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for record in chain(samples, records):
        sink.write(compressor.compress(record))


def read_archive(source: BinaryIO) -> Iterator[Record]:
    """Decompress and validate an archive one frame at a time.

    An invalid record yields an error entry and reading continues. A framing or dictionary error,
    such as a truncated file, yields a final error entry.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        for magic, frame in _iter_frames(source):
            if magic == _FRAME_MAGIC:
                yield _read_record(decompressor, frame, offset)
            elif magic == _DICTIONARY_FRAME_MAGIC and offset == 0:
                is_compressed = frame[8:].startswith(zstandard.FRAME_HEADER)
                content = (
                    _decompress(decompressor, frame[8:]) if is_compressed else frame[8:]
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
            offset += len(frame)
    except (InvalidArchive, zstandard.ZstdError) as error:
        yield Record(offset, error=str(error))


def _iter_frames(source: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield ``(magic, frame)`` pairs, finding boundaries from block headers without decompressing."""

    def consume(size: int) -> int:
        """Read ``size`` bytes into the frame and return the first four as a little-endian int."""
        if len(frame) + size > MAX_RECORD_BYTES:
            raise InvalidArchive("a frame is too large")
        data = source.read(size)
        if len(data) < size:
            raise InvalidArchive("the archive ends within a frame")
        frame.extend(data)
        return int.from_bytes(data[:4], "little")

    while frame := bytearray(source.read(1)):
        magic = frame[0] | consume(3) << 8
        if magic in _SKIPPABLE_MAGIC_RANGE:
            consume(consume(4))
        elif magic == _FRAME_MAGIC:
            has_checksum = consume(1) & 4
            consume(zstandard.frame_header_size(bytes(frame)) - len(frame))
            is_last_block = False
            while not is_last_block:
                block_header = consume(3)
                is_last_block = block_header & 1
                is_rle_block = block_header >> 1 & 3 == 1
                consume(1 if is_rle_block else block_header >> 3)
            consume(4 if has_checksum else 0)
        else:
            raise InvalidArchive("no Zstandard frame starts here")
        yield magic, bytes(frame)


def _decompress(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    if zstandard.frame_content_size(frame) > MAX_RECORD_BYTES:
        raise InvalidArchive("a record is too large")
    return decompressor.decompress(frame, max_output_size=MAX_RECORD_BYTES)


def _read_record(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, offset: int
) -> Record:
    try:
        header_bytes, _, rest = _decompress(decompressor, frame).partition(_BLANK_LINE)
        headers = _parse_headers(header_bytes.decode(errors="replace"))
        length = int(headers["content-length"])
        if rest[length:] != _BLANK_LINE:
            raise InvalidArchive("Content-Length doesn't match the frame")
        return Record(offset, headers, *_validate_payload(headers, rest[:length]))
    except (InvalidArchive, zstandard.ZstdError) as error:
        return Record(offset, error=str(error))


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise InvalidArchive("the version line is missing or unknown")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise InvalidArchive("a header line has no name")
    headers = {name.lower(): value.strip() for name, _, value in fields}
    required = [
        *_REQUIRED_HEADERS,
        *["warc-target-uri"] * (headers.get("warc-type") in _TYPES_WITH_TARGET_URI),
    ]
    required += ["warc-profile"] * (headers.get("warc-type") == "revisit")
    if missing := [name for name in required if not headers.get(name)]:
        raise InvalidArchive(f"missing header: {', '.join(missing)}")
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise InvalidArchive("Content-Length is no number")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise InvalidArchive("WARC-Date is no time in UTC")
    return headers


def _validate_payload(
    headers: Mapping[str, str], block: bytes
) -> tuple[bytes, str | None]:
    if _declared_sha1(headers, "warc-block-digest") not in (None, _sha1(block)):
        raise InvalidArchive("WARC-Block-Digest doesn't match")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    declared_digest = _declared_sha1(headers, "warc-payload-digest")
    if headers["warc-type"] == "revisit":
        return payload, declared_digest
    digest = _sha1(payload)
    if declared_digest not in (None, digest) and "warc-truncated" not in headers:
        raise InvalidArchive("WARC-Payload-Digest doesn't match")
    return payload, digest


def _declared_sha1(headers: Mapping[str, str], name: str) -> str | None:
    """Return a hex or Base32 digest header as hex, or None if it is missing or isn't SHA-1."""
    algorithm, _, value = headers.get(name, "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    try:
        return (
            value.lower()
            if len(value) == 40
            else base64.b32decode(value.encode(), True).hex()
        )
    except binascii.Error:
        raise InvalidArchive(f"{name} is neither hex nor Base32") from None


def _sha1(data: bytes) -> str:
    return hashlib.sha1(data).hexdigest()
