"""Read and write Zstandard-compressed WARC 1.1 archives, following the IIPC specification.

An archive may begin with a skippable frame that holds a compression dictionary. Each record is
compressed as a separate frame, so a corrupt record does not affect subsequent records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

# Zstandard magic numbers. Skippable frames have sixteen, of which WARC reserves one for the dictionary.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
BLANK_LINE = b"\r\n\r\n"

DICTIONARY_BYTES = 16_384
TRAINING_RECORDS = 256

_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII)


class WarcFormatError(Exception):
    """Raised when a WARC record or Zstandard frame is malformed."""


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def build_skippable_frame(content: bytes, magic: int = SKIPPABLE_MAGIC) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def compress_archive(records: Sequence[bytes], level: int = 3) -> bytes:
    """Compress records with a dictionary trained on a sample, or without one if there are too few to train on."""
    samples = [
        record[:DICTIONARY_BYTES]
        for record in records[:: max(len(records) // TRAINING_RECORDS, 1)]
    ]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        dictionary = None
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    dictionary_frames = (
        [
            build_skippable_frame(
                zstandard.compress(dictionary.as_bytes()), DICTIONARY_MAGIC
            )
        ]
        if dictionary
        else []
    )
    return b"".join([*dictionary_frames, *map(compressor.compress, records)])


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield each record in the archive with its `offset`, or an `error` entry if it cannot be parsed.

    Reading stops early, with a final error entry, only if the next frame cannot be located.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        for magic, frame in _iter_frames(stream):
            if magic == DICTIONARY_MAGIC:
                decompressor = zstandard.ZstdDecompressor(_load_dictionary(frame[8:]))
            elif magic == FRAME_MAGIC:
                try:
                    yield {
                        "offset": offset,
                        **_parse_record(decompressor.decompressobj().decompress(frame)),
                    }
                except (WarcFormatError, zstandard.ZstdError) as exc:
                    yield {"offset": offset, "error": str(exc)}
            offset += len(frame)
    except (WarcFormatError, zstandard.ZstdError) as exc:
        yield {"offset": offset, "error": str(exc)}


def _iter_frames(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield (magic, frame) pairs, using block headers to find frame boundaries without decompressing."""

    def consume(size: int) -> int:
        chunks.append(stream.read(size))
        if len(chunks[-1]) < size:
            raise WarcFormatError("the archive is cut off")
        return int.from_bytes(chunks[-1][:4], "little")

    while magic_bytes := stream.read(4):
        chunks, magic = [magic_bytes], int.from_bytes(magic_bytes, "little")
        if magic & ~0xF == SKIPPABLE_MAGIC:
            consume(consume(4))
        elif magic == FRAME_MAGIC:
            has_checksum = consume(1) & 0b100
            consume(zstandard.frame_header_size(b"".join(chunks)) - 5)
            is_last_block = False
            while not is_last_block:
                block_header = consume(3)
                is_last_block = block_header & 1
                is_rle_block = block_header >> 1 & 0b11 == 1
                consume(1 if is_rle_block else block_header >> 3)
            consume(4 if has_checksum else 0)
        else:
            raise WarcFormatError("not a Zstandard frame")
        yield magic, b"".join(chunks)


def _load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    if int.from_bytes(content[:4], "little") == FRAME_MAGIC:
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def _parse_record(record: bytes) -> dict:
    raw_headers, _, body = record.partition(BLANK_LINE)
    version, headers, has_malformed_line = _parse_headers(raw_headers)
    if version not in VERSIONS:
        raise WarcFormatError("not a WARC record")
    if has_malformed_line:
        raise WarcFormatError("a header line has no name")
    record_type = headers.get("warc-type")
    for name in (*MANDATORY_HEADERS, *HEADERS_BY_TYPE.get(record_type, ())):
        if not headers.get(name):
            raise WarcFormatError(f"{name} is missing")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise WarcFormatError("warc-date is not a date")
    block = body.removesuffix(BLANK_LINE)
    if len(block) == len(body) or _parse_content_length(headers) != len(block):
        raise WarcFormatError("content-length does not match the block")
    _check_digest(headers, "warc-block-digest", block)

    raw_http_headers, payload = b"", block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_http_headers, _, payload = block.partition(BLANK_LINE)
    if record_type == "revisit":
        declared_length = _parse_content_length(_parse_headers(raw_http_headers)[1])
        declared_digest = _parse_digest(headers, "warc-payload-digest")
        return {
            "headers": headers,
            "payload_bytes": declared_length,
            "payload_digest": declared_digest,
        }
    if not headers.keys() & {"warc-truncated", "warc-segment-number"}:
        _check_digest(headers, "warc-payload-digest", payload)
    return {
        "headers": headers,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest(payload),
    }


def _parse_headers(raw_headers: bytes) -> tuple[str, dict[str, str], bool]:
    """Return (start line, fields by lowercase name, whether any line is malformed). Repeated fields are joined."""
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    fields: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line, fields, any(line.find(":") < 1 for line in lines)


def _parse_content_length(headers: Mapping[str, str]) -> int | None:
    declared_length = headers.get("content-length", "")
    return (
        int(declared_length) if re.fullmatch("[0-9]{1,18}", declared_length) else None
    )


def _parse_digest(headers: Mapping[str, str], name: str) -> str | None:
    """Return a header's SHA-1 digest in base32, or None for other algorithms. Some writers use hex, which is converted."""
    algorithm, _, value = headers.get(name, "").upper().partition(":")
    if algorithm not in ("SHA1", "SHA-1"):
        return None
    return (
        base64.b32encode(bytes.fromhex(value)).decode()
        if re.fullmatch("[0-9A-F]{40}", value)
        else value
    )


def _check_digest(headers: Mapping[str, str], name: str, content: bytes) -> None:
    declared_digest = _parse_digest(headers, name)
    if declared_digest is not None and declared_digest != digest(content):
        raise WarcFormatError(f"{name} does not match")
