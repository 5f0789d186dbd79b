"""Binary format of ``.warc.zst``: one WARC 1.1 record (ISO 28500) per zstd frame (RFC 8878)."""

import base64
import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers: all skippable frames share the upper 28 bits; the second marks the dictionary.
_SKIPPABLE_FRAME_MAGIC = 0x184D2A50
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_RUN_LENGTH_BLOCK = 1
_DICTIONARY_BYTES = 32 << 10
_TRAINING_BYTES = 1 << 20
_TRAINING_SAMPLES = 32


class WarcFormatError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A parsed record with lowercase header names, or the error found at that offset."""

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def _read_exact(stream: BinaryIO, size: int, max_bytes: int) -> bytes:
    if size > max_bytes:
        raise WarcFormatError("frame is too large")
    content = stream.read(size)
    if len(content) < size:
        raise WarcFormatError("file ends inside a frame")
    return content


def _read_next_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read one frame, using only the block sizes to find its end. Return empty bytes at EOF."""
    frame = bytearray(stream.read(4))

    def read_field(size: int) -> int:
        frame.extend(_read_exact(stream, size, max_bytes - len(frame)))
        return int.from_bytes(frame[len(frame) - min(size, 4) :], "little")

    if int.from_bytes(frame, "little") & ~0xF == _SKIPPABLE_FRAME_MAGIC:
        read_field(read_field(4))
    elif frame == zstandard.FRAME_HEADER:
        has_checksum = read_field(1) & 4
        read_field(zstandard.frame_header_size(bytes(frame)) - len(frame))
        is_last = False
        while not is_last:
            block_header = read_field(3)
            is_last = block_header & 1
            read_field(
                1 if block_header >> 1 & 3 == _RUN_LENGTH_BLOCK else block_header >> 3
            )
        read_field(4 if has_checksum else 0)
    elif frame:
        raise WarcFormatError("not a Zstandard frame")
    return bytes(frame)


def _decompress(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    try:
        if zstandard.frame_content_size(frame) > max_bytes:
            raise WarcFormatError("record is too large")
        return decompressor.decompress(frame, max_output_size=max_bytes)
    except zstandard.ZstdError as error:
        raise WarcFormatError(str(error)) from error


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if version not in _VERSIONS:
        raise WarcFormatError("no WARC version line")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise WarcFormatError("malformed header line")
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if missing := [name for name in _REQUIRED_FIELDS if not headers.get(name)]:
        raise WarcFormatError(f"header lacks {', '.join(missing)}")
    return headers


def _check_digest(expected_digest: str, content: bytes, label: str) -> None:
    """Verify a base32 or hex digest. Missing digests and unknown algorithms are skipped."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if value != digest.hex() and value.rstrip("=") != _base32(digest):
            raise WarcFormatError(f"{label} digest does not match")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    if not body.endswith(_BLANK_LINE):
        raise WarcFormatError("record does not end with a blank line")
    block = body.removesuffix(_BLANK_LINE)
    if (headers["content-length"].lstrip("0") or "0") != str(len(block)):
        raise WarcFormatError(
            f"Content-Length is {headers['content-length']}, not {len(block)}"
        )
    _check_digest(headers.get("warc-block-digest", ""), block, "block")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers["warc-type"] != "revisit" and not is_partial:
        _check_digest(headers.get("warc-payload-digest", ""), payload, "payload")
    return headers, payload


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Decode an archive. Reading continues after a corrupt record but stops at a framing error."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while frame := _read_next_frame(stream, max_record_bytes):
            if frame.startswith(zstandard.FRAME_HEADER):
                try:
                    content = _decompress(frame, decompressor, max_record_bytes)
                    yield Record(offset, *_parse_record(content))
                except WarcFormatError as error:
                    yield Record(offset, error=str(error))
            elif (
                offset == 0
                and int.from_bytes(frame[:4], "little") == _DICTIONARY_FRAME_MAGIC
            ):
                dictionary = frame[8:]
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = _decompress(dictionary, decompressor, max_record_bytes)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            offset += len(frame)
    except (WarcFormatError, zstandard.ZstdError) as error:
        yield Record(offset, error=str(error))


def write_records(stream: BinaryIO, records: Iterable[bytes], level: int) -> int:
    """Write a dictionary trained on the first records, then all records, and return their count.

    ``records`` must not be empty.
    """
    records = iter(records)
    buffered = []
    buffered_bytes = 0
    while (
        buffered_bytes < _TRAINING_BYTES and (record := next(records, None)) is not None
    ):
        buffered.append(record)
        buffered_bytes += len(record)
    # Dictionary training fails with too few samples, so repeat them for small archives.
    samples = [record[:_DICTIONARY_BYTES] for record in buffered]
    samples *= _TRAINING_SAMPLES // len(buffered) + 1
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=256, d=8, f=16, steps=1
    )
    compressed = zstandard.compress(dictionary.as_bytes(), level)
    stream.write(
        _DICTIONARY_FRAME_MAGIC.to_bytes(4, "little")
        + len(compressed).to_bytes(4, "little")
        + compressed
    )
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    count = 0
    for count, record in enumerate(chain(buffered, records), start=1):
        stream.write(compressor.compress(record))
    return count
