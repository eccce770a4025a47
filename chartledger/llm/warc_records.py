"""Serialize and parse WARC 1.1 (ISO 28500) files with one gzip member per record."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_VERSION = "WARC/1.1"
_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 31
_GZIP_LEVEL = 1
_READ_BYTES = 32_768


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is ``None``."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return _LINE_END.join(lines).encode() + _BLANK_LINE


def parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and the remaining bytes."""
    header, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split(_LINE_END)[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}, body


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record as a single gzip member."""
    header = format_header(_VERSION, {**fields, "Content-Length": len(block)})
    return zlib.compress(header + block + _BLANK_LINE, _GZIP_LEVEL, _GZIP_FORMAT)


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield each record's offset, compressed length, header fields and content block. Raise on a corrupt file."""
    position, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        offset = position
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        chunks = []
        while not decompressor.eof:
            if not (data := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"The record at offset {offset} is cut off")
            chunks.append(decompressor.decompress(data))
            buffer = decompressor.unused_data
            position += len(data) - len(buffer)
        record = b"".join(chunks)
        fields, body = parse_header(record)
        content_length = int(fields.get("content-length", -1))
        if not record.startswith(b"WARC/") or body[content_length:] != _BLANK_LINE:
            raise ValueError(
                f"The gzip member at offset {offset} is not one WARC record"
            )
        yield offset, position - offset, fields, body[:content_length]
