"""Serialize and parse individual WARC records (ISO 28500), uncompressed or as one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping

import pyarrow as pa

# Magic bytes of an uncompressed record and a gzip member. Both can also occur anywhere in a payload.
RECORD_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_LEVEL = 4

_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_INITIAL_READ_BYTES = 4096
_HEADER_LINES = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[^\s:]++:|[ \t])[^\r\n]*+\r\n)*+")
_CONTENT_LENGTH = re.compile(
    rb"\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*\r", re.IGNORECASE
)
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, GZIP_LEVEL, _GZIP_FORMAT) if compress else record


def parse_record(data: bytes) -> tuple[dict[str, str], bytes | None, bytes]:
    """Parse a record into its WARC header fields, HTTP headers (None for non-HTTP records) and payload.

    Field names are lowercased, and the values of a repeated field are joined by commas. The payload
    is returned as archived, without decoding any transfer or content encoding.
    """
    record = (
        zlib.decompress(data, _GZIP_FORMAT) if data.startswith(GZIP_MAGIC) else data
    )
    (header, _, block), fields = record[: -len(_BLANK_LINE)].partition(_BLANK_LINE), {}
    for line in re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, _, value = line.partition(":")
        fields.setdefault(name.lower(), []).append(value.strip(" \t"))
    fields = {name: ", ".join(values) for name, values in fields.items()}
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, None, block
    http_head, *payload = _HTTP_HEAD_END.split(block, maxsplit=1)
    return fields, http_head, b"".join(payload)


class ArchiveRange:
    """One task's byte range of an archive, buffered in memory. Bytes past the buffer are read on demand."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._size = file.size()
        self.start = start
        self.end = end
        self._held = file.read_at(
            min(end + _INITIAL_READ_BYTES, self._size) - start, start
        )

    def read(self, offset: int, n_bytes: int) -> bytes:
        """Read `n_bytes` at `offset`, or fewer at EOF. `offset` must not precede the start of the range."""
        stop = min(offset + n_bytes, self._size)
        if stop <= max(offset, self.start + len(self._held)):
            return self._held[offset - self.start : stop - self.start]
        return self._file.read_at(stop - offset, offset)

    def links(self) -> list[tuple[int, int]]:
        """Return the start and exclusive end offsets of every complete, well-formed record starting in the range."""
        spans = []
        for magic, find_end in [
            (RECORD_MAGIC, self._after_record),
            (GZIP_MAGIC, self._after_member),
        ]:
            offsets = (
                self.start + match.start()
                for match in re.finditer(re.escape(magic), self._held)
            )
            spans += [
                (offset, record_end)
                for offset in offsets
                if offset < self.end and (record_end := find_end(offset))
            ]
        return sorted(spans)

    def _after_record(self, offset: int) -> int | None:
        n_bytes = _INITIAL_READ_BYTES
        while (
            _is_partial_header(head := self.read(offset, n_bytes))
            and len(head) == n_bytes
        ):
            n_bytes *= 4
        length = _parse_record_length(head)
        is_complete = (
            length
            and self.read(offset + length - len(_BLANK_LINE), len(_BLANK_LINE))
            == _BLANK_LINE
        )
        return offset + length if is_complete else None

    def _after_member(self, offset: int) -> int | None:
        inflater = zlib.decompressobj(_GZIP_FORMAT)
        head = b""
        tail = b""
        n_inflated = 0
        while not inflater.eof:
            compressed = self.read(offset, _INITIAL_READ_BYTES)
            try:
                chunk = inflater.decompress(compressed)
            except zlib.error:
                return None
            head += chunk if _is_partial_header(head) else b""
            offset = offset + len(compressed)
            n_inflated = n_inflated + len(chunk)
            tail = (tail + chunk)[-len(_BLANK_LINE) :]
            if not compressed or not (
                inflater.eof
                or _is_partial_header(head)
                or n_inflated <= _parse_record_length(head)
            ):
                return None
        is_single_record = (
            n_inflated == _parse_record_length(head) and tail == _BLANK_LINE
        )
        return offset - len(inflater.unused_data) if is_single_record else None


def _is_partial_header(head: bytes) -> bool:
    """Return whether `head` contains only header lines, optionally followed by an incomplete line."""
    header_match = _HEADER_LINES.match(head)
    return (
        b"\n" not in head[header_match.end() :]
        if header_match
        else len(head) < len(b"WARC/1.1\r\n")
    )


def _parse_record_length(head: bytes) -> int:
    """Return the total length of the record starting with `head`, or 0 if it has no valid header."""
    header_match = _HEADER_LINES.match(head)
    length_match = (
        header_match
        and head.startswith(b"\r\n", header_match.end())
        and _CONTENT_LENGTH.search(head, 0, header_match.end())
    )
    return (
        header_match.end() + 2 + int(length_match[1]) + len(_BLANK_LINE)
        if length_match
        else 0
    )
