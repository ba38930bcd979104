"""Extract pages from archived HTTP responses by decoding their transfer, content and character encodings.

Crawlers normally archive the raw response. Some store the decoded body but keep the original
headers, so the body's leading bytes are checked against the declared encoding before decoding.
"""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.llm.words import CHUNK_BYTES
from reelcast.runtime import ship_package_to_workers

MAX_INFLATED_BYTES = 64 << 20

_PAGE_SCHEMA = "record_id string, url string, status int, media_type string, html string, problem string"
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Browsers decode these charsets using a superset encoding (WHATWG Encoding Standard).
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "shift_jis": "cp932",
}
# HTML must declare its character set within this many bytes.
_CHARSET_SNIFF_BYTES = 1024


def extract_response_pages(
    records: DataFrame, max_inflated_bytes: int = MAX_INFLATED_BYTES
) -> DataFrame:
    """Return `record_id`, `url`, `status`, `media_type` and `html` for each response record from `read_warc`.

    Charset precedence is byte order mark, HTTP header, in-page declaration, then UTF-8. Undecodable
    bytes are replaced with U+FFFD. A null or empty payload yields an empty string. If a body is corrupt,
    uses an unknown HTTP encoding or would decompress beyond `max_inflated_bytes`, `html` is null and
    `problem` holds the error message. Status and media type are null when `http_head` is missing. Duplicate
    records are preserved, extra columns are ignored, and empty input returns no rows. No shuffle is required.
    """
    ship_package_to_workers(records.sparkSession)
    http_head = F.lower(F.make_valid_utf8(F.col("http_head").cast("string")))

    def get_header(name: str) -> Column:
        values = F.regexp_extract_all(http_head, F.lit(rf"\n{name}:([^\r\n]*)"), 1)
        return F.coalesce(F.array_join(values, ","), F.lit(""))

    responses = records.where("record_type = 'response'").select(
        "record_id",
        F.col("target_uri").alias("url"),
        F.regexp_extract(http_head, r"^http/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.regexp_substr(get_header("content-type"), F.lit(r"[^\s;,]+")).alias(
            "media_type"
        ),
        F.coalesce("payload", F.lit(b"")).alias("payload"),
        F.concat_ws(
            ",", get_header("content-encoding"), get_header("transfer-encoding")
        ).alias("codings"),
        get_header("content-type").cast("binary").alias("content_type"),
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages, n_chars = [], 0
            for end, body_fields in enumerate(zip(*batch.columns[4:]), 1):
                pages.append(
                    _decode_body(
                        *(field.as_py() for field in body_fields), max_inflated_bytes
                    )
                )
                n_chars += len(pages[-1][0] or "")
                if n_chars >= CHUNK_BYTES or end == len(batch):
                    metadata = batch.select(range(4))[end - len(pages) : end]
                    html, errors = (
                        pa.array(column, pa.string()) for column in zip(*pages)
                    )
                    yield metadata.append_column("html", html).append_column(
                        "problem", errors
                    )
                    pages, n_chars = [], 0

    return responses.mapInArrow(decode_batches, _PAGE_SCHEMA)


def _decode_body(
    body: bytes, encodings: str, content_type: bytes, max_bytes: int
) -> tuple[str | None, str | None]:
    try:
        for encoding in reversed(re.findall(r"[\w-]+", encodings) if body else []):
            body = (
                _dechunk(body)
                if encoding == "chunked"
                else _decompress(body, encoding, max_bytes)
            )
    except ValueError as error:
        return None, str(error)
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    declared_charsets = _CHARSET.findall(
        content_type + b" " + body[:_CHARSET_SNIFF_BYTES]
    )
    for label in [*bom_charsets, *map(bytes.decode, declared_charsets)]:
        try:
            charset = codecs.lookup(label).name
            return (
                body.decode(_CHARSET_SUPERSETS.get(charset, charset), "replace")
                .encode()
                .decode(),
                None,
            )
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace"), None


def _dechunk(body: bytes) -> bytes:
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(body, offset):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        offset = header.end() + size
        chunks.append(body[header.end() : offset])
    if chunks:
        raise ValueError("damaged chunked coding")
    return body


def _decompress(body: bytes, encoding: str, max_bytes: int) -> bytes:
    is_gzip = encoding in ("gzip", "x-gzip")
    if encoding in ("identity", "none") or is_gzip and not body.startswith(b"\x1f\x8b"):
        return body
    if not is_gzip and encoding != "deflate":
        raise ValueError(f"unknown coding {encoding}")
    # Servers send deflate both with and without the zlib wrapper.
    for wbits in (
        [16 + zlib.MAX_WBITS] if is_gzip else [zlib.MAX_WBITS, -zlib.MAX_WBITS]
    ):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        if len(decompressed) > max_bytes:
            raise ValueError(f"inflates beyond {max_bytes} bytes")
        if decompressor.eof and not decompressor.unused_data.strip(b"\0\r\n"):
            return decompressed
    raise ValueError(f"damaged {encoding} coding")
