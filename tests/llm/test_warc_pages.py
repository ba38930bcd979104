"""Tests for decoding archived HTTP responses. All pages, including corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import zlib

from reelcast.llm.warc_pages import extract_response_pages
from reelcast.llm.warc_reading import read_warc
from reelcast.llm.warc_records import serialize_record
from reelcast.runtime import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import with_conflicting_columns

TEXT = "<p>Café – 5 €\r\n0\r\n\r\n</p>"
UTF8_BYTES = TEXT.encode()
LONG_TEXT = "many words " * 200_000
META_CHARSET_HTML = "<meta charset='GB2312'>中文"


def chunked(body: bytes) -> bytes:
    chunks = [body[offset : offset + 11] for offset in range(0, len(body), 11)]
    return (
        b"".join(b"%X;note=1\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\nTrailer: x\r\n\r\n"
    )


# Each case is (header lines, body, expected HTML, expected error).
RESPONSES = [
    ([], UTF8_BYTES, TEXT, None),
    (["Content-Encoding: br"], b"", "", None),
    (["transfer-encoding: Chunked"], chunked(UTF8_BYTES), TEXT, None),
    (
        ["Transfer-Encoding: chunked", "Content-Encoding: gzip"],
        chunked(gzip.compress(UTF8_BYTES)),
        TEXT,
        None,
    ),
    (["Transfer-Encoding: chunked", "Content-Encoding: gzip"], UTF8_BYTES, TEXT, None),
    (
        ["Content-Encoding: deflate", "Content-Encoding: gzip"],
        gzip.compress(zlib.compress(UTF8_BYTES)),
        TEXT,
        None,
    ),
    (["Content-Encoding: gzip"], gzip.compress(LONG_TEXT.encode()), LONG_TEXT, None),
    (["Content-Encoding: deflate"], zlib.compress(UTF8_BYTES, wbits=-15), TEXT, None),
    (
        ["Content-Type: text/html; charset=ISO-8859-1"],
        TEXT.encode("cp1252"),
        TEXT,
        None,
    ),
    (
        ["Content-Type: text/html; charset=ISO-8859-1"],
        TEXT.encode("utf-16"),
        TEXT,
        None,
    ),
    (
        ["Content-Type: text/html; charset=hex"],
        META_CHARSET_HTML.encode("gbk"),
        META_CHARSET_HTML,
        None,
    ),
    (["Content-Type: text/html; charset=utf-7"], b"+2AA-", "+2AA-", None),
    ([], b"a\xffb", "a�b", None),
    (["Content-Encoding: br"], UTF8_BYTES, None, "unknown coding br"),
    (
        ["Content-Encoding: gzip"],
        gzip.compress(UTF8_BYTES)[:-9],
        None,
        "damaged gzip coding",
    ),
    (
        ["Transfer-Encoding: chunked"],
        chunked(UTF8_BYTES)[:25],
        None,
        "damaged chunked coding",
    ),
    (
        ["Content-Encoding: gzip"],
        gzip.compress(bytes(4_000_000)),
        None,
        "inflates beyond 3000000 bytes",
    ),
]


def test_decodes_responses_to_original_pages(spark, tmp_path):
    archive = serialize_record({"WARC-Type": "request"}, b"GET / HTTP/1.1", True)
    expected = []
    for i, (header_lines, body, html, error) in [
        *enumerate(RESPONSES),
        (0, RESPONSES[0]),
    ]:
        id_headers = {
            "WARC-Record-ID": f"<urn:example:{i}>",
            "WARC-Target-URI": f"https://example.org/{i}",
        }
        http_head = "\r\n".join(
            [f"HTTP/1.1 {200 + i} Fine", *header_lines, "", ""]
        ).encode()
        warc_headers = {
            "WARC-Type": "response",
            **id_headers,
            "Content-Type": "application/http; msgtype=response",
        }
        archive += serialize_record(warc_headers, http_head + body, compress=i % 2 == 0)
        expected.append(
            (
                *id_headers.values(),
                200 + i,
                "text/html" if b"text/html" in http_head else None,
                html,
                error,
            )
        )
    (tmp_path / "crawl.warc").write_bytes(archive)
    assert_same_rows(
        extract_response_pages(
            read_warc(spark, str(tmp_path)), max_inflated_bytes=3_000_000
        ),
        expected,
    )


def test_handles_null_columns_and_empty_input(spark):
    schema = "record_type string, record_id string, target_uri string, http_head binary, payload binary"
    records_df = with_conflicting_columns(
        create_local_dataframe(
            spark, [("response", None, None, None, None), (None,) * 5], schema
        )
    )
    assert_same_rows(
        extract_response_pages(records_df), [(None, None, None, None, "", None)]
    )
    assert extract_response_pages(records_df.limit(0)).isEmpty()
