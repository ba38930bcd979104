"""Tests for writing and reading WARC files. All pages and records, including adversarial and corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
from base64 import b32encode
from pathlib import Path

import pyarrow as pa
import pytest

from reelcast.llm.queries import archived_pages
from reelcast.llm.warc_reading import read_warc, resolve_revisits
from reelcast.llm.warc_records import ArchiveRange, parse_record
from reelcast.llm.warc_writing import write_warc
from reelcast.operators import joins
from reelcast.runtime import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
    write_corpus,
)


def record(block: bytes, packed: bool = False, extra_headers: bytes = b"") -> bytes:
    raw_record = (
        b"WARC/1.0\r\nWARC-Type: resource\r\n%bcontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (extra_headers, len(block), block)
    )
    # Compression level 0 leaves any magic bytes in the payload visible in the gzip member.
    return gzip.compress(raw_record, compresslevel=0, mtime=0) if packed else raw_record


def read_records_sequentially(path: Path) -> list[tuple[dict, bytes]]:
    """Read a WARC file from the start and return each record's headers and content block."""
    records = []
    with (gzip.open if path.suffix == ".gz" else open)(path, "rb") as stream:
        while version := stream.readline():
            headers = dict(
                line.decode()[:-2].split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            records.append((headers, stream.read(int(headers["Content-Length"]))))
            assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    return records


def make_adversarial_blocks(packed: bool) -> list[bytes]:
    rng = random.Random(0)
    nested_records = b"".join(
        record(rng.randbytes(rng.randrange(90)), gzipped)
        for gzipped in [packed, packed, not packed] * 4
    )
    # This embedded record shares the enclosing record's terminator, so it is followed by a real record.
    unterminated_record = record(b"runs to the end of its host")[:-4]
    oversized_record_header = b"WARC/1.1\r\nContent-Length: 99999999999\r\n\r\n"
    edge_cases = [
        b"",
        nested_records,
        unterminated_record,
        oversized_record_header,
        b"WARC/1.1\r\n" * 40,
        b"\x1f\x8b\x08" * 40,
        rng.randbytes(9000),
    ]
    return edge_cases * 2 + [rng.randbytes(rng.randrange(200)) for _ in range(30)]


@pytest.mark.parametrize("range_bytes", [97, 1 << 20])
def test_ignores_false_record_boundaries_in_payloads(spark, tmp_path, range_bytes):
    expected = []
    for name, packed in [("plain one.warc", False), ("packed.warc.gz", True)]:
        content = b""
        for block in make_adversarial_blocks(packed):
            expected.append((name, len(content), len(record(block, packed)), block))
            content += record(block, packed)
        (tmp_path / name).write_bytes(content)
        assert (
            len(ArchiveRange(pa.BufferReader(content), 0, len(content)).links())
            > len(make_adversarial_blocks(packed)) + 20
        )
    (tmp_path / "empty.warc").touch()
    actual_df = read_warc(spark, str(tmp_path), range_bytes)
    assert_same_rows(
        actual_df.selectExpr(
            "substring_index(file, '/', -1)", "offset", "length", "payload"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("damage", "range_bytes"),
    [
        (record(b"cut off")[:-1], 1000),
        (b"junk" + record(b"after the junk"), 70),
        (record(b"bad sum", True)[:-5], 1000),
    ],
    ids=["cut", "junk", "cut member"],
)
def test_corrupt_archive_raises_unless_salvage_is_enabled(
    spark, tmp_path, damage, range_bytes
):
    valid_bytes = record(b"first") + record(b"second", packed=True)
    (tmp_path / "broken.warc").write_bytes(valid_bytes + damage)
    with pytest.raises(
        ValueError, match=f"broken.warc has no whole record at byte {len(valid_bytes)}"
    ):
        read_warc(spark, str(tmp_path), range_bytes)
    salvaged_df = read_warc(spark, str(tmp_path), range_bytes, salvage=True)
    assert_same_rows(salvaged_df.select("payload"), [(b"first",), (b"second",)])


@pytest.mark.parametrize("packed", [False, True])
def test_parses_long_folded_and_repeated_headers(packed):
    extra_headers = (
        b"Note: %b\r\nnote: two\r\n\tlines\r\nContent-Type: application/http\r\n"
        % (b"x" * 50_000)
    )
    content = record(b"HTTP/1.0 200 OK\n\nbody\r\n\r\nmore", packed, extra_headers)
    assert ArchiveRange(pa.BufferReader(content), 0, 10).links() == [(0, len(content))]
    headers, http_head, payload = parse_record(content)
    assert (headers["note"], http_head, payload) == (
        "x" * 50_000 + ", two lines",
        b"HTTP/1.0 200 OK",
        b"body\r\n\r\nmore",
    )


@pytest.mark.parametrize(("compress", "broadcast_bytes"), [(True, 1 << 20), (False, 0)])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, monkeypatch, compress, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "four",
        "four",
        record(b"inner").decode(),
        "long " * 400_000,
        *["the hot page"] * 30,
    ]
    rows = [(100 - i, f"https://example.org/{i}", text) for i, text in enumerate(texts)]
    rows += [
        rows[-2],
        (None, None, "the hot page"),
        (None, "a b\r\nWARC-Type: forged", "its own"),
    ]
    pages_df = with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "page_id long, url string, html string"
        ).repartition(3)
    )
    manifest = write_warc(
        pages_df, f"{tmp_path}/out", min_revisit_bytes=4, compress=compress
    ).collect()
    files = sorted((tmp_path / "out").iterdir())
    assert (
        sorted(row.file for row in manifest) == list(map(str, files)) and len(files) > 1
    )

    record_headers = [
        headers for file in files for headers, _ in read_records_sequentially(file)[1:]
    ]
    revisits = [
        headers for headers in record_headers if headers["WARC-Type"] == "revisit"
    ]
    assert (
        (len(record_headers), len(revisits))
        == (len(rows), 1 + 31)
        == (sum(row.n_pages for row in manifest), 32)
    )
    assert {headers["WARC-Refers-To-Target-URI"] for headers in revisits} == {
        rows[10][1],
        rows[len(texts) - 1][1],
    }

    records_df = resolve_revisits(
        read_warc(spark, f"{tmp_path}/out", 300_000), "payload"
    )
    actual_df = records_df.dropna(subset="target_uri").selectExpr(
        "headers['page-id']", "target_uri", "original.payload"
    )
    sanitized_urls = {
        None: "about:invalid",
        rows[-1][1]: "a%20b%0D%0AWARC-Type:%20forged",
    }
    assert_same_rows(
        actual_df,
        [
            (
                page_id and str(page_id),
                sanitized_urls.get(url, url),
                (text or "").encode(),
            )
            for page_id, url, text in rows
        ],
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, f"{tmp_path}/out")


def test_archived_pages_reports_record_metadata(spark, tmp_path):
    rng = random.Random(0)
    texts = rng.choices([*EDGE_CASE_TEXTS, *[prose(rng, 50) for _ in range(30)]], k=80)
    pages = dict(zip(rng.sample(range(-100, 100), len(texts)), texts))
    payloads = {page_id: (text or "").encode() for page_id, text in pages.items()}
    expected = []
    for page_id, payload in payloads.items():
        original_id = min(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    data_dir = write_corpus(
        tmp_path,
        pages=[{"page_id": page_id, "html": text} for page_id, text in pages.items()],
    )
    assert_same_rows(archived_pages(spark, data_dir), expected)
