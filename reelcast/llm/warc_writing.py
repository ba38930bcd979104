"""Write web pages to WARC archives with payload deduplication."""

from __future__ import annotations

import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast import __version__
from reelcast.llm.cluster import ScratchDir
from reelcast.llm.columns import text_or_empty
from reelcast.llm.hash_arrays import open_folder
from reelcast.llm.warc_records import serialize_record
from reelcast.operators.joins import SideTable
from reelcast.runtime import ship_package_to_workers

PAGE_ID_FIELD = "Page-ID"
# Response records require a target URI, so missing URLs use this standard placeholder (RFC 6694).
NO_URL = "about:invalid"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    date: datetime | None = None,
) -> DataFrame:
    """Write `(page_id, url, html)` rows as WARC files in a new `folder` and return each `file` with its `n_pages`.

    The payload is the full HTML in UTF-8, with null treated as empty. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id (nulls last, ties broken by URL)
    becomes a response record, and the others become revisit records that refer to it. Duplicate rows
    produce duplicate records. A null URL is written as `NO_URL`, and whitespace in a URL is
    percent-encoded. Other columns are ignored, and empty input produces an empty folder.

    Each task writes one hidden temporary file and then renames it, so task retries are idempotent.
    """
    spark, (filesystem, root) = pages.sparkSession, open_folder(folder)
    if filesystem.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} already exists")
    filesystem.create_dir(root)
    ship_package_to_workers(spark)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if first_row := next(rows, None):
            file_name = (
                f"part-{TaskContext.get().partitionId():05d}.warc" + ".gz" * compress
            )
            n_pages = _write_file(
                folder, file_name, chain([first_row], rows), timestamp, compress
            )
            yield pa.record_batch(
                {"file": [f"{folder}/{file_name}"], "n_pages": [n_pages]}
            )

    scratch = ScratchDir(spark, "warc")
    deduplicated = _deduplicate_payloads(pages, min_revisit_bytes, scratch)
    return scratch.store(
        deduplicated.mapInArrow(write_partition, "file string, n_pages long")
    )


def payload_digest(payload: Column | str) -> Column:
    """Return the base32-encoded SHA-1 of `payload`, as used in `WARC-Payload-Digest`."""
    digits = F.transform(
        F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0),
        lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0"),
    )
    return F.translate(F.array_join(digits, ""), _DIGITS, _BASE32_DIGITS)


def _deduplicate_payloads(
    pages: DataFrame, min_revisit_bytes: int, scratch: ScratchDir
) -> DataFrame:
    """Return each `page` with its `payload` and, for revisit records, the `original` page it duplicates.

    Payloads are grouped by SHA-256, since SHA-1 has known collisions. Only groups with duplicates are joined back.
    """
    page_id = F.col("page_id").cast("long")
    payload = text_or_empty("html").cast("binary")
    page = F.struct(
        page_id.isNull().alias("no_id"),
        page_id.alias("id"),
        F.coalesce("url", F.lit(NO_URL)).alias("url"),
    )
    keyed = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("key"),
    )
    groups = keyed.where(F.length("payload") >= min_revisit_bytes).groupBy("key")
    duplicates = scratch.store(
        groups.agg(F.min("page").alias("original"), F.count("*").alias("count")).where(
            "count > 1"
        )
    )
    joined = SideTable(duplicates.drop("count"), ["key"]).join_to(
        keyed, spread_by=["page"], key_counts=duplicates
    )
    return joined.select(
        "page", "payload", F.nullif("original", "page").alias("original")
    )


def _write_file(
    folder: str, file_name: str, rows: Iterator[dict], timestamp: str, compress: bool
) -> int:
    (filesystem, root), n_pages = open_folder(folder), 0
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(folder, file_name),
        "WARC-Date": timestamp,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        stream.write(
            serialize_record(
                warcinfo, f"software: reelcast/{__version__}\r\n".encode(), compress
            )
        )
        for row in rows:
            stream.write(
                serialize_record(*_build_page_record(timestamp, **row), compress)
            )
            n_pages += 1
    filesystem.move(temp_path, f"{root}/{file_name}")
    return n_pages


def _build_page_record(
    timestamp: str, page: dict, payload: bytes, original: dict | None
) -> tuple[dict, bytes]:
    digest = b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["id"], page["url"], digest, timestamp),
        "WARC-Date": timestamp,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return fields, _HTTP_HEAD_TEMPLATE % len(payload) + payload
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(
            original["id"], original["url"], digest, timestamp
        ),
        "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
        "WARC-Refers-To-Date": timestamp,
    }
    return fields | revisit_fields, _HTTP_HEAD_TEMPLATE % len(payload)


def _make_record_id(*parts: object) -> str:
    """Build a deterministic record id, so a task can reference records written by other tasks."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _escape_uri(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
