"""Read WARC archives with multiple tasks per file by validating the chain of record boundaries.

Scanning for the next magic bytes is not enough to split an archive, since a payload can contain
anything, including complete records. A boundary is only valid if the previous record ends there:

1. Each task lists the candidate records in its byte range, along with the offsets of their successors.
2. Pointer jumping keeps the candidates reachable from the start of their file. Tasks first apply
   path compression so each pointer targets the offset where its chain exits the range. The Spark
   iterations then handle about one pointer per range, and their count is logarithmic in ranges per file.
3. Each task receives the offset where the valid chain enters its range and reads the records on it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.cluster import ScratchDir, shard_count
from reelcast.llm.hash_arrays import open_folder
from reelcast.llm.warc_records import ArchiveRange, parse_record
from reelcast.llm.words import CHUNK_BYTES
from reelcast.operators.joins import lookup
from reelcast.runtime import ship_package_to_workers

RANGE_BYTES = 32 << 20

_LINK_SCHEMA = "file string, start long, end long, size long, offsets array<long>, successors array<long>, exits array<long>"
_RECORD_SCHEMA = "file string, offset long, length long, headers map<string, string>, http_head binary, payload binary"
# WARC headers exposed as top-level columns.
_NAMED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}


def read_warc(
    spark: SparkSession,
    path: str,
    range_bytes: int = RANGE_BYTES,
    salvage: bool = False,
) -> DataFrame:
    """Read one row per WARC record from `path` (a file, directory or glob), uncompressed or gzipped per record.

    Each row contains the record's `file`, its `offset` and stored `length` in that file, its `record_type`,
    `record_id`, `target_uri` and `refers_to`, all `headers`, and its `http_head` and `payload` (see
    `parse_record`). Missing fields are null. Duplicate records are preserved, a record may span any
    number of byte ranges, and an empty file or directory returns no rows.

    Raises ValueError if a file's record chain is broken by truncation or corruption. With `salvage`,
    the records before the break are returned instead. Payloads are never shuffled.
    """
    ship_package_to_workers(spark)
    scratch = ScratchDir(spark, "warc")
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .where("length > 0")
        .selectExpr("path as file", "length as size")
    )
    total_bytes, max_file_bytes = (
        files.agg(F.sum("size"), F.max("size")).fillna(1).first()
    )
    n_partitions = shard_count(spark, total_bytes, RANGE_BYTES)
    starts = files.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes)))
    )
    ranges = starts.select(
        "file",
        "start",
        F.least(F.col("start") + range_bytes, "size").alias("end"),
        "size",
    )
    links = scratch.store(
        ranges.repartition(n_partitions).mapInArrow(_find_candidate_links, _LINK_SCHEMA)
    )

    entries = _find_entry_offsets(
        links, math.ceil(max_file_bytes / range_bytes), scratch
    )
    reachable_ranges = links.join(
        entries.withColumn("start", F.expr(f"entry - entry % {range_bytes}")),
        ["file", "start"],
    )
    if not salvage and (
        invalid_entry := reachable_ranges.where("not array_contains(offsets, entry)")
        .select("file", "entry")
        .first()
    ):
        raise ValueError(
            f"{invalid_entry.file} has no whole record at byte {invalid_entry.entry:,}"
        )
    records = (
        reachable_ranges.drop("exits")
        .repartition(n_partitions)
        .mapInArrow(_read_reachable_records, _RECORD_SCHEMA)
    )
    return records.withColumns(
        {column: F.col("headers")[name] for column, name in _NAMED_FIELDS.items()}
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from the referenced record for revisits, or from the record itself otherwise.

    It is null if the referenced record is not in `records`. Records with the same id are deduplicated
    for the lookup by taking the smallest struct. Note that `records` is scanned more than once.
    """
    record_struct = F.struct(*columns)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    referenced_ids = (
        records.where(is_revisit)
        .select(F.col("refers_to").alias("record_id"))
        .distinct()
    )
    matched = (
        records.where(~is_revisit)
        .groupBy("record_id")
        .agg(F.min(record_struct).alias("original"))
        .join(referenced_ids, "record_id")
    )
    originals = ScratchDir(records.sparkSession, "revisits").store(
        matched.withColumnRenamed("record_id", "refers_to")
    )
    joined = lookup(
        records.drop("original"),
        originals,
        ["refers_to"],
        spread_by=["record_id", *columns],
    )
    return joined.withColumn(
        "original", F.when(is_revisit, F.col("original")).otherwise(record_struct)
    )


def _read_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, ArchiveRange]]:
    for batch in batches:
        for row in batch.to_pylist():
            filesystem, path = open_folder(row["file"])
            with filesystem.open_input_file(path) as file:
                yield row, ArchiveRange(file, row["start"], row["end"])


def _find_candidate_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate records of each range. A candidate's exit is the first non-candidate offset on its chain."""
    for row, archive_range in _read_ranges(batches):
        offsets, successors = np.array(archive_range.links(), np.int64).reshape(-1, 2).T
        *_, chain_ends = _iter_jump_tables(offsets, successors)
        arrays = {
            "offsets": offsets,
            "successors": successors,
            "exits": successors[chain_ends],
        }
        columns = {
            name: pa.array([values], pa.list_(pa.int64()))
            for name, values in arrays.items()
        }
        yield pa.record_batch({name: [value] for name, value in row.items()} | columns)


def _iter_jump_tables(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield tables mapping each candidate to the one 1, 2, 4, ... hops ahead, clamped to its chain's end in the range."""
    jump_table = np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )
    for _ in range(len(offsets).bit_length() + 1):
        yield jump_table
        jump_table = jump_table[jump_table]


def _find_entry_offsets(
    links: DataFrame, max_ranges: int, scratch: ScratchDir
) -> DataFrame:
    """Return the `entry` offsets where each `file`'s record chain enters a range, plus the offset of any break."""
    candidates = links.select(
        "file",
        "size",
        F.inline(F.arrays_zip("offsets", "exits")).alias("entry", "exit"),
    )
    edges = candidates.where("exit < size").drop("size")
    reachable = links.where("start = 0").select("file", F.col("start").alias("entry"))
    possible_entries = reachable.union(edges.select("file", "exit")).distinct()
    jumps = scratch.store(edges.join(possible_entries, ["file", "entry"], "semi"))
    for remaining_rounds in reversed(range(max_ranges.bit_length())):
        next_reachable = scratch.store(
            reachable.union(
                jumps.join(reachable, ["file", "entry"]).select("file", "exit")
            )
        )
        scratch.discard(reachable)
        reachable = next_reachable
        if remaining_rounds:
            second_hop = jumps.toDF("file", "exit", "after")
            doubled_jumps = scratch.store(
                jumps.join(second_hop, ["file", "exit"]).selectExpr(
                    "file", "entry", "after as exit"
                )
            )
            scratch.discard(jumps)
            jumps = doubled_jumps
    scratch.discard(jumps)
    return reachable


def _read_reachable_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "file": pa.string(),
            "offset": pa.int64(),
            "length": pa.int64(),
            "headers": pa.map_(pa.string(), pa.string()),
            "http_head": pa.binary(),
            "payload": pa.binary(),
        }
    )
    for row, archive_range in _read_ranges(batches):
        offsets = np.array(row["offsets"], np.int64)
        successors = np.array(row["successors"], np.int64)
        is_reachable = offsets == row["entry"]
        for jump_table in _iter_jump_tables(offsets, successors):
            is_reachable[jump_table[is_reachable]] = True
        spans = zip(
            offsets[is_reachable].tolist(),
            (successors - offsets)[is_reachable].tolist(),
        )
        for _, chunk_spans in groupby(spans, lambda span: span[0] // CHUNK_BYTES):
            records = [
                (row["file"], *span, *parse_record(archive_range.read(*span)))
                for span in chunk_spans
            ]
            yield pa.record_batch(list(map(list, zip(*records))), schema)
