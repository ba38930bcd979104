"""Splitting large multi-line CSV files into blocks of complete records, with multiple tasks per file.

A newline inside quotes does not end a record, so a task that starts mid-file can't find record
boundaries without knowing its initial quote state. Each chunk is therefore parsed speculatively:

1. Each task parses its chunk twice, starting outside and inside a quoted field. For both cases it
   reports the final quote state, the record count and the record pieces at the chunk boundaries.
2. Chaining these summaries from the start of the file resolves each chunk's initial quote state
   and record offset. Records that span chunk boundaries are reassembled from their pieces.
3. A second scan emits all remaining records, which are never shuffled.

A block is itself a small CSV file: the header, followed by records starting at `first_record`.
Quotes, commas and line endings are the same single bytes in all supported encodings, so nothing is
decoded here.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelcast.operators.joins import lookup
from reelcast.runtime import checkpoint, ship_package_to_workers, create_local_dataframe

CHUNK_BYTES = 32 << 20
BLOCK_BYTES = 1 << 20
# Initial chunk states are broadcast to every task; at this limit (128 TB of CSV) they take 200 MB.
MAX_CHUNKS = 4_000_000
# Longer records raise an error, since they most likely indicate an unclosed quote.
MAX_RECORD_BYTES = 256 << 20

# A quote opens a field only at its start; later in an unquoted field it is a literal character.
_QUOTED = r'(?:[^"]|"")*'
_UNQUOTED = r'(?:[^",][^,]*)?'
_UNCLOSED_FIELD_PREFIX = rf'(?:(?:"{_QUOTED}")?{_UNQUOTED},)*"{_QUOTED}'
_OPENS_QUOTE = rf"\A{_UNCLOSED_FIELD_PREFIX}\z"
_STAYS_IN_QUOTES = rf'\A{_QUOTED}(?:"{_UNQUOTED},{_UNCLOSED_FIELD_PREFIX})?\z'
_BLANK_LINE = r"\A\r?\n\z"

_CHUNK_KEYS = ["file_id", "chunk"]
_CHUNK_SUMMARY_SCHEMA = """file_id long, chunk long, n_bytes long, cases array<struct<
    ends_inside: boolean, n_records: long, pieces: array<struct<number: long, n_bytes: long, content: binary>>>>"""


def read_file_blocks(path: str, files: DataFrame, larger_than: int) -> DataFrame:
    """Read the files under `path` that exceed `larger_than` bytes as CSV blocks.

    `files` must list exactly those files, with their `length` and `file_id` (the hash of the URL). Its
    other columns are passed through. The output adds `csv_bytes`, `first_record` and `opens_file`,
    which is true for one block per file.
    """
    ship_package_to_workers(files.sparkSession)
    if files.agg(F.sum("length")).first()[0] > MAX_CHUNKS * CHUNK_BYTES:
        raise ValueError(
            f"{path} holds more than {MAX_CHUNKS:,} chunks of CSV; read it in parts"
        )
    lines = _read_lines(files.sparkSession, path, larger_than)
    summaries = checkpoint(_summarize_chunks(lines, longest_piece=BLOCK_BYTES))
    initial_states = checkpoint(_propagate_quote_state(summaries))

    def with_initial_state(df: DataFrame) -> DataFrame:
        joined = df.join(
            F.broadcast(initial_states.where("chunk > 0")), _CHUNK_KEYS, "left"
        )
        return joined.fillna({"inside": False, "records_before": 0})

    pieces = _select_resolved_pieces(with_initial_state(summaries))
    longest_record_bytes = (
        pieces.groupBy("file_id", "record_no")
        .agg(F.sum("n_bytes").alias("n"))
        .agg(F.max("n"))
        .first()[0]
    )
    if longest_record_bytes > MAX_RECORD_BYTES:
        raise ValueError(
            f"a record in {path} has {longest_record_bytes:,} bytes; is a quote never closed?"
        )
    if longest_record_bytes > BLOCK_BYTES:
        pieces = _select_resolved_pieces(
            with_initial_state(
                _summarize_chunks(lines, longest_piece=longest_record_bytes)
            )
        )
    boundary_records = checkpoint(_merge_boundary_records(pieces, summaries, files))

    headers = boundary_records.where("first_record = 0").select(
        "file_id", F.col("content").alias("header")
    )
    files_with_header = checkpoint(files.drop("length").join(headers, "file_id"))
    inner_records = with_initial_state(lines).mapInArrow(
        _extract_inner_records, "file_id long, first_record long, content binary"
    )
    bodies = inner_records.unionByName(boundary_records.where("first_record > 0"))
    blocks = lookup(bodies, files_with_header, ["file_id"], spread_by=["first_record"])
    data_blocks = blocks.withColumns(
        {"csv_bytes": F.concat("header", "content"), "opens_file": F.lit(False)}
    )
    header_blocks = files_with_header.withColumns(
        {
            "csv_bytes": F.col("header"),
            "first_record": F.lit(1),
            "opens_file": F.lit(True),
        }
    )
    return header_blocks.unionByName(data_blocks.drop("content")).drop("header")


def split_bytes_into_blocks(files: DataFrame) -> DataFrame:
    """Split whole files in the `csv_bytes` column into blocks like `read_file_blocks`, and repartition them."""
    ship_package_to_workers(files.sparkSession)
    block_bytes = BLOCK_BYTES

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, cell in enumerate(batch["csv_bytes"]):
                data = cell.as_py().removeprefix(codecs.BOM_UTF8)
                file_metadata = batch["file"].slice(row_idx, 1)
                starts, _ = find_record_starts(data)[0]
                offsets = np.append(starts[1:], len(data))
                for record_idx, content in [
                    (0, b""),
                    *_iter_record_blocks(data, offsets, block_bytes),
                ]:
                    block = {
                        "csv_bytes": [data[: offsets[0]] + content],
                        "first_record": [record_idx + 1],
                    }
                    yield pa.record_batch(
                        {"file": file_metadata, **block, "opens_file": [not content]}
                    )

    packed = files.select(
        F.struct(*files.drop("csv_bytes").columns).alias("file"), "csv_bytes"
    )
    schema = (
        StructType([*packed.schema])
        .add("first_record", "long")
        .add("opens_file", "boolean")
    )
    blocks = packed.mapInArrow(split_files, schema).repartition("file", "first_record")
    return blocks.select("file.*", "csv_bytes", "first_record", "opens_file")


def find_record_starts(data: bytes) -> list[tuple[np.ndarray, bool]]:
    """Return the record start offsets in complete CSV lines, and whether the data ends inside quotes.

    The first result assumes that `data` starts outside a quoted field, the second that it starts inside one.
    """
    offsets = np.union1d(
        [0, len(data)], np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
    )
    lines = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    opens_quote, stays_open, is_blank = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in (_OPENS_QUOTE, _STAYS_IN_QUOTES, _BLANK_LINE)
    )
    cases = [
        _ends_inside_quotes(np.append(state, opens_quote), np.append(state, stays_open))
        for state in (False, True)
    ]
    return [
        (offsets[:-1][~in_quotes[:-1] & ~is_blank], bool(in_quotes[-1]))
        for in_quotes in cases
    ]


def _ends_inside_quotes(opens_quote: np.ndarray, stays_open: np.ndarray) -> np.ndarray:
    """Return whether each line ends inside quotes.

    A line whose final state is independent of its initial state resets the quote state. Each result
    is the state at the most recent reset, XORed with the parity of the toggles since then.
    """
    parity = np.logical_xor.accumulate(opens_quote & ~stays_open)
    last_reset_idx = np.maximum.accumulate(
        np.where(opens_quote == stays_open, np.arange(len(opens_quote)), 0)
    )
    return opens_quote[last_reset_idx] ^ parity ^ parity[last_reset_idx]


def _propagate_quote_state(summaries: DataFrame) -> DataFrame:
    """Compute each chunk's initial quote state (`inside`) and `records_before`, using the logic of `_ends_inside_quotes`."""
    preceding_chunks = (
        Window.partitionBy("file_id")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opens_quote = F.col("ends_inside")[0]
    stays_open = F.col("ends_inside")[1]
    parity = F.col("parity")
    last_reset = F.last(
        F.when(opens_quote == stays_open, opens_quote.cast("int") + parity),
        ignorenulls=True,
    ).over(preceding_chunks)
    return (
        summaries.select(*_CHUNK_KEYS, "cases.ends_inside", "cases.n_records")
        .withColumn(
            "parity", F.count_if(opens_quote & ~stays_open).over(preceding_chunks)
        )
        .withColumn("inside", (F.zeroifnull(last_reset) + parity) % 2 == 1)
        .withColumn(
            "records_before",
            F.zeroifnull(F.expr("sum(n_records[int(inside)])").over(preceding_chunks)),
        )
        .select(*_CHUNK_KEYS, "inside", "records_before")
    )


def _read_lines(spark: SparkSession, path: str, larger_than: int) -> DataFrame:
    """Read each `line` with its line feed, in file order within its `chunk` (the offset of the split it starts in)."""
    # Spark sizes splits by the current core count. A dedicated session keeps them identical across scans.
    scan_session = spark.newSession()
    settings = {
        name: value
        for name, value in spark.conf.getAll.items()
        if not name.startswith("spark.")
    } | {
        "spark.sql.files.maxPartitionBytes": CHUNK_BYTES,
        "spark.sql.files.openCostInBytes": BLOCK_BYTES,
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
    }
    for name, value in settings.items():
        scan_session.conf.set(name, value)
    text = scan_session.read.text(path, lineSep="\n").where(
        F.col("_metadata.file_size") > larger_than
    )
    lines = text.select(
        F.xxhash64("_metadata.file_path"),
        "_metadata.file_block_start",
        F.concat("value", F.lit("\n")).cast("binary"),
    )
    return create_local_dataframe(
        spark, [], "file_id long, chunk long, line binary"
    ).union(lines)


def _reassemble_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, bytes]]:
    """Concatenate a partition's lines by chunk, yielding each chunk's other column values and its bytes."""

    def iter_chunk_slices() -> Iterator[tuple[dict, list[bytes]]]:
        for batch in filter(len, batches):
            file_ids, chunks = (batch[name].to_numpy() for name in _CHUNK_KEYS)
            boundaries = (
                np.flatnonzero(
                    (file_ids[1:] != file_ids[:-1]) | (chunks[1:] != chunks[:-1])
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield batch.drop_columns("line").slice(start, 1).to_pylist()[0], batch[
                    "line"
                ][start:end].to_pylist()

    for chunk, slices in groupby(iter_chunk_slices(), itemgetter(0)):
        yield chunk, b"".join(b"".join(lines) for _, lines in slices)


def _summarize_chunks(lines: DataFrame, longest_piece: int) -> DataFrame:
    """Return one summary row per chunk, with a case for each initial quote state (outside, then inside).

    Piece 0 continues an earlier record, and piece n starts the chunk's n-th record. Only pieces 0, 1
    and the last are included. Under the wrong initial state a piece may span the whole chunk, so
    content is omitted for pieces longer than `longest_piece` bytes.
    """
    spark_schema = StructType.fromDDL(_CHUNK_SUMMARY_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)

    def summarize_case(data: bytes, starts: np.ndarray, ends_inside: bool) -> dict:
        offsets = np.concatenate([[0], starts, [len(data)]])
        boundary_pieces = {
            idx: data[offsets[idx] : offsets[idx + 1]]
            for idx in {0, min(1, len(starts)), len(starts)}
        }
        pieces = [
            (idx, len(piece), piece if len(piece) <= longest_piece else None)
            for idx, piece in boundary_pieces.items()
        ]
        return {"ends_inside": ends_inside, "n_records": len(starts), "pieces": pieces}

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, data in _reassemble_chunks(batches):
            cases = [
                summarize_case(data, *parse_result)
                for parse_result in find_record_starts(data)
            ]
            yield pa.RecordBatch.from_pylist(
                [chunk | {"n_bytes": len(data), "cases": cases}], arrow_schema
            )

    return lines.mapInArrow(summarize_partition, spark_schema)


def _select_resolved_pieces(resolved_summaries: DataFrame) -> DataFrame:
    """Select the pieces for each chunk's resolved state and add `record_no` (0 for the header and leading blank lines)."""
    pieces = resolved_summaries.select(
        *_CHUNK_KEYS, "records_before", F.expr("inline(cases[int(inside)].pieces)")
    )
    return pieces.withColumn(
        "record_no", F.expr("greatest(records_before + number - 1, 0)")
    )


def _merge_boundary_records(
    pieces: DataFrame, summaries: DataFrame, files: DataFrame
) -> DataFrame:
    """Reassemble the records at chunk boundaries, stripping the final line feed if the source file had none."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("chunk", "number", "content"))
    )["content"]
    concatenated = F.aggregate(
        sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    records = pieces.groupBy("file_id", "record_no").agg(concatenated.alias("content"))
    # The reader strips any 3-byte BOM, so only an added line feed makes the size difference nonzero modulo 3.
    file_sizes = (
        summaries.groupBy("file_id")
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .join(files, "file_id")
    )
    added_newlines = file_sizes.selectExpr(
        "file_id", "int((n_bytes - length) % 3 != 0) as added"
    )
    last_records = (
        pieces.groupBy("file_id")
        .agg(F.max("record_no").alias("record_no"))
        .join(added_newlines, "file_id")
    )
    trimmed_content = F.expr(
        "substring(content, 1, length(content) - zeroifnull(added)) as content"
    )
    joined = records.join(last_records, ["file_id", "record_no"], "left")
    return joined.select(
        "file_id", F.col("record_no").alias("first_record"), trimmed_content
    )


def _extract_inner_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk, data in _reassemble_chunks(batches):
        starts, _ = find_record_starts(data)[chunk["inside"]]
        for record_idx, content in _iter_record_blocks(data, starts[1:], BLOCK_BYTES):
            first_record = chunk["records_before"] + 1 + record_idx
            yield pa.record_batch(
                {
                    "file_id": [chunk["file_id"]],
                    "first_record": [first_record],
                    "content": [content],
                }
            )


def _iter_record_blocks(
    data: bytes, offsets: np.ndarray, size: int
) -> Iterator[tuple[int, bytes]]:
    """Group the records between `offsets` into blocks of about `size` bytes.

    Yields the zero-based index of each block's first record and the block's content.
    """
    block_starts = np.unique(offsets[:-1] // size, return_index=True)[1].tolist()
    for start, end in pairwise([*block_starts, len(offsets) - 1]):
        yield start, data[offsets[start] : offsets[end]]
