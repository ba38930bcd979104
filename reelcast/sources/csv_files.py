"""Readers for CSV files with headers: fail-fast for trusted exports, validating for deliveries."""

from __future__ import annotations

import codecs
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelcast.runtime import ensure_parallelism
from reelcast.sources.csv_chunks import split_bytes_into_blocks, read_file_blocks

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_TOKENS = ("", "#N/A", "N/A", "NA", "NULL", "null", "NaN", "nan")
WINDOWS_CODE_PAGES = ("windows-1252", "gbk")
BAD_WIDTH = "bad_width"
BAD_VALUE = "bad_value"
# Files above this size are split into blocks. Splitting doesn't affect record content or numbering.
WHOLE_FILE_BYTES = 4 << 20

_COMPRESSED_SUFFIXES = (".bz2", ".deflate", ".gz", ".lz4", ".snappy", ".zst")
_NUMBER_FORMATS = {
    "bigint": r"\A-?[0-9]++\z",
    "double": r"\A[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\z",
}
_FIELD = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def read_csv(
    spark: SparkSession,
    path: str,
    fields: Mapping[str, str],
    encoding: str = "utf-8",
    multi_line: bool = True,
) -> DataFrame:
    """Read trusted CSV files of any size, matching `fields` by position. A malformed record fails the job.

    Disable `multi_line` when no field contains a line break, so Spark's built-in reader can split the
    files in a single scan. The built-in reader also handles input that can't be split at record
    boundaries: compressed files and encodings other than UTF-8 and `WINDOWS_CODE_PAGES`.
    """
    string_schema = StructType([StructField(name, StringType()) for name in fields])
    is_compressed = any(
        file.endswith(_COMPRESSED_SUFFIXES)
        for file in spark.read.text(path).inputFiles()
    )
    if multi_line and encoding in ("utf-8", *WINDOWS_CODE_PAGES) and not is_compressed:
        records = _parse_records(
            read_deliveries(spark, path).withColumn("code_page", F.lit(encoding))
        )
        error_message = F.format_string(
            f"record %d of %s hasn't {len(fields)} fields", "record_no", "file_name"
        )
        cells = F.when(F.size("cells") == len(fields), F.col("cells")).otherwise(
            F.raise_error(error_message)
        )
        raw_df = records.withColumn("cells", cells).select(
            [F.get("cells", i) for i in range(len(fields))]
        )
    else:
        reader = spark.read.options(
            header=True,
            encoding=encoding,
            escape='"',
            multiLine=multi_line,
            mode="FAILFAST",
        )
        raw_df = reader.csv(path, string_schema)
    return raw_df.select(
        [
            _nullify_null_tokens(raw_df[i]).cast(fields[name]).alias(name)
            for i, name in enumerate(fields)
        ]
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Load a delivered file or directory of files, of any size, as blocks for `validate_records`.

    Files are assumed to be UTF-8 unless they are in partition directories such as `code_page=gbk`.
    A small file becomes one block; a large file is read in parallel, so no task loads all of it.
    """
    binary_df = spark.read.format("binaryFile").load(path)
    files = binary_df.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("path").alias("file_name"),
        (
            "code_page"
            if "code_page" in binary_df.columns
            else F.lit("utf-8").alias("code_page")
        ),
        "length",
        F.col("content").alias("csv_bytes"),
    )
    is_large = F.col("length") > WHOLE_FILE_BYTES
    small_df = _as_single_blocks(files.where(~is_large).drop("length"))
    large_df = files.where(is_large).drop("csv_bytes")
    return (
        small_df
        if large_df.isEmpty()
        else small_df.unionByName(read_file_blocks(path, large_df, WHOLE_FILE_BYTES))
    )


def split_into_blocks(files: DataFrame) -> DataFrame:
    """Split a DataFrame of whole files (`file_id`, `csv_bytes`) into blocks. Only large files' blocks are shuffled.

    Input that is already split, such as the output of `read_deliveries`, is returned unchanged.
    """
    if "first_record" in files.columns:
        return files
    is_large = F.length("csv_bytes") > WHOLE_FILE_BYTES
    small_df = _as_single_blocks(
        ensure_parallelism(files.where(~is_large), ["file_id"])
    )
    return small_df.unionByName(split_bytes_into_blocks(files.where(is_large)))


def get_file_metadata(files: DataFrame) -> DataFrame:
    """Return one row per file, excluding its content. Accepts whole files or blocks."""
    per_file_df = files.where("opens_file") if "opens_file" in files.columns else files
    return per_file_df.drop("csv_bytes", "first_record", "opens_file")


def validate_records(
    files: DataFrame, fields: Mapping[str, str], required: Sequence[str] = ()
) -> DataFrame:
    """Parse files or blocks (`csv_bytes`, `code_page`) into records and validate them against `fields`.

    Each output row has the file's metadata columns and `header`, a 1-based `record_no`, the raw
    `record` text, one typed column per field, and a rejection `reason`: null for a valid record,
    `BAD_WIDTH` if its cell count differs from the header's, or `BAD_VALUE` if a required value is missing
    or a number is malformed. Cells are mapped to fields by header name; fields not in the header are null.
    """
    field_indices = F.transform(
        F.lit(list(fields)), lambda name: F.array_position("header", name) - 1
    )
    records = (
        _parse_records(files, places=field_indices)
        .withColumn(
            "values",
            F.transform("places", lambda index: F.get("cells", index.cast("int"))),
        )
        .withColumn("values", F.transform("values", _nullify_null_tokens))
    )
    typed_cols, has_bad_value = [], F.lit(False)
    for i, (name, data_type) in enumerate(fields.items()):
        value = text = F.get("values", i)
        if data_type != "string":
            value = parse_number(text, data_type)
            has_bad_value |= text.isNotNull() & value.isNull()
        if name in required:
            has_bad_value |= text.isNull()
        typed_cols.append(value.alias(name))
    reason = F.when(F.size("cells") != F.size("header"), BAD_WIDTH).when(
        has_bad_value, BAD_VALUE
    )
    return records.select(
        *get_file_metadata(files).columns,
        "header",
        "record_no",
        "record",
        *typed_cols,
        reason.alias("reason"),
    )


def explode_cells(files: DataFrame) -> DataFrame:
    """Explode records into one row per cell, with `name`, `position` and `cell` (null if missing).

    Records whose cell count differs from the header's are skipped. Each block's header is included,
    with `is_header` set and a null `cell`, so columns without any records still appear.
    """
    lines = _split_lines_with_header(files).select(
        "header", F.posexplode("lines").alias("at", "line")
    )
    parsed_df = lines.select(
        "header",
        (F.col("at") == 0).alias("is_header"),
        _split_cells(F.col("line")).alias("cells"),
    )
    pairs = F.when(F.size("cells") == F.size("header"), F.arrays_zip("header", "cells"))
    cells = parsed_df.select("is_header", F.posexplode(pairs).alias("position", "pair"))
    cell = F.when(~F.col("is_header"), _nullify_null_tokens(F.col("pair.cells")))
    return cells.select(
        F.col("pair.header").alias("name"), "position", cell.alias("cell"), "is_header"
    )


def parse_number(text: Column, kind: str) -> Column:
    """Parse a string column as 'bigint' or 'double', returning null for malformed values."""
    return F.when(text.rlike(_NUMBER_FORMATS[kind]), text.try_cast(kind))


def _split_lines_with_header(files: DataFrame) -> DataFrame:
    """Split each block into `lines` (header first), with its parsed `header` and first data row's `record_no`."""
    first_record_no = (
        F.col("first_record")
        if "first_record" in files.columns
        else F.lit(1).cast("long")
    )
    lines = F.array_remove(
        F.regexp_extract_all(_decode_content(), F.lit(_RECORD), 1), ""
    )
    blocks = files.select(
        *get_file_metadata(files).columns,
        first_record_no.alias("record_no"),
        lines.alias("lines"),
    )
    return blocks.withColumn("header", _split_cells(F.get("lines", 0)))


def _parse_records(files: DataFrame, **block_cols: Column) -> DataFrame:
    """Return each `record` with its `record_no`, `cells` and `header`. `block_cols` are computed once per block."""
    blocks = _split_lines_with_header(files).withColumns(block_cols)
    data_lines = F.posexplode(F.slice("lines", 2, F.size("lines"))).alias(
        "at", "record"
    )
    records = blocks.select(*blocks.drop("lines").columns, data_lines)
    return records.withColumns(
        {"record_no": F.expr("record_no + at"), "cells": _split_cells(F.col("record"))}
    )


def _as_single_blocks(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {"first_record": F.lit(1).cast("long"), "opens_file": F.lit(True)}
    )


def _decode_content() -> Column:
    """Decode `csv_bytes` to text. Only Windows code pages, which Spark can't decode, are handled in Python."""

    @F.pandas_udf("string")
    def decode_code_page(contents: pd.Series, code_pages: pd.Series) -> pd.Series:
        decoded = [
            (
                None
                if data is None
                else data.removeprefix(codecs.BOM_UTF8).decode(code_page, "replace")
            )
            for data, code_page in zip(contents, code_pages, strict=True)
        ]
        return pd.Series(decoded, dtype=object)

    content = F.col("csv_bytes")
    code_page = F.col("code_page")
    text = F.coalesce(
        decode_code_page(
            F.when(code_page.isin(*WINDOWS_CODE_PAGES), content), code_page
        ),
        F.make_valid_utf8(content.cast("string")),
    )
    return F.regexp_replace(text, r"\A\uFEFF", "")


def _split_cells(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        # A doubled quote is an escaped quote. An unescaped quote ends the quoted section; the rest is literal.
        unquoted = F.regexp_replace(F.substr(cell, F.lit(2)), '(?s)"("|.*+)', "$1")
        return F.when(cell.startswith('"'), unquoted).otherwise(cell)

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1),
        unquote,
    )


def _nullify_null_tokens(text: Column) -> Column:
    return F.when(~text.isin(*NULL_TOKENS), text)
