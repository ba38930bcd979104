"""Write a DataFrame to a single CSV file without coalescing it to one partition."""

from __future__ import annotations

import re
import shutil
from collections.abc import Iterator
from contextlib import closing, suppress
from itertools import accumulate

import pyarrow as pa
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from reelcast.functions.numeric import finite
from reelcast.operators.table import rename_positional
from reelcast.runtime import create_local_dataframe


def write_csv_file(df: DataFrame, output_path: str) -> None:
    """Write a new UTF-8 CSV file with a header, preserving the row order of a sorted DataFrame.

    Nulls and non-finite numbers are written as empty cells; other numbers keep full precision.
    Tasks write part files, which are then concatenated: in parallel by the executors on a mounted
    file system, natively where supported (e.g. HDFS), or by a single streaming copy on an object store.
    """
    spark = df.sparkSession
    hadoop_path = getattr(df.sparkSession._jvm, "org.apache.hadoop.fs.Path")
    staging_dir = hadoop_path(f"{output_path}.parts")
    files = staging_dir.getFileSystem(spark._jsc.hadoopConfiguration())
    positional_df, _ = rename_positional(df, df.columns)
    record = F.concat_ws(",", *map(_format_cell, positional_df.schema))
    # Quote a record with a single empty cell so it isn't read as a blank line.
    positional_df.select(
        F.coalesce(F.nullif(record, F.lit("")), F.lit('""'))
    ).write.text(staging_dir.toString())
    non_empty_parts = [
        status
        for status in files.globStatus(hadoop_path(staging_dir, "part-*"))
        if status.getLen()
    ]
    parts = sorted(
        non_empty_parts, key=lambda status: _part_sort_key(status.getPath().getName())
    )

    header = f"{','.join(map(_format_header_cell, df.columns))}\n".encode()
    joined = hadoop_path(staging_dir, "joined")
    concat_parts = (
        _concat_on_executors
        if files.getUri().getScheme() == "file"
        else _concat_in_storage
    )
    concat_parts(spark, files, files.makeQualified(joined), header, parts)
    if files.exists(hadoop_path(output_path)) or not files.rename(
        joined, hadoop_path(output_path)
    ):
        raise OSError(f"could not publish {output_path}")
    files.delete(staging_dir, True)


def _format_cell(field: StructField) -> Column:
    text = (finite if isinstance(field.dataType, FloatType | DoubleType) else F.col)(
        field.name
    ).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",\r\n]'), quoted).otherwise(F.coalesce(text, F.lit("")))


def _format_header_cell(name: str) -> str:
    return (
        '"{}"'.format(name.replace('"', '""')) if re.search('[",\r\n]', name) else name
    )


def _part_sort_key(name: str) -> tuple[int, ...]:
    """Parse the task number and per-task file counter from a part file name."""
    return tuple(map(int, re.match(r"part-(\d+)-.*-c(\d+)\.", name).groups()))


def _concat_on_executors(
    spark: SparkSession, files, joined, header: bytes, parts: list
) -> None:
    """Concatenate part files in parallel. Each is copied to a fixed offset, so task retries are idempotent."""
    output_path = joined.toUri().getPath()
    with open(output_path, "xb") as header_writer:
        header_writer.write(header)

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with open(part["path"], "rb") as source, open(
                    output_path, "r+b"
                ) as output:
                    output.seek(part["offset"])
                    shutil.copyfileobj(source, output)
            yield batch

    offsets = accumulate([part.getLen() for part in parts], initial=len(header))
    rows = zip(
        [part.getPath().toUri().getPath() for part in parts], offsets, strict=False
    )
    parts_df = create_local_dataframe(
        spark, rows, "path string, offset long"
    ).repartition(max(len(parts), 1))
    parts_df.mapInArrow(copy_parts, parts_df.schema).count()


def _concat_in_storage(
    spark: SparkSession, files, joined, header: bytes, parts: list
) -> None:
    def write_header_and_parts(parts_to_copy: list) -> None:
        with closing(files.create(joined, True)) as output:
            output.write(header)
            for part in parts_to_copy:
                with closing(files.open(part.getPath())) as source:
                    source.transferTo(output)

    paths = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"), len(parts)
    )
    for i, part in enumerate(parts):
        paths[i] = part.getPath()
    write_header_and_parts([])
    if parts:
        with suppress(UnsupportedOperationException):
            files.concat(joined, paths)
    # Fall back to a streaming copy: some file systems don't support concat, and others overwrite the target.
    if files.getFileStatus(joined).getLen() != len(header) + sum(
        part.getLen() for part in parts
    ):
        write_header_and_parts(parts)
