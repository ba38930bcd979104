"""Column expressions and DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reelcast.llm.words import CHUNK_BYTES, WORD_PATTERN, iter_text_chunks
from reelcast.runtime import ship_package_to_workers

# Takes a chunk of complete UTF-8 texts and returns one array per output column.
TextMeasure = Callable[[list[bytes]], Sequence[np.ndarray | pa.Array | list]]


def text_or_empty(name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def word_count() -> Column:
    """Count the words in the `text` column."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def text_key() -> Column:
    """Return a 16-byte hash of `text` for use as a join key."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def row_key() -> Column:
    """Return a 16-byte hash of `doc_id` and `text` that identifies documents even with null or duplicate IDs."""
    return F.unhex(
        F.md5(F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(text_key())))
    )


def null_safe_key(column: Column) -> Column:
    """Encode the column as a null-safe string key for joining and sorting, with nulls sorted last."""
    return F.coalesce(F.concat(F.lit("0"), column.cast("string")), F.lit("1"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def flatten_row_struct(df: DataFrame) -> DataFrame:
    """Flatten the `row` struct, which protects input columns from name collisions, and add the remaining columns."""
    added_cols = [name for name in df.columns if name != "row"]
    temp_col = unique_column_name(df.select("row.*"), "added")
    flattened_df = df.select("row.*", F.struct(*added_cols).alias(temp_col))
    return flattened_df.withColumns(
        {name: F.col(temp_col)[name] for name in added_cols}
    ).drop(temp_col)


def deduplicate_by_key(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Keep the first row per key. Spark applies the limit per partition before shuffling, so hot keys cause no skew."""
    rank_col = unique_column_name(df, "place")
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    )
    return ranked_df.where(F.col(rank_col) == 1).drop(rank_col)


def make_text_udf(
    spark: SparkSession,
    measure_fn: TextMeasure,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Wrap `measure_fn` in an Arrow UDF that maps a text column to a struct. Only the text is sent to Python."""
    ship_package_to_workers(spark)
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    @F.arrow_udf(struct_type)
    def text_measures(texts: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for _, chunk in iter_text_chunks(texts, chunk_bytes):
            columns = [
                pa.array(col, field.type)
                for col, field in zip(measure_fn(chunk), arrow_type, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(columns, fields=list(arrow_type)))
        return pa.concat_arrays(results)

    return text_measures


def with_text_measures(
    df: DataFrame, measure_fn: TextMeasure, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add the columns in `schema`, computed from `text` by `measure_fn`."""
    measures = make_text_udf(df.sparkSession, measure_fn, schema, chunk_bytes)(
        text_or_empty()
    )
    return df.withColumns(
        {name: measures[name] for name in StructType.fromDDL(schema).names}
    )
