"""Schema inference for CSV files without a declared schema.

Inference scans every cell of every file, since a single decimal or text value can change a column's
type. Blocks of large files are profiled in parallel, and only one row per task and column is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.runtime import collect_at_most
from reelcast.sources.csv_files import (
    parse_number,
    validate_records,
    explode_cells,
    read_deliveries,
)

# Exceeding this many column names most likely means the files have no header.
MAX_COLUMNS = 20_000


def profile_columns(blocks: DataFrame, stray_share: float = 0.0) -> DataFrame:
    """Return one row per column `name` with its lowest 0-based `position`, statistics and inferred type (`kind`).

    `n_cells` is the sum of `n_missing`, `n_integers`, `n_decimals` and `n_texts`; `longest` is the maximum
    cell length in characters. Integers that overflow 64 bits count as decimals. Records whose cell
    count differs from the header's are skipped.

    The inferred type is the first of 'bigint', 'double' and 'string' for which the fraction of non-null
    values that fail to parse is at most `stray_share`. Columns with no non-null values are 'string'.
    """
    if not 0 <= stray_share < 1:
        raise ValueError("stray_share must be at least 0 and below 1")
    cell = F.col("cell")
    cell_category = (
        F.when(F.col("is_header"), "header")
        .when(cell.isNull(), "missing")
        .when(parse_number(cell, "bigint").isNotNull(), "integers")
        .when(parse_number(cell, "double").isNotNull(), "decimals")
        .otherwise("texts")
    )
    categories = ("missing", "integers", "decimals", "texts")
    counts = (
        explode_cells(blocks)
        .withColumn("content", cell_category)
        .groupBy("name")
        .agg(
            F.min("position").alias("position"),
            F.count_if(~F.col("is_header")).alias("n_cells"),
            *[
                F.count_if(F.col("content") == category).alias(f"n_{category}")
                for category in categories
            ],
            F.zeroifnull(F.max(F.length(cell))).alias("longest"),
        )
    )
    n_non_null = counts.n_cells - counts.n_missing
    inferred_type = (
        F.when(
            (n_non_null == 0) | (counts.n_texts > stray_share * n_non_null), "string"
        )
        .when(counts.n_texts + counts.n_decimals > stray_share * n_non_null, "double")
        .otherwise("bigint")
    )
    return counts.withColumn("kind", inferred_type)


def fields_from_profile(profile_df: DataFrame) -> dict[str, str]:
    """Convert `profile_columns` output to `fields` for `validate_records`, ordered by position and then name."""
    columns = collect_at_most(
        profile_df.select("position", "name", "kind"), MAX_COLUMNS, "column names"
    )
    return {name: data_type for _, name, data_type in sorted(columns)}


def read_csv_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of any size, in the `read_deliveries` layout, inferring types from all their values.

    Columns are matched by header name, so their order may vary between files. Columns missing from
    a file are null, and the first occurrence of a duplicate column name is used. A record whose cell
    count differs from the header's fails the job.
    """
    blocks = read_deliveries(spark, path)
    fields = fields_from_profile(profile_columns(blocks))
    records = validate_records(blocks, fields)
    # Source column names are arbitrary, so use positional names until the final projection.
    positional_names = [f"field_{i}" for i in range(len(fields))]
    records = records.toDF(
        *records.columns[: -len(fields) - 1], *positional_names, "reason"
    )
    error_message = F.format_string(
        "record %d of %s isn't as wide as its header", "record_no", "file_name"
    )
    valid_df = records.where(
        F.when(F.isnull("reason"), True).otherwise(F.raise_error(error_message))
    )
    return valid_df.select(positional_names).toDF(*fields)
