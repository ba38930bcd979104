"""Jobs for the seven list columns: genres, countries, languages, companies, keywords, cast and crew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.records import RecordListSpec
from reelcast.jobs import job
from reelcast.operators import lists
from reelcast.operators.encoding import multi_hot_encode
from reelcast.operators.imputation import column_modes, fill_nulls
from reelcast.operators.ordering import number_rows
from reelcast.operators.table import append_null_row
from reelcast.plans.films import (
    KEYS,
    LIST_COUNTS,
    LIST_NAMES,
    LISTS,
    LONG_LISTS,
    TOP_ITEMS,
    read_films,
)
from reelcast.runtime import checkpoint, ensure_parallelism
from reelcast.sources.workspace import Workspace


@job
def parse_list_columns(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Parse list strings into typed records, and return each list's parse status, record count and items.

    Writes `films` with typed list columns and the raw text of unparseable values in `broken`.
    Unparseable values are also written to `quarantine`.
    """
    workspace = Workspace(spark, out)
    films = ensure_parallelism(read_films(spark, data_dir))
    parsed = workspace.write("films", lists.parse_records(films, LISTS), "split")
    workspace.write(
        "quarantine",
        parsed.select(*KEYS, F.explode("broken").alias("column_name", "text")),
    )

    def build_summary(spec: RecordListSpec) -> Column:
        name = spec.column
        items = f"{spec.column}.{spec.item_key}"
        state = (
            F.when(F.isnotnull(items), "ok")
            .when(F.map_contains_key("broken", name), "broken")
            .otherwise("null")
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            state.alias("state"),
            F.array_size(items).alias("n_records"),
            F.array_compact(items).alias("item_values"),
        )

    return parsed.select(*KEYS, F.inline(F.array(*map(build_summary, LISTS))))


@job
def list_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each of a film's lists, imputing missing lists with the column mode."""
    films = read_films(spark, data_dir)
    parsed = lists.extract_list_items(
        fill_nulls(ensure_parallelism(films), column_modes(films, LIST_NAMES)), LISTS
    )
    sizes = [
        F.zeroifnull(F.array_size(name)).alias(count_column)
        for name, count_column in LIST_COUNTS.items()
    ]
    return parsed.select(*KEYS, *sizes)


@job
def list_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indexed vocabulary for each list column, with occurrence and film counts per item."""
    counts = lists.item_frequencies(
        lists.melt_lists(ensure_parallelism(read_films(spark, data_dir)), LISTS)
    )
    numbered = number_rows(counts, ["item"], within="column_name").rows
    return numbered.selectExpr(
        "column_name",
        "item",
        "position + 1 as item_no",
        "n_occurrences",
        "n_rows as n_films",
    )


@job
def top_list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 countries and languages, 35 companies and keywords, and 40 cast and crew by frequency."""
    melted = lists.melt_lists(
        ensure_parallelism(read_films(spark, data_dir)), LONG_LISTS
    )
    return lists.top_items(lists.item_counts(melted), TOP_ITEMS)


@job
def multi_hot_top_items(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Multi-hot encode the six high-cardinality list columns using each column's most frequent items.

    Writes the ranked `vocabularies`, which map each position to its item.
    """
    melted = checkpoint(
        lists.melt_lists(
            ensure_parallelism(read_films(spark, data_dir)), LONG_LISTS, KEYS
        )
    )
    ranked = Workspace(spark, out).write(
        "vocabularies", lists.top_items(lists.item_counts(melted), TOP_ITEMS)
    )
    sorted_rows = sorted(ranked.collect(), key=lambda row: row.item_rank)
    return multi_hot_encode(
        melted,
        {
            name: [row.item for row in sorted_rows if row.column_name == name]
            for name in TOP_ITEMS
        },
    )


@job
def approx_matrix_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many indicator columns each list would add, without the cost of building its vocabulary."""
    return lists.estimate_cardinalities(
        lists.melt_lists(
            ensure_parallelism(append_null_row(read_films(spark, data_dir))), LISTS
        )
    )


@job
def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with a frequency above 0.1% in their list column, without counting every rare item."""
    return lists.frequent_items(
        lists.melt_lists(ensure_parallelism(read_films(spark, data_dir)), LISTS)
    )
