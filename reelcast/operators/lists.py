"""Parse list columns, and count and rank their items."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelcast.functions.numeric import collection_literal
from reelcast.functions.records import (
    RecordListSpec,
    extract_extra_fields,
    extract_record_values,
    build_typed_records,
)
from reelcast.operators.ordering import top_per_group
from reelcast.operators.table import explode_counted

DISTINCT_SKETCH_BITS = 16
SKETCH_SHARDS = 512


def parse_records(df: DataFrame, specs: Sequence[RecordListSpec]) -> DataFrame:
    """Parse serialized lists into arrays of structs with the declared fields and an `other` map of extra fields.

    Null and malformed values become null; the added `broken` map preserves the raw text of malformed values.
    """
    column_names = [spec.column for spec in specs]
    records = {
        spec.column: build_typed_records(
            F.get("_values", i), F.get("_others", i), spec.fields
        )
        for i, spec in enumerate(specs)
    }
    unparsed = F.zip_with(
        F.array(*column_names),
        "_values",
        lambda text, values: F.when(values.isNull(), text),
    )
    malformed = F.map_filter(
        F.map_from_arrays(F.lit(column_names), unparsed),
        lambda _, text: text.isNotNull(),
    )
    parsed_df = df.withColumns(
        {
            "_values": extract_record_values(specs, all_fields=True),
            "_others": extract_extra_fields(specs),
        }
    )
    return parsed_df.withColumns({**records, "broken": malformed}).drop(
        "_values", "_others"
    )


def extract_list_items(df: DataFrame, specs: Sequence[RecordListSpec]) -> DataFrame:
    """Replace each serialized list with an array of its records' items, using null where a record has no item.

    Null and malformed values become null.
    """
    if not specs:
        return df
    parsed_df = df.withColumn("_values", extract_record_values(specs))
    return parsed_df.withColumns(
        {spec.column: F.get("_values", i) for i, spec in enumerate(specs)}
    ).drop("_values")


def melt_lists(
    df: DataFrame, specs: Sequence[RecordListSpec], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Like `extract_list_items`, but in long format: one `entries` array per input row and `column_name`."""
    column_names = collection_literal([spec.column for spec in specs], "array<string>")
    return df.select(
        *passthrough_cols,
        F.explode(F.map_from_arrays(column_names, extract_record_values(specs))).alias(
            "column_name", "entries"
        ),
    )


def explode_items(melted_df: DataFrame, once_per_cell: bool = False) -> DataFrame:
    """Explode `melt_lists` output to one row per non-null `item`; `once_per_cell` deduplicates each array first."""
    entries = F.array_distinct("entries") if once_per_cell else F.col("entries")
    return (
        melted_df.withColumn("item", F.explode(entries))
        .drop("entries")
        .dropna(subset=["item"])
    )


def item_counts(melted_df: DataFrame) -> DataFrame:
    """Compute `n_occurrences` per column and item. Supports streaming DataFrames."""
    return (
        explode_items(melted_df)
        .groupBy("column_name", "item")
        .agg(F.count("*").alias("n_occurrences"))
    )


def item_frequencies(melted_df: DataFrame) -> DataFrame:
    """Compute `n_occurrences` and the row count `n_rows` per column and item in a single shuffle."""
    grouped_items = explode_counted(
        melted_df, "entries", ["column_name"], "item"
    ).groupBy("column_name", "item")
    return grouped_items.agg(
        F.sum("count").alias("n_occurrences"), F.count("*").alias("n_rows")
    )


def top_items(counts_df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return each column's most frequent items, up to its limit in `limits`; ties resolve to the lowest item."""
    ranked_df = top_per_group(
        counts_df, "column_name", [F.desc("n_occurrences"), "item"], limits
    )
    return ranked_df.select(
        "column_name", "item", F.col("rank").alias("item_rank"), "n_occurrences"
    )


def estimate_cardinalities(melted_df: DataFrame) -> DataFrame:
    """Compute exact `n_occurrences` and approximate `n_distinct` per column, shuffling only HyperLogLog sketches."""
    items_df = melted_df.select("column_name", F.explode_outer("entries").alias("item"))
    # Hash the items first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(
        F.when(F.isnotnull("item"), F.xxhash64("item")), DISTINCT_SKETCH_BITS
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return _build_partial_sketches(items_df, sketch).agg(
        F.sum("n").alias("n_occurrences"), estimate.alias("n_distinct")
    )


def frequent_items(melted_df: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find items that account for more than `1 / inverse_support` of a column's `n_total` occurrences.

    A fixed-size sketch per column avoids shuffling every rare item. The error in `n_estimate` is
    under a quarter of the support threshold, so filtering at 75% of the threshold keeps every
    frequent item and excludes all items below half the threshold.
    """
    max_items_tracked = 16 * inverse_support
    partial_sketches = _build_partial_sketches(
        explode_items(melted_df),
        F.expr(f"approx_top_k_accumulate(item, {max_items_tracked})"),
    )
    estimates = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {2 * inverse_support})"
    )
    merged_df = partial_sketches.agg(
        F.sum("n").alias("n_total"), estimates.alias("found")
    )
    candidates_df = merged_df.select(
        "column_name", F.inline("found").alias("item", "n_estimate"), "n_total"
    )
    return candidates_df.where(
        F.col("n_estimate") > F.col("n_total") * (0.75 / inverse_support)
    )


def _build_partial_sketches(items_df: DataFrame, sketch: Column) -> GroupedData:
    """Build a partial sketch per column and shard, so no task has to merge a sketch from every input partition."""
    sharded_df = items_df.withColumn("share", F.spark_partition_id() % SKETCH_SHARDS)
    partial_sketches_df = sharded_df.groupBy("column_name", "share").agg(
        F.count("item").alias("n"), sketch.alias("sketch")
    )
    return partial_sketches_df.groupBy("column_name")
