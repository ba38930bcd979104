"""Manual corrections to individual cells.

A fix is a row `(fix_id, <key>, field_name, new_value, fixed_at)`. The latest fix for each cell is
applied: null timestamps sort first, and the highest `fix_id` breaks ties. This is a max
aggregation, so late, duplicate and out-of-order fixes all produce the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.operators.joins import lookup

APPLIED_FIXES_TYPE = "array<struct<field_name: string, fix_id: bigint, old_value: string, new_value: string>>"


def resolve_fixes(fixes_df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Return one row per key with a `fixes` map from field name to latest fix. Supports streaming DataFrames."""
    valid_df = fixes_df.where(F.col("field_name").isin(*fields)).dropna(
        subset=[key, "new_value"]
    )
    fix = F.struct("fixed_at", "fix_id", "new_value")
    latest_fixes = F.array(
        *[F.max(F.when(F.col("field_name") == field, fix)) for field in fields]
    )
    fixes_by_field = F.map_filter(
        F.map_from_arrays(F.lit(list(fields)), latest_fixes),
        lambda _, latest_fix: latest_fix.isNotNull(),
    )
    return valid_df.groupBy(key).agg(fixes_by_field.alias("fixes"))


def patch_values(
    df: DataFrame,
    resolved_fixes_df: DataFrame,
    key: str,
    fields: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Apply the fixes from `resolve_fixes`; `how="inner"` returns only the corrected rows.

    Adds `applied`, an array of `(field_name, fix_id, old_value, new_value)`, to each row.
    """
    old_values = F.map_from_arrays(F.lit(list(fields)), F.array(*fields))
    applied_fixes = F.transform(
        F.map_entries("fixes"),
        lambda fix: F.struct(
            fix["key"].alias("field_name"),
            fix["value"]["fix_id"].alias("fix_id"),
            old_values[fix["key"]].alias("old_value"),
            fix["value"]["new_value"].alias("new_value"),
        ),
    )
    patched_cols = {
        field: F.coalesce(F.try_element_at("fixes", F.lit(field))["new_value"], field)
        for field in fields
    }
    joined_df = lookup(df, resolved_fixes_df, [key], spread_by=[key], how=how)
    audited_df = joined_df.withColumn("applied", F.coalesce(applied_fixes, F.array()))
    return audited_df.withColumns(patched_cols).select(*df.columns, "applied")


def revert_patches(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Undo `patch_values` by restoring the old values recorded in `applied`."""
    old_values = F.map_from_arrays("applied.field_name", "applied.old_value")
    restored_cols = {
        field: F.when(
            F.map_contains_key(old_values, field), old_values[field]
        ).otherwise(F.col(field))
        for field in fields
    }
    return df.withColumns(restored_cols).drop("applied")


def find_rejected_fixes(
    fixes_df: DataFrame, target_df: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return the distinct fixes that cannot be applied, each with a rejection `reason`."""
    existing_keys_df = target_df.select(key, F.lit(True).alias("known")).distinct()
    reason = (
        F.when(F.isnull("known"), "unknown_row")
        .when(
            ~F.coalesce(F.col("field_name").isin(*fields), F.lit(False)),
            "unknown_field",
        )
        .when(F.isnull("new_value"), "no_value")
    )
    joined_df = lookup(
        fixes_df.distinct(), existing_keys_df, [key], spread_by=["fix_id"]
    )
    return joined_df.select(*fixes_df.columns, reason.alias("reason")).dropna(
        subset=["reason"]
    )
