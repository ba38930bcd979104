"""Merge a stream of manual corrections into a stored copy of the film tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.jobs import job
from reelcast.operators.joins import lookup
from reelcast.operators.patching import (
    APPLIED_FIXES_TYPE,
    patch_values,
    revert_patches,
    resolve_fixes,
)
from reelcast.plans.films import FIXABLE_FIELDS, KEYS, read_films
from reelcast.sources.tables import read_stream
from reelcast.sources.workspace import Workspace
from reelcast.streaming.batches import FILES_PER_BATCH, process_available_batches
from reelcast.streaming.buckets import BucketedTable


@job
def stream_film_fixes(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    films_per_bucket: int = 20_000,
) -> DataFrame:
    """Merge corrections, including late and duplicate ones, into the `films` table and return the changed cells.

    Each micro-batch rewrites only the buckets containing corrected films. Streaming state holds each
    film's latest fixes, so an older fix never overwrites a newer one.
    """
    workspace = Workspace(spark, out)
    films = BucketedTable(workspace, "films", "id")
    if not workspace.has(films.name):
        initial_df = read_films(spark, data_dir).withColumn(
            "applied", F.array().cast(APPLIED_FIXES_TYPE)
        )
        films.create(
            initial_df, max(1, math.ceil(initial_df.count() / films_per_bucket))
        )

    def apply_fixes(existing_df: DataFrame, latest_fixes: DataFrame) -> DataFrame:
        unchanged_df = lookup(
            existing_df, latest_fixes.select("id"), ["id"], spread_by=["id"], how="anti"
        )
        patched_df = patch_values(
            revert_patches(existing_df, FIXABLE_FIELDS),
            latest_fixes,
            "id",
            FIXABLE_FIELDS,
            how="inner",
        )
        return patched_df.unionByName(unchanged_df)

    fixes = read_stream(
        spark, data_dir, "film_fixes", files_per_batch
    ).withColumnRenamed("film_id", "id")
    latest_fixes = resolve_fixes(fixes, "id", FIXABLE_FIELDS)
    process_available_batches(
        latest_fixes,
        workspace,
        lambda batch_df, _: films.merge(batch_df, apply_fixes),
        mode="update",
    )
    return films.read().select(*KEYS, F.inline("applied"))
