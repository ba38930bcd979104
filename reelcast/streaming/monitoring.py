"""Stateful streaming aggregations whose results are published after every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast.functions.dates import utc_date
from reelcast.functions.numeric import finite
from reelcast.jobs import job
from reelcast.operators.lists import item_counts, melt_lists, top_items
from reelcast.operators.profiling import summary_statistics
from reelcast.operators.table import melt
from reelcast.operators.trials import best_trials
from reelcast.plans.films import LONG_LISTS, MEASURES, TOP_ITEMS
from reelcast.runtime import create_local_dataframe
from reelcast.sources.tables import read_stream
from reelcast.sources.workspace import Workspace
from reelcast.streaming.batches import (
    FILES_PER_BATCH,
    process_available_batches,
    read_latest_snapshot,
)
from reelcast.streaming.buckets import BucketedTable

_STATISTICS_SCHEMA = (
    "column_name string, n bigint, n_missing bigint, mean_value double, min_value double, max_value double, "
    "skewness double"
)
_TOP_ITEMS_SCHEMA = (
    "column_name string, item string, item_rank int, n_occurrences bigint"
)
_PROGRESS_SCHEMA = (
    "search_id bigint, finished_on date, n_trials bigint, n_failed bigint, best_loss double, best_trial_id bigint, "
    "best_so_far double"
)


@job
def stream_fit_statistics(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the `statistics` table: counts, means, ranges and skewness for imputation and scaling."""
    workspace = Workspace(spark, out)
    columns = (*MEASURES, "revenue")
    films = read_stream(spark, data_dir, "films_train", files_per_batch)
    statistics = summary_statistics(
        melt(films, {name: finite(name) for name in columns})
    )
    process_available_batches(
        statistics,
        workspace,
        lambda batch_df, _: workspace.snapshot("statistics", batch_df),
        mode="complete",
    )
    column_names_df = create_local_dataframe(
        spark, [(name,) for name in columns], "column_name string"
    )
    snapshot_df = read_latest_snapshot(workspace, "statistics", _STATISTICS_SCHEMA)
    return column_names_df.join(snapshot_df, "column_name", "left").fillna(
        0, ["n", "n_missing"]
    )


@job
def stream_top_items(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the `top_items` table: the most frequent items in each of the six `LONG_LISTS` columns.

    Streaming state holds an exact count for every item. Counts only increase, so only the previous
    top items and the items updated in the micro-batch need to be reranked.
    """
    workspace = Workspace(spark, out)

    def update_top_items(batch_df: DataFrame, _: int) -> None:
        candidates = batch_df.unionByName(
            read_latest_snapshot(workspace, "top_items", _TOP_ITEMS_SCHEMA).drop(
                "item_rank"
            )
        )
        counts = candidates.groupBy("column_name", "item").agg(
            F.max("n_occurrences").alias("n_occurrences")
        )
        workspace.snapshot("top_items", top_items(counts, TOP_ITEMS))

    films = read_stream(spark, data_dir, "films_train", files_per_batch)
    process_available_batches(
        item_counts(melt_lists(films, LONG_LISTS)),
        workspace,
        update_top_items,
        mode="update",
    )
    return read_latest_snapshot(workspace, "top_items", _TOP_ITEMS_SCHEMA)


@job
def stream_search_progress(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    n_buckets: int = 32,
) -> DataFrame:
    """Maintain the `progress` table: trial count, failures and best loss per hyperparameter search and UTC day.

    Each micro-batch rewrites only the buckets containing updated searches. The watermark is omitted
    intentionally, so each trial is counted exactly once no matter how late it or a duplicate arrives.
    """
    workspace = Workspace(spark, out)
    group_keys = ["search_id", "finished_on"]
    progress = BucketedTable(workspace, "progress", "search_id")
    if not workspace.has(progress.name):
        progress.create(create_local_dataframe(spark, [], _PROGRESS_SCHEMA), n_buckets)

    def upsert_progress(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        # A day's trial count only increases, so the row with the highest count is the latest.
        latest = F.max(
            F.struct("n_trials", "n_failed", "best_loss", "best_trial_id")
        ).alias("newest")
        merged_df = (
            updates_df.unionByName(existing_df.drop("best_so_far"))
            .groupBy(*group_keys)
            .agg(latest)
            .select(*group_keys, "newest.*")
        )
        running_min_loss = F.min("best_loss").over(
            Window.partitionBy("search_id").orderBy("finished_on")
        )
        return merged_df.withColumn("best_so_far", running_min_loss)

    trials = read_stream(spark, data_dir, "search_trials", files_per_batch).dropna(
        subset=["finished_at"]
    )
    trials_with_date = trials.select(
        "trial_id", "search_id", "loss", utc_date("finished_at").alias("finished_on")
    )
    daily_stats = best_trials(trials_with_date.dropDuplicates(["trial_id"]), group_keys)
    daily_progress = daily_stats.withColumnsRenamed(
        {"loss": "best_loss", "trial_id": "best_trial_id"}
    )
    process_available_batches(
        daily_progress,
        workspace,
        lambda batch_df, _: progress.merge(batch_df, upsert_progress),
        mode="update",
    )
    return progress.read().drop("bucket")
