"""Helpers for processing a stream in micro-batches against a workspace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelcast.runtime import create_local_dataframe
from reelcast.sources.workspace import Workspace

FILES_PER_BATCH = 1000


def process_available_batches(
    stream_df: DataFrame,
    workspace: Workspace,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call `process_batch` on every available micro-batch. A batch may be replayed after a crash."""
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    writer.start(
        checkpointLocation=f"{workspace.root}/stream_checkpoint"
    ).awaitTermination()


def read_latest_snapshot(workspace: Workspace, name: str, schema: str) -> DataFrame:
    """Return the table's latest snapshot, or an empty DataFrame if none has been published yet."""
    return (
        workspace.read(name)
        if workspace.has(name)
        else create_local_dataframe(workspace.spark, [], schema)
    )
