"""Storage for a job's tables, prediction files, models and reports."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelcast.runtime import map_concurrently, get_shared_folder

_SCHEMA_FILE = "_schema.json"
_DOCUMENT_FILE = "document.json"
_BUNDLE_FILE = "_bundle"

log = logging.getLogger("reelcast")


class Workspace:
    """A directory of named outputs on any file system that Spark can write to.

    Output NAME is always the directory `NAME`, readable by any tool. It is written to a staging
    directory and then renamed, so a failed run leaves the last committed output intact. Outputs
    replaced by a rerun are archived as `_replaced/NAME/v1`, `v2` and so on.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open `root`, or a fresh folder below `spark.checkpoint.dir`."""
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{get_shared_folder(spark)}/reelcast-{uuid.uuid4().hex}"
        )
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_states: set[str] = set()

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[Workspace]:
        """Yield a temporary workspace that is deleted when the context exits."""
        workspace = cls(spark)
        try:
            yield workspace
        finally:
            workspace._files.delete(workspace._path(workspace.root), True)

    def child(self, name: str) -> Workspace:
        """Return a workspace rooted at the subdirectory `name`."""
        return Workspace(self.spark, f"{self.root}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the output has been committed."""
        return self._find(name) is not None

    def location(self, name: str) -> str:
        """Return the directory of a committed output."""
        output_dir = self._find(name)
        if output_dir is None:
            raise FileNotFoundError(f"no finished output {name!r} in {self.root}")
        return output_dir

    def write(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write a Parquet table and return it as read back from storage."""
        self._publish(name, self._draft_table(df, *partition_by))
        return self._read_table(f"{self.root}/{name}", df.schema)

    def write_by(
        self,
        name: str,
        df: DataFrame,
        column: str,
        values: Sequence[str],
        **options: str,
    ) -> DataFrame:
        """Like `write`, but partition by `column` and run one Spark job per partition value.

        `values` must be a small set of path-safe strings covering every value in the column. Spark sorts
        each task's rows before a partitioned write, which is memory-intensive for wide rows. This method
        avoids the sort and works best when the source is already partitioned by the column.
        """
        staging_dir = self._draft()

        def write_partition(value: str) -> None:
            df.where(df[column] == value).drop(column).write.options(**options).parquet(
                f"{staging_dir}/{column}={value}"
            )

        map_concurrently(self.spark, write_partition, values)
        self._put(f"{staging_dir}/{_SCHEMA_FILE}", df.schema.json())
        self._publish(name, staging_dir)
        return self._read_table(f"{self.root}/{name}", df.schema)

    def snapshot(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with a stream's latest snapshot. Snapshots written by this instance aren't archived."""
        self._publish(name, self._draft_table(df))
        self._own_states.add(name)

    def replace_partitions(self, name: str, df: DataFrame, column: str) -> None:
        """Like `snapshot`, but overwrite only the partitions present in `df`.

        All new partitions are staged first, so `finish_replacing` can resume the overwrite after a crash.
        """
        self.finish_replacing(name)
        pending_dir = f"{self.root}/_pending/{name}/{uuid.uuid4().hex}"
        self._rename(self._draft_table(df, column), pending_dir)
        self._own_states.update(self.finish_replacing(name))
        self._files.delete(self._path(pending_dir), True)

    def finish_replacing(self, name: str) -> list[str]:
        """Commit a table's pending partitions and return their names."""
        pending_partitions = [
            status.getPath()
            for status in self._glob(f"{self.root}/_pending/{name}/*/*=*")
        ]
        for partition in pending_partitions:
            self._swap(f"{name}/{partition.getName()}", partition.toString())
        return [f"{name}/{partition.getName()}" for partition in pending_partitions]

    def read(self, name: str) -> DataFrame:
        """Read a stored table with the schema and column order it was written with."""
        table_dir = self.location(name)
        return self._read_table(
            table_dir, StructType.fromJson(self._get(f"{table_dir}/{_SCHEMA_FILE}"))
        )

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Write CSV part files, each with a header, and return their directory."""
        staging_dir = self._draft()
        df.write.csv(
            staging_dir,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        self._put(f"{staging_dir}/{_SCHEMA_FILE}", df.schema.json())
        self._publish(name, staging_dir)
        return f"{self.root}/{name}"

    def append(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Append a micro-batch to a table idempotently, skipping it if `batch_id` was already written."""
        target = f"{self.root}/{name}/batch={batch_id}"
        staging_dir = self._draft()
        if not self._exists(target):
            df.write.parquet(staging_dir)
            self._rename(staging_dir, target)

    def read_batches(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table written by `append`, including its `batch` column. It is empty before the first batch."""
        fields = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).fields
        self._files.mkdirs(self._path(f"{self.root}/{name}"))
        return self.spark.read.schema(
            StructType(list(fields)).add("batch", "long")
        ).parquet(f"{self.root}/{name}")

    def save(self, name: str, document: Any) -> None:
        """Save a small document, such as fitted state, settings or metrics, as JSON."""
        staging_dir = self._draft()
        self._put(f"{staging_dir}/{_DOCUMENT_FILE}", json.dumps(document, indent=1))
        self._publish(name, staging_dir)

    def load(self, name: str) -> Any:
        """Load a saved JSON document."""
        return self._get(f"{self.location(name)}/{_DOCUMENT_FILE}")

    def save_model(self, name: str, model: Transformer) -> None:
        """Save a fitted MLlib model."""
        staging_dir = self._draft()
        PipelineModel([model]).save(f"{staging_dir}/pipeline")
        self._put(f"{staging_dir}/{_DOCUMENT_FILE}", json.dumps({"model": str(model)}))
        self._publish(name, staging_dir)

    def load_model(self, name: str) -> Transformer:
        """Load a saved MLlib model of any type."""
        return PipelineModel.load(f"{self.location(name)}/pipeline").stages[0]

    @contextmanager
    def bundle(self, name: str) -> Iterator[Workspace]:
        """Yield a staging workspace that is committed as a single output only if the context exits without error."""
        staging_workspace = Workspace(self.spark, self._draft())
        yield staging_workspace
        self._put(f"{staging_workspace.root}/{_BUNDLE_FILE}", "")
        self._publish(name, staging_workspace.root)

    def once(self, stage: str, inputs: Any, run_stage: Callable[[], Any]) -> None:
        """Run a stage unless it has already completed with the same `inputs`, such as its settings."""
        name = f"stages/{stage}"
        if not self.has(name) or self.load(name) != json.loads(json.dumps(inputs)):
            run_stage()
            self.save(name, inputs)

    def report(self, name: str, metrics: Any) -> None:
        """Log metrics and save them under `reports/`."""
        log.info("%s: %s", name, metrics)
        self.save(f"reports/{name}", metrics)

    def _draft(self) -> str:
        return f"{self.root}/_drafts/{uuid.uuid4().hex}"

    def _draft_table(self, df: DataFrame, *partition_by: str) -> str:
        staging_dir = self._draft()
        df.write.parquet(staging_dir, partitionBy=list(partition_by) or None)
        self._put(f"{staging_dir}/{_SCHEMA_FILE}", df.schema.json())
        return staging_dir

    def _read_table(self, table_dir: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(table_dir)
        return df if df.columns == schema.names else df.select(*schema.names)

    def _publish(self, name: str, staging_dir: str) -> None:
        if self._exists(target := f"{self.root}/{name}") and not self._is_output(
            target
        ):
            raise FileExistsError(
                f"{target} is in the way and wasn't written by this library"
            )
        self._swap(name, staging_dir)

    def _swap(self, name: str, staging_dir: str) -> None:
        target = f"{self.root}/{name}"
        if not self._exists(target):
            return self._rename(staging_dir, target)
        archive_dir = f"{self.root}/_replaced/{name}/v{self._last_version(name) + 1}"
        self._rename(target, archive_dir)
        self._rename(staging_dir, target)
        if name in self._own_states:
            self._files.delete(self._path(archive_dir), True)

    def _find(self, name: str) -> str | None:
        if self._is_output(output_dir := f"{self.root}/{name}"):
            return output_dir
        # If a run crashed between the two renames in `_swap`, the last committed output is in the archive.
        version = self._last_version(name)
        return f"{self.root}/_replaced/{name}/v{version}" if version else None

    def _last_version(self, name: str) -> int:
        statuses = self._glob(f"{self.root}/_replaced/{name}/v[0-9]*")
        return max(
            (int(status.getPath().getName()[1:]) for status in statuses), default=0
        )

    def _is_output(self, directory: str) -> bool:
        return any(
            self._exists(f"{directory}/{marker}")
            for marker in (_SCHEMA_FILE, _DOCUMENT_FILE, _BUNDLE_FILE)
        )

    def _exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def _glob(self, pattern: str) -> list:
        return list(self._files.globStatus(self._path(pattern)) or [])

    def _put(self, path: str, text: str) -> None:
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _get(self, path: str) -> Any:
        stream = self._files.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _rename(self, source: str, target: str) -> None:
        target_path = self._path(target)
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(self._path(source), target_path):
            raise OSError(f"could not publish {target}")
