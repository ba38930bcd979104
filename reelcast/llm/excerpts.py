"""Distributed lookups in hash arrays that are too large for one machine.

Distinct texts are grouped into bundles of a few megabytes. Each bundle sends one request row of
deduplicated hashes per shard, so frequent hashes do not become hot keys and each worker opens only its
own shards, one at a time. Responses contain only the values, in request order, and form the bundle's
`LookupSlice`. Bundles are processed in waves so that only one wave's lookups are on disk at a time.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.cluster import wave_count
from reelcast.llm.columns import text_key
from reelcast.llm.counting import assign_shards
from reelcast.llm.hash_arrays import HashArrays
from reelcast.llm.words import mark_run_starts
from reelcast.runtime import create_local_dataframe

BUNDLE_BYTES = 3 << 20

# `numbers` holds a bundle's hashes for one table shard (request) or their flattened value rows (response).
_LOOKUP_SCHEMA = "bundle long, table long, shard long, numbers array<long>"


@dataclass(frozen=True)
class LookupSlice:
    """Prefetched value `rows` for the distinct hashes a bundle requested, in ascending hash order."""

    rows: np.ndarray

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up values like `HashArrays.lookup`. The distinct `hashes` must be exactly those prefetched."""
        unique_hashes, row_indices = np.unique(hashes, return_inverse=True)
        if len(unique_hashes) != len(self.rows):
            raise ValueError(
                f"{len(unique_hashes):,} hashes are looked up, but {len(self.rows):,} were fetched"
            )
        return self.rows, row_indices


@dataclass(frozen=True)
class Bundle:
    """A batch of deduplicated `rows` (`text`, `key`, `copies`), with prefetched lookup slices in `excerpts`."""

    rows: pa.Table
    excerpts: dict[HashArrays, LookupSlice]

    @property
    def texts(self) -> list[bytes]:
        """The texts as UTF-8 bytes."""
        return self.rows["text"].cast(pa.large_binary()).to_pylist()

    def view_of(self, table: HashArrays) -> HashArrays | LookupSlice:
        """Return the prefetched slice of `table`, falling back to the table itself."""
        return self.excerpts.get(table, table)


@dataclass(frozen=True)
class Wave:
    """Bundles of `texts` processed together, with their lookup responses from `tables` in `answers`."""

    texts: DataFrame
    answers: DataFrame
    tables: tuple[HashArrays, ...] = ()

    def apply(self, bundle_fn: Callable[[Bundle], pa.Table], schema: str) -> DataFrame:
        """Apply `bundle_fn` to each bundle, with its texts in a deterministic order."""
        tables = self.tables

        def process_bundle(rows: pa.Table, responses: pa.Table) -> pa.Table:
            slices = {}
            for table_id, table in enumerate(tables):
                table_rows = responses.filter(
                    pc.equal(responses["table"], table_id)
                ).sort_by("shard")
                slices[table] = LookupSlice(
                    pc.list_flatten(table_rows["numbers"])
                    .to_numpy()
                    .reshape(-1, table.width)
                )
            return bundle_fn(Bundle(rows.sort_by("key"), slices))

        return (
            self.texts.groupBy("bundle")
            .cogroup(self.answers.groupBy("bundle"))
            .applyInArrow(process_bundle, schema)
        )

    def fetching(
        self,
        tables: Sequence[HashArrays],
        hashes_fn: Callable[[Bundle], Iterable[np.ndarray]],
    ) -> Wave:
        """Add prefetched slices of `tables`. `hashes_fn` returns the hashes a bundle will look up in each table."""
        first_table_id = len(self.tables)
        all_tables = (*self.tables, *tables)

        def build_requests(bundle: Bundle) -> pa.Table:
            requests = []
            for table_id, hashes in enumerate(
                map(np.sort, hashes_fn(bundle)), first_table_id
            ):
                unique_hashes = hashes[mark_run_starts(hashes)]
                shards = assign_shards(unique_hashes, all_tables[table_id].n_shards)
                starts = np.flatnonzero(mark_run_starts(shards))
                request_keys = {
                    "bundle": bundle.rows["bundle"][0].as_py(),
                    "table": table_id,
                }
                payload = pa.ListArray.from_arrays(
                    np.append(starts, len(unique_hashes)), unique_hashes.view(np.int64)
                )
                columns = {
                    name: np.full(len(starts), value)
                    for name, value in request_keys.items()
                }
                requests.append(
                    pa.table(columns | {"shard": shards[starts], "numbers": payload})
                )
            return pa.concat_tables(requests)

        def fetch_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for table_id in pc.unique(batch["table"]).to_pylist():
                    requests = batch.filter(pc.equal(batch["table"], table_id))
                    table = all_tables[table_id]
                    rows, row_indices = table.lookup(
                        requests["numbers"].flatten().to_numpy().view(np.uint64),
                        distributed=False,
                    )
                    offsets = requests["numbers"].offsets.to_numpy() * table.width
                    values = pa.ListArray.from_arrays(
                        offsets, rows[row_indices].ravel()
                    )
                    yield requests.drop_columns("numbers").append_column(
                        "numbers", values
                    )

        requests_df = (
            self.apply(build_requests, _LOOKUP_SCHEMA)
            .repartition("table", "shard")
            .sortWithinPartitions("table", "shard")
        )
        return Wave(
            self.texts,
            self.answers.union(requests_df.mapInArrow(fetch_values, _LOOKUP_SCHEMA)),
            all_tables,
        )


def split_into_waves(texts: DataFrame) -> list[Wave]:
    """Hash-partition distinct texts into waves of bundles. `text` must be non-null. Each wave rescans `texts`."""
    n_bytes = texts.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1
    n_bundles = math.ceil(n_bytes / BUNDLE_BYTES)
    n_waves = wave_count(n_bundles)
    bundled_df = texts.select(
        F.pmod(F.xxhash64("text"), F.lit(n_bundles)).alias("bundle"), "text"
    )

    def build_wave(wave_id: int) -> Wave:
        wave_df = bundled_df.where(F.col("bundle") % n_waves == wave_id)
        distinct_df = (
            wave_df.groupBy("bundle", "text")
            .agg(F.count("*").alias("copies"))
            .withColumn("key", text_key())
        )
        return Wave(
            distinct_df, create_local_dataframe(texts.sparkSession, [], _LOOKUP_SCHEMA)
        )

    return [build_wave(wave_id) for wave_id in range(n_waves)]
