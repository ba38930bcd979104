"""Lookup tables stored as files of sorted hashes, written by tasks and memory-mapped by workers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from reelcast.llm.counting import hash_keys, assign_shards
from reelcast.llm.words import mark_run_starts

HASHES_PER_BUCKET = 32
MAX_MAPPED_SHARDS = 30_000


def open_folder(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to a file system and a path within it."""
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location)


@dataclass(frozen=True)
class HashArrays:
    """A map from 64-bit hashes to `width` integers, stored as one file per hash range.

    Value rows are dictionary-encoded, and codes are stored only for entries that differ from the most
    frequent row. A `compact` table stores one shared prefix per bucket of about 32 adjacent hashes,
    plus the next 32 bits of each hash. This takes under five bytes per entry, but one lookup in a
    hundred million returns another key's entry (a false positive), regardless of table size.
    """

    folder: str
    n_shards: int
    width: int
    compact: bool = False

    @classmethod
    def create(
        cls,
        parent_dir: str,
        name: str,
        n_shards: int,
        width: int,
        compact: bool = False,
    ) -> HashArrays:
        """Create an empty table in a new directory under `parent_dir`."""
        table = cls(f"{parent_dir}/{name}-{uuid.uuid4().hex}", n_shards, width, compact)
        files, folder = open_folder(table.folder)
        files.create_dir(folder)
        return table

    def write(
        self, shard: int, hashes: np.ndarray, values: Sequence[np.ndarray]
    ) -> None:
        """Write a shard from ascending `hashes`. The write is atomic and idempotent, so task retries are safe."""
        codes = pa.array(hash_keys(values)).dictionary_encode().indices.to_numpy()
        row_by_code = np.empty(codes.max() + 1, np.int64)
        row_by_code[codes] = np.arange(len(codes))
        rows = np.stack([column[row_by_code] for column in values], axis=1)
        default_code = np.bincount(codes).argmax()
        non_default = np.flatnonzero(codes != default_code)
        arrays = {
            # A sentinel index, one past the end, holds the default code for all unlisted entries.
            "listed": np.append(non_default, len(codes)).astype(np.int32),
            "codes": np.append(codes[non_default], default_code).astype(
                np.min_scalar_type(len(row_by_code) - 1)
            ),
            "rows": rows.astype(np.min_scalar_type(rows.max())).ravel(),
            **(
                _build_bucket_index(hashes, len(hashes) * self.n_shards)
                if self.compact
                else {"hashes": hashes}
            ),
        }
        batch = pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        files, folder = open_folder(self.folder)
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        with files.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)
        files.move(temp_path, f"{folder}/{shard}.arrow")

    def distribute(self, spark: SparkSession) -> None:
        """Distribute remote files to the executors. Files on a mounted file system are memory-mapped in place."""
        if not isinstance(open_folder(self.folder)[0], fs.LocalFileSystem):
            spark.sparkContext.addFile(self.folder, recursive=True)

    def lookup(
        self, hashes: np.ndarray, distributed: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return value rows and each hash's index into them. Missing hashes map to row 0, which is all zeros.

        With `distributed=False`, shards are read directly from storage, which suits tasks that read them sequentially.
        """
        open_shard = _mmap_shard if distributed else _fetch_shard
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        shards = assign_shards(unique_hashes, self.n_shards)
        rows = [np.zeros((1, self.width), np.int64)]
        n_rows = 1
        row_indices = np.zeros(len(unique_hashes), np.int64)
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(shards)), len(shards)]
        ):
            if arrays := open_shard(self.folder, int(shards[start])):
                indices, found = _binary_search(arrays, unique_hashes[start:end])
                rows.append(
                    arrays["rows"]
                    .reshape(-1, self.width)
                    .take(_lookup_codes(arrays, indices[found]), axis=0)
                )
                row_indices[start:end][found] = np.arange(
                    n_rows, n_rows + len(rows[-1])
                )
                n_rows += len(rows[-1])
        return np.concatenate(rows, dtype=np.int64), row_indices[inverse]

    def value_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct value rows and the number of entries with each."""
        if arrays := _fetch_shard(self.folder, shard):
            counts = np.bincount(arrays["codes"])
            counts[arrays["codes"][-1]] += arrays["listed"][-1] - len(arrays["codes"])
            return arrays["rows"].reshape(-1, self.width).astype(np.int64), counts
        return np.zeros((0, self.width), np.int64), np.zeros(0, np.int64)


def _build_bucket_index(hashes: np.ndarray, table_size: int) -> dict[str, np.ndarray]:
    shift = 32 - min((table_size // HASHES_PER_BUCKET).bit_length(), 32)
    buckets = (hashes >> shift >> 32).astype(np.int64)
    return {
        "layout": np.array([shift, buckets[0]]),
        "bucket_starts": np.searchsorted(
            buckets, np.arange(buckets[0], buckets[-1] + 2)
        ).astype(np.int32),
        "tails": (hashes >> shift).astype(np.uint32),
    }


def _binary_search(
    arrays: dict[str, np.ndarray], hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's candidate index in the shard and a mask of the hashes found."""
    if "hashes" in arrays:
        indices = np.searchsorted(arrays["hashes"], hashes)
        return indices, arrays["hashes"].take(indices, mode="clip") == hashes
    (shift, first_bucket), starts, stored_tails = (
        arrays["layout"].tolist(),
        arrays["bucket_starts"],
        arrays["tails"],
    )
    buckets = (hashes >> shift >> 32).astype(np.int64) - first_bucket
    tails = (hashes >> shift).astype(np.uint32)
    indices, ends = (
        starts.take(buckets + offset, mode="clip").astype(np.int64) for offset in (0, 1)
    )
    for power in reversed(range(int((ends - indices).max()).bit_length())):
        probes = indices + (1 << power)
        indices += (
            (probes < ends) & (stored_tails.take(probes, mode="clip") <= tails)
        ) * (1 << power)
    return indices, (indices < ends) & (
        stored_tails.take(indices, mode="clip") == tails
    )


def _lookup_codes(arrays: dict[str, np.ndarray], places: np.ndarray) -> np.ndarray:
    code_indices = np.searchsorted(arrays["listed"], places.astype(np.int32))
    return arrays["codes"][
        np.where(arrays["listed"][code_indices] == places, code_indices, -1)
    ]


@lru_cache(MAX_MAPPED_SHARDS)
def _mmap_shard(location: str, shard: int) -> dict[str, np.ndarray]:
    """Return memory-mapped views of a shard's arrays, using the executor's local copy for remote tables."""
    files, folder = open_folder(location)
    if not isinstance(files, fs.LocalFileSystem):
        files = fs.LocalFileSystem()
        folder = SparkFiles.get(folder.rpartition("/")[2])
    return _read_shard_arrays(files, folder, shard)


@lru_cache(1)
def _fetch_shard(location: str, shard: int) -> dict[str, np.ndarray]:
    """Load a shard's arrays from the table's directory, memory-mapping them if it is on a mounted file system."""
    return _read_shard_arrays(*open_folder(location), shard)


def _read_shard_arrays(
    files: fs.FileSystem, folder: str, shard: int
) -> dict[str, np.ndarray]:
    """Read a shard's arrays. Return an empty dict for an empty shard, which has no file."""
    if files.get_file_info(folder).type == fs.FileType.NotFound:
        raise FileNotFoundError(f"this worker cannot see {folder}")
    if (
        files.get_file_info(path := f"{folder}/{shard}.arrow").type
        == fs.FileType.NotFound
    ):
        return {}
    with (
        pa.memory_map(path)
        if isinstance(files, fs.LocalFileSystem)
        else files.open_input_file(path)
    ) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
