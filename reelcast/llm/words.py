"""Vectorized word tokenization and hashing for batches of texts within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def mix(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed 64-bit hashes with SplitMix64. Distinct inputs never collide."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of integers."""
    return mix(
        first.astype(np.uint64, copy=False) * _GOLDEN
        + second.astype(np.uint64, copy=False)
    )


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield `(row slice, UTF-8 texts)` chunks of about `chunk_bytes`. Texts are never split, and nulls become empty."""
    encoded = texts.cast(pa.large_binary())
    chunk_ids = (
        np.cumsum(pc.binary_length(encoded).fill_null(0).to_numpy() + 64) // chunk_bytes
    )
    for start, end in pairwise(
        [*np.flatnonzero(mark_run_starts(chunk_ids)).tolist(), len(encoded)]
    ):
        yield slice(start, end), [
            text or b"" for text in encoded[start:end].to_pylist()
        ]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Mark the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the indices `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def reduce_sliding_windows(values: np.ndarray, width: int, combine=chain) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeated doubling. By default, return the window hashes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def distinct_per_text(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct values in ascending order, their counts in that text, and the per-text offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_run_start = np.append(mark_run_starts(values), True)
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


class Words:
    """A batch of texts tokenized on ASCII whitespace, equivalent to matching `WORD_PATTERN`.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at byte `text_starts[t]` and contains
    `counts[t]` words, starting at word index `offsets[t]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        codes = np.frombuffer(self.data, np.uint8)
        in_word = (codes != 0x20) & (codes - np.uint8(0x09) > 0x0D - 0x09)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes (at most 32)."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = (self.ends - self.starts).clip(max=prefix_bytes)
        hashes = chain(
            lengths, uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - byte_offset
            blocks = (
                uint64_view[self.starts[pending] + byte_offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = chain(hashes[pending], blocks)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.passages(pending, pending + 1)),
            np.uint64,
        )
        return hashes

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within a single text."""
        return expand_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def passages(self, first: np.ndarray, end: np.ndarray) -> list[bytes]:
        """Return the text of each word range from `first` (inclusive) to `end` (exclusive)."""
        return [
            self.data[start:stop]
            for start, stop in zip(
                self.starts[first].tolist(), self.ends[end - 1].tolist()
            )
        ]
