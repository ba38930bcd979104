"""Bin-pack document pieces into as few fixed-length training sequences as possible.

Pieces of equal length are interchangeable, so the plan is built from a length histogram
and its size and cost don't grow with the corpus. Spark computes the histogram, numbers the
pieces in order of length, and assigns each to a slot in the plan. Packing is global, so no
space is wasted at partition boundaries.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast.llm.cluster import ScratchDir
from reelcast.llm.columns import flatten_row_struct
from reelcast.operators.ordering import number_rows
from reelcast.runtime import create_local_dataframe


class PackingPattern(NamedTuple):
    """The piece count per length in one sequence, and the number of sequences that use this pattern."""

    lengths: Counter
    n_sequences: int


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within that sequence, both zero-based and without gaps.

    Every row, including duplicates, is assigned exactly once, and the result is deterministic. Raises
    ValueError if a `length` is null or outside 1 to `capacity`. Ties on length are broken by row hash.
    Empty input returns no rows, and existing columns with the same names are overwritten.
    """
    spark = pieces.sparkSession
    scratch = ScratchDir(pieces.sparkSession, "packing")
    length = F.when(F.col("length").between(1, capacity), F.col("length")).cast("long")
    rows = scratch.store(
        pieces.select(
            F.struct("*").alias("row"),
            length.alias("length"),
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    counts = dict(rows.groupBy("length").count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    schema = "length long, first long, count long, first_sequence long, n_sequences long, first_offset long"
    slots = F.broadcast(
        create_local_dataframe(
            spark, _iter_slots(plan_sequences(counts, capacity)), schema
        )
    )
    numbered = number_rows(
        rows.withColumn("tie", F.xxhash64("row")), ["length", "tie", "copy"]
    ).rows
    scratch.discard(rows)
    assigned = numbered.join(slots, "length").where(
        "position >= first and position < first + count"
    )
    assigned = assigned.selectExpr(
        "row",
        "first_sequence + (position - first) % n_sequences as sequence_id",
        "first_offset + ((position - first) div n_sequences) * length as offset",
    )
    return flatten_row_struct(assigned)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces by `sequence_id` into concatenated `ids`, total `length`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Greedily build exact-fit patterns, longest piece first, then pack the remainder with best-fit decreasing."""
    unplaced = _UnplacedPieces(counts, capacity)
    patterns = []
    remainder = {}
    for length in sorted(counts, reverse=True):
        while unplaced.counts[length]:
            if lengths := unplaced.exact_fill(length):
                patterns.append(PackingPattern(lengths, unplaced.take_all(lengths)))
            else:
                remainder[length] = unplaced.take_all(Counter([length]))
    return patterns + best_fit_decreasing(remainder, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the tightest-fitting sequence. Identical sequences form one group."""
    groups = [(capacity, Counter(), sum(counts.values()))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, lengths, n_sequences = groups.pop(
                bisect_left(groups, length, key=itemgetter(0))
            )
            per_sequence = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            remaining -= n_filled * per_sequence
            insort(
                groups,
                (
                    gap - per_sequence * length,
                    lengths + Counter({length: per_sequence}),
                    n_filled,
                ),
                key=itemgetter(0),
            )
            if n_filled < n_sequences:
                insort(
                    groups, (gap, lengths, n_sequences - n_filled), key=itemgetter(0)
                )
    return [
        PackingPattern(lengths, n_sequences)
        for _, lengths, n_sequences in groups
        if lengths
    ]


class _UnplacedPieces:
    """Unplaced piece counts by length, with lookup tables counting the ways 1, 2 or 3 lengths add up to each sum."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self.singles = (self.counts > 0).astype(np.int64)
        self.pairs = np.convolve(self.singles, self.singles)[: capacity + 1]
        self.triples = np.convolve(self.pairs, self.singles)[: capacity + 1]

    def exact_fill(self, length: int) -> Counter | None:
        """Return available lengths, including `length`, that sum to the capacity, or None if no fit is found."""
        available = self.counts.copy()
        selected = Counter()
        gap = self.capacity
        while length:
            available[length], selected[length], gap = (
                available[length] - 1,
                selected[length] + 1,
                gap - length,
            )
            if (complement := self._complement(gap, available)) is not None:
                return selected + Counter(complement)
            # Up to three pieces cannot fill the gap, so add another, preferably leaving a gap that three can fill.
            candidates = np.flatnonzero(available[:gap])
            preferred = candidates[self.triples[gap - candidates] > 0]
            length = int(preferred.max(initial=0) or candidates.max(initial=0))
        return None

    def take_all(self, lengths: Counter) -> int:
        """Consume the pieces for as many sequences of this pattern as possible, and return the sequence count."""
        n_sequences = int(
            min(
                self.counts[length] // per_sequence
                for length, per_sequence in lengths.items()
            )
        )
        for length, per_sequence in lengths.items():
            self.counts[length] -= n_sequences * per_sequence
            if not self.counts[length]:
                self._unindex(length)
        return n_sequences

    def _complement(self, gap: int, available: np.ndarray) -> list[int] | None:
        """Find up to three lengths that sum to `gap`, preferring fewer, evenly sized ones to conserve short pieces."""
        if not gap or available[gap]:
            return [gap] if gap else []
        if pair := self._pair(gap, available):
            return pair
        if self.triples[gap]:
            candidates = np.flatnonzero(available[: gap // 3 + 1])
            for length in reversed(
                candidates[self.pairs[gap - candidates] > 0].tolist()
            ):
                available[length] -= 1
                pair = self._pair(gap - length, available)
                available[length] += 1
                if pair:
                    return [length, *pair]
        return None

    def _pair(self, gap: int, available: np.ndarray) -> list[int] | None:
        if not self.pairs[gap]:
            return None
        candidates = np.flatnonzero(available[: gap // 2 + 1])
        candidates = candidates[available[gap - candidates] > (2 * candidates == gap)]
        return (
            [int(candidates[-1]), gap - int(candidates[-1])]
            if len(candidates)
            else None
        )

    def _unindex(self, length: int) -> None:
        """Remove `length` from the lookup tables by subtracting the ordered combinations that use it 1 to 3 times."""
        self.singles[length] = 0
        for multiplicity, combination_counts in enumerate(
            [2 * self.singles, np.array([1])], 1
        ):
            _subtract_at(self.pairs, multiplicity * length, combination_counts)
        for multiplicity, combination_counts in enumerate(
            [3 * self.pairs, 3 * self.singles, np.array([1])], 1
        ):
            _subtract_at(self.triples, multiplicity * length, combination_counts)


def _subtract_at(table: np.ndarray, start: int, values: np.ndarray) -> None:
    view = table[start : start + len(values)]
    view -= values[: len(view)]


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and length, mapping a range of piece positions to sequences and offsets."""
    slots, first_sequence = [], 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, per_sequence in lengths.items():
            slots.append(
                (
                    length,
                    per_sequence * n_sequences,
                    first_sequence,
                    n_sequences,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += n_sequences
    position = 0
    for length, count, *placement in sorted(slots):
        yield length, position, count, *placement
        position += count
