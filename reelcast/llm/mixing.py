"""Resample the sources of a corpus to target weights, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcast.llm.cluster import ScratchDir
from reelcast.llm.columns import (
    null_safe_key,
    flatten_row_struct,
    text_or_empty,
    word_count,
)
from reelcast.operators.joins import lookup
from reelcast.operators.ordering import number_rows
from reelcast.runtime import SEED

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: float = 3,
    seed: int = SEED,
) -> DataFrame:
    """Return the resampled corpus with the input columns, emitting each row `copies` times (see `plan_mix`)."""
    plan = _build_mix_plan(docs, weights, share, max_repeats, seed)
    return plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: float = 3,
    seed: int = SEED,
) -> DataFrame:
    """Add each row's `size` in words, its source's `source_size`, `target` and `rate`, and its number of `copies`.

    `weights` is either a mapping from `source` to weight (unlisted sources get 0) or a sequence assigned
    round-robin to the sources, sorted by code point with nulls last. Null is treated as a regular source.
    The budget, `share` of the total word count, is split by weight. Each target is capped at `max_repeats`
    times the source's size and the excess is redistributed. A source with no words has target and rate 0.

    Each row gets floor(rate) copies, plus one with probability equal to the fractional part. Sampling
    hashes the seed, id and text, so it is deterministic and duplicate rows get the same count. A source
    with few or very long texts may therefore miss its target by a wide margin. Null or empty text has
    size 0, empty input returns no rows, and existing columns with the same names are overwritten.
    """
    plan = _build_mix_plan(docs, weights, share, max_repeats, seed)
    return flatten_row_struct(
        plan.select("row", "size", "source_size", "target", "rate", "copies")
    )


def _build_mix_plan(
    docs: DataFrame, weights: Weights, share: float, max_repeats: float, seed: int
) -> DataFrame:
    rows = docs.select(
        F.struct("*").alias("row"),
        null_safe_key(F.col("source")).alias("source"),
        word_count().alias("size"),
        (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 11)
            / (1 << 53)
        ).alias("draw"),
    )
    sizes = ScratchDir(docs.sparkSession, "mix").store(
        rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = _with_source_weights(sizes, weights)
    word_cap = F.col("source_size") * float(max_repeats)
    target = F.least(
        word_cap, F.col("weight") * _solve_words_per_weight(sources, word_cap, share)
    )
    rate = F.least(
        F.zeroifnull(F.try_divide(target, F.col("source_size"))),
        F.lit(float(max_repeats)),
    )
    rates = sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )
    copies = F.floor("rate") + (F.col("draw") < F.col("rate") % 1).cast("int")
    return lookup(rows, rates, ["source"], spread_by=["draw"]).withColumn(
        "copies", copies.cast("int")
    )


def _with_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        keys = F.array(*[null_safe_key(F.lit(source)) for source in weights])
        return sizes.withColumn(
            "weight",
            F.zeroifnull(F.map_from_arrays(keys, F.lit(values))[F.col("source")]),
        )
    numbered_sources = number_rows(sizes, ["source"]).rows
    return numbered_sources.withColumn(
        "weight", F.lit(values)[(F.col("position") % len(values)).cast("int")]
    )


def _solve_words_per_weight(
    sources: DataFrame, word_cap: Column, share: float
) -> float:
    """Find the words per unit weight by water-filling until no new source is capped. Each step runs one aggregation."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= word_cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.zeroifnull(F.sum(F.when(is_capped, word_cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_estimate = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
