"""Build a trie of shared conversation prefixes and measure the savings from processing each prefix once.

The tree is never built in memory. Each turn gets a 128-bit hash of its depth, role and text, and a
prefix is keyed by the XOR of its turn hashes, so keys can be computed as a running aggregate. Then:

1. Conversations with the same key are deduplicated into one sequence, with a weight and a list of their ids.
2. An anti-join finds the leaves: sequences that are not a proper prefix of another.
3. Each sequence is expanded into weighted prefixes, which are grouped by key to produce the nodes.

A node is owned by the sequence with its lowest conversation id, so each sequence owns a suffix of its path.
Any subtree total can therefore be computed as a sum over the sequences that pass through the subtree's root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcast.llm.cluster import ScratchDir
from reelcast.llm.columns import text_or_empty, word_count
from reelcast.operators.joins import lookup
from reelcast.runtime import ship_package_to_workers

# Id lists are shuffled in blocks of ids that differ only in this many low-order bits.
END_BLOCK_BITS = 14

_NODE = ["high", "low"]
_PARENT = ["parent_high", "parent_low"]
_SEQUENCE_SCHEMA = (
    "high long, low long, conv_id long, weight long, n_words long, ends_sha256 string"
)


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return one row per distinct conversation prefix in `(conv_id, turn, role, text)`, including the empty root.

    A node's members are the conversations that start with its prefix. It is identified by `depth` and
    `conv_id`, the lowest member id. Each row also has `parent_conv_id` (null at the root), `n_words` of
    the last turn, `n_convs` and `n_children`. `n_ends` counts the members that end at the node, and
    `ends_sha256` is the digest of their sorted, comma-separated ids. `n_leaves` and `saved_tokens` cover
    the subtree, including the node itself; `saved_tokens` is the sum of `n_words * (n_convs - 1)`.

    Turns are ordered by `turn`, nulls first, with ties broken by role and text (nulls treated as empty).
    Duplicate rows count as separate turns. Rows with a null `conv_id` and any extra columns are
    ignored. `conversations` supplies additional ids; those without turns are members of the root
    only. If there are no conversations, the result is empty. Texts are never truncated, and no task
    has to hold all turns or all duplicates of a conversation.
    """
    ship_package_to_workers(turns.sparkSession)
    scratch = ScratchDir(turns.sparkSession, "trie")
    hashed_turns = _hash_turns(turns, scratch)
    sequences = scratch.store(
        _deduplicate_conversations(
            hashed_turns,
            hashed_turns.limit(0) if conversations is None else conversations,
        )
    )
    prefixes = _weighted_prefixes(hashed_turns, sequences, scratch)
    nodes = scratch.store(
        prefixes.groupBy(*_NODE, *_PARENT, "depth", "words").agg(
            F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs")
        )
    )
    leaves = sequences.join(
        nodes.select(_PARENT).toDF(*_NODE).distinct(), _NODE, "anti"
    )
    owner_stats = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("fork"), F.sum("words").alias("owned_words")
    )
    owner_stats = scratch.store(
        owner_stats.join(
            leaves.selectExpr("conv_id", "true as is_leaf"), "conv_id", "left"
        )
    )
    subtree_stats = (
        lookup(prefixes, owner_stats, ["conv_id"], spread_by=["depth"])
        .groupBy(_NODE)
        .agg(
            F.expr("count_if(not is_whole and depth + 1 >= fork) as n_children"),
            F.expr("count_if(is_leaf) as n_leaves"),
            F.expr(
                "sum(weight * words_onward - least(words_onward, zeroifnull(owned_words))) as saved_tokens"
            ),
        )
    )
    # A parent's conv_id can differ from its child's only if it has multiple members, so look up only those nodes.
    shared_parents = (
        nodes.where("n_convs > 1")
        .select(*_NODE, "conv_id")
        .toDF(*_PARENT, "parent_conv_id")
    )
    parent_conv_id = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    end_stats = sequences.select(*_NODE, F.col("weight").alias("n_ends"), "ends_sha256")
    scratch.discard(hashed_turns)
    return (
        lookup(nodes, shared_parents, _PARENT, spread_by=_NODE)
        .join(subtree_stats, _NODE)
        .join(end_stats, _NODE, "left")
        .fillna({"n_ends": 0, "ends_sha256": hashlib.sha256().hexdigest()})
        .select(
            "conv_id",
            "depth",
            parent_conv_id.alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            "ends_sha256",
            "n_ends",
            F.col("words").alias("n_words"),
        )
    )


def with_node_turns(trie: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn, so the trie holds the corpus with each prefix stored once.

    `turns` must be the input the trie was built from; the same ordering and edge-case rules apply. Both
    columns are null only at the root, and overwrite existing columns with the same names.
    """
    scratch = ScratchDir(turns.sparkSession, "trie")
    order = ["turn", "role", "text", "copy"]
    normalized_turns = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        text_or_empty("role"),
        text_or_empty(),
        F.monotonically_increasing_id(),
    )
    turns_with_ids = scratch.store(
        normalized_turns.toDF("conv_id", *order).dropna(subset="conv_id")
    )
    partitioned_turns = scratch.store(
        turns_with_ids.repartitionByRange("conv_id", *order).withColumn(
            "range", F.spark_partition_id()
        )
    )
    scratch.discard(turns_with_ids)
    numbered_turns = _with_running_totals(
        partitioned_turns.withColumn("depth", F.lit(1)), order, sums=["depth"]
    )
    join_keys = ["conv_id", "depth"]
    return trie.drop("role", "text").join(
        numbered_turns.select(*join_keys, "role", "text"), join_keys, "left"
    )


def drop_prefix_conversations(turns: DataFrame) -> DataFrame:
    """Drop conversations that are a prefix of another, as happens when every request of a chat is logged.

    Among duplicates, the conversation with the lowest id is kept. Its rows are returned unchanged, with all
    columns. Conversations are compared as in `build_prefix_trie`, and rows with a null `conv_id` are dropped.
    """
    leaves = build_prefix_trie(turns).where("n_children = 0").select("conv_id")
    materialized_leaves = ScratchDir(turns.sparkSession, "trie").store(leaves)
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("*").alias("row"))
    return lookup(
        rows,
        materialized_leaves,
        ["conv_id"],
        spread_by=["row.turn", "row.text"],
        how="semi",
    ).select("row.*")


def _hash_turns(turns: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Compute each turn's 1-based `depth`, word count (`words`), hash and range partition id (`range`)."""
    role = text_or_empty("role")
    text = text_or_empty()
    normalized_turns = turns.select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text")
    )
    normalized_turns = normalized_turns.dropna(subset="conv_id").withColumn(
        "slot", F.xxhash64("conv_id", "turn")
    )
    # Only tied turns need to keep their text as a sort key.
    ties = scratch.store(normalized_turns.groupBy("slot").count().where("count > 1"))
    turn_digests = scratch.store(
        lookup(normalized_turns, ties, ["slot"], spread_by=["role", "text"]).select(
            "conv_id",
            "turn",
            F.when(F.isnotnull("count"), F.struct("role", "text")).alias("tie"),
            F.monotonically_increasing_id().alias("copy"),
            F.unhex(
                F.sha2(
                    F.concat_ws(":", F.length("role").cast("string"), "role", "text"),
                    256,
                )
            ).alias("digest"),
            word_count().alias("words"),
        )
    )
    order = ["turn", "tie", "copy"]
    partitioned_turns = scratch.store(
        turn_digests.repartitionByRange("conv_id", *order).withColumn(
            "range", F.spark_partition_id()
        )
    )
    numbered_turns = _with_running_totals(
        partitioned_turns.withColumn("depth", F.lit(1)), order, sums=["depth"]
    )
    hex_digest = F.sha2(
        F.concat("digest", F.col("depth").cast("string").cast("binary")), 256
    )
    hash_halves = [
        F.conv(F.substring(hex_digest, 1 + 16 * i, 16), 16, -10)
        .cast("long")
        .alias(_NODE[i])
        for i in (0, 1)
    ]
    hashed_turns = scratch.store(
        numbered_turns.select("conv_id", "range", "depth", "words", *hash_halves)
    )
    scratch.discard(ties, turn_digests, partitioned_turns)
    return hashed_turns


def _with_running_totals(
    partitioned_turns: DataFrame,
    order: list[str],
    sums: Sequence[str],
    xors: Sequence[str] = (),
) -> DataFrame:
    """Replace columns with their running sums or XORs per conversation, computed within each `range` partition.

    If a conversation spans partitions, the totals of its earlier partitions are carried over. This happens
    at most once per partition, which bounds the broadcast size.
    """
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(xors, F.bit_xor)
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_totals = partitioned_turns.groupBy("conv_id", "range").agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )
    preceding_totals = F.struct(
        [
            agg_func(name).over(preceding_window).alias(name)
            for name, agg_func in agg_funcs.items()
        ]
    )
    partition_offsets = partition_totals.select(
        "conv_id",
        "range",
        F.when(F.count("*").over(preceding_window) > 0, preceding_totals).alias(
            "before"
        ),
    )
    running_window = (
        Window.partitionBy("conv_id", "range")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.sum(name).over(running_window) + F.zeroifnull(f"before.{name}")
        for name in sums
    }
    running_totals |= {
        name: F.bit_xor(name)
        .over(running_window)
        .bitwiseXOR(F.zeroifnull(f"before.{name}"))
        for name in xors
    }
    return (
        partitioned_turns.join(
            F.broadcast(partition_offsets.dropna()), ["conv_id", "range"], "left"
        )
        .withColumns(running_totals)
        .drop("before")
    )


def _deduplicate_conversations(
    hashed_turns: DataFrame, conversations: DataFrame
) -> DataFrame:
    """Return one row per distinct conversation, identified by its lowest `conv_id`.

    The digest must be computed sequentially, so blocks of the id list are serialized in parallel and a
    single task streams them through the hash without holding the full list in memory.
    """
    placeholder_rows = conversations.selectExpr(
        "bigint(conv_id) as conv_id", "0L as words", "0L as high", "0L as low"
    ).dropna()
    conversation_hashes = (
        hashed_turns.select("conv_id", "words", *_NODE)
        .union(placeholder_rows)
        .groupBy("conv_id")
        .agg(
            F.sum("words").alias("n_words"),
            *[F.bit_xor(hash_col).alias(hash_col) for hash_col in _NODE],
        )
    )
    id_blocks = conversation_hashes.groupBy(
        *_NODE, "n_words", F.shiftright("conv_id", END_BLOCK_BITS).alias("block")
    ).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("weight"),
        F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        ).alias("ids"),
    )
    return (
        id_blocks.repartition(*_NODE)
        .sortWithinPartitions(*_NODE, "block")
        .mapInArrow(_digest_end_lists, _SEQUENCE_SCHEMA)
    )


def _digest_end_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_blocks(blocks: Iterator[dict]) -> dict:
        first_block = next(blocks)
        digest = hashlib.sha256(first_block["ids"].encode())
        weight = first_block["weight"]
        for block in blocks:
            digest.update(f",{block['ids']}".encode())
            weight += block["weight"]
        key_fields = {name: first_block[name] for name in (*_NODE, "conv_id")}
        return key_fields | {
            "weight": weight,
            "n_words": first_block["n_words"],
            "ends_sha256": digest.hexdigest(),
        }

    blocks = (block for batch in batches for block in batch.to_pylist())
    sequences = (
        aggregate_blocks(group) for _, group in groupby(blocks, itemgetter(*_NODE))
    )
    while output_rows := list(islice(sequences, 10_000)):
        yield pa.RecordBatch.from_pylist(output_rows)


def _weighted_prefixes(
    hashed_turns: DataFrame, sequences: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Expand sequences into prefixes, each with its parent key and the sequence's word count from the prefix's last turn on."""
    sequence_stats = sequences.select(
        "conv_id", "weight", "n_words", F.struct(_NODE).alias("whole")
    )
    sequence_turns = scratch.store(
        lookup(
            hashed_turns, sequence_stats, ["conv_id"], spread_by=["depth"], how="inner"
        )
    )
    with_last_turn = sequence_turns.withColumns(
        {"last": F.struct(_NODE), "words_so_far": F.col("words")}
    )
    non_root_prefixes = _with_running_totals(
        with_last_turn, ["depth"], sums=["words_so_far"], xors=_NODE
    ).withColumns(
        {
            f"parent_{hash_col}": F.col(hash_col).bitwiseXOR(F.col("last")[hash_col])
            for hash_col in _NODE
        }
    )
    root_prefixes = sequence_stats.withColumns(
        dict.fromkeys(["depth", "words", "words_so_far", *_NODE], F.lit(0).cast("long"))
    )
    prefixes = scratch.store(
        non_root_prefixes.unionByName(root_prefixes, allowMissingColumns=True).select(
            *_NODE,
            *_PARENT,
            "depth",
            "words",
            "conv_id",
            "weight",
            F.expr("n_words - words_so_far + words as words_onward"),
            (F.struct(_NODE) == F.col("whole")).alias("is_whole"),
        )
    )
    scratch.discard(sequence_turns)
    return prefixes
