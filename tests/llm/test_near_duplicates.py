"""Tests for the MinHash join and SimHash clustering against brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelcast.llm import block_tables, minhash
from reelcast.llm.block_tables import BlockTables, find_hamming_components
from reelcast.llm.linking import SimilarityCriterion, link_classes
from reelcast.llm.minhash import (
    Banding,
    JaccardCriterion,
    drop_near_duplicates,
    jaccard_classes,
)
from reelcast.llm.simhash import (
    HammingMetric,
    fingerprint,
    cluster_by_hamming_distance,
    likeness,
    compute_simhashes,
)
from reelcast.runtime import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    with_edge_case_rows,
)


def make_corpus() -> list[tuple]:
    rng = random.Random(0)
    texts = [prose(rng, size) for size in (150, 150, 150, 5, 4, 20_000)]
    texts += [
        apply_random_edits(rng, texts[5], 200),
        texts[4].replace(" ", "\n"),
        *[texts[1]] * 40,
    ]
    texts += [apply_random_edits(rng, texts[0], rng.randrange(1, 5)) for _ in range(60)]
    revision = prose(rng, 200)
    texts += [revision := apply_random_edits(rng, revision, 3) for _ in range(12)]
    # The first pair shares 8 of 10 shingles, exactly meeting the threshold; the second shares 7 of 9, just below it.
    texts += ["a b c d e f g h i j k l m n", "a b c d e f g h i j k l"]
    texts += ["A B C D E F G H I J K L M", "A B C D E F G H I J K"]
    return with_edge_case_rows(texts)


@pytest.mark.parametrize(
    ("block_nodes", "count_links"), [(400, True), (7, True), (2, False)]
)
def test_links_and_clusters_match_brute_force(spark, block_nodes, count_links):
    ids, texts = zip(*(rows := make_corpus()))
    shingle_sets = [brute_force.shingles(text) for text in texts]
    expected = brute_force.find_connected_components(
        ids, shingle_sets, lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    )
    actual = jaccard_classes(
        with_conflicting_columns(documents(spark, rows)),
        block_nodes=block_nodes,
        count_links=count_links,
    )
    assert_same_rows(
        actual.drop("key", "class_key"),
        expected if count_links else [row[:2] for row in expected],
    )


def test_dense_cluster_links_are_counted_without_all_pairs_comparison(
    spark, monkeypatch
):
    n_comparisons = spark.sparkContext.accumulator(0)

    class CountingCriterion(JaccardCriterion):
        def links(self, contents, left_indices, right_indices):
            n_comparisons.add(len(left_indices))
            return super().links(contents, left_indices, right_indices)

    monkeypatch.setattr(
        minhash,
        "link_classes",
        lambda *args: link_classes(*args[:2], CountingCriterion(5, 0.8), *args[3:]),
    )
    rng = random.Random(0)
    text = prose(rng, 150)
    texts = [
        apply_random_edits(rng, text, n_edits)
        for n_edits in [1] * 400 + [0, 0, 2, 2, 3, 3, 5]
    ]
    shingle_sets = [brute_force.shingles(text) for text in texts]
    expected = brute_force.find_connected_components(
        range(len(texts)), shingle_sets, lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    )
    actual = jaccard_classes(documents(spark, list(enumerate(texts))), block_nodes=50)
    assert_same_rows(actual.drop("key", "class_key"), expected)
    assert 0 < n_comparisons.value <= 5 * len(texts)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_central_texts_are_pairwise_linked(threshold):
    rng = random.Random(0)
    criterion = JaccardCriterion(5, threshold)
    words = prose(rng, 300).split()
    variants = [
        " ".join([*words[rng.randrange(15) :], prose(rng, rng.randrange(15))])
        for _ in range(300)
    ]
    assert_central_items_linked(
        criterion,
        [
            apply_random_edits(rng, text, rng.randrange(15)).encode()
            for text in variants
        ],
    )


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_central_fingerprints_are_pairwise_linked(radius):
    rng = random.Random(0)
    centre = rng.getrandbits(128)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(128), rng.randrange(7)))
        for _ in range(300)
    ]
    assert_central_items_linked(
        HammingMetric(radius), [(centre ^ mask).to_bytes(16) for mask in flip_masks]
    )


def assert_central_items_linked(
    criterion: SimilarityCriterion, contents: list[bytes]
) -> None:
    central = np.flatnonzero(criterion.central(contents, criterion.centre(contents)))
    assert 1 < len(central) < len(contents)
    assert criterion.links(
        contents, np.repeat(central, len(central)), np.tile(central, len(central))
    ).all()


def test_unrelated_texts_are_not_central():
    criterion = JaccardCriterion(5, 0.8)
    texts = [b"", b"one", b"a b c d e f"]
    assert not criterion.central(texts, criterion.centre(texts)).any()


def test_deduplication_keeps_one_row_per_cluster(spark):
    rng = random.Random(0)
    text = prose(rng, 200)
    other_text = prose(rng, 200)
    rows = [
        (5, text),
        (3, near_duplicate := apply_random_edits(rng, text, 1)),
        (3, near_duplicate),
        (None, text),
        (5, other_text),
        (None, "alone"),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, [*rows, (8, None), (9, "")]))
    )
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(3, near_duplicate), (5, other_text), (None, "alone"), (8, None)],
    )
    assert_extra_columns_preserved(deduplicated)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_banding_meets_target_recall_without_extra_bands(threshold):
    bands, rows = Banding.choose(threshold, 0.999)
    assert (
        Banding(bands - 1, rows).recall(threshold)
        < 0.999
        <= Banding(bands, rows).recall(threshold)
    )
    assert Banding(160 // (rows + 1), rows + 1).recall(threshold) < 0.999


def hamming_distance(left: str | None, right: str | None) -> int:
    return (int(left or "0", 16) ^ int(right or "0", 16)).bit_count()


def test_hamming_distance_grows_with_text_difference():
    rng, distances = random.Random(0), []
    for text in (prose(rng, 300) for _ in range(30)):
        variants = [
            text.replace(" ", "\n"),
            apply_random_edits(rng, text, 1),
            apply_random_edits(rng, text, 60),
            prose(rng, 300),
        ]
        base_hash, *variant_hashes = compute_simhashes(
            [doc.encode() for doc in (text, *variants)]
        )
        distances.append(
            [
                hamming_distance(base_hash, variant_hash)
                for variant_hash in variant_hashes
            ]
        )
    reformatted, lightly_edited, heavily_edited, unrelated = np.mean(distances, axis=0)
    assert reformatted == 0 < lightly_edited < 6 < heavily_edited < unrelated - 10


def test_fingerprint_depends_only_on_text(spark):
    rows = make_corpus()
    fingerprints = fingerprint(with_conflicting_columns(documents(spark, rows)))
    expected = [(doc_id, brute_force.simhash(text)) for doc_id, text in rows]
    actual = fingerprints.select(
        "doc_id", "fingerprint", likeness("fingerprint", F.lit("f" * 32))
    )
    assert_same_rows(
        actual,
        [
            (doc_id, simhash, 1 - hamming_distance(simhash, "f" * 32) / 128)
            for doc_id, simhash in expected
        ],
    )
    assert (None, "0" * 32) in expected
    assert_extra_columns_preserved(fingerprints, "fingerprint")


@pytest.mark.parametrize(
    ("radius", "key_blocks", "block_nodes"), [(6, 2, 400), (4, 3, 9)]
)
def test_block_tables_find_every_pair_within_radius(
    spark, radius, key_blocks, block_nodes
):
    rng = random.Random(0)
    centres = [0, *(rng.getrandbits(128) for _ in range(3))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(128), rng.randrange(9)))
        for _ in range(300)
    ]
    rows = [
        (doc_id, f"{rng.choice(centres) ^ mask:032x}")
        for doc_id, mask in enumerate(flip_masks)
    ]
    rows += [rows[0], (None, rows[1][1]), (300, None)]
    fingerprints = create_local_dataframe(spark, rows, "doc_id long, digits string")
    fingerprints = with_conflicting_columns(fingerprints).withColumn(
        "fingerprint", fingerprints.digits
    )
    actual = cluster_by_hamming_distance(fingerprints, radius, key_blocks, block_nodes)
    expected = brute_force.find_connected_components(
        *zip(*rows), lambda a, b: hamming_distance(a, b) <= radius
    )
    assert_same_rows(actual.select("doc_id", "class_id", "n_links"), expected)
    assert_extra_columns_preserved(actual, "fingerprint", "class_id", "n_links")


def test_default_radius_links_near_duplicates_but_not_unrelated_texts(spark):
    rng = random.Random(0)
    texts = [prose(rng, 200) for _ in range(200)]
    near_duplicates = [apply_random_edits(rng, text, 4) for text in texts]
    shingle_pairs = [
        (brute_force.shingles(text), brute_force.shingles(duplicate))
        for text, duplicate in zip(texts, near_duplicates)
    ]
    assert all(0.8 <= len(a & b) / len(a | b) < 0.92 for a, b in shingle_pairs)
    actual = cluster_by_hamming_distance(
        fingerprint(documents(spark, list(enumerate(texts + near_duplicates))))
    ).collect()
    assert all(row.class_id % 200 == row.doc_id % 200 for row in actual)
    assert np.mean([row.n_links for row in actual]) >= 0.9


@pytest.mark.parametrize("shelf_rows", [block_tables.SHELF_ROWS, 1])
def test_pairs_colliding_in_only_one_table_are_linked(spark, monkeypatch, shelf_rows):
    monkeypatch.setattr(block_tables, "SHELF_ROWS", shelf_rows)
    rng, fingerprints = random.Random(0), []
    for simhash in (rng.getrandbits(128) for _ in range(60)):
        flipped_bits = [
            128 * block // 18 + rng.randrange(6) for block in rng.sample(range(18), 16)
        ]
        fingerprints += [
            simhash,
            simhash
            ^ sum(
                1 << bit
                for bit in flipped_bits + [flipped_bits[0] + 1] * rng.randrange(2)
            ),
        ]
    rows = [(doc_id, f"{simhash:032x}") for doc_id, simhash in enumerate(fingerprints)]
    actual = cluster_by_hamming_distance(
        create_local_dataframe(spark, rows, "doc_id long, fingerprint string"),
        key_blocks=2,
    )
    expected = brute_force.find_connected_components(
        *zip(*rows), lambda a, b: hamming_distance(a, b) <= 16
    )
    assert_same_rows(actual.select("doc_id", "class_id", "n_links"), expected)


def test_comparisons_per_fingerprint_stay_bounded_as_input_grows():
    def estimate_comparisons_per_row(n_rows: int) -> float:
        tables = BlockTables.for_size(n_rows, 16)
        masks = [mask for lead in tables.leads() for mask in tables.masks(lead)]
        fingerprints = np.random.default_rng(0).integers(
            0, 2**64, (n_rows, 2), np.uint64
        )
        sampled_masks = masks[:: len(masks) // 6]
        return (
            find_hamming_components(fingerprints, sampled_masks, 16)[1]
            / n_rows
            * len(masks)
            / len(sampled_masks)
        )

    assert (
        estimate_comparisons_per_row(1_000_000)
        < 2 * estimate_comparisons_per_row(100_000)
        < 1500
    )


def test_dense_cluster_is_connected_without_all_pairs_comparison():
    rng = np.random.default_rng(0)
    tables = BlockTables(16, 2, 1)
    fingerprints = np.packbits(rng.random((20_000, 128)) < 0.04, axis=1).view(np.uint64)
    roots, n_comparisons = find_hamming_components(
        fingerprints, tables.masks((0,)) + tables.masks((1,)), 16
    )
    assert np.bincount(roots).max() > 0.9 * len(
        fingerprints
    ) and n_comparisons < 100 * len(fingerprints)
