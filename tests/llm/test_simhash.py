"""Tests for SimHash and near-duplicate search against brute force, using synthetic texts."""

import random
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    create_df,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillhouse.llm import pigeonhole
from tillhouse.llm.jobs import near_copy_components
from tillhouse.llm.pigeonhole import (
    optimise_thresholds,
    partition_correlated_bits,
    find_near_duplicate_edges,
)
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    group_near_duplicates,
)


def reference_simhash(text):
    words = text.encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def is_within_hamming_distance(left, right, distance):
    return ((left ^ right) % (1 << 64)).bit_count() <= distance


def generate_clustered_fingerprints():
    rng, fingerprints = random.Random(1), set()
    for cluster_size in [400, *[5] * 60]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 3))
            )
            fingerprints.add((centre ^ flip_mask) - (1 << 63))
    return fingerprints


def assert_components_match_brute_force(spark, fingerprints, distance, skew_threshold):
    edges = find_near_duplicate_edges(
        create_df(spark, zip(fingerprints), "fingerprint long"),
        distance,
        skew_threshold,
    ).collect()
    expected_edges = [
        pair
        for pair in product(fingerprints, fingerprints)
        if is_within_hamming_distance(*pair, distance)
    ]
    assert all(is_within_hamming_distance(*edge, distance) for edge in edges)
    assert brute_force_components(fingerprints, edges) == brute_force_components(
        fingerprints, expected_edges
    )


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "É b", "a\x0bB\xa0c d e", "a b c d", "w " * 70_000],
    ids=len,
)
def test_simhash_sets_each_bit_by_strict_majority(text):
    assert compute_simhash(text.encode()) % (1 << 64) == reference_simhash(text)


def test_near_copy_components_matches_brute_force(spark, tiny):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_parquet_rows(tiny, "documents")
    }
    edges = [
        (a, b)
        for a, b in product(fingerprints, fingerprints)
        if is_within_hamming_distance(fingerprints[a], fingerprints[b], 2)
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_components(fingerprints, edges).items()
    ]
    assert_rows_equal(near_copy_components(spark, tiny), expected)


@pytest.mark.parametrize(
    ("distance", "crowd"), [(0, None), (2, None), (2, 0), (2, 10**6), (3, 60)]
)
def test_edges_yield_same_components_as_brute_force(
    spark, as_if_large, distance, crowd
):
    assert_components_match_brute_force(
        spark, generate_clustered_fingerprints(), distance, crowd
    )


def test_large_inputs_use_wider_bit_partitions_with_same_components(spark, monkeypatch):
    assert (
        min(
            (1, 2, 3),
            key=lambda num_parts: pigeonhole._estimate_uniform_cost(
                10**10, num_parts, 2
            ),
        )
        == 2
    )
    monkeypatch.setattr(
        pigeonhole, "_bit_counts", lambda _: (10**10, np.zeros((64, 64)))
    )
    assert_components_match_brute_force(
        spark, generate_clustered_fingerprints(), 2, None
    )


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = (
        np.random.default_rng(1)
        .integers(0, 50, (200, 3, 4))
        .cumsum(axis=2)
        .astype(float)
    )
    allocations = [
        allocation for allocation in product(range(4), repeat=3) if sum(allocation) == 3
    ]
    for cost_matrix, thresholds, cost in zip(costs, *optimise_thresholds(costs)):
        assert thresholds.sum() == 0
        assert cost_matrix[range(3), thresholds + 1].sum() == cost
        assert (
            min(cost_matrix[range(3), allocation].sum() for allocation in allocations)
            == cost
        )


def test_correlated_bits_are_assigned_to_same_partition():
    bits = np.tile(np.random.default_rng(1).integers(0, 2, (500, 2)), 32)
    masks = {
        mask % (1 << 64) for mask in partition_correlated_bits(500, bits.T @ bits, 2)
    }
    assert masks == {0x5555555555555555, 0xAAAAAAAAAAAAAAAA}


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    short_text = generate_text(2, 50)
    rows = [
        (3, None),
        (2, ""),
        (None, " "),
        (5, long_text),
        (4, long_text.upper() + " x"),
        (4, short_text),
    ]
    rows += [(4, short_text), (4, short_text, "en"), (None, "only unnamed")]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    expected = [(3, 2), (2, 2), (None, 2), (5, 4), *[(4, 4)] * 4, (None, None)]
    assert_rows_equal(group_near_duplicates(docs_df).drop("fingerprint"), expected)
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert_rows_equal(
        [row[:2] for row in deduplicated_rows], [rows[1], rows[4], rows[5], rows[-1]]
    )
    assert_extra_columns_preserved(deduplicated_rows, but=[])


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_df(spark, [])).collect() == []
