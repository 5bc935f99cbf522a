"""Tests for exact top-k vector search against brute force."""

import math

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import create_df, with_conflicting_columns
from tillhouse.llm import vector_search
from tillhouse.llm.jobs import nearest_embeddings
from tillhouse.llm.vector_search import KdTree, TopKAccumulator, quantize, top_k
from tillhouse.statements import get_statement

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def test_nearest_embeddings_matches_sql(spark, medium):
    assert_matches_sql(
        nearest_embeddings(spark, medium), medium, get_statement("nearest_embeddings")
    )


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_top_k_matches_brute_force_with_many_shards_and_ties(
    spark, as_if_large, metric
):
    points = np.random.default_rng(1).integers(-4, 5, (900, 3))
    points[::3] = points[0]
    vectors_df = create_df(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    size_options = {"shard_size": 100, "leaf_size": 4, "block_size": 7}
    expected = []
    for query_id in range(0, len(points), 20):
        squared_distances = ((points - points[query_id]) ** 2).sum(axis=1)
        scores = (
            points @ points[query_id]
            if metric == "inner_product"
            else -squared_distances
        ).tolist()
        top_ids = sorted(
            set(range(len(points))) - {query_id}, key=lambda n: (-scores[n], n)
        )[:6]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]
    assert_rows_equal(
        top_k(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), 6, metric, **size_options
        ),
        expected,
    )


def test_kd_tree_prunes_most_leaves_in_low_dimensions(monkeypatch):
    points = np.random.default_rng(2).integers(0, 10**6, (4096, 2))
    tree = KdTree.build(np.arange(4096), points, 16)
    score_calls = []
    original_score_fn = vector_search._scores
    monkeypatch.setattr(
        vector_search,
        "_scores",
        lambda *args: score_calls.append(args) or original_score_fn(*args),
    )
    accumulator = TopKAccumulator(3, np.array([-(1 << 63)]))
    tree.search(points[5:6], "euclidean", accumulator, None)
    assert accumulator.hits[1, 0] == 5
    assert len(score_calls) < 8


def test_lower_bounds_propagate_across_search_rounds_and_large_scores_stay_exact(spark):
    # These scores are too large to distinguish in double precision.
    points = np.random.default_rng(3).integers(0, 9, (200, 2)) + (1 << 30)
    vectors_df = create_df(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    scores = (points @ points[0]).tolist()
    top_ids = sorted(range(1, len(points)), key=lambda n: (-scores[n], n))[:30]
    expected = [(0, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    assert_rows_equal(
        top_k(vectors_df, vectors_df.filter("vec_id = 0"), 30, shard_size=4), expected
    )


def test_top_k_skips_invalid_vectors_and_handles_edge_cases(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    valid_rows = [
        (0, [1.0, 1.0]),
        (1, [-0.0001]),
        (2, []),
        (3, [0.5, 0.5]),
        (3, [0.5, 0.5]),
        (3, [2.0]),
    ]
    vectors_df = create_df(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    vectors_df = with_conflicting_columns(
        vectors_df.withColumn("vector", quantize("embedding"))
    )
    actual_df = top_k(vectors_df, vectors_df.filter("vec_id IN (0, 5, 6, 7)"))
    assert_rows_equal(actual_df, [(0, 1, 3, 1024**2), (0, 2, 2, 0), (0, 3, 1, -1024)])


def test_top_k_raises_if_scores_could_overflow(spark):
    vectors_df = create_df(spark, [(1, [1 << 32])], VECTOR_SCHEMA)
    with pytest.raises(ValueError, match="overflow"):
        top_k(vectors_df, vectors_df)


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    single_row_df = create_df(spark, [(1, [1])], VECTOR_SCHEMA)
    assert (
        top_k(empty_df, single_row_df).collect()
        == top_k(single_row_df, empty_df).collect()
        == []
    )
