"""Tests for nearest-neighbour search against brute force, using synthetic items."""

import random

from pyspark.sql.functions import expr, lit

from tests.comparing import assert_rows_equal
from tillhouse.operators import alike
from tillhouse.operators.alike import find_nearest_neighbours

MEASURES = ["a", "b", "c"]


def brute_force_similar_items(items, k):
    items = [
        row
        for row in items
        if row[1] and all((measure or 0) > 0 for measure in row[2:])
    ]
    for item_id, group, *measures in items:
        ratios = [
            (
                max(max(pair) / min(pair) for pair in zip(measures, other_measures)),
                other_id,
            )
            for other_id, other_group, *other_measures in items
            if other_group == group and other_id != item_id
        ]
        for rank, (ratio, other_id) in enumerate(sorted(ratios)[:k], 1):
            yield item_id, rank, other_id, ratio


def test_matches_brute_force_with_ties_dense_clusters_outliers_and_small_groups(
    spark, as_if_large
):
    randint = random.Random(5).randint
    rows = [("big", randint(1, 6), randint(1, 6), randint(1, 6)) for _ in range(300)]
    rows += [("big", 2_000_000_000 + randint(0, 200), 7, 7) for _ in range(60)]
    rows += [
        ("big", 2 ** randint(0, 30), randint(1, 999), randint(1, 99))
        for _ in range(200)
    ]
    rows += [("big", 50, 50, 50)] * 40 + [("few", 1, 1, 1), ("few", 9, 10**9, 1)]
    rows += [
        ("alone", 1, 1, 1),
        (None, 1, 1, 1),
        ("big", None, 1, 1),
        ("big", 0, 1, -1),
    ]
    items = [(f"i{i}", *row) for i, row in enumerate(rows)]
    items_df = spark.createDataFrame(
        items, "name string, shelf string, a int, b int, c int"
    )
    actual_df = find_nearest_neighbours(items_df, "name", "shelf", MEASURES, 5)
    assert_rows_equal(actual_df, brute_force_similar_items(items, 5), tolerance=0)


def test_candidate_pair_count_is_bounded_for_large_group(spark, monkeypatch):
    original_candidates_fn = alike._within_reach
    candidate_counts = []

    def spy_on_candidates(*args):
        pairs_df = original_candidates_fn(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(alike, "_within_reach", spy_on_candidates)
    measure_columns = {
        m: expr(f"IF(id % 3 = 0, 9, pmod(hash(id, '{m}'), 999) + 1)") for m in MEASURES
    }
    items_df = spark.range(30_000).withColumns({"shelf": lit("all"), **measure_columns})
    assert (
        find_nearest_neighbours(items_df, "id", "shelf", MEASURES, 5).count()
        == 5 * 30_000
    )
    assert candidate_counts[0] < 30 * 30_000
