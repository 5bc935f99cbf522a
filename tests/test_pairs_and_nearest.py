"""Test the co-occurrence and nearest-neighbour operators against brute-force implementations."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_rows_equal
from tillhouse.operators import pairs
from tillhouse.operators.nearest import find_nearest_sites
from tillhouse.operators.pairs import pairs_within, find_cooccurring_pairs


def brute_force_pairs(baskets):
    item_counts = Counter(item for items in baskets for item in set(items))
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(set(items)), 2)
    )
    return [
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
        if n > 1
    ]


def create_basket_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return spark.createDataFrame(rows, "basket int, item int")


@pytest.mark.parametrize("small_basket", [2, 256])
def test_pairs_are_exact_with_and_without_oversized_baskets(
    spark, as_if_large, small_basket
):
    rng = random.Random(5)
    baskets = [rng.choices(range(90), k=rng.randint(1, 6)) for _ in range(120)]
    baskets += [rng.sample(range(150), size) for size in (40, 70, 70, 120)]
    baskets += [list(range(60))] * 2
    result_df = find_cooccurring_pairs(
        create_basket_df(spark, baskets), "basket", "item", small_basket
    )
    assert_rows_equal(result_df, brute_force_pairs(baskets))


def test_single_basket_items_are_pruned_before_pairing(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        pairs, "pairs_within", lambda df, _: captured_dfs.append(df) or pairs_within(df)
    )
    baskets = [[-2, -1, *range(start, start + 250)] for start in range(0, 50_000, 250)]
    result_df = find_cooccurring_pairs(
        create_basket_df(spark, baskets), "basket", "item"
    )
    assert_rows_equal(result_df, [(-2, -1, 200, 200, 200, 200)])
    assert pairs_within(*captured_dfs).count() == 200


def test_pairs_of_one_basket_are_spread_across_partitions(spark):
    partition_counts_df = (
        pairs_within(create_basket_df(spark, [range(2000)]))
        .groupBy(spark_partition_id())
        .count()
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == math.comb(2000, 2)
    assert max(counts) < sum(counts) / 3


def test_very_large_baskets_avoid_pair_explosion(spark):
    # Generating all pairs for either large basket would produce 20 billion rows.
    size = 200_000
    first_df = spark.range(size).selectExpr("-1L AS basket", "id AS item")
    second_df = spark.range(size - 3, 2 * size).selectExpr(
        "-2L AS basket", "id AS item"
    )
    small_baskets_df = spark.range(2 * size).selectExpr(
        "greatest(id, 1) AS basket", "id AS item"
    )
    result_df = find_cooccurring_pairs(
        first_df.union(second_df).union(small_baskets_df), "basket", "item"
    )
    expected = [(0, 1), *combinations(range(size - 3, size), 2)]
    assert_rows_equal(
        result_df.select("item_a", "item_b", "baskets_both"),
        [(*p, 2) for p in expected],
    )


def test_large_overlap_of_oversized_baskets_yields_all_pairs(spark):
    baskets = [list(range(800)), list(range(500, 1300)), [0, 1, 500, 501, 1299]]
    result_df = find_cooccurring_pairs(
        create_basket_df(spark, baskets), "basket", "item"
    )
    assert_rows_equal(result_df, brute_force_pairs(baskets))


def test_similar_oversized_baskets_do_not_generate_pairs_per_overlap(spark):
    # The overlaps contain 300 million pairs, 60 times as many as the baskets themselves.
    baskets = [list(range(300))] * 120 + [list(range(299, 600))]
    result_df = find_cooccurring_pairs(
        create_basket_df(spark, baskets), "basket", "item"
    )
    assert_rows_equal(result_df, brute_force_pairs(baskets))


def reference_haversine_km(a, b):
    (lat_a, lng_a), (lat_b, lng_b) = (map(math.radians, point) for point in (a, b))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
    )


@pytest.mark.parametrize("sites_per_cell", [2, 64])
def test_nearest_sites_are_exact_in_dense_sparse_and_boundary_regions(
    spark, sites_per_cell
):
    rng = random.Random(8)

    def sample_coords(lat, lng, spread, count):
        offsets = ((rng.uniform(-1, 1), rng.uniform(-1, 1)) for _ in range(count))
        return [
            (lat + d_lat * spread, lng + d_lng * spread) for d_lat, d_lng in offsets
        ]

    site_coords = (
        sample_coords(-21, -45, 1.5, 250)
        + sample_coords(-21, -45, 0.02, 120)
        + sample_coords(0, 0, 80, 20)
    )
    site_coords += [
        (5.0, 179.99),
        (5.0, -179.0),
        (89.9, 10.0),
        (-90.0, 180.0),
        *site_coords[:30],
    ]
    point_coords = (
        sample_coords(-21, -45, 2.5, 120)
        + sample_coords(0, 0, 89, 30)
        + site_coords[:5]
    )
    point_coords += [(5.0, -179.99), (89.95, -170.0), (21.0, 135.0)]

    expected = []
    for point_id, point in enumerate(point_coords):
        distances = [
            (reference_haversine_km(point, site), site_id)
            for site_id, site in enumerate(site_coords)
        ]
        distance, site_id = min(distances)
        expected.append(
            (point_id, site_id, distance, sum(km <= 50 for km, _ in distances))
        )
    points_df, sites_df = (
        spark.createDataFrame(
            [(n, *coord) for n, coord in enumerate(coords)], [id_col, "lat", "lng"]
        )
        for id_col, coords in (("point", point_coords), ("site", site_coords))
    )
    assert_rows_equal(
        find_nearest_sites(points_df, sites_df, 50, sites_per_cell),
        expected,
        tolerance=1e-7,
    )


def test_points_are_preserved_when_there_are_no_sites(spark):
    points_df = spark.createDataFrame([(1, 10.0, 20.0)], ["point", "lat", "lng"])
    sites_df = spark.createDataFrame([], "site string, lat double, lng double")
    assert_rows_equal(find_nearest_sites(points_df, sites_df, 50), [(1, None, None, 0)])
