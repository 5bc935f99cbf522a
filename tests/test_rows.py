"""Test row operators and running aggregates against pure Python and Spark window functions."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from tests.comparing import assert_rows_equal
from tillhouse.operators import rows, running
from tillhouse.operators.joins import lookup


@pytest.mark.parametrize("key", ["1037.0D", "1037.00BD", "1037"])
def test_lookup_matches_join_keys_across_numeric_types(spark, key):
    source_df = spark.sql("SELECT 1037L AS k")
    lookup_df = spark.sql(f"SELECT {key} AS k, 'found' AS v")
    assert_rows_equal(lookup(source_df, lookup_df, "k"), [(1037, "found")])


def test_lookup_rejects_mixed_string_and_numeric_join_keys(spark):
    with pytest.raises(TypeError, match="bigint on one side and string on the other"):
        lookup(spark.sql("SELECT 1037L AS k"), spark.sql("SELECT '01037' AS k"), "k")


def test_drops_null_and_nan_keys_but_keeps_empty_strings(spark):
    data = [("a", 1.0), ("", 0.0), (None, 1.0), ("b", math.nan), ("c", None)]
    df = spark.createDataFrame(data, "k string, n double")
    assert_rows_equal(rows.drop_null_keys(df, ["k", "n"]), data[:2])


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplicate_keeps_entire_min_row_with_nan_after_numbers_and_nulls_last(
    spark, partitions
):
    expected = [(1.0, "a", 9), (math.nan, "b", 1), (None, "c", 2), (0.0, None, 1)]
    duplicates = [
        (2.0, "a", 3),
        (1.0, "a", None),
        (math.nan, "a", 0),
        (None, "b", 0),
        (5.0, None, 0),
    ]
    df = spark.createDataFrame(duplicates + expected, "`x.y` double, k string, z int")
    assert_rows_equal(
        rows.deduplicate_by_key(df.repartition(partitions), ["k"]), expected
    )


def test_deduplicate_applies_custom_ordering_first(spark):
    df = spark.createDataFrame(
        [("k", "a", 1), ("k", "c", 2), ("k", "b", 2)], ["k", "x", "n"]
    )
    assert_rows_equal(rows.deduplicate_by_key(df, ["k"], [-col("n")]), [("k", "b", 2)])


def test_flattens_arrays_to_comma_separated_strings(spark):
    df = spark.createDataFrame([([1, None, 2],), ([],), (None,)], "numbers array<int>")
    assert_rows_equal(rows.flatten_arrays(df), [("1,2",), ("",), ("",)])


def test_append_by_name_merges_schemas_without_data_loss(spark):
    existing_df = spark.createDataFrame(
        [(1, 2, "old")], "amount int, count int, only_old string"
    )
    new_df = spark.createDataFrame(
        [("3x", 0.5, "new")], ["count", "amount", "only_new"]
    )
    expected = [(1.0, "2", "old", None), (0.5, "3x", None, "new")]
    assert_rows_equal(rows.append_by_name(existing_df, new_df), expected)


def test_repeat_rows_numbers_copies_consecutively_across_chunks(spark):
    df = spark.createDataFrame([(0,), (-1,), (None,), (3,), (10,)], "n int")
    expected = [(n, copy) for n in (3, 10) for copy in range(1, n + 1)]
    assert_rows_equal(rows.repeat_rows(df, "n", "copy", run_length=3), expected)


@pytest.fixture
def skewed(spark):
    choice = random.Random(3).choice
    keys = ["hot"] * 6 + [None, None, "a", "b", "z"]
    data = [
        (choice(keys), position, choice([None, -4, 0, 1, 1, 7, position]))
        for position in range(600)
    ]
    return spark.createDataFrame(
        [*data, ("single", 0, 5)], "key string, place int, n bigint"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, as_if_large, keys):
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(desc("place"), "key").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum("n").over(preceding_window)),
        F.max("n").over(preceding_window),
        F.min("n").over(preceding_window),
        F.sum("n").over(group_window),
    )
    aggregated = running.group_and_order(skewed, keys, [desc("place"), "key"]).add(
        total=running.sum_before("n"),
        greatest=running.max_before("n"),
        least=running.min_before("n"),
        whole=running.group_sum("n"),
    )
    assert_rows_equal(aggregated.rows, expected_df.collect())


def test_hot_key_is_split_into_balanced_slices(skewed, as_if_large):
    sliced_df = running.group_and_order(skewed, ["key"], ["place"]).sliced
    sizes = [
        size
        for _, size in sliced_df.filter("key = 'hot'")
        .groupBy("_slice")
        .count()
        .collect()
    ]
    assert len(sizes) >= 4
    assert max(sizes) < sum(sizes) / 3


def test_order_statistics_match_exact_percentiles(skewed, as_if_large):
    groups = {}
    for key, _, n in skewed.filter("n IS NOT NULL").orderBy("n").collect():
        groups.setdefault(key, []).append(n)
    percentiles = (1, 25, 50, 90, 100)
    expected = [
        (
            key,
            len(values),
            sum(values) / len(values),
            *(values[math.ceil(len(values) * p / 100) - 1] for p in percentiles),
        )
        for key, values in groups.items()
    ]
    ranks = {
        f"p{percentile}": running.percentile_rank(percentile)
        for percentile in percentiles
    }
    assert_rows_equal(
        running.compute_order_statistics(skewed, ["key"], "n", ranks), expected
    )
