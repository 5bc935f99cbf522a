"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import expr, lit

from tests.comparing import query_duckdb, assert_rows_equal
from tillhouse.reports import estimates


@pytest.fixture(params=["medium", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(actual, expected, num_approx_columns):
    """Assert that the last `num_approx_columns` columns match within 4% and the rest exactly."""
    actual, expected = sorted(map(tuple, actual.collect())), sorted(expected)
    exact_columns = slice(-num_approx_columns)
    assert [row[exact_columns] for row in actual] == [
        row[exact_columns] for row in expected
    ]
    for row, expected_row in zip(actual, expected):
        assert row[-num_approx_columns:] == pytest.approx(
            expected_row[-num_approx_columns:], rel=0.04
        )


def test_estimates_are_invariant_to_duplicates_and_partitioning(spark):
    orders_df = spark.range(60_000).selectExpr(
        "id AS order_id", "string(id) AS customer_unique_id", "'AA' AS customer_state"
    )
    lines_df = orders_df.selectExpr(
        "order_id", "IF(order_id < 9000, 'a', 'b') AS category"
    )
    expected_df = estimates.build_buyer_cube(lines_df.coalesce(1), orders_df).drop(
        "line_count"
    )
    actual_df = estimates.build_buyer_cube(
        lines_df.union(lines_df).repartition(7), orders_df
    ).drop("line_count")
    assert_rows_equal(actual_df, expected_df.collect())


def test_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = query_duckdb(
        data_dir,
        """SELECT category, name, list_sort(list(value))
           FROM (UNPIVOT categorized_sales ON price_cents AS price, freight_cents AS freight_value)
           GROUP BY ALL""",
        uses="categorized_sales",
    )
    amounts_by_group = {
        (category, measure): values for category, measure, values in groups
    }
    actual = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert len(actual) == len(amounts_by_group) * len(estimates.PERCENTILES)
    for category, measure, percentile, count, cents in actual:
        values = amounts_by_group[category, measure]
        assert count == len(values)
        assert cents in values
        assert bisect_left(values, cents) <= (percentile / 100 + 0.001) * count + 1
        assert bisect_right(values, cents) >= (percentile / 100 - 0.001) * count - 1


def test_approx_best_sellers_stays_within_error_bounds(spark, data_dir):
    count_rows = query_duckdb(
        data_dir,
        """SELECT name, value, count(*)
           FROM (UNPIVOT order_items_clean ON seller_id AS seller, product_id AS product)
           GROUP BY ALL""",
        uses="order_items_clean",
    )
    exact_counts = {
        (dimension, member): line_count for dimension, member, line_count in count_rows
    }
    total = sum(exact_counts.values()) // 2
    actual = estimates.approx_best_sellers(spark, data_dir).collect()
    assert {key for key in exact_counts if exact_counts[key] >= 0.005 * total} <= {
        row[:2] for row in actual
    }
    for dimension, member, estimated_lines, total_lines in actual:
        assert exact_counts[dimension, member] >= 0.004 * total
        assert abs(estimated_lines - exact_counts[dimension, member]) <= 0.001 * total
        assert total_lines == total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    product_id = expr(
        "CASE WHEN id < 3000 THEN 'in' WHEN id < 5350 THEN 'out' ELSE string(id) END"
    )
    lines_df = spark.range(600_000).withColumns(
        {"seller_id": lit("only"), "product_id": product_id}
    )
    actual = {
        row.member: row.estimated_lines
        for row in estimates.find_heavy_hitters(lines_df).collect()
    }
    assert actual == {"only": 600_000, "in": pytest.approx(3000, abs=600)}
