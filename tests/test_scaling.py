"""Tests for scalability: column pruning, shuffle counts and data skew handling."""

import random
import re
import statistics

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import made_up
from tests.comparing import assert_rows_equal
from tillhouse.geo.places import ZIP, compute_zip_centres
from tillhouse.operators.joins import lookup
from tillhouse.operators.pairs import to_bidirectional_edges, find_cooccurring_pairs
from tillhouse.operators.rows import deduplicate_by_key
from tillhouse.plans import staging, star
from tillhouse.plans.marketplace import Marketplace
from tillhouse.reports.sales import daily_sales_trend
from tillhouse.session import DEFAULT_SPARK_CONF, build_session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return sorted(re.sub(r":\w+", "", schema) for schema in schemas)


def test_report_scans_only_required_columns(spark, tiny, plan_of):
    assert get_scanned_columns(plan_of(daily_sales_trend(spark, tiny))) == [
        "order_id,customer_id,order_status,order_purchase_timestamp",
        "order_id,product_id,seller_id,price",
        "product_id,product_category_name",
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_keeps_same_row_when_columns_are_pruned(spark, odd, step):
    raw_df = spark.read.parquet(f"{odd}/raw_orders.parquet")
    raw_df = raw_df.select(raw_df.columns[::step])
    pruned_df = staging.deduplicate_table(
        raw_df, "raw_orders", only=["order_approved_at"]
    )
    assert_rows_equal(
        pruned_df,
        staging.deduplicate_table(raw_df, "raw_orders")
        .select(pruned_df.columns)
        .collect(),
    )


def test_line_staging_avoids_shuffle_and_pushes_down_filters(spark, tiny, plan_of):
    plan = plan_of(Marketplace.open(spark, tiny).lines)
    assert "Exchange" not in operators(plan)
    assert "[IsNotNull(order_id), IsNotNull(product_id), IsNotNull(seller_id)]" in plan


def test_fact_plans_avoid_python_udfs_and_forced_broadcasts(
    spark, tiny, as_if_large, plan_of
):
    marketplace = Marketplace.open(spark, tiny)
    facts = (
        star.order_fact(
            marketplace.orders,
            marketplace.customers,
            marketplace.payment_summary,
            marketplace.review_summary,
        ),
        star.line_fact(
            marketplace.lines,
            marketplace.order_headers,
            marketplace.products,
            marketplace.sellers,
        ),
    )
    operator_names = {name for fact in facts for name in operators(plan_of(fact))}
    assert "Exchange" in operator_names
    assert not [
        name
        for name in operator_names
        if re.search("Python|Broadcast|Cartesian|Window", name)
    ]


def test_skewed_join_key_is_split_across_tasks(spark, as_if_large, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(0, 120_000, 1, 12).selectExpr(
        "IF(id % 2 = 0, 0, id) key", "md5(string(id))"
    )
    lookup_df = deduplicate_by_key(
        spark.range(120_000).selectExpr("id AS key", "-id AS value"), ["key"]
    )
    joined = (
        lookup(skewed_df, lookup_df, "key")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert len(joined) == 120_000
    assert joined.task.value_counts(normalize=True).max() < 0.15


def test_cluster_config_overrides_defaults(spark, configure):
    overrides = {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "10"}
    configure(overrides)
    assert {
        name: build_session().conf.get(name) for name in DEFAULT_SPARK_CONF
    } == DEFAULT_SPARK_CONF | overrides


def test_dropped_node_counts_add_no_shuffle(spark, plan_of):
    items_df = made_up.create_raw_df(
        spark, "raw_order_items", [("o", 1, "p"), ("o", 2, "q")]
    )
    edges_df = to_bidirectional_edges(
        find_cooccurring_pairs(items_df, "order_id", "product_id")
    ).drop("node_baskets")
    assert operators(plan_of(edges_df)).count("Exchange") == 2


def test_zip_centres_are_exact_for_skewed_prefixes(spark, as_if_large):
    rng = random.Random(7)
    points_by_prefix = {
        prefix: [(rng.randint(-9, 9) / 4, rng.uniform(-1, 1)) for _ in range(size)]
        for prefix, size in enumerate((1, 2, 9, 300, 301))
    }
    rows = [
        (prefix, *point)
        for prefix, points in points_by_prefix.items()
        for point in points + points[:3]
    ]
    expected = [
        (prefix, *map(statistics.median, zip(*points)))
        for prefix, points in points_by_prefix.items()
    ]
    df = spark.createDataFrame(rows, [ZIP, "lat", "lng"])
    assert_rows_equal(compute_zip_centres(df, few_points=20), expected)
