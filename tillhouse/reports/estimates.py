"""Approximate dashboard metrics from sketches, whose size is bounded regardless of data volume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    to_date,
    xxhash64,
)

from tillhouse.functions.columns import coalesce_unknown
from tillhouse.functions.times import PURCHASED_AT
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_null_keys
from tillhouse.operators.running import MergeableAggregate, group_and_order
from tillhouse.plans.marketplace import Marketplace
from tillhouse.reports.buyers import PERSON_ID_COL
from tillhouse.reports.sales import add_rollup_rows
from tillhouse.scratch import resolve_output_path
from tillhouse.sources.parquet import replace_table

# A buyer Theta sketch keeps the 2**13 smallest hashes. It is exact up to that many buyers and has
# a 1.1% standard error beyond that. The estimate does not depend on input order.
SKETCH_LG_NOM_ENTRIES = 13

PERCENTILES = (25, 50, 75, 90, 99)
# Approximate percentiles have a relative rank error of at most 1/2000.
RANK_ACCURACY = 2000

# With this many counters, the error in a line count is below 0.03% of all lines.
TRACKED_MEMBERS = 10_000
# Task sketches are first merged in this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def build_buyer_cube(
    categorized_sales: DataFrame, customer_orders: DataFrame
) -> DataFrame:
    """Compute exact line counts and approximate distinct buyers per category and state.

    Rollup totals are estimated by merging the sketches of the underlying cells.
    """
    orders = drop_null_keys(customer_orders, [PERSON_ID_COL])
    cells = (
        lookup(categorized_sales, orders, "order_id", "inner")
        .groupBy("category", coalesce_unknown("customer_state").alias("customer_state"))
        .agg(
            count("*").alias("line_count"),
            _sketch_buyers(),
            lit(0).alias("total_level"),
        )
    )
    return (
        add_rollup_rows(add_rollup_rows(cells, "category", 2), "customer_state", 1)
        .groupBy("total_level", "category", "customer_state")
        .agg(
            F.sum("line_count").alias("line_count"),
            _estimate_distinct_count(_merge_sketches("sketch")).alias("buyers"),
        )
    )


def daily_buyer_sketches(person_orders: DataFrame) -> DataFrame:
    """Return the order count and a buyer sketch for each purchase date."""
    by_day = person_orders.groupBy(to_date(PURCHASED_AT).alias("purchase_date"))
    return by_day.agg(count("*").alias("order_count"), _sketch_buyers())


def estimate_rolling_buyers(daily: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate rolling and cumulative distinct buyers using only the daily sketches."""
    day = col("purchase_date")
    window_end = explode(sequence(day, date_add(day, window_days - 1))).alias(
        "purchase_date"
    )
    rolling_col = f"buyers_{window_days}d"
    rolling = daily.select(window_end, "sketch").groupBy(day)
    rolling = rolling.agg(
        _estimate_distinct_count(_merge_sketches("sketch")).alias(rolling_col)
    )
    cumulative = (
        group_and_order(daily, [], [day])
        .add(earlier=MergeableAggregate("sketch", _merge_sketches, _merge_sketch_pair))
        .rows
    )
    buyers_to_date = _estimate_distinct_count(
        _merge_sketch_pair(col("earlier"), col("sketch"))
    ).alias("buyers_to_date")
    joined = cumulative.select(day, "order_count", buyers_to_date).join(
        rolling, "purchase_date"
    )
    return joined.select(day, "order_count", rolling_col, "buyers_to_date")


def estimate_amount_percentiles(categorized_sales: DataFrame) -> DataFrame:
    """Estimate price and freight percentiles per category. Each result is an observed value."""
    amounts = categorized_sales.selectExpr(
        "category",
        "stack(2, 'price', price_cents, 'freight_value', freight_cents) AS (measure, amount)",
    )
    quantiles = [percent / 100 for percent in PERCENTILES]
    summaries = amounts.groupBy("category", "measure").agg(
        count("amount").alias("value_count"),
        percentile_approx("amount", quantiles, RANK_ACCURACY).alias("amounts"),
    )
    percentile_map = map_from_arrays(lit(list(PERCENTILES)), "amounts")
    exploded = summaries.select(
        "*", explode(percentile_map).alias("percent", "value_cents")
    )
    return exploded.select(
        "category", "measure", "percent", "value_count", "value_cents"
    )


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the sellers and products estimated to have at least `min_share` of all order lines."""
    members = lines.selectExpr(
        "stack(2, 'seller', seller_id, 'product', product_id) AS (kind, member)",
    ).withColumn("merge_group", pmod(spark_partition_id(), MERGE_GROUPS))
    partial_sketches = members.groupBy("kind", "merge_group").agg(
        expr(f"approx_top_k_accumulate(member, {TRACKED_MEMBERS}) AS sketch"),
        count("*").alias("lines"),
    )
    merged = partial_sketches.groupBy("kind").agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_MEMBERS}) AS sketch"),
        F.sum("lines").alias("total_lines"),
    )
    # At most 1 / min_share members can reach the threshold, so this k includes all of them.
    top_k = expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})")
    candidates = merged.select(
        "kind", inline(top_k).alias("member", "estimated_lines"), "total_lines"
    )
    return candidates.filter(col("estimated_lines") >= min_share * col("total_lines"))


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category and customer state, with rollups over each.

    `total_level` is a bitmask: 2 is set when the category is 'all', and 1 when the state is 'all'.
    """
    marketplace = Marketplace.open(spark, data_dir)
    orders = lookup(
        marketplace.order_customer_ids, marketplace.accounts, "customer_id", "inner"
    )
    return build_buyer_cube(marketplace.with_category(marketplace.lines), orders)


def approx_rolling_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily buyer sketches and use them to estimate 30-day and cumulative distinct buyers."""
    daily = daily_buyer_sketches(Marketplace.open(spark, data_dir).person_orders)
    path = resolve_output_path(spark, output_dir, "daily_buyer_sketches")
    return estimate_rolling_buyers(replace_table(daily, path))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price and freight percentiles of each category, in cents."""
    marketplace = Marketplace.open(spark, data_dir)
    return estimate_amount_percentiles(marketplace.with_category(marketplace.sales))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sellers and products with at least 0.5% of order lines, and none below 0.4%."""
    return find_heavy_hitters(Marketplace.open(spark, data_dir).lines)


def _sketch_buyers() -> Column:
    # Hash the ID first: the sketch ignores empty strings, but an empty ID still counts as a buyer.
    return theta_sketch_agg(xxhash64(PERSON_ID_COL), SKETCH_LG_NOM_ENTRIES).alias(
        "sketch"
    )


def _merge_sketches(sketches: Column | str) -> Column:
    return theta_union_agg(sketches, SKETCH_LG_NOM_ENTRIES)


def _merge_sketch_pair(a: Column, b: Column) -> Column:
    return coalesce(theta_union(a, b, SKETCH_LG_NOM_ENTRIES), a, b)


def _estimate_distinct_count(sketch: Column) -> Column:
    return theta_sketch_estimate(sketch)
