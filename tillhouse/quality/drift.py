"""Measure monthly data drift relative to the models' training period."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.columns import column, total
from tillhouse.functions.times import PURCHASED_AT, timestamp_literal, month_index
from tillhouse.models import CUTOFF
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_null_keys, stack
from tillhouse.operators.running import group_and_order, sum_before
from tillhouse.plans.marketplace import Marketplace
from tillhouse.scratch import pin

# Order line measures, mapped to their source columns.
NUMERIC_MEASURES = {
    "price": "price_cents",
    "freight_value": "freight_cents",
    "delivery_days": "delivery_days",
}
CATEGORICAL_MEASURES = {
    "customer_state": "customer_state",
    "product_category_name": "product_category_name",
}

_GROUP_KEYS = ["month", "measure"]


def drift_by_month(
    lines: DataFrame,
    cutoff: str,
    numeric_measures: Mapping[str, str],
    categorical_measures: Mapping[str, str],
) -> DataFrame:
    """Compute exact drift per measure and purchase month from `cutoff` on, against earlier lines.

    Uses the Kolmogorov-Smirnov distance for integer `numeric_measures` and the total variation
    distance for `categorical_measures`. Nulls are counted separately, and drift is null unless both
    sides have values. Lines are aggregated to value counts once, and the baseline is not replicated
    per month, since both distances can be computed from just the values observed in that month.
    """
    counts = pin(_value_counts(lines, cutoff, numeric_measures, categorical_measures))
    has_value = isnotnull("number") | isnotnull("label")
    is_baseline = isnull("month")
    sample_sizes = counts.groupBy(*_GROUP_KEYS).agg(
        _count_lines_if(~has_value).alias("null_count"),
        _count_lines_if(has_value).alias("value_count"),
    )
    baseline = sample_sizes.filter(is_baseline).selectExpr(
        "measure", "value_count AS baseline_count"
    )
    sample_sizes = sample_sizes.filter(~is_baseline).join(baseline, "measure", "left")
    sample_sizes = pin(sample_sizes.fillna({"baseline_count": 0}))
    distances = stack(
        [
            _ks_distances(counts, sample_sizes),
            _total_variation_distances(counts, sample_sizes),
        ]
    )
    return sample_sizes.join(distances, _GROUP_KEYS, "left").selectExpr(
        "int(month DIV 12) AS purchase_year",
        "month % 12 + 1 AS purchase_month",
        *("measure", "null_count", "value_count", "baseline_count", "drift"),
    )


def monthly_drift(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Measure monthly drift in price, freight, delivery time, customer state and product category."""
    marketplace = Marketplace.open(spark, data_dir)
    orders = drop_null_keys(marketplace.customer_orders, [PURCHASED_AT])
    orders = orders.select("order_id", PURCHASED_AT, "delivery_days", "customer_state")
    lines = lookup(marketplace.sales, orders, "order_id", "inner")
    lines = lookup(lines, marketplace.product_categories, "product_id")
    return drift_by_month(lines, cutoff, NUMERIC_MEASURES, CATEGORICAL_MEASURES)


def _value_counts(
    lines: DataFrame,
    cutoff: str,
    numeric_measures: Mapping[str, str],
    categorical_measures: Mapping[str, str],
) -> DataFrame:
    """Count lines by month, measure and value. Baseline rows have a null month."""

    def build_struct(measure: str, number: Column, label: Column) -> Column:
        number = number.cast("bigint").alias("number")
        label = label.cast("string").alias("label")
        return struct(lit(measure).alias("measure"), number, label)

    structs = [
        build_struct(measure, column(name), lit(None))
        for measure, name in numeric_measures.items()
    ]
    structs += [
        build_struct(measure, lit(None), column(name))
        for measure, name in categorical_measures.items()
    ]
    month = when(
        col(PURCHASED_AT) >= timestamp_literal(cutoff), month_index(PURCHASED_AT)
    ).alias("month")
    unpivoted = lines.select(month, inline(array(*structs)))
    return unpivoted.groupBy(*_GROUP_KEYS, "number", "label").agg(
        count("*").alias("lines")
    )


def _ks_distances(counts: DataFrame, sample_sizes: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance per month and numeric measure.

    A month's empirical CDF is furthest above the baseline's at one of the month's values, and
    furthest below it just before one, so only those points are evaluated.
    """
    counts = counts.filter("number IS NOT NULL")
    baseline = group_and_order(
        _baseline_counts(counts, "number"), ["measure"], ["number"]
    )
    baseline = baseline.add(baseline_below=sum_before("baseline_lines")).rows
    monthly_counts = group_and_order(
        counts.filter("month IS NOT NULL"), _GROUP_KEYS, ["number"]
    )
    cumulative_counts = lookup(
        monthly_counts.add(below=sum_before("lines")).rows,
        baseline,
        ["measure", "number"],
    )
    cdf_diff = _share_difference("below + lines", "baseline_below + baseline_lines")
    max_abs_diff = greatest(
        F.abs(cdf_diff), F.abs(_share_difference("below", "baseline_below"))
    )
    return (
        lookup(cumulative_counts, sample_sizes, _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS)
        .agg(F.max(max_abs_diff).alias("drift"))
    )


def _total_variation_distances(counts: DataFrame, sample_sizes: DataFrame) -> DataFrame:
    """Compute the total variation distance per month and categorical measure.

    Differences in share sum to zero, so the positive ones add up to half the L1 distance.
    """
    counts = counts.filter("label IS NOT NULL")
    baseline = _baseline_counts(counts, "label")
    joined_counts = lookup(
        counts.filter("month IS NOT NULL"), baseline, ["measure", "label"]
    )
    share_diff = _share_difference("lines", "baseline_lines")
    positive_diff = (share_diff + F.abs(share_diff)) / 2
    return (
        lookup(joined_counts, sample_sizes, _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum(positive_diff).alias("drift"))
    )


def _baseline_counts(counts: DataFrame, value_column: str) -> DataFrame:
    """Count baseline lines per measure and value, with 0 for values seen only in later months."""
    baseline_lines = _count_lines_if(isnull("month")).alias("baseline_lines")
    return counts.groupBy("measure", value_column).agg(baseline_lines)


def _share_difference(month_count_expr: str, baseline_count_expr: str) -> Column:
    month_share = try_divide(expr(month_count_expr), "value_count")
    return month_share - try_divide(expr(baseline_count_expr), "baseline_count")


def _count_lines_if(condition: Column) -> Column:
    return total(when(condition, col("lines")))
