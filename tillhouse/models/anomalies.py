"""Rank orders by anomaly score, with human-readable reasons.

Each signal assigns an order to a coarse bin based on one or two features. Rarer bins score higher,
and the anomaly score is the sum over all signals (based on Goldstein and Dengel, "Histogram-based
Outlier Score", 2012). The method is unsupervised, so it needs no fraud labels.
"""

import math
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    desc,
    lit,
    map_from_arrays,
    posexplode,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions.columns import total
from tillhouse.functions.parsing import read_time
from tillhouse.functions.times import APPROVED_AT, PURCHASED_AT, seconds_between
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import group_and_order, sum_before
from tillhouse.plans.marketplace import Marketplace
from tillhouse.plans.star import add_summary
from tillhouse.reports.buyers import PERSON_ID_COL
from tillhouse.scratch import pin


def _log2_bin_sql(expr: str) -> str:
    """Return SQL for the signed log2 bin of `expr`. A 64-bit number has at most 129 such bins."""
    return f"int(sign({expr}) * ceil(log2(1 + abs({expr}))))"


SIGNALS = {
    "basket size": (
        _log2_bin_sql("line_count"),
        _log2_bin_sql("line_count DIV product_count"),
    ),
    "basket value": (
        _log2_bin_sql("due_cents DIV 1000"),
        _log2_bin_sql("line_count DIV 4"),
    ),
    "amount paid": (_log2_bin_sql("(paid_cents - due_cents) DIV 100"),),
    "split payment": (_log2_bin_sql("payment_count"),),
    "instalments": (
        _log2_bin_sql("max_installments"),
        _log2_bin_sql("due_cents DIV 5000"),
    ),
    "time of day": (f"hour({PURCHASED_AT}) DIV 3",),
    "approval time": (_log2_bin_sql("approval_seconds DIV 3600"),),
    "burst of orders": (_log2_bin_sql("orders_that_day"),),
    "jump in spending": (
        _log2_bin_sql("nvl(bigint(try_divide(due_cents, 2 * usual_cents)), 0)"),
    ),
}

# A signal is reported as a reason when its bin is at least this many times rarer than its mode.
REASON_RARITY_THRESHOLD = 50


def build_order_features(
    orders: DataFrame, accounts: DataFrame, sales: DataFrame, order_payments: DataFrame
) -> DataFrame:
    """Build basket, payment, timing and buyer history features for each order."""
    baskets = sales.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        count_distinct("product_id").alias("product_count"),
        (total("price_cents") + total("freight_cents")).alias("due_cents"),
    )
    enriched_orders = add_summary(add_summary(orders, baskets), order_payments)
    orders = pin(
        lookup(enriched_orders, accounts, "customer_id").select(
            *baskets.columns,
            *(
                PERSON_ID_COL,
                PURCHASED_AT,
                "paid_cents",
                "payment_count",
                "max_installments",
            ),
            to_date(PURCHASED_AT).alias("day"),
            seconds_between(PURCHASED_AT, read_time(APPROVED_AT)).alias(
                "approval_seconds"
            ),
        )
    )
    # The window runs over daily aggregates, so even the most active buyer has one row per day.
    prior_days_window = (
        Window.partitionBy(PERSON_ID_COL)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_spend, prior_orders = (
        F.sum(agg_fn("due_cents")).over(prior_days_window)
        for agg_fn in (F.sum, F.count)
    )
    history = orders.groupBy(PERSON_ID_COL, "day").agg(
        F.count("*").alias("orders_that_day"),
        try_divide(prior_spend, prior_orders).alias("usual_cents"),
    )
    return lookup(orders, history, [PERSON_ID_COL, "day"])


def rank_by_anomaly_score(features: DataFrame) -> DataFrame:
    """Return each order's anomaly `score`, rank (`place`, most anomalous first) and `reasons`.

    A signal that cannot be computed contributes 0, since missing data is reported separately.
    """
    bin_exprs = (
        " || '/' || ".join(f"string({part})" for part in parts)
        for parts in SIGNALS.values()
    )
    output_cols = ("order_id", PERSON_ID_COL, "line_count", "due_cents", "paid_cents")
    binned = pin(
        features.selectExpr(*output_cols, f"array({', '.join(bin_exprs)}) AS bins")
    )
    histograms = defaultdict(dict)
    bin_labels = binned.select(posexplode("bins")).filter("col IS NOT NULL")
    for signal_index, bin_label, count in (
        bin_labels.groupBy("pos", "col").count().collect()
    ):
        histograms[signal_index][bin_label] = count

    signal_scores = {}
    for signal_index, name in enumerate(SIGNALS):
        histogram = histograms[signal_index] or {"": 1}
        bin_scores = [
            math.log(max(histogram.values()) / count) for count in histogram.values()
        ]
        score_by_bin = map_from_arrays(lit(list(histogram)), lit(bin_scores))
        signal_scores[name] = zeroifnull(score_by_bin[col("bins")[signal_index]])
    reasons = (
        when(col(name) >= math.log(REASON_RARITY_THRESHOLD), name) for name in SIGNALS
    )
    scored = binned.withColumns(signal_scores).select(
        *output_cols,
        sum(map(col, SIGNALS)).alias("score"),
        concat_ws(", ", *reasons).alias("reasons"),
    )
    ranked = group_and_order(scored, [], [desc("score"), "order_id"]).add(
        ahead=sum_before(lit(1))
    )
    return ranked.rows.select((col("ahead") + 1).alias("place"), *scored.columns)


def suspicious_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders for manual review using basket, payment, timing and history features."""
    marketplace = Marketplace.open(spark, data_dir)
    features = build_order_features(
        marketplace.orders,
        marketplace.account_persons,
        marketplace.sales,
        marketplace.order_payments,
    )
    return rank_by_anomaly_score(features)
