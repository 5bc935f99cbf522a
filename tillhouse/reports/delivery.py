"""Delivery time and on-time performance reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    lit,
    product,
    to_date,
    when,
)

from tillhouse.functions.columns import coalesce_unknown, true_rate, total
from tillhouse.functions.text import tidy_state
from tillhouse.functions.times import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    PERIOD_COLUMNS,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    period_columns,
    seconds_between,
)
from tillhouse.operators.calendar import fill_missing_days
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_null_keys
from tillhouse.operators.running import percentile_rank, compute_order_statistics
from tillhouse.plans.marketplace import Marketplace
from tillhouse.plans.star import add_customer, add_order_measures
from tillhouse.scratch import pin

# Start and end timestamp columns of each fulfilment stage.
STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handling": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED_AT),
    "total": (PURCHASED_AT, DELIVERED_AT),
}

# Statuses of orders that will never be delivered.
UNFULFILLABLE_STATUSES = ("canceled", "unavailable")


def is_unfulfillable() -> Column:
    """Return whether the order will never be delivered. A null status evaluates to false."""
    return col("order_status").isin(*UNFULFILLABLE_STATUSES).eqNullSafe(True)


def delivery_by_state(order_fact: DataFrame) -> DataFrame:
    """Aggregate order counts, late rate and delivery times per customer state and month.

    Undelivered orders are neither late nor on time, so they are excluded from the late rate.
    """
    state = coalesce_unknown("customer_state").alias("customer_state")
    return (
        drop_null_keys(order_fact, [PURCHASED_AT])
        .groupBy(state, *PERIOD_COLUMNS)
        .agg(
            count("*").alias("order_count"),
            count("is_late_delivery").alias("judged_orders"),
            count_if("is_late_delivery").alias("late_orders"),
            true_rate("is_late_delivery").alias("late_rate"),
            avg("delivery_days").alias("mean_delivery_days"),
            avg("estimated_days").alias("mean_estimated_days"),
        )
    )


def summarize_stage_durations(timelines: DataFrame) -> DataFrame:
    """Compute the monthly mean and exact percentiles of each stage's non-negative durations."""
    durations = {stage: seconds_between(*bounds) for stage, bounds in STAGES.items()}
    orders = drop_null_keys(timelines, [PURCHASED_AT]).withColumns(
        period_columns() | durations
    )
    unpivoted = orders.unpivot(PERIOD_COLUMNS, list(STAGES), "stage", "seconds").filter(
        "seconds >= 0"
    )
    ranks = {
        f"p{percent}_seconds": percentile_rank(percent) for percent in (50, 90, 99)
    }
    summary = compute_order_statistics(
        unpivoted, [*PERIOD_COLUMNS, "stage"], "seconds", ranks
    )
    return summary.withColumnsRenamed(
        {"value_count": "order_count", "mean_value": "mean_seconds"}
    )


def compute_daily_backlog(customer_orders: DataFrame) -> DataFrame:
    """Count open and overdue orders per state and day, up to the latest purchase date.

    To avoid exploding an order into one row per open day, each order emits deltas on up to three
    dates, and a running sum of the deltas gives the daily counts.
    """
    fulfillable = drop_null_keys(customer_orders, [PURCHASED_AT]).filter(
        ~is_unfulfillable()
    )
    intervals = fulfillable.withColumn(
        "customer_state", coalesce_unknown("customer_state")
    ).selectExpr(
        "customer_state",
        f"date({PURCHASED_AT}) AS opens",
        f"nvl2({DELIVERED_AT}, greatest(date({DELIVERED_AT}), opens), NULL) AS closes",
        f"nvl2({ESTIMATED_DELIVERY}, least(greatest(date({ESTIMATED_DELIVERY}) + 1, opens), closes), NULL) AS lapses",
    )
    events = intervals.selectExpr(
        "customer_state",
        """stack(3, opens, 1, 0, lapses, 0, 1, closes, -1, nvl2(lapses, -1, 0))
           AS (backlog_date, open_orders, overdue_orders)""",
    )
    count_cols = ("open_orders", "overdue_orders")
    deltas = pin(
        events.groupBy("customer_state", "backlog_date").agg(
            bool_or(col("open_orders") > 0).alias("has_purchase"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
    )
    last_day = deltas.filter("has_purchase").agg(F.max("backlog_date")).first()[0]
    deltas = deltas.drop("has_purchase").filter(col("backlog_date") <= lit(last_day))
    window = Window.partitionBy("customer_state").orderBy("backlog_date")
    daily = fill_missing_days(deltas, "customer_state", "backlog_date", until=last_day)
    return daily.withColumns({c: F.sum(c).over(window) for c in count_cols}).filter(
        "open_orders > 0"
    )


def estimate_delivery_curves(customer_orders: DataFrame) -> DataFrame:
    """Estimate the cumulative share of orders delivered, by state and days since purchase.

    Uses the Kaplan-Meier (1958) estimator. Open orders are right-censored at the latest purchase
    date, because averaging over delivered orders alone would exclude the slow ones.
    """
    fulfillable = drop_null_keys(customer_orders, [PURCHASED_AT]).filter(
        ~is_unfulfillable()
    )
    is_open = isnull(DELIVERED_AT) & ~col("order_status").eqNullSafe("delivered")
    groups = fulfillable.filter(is_open | (col("delivery_days") >= 0)).groupBy(
        coalesce_unknown("customer_state").alias("customer_state"),
        to_date(PURCHASED_AT).alias("bought"),
        "delivery_days",
    )
    groups = pin(groups.count())
    as_of_date = lit(groups.agg(F.max("bought")).first()[0])
    days = coalesce("delivery_days", datediff(as_of_date, "bought")).alias("days")
    window = Window.partitionBy("customer_state")
    counts = groups.groupBy("customer_state", days).agg(
        F.sum("count").alias("leaving"),
        total(when(isnotnull("delivery_days"), col("count"))).alias("delivered"),
    )
    counts = counts.withColumn(
        "waiting", F.sum("leaving").over(window.orderBy(desc("days")))
    )
    survival = product(1 - col("delivered") / col("waiting")).over(
        window.orderBy("days")
    )
    return counts.filter("delivered > 0").select(
        "customer_state",
        "days",
        "waiting",
        "delivered",
        (1 - survival).alias("delivered_share"),
    )


def summarize_shipping_lanes(
    sales: DataFrame, customer_orders: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Aggregate shipment count, freight, delivery time and late rate per shipping lane.

    A shipment is one seller's part of an order.
    """
    shipments = sales.groupBy("order_id", "seller_id").agg(
        total("freight_cents").alias("freight")
    )
    shipments = lookup(shipments, customer_orders, "order_id", "inner")
    shipments = lookup(shipments, sellers, "seller_id")
    return shipments.groupBy(
        coalesce_unknown(tidy_state("seller_state")).alias("seller_state"),
        coalesce_unknown("customer_state").alias("customer_state"),
    ).agg(
        count("*").alias("shipments"),
        F.sum("freight").alias("freight_cents"),
        avg("delivery_days").alias("mean_delivery_days"),
        true_rate("is_late_delivery").alias("late_rate"),
    )


def delivery_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late orders and delivery times by state and month from the order fact table."""
    marketplace = Marketplace.open(spark, data_dir)
    return delivery_by_state(
        add_order_measures(add_customer(marketplace.orders, marketplace.customers))
    )


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median and tail durations of approval, handling and transit."""
    return summarize_stage_durations(Marketplace.open(spark, data_dir).order_timelines)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open orders, and those past their estimated delivery date, per day and state."""
    return compute_daily_backlog(Marketplace.open(spark, data_dir).customer_orders)


def delivery_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of orders delivered within a given number of days, per state."""
    return estimate_delivery_curves(Marketplace.open(spark, data_dir).customer_orders)


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipping metrics for each lane from seller state to customer state."""
    marketplace = Marketplace.open(spark, data_dir)
    return summarize_shipping_lanes(
        marketplace.sales, marketplace.customer_orders, marketplace.seller_addresses
    )
