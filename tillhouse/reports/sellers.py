"""Seller performance reports."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    nullif,
    struct,
    trunc,
    when,
    zeroifnull,
)

from tillhouse.functions.columns import true_rate
from tillhouse.functions.parsing import read_time, stars
from tillhouse.functions.times import (
    DELIVERED_AT,
    SHIPPED_AT,
    PURCHASED_AT,
    days,
    is_late,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import group_and_order, sum_before
from tillhouse.plans.marketplace import Marketplace
from tillhouse.reports.sales import sales_aggregates, sum_aggregates
from tillhouse.scratch import pin


def build_seller_scorecards(
    sales: DataFrame, timelines: DataFrame, review_summary: DataFrame
) -> DataFrame:
    """Compute each seller's sales, revenue rank and service metrics, counting each order once."""
    deadline = F.min(read_time("shipping_limit_date")).alias("deadline")
    shipments = sales.groupBy("seller_id", "order_id").agg(
        *sales_aggregates(), deadline
    )
    # Use a full outer join so a review counts even if its order is missing from the export.
    outcomes = timelines.join(review_summary, "order_id", "full").select(
        "order_id",
        SHIPPED_AT,
        is_late().alias("is_late"),
        stars("review_score").alias("stars"),
    )
    service_metrics = {
        "missed_handovers": count_if(col(SHIPPED_AT) > col("deadline")),
        "late_rate": true_rate("is_late"),
        "mean_review_score": avg("stars"),
    }
    seller_stats = pin(
        lookup(shipments, outcomes, "order_id")
        .groupBy("seller_id")
        .agg(
            count("*").alias("order_count"),
            *sum_aggregates("line_count", "revenue_cents"),
            *(metric.alias(name) for name, metric in service_metrics.items()),
        )
    )
    revenue_counts = group_and_order(
        seller_stats.groupBy("revenue_cents").count(), [], [desc("revenue_cents")]
    )
    ranks = revenue_counts.add(ahead=sum_before("count")).rows
    rank = (col("ahead") + 1).alias("revenue_rank")
    return lookup(seller_stats, ranks, "revenue_cents").select(
        "seller_id",
        "line_count",
        "order_count",
        "revenue_cents",
        rank,
        *service_metrics,
    )


def compute_trailing_lateness(
    lines: DataFrame, orders: DataFrame, window_days: int = 90
) -> DataFrame:
    """Compute the seller's trailing late rate as of each purchase, excluding the shipment itself.

    Avoids a self-join, which would be quadratic for a large seller. Each delivery emits +1 on
    entering the window and -1 on leaving it, and each purchase reads the running sum.
    """
    delivered_at = when(is_late().isNotNull(), col(DELIVERED_AT)).alias("judged_at")
    order_times = orders.select(
        "order_id", PURCHASED_AT, delivered_at, is_late().cast("int").alias("late")
    )
    shipments = lookup(
        lines.select("order_id", "seller_id").distinct(),
        order_times,
        "order_id",
        "inner",
    )

    purchase_ts = col(PURCHASED_AT)
    entry_ts = col("judged_at")
    exit_ts = entry_ts + days(window_days)
    in_own_window = (
        ((entry_ts < purchase_ts) & (purchase_ts <= exit_ts))
        .eqNullSafe(True)
        .cast("int")
    )
    events = pin(shipments).select(
        "order_id",
        "seller_id",
        zeroifnull("late").alias("late"),
        in_own_window.alias("own"),
        inline(
            array(
                _event_struct(purchase_ts, 0),
                _event_struct(entry_ts, 1),
                _event_struct(exit_ts, -1),
            )
        ),
    )
    # Purchases sort first on ties, so the window includes its start and excludes its end.
    sort_keys = ["at", col("change") != 0, "order_id"]
    running_totals = group_and_order(
        events.filter(isnotnull("at")), ["seller_id"], sort_keys
    ).add(
        deliveries=sum_before("change"),
        late_ones=sum_before(col("change") * col("late")),
    )
    return running_totals.rows.filter("change = 0").selectExpr(
        "order_id",
        "seller_id",
        "deliveries - own AS prior_deliveries",
        "late_ones - own * late AS prior_late",
        "try_divide(prior_late, prior_deliveries) AS prior_late_rate",
    )


def compute_seller_churn(dated_sales: DataFrame) -> DataFrame:
    """Count sellers by activity status for each month up to the last sale.

    An active seller is new, retained from the previous month, or returned after a gap. A lapsed
    seller sold in the previous month but not in this one. Months with neither are omitted.
    """
    month = col("sales_month")
    seller_months = dated_sales.select(
        "seller_id", trunc(PURCHASED_AT, "month").alias("sales_month")
    )
    # After deduplication, each window partition holds only one row per month.
    window = Window.partitionBy("seller_id").orderBy(month)
    prev_active = lag(month).over(window)
    next_active = lead(month).over(window)
    active_status = when(prev_active.isNull(), "new").when(
        prev_active == add_months(month, -1), "retained"
    )
    classified = seller_months.distinct().select(
        month.alias("month"),
        active_status.otherwise("returned").alias("arrival"),
        nullif(add_months(month, 1), next_active).alias("gap"),
    )
    transitions = classified.selectExpr(
        "stack(2, month, arrival, gap, 'lapsed') AS (sales_month, move)"
    )
    status = col("move")
    statuses = ("new", "retained", "returned", "lapsed")
    status_counts = transitions.groupBy(month).agg(
        count_if(status != "lapsed").alias("active_sellers"),
        *(count_if(status == name).alias(f"{name}_sellers") for name in statuses),
    )
    # Drop the final row: the month after the last sale, when every seller would appear to lapse.
    monthly_counts = status_counts.filter(month.isNotNull())
    monthly_counts = monthly_counts.withColumn(
        "later", lead(month).over(Window.orderBy(month))
    )
    return monthly_counts.filter("later IS NOT NULL").drop("later")


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's sales, missed shipping deadlines, late deliveries and review scores."""
    marketplace = Marketplace.open(spark, data_dir)
    return build_seller_scorecards(
        marketplace.sales, marketplace.order_timelines, marketplace.review_summary
    )


def seller_trailing_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seller's trailing 90-day late delivery rate as of each purchase."""
    marketplace = Marketplace.open(spark, data_dir)
    return compute_trailing_lateness(marketplace.lines, marketplace.orders)


def seller_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly seller retention and churn."""
    return compute_seller_churn(Marketplace.open(spark, data_dir).dated_sales)


def _event_struct(event_ts: Column, delta: int) -> Column:
    return struct(event_ts.alias("at"), lit(delta).alias("change"))
