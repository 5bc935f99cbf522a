"""Audit staged data for dropped orders, payment mismatches, invalid timelines and price outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tillhouse.functions.columns import total
from tillhouse.functions.parsing import cents
from tillhouse.functions.times import (
    APPROVED_AT,
    DELIVERED_AT,
    SHIPPED_AT,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_null_keys, stack
from tillhouse.operators.running import percentile_rank, compute_order_statistics
from tillhouse.plans.marketplace import Marketplace
from tillhouse.plans.staging import deduplicate_by_person
from tillhouse.scratch import pin

# Violation predicate for each timeline rule. Comparisons with a null timestamp are not violations.
TIMELINE_RULES = {
    "approval_before_purchase": f"{APPROVED_AT} < {PURCHASED_AT}",
    "handover_before_approval": f"{SHIPPED_AT} < {APPROVED_AT}",
    "delivery_before_handover": f"{DELIVERED_AT} < {SHIPPED_AT}",
    "delivery_before_purchase": f"{DELIVERED_AT} < {PURCHASED_AT}",
    "estimate_before_purchase": f"date({ESTIMATED_DELIVERY}) < date({PURCHASED_AT})",
    "delivered_without_time": f"order_status = 'delivered' AND {DELIVERED_AT} IS NULL",
    "time_without_delivered": f"NOT order_status <=> 'delivered' AND {DELIVERED_AT} IS NOT NULL",
}


def find_dropped_orders(
    orders: DataFrame, accounts: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return orders not placed under a known customer's lowest ID, with drop reason and sales."""
    retained_ids = deduplicate_by_person(accounts).select(
        "customer_id", lit(True).alias("kept")
    )
    flagged_accounts = accounts.join(retained_ids, "customer_id", "left").fillna(
        {"kept": False}
    )
    dropped_orders = lookup(orders, flagged_accounts, "customer_id").filter(
        "kept IS NOT TRUE"
    )
    sales_by_order = sales.groupBy("order_id").agg(
        count("*").alias("line_count"), F.sum("price_cents").alias("revenue_cents")
    )
    reason = when(isnull("kept"), "unknown_customer").otherwise("discarded_customer_id")
    return dropped_orders.join(sales_by_order, "order_id", "left").select(
        "order_id",
        "customer_id",
        reason.alias("reason"),
        *(zeroifnull(name).alias(name) for name in ("line_count", "revenue_cents")),
    )


def reconcile_payments(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare the amounts due and paid per order. The inputs are unioned to avoid join fan-out."""
    amounts_due = sales.select(
        "order_id",
        (zeroifnull("price_cents") + zeroifnull("freight_cents")).alias("due"),
        (isnull("price_cents") | isnull("freight_cents")).alias("has_gap"),
    )
    amounts_paid = payments.withColumn("paid", cents("payment_value")).select(
        "order_id", zeroifnull("paid").alias("paid"), isnull("paid").alias("has_gap")
    )
    difference = total("paid") - total("due")
    outcome = (
        when(count("due") == 0, "no_lines")
        .when(count("paid") == 0, "no_payment")
        .when(bool_or("has_gap"), "incomplete")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
        .otherwise("settled")
    )
    ledger = stack([amounts_due, amounts_paid])
    return ledger.groupBy("order_id").agg(
        total("due").alias("due_cents"),
        total("paid").alias("paid_cents"),
        difference.alias("difference_cents"),
        outcome.alias("outcome"),
    )


def find_timeline_violations(timelines: DataFrame) -> DataFrame:
    """Return one row per order and violated rule."""
    violations = array(
        *(when(expr(predicate), rule) for rule, predicate in TIMELINE_RULES.items())
    )
    return timelines.select("order_id", explode(violations).alias("rule")).filter(
        "rule IS NOT NULL"
    )


def find_price_outliers(
    sales: DataFrame, products: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Return lines priced more than `iqr_multiplier` IQRs outside their category's quartiles."""
    category_column = "product_category_name"
    categorized_products = drop_null_keys(
        products.select("product_id", category_column), [category_column]
    )
    lines = lookup(sales, categorized_products, "product_id", "inner")
    id_columns = ("order_id", "order_item_id", "product_id", "seller_id")
    lines = pin(lines.select(*id_columns, category_column, "price_cents"))
    quartile_ranks = {"q1_cents": percentile_rank(25), "q3_cents": percentile_rank(75)}
    quartiles = compute_order_statistics(
        lines, [category_column], "price_cents", quartile_ranks
    ).select(category_column, *quartile_ranks)
    price = col("price_cents")
    q1 = col("q1_cents")
    q3 = col("q3_cents")
    tolerance = iqr_multiplier * (q3 - q1)
    lines_with_quartiles = lookup(
        lines, pin(quartiles), category_column, "inner"
    ).select(*lines.columns, *quartile_ranks)
    return lines_with_quartiles.filter(
        (price > q3 + tolerance) | (price < q1 - tolerance)
    )


def orders_lost_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders dropped from the order fact, to explain discrepancies between the fact tables."""
    marketplace = Marketplace.open(spark, data_dir)
    return find_dropped_orders(
        marketplace.order_customer_ids, marketplace.account_persons, marketplace.sales
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's amount due against its payments, to the cent."""
    marketplace = Marketplace.open(spark, data_dir)
    return reconcile_payments(marketplace.sales, marketplace.payments)


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders whose timestamps are out of sequence or inconsistent with their status.

    These orders skew delivery metrics.
    """
    return find_timeline_violations(Marketplace.open(spark, data_dir).order_timelines)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag lines with outlier prices for their category, e.g. from a misplaced decimal point."""
    marketplace = Marketplace.open(spark, data_dir)
    return find_price_outliers(marketplace.sales, marketplace.product_categories)
