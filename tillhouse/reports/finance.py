"""Payment allocation, instalment cash flow and sales restatement reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lead,
    lit,
    struct,
    trunc,
    when,
    year,
)

from tillhouse.functions.columns import total
from tillhouse.functions.parsing import cents
from tillhouse.functions.times import PURCHASED_AT
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import stack
from tillhouse.operators.running import group_sum, group_and_order, sum_before
from tillhouse.plans.marketplace import Marketplace
from tillhouse.plans.staging import parse_order_timestamps
from tillhouse.plans.star import add_summary
from tillhouse.plans.updates import get_latest_versions
from tillhouse.reports.delivery import is_unfulfillable
from tillhouse.scratch import pin

# Exclusive upper bound for writable dates, in months since January of year 0.
_MAX_MONTH_INDEX = 10_000 * 12
_CASH_FLOW_COLUMNS = ("instalments", "due_cents", "deferred_cents")


def allocate_payments(sales: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Allocate each order's payments to its sellers pro rata by amount due.

    Rounding is applied to the running totals, so allocations sum exactly to the amount paid and
    each is within a cent of its exact share. If no seller is due anything, the payment is split
    evenly. Payments for orders without lines are assigned to a null seller.
    """
    amount_due = (total("price_cents") + total("freight_cents")).alias("due_cents")
    shipments = sales.groupBy("order_id", "seller_id").agg(amount_due)
    shipments = shipments.withColumn("claim", expr("greatest(due_cents, 0)"))
    totals = group_and_order(shipments, ["order_id"], ["seller_id"]).add(
        claims_before=sum_before("claim"),
        claims=group_sum("claim"),
        sellers_before=sum_before(lit(1)),
        sellers=group_sum(lit(1)),
    )
    weighted = lookup(totals.rows, order_payments, "order_id").selectExpr(
        *("order_id", "seller_id", "due_cents"),
        "CAST(nvl(paid_cents, 0) AS decimal(19, 0)) AS paid",
        "IF(claims > 0, claims_before, sellers_before) AS before",
        "IF(claims > 0, claim, 1) AS own",
        "IF(claims > 0, claims, sellers) AS whole",
    )
    allocation = (
        "paid * (before + own) DIV whole - paid * before DIV whole AS paid_cents"
    )
    unmatched = order_payments.join(
        totals.rows.select("order_id").distinct(), "order_id", "anti"
    )
    return stack(
        [
            weighted.selectExpr("order_id", "seller_id", "due_cents", allocation),
            unmatched.selectExpr("order_id", "0L AS due_cents", "paid_cents"),
        ]
    )


def instalments_by_month(payments: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute the instalments due each month and the amount deferred from earlier purchases.

    Each payment is split into equal monthly instalments starting in the purchase month, with the
    remainder added to the first. A payment with no instalment count is due immediately. Plans that
    extend past the year 9999 cannot be dated and are aggregated into one row with a null month.

    Each plan emits deltas only at its start and end, and a running sum fills the months between.
    This avoids exploding to one row per instalment and limits the window to one row per month.
    """
    raw_count = col("payment_installments")
    amount = col("amount")
    num_instalments = col("parts")
    plans = payments.select(
        "order_id",
        cents("payment_value").alias("amount"),
        greatest(raw_count, lit(1)).cast("bigint").alias("parts"),
    )
    plan_totals = (
        lookup(plans, purchases.filter(~is_unfulfillable()), "order_id", "inner")
        .groupBy(
            (year(PURCHASED_AT) * 12 + F.month(PURCHASED_AT) - 1).alias("first"),
            num_instalments,
        )
        .agg(
            count(amount).alias("payments"),
            expr("sum(amount DIV parts) AS monthly"),
            F.sum(amount % num_instalments).alias("odd"),
        )
        .filter("payments > 0")
    )
    plan_totals = pin(plan_totals)
    is_in_range = col("first") + num_instalments <= _MAX_MONTH_INDEX
    deltas = plan_totals.filter(is_in_range).selectExpr(f"""
        stack(3,
            first + 0L,     payments,   monthly + odd,  0L,
            first + 1L,     0L,         -odd,           monthly,
            first + parts,  -payments,  -monthly,       -monthly
        ) AS (month, {", ".join(_CASH_FLOW_COLUMNS)})
    """)
    window = Window.orderBy("month")
    running_totals = deltas.groupBy("month").agg(
        lead("month").over(window).alias("until"),
        *(F.sum(F.sum(name)).over(window).alias(name) for name in _CASH_FLOW_COLUMNS),
    )
    months = expr("explode(sequence(month, until - 1))")
    dated = running_totals.filter("instalments > 0").withColumn("due", months)
    undated = plan_totals.filter(~is_in_range).agg(
        expr("sum(payments * parts) AS instalments"),
        expr("sum(monthly * parts + odd) AS due_cents"),
        expr("sum(monthly * (parts - 1)) AS deferred_cents"),
    )
    due_month = "make_date(due DIV 12, due % 12 + 1, 1) AS due_month"
    return stack(
        [
            dated.selectExpr(due_month, *_CASH_FLOW_COLUMNS),
            undated.filter("instalments > 0"),
        ]
    )


def compute_restatements(
    orders: DataFrame, updates: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute the orders and revenue added or removed by `updates`, per month and `cause`.

    An order is booked in its purchase month, unless it has no purchase date or is unfulfillable.
    """
    month = when(~is_unfulfillable(), trunc(PURCHASED_AT, "month")).alias("month")
    booking = struct(month, is_unfulfillable().alias("is_off"))
    old = orders.select("order_id", booking.alias("old"))
    new = updates.select("order_id", booking.alias("new"))
    restated = add_summary(new, old).filter("NOT old.month <=> new.month")
    cause = (
        when(isnull("old"), "new_order")
        .when(col("new.is_off"), "called_off")
        .when(col("old.is_off"), "reinstated")
        .otherwise("redated")
    )
    revenue = sales.groupBy("order_id").agg(F.sum("price_cents").alias("revenue"))
    adjustments = add_summary(restated, revenue).select(
        expr("stack(2, old.month, -1, new.month, 1) AS (sales_month, sign)"),
        cause.alias("cause"),
        "revenue",
    )
    return (
        adjustments.filter("sales_month IS NOT NULL")
        .groupBy("sales_month", "cause")
        .agg(
            count_if(col("sign") > 0).alias("orders_added"),
            count_if(col("sign") < 0).alias("orders_removed"),
            total(col("sign") * col("revenue")).alias("revenue_change_cents"),
        )
    )


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each order's payments between its sellers to the cent, as a basis for payouts."""
    marketplace = Marketplace.open(spark, data_dir)
    return allocate_payments(marketplace.sales, marketplace.order_payments)


def instalment_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the instalments due each month, excluding unfulfillable orders."""
    marketplace = Marketplace.open(spark, data_dir)
    return instalments_by_month(marketplace.payments, marketplace.purchases)


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how order updates change monthly sales relative to the initial export."""
    marketplace = Marketplace.open(spark, data_dir)
    updates = parse_order_timestamps(
        get_latest_versions(marketplace.raw("raw_order_updates"))
    )
    return compute_restatements(marketplace.order_headers, updates, marketplace.sales)
