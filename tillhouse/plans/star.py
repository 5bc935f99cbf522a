"""Join staged tables into the dimension and fact tables of the star schema.

No join uses a broadcast hint. Any input can grow, so Spark picks a strategy from its actual size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.times import PURCHASED_AT, delivery_measures, period_columns
from tillhouse.operators.joins import lookup

CUSTOMER_DETAILS = ("customer_unique_id", "customer_city", "customer_state")
ORDER_DETAILS = ("customer_id", "order_status", PURCHASED_AT)
SELLER_DETAILS = ("seller_city", "seller_state", "geolocation_lat", "geolocation_lng")


def add_english_category(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Add each product's English category name, or null if there is no translation."""
    return lookup(products, translation, "product_category_name")


def add_coordinates(sellers: DataFrame, zip_points: DataFrame) -> DataFrame:
    """Left join coordinates onto sellers by zip prefix."""
    return lookup(sellers, zip_points, "seller_zip_code_prefix")


def add_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's unique ID, city and state, dropping orders with no matching customer."""
    customer_details = customers.select("customer_id", *CUSTOMER_DETAILS)
    joined = lookup(orders, customer_details, "customer_id", "inner")
    return joined.selectExpr("order_id", "* EXCEPT (order_id)")


def add_summary(orders: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join a per-order summary onto orders.

    Both sides have just been reduced to one row per order, so the join needs no further shuffle.
    """
    return orders.join(summary, "order_id", "left")


def add_summaries(
    orders: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Left join the payment and review summaries onto orders."""
    return add_summary(add_summary(orders, payments), reviews)


def add_order(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Left join the order's customer ID, status and purchase timestamp onto order lines."""
    return lookup(lines, orders.select("order_id", *ORDER_DETAILS), "order_id")


def add_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Left join all product attributes onto order lines."""
    return lookup(lines, products, "product_id")


def add_seller(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Left join the seller's city, state and coordinates onto order lines."""
    return lookup(lines, sellers.select("seller_id", *SELLER_DETAILS), "seller_id")


def add_order_measures(orders: DataFrame) -> DataFrame:
    """Add the delivery durations, late delivery flag and purchase period."""
    return orders.withColumns({**delivery_measures(), **period_columns()})


def order_fact(
    orders: DataFrame,
    customers: DataFrame,
    payment_summary: DataFrame,
    review_summary: DataFrame,
) -> DataFrame:
    """Build one fact row per order with a known customer, with summaries and delivery measures."""
    # Join customers last so that orders are shuffled on a different key only once.
    orders_with_summaries = add_summaries(orders, payment_summary, review_summary)
    return complete_order_fact(orders_with_summaries, customers, orders.columns)


def complete_order_fact(
    orders_with_summaries: DataFrame, customers: DataFrame, order_columns: Sequence[str]
) -> DataFrame:
    """Build the order fact from orders that already have summary columns after `order_columns`."""
    summary_columns = [
        name for name in orders_with_summaries.columns if name not in order_columns
    ]
    fact = add_customer(orders_with_summaries, customers)
    return add_order_measures(
        fact.selectExpr(f"* EXCEPT ({', '.join(summary_columns)})", *summary_columns)
    )


def line_fact(
    lines: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Build one fact row per order line, even if it has no matching order, product or seller."""
    # Join products last because they add the most bytes per row.
    fact = add_product(add_seller(add_order(lines, orders), sellers), products)
    non_seller_columns = f"* EXCEPT (seller_id, {', '.join(SELLER_DETAILS)})"
    return fact.selectExpr(
        "seller_id", non_seller_columns, *SELLER_DETAILS
    ).withColumns(period_columns())
