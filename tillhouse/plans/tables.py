"""Jobs that each build one staging, dimension or fact table.

Dimension and fact jobs overwrite their Parquet table under `output_dir` and return it as written.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.rows import flatten_arrays
from tillhouse.plans.marketplace import Marketplace
from tillhouse.plans.star import line_fact, order_fact
from tillhouse.scratch import resolve_output_path
from tillhouse.sources.parquet import replace_table


def orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one row per order, with parsed purchase, delivery and estimated delivery timestamps."""
    return Marketplace.open(spark, data_dir).orders


def order_items_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage order lines that have all required IDs, with numeric price, freight and total."""
    return Marketplace.open(spark, data_dir).lines


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments per order: total value, payment types and maximum installments."""
    return flatten_arrays(Marketplace.open(spark, data_dir).payment_summary)


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews per order: the highest score and one title."""
    return Marketplace.open(spark, data_dir).review_summary


def zip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one observed coordinate pair per zip prefix for geocoding sellers."""
    return Marketplace.open(spark, data_dir).zip_points


def dim_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension: one row per unique customer, with normalized city and state."""
    customers = Marketplace.open(spark, data_dir).customers
    return replace_table(
        customers, resolve_output_path(spark, output_dir, "dim_customers")
    )


def dim_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product dimension: one row per product, with its English category name."""
    products = Marketplace.open(spark, data_dir).products
    return replace_table(
        products, resolve_output_path(spark, output_dir, "dim_products")
    )


def dim_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seller dimension: one row per seller, with coordinates where available."""
    sellers = Marketplace.open(spark, data_dir).sellers
    return replace_table(sellers, resolve_output_path(spark, output_dir, "dim_sellers"))


def fact_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order fact: orders with customer, payments, reviews and delivery measures.

    Includes only orders whose customer ID is in the customer dimension, which keeps one ID per
    unique customer. `orders_lost_audit` lists the dropped orders; `fact_orders_all_ids` keeps them.
    """
    marketplace = Marketplace.open(spark, data_dir)
    fact = order_fact(
        marketplace.orders,
        marketplace.customers,
        marketplace.payment_summary,
        marketplace.review_summary,
    )
    return replace_table(fact, resolve_output_path(spark, output_dir, "fact_orders"))


def fact_orders_all_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order fact, including orders placed under any of a repeat customer's IDs."""
    marketplace = Marketplace.open(spark, data_dir)
    fact = order_fact(
        marketplace.orders,
        marketplace.accounts,
        marketplace.payment_summary,
        marketplace.review_summary,
    )
    return replace_table(
        fact, resolve_output_path(spark, output_dir, "fact_orders_all_ids")
    )


def fact_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order line fact: every staged line with its order, product, seller and period."""
    marketplace = Marketplace.open(spark, data_dir)
    fact = line_fact(
        marketplace.lines,
        marketplace.order_headers,
        marketplace.products,
        marketplace.sellers,
    )
    return replace_table(
        fact, resolve_output_path(spark, output_dir, "fact_order_items")
    )
