"""Individual steps of the warehouse build, runnable in isolation to debug unexpected results.

Conversion steps return the raw value alongside the result, and join steps include their join keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from tillhouse.functions.parsing import read_money, read_score
from tillhouse.functions.text import tidy_city, tidy_state
from tillhouse.functions.times import (
    DELIVERED_AT,
    PERIOD_COLUMNS,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
)
from tillhouse.operators import rows
from tillhouse.plans import staging, star
from tillhouse.plans.marketplace import Marketplace
from tillhouse.scratch import resolve_output_path
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.parquet import replace_table
from tillhouse.sources.raw import read_table

_LINE_ID_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id")


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order lines that have order, product and seller IDs."""
    return staging.drop_missing_ids(
        read_table(spark, data_dir, "raw_order_items"), "raw_order_items"
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the geolocation columns needed for the join to sellers."""
    return staging.select_geolocation_points(
        read_table(spark, data_dir, "raw_geolocation")
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw orders deduplicated by order ID, before timestamp parsing."""
    return staging.deduplicate_table(
        read_table(spark, data_dir, "raw_orders"), "raw_orders"
    )


def dedup_customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one raw row per unique customer, before city and state normalization."""
    raw_customers = read_table(spark, data_dir, "raw_customers")
    return staging.deduplicate_by_person(
        staging.deduplicate_table(raw_customers, "raw_customers")
    )


def normalize_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer city alongside its normalized value."""
    raw_customers = read_table(spark, data_dir, "raw_customers")
    return raw_customers.select(
        "customer_id", "customer_city", tidy_city("customer_city").alias("city")
    )


def normalize_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw customer state alongside its normalized value."""
    raw_customers = read_table(spark, data_dir, "raw_customers")
    return raw_customers.select(
        "customer_id", "customer_state", tidy_state("customer_state").alias("state")
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the purchase, delivery and estimated delivery timestamps of each raw order row."""
    orders = staging.parse_order_timestamps(read_table(spark, data_dir, "raw_orders"))
    return orders.select("order_id", PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY)


def cast_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw payment value alongside the parsed amount."""
    amount = read_money("payment_value").cast("double").alias("amount")
    return read_table(spark, data_dir, "raw_payments").select(
        "order_id", "payment_value", amount
    )


def parse_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw review score alongside the parsed score."""
    score = read_score("review_score").alias("score")
    return read_table(spark, data_dir, "raw_reviews").select(
        "review_id", "review_score", score
    )


def item_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price, freight and total of each order line."""
    lines = Marketplace.open(spark, data_dir).lines
    return lines.select(
        "order_id", "order_item_id", "price", "freight_value", "item_total"
    )


def late_delivery_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's actual and estimated delivery timestamps and late delivery flag."""
    return _select_order_measures(
        spark, data_dir, DELIVERED_AT, ESTIMATED_DELIVERY, "is_late_delivery"
    )


def delivery_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar days from purchase to actual and estimated delivery for each order."""
    return _select_order_measures(spark, data_dir, "delivery_days", "estimated_days")


def purchase_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase year and month of each order."""
    return _select_order_measures(spark, data_dir, PURCHASED_AT, *PERIOD_COLUMNS)


def agg_payment_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total paid for each order."""
    summary = Marketplace.open(spark, data_dir).payment_summary
    return summary.select("order_id", "total_payment_value")


def agg_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's sorted, distinct payment types, exploded to one row per type."""
    exploded_types = posexplode("payment_types").alias("position", "payment_type")
    return Marketplace.open(spark, data_dir).payment_summary.select(
        "order_id", exploded_types
    )


def flatten_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's payment types serialized to the string used for storage."""
    summary = Marketplace.open(spark, data_dir).payment_summary
    return rows.flatten_arrays(summary.select("order_id", "payment_types"))


def agg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum installments and review score for each order in either summary."""
    marketplace = Marketplace.open(spark, data_dir)
    summaries = marketplace.payment_summary.join(
        marketplace.review_summary, "order_id", "full"
    )
    return summaries.select("order_id", "max_installments", "review_score")


def agg_first_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review title selected for each order."""
    return Marketplace.open(spark, data_dir).review_summary.drop("review_score")


def join_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's category with its English name from the lookup table."""
    products = Marketplace.open(spark, data_dir).products
    return products.select(
        "product_id", "product_category_name", "product_category_name_english"
    )


def join_seller_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's coordinates, joined by zip prefix."""
    return Marketplace.open(spark, data_dir).sellers.drop("seller_city", "seller_state")


def join_order_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join orders to the customer dimension."""
    marketplace = Marketplace.open(spark, data_dir)
    return star.add_customer(marketplace.order_customer_ids, marketplace.customers)


def join_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to their payment summaries."""
    marketplace = Marketplace.open(spark, data_dir)
    orders = marketplace.order_headers.select("order_id", "order_status")
    return rows.flatten_arrays(star.add_summary(orders, marketplace.payment_summary))


def join_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to their review summaries."""
    marketplace = Marketplace.open(spark, data_dir)
    orders = marketplace.order_headers.select("order_id", "order_status")
    return star.add_summary(orders, marketplace.review_summary)


def join_item_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join order lines to their order attributes."""
    marketplace = Marketplace.open(spark, data_dir)
    return star.add_order(
        marketplace.lines.select(*_LINE_ID_COLUMNS), marketplace.order_headers
    )


def join_item_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join order lines to their product attributes."""
    marketplace = Marketplace.open(spark, data_dir)
    return star.add_product(
        marketplace.lines.select(*_LINE_ID_COLUMNS), marketplace.products
    )


def join_item_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join order lines to their seller attributes."""
    marketplace = Marketplace.open(spark, data_dir)
    return star.add_seller(
        marketplace.lines.select(*_LINE_ID_COLUMNS), marketplace.sellers
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the order fact without writing the table."""
    marketplace = Marketplace.open(spark, data_dir)
    fact = star.order_fact(
        marketplace.orders,
        marketplace.customers,
        marketplace.payment_summary,
        marketplace.review_summary,
    )
    return rows.preview(rows.flatten_arrays(fact), order_by=["order_id"])


def sink_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the payment summary to Parquet, with payment types as a string, and read it back."""
    summary = Marketplace.open(spark, data_dir).payment_summary
    return replace_table(
        summary, resolve_output_path(spark, output_dir, "payment_summary")
    )


def sink_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the staged reviews to CSV, including the full message text, and read them back."""
    reviews = staging.stage_reviews(read_table(spark, data_dir, "raw_reviews"))
    path = resolve_output_path(spark, output_dir, "reviews_csv")
    write_csv(reviews, path, mode="overwrite")
    return read_csv(spark, path, dict(reviews.dtypes))


def _select_order_measures(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    orders = Marketplace.open(spark, data_dir).orders
    return star.add_order_measures(orders).select("order_id", *columns)
