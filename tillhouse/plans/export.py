"""Denormalized export of the star schema for tools that read a single table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import PURCHASED_AT
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import flatten_arrays
from tillhouse.plans.marketplace import Marketplace
from tillhouse.plans.star import CUSTOMER_DETAILS, order_fact
from tillhouse.scratch import resolve_output_path
from tillhouse.sources.csv_files import read_csv, write_csv

_LINE_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "price_cents",
    "freight_cents",
)
_PRODUCT_COLUMNS = ("product_category_name_english",)
_SELLER_COLUMNS = ("seller_city", "seller_state")
_ORDER_COLUMNS = (
    "order_status",
    PURCHASED_AT,
    *CUSTOMER_DETAILS,
    "payment_types",
    "max_installments",
    "review_score",
    "delivery_days",
    "is_late_delivery",
)


def denormalize_lines(
    sales: DataFrame, products: DataFrame, sellers: DataFrame, fact_orders: DataFrame
) -> DataFrame:
    """Enrich every order line with the main product, seller and order fact columns."""
    # Join the order fact last because it adds the most bytes per row.
    wide_df = lookup(
        sales, products.select("product_id", *_PRODUCT_COLUMNS), "product_id"
    )
    wide_df = lookup(
        wide_df, sellers.select("seller_id", *_SELLER_COLUMNS), "seller_id"
    )
    wide_df = lookup(
        wide_df, fact_orders.select("order_id", *_ORDER_COLUMNS), "order_id"
    )
    return flatten_arrays(
        wide_df.select(
            *_LINE_COLUMNS, *_PRODUCT_COLUMNS, *_SELLER_COLUMNS, *_ORDER_COLUMNS
        )
    )


def wide_table_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all order lines as one wide CSV table, then read it back and return it."""
    marketplace = Marketplace.open(spark, data_dir)
    fact_orders = order_fact(
        marketplace.orders,
        marketplace.accounts,
        marketplace.payment_summary,
        marketplace.review_summary,
    )
    wide_df = denormalize_lines(
        marketplace.sales,
        marketplace.english_categories,
        marketplace.seller_addresses,
        fact_orders,
    )
    path = resolve_output_path(spark, output_dir, "wide_order_lines")
    write_csv(wide_df, path, mode="overwrite")
    return read_csv(spark, path, dict(wide_df.dtypes))
