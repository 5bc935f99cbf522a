"""Substitute product recommendations."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.alike import find_nearest_neighbours
from tillhouse.plans.marketplace import Marketplace

SIZE_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def find_substitutes(products: DataFrame, k: int = 5) -> DataFrame:
    """Find each product's `k` nearest neighbours within its category, by weight and size.

    `size_ratio` is the largest factor by which any of the four measurements differs, so 1 means
    identical. Products are excluded unless they have a category and four positive measurements.
    """
    matches = find_nearest_neighbours(
        products, "product_id", "product_category_name", SIZE_COLUMNS, k
    )
    return matches.toDF("product_id", "place", "similar_product_id", "size_ratio")


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five substitutes of similar weight and size for each product, including unsold ones."""
    return find_substitutes(Marketplace.open(spark, data_dir).catalogue)
