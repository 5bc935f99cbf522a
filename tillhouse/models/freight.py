"""Estimate freight cost from weight, dimensions and distance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.times import PURCHASED_AT, timestamp_literal
from tillhouse.geo.logistics import with_distance
from tillhouse.geo.places import materialise_zip_centres
from tillhouse.models import CUTOFF, learning
from tillhouse.operators.joins import lookup
from tillhouse.plans.marketplace import Marketplace
from tillhouse.scratch import resolve_output_path, pin

SALE_KEYS = ("order_id", "product_id", "seller_id")

# Volumetric weight divisor that carriers use to bill bulky parcels.
CM3_PER_KG = 6000

FEATURES = (
    "weight_kg",
    "volume_kg",
    "greatest(weight_kg, volume_kg)",
    "distance_km",
    "greatest(weight_kg, volume_kg) * nvl(distance_km, 0)",
    "greatest(weight_kg, volume_kg) * int(distance_km IS NULL)",
)


def build_freight_features(marketplace: Marketplace) -> DataFrame:
    """Return the freight features and maximum freight cost per order, product and seller."""
    sales = marketplace.sales.groupBy(*SALE_KEYS).agg(
        F.max("freight_cents").alias("freight_cents")
    )
    orders = lookup(marketplace.purchases, marketplace.account_prefixes, "customer_id")
    zip_centres = materialise_zip_centres(marketplace.raw("raw_geolocation"))
    sales_with_distance = with_distance(
        sales, orders, marketplace.seller_addresses, zip_centres
    )
    volume_expr = "double(product_length_cm) * product_height_cm * product_width_cm"
    return lookup(sales_with_distance, marketplace.catalogue, "product_id").selectExpr(
        *(*SALE_KEYS, PURCHASED_AT, "freight_cents", "distance_km"),
        "product_weight_g / 1000 AS weight_kg",
        f"{volume_expr} / {CM3_PER_KG} AS volume_kg",
    )


def freight_estimate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Predict per-unit freight for each sale from `cutoff` on, even if none was recorded."""
    sales = pin(build_freight_features(Marketplace.open(spark, data_dir)))
    is_test = col(PURCHASED_AT) >= timestamp_literal(cutoff)
    model = learning.fit_regressor(sales.filter(~is_test), FEATURES, "freight_cents")
    learning.save_model(model, resolve_output_path(spark, output_dir, "freight_model"))
    scored = learning.predict(model, sales.filter(is_test), "predicted_cents")
    return scored.select(*SALE_KEYS, "freight_cents", "predicted_cents")
