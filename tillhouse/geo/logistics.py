"""Freight cost by distance, seller coverage and depot placement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    element_at,
    floor,
    lit,
)

from tillhouse.functions.distance import great_circle_km
from tillhouse.geo.places import (
    ZIP,
    compute_zip_centres,
    with_coordinates,
    materialise_zip_centres,
    filter_valid_points,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.kmeans import nearest_centroid, fit_centroids
from tillhouse.operators.nearest import find_nearest_sites
from tillhouse.operators.rows import project
from tillhouse.plans.marketplace import Marketplace
from tillhouse.plans.star import add_order_measures
from tillhouse.reports.sales import sales_aggregates
from tillhouse.scratch import pin

_CUSTOMER_ZIP = f"customer_{ZIP}"

# K-means convergence tolerance: the distance in degrees from a depot to its demand centroid.
DEPOT_TOLERANCE = 0.04


def with_distance(
    lines: DataFrame, customer_orders: DataFrame, sellers: DataFrame, centres: DataFrame
) -> DataFrame:
    """Join lines to orders and sellers, and add the `distance_km` between their zip prefixes."""
    lines = lookup(lines, with_coordinates(sellers, centres, "seller"), "seller_id")
    lines = lookup(
        lines, with_coordinates(customer_orders, centres, "customer"), "order_id"
    )
    distance = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return lines.withColumn("distance_km", distance)


def distance_bands(shipped_sales: DataFrame, band_km: int = 250) -> DataFrame:
    """Aggregate sales, mean freight and mean delivery time by distance band (-1 if unknown)."""
    band = coalesce(floor(col("distance_km") / band_km) * band_km, lit(-1))
    return shipped_sales.groupBy(band.cast("int").alias("band_start_km")).agg(
        *sales_aggregates(),
        avg("freight_cents").alias("mean_freight_cents"),
        avg("delivery_days").alias("mean_delivery_days"),
    )


def seller_coverage(
    customers: DataFrame, sellers: DataFrame, centres: DataFrame, radius_km: int = 50
) -> DataFrame:
    """Find the nearest seller and count sellers within `radius_km` per geocoded customer prefix."""
    prefixes = with_coordinates(
        customers.select(_CUSTOMER_ZIP).distinct(), centres, "customer", "inner"
    )
    sites = with_coordinates(sellers, centres, "seller", "inner")
    nearest_sellers = find_nearest_sites(
        project(
            prefixes,
            {"point": _CUSTOMER_ZIP, "lat": "customer_lat", "lng": "customer_lng"},
        ),
        project(sites, {"site": "seller_id", "lat": "seller_lat", "lng": "seller_lng"}),
        radius_km,
    )
    return nearest_sellers.toDF(
        _CUSTOMER_ZIP, "seller_id", "distance_km", f"sellers_within_{radius_km}km"
    )


def place_depots(
    customer_orders: DataFrame, centres: DataFrame, num_depots: int = 12
) -> DataFrame:
    """Place depots using k-means weighted by order count, and assign each zip prefix to one.

    Centroids start at the prefixes with the most orders. Each iteration reduces the total squared
    distance from orders to their depots.
    """
    axes = ("centre_lat", "centre_lng")
    demand = customer_orders.groupBy(col(_CUSTOMER_ZIP).alias(ZIP))
    demand = pin(demand.agg(count("*").alias("order_count")).join(centres, ZIP))
    top_centres = (
        demand.orderBy(desc("order_count"), ZIP).select(*axes).take(num_depots)
    )
    initial_centroids = [tuple(row) for row in top_centres] or [(0.0, 0.0)]
    centroids = fit_centroids(
        demand, axes, "order_count", initial_centroids, DEPOT_TOLERANCE
    )
    assigned = demand.select(
        ZIP, "order_count", nearest_centroid(axes, centroids).alias("depot_no")
    )
    lats, lngs = (
        element_at(lit(list(axis)), col("depot_no")) for axis in zip(*centroids)
    )
    return assigned.withColumns({"depot_lat": lats, "depot_lng": lngs})


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freight and delivery time by seller-to-customer distance, in 250 km bands."""
    marketplace = Marketplace.open(spark, data_dir)
    centres = materialise_zip_centres(marketplace.raw("raw_geolocation"))
    orders = add_order_measures(
        lookup(marketplace.orders, marketplace.account_prefixes, "customer_id", "inner")
    )
    return distance_bands(
        with_distance(marketplace.sales, orders, marketplace.seller_addresses, centres)
    )


def nearest_seller_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find underserved areas from each prefix's nearest seller and seller count within 50 km."""
    marketplace = Marketplace.open(spark, data_dir)
    centres = materialise_zip_centres(marketplace.raw("raw_geolocation"))
    return seller_coverage(
        marketplace.raw("raw_customers"), marketplace.seller_addresses, centres
    )


def depot_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose up to twelve depot sites close to demand, and the prefixes each would serve."""
    marketplace = Marketplace.open(spark, data_dir)
    orders = lookup(
        marketplace.order_customer_ids,
        marketplace.account_prefixes,
        "customer_id",
        "inner",
    )
    return place_depots(
        orders,
        compute_zip_centres(filter_valid_points(marketplace.raw("raw_geolocation"))),
    )
