"""Derive zip prefix centres and canonical city names from noisy location data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, count_if, expr, sort_array

from tillhouse.functions.distance import great_circle_km
from tillhouse.functions.text import city_key, tidy_state
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import deduplicate_by_key, project, drop_null_keys, stack
from tillhouse.operators.running import compute_order_statistics
from tillhouse.plans.staging import select_geolocation_points
from tillhouse.scratch import pin
from tillhouse.sources.raw import read_table, read_tables

ZIP = "zip_code_prefix"

# The coordinates of a prefix with up to this many points fit in under 1 MB.
MAX_IN_MEMORY_POINTS = 20_000

# Tables with city and state columns, mapped to their column name prefix.
_PLACE_TABLES = {
    "raw_customers": "customer",
    "raw_sellers": "seller",
    "raw_geolocation": "geolocation",
}


def filter_valid_points(raw_geolocation: DataFrame) -> DataFrame:
    """Return points with a zip prefix and in-range coordinates, keeping duplicates."""
    points = select_geolocation_points(raw_geolocation).toDF(ZIP, "lat", "lng")
    return points.filter("lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180")


def compute_zip_centres(
    points: DataFrame, few_points: int = MAX_IN_MEMORY_POINTS
) -> DataFrame:
    """Compute the exact median latitude and longitude of each zip prefix's distinct points.

    The median is robust to outliers. Points are counted first: prefixes with up to `few_points`
    are sorted in memory within one task, and only larger ones need a distributed sort.
    """
    skewed_keys = (
        points.groupBy(ZIP).count().filter(col("count") > few_points).select(ZIP)
    )
    if skewed_keys.isEmpty():
        return _compute_in_memory_medians(points)
    regular, skewed = (
        lookup(points, skewed_keys, ZIP, how) for how in ("left_anti", "left_semi")
    )
    return _compute_in_memory_medians(regular).unionByName(
        _compute_distributed_medians(skewed)
    )


def materialise_zip_centres(raw_geolocation: DataFrame) -> DataFrame:
    """Materialise the zip centres once for jobs that join to them several times."""
    return pin(compute_zip_centres(filter_valid_points(raw_geolocation)))


def with_coordinates(
    df: DataFrame, centres: DataFrame, entity: str, how: str = "left"
) -> DataFrame:
    """Add `<entity>_lat` and `<entity>_lng` by joining centres on `<entity>_zip_code_prefix`."""
    projection = {
        f"{entity}_{ZIP}": ZIP,
        f"{entity}_lat": "centre_lat",
        f"{entity}_lng": "centre_lng",
    }
    return lookup(df, project(centres, projection), f"{entity}_{ZIP}", how)


def compute_centres_with_outliers(
    raw_geolocation: DataFrame, outlier_km: float = 50
) -> DataFrame:
    """Return each prefix's centre, distinct point count and count of points beyond `outlier_km`."""
    points = filter_valid_points(raw_geolocation)
    centre_cols = ("centre_lat", "centre_lng")
    is_outlier = great_circle_km("lat", "lng", *centre_cols) > outlier_km
    counts = lookup(points.distinct(), compute_zip_centres(points), ZIP).groupBy(
        ZIP, *centre_cols
    )
    counts = counts.agg(
        count("*").alias("points"), count_if(is_outlier).alias("stray_points")
    )
    return counts.select(ZIP, "points", *centre_cols, "stray_points")


def find_canonical_spellings(locations: DataFrame) -> DataFrame:
    """Return the count, city key and most frequent variant for each `state` and `spelling`."""
    non_null = drop_null_keys(locations, ["state", "spelling"])
    counts = non_null.groupBy(tidy_state("state").alias("state"), "spelling")
    # Aggregate first so the accent decomposition UDF sees each spelling only once per state.
    counts = pin(
        counts.agg(count("*").alias("uses")).withColumn(
            "city_key", city_key("spelling")
        )
    )
    key_cols = ["state", "city_key"]
    canonical = deduplicate_by_key(counts, key_cols, [-col("uses")])
    canonical = canonical.select(*key_cols, col("spelling").alias("standard_spelling"))
    return lookup(counts, canonical, key_cols).select(
        *counts.columns, "standard_spelling"
    )


def zip_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zip prefix's centre and count the outliers more than 50 km from it."""
    return compute_centres_with_outliers(read_table(spark, data_dir, "raw_geolocation"))


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling in the source tables to the most common variant in its state."""
    tables = read_tables(spark, data_dir, _PLACE_TABLES)
    return find_canonical_spellings(
        stack(
            project(
                tables[name], {"state": f"{entity}_state", "spelling": f"{entity}_city"}
            )
            for name, entity in _PLACE_TABLES.items()
        )
    )


def _compute_in_memory_medians(points: DataFrame) -> DataFrame:
    arrays = (sort_array(collect_list(axis)).alias(axis) for axis in ("lat", "lng"))
    medians = (
        f"({axis}[int((size({axis}) - 1) / 2)] + {axis}[int(size({axis}) / 2)]) / 2 centre_{axis}"
        for axis in ("lat", "lng")
    )
    # Repartition first so deduplication and aggregation share one shuffle.
    return (
        points.repartition(ZIP)
        .distinct()
        .groupBy(ZIP)
        .agg(*arrays)
        .selectExpr(ZIP, *medians)
    )


def _compute_distributed_medians(points: DataFrame) -> DataFrame:
    coordinates = points.distinct().unpivot(ZIP, ["lat", "lng"], "axis", "degrees")
    median_ranks = {
        "lower": expr("(value_count + 1) DIV 2"),
        "upper": expr("value_count DIV 2 + 1"),
    }
    medians = (
        expr(f"max(IF(axis = '{axis}', (lower + upper) / 2, NULL)) AS centre_{axis}")
        for axis in ("lat", "lng")
    )
    return (
        compute_order_statistics(coordinates, [ZIP, "axis"], "degrees", median_ranks)
        .groupBy(ZIP)
        .agg(*medians)
    )
