"""Suggest corrections for manual review by cross-checking tables. No data is modified."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, to_date, when

from tillhouse.functions.parsing import cents, parse_entered_number
from tillhouse.functions.text import normalise_id, tidy_state
from tillhouse.functions.times import PURCHASED_AT
from tillhouse.geo.places import ZIP
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import project, drop_null_keys, stack
from tillhouse.plans.marketplace import Marketplace
from tillhouse.sources.raw import read_tables
from tillhouse.sources.schemas import PRIMARY_KEYS


def majority_state_by_prefix(raw_geolocation: DataFrame) -> DataFrame:
    """Return `zip_state` for each zip prefix where more than half of the non-null states agree."""
    columns = {ZIP: f"geolocation_{ZIP}", "state": tidy_state("geolocation_state")}
    state_counts = (
        drop_null_keys(project(raw_geolocation, columns), columns)
        .groupBy(*columns)
        .count()
    )
    top_states = state_counts.groupBy(ZIP).agg(
        max_by("state", "count").alias("zip_state"),
        (F.max("count") / F.sum("count")).alias("agreement"),
    )
    return top_states.filter(col("agreement") > 0.5)


def find_state_mismatches(
    accounts: DataFrame, sellers: DataFrame, zip_states: DataFrame
) -> DataFrame:
    """Return accounts and sellers whose state is missing or does not match their zip prefix."""
    addresses = stack(
        df.select(
            lit(party).alias("party"),
            col(f"{party}_id").alias("party_id"),
            col(f"{party}_{ZIP}").alias(ZIP),
            tidy_state(f"{party}_state").alias("given_state"),
        )
        for party, df in (("customer", accounts), ("seller", sellers))
    )
    mismatches = lookup(addresses, zip_states, ZIP, "inner").filter(
        "NOT given_state <=> zip_state"
    )
    return mismatches.select(*addresses.columns, "zip_state", "agreement")


def find_mistyped_ids(
    submissions: DataFrame, reference: DataFrame, id_column: str
) -> DataFrame:
    """Return submitted IDs that differ only in case or whitespace from exactly one known ID."""
    grouped_ids = reference.groupBy(normalise_id(id_column).alias("key"))
    id_bounds = grouped_ids.agg(
        F.min(id_column).alias("known_id"), F.max(id_column).alias("last_id")
    )
    submitted_ids = submissions.select(
        "submission_id",
        lit(id_column).alias("field"),
        col(id_column).alias("typed_id"),
        normalise_id(id_column).alias("key"),
    )
    matched = lookup(
        submitted_ids,
        id_bounds.filter("known_id = last_id AND key != ''"),
        "key",
        "inner",
    )
    return matched.filter("typed_id != known_id").drop("key", "last_id")


def find_implausible_prices(
    submissions: DataFrame, dated_sales: DataFrame, max_ratio: int = 3
) -> DataFrame:
    """Return submitted prices more than `max_ratio` times above or below the last sale price.

    The last sale price is the product's minimum price on its latest sale date on or before the
    submission date. Sales and submissions are first aggregated by day, so the window sorts at most
    one row per calendar day, even for high-volume products.
    """
    price = col("price_cents")
    daily_keys = ["product_id", "day"]
    submitted_prices = submissions.select(
        "submission_id",
        "product_id",
        to_date("submitted_at").alias("day"),
        parse_entered_number("price", "double").alias("entered_price"),
    )
    sale_prices = dated_sales.select(
        "product_id", to_date(PURCHASED_AT).alias("day"), price
    )
    daily_prices = (
        stack([sale_prices, submitted_prices])
        .groupBy(*daily_keys)
        .agg(F.min(when(price > 0, price)).alias("low"))
    )
    sale = expr("nvl2(low, struct(day AS last_sold, low AS last_cents), NULL)")
    product_window = Window.partitionBy("product_id").orderBy("day")
    as_of_prices = daily_prices.select(
        *daily_keys, F.max(sale).over(product_window).alias("sale")
    ).select(*daily_keys, "sale.*")
    joined = lookup(submitted_prices, as_of_prices, daily_keys, "inner")
    # Fall back to floating point for amounts that overflow the conversion to cents.
    submitted_cents = coalesce(cents("entered_price"), col("entered_price") * 100)
    is_plausible = (submitted_cents / col("last_cents")).between(
        1 / max_ratio, max_ratio
    )
    output_columns = (
        "submission_id",
        "product_id",
        "entered_price",
        "last_sold",
        "last_cents",
    )
    return joined.filter(~is_plausible).select(*output_columns)


def address_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fixes for customer and seller states that are missing or contradict the zip prefix."""
    marketplace = Marketplace.open(spark, data_dir)
    zip_states = majority_state_by_prefix(marketplace.raw("raw_geolocation"))
    return find_state_mismatches(
        marketplace.accounts, marketplace.seller_addresses, zip_states
    )


def entered_id_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended seller or product ID for submitted IDs with no exact match."""
    tables = read_tables(
        spark, data_dir, ("submissions", "raw_sellers", "raw_products")
    )
    submissions = tables.pop("submissions")
    return stack(
        find_mistyped_ids(submissions, reference, PRIMARY_KEYS[name])
        for name, reference in tables.items()
    )


def entered_price_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag submitted prices far from the product's last sale price as of the submission date."""
    marketplace = Marketplace.open(spark, data_dir)
    return find_implausible_prices(
        marketplace.raw("submissions"), marketplace.dated_sales
    )
