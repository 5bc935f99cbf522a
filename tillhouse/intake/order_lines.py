"""Load manually entered records into the warehouse as order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, lit, when

from tillhouse.functions.parsing import read_time
from tillhouse.functions.times import PERIOD_COLUMNS, PURCHASED_AT, period_columns
from tillhouse.intake.records import enrich_submissions, cast_numeric_fields
from tillhouse.intake.sellers import (
    SELLER_LOCATION_FIELDS,
    fill_seller_locations,
    deduplicate_sellers,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_null_keys
from tillhouse.plans.marketplace import Marketplace
from tillhouse.scratch import resolve_output_path, pin
from tillhouse.sources.parquet import append_new_rows
from tillhouse.sources.schemas import REQUIRED_IDS

_ID_COLUMNS = REQUIRED_IDS["raw_order_items"]


def to_order_lines(
    records: DataFrame, products: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Build order lines by joining typed records with all three required ids to the dimensions."""
    category_col = "product_category_name_english"
    product_lookup = products.select(
        "product_id", category_col, lit(True).alias("listed")
    )
    lines = lookup(drop_null_keys(records, _ID_COLUMNS), product_lookup, "product_id")
    lines = fill_seller_locations(lines, sellers, flag="known_seller")
    return lines.withColumns(period_columns(read_time(PURCHASED_AT))).select(
        "submission_id",
        *_ID_COLUMNS,
        "price",
        "freight_value",
        (col("price") + col("freight_value")).alias("item_total"),
        *PERIOD_COLUMNS,
        isnotnull("listed").alias("known_product"),
        "known_seller",
        category_col,
        *SELLER_LOCATION_FIELDS,
    )


def find_records_missing_ids(records: DataFrame) -> DataFrame:
    """Return records that lack a required id, listing the null id columns in `missing_ids`."""
    missing_ids = concat_ws(",", *(when(isnull(name), name) for name in _ID_COLUMNS))
    return records.withColumn("missing_ids", missing_ids).filter(
        col("missing_ids") != ""
    )


def intake_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append submissions to the table of entered order lines, and return that table.

    Records that lack an id go to a quarantine table instead. Submissions that are already stored
    are skipped, so reloading a batch is idempotent.
    """
    marketplace = Marketplace.open(spark, data_dir)
    wide = marketplace.raw("merged_records").drop("line_no")
    enriched = enrich_submissions(
        marketplace.raw("submissions"), wide.columns, deduplicate_sellers(wide)
    )
    records = pin(cast_numeric_fields(enriched, wide.columns))
    quarantine_path = resolve_output_path(spark, output_dir, "entered_lines_quarantine")
    append_new_rows(find_records_missing_ids(records), quarantine_path, "submission_id")
    lines = to_order_lines(
        records, marketplace.english_categories, marketplace.seller_addresses
    )
    return append_new_rows(
        lines, resolve_output_path(spark, output_dir, "entered_lines"), "submission_id"
    )
