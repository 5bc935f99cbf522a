"""Seller options for record entry, derived from existing records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    posexplode,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import deduplicate_by_key, drop_null_keys
from tillhouse.sources.raw import read_table

SELLER_LOCATION_FIELDS = ("seller_city", "seller_state")
SELLER_FIELDS = ("seller_id", *SELLER_LOCATION_FIELDS)


def build_seller_directory(records: DataFrame) -> DataFrame:
    """Return the distinct (seller id, city, state) entries. A seller can have more than one."""
    return records.select(*SELLER_FIELDS).distinct()


def build_seller_shortlist(
    records: DataFrame, order_col: str = "line_no", size: int = 50
) -> DataFrame:
    """Return the first `size` distinct entries ordered by `order_col`, numbered from 1."""
    entries = records.groupBy(*SELLER_FIELDS).agg(F.min(order_col).alias("first_seen"))
    earliest = entries.orderBy("first_seen", *SELLER_FIELDS).limit(size)
    sorted_entries = sort_array(collect_list(struct("first_seen", *SELLER_FIELDS)))
    numbered = earliest.agg(sorted_entries.alias("entries")).select(
        posexplode("entries")
    )
    return numbered.select((col("pos") + 1).alias("choice_no"), "col.*").drop(
        "first_seen"
    )


def deduplicate_sellers(records: DataFrame) -> DataFrame:
    """Return one entry per seller id, preferring entries that have a city and state."""
    return deduplicate_by_key(
        drop_null_keys(records.select(*SELLER_FIELDS), ["seller_id"]), ["seller_id"]
    )


def fill_seller_locations(
    records: DataFrame, sellers: DataFrame, flag: str | None = None
) -> DataFrame:
    """Overwrite the entered city and state with those from `sellers` where the seller id matches.

    If `flag` is given, add a column with that name indicating whether the seller matched.
    """
    locations = sellers.select(
        "seller_id", struct(*SELLER_LOCATION_FIELDS).alias("_place")
    )
    location = col("_place")
    matched = isnotnull("_place")
    updates = {
        name: when(matched, location[name]).otherwise(col(name))
        for name in SELLER_LOCATION_FIELDS
    }
    if flag:
        updates[flag] = matched
    return lookup(records, locations, "seller_id").withColumns(updates).drop("_place")


def seller_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every seller entry in the wide table, for the entry form's drop-down."""
    return build_seller_directory(read_table(spark, data_dir, "merged_records"))


def seller_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the first 50 seller entries for a menu. Numbers stay stable as records are added."""
    return build_seller_shortlist(read_table(spark, data_dir, "merged_records"))
