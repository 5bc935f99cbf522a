"""Data profiling checks to run on the raw tables before a load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.columns import column, total
from tillhouse.functions.parsing import read_money, read_score, read_time
from tillhouse.functions.times import DELIVERED_AT, ESTIMATED_DELIVERY, PURCHASED_AT
from tillhouse.operators.cells import unpivot_tables, add_column_metadata
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import stack
from tillhouse.sources.raw import read_tables
from tillhouse.sources.schemas import EXPORT_FILES, PRIMARY_KEYS

# Columns converted during cleaning, mapped to their parsers.
CONVERTED_COLUMNS = {
    "raw_orders": dict.fromkeys(
        (PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY), read_time
    ),
    "raw_order_items": dict.fromkeys(("price", "freight_value"), read_money),
    "raw_payments": {"payment_value": read_money},
    "raw_reviews": {"review_score": read_score},
}

# Foreign keys between the raw tables, as (child table, child column, parent table).
FOREIGN_KEYS = (
    ("raw_orders", "customer_id", "raw_customers"),
    ("raw_order_items", "order_id", "raw_orders"),
    ("raw_payments", "order_id", "raw_orders"),
    ("raw_reviews", "order_id", "raw_orders"),
    ("raw_order_items", "product_id", "raw_products"),
    ("raw_order_items", "seller_id", "raw_sellers"),
    ("raw_products", "product_category_name", "raw_category_translation"),
    ("raw_customers", "customer_zip_code_prefix", "raw_geolocation"),
    ("raw_sellers", "seller_zip_code_prefix", "raw_geolocation"),
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value count and max length.

    Each table is scanned once, and values are partially aggregated before the shuffle.
    """
    value, frequency = col("cell"), col("count")
    metrics = {
        "row_count": F.sum(frequency),
        "null_count": F.sum(when(value.isNull(), frequency)),
        "distinct_count": count(value),
        "top_count": F.max(when(value.isNotNull(), frequency)),
    }
    value_counts = unpivot_tables(tables).groupBy("column_no", value).count()
    column_stats = value_counts.groupBy("column_no").agg(
        F.max(length(value)).alias("longest"),
        *(c.alias(name) for name, c in metrics.items()),
    )
    return add_column_metadata(column_stats, tables).select(
        "table_name",
        "column_name",
        *(zeroifnull(name).alias(name) for name in metrics),
        when(col("column_type") == "string", col("longest")).alias("max_length"),
    )


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that have conflicting rows, along with the columns that differ."""
    # Duplicate keys are rare, so find them first without shuffling the other columns.
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1)
    versions = lookup(df, duplicate_keys, key, "left_semi").groupBy(
        *map(column, df.columns)
    )
    versions = versions.agg(count("*").alias("_copies"))
    # Wrap values in a struct so that min and max do not ignore nulls.
    wrapped = {name: struct(column(name)) for name in df.columns if name != key}
    diff_cols = (
        when(F.min(value) != F.max(value), name) for name, value in wrapped.items()
    )
    return (
        versions.groupBy(column(key).cast("string").alias("key_value"))
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("versions"),
            concat_ws(",", *diff_cols).alias("differing_columns"),
        )
        .filter(col("versions") > 1)
    )


def count_orphans(
    child: DataFrame, child_column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return one row counting the child rows whose foreign key is null or not in the parent."""
    child_keys = child.select(
        column(child_column).alias("target"), lit(True).alias("is_child")
    )
    by_key = child_keys.union(parent.select(column(key), lit(False))).groupBy("target")
    by_key = by_key.agg(
        expr("count_if(is_child) children"), expr("every(is_child) missing")
    )
    child_count = col("children")
    is_orphan = expr("missing AND target IS NOT NULL")
    return by_key.agg(
        total(child_count).alias("child_rows"),
        total(when(isnull("target"), child_count)).alias("null_rows"),
        total(when(is_orphan, child_count)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the nine exports for nulls, distinct values, skew and length."""
    return profile_columns(read_tables(spark, data_dir, EXPORT_FILES))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable timestamps, amounts and scores that cleaning would silently set to null."""
    failure_dfs = []
    for name, df in read_tables(spark, data_dir, CONVERTED_COLUMNS).items():
        parsers = CONVERTED_COLUMNS[name].items()
        unparsed = df.select(
            lit(name).alias("table_name"),
            *(when(parse(c).isNull(), col(c)).alias(c) for c, parse in parsers),
        )
        failure_dfs.append(
            unparsed.unpivot("table_name", None, "column_name", "raw_value")
        )
    failures = stack(failure_dfs).filter(isnotnull("raw_value"))
    return failures.groupBy(*failures.columns).agg(count("*").alias("occurrences"))


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order, customer, product and seller keys whose duplicate rows conflict."""
    table_names = ("raw_orders", "raw_customers", "raw_products", "raw_sellers")
    return stack(
        find_key_conflicts(df, PRIMARY_KEYS[name]).select(
            lit(name).alias("table_name"), "*"
        )
        for name, df in read_tables(spark, data_dir, table_names).items()
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw foreign key violations, which become nulls or dropped rows in the build."""
    tables = read_tables(spark, data_dir, EXPORT_FILES)
    return stack(
        count_orphans(
            tables[child], foreign_key, tables[parent], PRIMARY_KEYS[parent]
        ).select(
            lit(child).alias("child_table"),
            lit(foreign_key).alias("child_column"),
            lit(parent).alias("parent_table"),
            "*",
        )
        for child, foreign_key, parent in FOREIGN_KEYS
    )
