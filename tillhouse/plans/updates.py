"""Incrementally update stored orders and fact tables from later exports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.functions.columns import nulls_last_key, quoted
from tillhouse.functions.times import (
    PERIOD_COLUMNS,
    timestamp_literal,
    descending_time_key,
    period_columns,
)
from tillhouse.operators.joins import lookup, split_by_bloom_filter
from tillhouse.operators.rows import flatten_arrays, deduplicate_by_key, stack
from tillhouse.plans import staging
from tillhouse.plans.marketplace import Marketplace
from tillhouse.plans.star import ORDER_DETAILS, line_fact, order_fact
from tillhouse.scratch import resolve_output_path, pin
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.schemas import COLUMN_TYPES, declared_schema

ORDER_COLUMNS = tuple(COLUMN_TYPES["raw_orders"])


def filter_valid_versions(updates: DataFrame) -> DataFrame:
    """Return the exported order versions that have both an order ID and a customer ID."""
    return staging.drop_missing_ids(updates, "raw_orders").select(
        *ORDER_COLUMNS, "exported_at"
    )


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return each order's latest version, unparsed. Ties go to the row that sorts first."""
    return deduplicate_by_key(
        filter_valid_versions(updates),
        ["order_id"],
        [descending_time_key("exported_at")],
    )


def apply_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest version of each order into the staged `orders`, keeping their columns."""
    latest_versions = staging.parse_order_timestamps(get_latest_versions(updates))
    unchanged_orders = orders.join(
        latest_versions.select("order_id"), "order_id", "left_anti"
    )
    return stack([unchanged_orders, latest_versions]).selectExpr(
        *map(quoted, orders.columns)
    )


def monthly_order_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a table keyed by order ID and partitioned by purchase month.

    Monthly partitions limit rewrites because updates mostly affect recent months.
    """
    return PartitionedTable(spark, path, key=["order_id"], partition_by=PERIOD_COLUMNS)


def initialize_order_table(table: PartitionedTable, orders: DataFrame) -> None:
    """Write staged orders as the initial snapshot, which any update supersedes."""
    metadata_columns = {
        "exported_at": lit(None).cast("timestamp_ntz"),
        "outcome": lit("kept"),
        "exported_text": lit(None).cast(f"struct<{declared_schema('raw_orders')}>"),
    }
    table.create(
        orders.select(*ORDER_COLUMNS).withColumns(metadata_columns | period_columns())
    )


def merge_order_updates(table: PartitionedTable, updates: DataFrame) -> None:
    """Upsert a batch of versions into the order table. Batches may be replayed or out of order.

    The table retains the raw strings of each current version, because versions with the same
    export timestamp are tie-broken by string comparison, even across batches.
    """
    incoming = pin(
        get_latest_versions(updates).withColumn("exported_text", struct(*ORDER_COLUMNS))
    )
    existing = table.matching(incoming).select(
        "order_id", struct("exported_at", "exported_text", "outcome").alias("held")
    )
    is_newer = col("exported_at") > col("held.exported_at")
    wins_tiebreak = (col("exported_at") == col("held.exported_at")) & (
        nulls_last_key(ORDER_COLUMNS, "exported_text")
        < nulls_last_key(ORDER_COLUMNS, "held.exported_text")
    )
    accepted_updates = incoming.join(existing, "order_id", "left").filter(
        col("held.exported_at").isNull() | is_newer | wins_tiebreak
    )
    outcome = when(col("held.outcome") != "inserted", "updated").otherwise("inserted")
    upserts = staging.parse_order_timestamps(accepted_updates).withColumns(
        {"outcome": outcome, **period_columns()}
    )
    table.merge(pin(upserts.drop("held")))


def split_by_export_time(updates: DataFrame, batches: int) -> list[DataFrame]:
    """Split a backlog of updates into batches covering equal intervals of export time."""
    min_time, max_time = updates.agg(F.min("exported_at"), F.max("exported_at")).first()
    if min_time is None:
        return []
    interval = (max_time - min_time) / batches + timedelta(seconds=1)
    bounds = [
        timestamp_literal(str(min_time + interval * i)) for i in range(batches + 1)
    ]
    exported_at = col("exported_at")
    return [
        updates.filter((exported_at >= start) & (exported_at < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def refresh_order_fact(
    table: PartitionedTable, changed_orders: DataFrame, marketplace: Marketplace
) -> None:
    """Rebuild fact rows for the staged `changed_orders`, rewriting only the affected partitions.

    An order is removed from its old partition even if its customer is now unknown and no row
    replaces it. Orders that are already up to date are skipped, so replays cause no rewrite.
    """
    incoming = pin(changed_orders.select(*ORDER_COLUMNS))
    order_struct = struct(*ORDER_COLUMNS)
    existing = table.matching(incoming).select(order_struct.alias("held"))
    changed_orders = pin(
        incoming.join(existing, order_struct == col("held"), "left_anti")
    )
    order_ids = changed_orders.select("order_id")
    payments = lookup(marketplace.payments, order_ids, "order_id", "left_semi")
    reviews = lookup(
        staging.stage_reviews(marketplace.raw("raw_reviews")),
        order_ids,
        "order_id",
        "left_semi",
    )
    customer_ids = changed_orders.select("customer_id").distinct()
    customers = lookup(
        marketplace.raw("raw_customers"), customer_ids, "customer_id", "left_semi"
    )
    fact_rows = order_fact(
        changed_orders,
        staging.stage_customers(customers, keep_all_ids=True),
        staging.summarize_payments(payments),
        staging.summarize_reviews(reviews),
    )
    table.merge(pin(flatten_arrays(fact_rows)), replacing=order_ids)


def refresh_line_fact(table: PartitionedTable, changed_orders: DataFrame) -> None:
    """Update stored lines from the staged `changed_orders`, moving them across partitions if needed.

    Lines that already match their order do not trigger a partition rewrite.
    """
    table.recover()
    order_details = pin(
        changed_orders.select("order_id", struct(*ORDER_DETAILS).alias("now"))
    )
    candidates, _ = split_by_bloom_filter(table.read(), order_details, "order_id")
    lines = lookup(candidates, order_details, "order_id", "inner")
    stale_lines = lines.filter(struct(*ORDER_DETAILS) != col("now"))
    updated_lines = stale_lines.withColumns(
        {name: col("now")[name] for name in ORDER_DETAILS}
    )
    fact_rows = pin(updated_lines.withColumns(period_columns()).drop("now"))
    table.merge(fact_rows, replacing=fact_rows.select("order_id").distinct())


def orders_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert later exports into the order table, keeping the latest version of each order.

    The first run initializes the table from the staged orders. `outcome` is 'kept' (unchanged since
    the initial load), 'updated' or 'inserted'. More `batches` mean less rework after a failure.
    """
    marketplace = Marketplace.open(spark, data_dir)
    table = monthly_order_table(spark, resolve_output_path(spark, output_dir, "orders"))
    if not table.exists():
        initialize_order_table(table, marketplace.orders)
    for batch in split_by_export_time(marketplace.raw("raw_order_updates"), batches):
        merge_order_updates(table, batch)
    return table.read().select(*ORDER_COLUMNS, "exported_at", "outcome")


def fact_orders_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the order fact from the update log, rewriting only the affected monthly partitions.

    The first run initializes the table from the staged orders, keeping all customer IDs.
    """
    marketplace = Marketplace.open(spark, data_dir)
    table = monthly_order_table(
        spark, resolve_output_path(spark, output_dir, "fact_orders_by_month")
    )
    if not table.exists():
        orders = marketplace.orders.select(*ORDER_COLUMNS)
        table.create(
            order_fact(
                orders,
                marketplace.accounts,
                marketplace.payment_summary,
                marketplace.review_summary,
            )
        )
    changed_orders = staging.parse_order_timestamps(
        get_latest_versions(marketplace.raw("raw_order_updates"))
    )
    refresh_order_fact(table, changed_orders, marketplace)
    return table.read()


def fact_order_items_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the order line fact from the update log to keep it consistent with the orders.

    The first run initializes the table from the staged lines. A line that arrives before its order
    stays in the partition for missing purchase timestamps until an update supplies the order.
    """
    marketplace = Marketplace.open(spark, data_dir)
    table = monthly_order_table(
        spark, resolve_output_path(spark, output_dir, "fact_order_items_by_month")
    )
    if not table.exists():
        table.create(
            line_fact(
                marketplace.lines,
                marketplace.order_headers,
                marketplace.products,
                marketplace.sellers,
            )
        )
    changed_orders = staging.parse_order_timestamps(
        get_latest_versions(marketplace.raw("raw_order_updates"))
    )
    refresh_line_fact(table, changed_orders)
    return table.read()
