"""SCD Type 2 history of order statuses, which a rebuild from the latest export would lose."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last, isnull, lit, struct

from tillhouse.operators.rows import deduplicate_by_key, stack
from tillhouse.operators.running import (
    group_sum,
    group_and_order,
    max_before,
    min_before,
    sum_before,
)
from tillhouse.plans.marketplace import Marketplace
from tillhouse.plans.updates import filter_valid_versions
from tillhouse.scratch import resolve_output_path, pin
from tillhouse.sources.parquet import replace_table


def build_status_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one row per order and contiguous status period from staged orders and their updates.

    The staged order is the initial version and has a null `valid_from`. Most orders are never
    updated, and those bypass the sort.
    """
    versions = deduplicate_by_key(
        filter_valid_versions(updates), ["order_id", "exported_at"]
    )
    updated_ids = filter_valid_versions(updates).select(
        "order_id", lit(True).alias("updated")
    )
    initial_df = orders.select("order_id", "order_status")
    initial_df = pin(initial_df.join(updated_ids.distinct(), "order_id", "left"))
    timeline = stack(
        [
            initial_df.filter("updated").drop("updated"),
            versions.select(
                "order_id", "order_status", col("exported_at").alias("valid_from")
            ),
        ]
    )
    never_updated = initial_df.filter(isnull("updated")).withColumn("period_no", lit(1))
    return stack([never_updated, _close_periods(_status_changes(timeline))]).select(
        "order_id",
        "period_no",
        "order_status",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one validity period per order and status change, and return the written table."""
    marketplace = Marketplace.open(spark, data_dir)
    periods = build_status_history(
        marketplace.order_headers, marketplace.raw("raw_order_updates")
    )
    return replace_table(
        periods, resolve_output_path(spark, output_dir, "order_status_history")
    )


def _status_changes(timeline: DataFrame) -> DataFrame:
    versions = group_and_order(timeline, ["order_id"], ["valid_from"]).add(
        previous=max_before(struct("valid_from", "order_status"))
    )
    same_status = col("order_status").eqNullSafe(col("previous.order_status"))
    return versions.rows.filter(isnull("previous") | ~same_status).drop("previous")


def _close_periods(changes: DataFrame) -> DataFrame:
    changes_desc = group_and_order(
        changes, ["order_id"], [desc_nulls_last("valid_from")]
    ).add(
        valid_to=min_before("valid_from"),
        later=sum_before(lit(1)),
        periods=group_sum(lit(1)),
    )
    return changes_desc.rows.withColumn(
        "period_no", (col("periods") - col("later")).cast("int")
    )
