"""Streaming jobs for order versions, order lines and reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, date_format, struct, to_date
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.columns import nulls_last_key, coalesce_unknown
from tillhouse.functions.parsing import read_time
from tillhouse.functions.times import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    PURCHASED_AT,
    days,
    is_late,
    descending_time_key,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import drop_null_keys, repartition_evenly, stack
from tillhouse.plans import staging
from tillhouse.plans.marketplace import Marketplace
from tillhouse.plans.updates import ORDER_COLUMNS, filter_valid_versions
from tillhouse.reports.sales import SALES_MEASURES, sales_aggregates
from tillhouse.scratch import resolve_output_path, pin, temporary_pins
from tillhouse.sources import files
from tillhouse.sources.change_log import ChangeLog
from tillhouse.sources.raw import stream_table
from tillhouse.streaming.sinks import start_change_log_sink, start

# Approximate number of an order's reviews per salted join key.
REVIEWS_PER_SALT = 500

_PURCHASE_COLUMNS = ("customer_id", "purchased_at")
_REVIEW_COLUMNS = ("review_id", "answered_at", "review_score")


def order_state_table(spark: SparkSession, path: str) -> ChangeLog:
    """Return the table of each order's latest version, as strings, and first/last export times."""
    return ChangeLog(spark, path, _merge_order_versions)


def start_order_state(
    updates: DataFrame, table: ChangeLog, every: str | None = None
) -> StreamingQuery:
    """Maintain each order's latest version from a stream with duplicate and out-of-order updates.

    The table is the only state. Each batch appends its own latest versions without reading it.
    """
    exported_at = col("exported_at")
    export_times = {"first_exported_at": exported_at, "last_exported_at": exported_at}
    return start_change_log_sink(
        filter_valid_versions(updates).withColumns(export_times).drop("exported_at"),
        table,
        every,
    )


def category_sales_table(spark: SparkSession, path: str) -> ChangeLog:
    """Return the table of sales totals by month and category."""
    sums = [F.sum(name).alias(name) for name in SALES_MEASURES]
    return ChangeLog(
        spark, path, lambda totals: totals.groupBy("period", "category").agg(*sums)
    )


def start_category_sales(
    raw_lines: DataFrame,
    marketplace: Marketplace,
    table: ChangeLog,
    every: str | None = None,
) -> StreamingQuery:
    """Add each batch of order lines to the monthly category totals exactly once.

    The order month and product category lookups are snapshotted once, when the query starts.
    """
    period = date_format(to_date(PURCHASED_AT), "yyyy-MM").alias("period")
    category = col("product_category_name_english").alias("category")
    periods = pin(marketplace.purchases.select("order_id", period))
    categories = pin(marketplace.english_categories.select("product_id", category))

    def aggregate_sales(lines: DataFrame) -> DataFrame:
        sales = staging.add_cents_columns(staging.stage_lines(lines))
        for join_key, lookup_df in {
            "order_id": periods,
            "product_id": categories,
        }.items():
            # A small batch's keys are broadcast, so the lookup table is scanned but not shuffled.
            matched_df = lookup_df.join(
                lines.select(join_key).distinct(), join_key, "left_semi"
            )
            sales = lookup(sales, matched_df, join_key)
        group_keys = (
            coalesce_unknown(name).alias(name) for name in ("period", "category")
        )
        return sales.groupBy(*group_keys).agg(*sales_aggregates())

    def append_totals(batch_df: DataFrame, batch_id: int) -> None:
        table.append(aggregate_sales(batch_df), batch_id)

    table.declare(
        aggregate_sales(table.spark.createDataFrame([], raw_lines.schema)).schema
    )
    return start(raw_lines.writeStream.foreachBatch(append_totals), table.path, every)


def build_order_events(raw_orders: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Union purchases with one- and two-star reviews, filling missing columns with null."""
    purchases = staging.drop_missing_ids(raw_orders, "raw_orders").select(
        "order_id", "customer_id", read_time(PURCHASED_AT).alias("purchased_at")
    )
    answered_at = read_time("review_answer_timestamp").alias("answered_at")
    low_reviews = staging.stage_reviews(raw_reviews).filter(
        col("review_score").isin(1, 2)
    )
    low_reviews = low_reviews.select(
        "order_id", "review_id", answered_at, "review_score"
    )
    return stack(
        [
            drop_null_keys(purchases, ["purchased_at"]),
            drop_null_keys(low_reviews, ["answered_at"]),
        ]
    )


def low_review_alerts(
    purchases: DataFrame, reviews: DataFrame, within_days: int = 30
) -> DataFrame:
    """Join purchase events to the same order's review events up to `within_days` days later."""
    purchases = purchases.filter("purchased_at IS NOT NULL").select(
        "order_id", *_PURCHASE_COLUMNS
    )
    reviews = reviews.filter("answered_at IS NOT NULL").select(
        "order_id", *_REVIEW_COLUMNS
    )
    purchased_at = col("purchased_at")
    in_window = col("answered_at").between(
        purchased_at, purchased_at + days(within_days)
    )
    salt_counts = reviews.groupBy("order_id").agg(
        ceil(count("*") / REVIEWS_PER_SALT).alias("salts")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = lookup(df, salt_counts, "order_id", "inner")
        return repartition_evenly(
            joined_df.selectExpr(*df.columns, f"{salt_expr} AS salt"),
            "order_id",
            "salt",
        )

    purchases = add_salt(purchases, "explode(sequence(0, salts - 1))")
    reviews = add_salt(reviews, "pmod(hash(review_id, answered_at), salts)")
    return purchases.join(reviews, ["order_id", "salt"]).filter(in_window).drop("salt")


def start_alerts(
    events: DataFrame,
    alerts: ChangeLog,
    every: str | None = None,
    within_days: int = 30,
) -> StreamingQuery:
    """Append each low-review alert from the order events exactly once.

    Either side of the join may arrive arbitrarily late, so deduplicated events are retained
    indefinitely in a table. Each batch matches its new events using batch joins, salted so that an
    order with many reviews does not cause skew.
    """
    event_log = ChangeLog(alerts.spark, files.join(alerts.path, "events"))
    event_log.declare(events.schema)
    alerts.declare(events.schema)

    @temporary_pins(alerts.spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A small batch is broadcast, so the stored events are scanned but not shuffled.
        order_ids = pin(batch_df.select("order_id").distinct())
        stored_events = pin(event_log.read().join(order_ids, "order_id", "left_semi"))
        incoming, existing = (
            df.select(struct("*").alias("event")) for df in (batch_df, stored_events)
        )
        new_events = repartition_evenly(
            incoming.distinct().join(existing, "event", "left_anti"), "event"
        )
        new_events = pin(new_events.select("event.*"))
        join_inputs = [
            (stack([stored_events, new_events]), new_events),
            (new_events, stored_events),
        ]
        # Write alerts first: after a failure between the writes, the retry sees the events as new.
        alerts.append(
            stack(low_review_alerts(*sides, within_days) for sides in join_inputs),
            batch_id,
        )
        event_log.append(new_events, batch_id)

    return start(events.writeStream.foreachBatch(process_batch), alerts.path, every)


def stream_order_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available order updates and return each order's status and late-delivery flag."""
    table = order_state_table(
        spark, resolve_output_path(spark, output_dir, "order_state")
    )
    start_order_state(
        stream_table(spark, data_dir, "raw_order_updates"), table
    ).awaitTermination()
    late_flag = is_late(read_time(DELIVERED_AT), read_time(ESTIMATED_DELIVERY)).alias(
        "is_late_delivery"
    )
    state_columns = ("order_status", late_flag, "first_exported_at", "last_exported_at")
    return table.read().select("order_id", "customer_id", *state_columns)


def stream_category_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available order lines and return monthly sales by English category name."""
    table = category_sales_table(
        spark, resolve_output_path(spark, output_dir, "category_sales")
    )
    lines = stream_table(spark, data_dir, "raw_order_items")
    start_category_sales(
        lines, Marketplace.open(spark, data_dir), table
    ).awaitTermination()
    return table.read()


def stream_order_review_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on low reviews within 30 days of a purchase, regardless of arrival order."""
    streams = (
        stream_table(spark, data_dir, name) for name in ("raw_orders", "raw_reviews")
    )
    alerts = ChangeLog(
        spark, resolve_output_path(spark, output_dir, "low_review_alerts")
    )
    start_alerts(build_order_events(*streams), alerts).awaitTermination()
    return alerts.read()


def _merge_order_versions(versions: DataFrame) -> DataFrame:
    """Return each order's latest version, as strings, with its first and last export times."""
    value_columns = ORDER_COLUMNS[1:]
    sort_key = struct(
        descending_time_key("last_exported_at"),
        nulls_last_key(value_columns).alias("version"),
    )
    latest_versions = versions.groupBy("order_id").agg(
        F.min(sort_key)["version"].alias("version"),
        F.min("first_exported_at").alias("first_exported_at"),
        F.max("last_exported_at").alias("last_exported_at"),
    )
    version_fields = (f"version.{name}" for name in value_columns)
    return latest_versions.select(
        "order_id", *version_fields, "first_exported_at", "last_exported_at"
    )
