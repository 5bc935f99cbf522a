"""Alerts for open orders that have stopped receiving updates."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, greatest, isnull, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.rows import deduplicate_by_key, stack
from tillhouse.operators.running import group_and_order, min_before
from tillhouse.plans.updates import filter_valid_versions
from tillhouse.scratch import resolve_output_path, pin, temporary_pins
from tillhouse.sources import files
from tillhouse.sources.change_log import ChangeLog
from tillhouse.sources.raw import stream_table
from tillhouse.streaming.sinks import start

TERMINAL_STATUSES = ("delivered", "canceled", "unavailable")
STALL_THRESHOLD = timedelta(days=7)

_ALERT_COLUMN_TYPES = {
    "order_id": "string",
    "silent_since": "timestamp_ntz",
    "customer_id": "string",
    "order_status": "string",
    "resumed_at": "timestamp_ntz",
}


def find_stalled_versions(
    versions: DataFrame, as_of: Column, threshold: timedelta = STALL_THRESHOLD
) -> DataFrame:
    """Return non-terminal versions that went longer than `threshold` without an update.

    `versions` must have one row per order and export time. Each order's latest version is
    measured against `as_of`.
    """
    ordered = group_and_order(versions, ["order_id"], [desc("exported_at")])
    with_next_export = ordered.add(resumed_at=min_before("exported_at")).rows
    is_overdue = coalesce("resumed_at", as_of) - col("exported_at") > lit(threshold)
    stalled = with_next_export.filter(_is_unfinished() & is_overdue)
    return stalled.withColumnRenamed("exported_at", "silent_since").select(
        *_ALERT_COLUMN_TYPES
    )


def stall_alerts_table(spark: SparkSession, path: str) -> ChangeLog:
    """Return the alerts table. A row with `change` = -1 retracts the same row with `change` = 1."""
    net_change = F.sum("change").alias("change")
    return ChangeLog(
        spark,
        path,
        lambda log: log.groupBy(*_ALERT_COLUMN_TYPES)
        .agg(net_change)
        .filter("change != 0"),
    )


def start_stall_alerts(
    updates: DataFrame,
    alerts: ChangeLog,
    every: str | None = None,
    threshold: timedelta = STALL_THRESHOLD,
) -> StreamingQuery:
    """Raise, resolve and retract alerts as order versions arrive, possibly out of order.

    The current event time is the latest export time seen. Versions may arrive arbitrarily late, so
    four columns of each are retained indefinitely. Each batch evaluates only its own orders and
    those that have just exceeded the threshold, and writes only the alerts that changed.
    """
    versions = filter_valid_versions(updates)
    versions = versions.select("order_id", "exported_at", "customer_id", "order_status")
    version_log = ChangeLog(alerts.spark, files.join(alerts.path, "versions"))
    version_log.declare(versions.schema)
    columns_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in _ALERT_COLUMN_TYPES.items()
    )
    alerts.declare(StructType.fromDDL(f"{columns_ddl}, change bigint"))

    @temporary_pins(alerts.spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_versions = version_log.read()
        new_versions = pin(_deduplicate_versions(batch_df))
        previous_as_of = _latest_export_time(stored_versions)
        as_of = greatest(previous_as_of, _latest_export_time(new_versions))
        exported_at = col("exported_at")
        newly_overdue = (exported_at >= previous_as_of - lit(threshold)) & (
            exported_at < as_of - lit(threshold)
        )
        affected_orders = stack(
            [new_versions, stored_versions.filter(newly_overdue & _is_unfinished())]
        )
        # A small batch is broadcast, so the stored rows are scanned but not shuffled.
        affected_orders = pin(affected_orders.select("order_id").distinct())
        history = _deduplicate_versions(
            stack(
                [
                    stored_versions.join(affected_orders, "order_id", "left_semi"),
                    new_versions,
                ]
            )
        )
        new_alerts = find_stalled_versions(history, as_of, threshold).withColumn(
            "change", expr("1L")
        )
        stored_alerts = (
            ChangeLog(alerts.spark, alerts.path)
            .read()
            .join(affected_orders, "order_id", "left_semi")
        )
        # Write alerts first: after a failure between the writes, the retry sees the versions as new.
        alerts.append(
            stack([new_alerts, stored_alerts.withColumn("change", -col("change"))]),
            batch_id,
        )
        version_log.append(new_versions, batch_id)

    return start(versions.writeStream.foreachBatch(process_batch), alerts.path, every)


def stream_stalled_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on open orders with no update for over seven days. A later update resolves the alert."""
    alerts = stall_alerts_table(
        spark, resolve_output_path(spark, output_dir, "stalled_orders")
    )
    updates = stream_table(spark, data_dir, "raw_order_updates")
    start_stall_alerts(updates, alerts).awaitTermination()
    return alerts.read().drop("change")


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    return deduplicate_by_key(versions, ["order_id", "exported_at"])


def _latest_export_time(versions: DataFrame) -> Column:
    return timestamp_literal(
        versions.agg(F.max("exported_at").cast("string")).first()[0]
    )


def _is_unfinished() -> Column:
    return isnull("order_status") | ~col("order_status").isin(*TERMINAL_STATUSES)
