"""Streaming jobs for manually entered records."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, exists, isnull, window
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.parsing import blank_to_null, parse_entered_number
from tillhouse.intake.append import append_typed
from tillhouse.intake.records import normalise_submissions, cast_numeric_fields
from tillhouse.intake.sellers import SELLER_FIELDS, deduplicate_sellers
from tillhouse.scratch import resolve_output_path
from tillhouse.sources import files
from tillhouse.sources.change_log import ChangeLog
from tillhouse.sources.parquet import replace_table
from tillhouse.sources.partitioned import PartitionedTable
from tillhouse.sources.raw import read_table, stream_table
from tillhouse.sources.schemas import REQUIRED_IDS
from tillhouse.sources.wide_table import WideTable
from tillhouse.streaming.sinks import start_upsert_sink, start_change_log_sink, start


def start_submission_ingestion(
    submissions: DataFrame, table: WideTable, state_dir: str, every: str | None = None
) -> StreamingQuery:
    """Cast and enrich each incoming submission, and append it to the wide table exactly once.

    `state_dir` holds the checkpoint, a log of appended records, and a seller snapshot from the
    first run. Seller lookups use the snapshot, so results do not depend on batch boundaries.
    """
    spark = table.spark
    sellers_path = files.join(state_dir, "sellers")
    stream_id_path = files.join(state_dir, "_name")
    if not files.is_write_complete(spark, sellers_path):
        files.write_metadata_file(spark, stream_id_path, uuid.uuid4().hex)
        replace_table(deduplicate_sellers(table.read()), sellers_path)
    sellers = spark.read.parquet(sellers_path)
    stream_id = files.read_metadata_file(spark, stream_id_path)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        appended = append_typed(table, batch_df, f"{stream_id}-{batch_id}", sellers)
        replace_table(appended, files.join(state_dir, "appended", f"batch={batch_id}"))

    return start(submissions.writeStream.foreachBatch(append_batch), state_dir, every)


def ingest_submissions(
    submissions: DataFrame, table: WideTable, state_dir: str
) -> DataFrame:
    """Ingest available submissions and return the records this stream appended across all runs."""
    start_submission_ingestion(submissions, table, state_dir).awaitTermination()
    fields = table.fields
    log_path = files.join(state_dir, "appended")
    schema = cast_numeric_fields(
        normalise_submissions(submissions, fields), fields
    ).schema
    if not files.exists(table.spark, log_path):
        return table.spark.createDataFrame([], schema)
    return table.spark.read.schema(schema).parquet(log_path).drop("batch")


def seller_directory_table(spark: SparkSession, path: str) -> ChangeLog:
    """Return the seller directory table."""
    return ChangeLog(spark, path, _merge_directory_entries)


def start_seller_directory(
    submissions: DataFrame,
    wide_df: DataFrame,
    table: ChangeLog,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the seller directory, seeding it from `wide_df` on the first run only.

    Each batch appends the counts for its own entries, and the stream holds no other state.
    """
    seller_exprs = [f"nullif({name}, '') AS {name}" for name in SELLER_FIELDS]
    if not table.exists():
        null_submitted_at = "CAST(NULL AS timestamp_ntz) AS first_submitted_at"
        table.create(
            wide_df.selectExpr(
                *seller_exprs,
                "1L AS record_count",
                "false AS is_new",
                null_submitted_at,
            )
        )
    submission_exprs = (
        "1L AS record_count",
        "true AS is_new",
        "submitted_at AS first_submitted_at",
    )
    return start_change_log_sink(
        submissions.selectExpr(*seller_exprs, *submission_exprs), table, every
    )


def hourly_metrics_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the hourly metrics table, partitioned by month."""
    return PartitionedTable(spark, path, key=["hour_start"], partition_by=["month"])


def start_hourly_monitor(
    submissions: DataFrame, table: PartitionedTable, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly metrics, updating past hours for late data. The state is one row per hour."""
    required_ids = array(*map(blank_to_null, REQUIRED_IDS["raw_order_items"]))
    price = parse_entered_number("price", "double")
    hourly_metrics = submissions.groupBy(window("submitted_at", "1 hour")).agg(
        count("*").alias("record_count"),
        count_if(exists(required_ids, isnull)).alias("missing_id_count"),
        count_if(blank_to_null("price").isNotNull() & price.isNull()).alias(
            "bad_price_count"
        ),
        F.max(price).alias("max_price"),
    )
    hourly_metrics = hourly_metrics.selectExpr(
        "window.start AS hour_start",
        "* EXCEPT (window)",
        "trunc(window.start, 'month') AS month",
    )
    table.declare(hourly_metrics.schema)
    return start_upsert_sink(hourly_metrics, table, every)


def stream_seller_directory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process available submissions and return the updated seller directory."""
    table = seller_directory_table(
        spark, resolve_output_path(spark, output_dir, "seller_directory")
    )
    submissions = stream_table(spark, data_dir, "submissions")
    wide_df = read_table(spark, data_dir, "merged_records")
    start_seller_directory(submissions, wide_df, table).awaitTermination()
    return table.read()


def stream_submissions_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return hourly submission, missing-ID and invalid-price counts, and max price."""
    table = hourly_metrics_table(
        spark, resolve_output_path(spark, output_dir, "submissions_hourly")
    )
    start_hourly_monitor(
        stream_table(spark, data_dir, "submissions"), table
    ).awaitTermination()
    return table.read().drop("month")


def _merge_directory_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*SELLER_FIELDS).agg(
        F.sum("record_count").alias("record_count"),
        F.every("is_new").alias("is_new"),
        F.min("first_submitted_at").alias("first_submitted_at"),
    )
