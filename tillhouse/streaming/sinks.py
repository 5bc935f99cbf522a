"""Helpers for starting streaming queries and writing their output to tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.scratch import pin, temporary_pins
from tillhouse.sources import files
from tillhouse.sources.change_log import ChangeLog
from tillhouse.sources.partitioned import PartitionedTable


def start(
    writer: DataStreamWriter, output_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint inside `output_dir`, so both are deleted together."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint = files.join(output_dir, "_checkpoint")
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_upsert_sink(
    stream: DataFrame, table: PartitionedTable, every: str | None
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into `table` on each batch."""

    @temporary_pins(table.spark)
    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(pin(batch_df))

    return start(
        stream.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.path,
        every,
    )


def start_change_log_sink(
    changes: DataFrame, table: ChangeLog, every: str | None
) -> StreamingQuery:
    """Append each batch of `changes` to `table` exactly once."""
    table.declare(changes.schema)
    return start(changes.writeStream.foreachBatch(table.append), table.path, every)
