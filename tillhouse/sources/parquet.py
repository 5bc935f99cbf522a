"""Parquet table writers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from tillhouse.functions.columns import quoted
from tillhouse.operators.rows import flatten_arrays
from tillhouse.sources import files


def replace_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads it back.

    Array columns are written as comma-separated strings for compatibility with reporting tools.
    """
    files.check_not_overwriting_input(frame, path)
    flattened_df = flatten_arrays(frame)
    writer = table_writer(repartition_for_write(flattened_df, partition_by))
    writer = writer.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    stored_df = frame.sparkSession.read.schema(flattened_df.schema).parquet(path)
    return stored_df.selectExpr(*map(quoted, flattened_df.columns))


def append_new_rows(frame: DataFrame, path: str, key: str) -> DataFrame:
    """Append rows whose unique `key` is not already in the table, and return the updated table."""
    reader = frame.sparkSession.read.schema(frame.schema)
    if files.exists(frame.sparkSession, path):
        frame = frame.join(reader.parquet(path).select(key), key, "left_anti")
    frame.write.parquet(path, mode="append")
    return reader.parquet(path)


def table_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a writer using Zstandard unless the session sets a codec. Snappy compresses IDs poorly."""
    codec = frame.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return frame.write.option("compression", codec)


def repartition_for_write(frame: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so small partitions produce one file and large ones are split across tasks."""
    return frame.hint("rebalance", *partition_by) if partition_by else frame
