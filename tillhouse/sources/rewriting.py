"""In-place rewrites of a Parquet table that replace all of its existing files."""

import json

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files


def rewrite_table(rows: DataFrame, path: str) -> None:
    """Overwrite the unpartitioned table at `path` with `rows`, which may be derived from it.

    The rows are fully staged in `<path>.next` first, so one of the two directories is always
    complete. Call `finish_rewrite` before reading if the last rewrite may have been interrupted.
    """
    spark = rows.sparkSession
    staging_dir = _staging_path(path)
    owns_staging_dir = not files.exists(spark, staging_dir)
    rows.write.parquet(files.join(staging_dir, "rows"), mode="overwrite")
    _set_pending(spark, path, True)
    finish_rewrite(spark, path)
    if owns_staging_dir:
        files.delete_directory(spark, staging_dir)


def finish_rewrite(spark: SparkSession, path: str) -> None:
    """Complete a rewrite whose rows were staged but may not have been committed to the table."""
    state = files.read_json_metadata(spark, _state_file_path(path))
    if state and state["pending"]:
        staged_df = spark.read.parquet(files.join(_staging_path(path), "rows"))
        staged_df.write.parquet(path, mode="overwrite")
        _set_pending(spark, path, False)


def _set_pending(spark: SparkSession, path: str, pending: bool) -> None:
    files.write_metadata_file(
        spark, _state_file_path(path), json.dumps({"pending": pending})
    )


def _state_file_path(path: str) -> str:
    return files.join(_staging_path(path), "_state.json")


def _staging_path(path: str) -> str:
    return f"{path.rstrip('/')}.next"
