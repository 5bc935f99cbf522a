"""Scratch storage in the shared directory configured by `spark.checkpoint.dir`.

Intermediate results are materialized as Parquet. They survive executor loss, support column
pruning, and let Spark plan downstream joins from their actual size instead of an estimate.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files

# Working directories created by this process, keyed by Spark application ID.
_working_dirs: dict[str, str] = {}
# Paths written by `pin` within the innermost `temporary_pins` context.
_temp_paths: ContextVar[list[str]] = ContextVar("temporary")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured, except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's working directory."""
    working_dir = files.join(get_shared_dir(spark), f"tillhouse-{uuid.uuid4().hex}")
    working_dir = _working_dirs.setdefault(
        spark.sparkContext.applicationId, working_dir
    )
    return files.join(working_dir, f"{prefix}-{uuid.uuid4().hex}")


def resolve_output_path(
    spark: SparkSession, output_dir: str | None, table_name: str
) -> str:
    """Return the path for `table_name` under `output_dir`, falling back to scratch storage."""
    return files.join(output_dir or new_scratch_path(spark, "output"), table_name)


def cleanup_working_dir(spark: SparkSession) -> None:
    """Delete this run's working directory, invalidating any DataFrames that read from it."""
    working_dir = _working_dirs.pop(spark.sparkContext.applicationId, None)
    if working_dir:
        files.delete_directory(spark, working_dir)


def pin(frame: DataFrame) -> DataFrame:
    """Materialize `frame` to scratch storage and return a DataFrame that reads it back."""
    path = new_scratch_path(frame.sparkSession, "pinned")
    _temp_paths.get([]).append(path)
    return _materialize(frame, path)


@contextmanager
def temporary_pins(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data this thread materialized with `pin` inside the context.

    `Relay` checkpoints are not affected.
    """
    paths: list[str] = []
    token = _temp_paths.set(paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in paths:
            files.delete_directory(spark, path)


class Relay:
    """Checkpoints the state of each loop iteration, keeping only the latest on disk."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def pin(self, state: DataFrame) -> DataFrame:
        """Checkpoint `state`, which may be derived from the checkpoint it replaces."""
        path = new_scratch_path(state.sparkSession, "state")
        checkpointed = _materialize(state, path)
        if self._latest:
            files.delete_directory(state.sparkSession, self._latest)
        self._latest = path
        return checkpointed


def _materialize(frame: DataFrame, path: str) -> DataFrame:
    # Dictionary encoding slows down writing IDs and would make Spark underestimate the data size.
    frame.write.option("parquet.enable.dictionary", False).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
