"""A log-structured Parquet table that appends change batches without a full rewrite."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources import files

_BATCH_MARKER_PREFIX = "_batches-"


@dataclass(frozen=True)
class ChangeLog:
    """A single-writer, merge-on-read table of numbered batches, with `fold` as the merge function.

    Compaction follows a binary counter: directory `level-n` holds 2 ** n batches and is active
    while bit n of the batch count is set. Rewrites per row and directories per read are therefore
    logarithmic in the batch count. Each batch writes to an inactive directory and then commits it
    with a marker file, so a crash at any point loses no data.

    `fold` must preserve the schema and give the same result applied incrementally or all at once.
    """

    spark: SparkSession
    path: str
    fold: Callable[[DataFrame], DataFrame] = lambda df: df

    def exists(self) -> bool:
        """Return whether the table's creation has been committed."""
        return self._batch_count() is not None

    def create(self, df: DataFrame) -> None:
        """Create the table with `df` as its base snapshot, which compaction never rewrites."""
        files.write_metadata_file(self.spark, self._schema_note, df.schema.json())
        self._write(df, "start", 0)

    def declare(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            files.write_metadata_file(self.spark, self._schema_note, schema.json())
            self._mark("start", 0)

    def read(self) -> DataFrame:
        """Return the current merged snapshot. It survives the next append, but maybe not a second."""
        batch_count = self._batch_count()
        level_dirs = (
            f"level-{level}"
            for level in range(batch_count.bit_length())
            if batch_count >> level & 1
        )
        return self.fold(self._rows("start", *level_dirs))

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed. Batch IDs are consecutive from 0."""
        batch_count = self._batch_count()
        if batch_id < batch_count:
            return
        if batch_id > batch_count:
            raise ValueError(
                f"{self.path} expects batch {batch_count}, not batch {batch_id}"
            )
        level = (batch_count ^ (batch_count + 1)).bit_length() - 1
        if level:
            changes = self._rows(
                *(f"level-{lower}" for lower in range(level))
            ).unionByName(changes)
        self._write(changes, f"level-{level}", batch_count + 1)

    def _write(self, df: DataFrame, subdir: str, batch_count: int) -> None:
        self.fold(df).write.parquet(files.join(self.path, subdir), mode="overwrite")
        self._mark(subdir, batch_count)

    def _mark(self, subdir: str, batch_count: int) -> None:
        files.write_metadata_file(
            self.spark,
            files.join(self.path, subdir, f"{_BATCH_MARKER_PREFIX}{batch_count}"),
            "",
        )

    def _batch_count(self) -> int | None:
        markers = files.matching(self.spark, self.path, f"*/{_BATCH_MARKER_PREFIX}*")
        return max(
            (int(marker.removeprefix(_BATCH_MARKER_PREFIX)) for marker in markers),
            default=None,
        )

    def _rows(self, *subdirs: str) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(files.read_metadata_file(self.spark, self._schema_note))
        )
        return self.spark.read.schema(schema).parquet(
            *(files.join(self.path, subdir) for subdir in subdirs)
        )

    @property
    def _schema_note(self) -> str:
        return files.join(self.path, "_schema.json")
