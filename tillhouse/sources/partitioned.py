"""A Parquet table that supports upserts by rewriting only the affected partitions."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, nvl, struct
from pyspark.sql.types import StructType

from tillhouse.operators.joins import split_by_bloom_filter
from tillhouse.sources import files
from tillhouse.sources.parquet import repartition_for_write, replace_table, table_writer

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet directory with upserts by key. Supports one writer at a time.

    Partition overwrites are not atomic and destroy the only copy of the old rows, so `merge` first
    writes the complete new partitions to staging and marks them as pending. If the run is then
    interrupted, `recover` finishes the overwrite from the staged copy.

    Partition values must be numbers, dates or strings that need no escaping in directory names.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    partition_by: Sequence[str]

    def exists(self) -> bool:
        """Return whether the table has been fully created."""
        return files.read_json_metadata(self.spark, self._schema_note) is not None

    def declare(self, schema: StructType) -> None:
        """Save the schema so that the table can be read even when it is empty."""
        files.write_metadata_file(self.spark, self._schema_note, schema.json())

    def create(self, df: DataFrame) -> None:
        """Create or replace the table from `df`."""
        self.declare(replace_table(df, self.path, self.partition_by).schema)

    def read(self) -> DataFrame:
        """Read the table. Writers must call `recover` before relying on the result."""
        return self._read(self.path)

    def matching(self, changes: DataFrame) -> DataFrame:
        """Return the stored rows whose keys are in `changes`, without shuffling the whole table."""
        self.recover()
        candidates, _ = split_by_bloom_filter(self.read(), changes, self.key)
        return candidates.join(changes.select(*self.key), list(self.key), "left_semi")

    def merge(self, updates: DataFrame, replacing: DataFrame | None = None) -> None:
        """Delete rows whose keys are in `replacing` (default: `updates`), then insert `updates`.

        Key matching is null-safe. Both inputs are read several times, so materialize them first.
        """
        self.recover()
        existing = self.read()
        if not files.list_visible_names(self.spark, self.path):
            self._overwrite_partitions(
                repartition_for_write(updates, self.partition_by).select(
                    existing.columns
                )
            )
            return
        replacing = updates if replacing is None else replacing
        candidates, unmatched = split_by_bloom_filter(existing, replacing, self.key)
        delete_keys = replacing.select(struct(*self.key).alias("_k"))
        join_condition = struct(*self.key) == col("_k")
        changed_rows = candidates.join(
            delete_keys, join_condition, "left_semi"
        ).unionByName(updates)
        affected_partitions = [
            row[0] for row in changed_rows.select(self._folder()).distinct().collect()
        ]
        if not affected_partitions:
            return
        unchanged_rows = unmatched.unionByName(
            candidates.join(delete_keys, join_condition, "left_anti")
        )
        unchanged_rows = unchanged_rows.filter(self._folder().isin(affected_partitions))
        replace_table(
            unchanged_rows.unionByName(updates), self._staged, self.partition_by
        )
        files.write_metadata_file(
            self.spark, self._pending_note, json.dumps(affected_partitions)
        )
        self.recover()

    def recover(self) -> None:
        """Commit any pending staged partitions to the table. Idempotent."""
        pending_partitions = files.read_json_metadata(self.spark, self._pending_note)
        if not pending_partitions:
            return
        staged_df = self._read(self._staged)
        self._overwrite_partitions(staged_df)
        empty_df = staged_df.drop(*self.partition_by).limit(0)
        for partition_dir in pending_partitions:
            if not files.exists(self.spark, files.join(self._staged, partition_dir)):
                empty_df.write.parquet(
                    files.join(self.path, partition_dir), mode="overwrite"
                )
        files.write_metadata_file(self.spark, self._pending_note, "[]")

    def _overwrite_partitions(self, df: DataFrame) -> None:
        writer = table_writer(df).partitionBy(*self.partition_by)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def _read(self, path: str) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(files.read_metadata_file(self.spark, self._schema_note))
        )
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def _folder(self) -> Column:
        path_segments = (
            concat(lit(f"{name}="), nvl(col(name).cast("string"), lit(_NULL_PARTITION)))
            for name in self.partition_by
        )
        return concat_ws("/", *path_segments)

    @property
    def _schema_note(self) -> str:
        return files.join(self.path, "_schema.json")

    @property
    def _pending_note(self) -> str:
        return files.join(self.path, "_pending.json")

    @property
    def _staged(self) -> str:
        return files.join(self.path, "_staged", "rows")
