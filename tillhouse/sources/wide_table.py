"""The append-only wide CSV table that receives manually entered records."""

import re
import uuid
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    input_file_name,
    monotonically_increasing_id,
)

from tillhouse.functions.columns import quoted
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import append_by_name, create_small_dataframe, project
from tillhouse.scratch import resolve_output_path, temporary_pins
from tillhouse.sources import files
from tillhouse.sources.csv_files import (
    SplitMode,
    read_csv,
    read_header,
    read_numbered_csv,
    write_csv,
)
from tillhouse.sources.raw import read_table

FILE_NO, RECORD_NO = "_file_no", "_record_no"

_APPENDED_FILE_PREFIX = "part-appended-"


class WideTable:
    """A CSV table whose header defines its fields. Data files are immutable.

    Appending adds files to the table's directory. If the append introduces new columns, or the
    table is a single file, all records are instead written to a new version (edition) next to the
    old one: `<path>.v2`, `<path>.v3` and so on. That version becomes current once it is complete.
    Appends may run concurrently, but not while a new version is being written.

    Record order is preserved: the initial files come first, sorted by name, followed by the
    appended files, which are numbered in arrival order.

    `split` controls how large files are split across tasks on read. See `read_csv` for the modes.
    """

    def __init__(
        self, spark: SparkSession, path: str, split: SplitMode = "files"
    ) -> None:
        if not files.exists(spark, path):
            raise FileNotFoundError(f"There is no wide table at {path}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.split = split

    @classmethod
    def create(cls, records: DataFrame, path: str) -> "WideTable":
        """Create a table at a path that does not exist yet."""
        write_csv(records, path)
        return cls(records.sparkSession, path)

    @property
    def location(self) -> str:
        """The path of the current version, for external readers."""
        return self._editions()[-1]

    @property
    def fields(self) -> list[str]:
        """The field names, in header order."""
        non_empty_paths = (
            file.path
            for file in files.list_data_files(self.spark, self.location)
            if file.size
        )
        return read_header(self.spark, [next(non_empty_paths, self.location)])

    def all_files(self) -> list[files.DataFile]:
        """List the data files of every version, in arrival order."""
        return [
            file
            for path in self._editions()
            for file in files.list_data_files(self.spark, path)
        ]

    def files_in_order(self) -> list[files.DataFile]:
        """List the current version's non-empty files, in record order."""
        non_empty_files = (
            file
            for file in files.list_data_files(self.spark, self.location)
            if file.size
        )
        return sorted(non_empty_files, key=lambda file: _file_sort_key(_name(file)))

    def placed_records(self, data_files: Sequence[files.DataFile]) -> DataFrame:
        """Read the given files of one version, adding each record's file index and record number.

        `FILE_NO` is the file's index in `data_files`. `RECORD_NO` is consecutive within a file,
        but its starting value is arbitrary.
        """
        paths = [file.path for file in data_files]
        if self.split == "files":
            position_columns = {
                "_file": input_file_name(),
                RECORD_NO: monotonically_increasing_id(),
            }
            records = read_csv(self.spark, paths).withColumns(position_columns)
        else:
            records = read_numbered_csv(
                self.spark, paths, self.split, "_file", RECORD_NO
            )
        file_name = expr(
            "url_decode(replace(substring_index(_file, '/', -1), '+', '%2B'))"
        )
        records = records.withColumn("_file", file_name)
        file_indices = [
            {"_file": _name(file), FILE_NO: index}
            for index, file in enumerate(data_files)
        ]
        return lookup(
            records, create_small_dataframe(self.spark, file_indices), "_file"
        ).drop("_file")

    def read(self) -> DataFrame:
        """Read a snapshot of the table, with every field as a string."""
        return read_csv(self.spark, self.location, split=self.split)

    def append(self, records: DataFrame, batch: str | None = None) -> None:
        """Append `records`, matching fields by name. New fields go at the end of the header.

        A named `batch` is appended exactly once, even if the call is interrupted and retried.
        """
        batch = batch or uuid.uuid4().hex
        version_paths = self._editions()
        if any(
            files.exists(self.spark, _batch_marker_path(path, batch))
            for path in version_paths
        ):
            return
        current_path = version_paths[-1]
        fields = self.fields
        if set(records.columns) <= set(fields) and files.is_directory(
            self.spark, current_path
        ):
            self._add_files(select_string_fields(records, fields), current_path, batch)
        else:
            self._add_edition(records, self._edition(len(version_paths) + 1), batch)

    def _add_files(self, records: DataFrame, version_path: str, batch: str) -> None:
        staging_dir = files.join(version_path, "_batches", batch)
        if not files.is_write_complete(self.spark, staging_dir):
            write_csv(records, staging_dir, mode="overwrite")
        appended = files.matching(self.spark, version_path, f"{_APPENDED_FILE_PREFIX}*")
        last_number = max(
            (
                int(n.removeprefix(_APPENDED_FILE_PREFIX).partition("-")[0])
                for n in appended
            ),
            default=0,
        )
        staged_names = sorted(
            files.list_visible_names(self.spark, staging_dir), key=_file_sort_key
        )
        for number, name in enumerate(staged_names, last_number + 1):
            target = files.join(
                version_path, f"{_APPENDED_FILE_PREFIX}{number:09}-{name}"
            )
            files.move(self.spark, files.join(staging_dir, name), target)
        files.write_metadata_file(
            self.spark, _batch_marker_path(version_path, batch), ""
        )

    def _add_edition(self, records: DataFrame, version_path: str, batch: str) -> None:
        with temporary_pins(self.spark):
            write_csv(
                append_by_name(self._read_in_order(), records),
                version_path,
                mode="overwrite",
            )
        files.write_metadata_file(
            self.spark, _batch_marker_path(version_path, batch), ""
        )
        files.write_metadata_file(self.spark, files.join(version_path, "_EDITION"), "")

    def _read_in_order(self) -> DataFrame:
        """Read with partitions in record order. By default, Spark reads the largest files first."""
        data_files = self.files_in_order()
        if self.split != "files":
            return (
                self.placed_records(data_files)
                .orderBy(FILE_NO, RECORD_NO)
                .drop(FILE_NO, RECORD_NO)
            )
        if len(data_files) == 1:
            return self.read()
        indexed_df = self.placed_records(data_files)
        partitioned_df = indexed_df.repartitionById(
            len(data_files), col(FILE_NO).cast("int")
        )
        return partitioned_df.sortWithinPartitions(FILE_NO, RECORD_NO).drop(
            FILE_NO, RECORD_NO
        )

    def _edition(self, number: int) -> str:
        return f"{self.path}.v{number}"

    def _editions(self) -> list[str]:
        version_paths = [self.path]
        for next_path in map(self._edition, count(2)):
            if not files.exists(self.spark, files.join(next_path, "_EDITION")):
                break
            version_paths.append(next_path)
        return version_paths


def string_field_exprs(records: DataFrame, fields: Sequence[str]) -> dict[str, Column]:
    """Build a string cast for each field, using null for fields missing from `records`."""
    quoted_columns = {name: quoted(name) for name in records.columns}
    return {
        name: expr(f"string({quoted_columns.get(name, 'NULL')})") for name in fields
    }


def select_string_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select only the given fields, in order, cast to string."""
    return project(records, string_field_exprs(records, fields))


def merged_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide table as CSV that other tools can read, then read it back.

    Strings are preserved exactly, except that empty strings become null.
    """
    path = resolve_output_path(spark, output_dir, "merged_records_csv")
    write_csv(read_table(spark, data_dir, "merged_records"), path, mode="overwrite")
    return read_csv(spark, path, {"line_no": "bigint"})


def _name(file: files.DataFile) -> str:
    return file.path.rpartition("/")[2]


def _file_sort_key(name: str) -> tuple:
    """Return a natural sort key that orders appended files last."""
    tokens = re.split(r"([0-9]+)", name)
    parsed_tokens = [
        int(token) if index % 2 else token for index, token in enumerate(tokens)
    ]
    return name.startswith(_APPENDED_FILE_PREFIX), parsed_tokens, name


def _batch_marker_path(version_path: str, batch: str) -> str:
    return files.join(version_path, "_batches", batch, "_ADDED")
