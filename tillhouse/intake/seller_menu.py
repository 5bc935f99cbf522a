"""Numbered seller menu for a wide CSV table, stored alongside it in `<path>.menu`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tillhouse.intake.sellers import SELLER_FIELDS
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import create_small_dataframe, project
from tillhouse.operators.running import group_and_order, sum_before
from tillhouse.scratch import pin, temporary_pins
from tillhouse.sources import files
from tillhouse.sources.journal import CommitLog
from tillhouse.sources.parquet import replace_table
from tillhouse.sources.wide_table import (
    FILE_NO,
    RECORD_NO,
    WideTable,
    string_field_exprs,
)

_COLUMN_TYPES = {
    "choice_no": "bigint",
    **dict.fromkeys(SELLER_FIELDS, "string"),
    "first_position": "bigint",
}


class SellerMenu:
    """Distinct (seller id, city, state) entries, numbered from 1 in order of first appearance.

    Nulls are treated as regular values. Assigned numbers are stable, so an entry is retained even
    if another tool deletes its records. Concurrent refreshes are not supported.
    """

    def __init__(self, table: WideTable) -> None:
        self.table = table
        self.spark = table.spark
        self.path = f"{table.path}.menu"
        self._journal = CommitLog(self.spark, self.path)

    def read(self, shortlist_size: int = 50) -> DataFrame:
        """Return the menu as of the last refresh, with each entry's 1-based first position."""
        paths = [
            self._part(n)
            for n, commit in enumerate(self._journal.entries())
            if commit["entries"]
        ]
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMN_TYPES.items())
        entries = self.spark.read.schema(schema).parquet(*paths)
        return entries.withColumn("on_shortlist", col("choice_no") <= shortlist_size)

    def refresh(self) -> None:
        """Incrementally number new entries, reading only files added since the last refresh.

        All files are rescanned only if a processed file was modified or deleted, for example by a
        new version of the table.
        """
        commits = self._journal.entries()
        current_files = self.table.files_in_order()
        processed, record_count = _get_processed_files(commits)
        if not processed <= set(current_files):
            processed, record_count = set(), 0
        new_files = [file for file in current_files if file not in processed]
        if not new_files:
            return
        with temporary_pins(self.spark):
            first_positions, record_count = self._first_positions(
                new_files, record_count
            )
            new_entries = self._numbered(
                first_positions, after=sum(commit["entries"] for commit in commits)
            )
            entry_count = replace_table(new_entries, self._part(len(commits))).count()
        self._journal.add(
            files=new_files,
            from_start=not processed,
            records=record_count,
            entries=entry_count,
        )

    def _first_positions(
        self, new_files: list[files.DataFile], record_count: int
    ) -> tuple[DataFrame, int]:
        """Return each entry's first position, offset by `record_count`, and the updated count."""
        rows = self.table.placed_records(new_files)
        lineage_cols = {FILE_NO: FILE_NO, RECORD_NO: RECORD_NO}
        rows = project(rows, string_field_exprs(rows, SELLER_FIELDS) | lineage_cols)
        first_record = F.min(RECORD_NO).alias("first")
        occurrences = count("*").alias("copies")
        entries = pin(
            rows.groupBy(FILE_NO, *SELLER_FIELDS).agg(first_record, occurrences)
        )
        offsets = [{FILE_NO: file_no, "shift": 0} for file_no in range(len(new_files))]
        file_stats = entries.groupBy(FILE_NO).agg(F.min("first"), F.sum("copies"))
        for file_no, start, size in sorted(file_stats.collect()):
            offsets[file_no]["shift"] = record_count + 1 - start
            record_count += size
        entries = lookup(entries, create_small_dataframe(self.spark, offsets), FILE_NO)
        position = F.min(col("first") + col("shift")).alias("first_position")
        return entries.groupBy(*SELLER_FIELDS).agg(position), record_count

    def _numbered(self, first_positions: DataFrame, after: int) -> DataFrame:
        join_key = struct(*SELLER_FIELDS)
        existing = self.read().select(join_key.alias("listed"))
        new_entries = first_positions.join(
            existing, join_key == col("listed"), "left_anti"
        )
        ranked = (
            group_and_order(new_entries, [], ["first_position"])
            .add(earlier=sum_before(lit(1)))
            .rows
        )
        return ranked.withColumn("choice_no", col("earlier") + (after + 1)).select(
            *_COLUMN_TYPES
        )

    def _part(self, part_no: int) -> str:
        return files.join(self.path, f"part-{part_no}")


def _get_processed_files(commits: list[dict]) -> tuple[set[files.DataFile], int]:
    """Return the files processed from the last full scan onward, and their total record count."""
    start = max(
        (index for index, commit in enumerate(commits) if commit["from_start"]),
        default=0,
    )
    processed = {
        files.DataFile(*file) for commit in commits[start:] for file in commit["files"]
    }
    return processed, commits[-1]["records"] if commits else 0
