"""Readers for raw tables stored in a data directory as Parquet or CSV exports."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.csv_files import SplitMode, read_csv
from tillhouse.sources.inference import infer_column_kinds, infer_types
from tillhouse.sources.schemas import COLUMN_TYPES, EXPORT_FILES, declared_schema


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet`, falling back to the table's CSV export if only that exists."""
    parquet_path = files.join(data_dir, f"{table}.parquet")
    if table in EXPORT_FILES and not files.exists(spark, parquet_path):
        csv_path = files.join(data_dir, EXPORT_FILES[table])
        if files.exists(spark, csv_path):
            return read_export(spark, csv_path, table)
    return spark.read.parquet(parquet_path)


def read_tables(
    spark: SparkSession, data_dir: str, tables: Collection[str]
) -> dict[str, DataFrame]:
    """Read several raw tables concurrently and return them keyed by name."""
    return dict(
        zip(
            tables,
            run_concurrently(spark, lambda t: read_table(spark, data_dir, t), tables),
        )
    )


def read_export(
    spark: SparkSession, path: str, table: str, split: SplitMode = "files"
) -> DataFrame:
    """Read one CSV export, using declared types for known columns and inferring the rest."""
    df = read_csv(spark, path, COLUMN_TYPES[table], split)
    return infer_types(
        df, [name for name in df.columns if name not in COLUMN_TYPES[table]]
    )


def read_exports(
    spark: SparkSession,
    input_dir: str,
    file_names: Mapping[str, str] | None = None,
    split_modes: Mapping[str, SplitMode] | None = None,
) -> dict[str, DataFrame]:
    """Read all nine CSV exports, failing if any is missing.

    `file_names` and `split_modes` override the default file name and split mode per table.
    """
    export_files = {**EXPORT_FILES, **(file_names or {})}

    def read(table: str) -> DataFrame:
        split = (split_modes or {}).get(table, "files")
        return read_export(
            spark, files.join(input_dir, export_files[table]), table, split
        )

    return dict(zip(export_files, run_concurrently(spark, read, export_files)))


def describe_exports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each column's name and inferred kind for all nine exports, ignoring declared types."""
    paths = [files.join(input_dir, name) for name in EXPORT_FILES.values()]
    exports = run_concurrently(spark, lambda path: read_csv(spark, path), paths)
    return infer_column_kinds(dict(zip(EXPORT_FILES, exports)))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream `<table>.parquet`, either a single file or a directory that receives new files."""
    reader = spark.readStream.schema(declared_schema(table))
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    pattern = files.join(data_dir, f"{{{table}.parquet}}")
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(pattern)
