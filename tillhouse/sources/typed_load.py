"""Load any CSV export with a header row into a Parquet table using schema inference."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, length, when, zeroifnull

from tillhouse.operators.cells import unpivot_tables, add_column_metadata
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.csv_files import SplitMode
from tillhouse.sources.inference import KIND_TYPES, read_csv_with_inferred_types
from tillhouse.sources.parquet import replace_table


def load_csv(
    spark: SparkSession, source: str, target: str, split: SplitMode = "files"
) -> DataFrame:
    """Overwrite the Parquet table `target` from a CSV file or directory, and return the table.

    Schema inference scans every record before anything is written, so a missing input, a record
    with too many fields or malformed quoting fails the load and leaves the existing table intact.
    """
    return replace_table(read_csv_with_inferred_types(spark, source, split), target)


def load_all(
    spark: SparkSession, sources: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Load each CSV source into a table of the same name, and profile the stored columns."""

    def load(name: str) -> DataFrame:
        return load_csv(spark, sources[name], files.join(output_dir, name))

    return profile_tables(dict(zip(sources, run_concurrently(spark, load, sources))))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column: its kind, its row, null and distinct counts, and value statistics.

    The statistics are total string length in code points, or min/max finite number or timestamp.
    """
    column_types = [dtype for table in tables.values() for _, dtype in table.dtypes]

    def value_if_type(*dtypes: str) -> Column:
        column_indices = [
            index for index, dtype in enumerate(column_types) if dtype in dtypes
        ]
        return when(col("column_no").isin(column_indices), col("cell"))

    numeric_value = value_if_type("bigint", "double").cast("double")
    finite_value = when(F.abs(numeric_value) < float("inf"), numeric_value)
    timestamp_value = value_if_type("timestamp_ntz").cast("timestamp_ntz")
    count_aggs = {
        "row_count": F.sum("count"),
        "null_count": F.sum(when(isnull("cell"), col("count"))),
        "distinct_count": count("cell"),
    }
    value_aggs = {
        "text_length": F.sum(length(value_if_type("string")) * col("count")),
        "least_number": F.min(finite_value),
        "greatest_number": F.max(finite_value),
        "earliest": F.min(timestamp_value),
        "latest": F.max(timestamp_value),
    }
    value_counts = unpivot_tables(tables).groupBy("column_no", "cell").count()
    stats = value_counts.groupBy("column_no").agg(
        *(agg.alias(name) for name, agg in (count_aggs | value_aggs).items())
    )
    kind_exprs = (
        when(col("column_type") == dtype, kind) for kind, dtype in KIND_TYPES.items()
    )
    return add_column_metadata(stats, tables).select(
        "table_name",
        "column_name",
        coalesce(*kind_exprs).alias("kind"),
        *(zeroifnull(name).alias(name) for name in count_aggs),
        *value_aggs,
    )
