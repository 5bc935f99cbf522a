"""Type inference for string columns, based on a full scan of their values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
    zeroifnull,
)

from tillhouse.functions.columns import column
from tillhouse.functions.parsing import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_full_match,
)
from tillhouse.operators.cells import unpivot_tables, add_column_metadata
from tillhouse.sources.csv_files import SplitMode, cast_columns, read_csv

KIND_TYPES = {
    "integer": "bigint",
    "decimal": "double",
    "time": "timestamp_ntz",
    "text": "string",
}

_KIND_BITS = {"integer": 1, "decimal": 2, "time": 4}
_NON_FINITE_PATTERN = r"(?i:nan|[+-]?inf(?:inity)?)"
_TIME_OF_DAY_PATTERN = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?)?"


def infer_column_kinds(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, non-empty count and inferred kind of each column in all-string tables.

    The kind is the first of integer, decimal and time to match every non-empty value, else text.
    """
    column_stats = (
        unpivot_tables(tables)
        .filter("cell != ''")
        .withColumn("fits", _matching_kinds_bitmask(col("cell")))
        .groupBy("column_no")
        .agg(count("*").alias("filled"), bit_and("fits").alias("fits"))
    )
    candidate_kinds = (
        when(expr(f"fits & {bit} != 0"), kind) for kind, bit in _KIND_BITS.items()
    )
    return add_column_metadata(column_stats, tables).select(
        "table_name",
        "column_name",
        col("position").cast("int"),
        zeroifnull("filled").alias("filled"),
        coalesce(*candidate_kinds, lit("text")).alias("kind"),
    )


def infer_types(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Cast the given string columns to their inferred types. Requires an extra scan of the data."""
    if not column_names:
        return df
    kinds = infer_column_kinds(
        {"table": df.select(*map(column, column_names))}
    ).collect()
    return cast_columns(df, {row.column_name: KIND_TYPES[row.kind] for row in kinds})


def read_csv_with_inferred_types(
    spark: SparkSession, path: str, split: SplitMode = "files"
) -> DataFrame:
    """Read a CSV with a header, inferring each column's type from all of its values."""
    raw_df = read_csv(spark, path, split=split)
    return infer_types(raw_df, raw_df.columns)


def _matching_kinds_bitmask(field: Column) -> Column:
    """Return a bitmask of the kinds that `field` matches. Most values need only one regex check."""
    integer_bit, decimal_bit, time_bit = _KIND_BITS.values()
    is_time = (field.substr(5, 1) == "-") & is_full_match(
        field, f"{DATE_PATTERN}(?:{_TIME_OF_DAY_PATTERN})?"
    )
    is_number = is_full_match(field, f"{DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}")
    is_integer = (
        is_full_match(field, INTEGER_PATTERN) & field.try_cast("bigint").isNotNull()
    )
    return (
        when(is_time & field.try_cast("timestamp_ntz").isNotNull(), time_bit)
        .when(
            is_number,
            when(is_integer, integer_bit | decimal_bit).otherwise(decimal_bit),
        )
        .otherwise(0)
    )
