"""Operators to filter, deduplicate, reshape and union rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, least, lit, sequence, struct
from pyspark.sql.types import ArrayType, NumericType

from tillhouse.functions.columns import ColumnOrName, column, nulls_last_key, quoted


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows where any key is null or NaN. Blank strings are valid keys."""
    keys, dtypes = list(keys), dict(df.dtypes)
    # Unlike `dropna`, these null predicates are pushed down into the Parquet scan.
    predicates = [f"{quoted(key)} IS NOT NULL" for key in keys]
    predicates += [
        f"NOT isnan({quoted(key)})"
        for key in keys
        if dtypes.get(key) in ("float", "double")
    ]
    return df.filter(" AND ".join(predicates)) if predicates else df


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep one whole row per key, deterministically regardless of input order or partitioning.

    Rows are ordered by `order_by`, then column by column with nulls last. Null keys compare equal.
    Partial aggregation means each task shuffles at most one row per key, however many it reads.
    """
    row = nulls_last_key(name for name in df.columns if name not in keys)
    min_row = (
        F.min(struct(*order_by, row.alias("row")))["row"] if order_by else F.min(row)
    )
    output_cols = [
        quoted(n) if n in keys else f"_least.{quoted(n)}" for n in df.columns
    ]
    return (
        df.groupBy(*map(quoted, keys))
        .agg(min_row.alias("_least"))
        .selectExpr(*output_cols)
    )


def project(df: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select the given columns, aliasing each to its key in the mapping."""
    return df.select(*(column(source).alias(name) for name, source in columns.items()))


def flatten_arrays(df: DataFrame, separator: str = ",") -> DataFrame:
    """Convert array columns to delimited strings. Null or empty arrays become empty strings."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns(
        {
            name: concat_ws(separator, column(name).cast("array<string>"))
            for name in array_cols
        }
    )


def preview(df: DataFrame, rows: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first `rows` rows by `order_by`, or arbitrary rows if no ordering is given."""
    return (df.orderBy(nulls_last_key(order_by)) if order_by else df).limit(rows)


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def append_by_name(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Union two DataFrames whose column types may differ, without losing values.

    Mismatched numeric types are widened. Any other mismatched types are cast to string.
    """
    string_casts = {}
    for name in set(existing.columns) & set(new.columns):
        dtypes = {existing.schema[name].dataType, new.schema[name].dataType}
        if len(dtypes) > 1 and not all(
            isinstance(dtype, NumericType) for dtype in dtypes
        ):
            string_casts[name] = column(name).cast("string")
    return stack([existing.withColumns(string_casts), new.withColumns(string_casts)])


def repeat_rows(
    df: DataFrame, times: ColumnOrName, index_col: str, run_length: int = 100_000
) -> DataFrame:
    """Repeat each row `times` times, numbering the copies from 1 in the new column `index_col`.

    Batches of `run_length` are shuffled before exploding, so a huge count is split across tasks.
    """
    times = column(times).cast("bigint")
    batch_starts = sequence(
        lit(1).cast("bigint"), times, lit(run_length).cast("bigint")
    )
    batches = df.filter(times > 0).withColumn("_start", explode(batch_starts))
    copy_indices = sequence("_start", least(col("_start") + (run_length - 1), times))
    return (
        repartition_evenly(batches)
        .withColumn(index_col, explode(copy_indices))
        .drop("_start")
    )


def repartition_evenly(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition across all shuffle partitions before an expensive step with a small input.

    An explicit partition count stops adaptive query execution from coalescing small partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame from a few rows, using Arrow so that no Python worker is needed."""
    return spark.createDataFrame(pa.Table.from_pylist(rows))
