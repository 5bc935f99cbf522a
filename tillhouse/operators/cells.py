"""Unpivot tables to one row per cell, so a single aggregation can profile all their columns."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame

from tillhouse.functions.columns import quoted
from tillhouse.operators.rows import create_small_dataframe, stack


def unpivot_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return every `cell` as a string, with a `column_no` that indexes columns across tables."""
    offsets = accumulate((len(table.columns) for table in tables.values()), initial=0)
    return stack(map(_unpivot_table, tables.values(), offsets))


def add_column_metadata(
    column_stats: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each column's table, name, position and type, left-joined to `column_stats`."""
    columns = (
        {
            "table_name": table_name,
            "column_name": column_name,
            "position": position,
            "column_type": dtype,
        }
        for table_name, table in tables.items()
        for position, (column_name, dtype) in enumerate(table.dtypes, 1)
    )
    indexed_columns = [
        {"column_no": index, **metadata} for index, metadata in enumerate(columns)
    ]
    return create_small_dataframe(column_stats.sparkSession, indexed_columns).join(
        column_stats, "column_no", "left"
    )


def _unpivot_table(table: DataFrame, start: int) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, so equal values produce the same string.
    string_exprs = ", ".join(
        f"string({quoted(name)}{' + 0' if dtype in ('float', 'double') else ''})"
        for name, dtype in table.dtypes
    )
    cells = table.selectExpr(f"posexplode(array({string_exprs})) AS (place, cell)")
    return cells.selectExpr(f"{start} + place AS column_no", "cell")
