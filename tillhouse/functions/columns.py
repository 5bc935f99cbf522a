"""Common column expressions shared across jobs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, lit

ColumnOrName = Column | str

UNKNOWN = "unknown"
ALL = "all"


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, since CSV headers may contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Convert an exact column name to a Column, or return a Column unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def nulls_last_key(names: Iterable[str], struct_col: str | None = None) -> Column:
    """Build a struct sort key that orders by the named columns in turn, with nulls last.

    If `struct_col` is given, the names refer to fields of that struct column.
    """
    refs = (
        f"{struct_col}.{quoted(name)}" if struct_col else quoted(name) for name in names
    )
    fields = (
        f"isnull({ref}) AS _null_{index}, {ref}" for index, ref in enumerate(refs)
    )
    return expr(f"struct({', '.join(fields)})")


def coalesce_unknown(label: ColumnOrName) -> Column:
    """Cast a report label to string, replacing null with 'unknown'."""
    return coalesce(column(label).cast("string"), lit(UNKNOWN))


def total(amount: ColumnOrName) -> Column:
    """Sum a column, returning 0 when there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def true_rate(flag: ColumnOrName) -> Column:
    """Return the fraction of non-null values that are true."""
    return avg(column(flag).cast("int"))
