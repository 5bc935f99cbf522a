"""Gap filling for daily time series."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    when,
)


def fill_missing_days(
    daily: DataFrame, key_col: str, date_col: str, until: date | None = None
) -> DataFrame:
    """Zero-fill missing days from each key's first date through its last date or `until`.

    `daily` has one row per key and day, so rows per key are bounded by date range, not data volume.
    """
    next_day = lead(date_col).over(Window.partitionBy(key_col).orderBy(date_col))
    gap_end = coalesce(date_sub(next_day, 1), lit(until).cast("date"), col(date_col))
    date_ranges = daily.withColumn("_end", gap_end)
    days = date_ranges.withColumn("_day", explode(sequence(date_col, "_end")))
    measures = (name for name in daily.columns if name not in (key_col, date_col))
    return days.select(
        key_col,
        col("_day").alias(date_col),
        *(
            when(col("_day") == col(date_col), col(n)).otherwise(0).alias(n)
            for n in measures
        ),
    )
