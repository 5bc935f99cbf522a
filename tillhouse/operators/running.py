"""Running totals, ranks and exact quantiles over groups too large for one task.

A window function sorts each group in a single task. This module instead range-partitions the rows
into evenly sized slices along the sort order. The window runs within each slice, and its result is
merged with partial aggregates from the group's other slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.columns import ColumnOrName, column
from tillhouse.scratch import pin

_SLICE_COL = "_slice"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged across slices of a group.

    Attributes:
        value: The column or expression to aggregate.
        aggregate: The aggregate function, which must also work on its own partial results.
        merge: Merges the other slices' result with the current slice's. Either may be null.
        whole_group: Aggregate over the entire group instead of only the preceding rows.
    """

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    whole_group: bool = False

    def over(self, value: ColumnOrName, window: WindowSpec) -> Column:
        """Aggregate `value` over the ordered `window`, using this aggregate's window frame."""
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def sum_before(value: ColumnOrName) -> MergeableAggregate:
    """Build a sum over the group's preceding rows, which is 0 for the first row."""
    return MergeableAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def group_sum(value: ColumnOrName) -> MergeableAggregate:
    """Build a sum over the entire group. A cross-slice sum, if present, is already the total."""
    return MergeableAggregate(value, F.sum, coalesce, whole_group=True)


def max_before(value: ColumnOrName) -> MergeableAggregate:
    """Build a maximum over the group's preceding rows. Acts as `lag` for ascending values."""
    return MergeableAggregate(value, F.max, greatest)


def min_before(value: ColumnOrName) -> MergeableAggregate:
    """Build a minimum over the group's preceding rows. Acts as `lag` for descending values."""
    return MergeableAggregate(value, F.min, least)


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows, range-partitioned into slices. Create with `group_and_order`."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[ColumnOrName]

    @property
    def rows(self) -> DataFrame:
        """The input rows with the aggregate columns added so far."""
        return self.sliced.drop(_SLICE_COL)

    @property
    def within_slice(self) -> WindowSpec:
        """An ordered window on `sliced`, partitioned by slice and group keys."""
        return Window.partitionBy(_SLICE_COL, *self.keys).orderBy(*self.order)

    def add(self, **aggregates: MergeableAggregate) -> "OrderedGroups":
        """Add one column per aggregate."""
        columns = {
            name: agg.merge(
                col("_carried")[name], agg.over(agg.value, self.within_slice)
            )
            for name, agg in aggregates.items()
        }
        # Only the first and last group in a slice can cross its boundaries, so at most two rows
        # per slice are broadcast.
        cross_slice_df = broadcast(self._carries(aggregates))
        joined_df = self.sliced.join(
            cross_slice_df, self._part() == col("_part"), "left"
        )
        return replace(
            self, sliced=joined_df.withColumns(columns).drop("_part", "_carried")
        )

    def _carries(self, aggregates: Mapping[str, MergeableAggregate]) -> DataFrame:
        """Compute cross-slice aggregates for each slice of a group that spans several slices."""
        partials_df = self.sliced.groupBy(_SLICE_COL, *self.keys).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        window = Window.partitionBy(*self.keys)
        agg_exprs = (
            agg.over(n, window.orderBy(_SLICE_COL)).alias(n)
            for n, agg in aggregates.items()
        )
        return (
            partials_df.select(
                self._part().alias("_part"),
                struct(*agg_exprs).alias("_carried"),
                count("*").over(window).alias("_parts"),
            )
            .filter(col("_parts") > 1)
            .drop("_parts")
        )

    def _part(self) -> Column:
        return struct(_SLICE_COL, *self.keys)


def group_and_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> OrderedGroups:
    """Group `df` by `keys` and order each group. Empty `keys` give a single global group.

    Rows that tie on `order` land in the same slice, so choose an ordering with few ties. Range
    boundaries are sampled and would differ on recomputation, so the slices are materialized eagerly.
    """
    sliced_df = df.repartitionByRange(*keys, *order).withColumn(
        _SLICE_COL, spark_partition_id()
    )
    return OrderedGroups(pin(sliced_df), keys, order)


def percentile_rank(percent: int) -> Column:
    """Return the 1-based nearest rank of a percentile among `value_count` ascending values."""
    return expr(f"(value_count * {percent} + 99) DIV 100")


def compute_order_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Compute exact order statistics: each group's values at the given ascending ranks.

    Null values are ignored. Ranks are 1-based and may reference the `value_count` column. The
    result also includes `value_count` and `mean_value`.
    """
    counts_df = (
        df.filter(column(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    ranked = group_and_order(counts_df, keys, [value_col]).add(
        below=sum_before("count"), value_count=group_sum("count")
    )
    first_rank = col("below") + 1
    last_rank = col("below") + col("count")
    stat_exprs = (
        F.max(when(rank.between(first_rank, last_rank), column(value_col))).alias(name)
        for name, rank in ranks.items()
    )
    return ranked.rows.groupBy(*keys).agg(
        F.sum("count").alias("value_count"),
        (F.sum(column(value_col).cast("double") * col("count")) / F.sum("count")).alias(
            "mean_value"
        ),
        *stat_exprs,
    )
