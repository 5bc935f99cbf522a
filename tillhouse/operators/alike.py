"""Exact k-nearest-neighbour search, ranked by the largest ratio between two items' measures.

On a log scale that ratio is the Chebyshev distance. Items with equal measures collapse into one
point. A point's neighbours along a Z-order curve give an upper bound on its search radius, and it
then probes only the grid cells within that radius, at a grid resolution chosen to match. Points in
dense regions probe small cells and only isolated points probe large ones, so the number of
candidate pairs grows with the item count rather than quadratically with group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.functions.columns import column
from tillhouse.operators.joins import lookup
from tillhouse.operators.running import group_and_order
from tillhouse.scratch import pin

# Quantization steps along an axis per doubling of its measure.
_QUANTIZATION_STEPS = 1 << 24
_CURVE_BITS = 30
# Steps added to each search radius to cover quantization error in the coordinates.
_SLACK = 3
_UNBOUNDED_RADIUS = 1 << 40


def find_nearest_neighbours(
    items: DataFrame, item_col: str, group_col: str, measures: Sequence[str], count: int
) -> DataFrame:
    """Return up to `count` neighbours per `item` within its group, as `place`, `match` and `ratio`.

    `item_col` must be unique. Ties go to the smaller `match`. Items with a null group or a
    measure that is not positive are excluded.
    """
    features = array(*(column(name).cast("double") for name in measures)).alias("sizes")
    items = items.select(
        column(item_col).alias("item"), column(group_col).alias("kind"), features
    )
    items = pin(items.filter("kind IS NOT NULL AND forall(sizes, size -> size > 0)"))
    # Fetch one extra neighbour, since each item matches itself.
    points = _least(items, ["item"], count + 1)
    candidates = _within_reach(
        pin(_add_search_radius(points, len(measures), count + 1)), len(measures)
    )
    matched = lookup(
        items, _least(candidates, ["ratio", "match"], count + 1), ["kind", "sizes"]
    )
    neighbours = expr(f"slice(filter(least, found -> found.match != item), 1, {count})")
    ranked = matched.select("item", posexplode(neighbours))
    return ranked.selectExpr("item", "pos + 1 AS place", "col.match", "col.ratio")


def _least(rows: DataFrame, order_by: Sequence[str], count: int) -> DataFrame:
    """Collect the `count` smallest rows per point. Spark drops the rest before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("kind", "sizes").orderBy(*order_by)
    )
    top_rows = rows.withColumn("place", row_number).filter(col("place") <= count)
    sorted_rows = sort_array(collect_list(struct(*order_by)))
    return top_rows.groupBy("kind", "sizes").agg(sorted_rows.alias("least"))


def _add_search_radius(spots: DataFrame, axes: int, count: int) -> DataFrame:
    """Add coordinates (`at`), a radius covering `count` items (`reach`) and the grid `level`."""
    z_digit = " + ".join(
        f"getbit(at[{axis}], bit) * {1 << axis}" for axis in range(axes)
    )
    spots = spots.withColumn(
        "at", expr(f"transform(sizes, s -> floor(log2(s) * {_QUANTIZATION_STEPS}))")
    )
    z_order = expr(f"transform(sequence({_CURVE_BITS - 1}, 0), bit -> {z_digit})")
    ordered = group_and_order(
        spots.withColumn("curve", z_order), ["kind"], ["curve", "sizes"]
    )
    neighbours = collect_list("at").over(
        ordered.within_slice.rowsBetween(-2 * count, 2 * count)
    )
    distances = sort_array(
        transform("around", lambda other: _chebyshev_distance(col("at"), other, axes))
    )
    radius = (
        when(size("least") == count, 0).otherwise(get(distances, count - 1)) + _SLACK
    )
    with_radius = ordered.sliced.withColumn("around", neighbours).select(
        "kind",
        "sizes",
        "least",
        "at",
        coalesce(radius, lit(_UNBOUNDED_RADIUS)).alias("reach"),
    )
    return with_radius.withColumn("level", expr("int(ceil(log2(2 * reach)))"))


def _within_reach(spots: DataFrame, axes: int) -> DataFrame:
    """Join each point to the collected items in its radius, probing at most two cells per axis."""
    cell_cols = [f"cell_{axis}" for axis in range(axes)]
    probes = spots.drop("least")
    for axis, cell_col in enumerate(cell_cols):
        bounds = (f"shiftright(at[{axis}] {sign} reach, level)" for sign in "-+")
        probes = probes.withColumn(
            cell_col, expr(f"explode(sequence({', '.join(bounds)}))")
        )
    levels = spots.groupBy("kind").agg(collect_set("level").alias("levels"))
    grid_index = lookup(spots, levels, "kind", "inner").selectExpr(
        "kind",
        "sizes AS other_sizes",
        "at AS other_at",
        "least",
        "explode(levels) AS level",
    )
    grid_index = grid_index.withColumns(
        {
            cell_col: expr(f"shiftright(other_at[{axis}], level)")
            for axis, cell_col in enumerate(cell_cols)
        }
    )
    # Force a sort-merge join: Spark underestimates both exploded sides and would broadcast one.
    pairs = lookup(
        grid_index, probes.hint("merge"), ["kind", "level", *cell_cols], "inner"
    )
    nearby_pairs = pairs.filter(
        _chebyshev_distance(col("at"), col("other_at"), axes) <= col("reach")
    )
    measure_pairs = (
        (col("sizes")[axis], col("other_sizes")[axis]) for axis in range(axes)
    )
    ratio = greatest(
        lit(1.0), *(greatest(*pair) / least(*pair) for pair in measure_pairs)
    )
    match = explode("least.item").alias("match")
    return nearby_pairs.select("kind", "sizes", ratio.alias("ratio"), match)


def _chebyshev_distance(left: Column, right: Column, axes: int) -> Column:
    return greatest(lit(0), *(F.abs(left[axis] - right[axis]) for axis in range(axes)))
