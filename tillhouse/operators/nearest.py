"""Exact nearest-site and radius-count queries for geographic points.

To avoid a cross join, sites are indexed in a hierarchical grid that each point traverses with one
join per level. A cell is expanded only if it could contain the nearest site or straddles the search
radius, and cells entirely within the radius are counted without expansion. This keeps the number of
candidate pairs small for both dense cities and remote points.

Bounds use chord distances on the unit sphere, so the poles and date line need no special handling.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cos,
    count,
    expr,
    radians,
    sin,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.distance import EARTH_RADIUS_KM, great_circle_km
from tillhouse.operators.joins import lookup
from tillhouse.scratch import pin

# Each cell splits into 4 by 4 children, so cells at the deepest level are 2 metres wide.
MAX_LEVEL = 12
# Traversal stops at the first level where no cell has more site locations than this.
SITES_PER_CELL = 64
# Pad the bounds by six centimetres so that rounding error cannot decide borderline cases.
_EPSILON = 1e-8
_AXES = ("x", "y", "z")


def find_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Return each `point` with its nearest `site`, `distance_km`, and `sites_within` the radius.

    `points` has a unique `point`, `lat` and `lng`, and `sites` has `site`, `lat` and `lng`. Ties
    go to the smallest `site`. If there are no sites, `site` and `distance_km` are null.
    """
    locations = sites.groupBy("lat", "lng").agg(
        expr("min(site) site"), expr("count(*) sites")
    )
    locations = pin(locations.withColumns(_unit_vector()))
    cells = pin(_summarize_cells(locations))
    max_dense_level = (
        cells.filter(F.col("spots") > sites_per_cell).agg(F.max("level")).first()[0]
        or 0
    )
    depth = min(max_dense_level + 1, MAX_LEVEL)

    frontier = points.withColumns({**_unit_vector(), "parent": _cell_id(0)}).selectExpr(
        "point",
        "struct(lat, lng, x, y, z) AS at",
        "parent",
        "true AS open",
        "0L AS counted",
    )
    chord_radius = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    for level in range(1, depth + 1):
        frontier = _expand_cells(
            frontier, cells.filter(F.col("level") == level), chord_radius
        )

    candidates = lookup(
        frontier, locations.withColumn("parent", _cell_id(depth)), "parent"
    )
    distance = great_circle_km(F.col("at.lat"), F.col("at.lng"), "lat", "lng")
    candidates = candidates.withColumn("distance_km", distance)
    sites_in_radius = when(
        F.col("open") & (F.col("distance_km") <= radius_km), F.col("sites")
    )
    results = candidates.groupBy("point").agg(
        F.min(struct("distance_km", "site")).alias("nearest"),
        (F.max("counted") + zeroifnull(F.sum(sites_in_radius))).alias("sites_within"),
    )
    return results.select(
        "point", "nearest.site", "nearest.distance_km", "sites_within"
    )


def _summarize_cells(locations: DataFrame) -> DataFrame:
    """Return the parent, site counts and bounding box of each non-empty cell at every level."""
    return (
        locations.selectExpr("*", f"explode(sequence(1, {MAX_LEVEL})) AS level")
        .groupBy(
            "level",
            _cell_id("level").alias("cell"),
            _cell_id("level - 1").alias("parent"),
        )
        .agg(
            count("*").alias("spots"),
            F.sum("sites").alias("sites"),
            *(
                expr(f"{bound}({axis}) AS {bound}_{axis}")
                for axis in _AXES
                for bound in ("min", "max")
            ),
        )
    )


def _expand_cells(
    frontier: DataFrame, cells: DataFrame, chord_radius: float
) -> DataFrame:
    """Expand each point's cells into their children, pruning those that cannot affect the result.

    `open` marks a cell whose sites have yet to be counted or ruled out.
    """
    min_distance_terms = (
        f"pow(greatest(min_{a} - at.{a}, at.{a} - max_{a}, 0), 2)" for a in _AXES
    )
    max_distance_terms = (
        f"pow(greatest(at.{a} - min_{a}, max_{a} - at.{a}), 2)" for a in _AXES
    )
    with_bounds = lookup(frontier, cells, "parent").selectExpr(
        *("point", "at", "open", "counted", "cell", "sites"),
        f"sqrt({' + '.join(min_distance_terms)}) - {_EPSILON} AS at_least",
        f"sqrt({' + '.join(max_distance_terms)}) + {_EPSILON} AS at_most",
    )
    point_window = Window.partitionBy("point")
    is_inside = F.col("open") & (F.col("at_most") < chord_radius)
    newly_counted = F.sum(when(is_inside, F.col("sites")).otherwise(0)).over(
        point_window
    )
    classified = with_bounds.select(
        "point",
        "at",
        F.col("cell").alias("parent"),
        (F.col("open") & ~is_inside & (F.col("at_least") <= chord_radius)).alias(
            "open"
        ),
        (F.col("counted") + newly_counted).alias("counted"),
        (F.col("at_least") > F.min("at_most").over(point_window)).alias("outdone"),
    )
    return classified.filter("open OR outdone IS NOT TRUE").drop("outdone")


def _cell_id(level: int | str) -> Column:
    grid_size = f"shiftleft(1L, 2 * ({level}))"
    row = f"floor((lat + 90) / 360 * {grid_size})"
    col = f"floor((lng + 180) / 360 * {grid_size})"
    return expr(f"{row} * {grid_size} + least({col}, {grid_size} - 1)")


def _unit_vector() -> dict[str, Column]:
    lat, lng = radians("lat"), radians("lng")
    return {"x": cos(lat) * cos(lng), "y": cos(lat) * sin(lng), "z": sin(lat)}
