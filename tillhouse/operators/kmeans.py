"""Weighted k-means with explicit initial centroids.

Spark's built-in estimator uses a random initialization that depends on partitioning. Explicit
centroids make the result reproducible on any Spark cluster, and never worse than the initial fit.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

Centroid = tuple[float, ...]


def nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    """Return the 1-based index of the centroid nearest to the point in `feature_cols`."""
    # A single array literal is treated as data, so updating centroids triggers no recompilation.
    centroids_sql = ", ".join(
        f"array({', '.join(f'{coord!r}D' for coord in centroid)})"
        for centroid in centroids
    )
    squared_distance = " + ".join(
        f"pow({feature} - centre[{index}], 2)"
        for index, feature in enumerate(feature_cols)
    )
    distances = f"transform(array({centroids_sql}), (centre, place) -> struct({squared_distance}, place))"
    return expr(f"array_min({distances}).place + 1")


def fit_centroids(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    centroids: Sequence[Centroid],
    tolerance: float,
    max_iterations: int = 500,
) -> list[Centroid]:
    """Update the centroids until each is within `tolerance` of its cluster's weighted mean.

    Each iteration aggregates `points` once and collects one row per centroid, so `points` should
    be materialized.
    """
    centroids = list(centroids)
    means = [
        expr(f"round(sum({feature} * {weight_col}) / sum({weight_col}), 9)")
        for feature in feature_cols
    ]
    for _ in range(max_iterations):
        updated = list(centroids)
        for cluster_id, *mean in (
            points.groupBy(nearest_centroid(feature_cols, centroids))
            .agg(*means)
            .collect()
        ):
            updated[cluster_id - 1] = tuple(mean)
        if max(map(math.dist, centroids, updated)) <= tolerance:
            return centroids
        centroids = updated
    raise RuntimeError(f"The centres still move after {max_iterations} steps")
