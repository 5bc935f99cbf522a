"""Weighted PageRank on an undirected graph."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from tillhouse.operators.joins import lookup
from tillhouse.scratch import Relay, pin

# Iterations that run as one query plan before checkpointing and checking for convergence.
STEPS_PER_CHECK = 8
# Nodes with a higher degree than this cause skew, so their edges must be split across tasks.
HUB_DEGREE_THRESHOLD = 100_000


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-8,
    max_iterations: int = 400,
    hub_links: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return each `node` with its `neighbours` count, `strength` and `score`. Scores sum to 1.

    Args:
        edges: Materialized edges in both directions, with `node`, `neighbour` and `weight`.
        damping: Probability of following an edge rather than teleporting to a random node.
        tolerance: Maximum residual of any node's PageRank equation, relative to its score.
        max_iterations: Raise rather than return inexact scores after this many iterations.
        hub_links: Use a skew-tolerant join if any node's degree exceeds this. Otherwise each
            iteration takes a single shuffle.
    """
    degrees = (count("*").alias("neighbours"), F.sum("weight").alias("strength"))
    nodes = edges.groupBy("node").agg(*degrees)
    nodes = pin(nodes.withColumn("id", monotonically_increasing_id()))
    node_count, mean_strength, has_hub = nodes.selectExpr(
        "count(*)", "nvl(avg(strength), 1)", f"any(neighbours > {hub_links})"
    ).first()
    transitions = pin(_build_transitions(edges, nodes))
    join = lookup if has_hub else _join_copartitioned

    checkpointer = Relay()
    relaxation_factors = _chebyshev_weights(damping)
    # Without teleportation, scores are proportional to strength, so that is a good initial guess.
    initial_score = 1 - damping + damping * col("strength") / mean_strength
    scores = nodes.select(
        "id", initial_score.alias("score"), initial_score.alias("earlier")
    )
    for _ in range(0, max_iterations, STEPS_PER_CHECK):
        for _ in range(STEPS_PER_CHECK):
            scores = _update_scores(
                join(transitions, scores, "id"), damping, next(relaxation_factors)
            )
        scores = checkpointer.pin(scores)
        if scores.filter(F.abs("miss") > tolerance * col("earlier")).isEmpty():
            score = (col("score") / node_count).alias("score")
            return nodes.join(scores.select("id", score), "id").drop("id")
    raise RuntimeError(
        f"PageRank is not within {tolerance} after {max_iterations} steps"
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the transition probability (`share`) from each node to each `target`, by numeric ID.

    Self-loops carry each node's previous scores forward, so an iteration reads them only once.
    """
    targets = nodes.selectExpr("node AS neighbour", "id AS target")
    transitions = lookup(lookup(edges, nodes, "node"), targets, "neighbour")
    self_loops = nodes.selectExpr("id", "id AS target", "double(NULL) AS share")
    return transitions.selectExpr(
        "id", "target", "weight / strength AS share"
    ).unionByName(self_loops)


def _join_copartitioned(routes: DataFrame, scores: DataFrame, key: str) -> DataFrame:
    """Join the scores, reusing their partitioning from the previous iteration's aggregation."""
    return routes.join(scores.hint("shuffle_hash"), key, "left")


def _update_scores(
    contributions: DataFrame, damping: float, relaxation_factor: float
) -> DataFrame:
    """Run one PageRank iteration on scores scaled to a mean of 1."""
    aggregated = contributions.groupBy("target").agg(
        expr(f"{1 - damping!r}D + {damping!r}D * sum(score * share) AS due"),
        expr("max(IF(share IS NULL, score, NULL)) AS last"),
        expr("max(IF(share IS NULL, earlier, NULL)) AS last_but_one"),
    )
    return aggregated.selectExpr(
        "target AS id",
        f"last_but_one + {relaxation_factor!r}D * (due - last_but_one) AS score",
        "last AS earlier",
        "due - last AS miss",
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield relaxation factors for the Chebyshev semi-iterative method (Golub and Varga, 1961).

    The method applies because an undirected graph has real eigenvalues. At a damping of 0.85 each
    iteration scales the error by 0.56 instead of 0.85, saving over two thirds of the iterations.
    Rounding makes the values repeat early, so Spark can reuse its generated code across iterations.
    """
    yield 1.0
    relaxation_factor = 2.0
    while True:
        relaxation_factor = 1 / (1 - damping**2 * relaxation_factor / 4)
        yield round(relaxation_factor, 4)
