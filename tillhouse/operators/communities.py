"""Community detection by greedy modularity optimization.

This is the local moving phase of the Louvain method (Blondel et al., 2008), run for all nodes in
parallel. Each sweep skips a third of the nodes, chosen by hash, so that neighbours do not swap
communities indefinitely. Labels propagate only along edges, and results do not depend on row order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.operators.joins import lookup
from tillhouse.scratch import Relay, pin


def find_communities(
    edges: DataFrame, min_gain: float = 0.01, max_sweeps: int = 200
) -> DataFrame:
    """Return each `node` with its `community` label.

    Args:
        edges: Materialized edges in both directions, with `node`, `neighbour` and integer `weight`.
        min_gain: Stop once the total modularity gain of the candidate moves is below this.
        max_sweeps: Raise if the communities have not converged after this many sweeps.
    """
    nodes = pin(edges.groupBy("node").agg(F.sum("weight").alias("strength")))
    total_strength = nodes.agg(F.sum("strength")).first()[0]
    # Zero-weight self-loops make each node's current community one of its candidates.
    self_loops = nodes.selectExpr("*", "node AS neighbour", "0 AS weight")
    adjacency = pin(lookup(edges, nodes, "node").unionByName(self_loops))

    checkpointer = Relay()
    assignments = nodes.withColumn("community", col("node"))
    if not total_strength:
        return assignments.select("node", "community")
    for sweep in range(max_sweeps):
        assignments = checkpointer.pin(
            _reassign_communities(adjacency, assignments, total_strength, sweep)
        )
        if 2 * assignments.agg(F.sum("gain")).first()[0] < min_gain * total_strength:
            return assignments.select("node", "community")
    raise RuntimeError(f"The communities did not settle within {max_sweeps} sweeps")


def _reassign_communities(
    adjacency: DataFrame, assignments: DataFrame, total_strength: int, sweep: int
) -> DataFrame:
    volumes = assignments.groupBy("community").agg(F.sum("strength").alias("volume"))
    neighbour_communities = lookup(assignments, volumes, "community").selectExpr(
        "node AS neighbour", "community AS offer", "volume"
    )
    candidates = lookup(adjacency, neighbour_communities, "neighbour").groupBy(
        "node", "strength", "offer", "volume"
    )
    candidates = candidates.agg(
        expr("sum(weight) AS pull"), expr("any(node = neighbour) AS is_own")
    )

    modularity_score = (
        f"pull - strength * ((volume - IF(is_own, strength, 0)) / {total_strength})"
    )
    scored = candidates.selectExpr(
        "*", f"struct({modularity_score} AS merit, is_own, offer) AS choice"
    )
    best_moves = scored.groupBy("node", "strength").agg(
        expr("max(choice) AS best"), expr("max(choice) FILTER (WHERE is_own) AS own")
    )
    return best_moves.selectExpr(
        "node",
        "strength",
        f"IF(pmod(xxhash64(node, {sweep}), 3) = 0, own.offer, best.offer) AS community",
        "best.merit - own.merit AS gain",
    )
