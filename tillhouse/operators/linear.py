"""Solvers for sparse linear systems with one unknown per graph node.

The unknowns stay distributed, and only a few aggregates are collected to the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    zeroifnull,
)

from tillhouse.operators.joins import lookup
from tillhouse.scratch import Relay, pin


def solve_conjugate_gradient(
    nodes: DataFrame, edges: DataFrame, tolerance: float, max_iterations: int = 1000
) -> DataFrame:
    """Solve `diagonal * x[node] + sum(coefficient * x[neighbour]) = target` for all nodes at once.

    The system must be symmetric positive definite. Uses Jacobi-preconditioned conjugate gradients,
    in the variant of Chronopoulos and Gear (1989) that needs one aggregation per iteration.

    Args:
        nodes: One row per `node` with its `diagonal`, its `target` and any other columns.
        edges: Materialized edges in both directions, with `node`, `neighbour` and `coefficient`.
        tolerance: Maximum residual of any equation, relative to its diagonal.
        max_iterations: Raise rather than return an inexact solution after this many iterations.

    Returns:
        The nodes with their `solution`.
    """
    checkpointer = Relay()
    zeros = dict.fromkeys(("solution", "direction", "direction_image"), lit(0.0))
    state = checkpointer.pin(
        nodes.withColumns({**zeros, "residual": col("target").cast("double")})
    )
    scaled_residual = col("residual") / col("diagonal")
    matvec = col("residual") + zeroifnull("received")
    reductions = (
        F.max(F.abs(scaled_residual)),
        F.sum(scaled_residual * col("residual")),
        F.sum(scaled_residual * matvec),
    )
    prev_gamma = prev_alpha = None
    for _ in range(max_iterations):
        messages = lookup(
            edges, state.select("node", scaled_residual.alias("sent")), "node", "inner"
        )
        neighbour_sums = messages.groupBy(col("neighbour").alias("node")).agg(
            F.sum(col("coefficient") * col("sent")).alias("received")
        )
        state = checkpointer.pin(state.join(neighbour_sums, "node", "left"))
        error, gamma, delta = state.agg(*reductions).first()
        if error is None or error <= tolerance:
            return state.select(*nodes.columns, "solution")

        beta = gamma / prev_gamma if prev_gamma else 0.0
        alpha = gamma / (delta - (beta * gamma / prev_alpha if beta else 0.0))
        direction = scaled_residual + beta * col("direction")
        direction_matvec = matvec + beta * col("direction_image")
        updates = {
            "solution": col("solution") + alpha * direction,
            "residual": col("residual") - alpha * direction_matvec,
            "direction": direction,
            "direction_image": direction_matvec,
        }
        state = state.withColumns(updates).drop("received")
        prev_gamma, prev_alpha = gamma, alpha
    raise RuntimeError(f"No solution within {tolerance} after {max_iterations} steps")


def solve_schur_complement(
    nodes: DataFrame, edges: DataFrame, hubs: Sequence[Row]
) -> DataFrame:
    """Solve the same system as `solve_conjugate_gradient` directly, for a graph with few `hubs`.

    Every edge must connect a hub to a non-hub node. Eliminating the non-hub nodes takes one
    aggregation and leaves a small dense system, and they are then recovered by back-substitution.
    `hubs` are rows of `nodes`, and each must have an edge.
    """
    hub_ids = lit([hub.node for hub in hubs])
    hub_indices = range(len(hubs))
    hub_index = array_position(hub_ids, col("neighbour")) - 1
    hub_coefficients = ", ".join(
        f"sum(IF(hub = {index}, double(coefficient), 0))" for index in hub_indices
    )
    equations = (
        edges.withColumn("hub", hub_index)
        .groupBy("node")
        .agg(expr(f"array({hub_coefficients}) AS ties"))
    )
    equations = pin(nodes.join(equations, "node"))

    terms = ["target", *(f"ties[{index}]" for index in hub_indices)]
    elimination_terms = (
        equations.select("*", posexplode("ties").alias("hub", "tie"))
        .filter("tie != 0")
        .groupBy("hub")
        .agg(*(expr(f"sum(tie * {term} / diagonal)") for term in terms))
    )
    sums = np.array([row[1:] for row in sorted(elimination_terms.collect())])
    schur_complement = np.diag([hub.diagonal for hub in hubs]) - sums[:, 1:]
    hub_values = np.linalg.solve(
        schur_complement, [hub.target for hub in hubs] - sums[:, 0]
    ).tolist()

    hub_contribution = " + ".join(
        f"ties[{index}] * ({value!r}D)" for index, value in enumerate(hub_values)
    )
    hub_solution = map_from_arrays(hub_ids, lit(hub_values))[col("node")]
    solution = coalesce(
        hub_solution, expr(f"(target - ({hub_contribution})) / diagonal")
    )
    return equations.select(*nodes.columns, solution.alias("solution"))
