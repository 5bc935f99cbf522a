"""Test graph operators and jobs against NumPy and pure Python reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import query_duckdb, assert_rows_equal
from tillhouse.graphs.attribution import delivery_delay_attribution
from tillhouse.graphs.copurchases import (
    copurchase_communities,
    copurchase_product_rank,
    detect_product_communities,
)
from tillhouse.operators.communities import find_communities
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.pagerank import HUB_DEGREE_THRESHOLD, pagerank
from tillhouse.scratch import pin


def create_edge_df(spark, edges):
    symmetric_edges = edges + [(b, a, weight) for a, b, weight in edges]
    return pin(spark.createDataFrame(symmetric_edges, ["node", "neighbour", "weight"]))


def query_copurchase_edges(data_dir):
    sql = "SELECT product_a, product_b, orders_both FROM products_bought_together"
    return query_duckdb(data_dir, sql, uses="products_bought_together")


def brute_force_components(edges):
    components = {node: {node} for edge in edges for node in edge[:2]}
    for a, b, *_ in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def exact_pagerank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    system = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(nodes), 0.15)) / max(len(nodes), 1)
    return [
        (node, int(np.count_nonzero(row)), int(row.sum()), float(score))
        for node, row, score in zip(nodes, weights, scores)
    ]


def test_connected_components_on_long_chains_hubs_and_random_edges(spark):
    rng = random.Random(2)
    shuffled = rng.sample(range(300), 300)
    edges = [*zip(shuffled, shuffled[1:]), *((n, n + 1) for n in range(300, 500))]
    edges += [(900, leaf) for leaf in range(600, 900)] + [(950, 950)]
    edges += [tuple(rng.choices(range(1000, 1300), k=2)) for _ in range(200)]
    result_df = find_connected_components(
        spark.createDataFrame(edges, ["a", "b"]), "a", "b"
    )
    assert_rows_equal(
        result_df,
        [pair for pair in brute_force_components(edges).items() if pair[0] != pair[1]],
    )


@pytest.mark.parametrize("hub_links", [100, HUB_DEGREE_THRESHOLD])
def test_pagerank_on_star_chain_and_isolated_pair(spark, hub_links):
    edges = [(0, leaf, 2) for leaf in range(1, 200)]
    edges += [(n, n + 1, n - 290) for n in range(300, 340)]
    edges.append((500, 501, 3))
    result_df = pagerank(create_edge_df(spark, edges), hub_links=hub_links)
    assert_rows_equal(result_df, exact_pagerank(edges), tolerance=2e-7)


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_product_rank_matches_exact_pagerank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = exact_pagerank(query_copurchase_edges(data_dir))
    assert_rows_equal(
        copurchase_product_rank(spark, data_dir), expected, tolerance=2e-7
    )


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    cliques = [range(start, start + 5) for start in range(0, 30, 5)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 30, 2) for clique in cliques]
    expected = [(node, clique[0], 5) for clique in cliques for node in clique]
    assert_rows_equal(
        detect_product_communities(create_edge_df(spark, edges)), expected
    )


def test_communities_are_connected_modular_and_deterministic(spark, small, configure):
    edges = query_copurchase_edges(small)
    rows = copurchase_communities(spark, small).collect()
    community = {row.product_id: row.community_id for row in rows}
    roots = brute_force_components(edges)
    assert len(rows) == len(roots)
    assert all(
        roots[node] == roots[label] and label <= node
        for node, label in community.items()
    )

    strengths = Counter()
    for a, b, weight in edges:
        strengths.update({community[a]: weight})
        strengths.update({community[b]: weight})
    internal_weight = 2 * sum(
        weight for a, b, weight in edges if community[a] == community[b]
    )
    total_weight = strengths.total()
    assert (
        internal_weight / total_weight
        - sum((strength / total_weight) ** 2 for strength in strengths.values())
        > 0.65
    )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_rows_equal(copurchase_communities(spark, small), rows)


def test_empty_graph_has_no_communities(spark, empty):
    assert copurchase_communities(spark, empty).isEmpty()


def exact_delay_effects(data_dir):
    shipments = query_duckdb(
        data_dir,
        """SELECT DISTINCT seller_id, customer_state, delivery_days, order_id
           FROM order_items_clean JOIN fact_orders_all_ids USING (order_id)
           WHERE customer_state IS NOT NULL AND delivery_days >= 0""",
        uses="order_items_clean, fact_orders_all_ids",
    )
    shipment_levels = [
        {("seller", seller), ("state", state)} for seller, state, *_ in shipments
    ]
    levels = sorted(set().union(*shipment_levels))
    expected = []
    if levels:
        design = np.array(
            [[level in pair for level in levels] for pair in shipment_levels], float
        )
        days = np.array([shipment[2] for shipment in shipments])
        system = design.T @ design + 10 * np.eye(len(levels))
        adjusted = days.mean() + np.linalg.solve(
            system, design.T @ (days - days.mean())
        )
        expected = [
            (
                *level,
                int(indicator.sum()),
                float(days[indicator > 0].mean()),
                float(value),
            )
            for level, indicator, value in zip(levels, design.T, adjusted)
        ]
    return expected


def test_community_detection_raises_when_not_converged(spark):
    ring = [(node, (node + step) % 30, 1) for node in range(30) for step in (1, -1)]
    edges_df = spark.createDataFrame(ring, ["node", "neighbour", "weight"])
    with pytest.raises(RuntimeError, match="did not settle"):
        find_communities(edges_df, max_sweeps=1)
