"""Test connected components and minimum spanning forests against Kruskal's algorithm."""

import random

import pytest

from tests.compare import open_dataset
from tests.samples import make_df, collect_sorted
from tickloom.operators.graph import components, build_minimum_spanning_forest
from tickloom.plans import market, market_sql


def kruskal(edges: list[tuple[float, str, str]]) -> tuple[list[tuple], set[frozenset]]:
    """Return the edges of the minimum spanning forest and the node set of each connected component."""
    forest = []
    component_by_node = {
        node: frozenset([node]) for _, *endpoints in edges for node in endpoints
    }
    for cost, a, b in sorted(edges):
        if b not in component_by_node[a]:
            forest.append((cost, a, b))
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return forest, set(component_by_node.values())


def make_edge_case_graph() -> list[tuple[float, str, str]]:
    """Build a graph containing a long chain with increasing costs, a star, and a dense subgraph with tied costs."""
    rng = random.Random(0)
    chain = [(float(index), f"c{index:02}", f"c{index + 1:02}") for index in range(40)]
    star = [(rng.random(), "hub", f"s{index}") for index in range(40)]
    dense = {tuple(sorted(rng.sample(range(10, 50), 2))) for _ in range(150)}
    return [
        *chain,
        *star,
        *((float(rng.randrange(3)), f"d{a}", f"d{b}") for a, b in dense),
    ]


@pytest.mark.parametrize("partitions", [1, 16])
def test_forest_and_components_match_kruskal(spark, partitions):
    edges = make_df(
        spark, "cost double, a string, b string", make_edge_case_graph()
    ).repartition(partitions)
    expected_forest, expected_components = kruskal(make_edge_case_graph())
    assert collect_sorted(build_minimum_spanning_forest(edges)) == expected_forest

    nodes_by_root = {}
    for node, root in collect_sorted(components(edges.select("a", "b"))):
        nodes_by_root.setdefault(root, []).append(node)
    assert sorted(nodes_by_root.values()) == sorted(map(sorted, expected_components))


def test_components_merge_long_chains_across_partitions(spark, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chains = (
        spark.range(3_000)
        .where("id != 999")
        .selectExpr("id AS a", "id + 1 AS b")
        .repartition(8)
    )
    sizes = components(chains).groupBy("root").count()
    assert collect_sorted(sizes.select("count")) == [(1_000,), (2_001,)]


def test_correlation_forest_selects_strongest_correlations_first(
    spark, damaged_dataset
):
    pairs = (
        open_dataset(damaged_dataset).sql(market_sql.WATCHLIST_CORRELATIONS).fetchall()
    )
    forest, _ = kruskal(
        [(-round(correlation, 4), a, b) for a, b, _, correlation, _ in pairs]
    )
    assert collect_sorted(market.correlation_forest(spark, damaged_dataset)) == sorted(
        (a, b, -cost) for cost, a, b in forest
    )
