"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from kestrel.operators.components import connected_components


def plain_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_components_of_random_graphs_chains_and_stars(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(130)]
    edges += [(1000 + i, 1001 + i) for i in range(200)] + [(5000, 4000 + i) for i in range(50)] + [(7, 7), (9999, 9999), (None, 3), (3, None)]
    edges += edges[:20]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.node: r.component for r in got} == plain_components(edges)
    assert len(got) == len({r.node for r in got})


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_links_of_the_test_tables(spark, sf001):
    from kestrel.operators.graph import parse_adjacency
    from kestrel.plans.graph import link_components, node_degrees

    edges = [tuple(r) for r in parse_adjacency(spark.read.parquet(f"{sf001}/graph_links.parquet")).collect()]
    expected, got = plain_components(edges), link_components(spark, sf001).collect()
    assert {r.node: r.component for r in got} == {r.node: expected.get(r.node, r.node) for r in node_degrees(spark, sf001).collect()}
    assert sum(1 / r.nodes for r in got) == pytest.approx(len({r.component for r in got}))
