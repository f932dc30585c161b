"""Breadth-first search on hand-built and generated graphs, checked against a plain BFS."""

from __future__ import annotations

import random
from collections import deque

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.operators import graph as ops
from tests.conftest import rows

# From 10 two ways lead to 40 and on to 60; 40 leads back to 10, 50 leads nowhere, and 70 is not reached.
LINES = ["10: 20 30", "20: 40", "30: 50  40", "40: 60 10", "50:", "without colon", "", "60: 60", "70: 50"]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_parse_adjacency(spark):
    edges = sorted(rows(ops.parse_adjacency(_lines(spark, LINES))))
    assert edges == [("10", "20"), ("10", "30"), ("20", "40"), ("30", "40"), ("30", "50"), ("40", "10"), ("40", "60"),
                     ("60", "60"), ("70", "50")]


def test_distances_path_and_trace(spark):
    edges = ops.parse_adjacency(_lines(spark, LINES))
    dist = ops.hop_distances(edges, "10")
    assert sorted(rows(dist), key=str) == sorted(
        [("10", None, 0), ("20", "10", 1), ("30", "10", 1), ("40", "20", 2), ("40", "30", 2), ("50", "30", 2), ("60", "40", 3)], key=str
    )
    assert rows(ops.shortest_path(dist, "10", "60")) == [(0, "10"), (1, "20"), (2, "40"), (3, "60")]
    trace = rows(ops.search_trace(dist, 6))
    assert len(trace) == 1 * 6 + 2 * 6 + 3 * 5 + 1 * 4
    assert sorted(rows(ops.reachable_count_by_hop(dist))) == [(0, 1), (1, 2), (2, 2), (3, 1)]


def test_stop_after_round_reaching_target_and_rounds_written(spark):
    edges = ops.parse_adjacency(_lines(spark, LINES))
    seen = []
    dist = ops.hop_distances(edges, "10", target="30", on_round=lambda i, known: seen.append((i, known.count())))
    assert seen == [(0, 3)]
    assert max(r[2] for r in rows(dist)) == 1


def test_unreachable_target_and_source_equal_target(spark):
    edges = ops.parse_adjacency(_lines(spark, LINES))
    dist = ops.hop_distances(edges, "10", target="70")
    assert rows(ops.shortest_path(dist, "10", "70")) == []
    same = ops.hop_distances(edges, "20", target="20")
    assert rows(ops.shortest_path(same, "20", "20")) == [(0, "20")]


def test_equal_paths_pick_the_smallest_predecessor_and_hop_limit(spark):
    # 0 -> a -> z and 0 -> b -> z tie; a chain of seven hops ends at n7.
    lines = ["0: b a", "a: z", "b: z", "0: n1", "n1: n2", "n2: n3", "n3: n4", "n4: n5", "n5: n6", "n6: n7"]
    edges = ops.parse_adjacency(_lines(spark, lines))
    dist = ops.hop_distances(edges, "0")
    preds = sorted(r[1] for r in rows(dist) if r[0] == "z")
    assert preds == ["a", "b"]
    assert rows(ops.shortest_path(dist, "0", "z")) == [(0, "0"), (1, "a"), (2, "z")]
    assert "n7" not in {r[0] for r in rows(dist)}
    assert rows(ops.shortest_path(dist, "0", "n7")) == []


def test_node_degrees(spark):
    got = {r[0]: r[1:] for r in rows(ops.node_degrees(_lines(spark, LINES + ["80: 90 90"])))}
    assert got["50"] == (0, 2, True)
    assert got["60"] == (1, 2, True)
    assert got["90"] == (0, 1, False)
    assert got["80"] == (1, 0, True)


def _bfs(edges, source, max_hops):
    adj = {}
    for s, d in edges:
        adj.setdefault(s, set()).add(d)
    dist = {source: 0}
    queue = deque([source])
    while queue:
        u = queue.popleft()
        if dist[u] == max_hops:
            continue
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    out = {(source, None, 0)}
    for s, d in edges:
        if d in dist and s in dist and dist[s] == dist[d] - 1:
            out.add((d, s, dist[d]))
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=40))
def test_hop_distances_match_plain_bfs(spark, pairs):
    edges = {(str(a), str(b)) for a, b in pairs}
    df = spark.createDataFrame(sorted(edges), "src string, dst string")
    source = min(s for s, _ in edges)
    got = set(rows(ops.hop_distances(df, source, max_hops=3)))
    assert got == _bfs(edges, source, 3)


def _made_up_links(seed, nodes=60, hub_links=50):
    rng = random.Random(seed)
    lines = [f"{i}: {' '.join(str(rng.randrange(nodes)) for _ in range(rng.choice([0, 1, 2, 5])))}" for i in range(nodes)]
    return [*lines, "0: " + " ".join(str(rng.randrange(nodes)) for _ in range(hub_links)), "900: 901", "902:"]


def _distances(edges, source, hops):
    found, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for dst in edges.get(node, ()):
            if dst not in found and found[node] < hops:
                found[dst] = found[node] + 1
                queue.append(dst)
    return found


def test_nearest_sources_keep_all_ties(spark):
    edges_df = ops.parse_adjacency(_lines(spark, _made_up_links(5)))
    edges = {}
    for src, dst in rows(edges_df):
        edges.setdefault(src, []).append(dst)
    sources = ["1", "2", "3", "900"]
    want = set()
    by_source = {s: _distances(edges, s, 3) for s in sources}
    for node in {n for found in by_source.values() for n in found}:
        least = min(found.get(node, 99) for found in by_source.values())
        want |= {(node, s, least) for s, found in by_source.items() if found.get(node) == least}
    got = rows(ops.nearest_sources(edges_df, spark.createDataFrame([(s,) for s in [*sources, "1"]], "node string"), 3))
    assert set(got) == want and len(got) == len(want)


def test_page_rank_is_near_the_exact_solution(spark):
    lines = _lines(spark, _made_up_links(6))
    edges = {}
    for src, dst in rows(ops.parse_adjacency(lines)):
        edges.setdefault(src, []).append(dst)
    nodes = [r[0] for r in rows(ops.node_degrees(lines))]
    exact = {n: 1 / len(nodes) for n in nodes}
    for _ in range(300):
        ends = sum(r for n, r in exact.items() if n not in edges)
        new = {n: (0.15 + 0.85 * ends) / len(nodes) for n in nodes}
        for src, dsts in edges.items():
            for dst in dsts:
                new[dst] += 0.85 * exact[src] / len(dsts)
        exact = new
    got = dict(rows(ops.page_rank(ops.parse_adjacency(lines, distinct=False), ops.node_degrees(lines).select("node"))))
    assert got.keys() == exact.keys() and abs(sum(got.values()) - 1) < 0.01
    assert all(abs(got[n] - r) <= 0.01 * r for n, r in exact.items())


def test_no_nodes_no_ranks(spark):
    lines = _lines(spark, ["", "no colon"])
    assert rows(ops.page_rank(ops.parse_adjacency(lines), ops.node_degrees(lines).select("node"))) == []


def test_edges_of_a_hub_span_several_partitions(spark):
    edges = spark.createDataFrame([("hub", str(i)) for i in range(1000)] + [("a", "b"), ("a", "b")], "src string, dst string")
    outgoing = ops.OutgoingEdges(edges, slice_edges=100)
    spread = outgoing.edges.where("src = 'hub'").groupBy(F.spark_partition_id()).count().collect()
    assert len(spread) > 3 and sum(r["count"] for r in spread) == 1000
    followed = rows(outgoing.follow(spark.createDataFrame([("hub",), ("a",), ("z",)], "node string")).select("node", "dst"))
    assert sorted(followed) == sorted([("hub", str(i)) for i in range(1000)] + [("a", "b")])
