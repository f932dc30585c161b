"""Breadth-first search queries over ``graph_links`` (adjacency-list lines).

Unless given, the search starts at the smallest source id (text order) and
the path query targets the greatest destination id, so the queries are
defined for any adjacency list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import graph as ops
from kestrel.operators.components import node_components
from kestrel.sources.files import write_csv
from kestrel.sources.tables import load_table

MAX_HOPS = 6
NEAR_SOURCES = tuple(str(i) for i in range(1, 21))

_EDGES = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT src, dst FROM (
        SELECT trim(split_part(value, ':', 1), ' ') AS src,
               unnest(string_split(substr(value, strpos(value, ':') + 1), ' ')) AS dst
        FROM graph_links WHERE contains(value, ':')
    ) WHERE dst <> ''
),
source AS (SELECT min(src) AS node FROM edges),
walk(node, distance) AS (
    SELECT node, 0 FROM source
    UNION
    SELECT e.dst, w.distance + 1 FROM walk w JOIN edges e ON e.src = w.node WHERE w.distance < 6
),
dist AS (SELECT node, min(distance) AS distance FROM walk GROUP BY node),
hops AS (
    SELECT d.node, e.src AS predecessor, d.distance
    FROM dist d JOIN edges e ON e.dst = d.node JOIN dist p ON p.node = e.src AND p.distance = d.distance - 1
    UNION ALL
    SELECT node, NULL, 0 FROM source
)
"""

HOP_DISTANCES_SQL = _EDGES + """
SELECT node, predecessor, distance::INTEGER AS distance FROM hops
"""

SEARCH_TRACE_SQL = _EDGES + """
SELECT i::INTEGER AS iteration, node, predecessor, distance::INTEGER AS distance
FROM hops, range(0, 6) AS t(i) WHERE distance <= i + 1
"""

REACHABLE_COUNT_BY_HOP_SQL = _EDGES + """
SELECT distance::INTEGER AS distance, count(DISTINCT node)::BIGINT AS nodes FROM hops GROUP BY distance
"""

SHORTEST_PATH_SQL = _EDGES + """,
best AS (SELECT node, min(predecessor) AS prev, min(distance) AS distance FROM hops GROUP BY node),
back(step, node, prev) AS (
    SELECT distance, node, prev FROM best WHERE node = (SELECT max(dst) FROM edges)
    UNION ALL
    SELECT b.distance, b.node, b.prev FROM back JOIN best b ON b.node = back.prev
)
SELECT step::INTEGER AS step, node FROM back ORDER BY step
"""

NEAREST_SOURCES_SQL = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT src, dst FROM (
        SELECT trim(split_part(value, ':', 1), ' ') AS src,
               unnest(string_split(substr(value, strpos(value, ':') + 1), ' ')) AS dst
        FROM graph_links WHERE contains(value, ':')
    ) WHERE dst <> ''
),
nodes AS (
    SELECT src AS node FROM edges UNION SELECT dst FROM edges
    UNION SELECT trim(split_part(value, ':', 1), ' ') FROM graph_links WHERE contains(value, ':')
),
walk(node, source, distance) AS (
    SELECT node, node, 0 FROM nodes WHERE node IN (SELECT i::VARCHAR FROM range(1, 21) AS t(i))
    UNION
    SELECT e.dst, w.source, w.distance + 1 FROM walk w JOIN edges e ON e.src = w.node WHERE w.distance < 6
)
SELECT DISTINCT node, source, distance::INTEGER AS distance FROM walk
QUALIFY distance = min(distance) OVER (PARTITION BY node)
"""

NODE_DEGREES_SQL = """
WITH edges AS (
    SELECT DISTINCT src, dst FROM (
        SELECT trim(split_part(value, ':', 1), ' ') AS src,
               unnest(string_split(substr(value, strpos(value, ':') + 1), ' ')) AS dst
        FROM graph_links WHERE contains(value, ':')
    ) WHERE dst <> ''
),
owners AS (SELECT trim(split_part(value, ':', 1), ' ') AS node FROM graph_links WHERE contains(value, ':'))
SELECT node, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree, bool_or(h) AS has_line FROM (
    SELECT src AS node, 1 AS o, 0 AS i, false AS h FROM edges
    UNION ALL SELECT dst, 0, 1, false FROM edges
    UNION ALL SELECT node, 0, 0, true FROM owners
) GROUP BY node
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "graph_links", ["value"])


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The search removes repeated edges itself while partitioning them by source.
    return ops.parse_adjacency(_lines(spark, tables_dir), distinct=False)


def _endpoints(edges: DataFrame) -> tuple[str | None, str | None]:
    row = edges.agg(F.min("src").alias("source"), F.max("dst").alias("target")).first()
    return row["source"], row["target"]


def _search(spark: SparkSession, tables_dir: str, source: str | None, max_hops: int) -> DataFrame:
    """Distances from ``source`` (default: the smallest source id) with no target."""
    edges = _edges(spark, tables_dir)
    if source is None:
        source = _endpoints(edges)[0]
    if source is None:
        return spark.createDataFrame([], "node string, predecessor string, distance int")
    return ops.hop_distances(edges, source, None, max_hops)


def hop_distances(spark: SparkSession, tables_dir: str, source: str | None = None,
                  max_hops: int = MAX_HOPS) -> DataFrame:
    """Nodes within ``max_hops`` of the source, with distance and every shortest-path predecessor."""
    return _search(spark, tables_dir, source, max_hops)


def search_trace(spark: SparkSession, tables_dir: str, source: str | None = None,
                 max_hops: int = MAX_HOPS, output: str | None = None) -> DataFrame:
    """The known rows after each round; written one folder per iteration to ``output``."""
    trace = ops.search_trace(_search(spark, tables_dir, source, max_hops), max_hops)
    if output:
        trace.write.mode("overwrite").partitionBy("iteration").json(output)
    return trace


def reachable_count_by_hop(spark: SparkSession, tables_dir: str, source: str | None = None,
                           max_hops: int = MAX_HOPS) -> DataFrame:
    """Distinct nodes first reached at each distance."""
    return ops.reachable_count_by_hop(_search(spark, tables_dir, source, max_hops))


def shortest_path_job(spark: SparkSession, tables_dir: str, source: str | None = None,
                      target: str | None = None, max_hops: int = MAX_HOPS,
                      output: str | None = None) -> DataFrame:
    """One shortest path from source to target.

    With ``output``, the known paths after each round go to
    ``output/iteration=<i>`` as the search runs, and the final path to
    ``output/path``; the search stops after the round that reaches the target.
    """
    edges = _edges(spark, tables_dir)
    default_source, default_target = _endpoints(edges)
    source = source if source is not None else default_source
    target = target if target is not None else default_target
    if source is None or target is None:
        return spark.createDataFrame([], "step int, node string")

    def write_round(i: int, known: DataFrame) -> None:
        known.write.mode("overwrite").json(f"{output}/iteration={i}")

    dist = ops.hop_distances(edges, source, target, max_hops, write_round if output else None)
    path = ops.shortest_path(dist, source, target, max_hops)
    if output:
        path.write.mode("overwrite").json(f"{output}/path")
    return path


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree, in-degree and line ownership of every node named in the list."""
    return ops.node_degrees(_lines(spark, tables_dir))


def nearest_sources(spark: SparkSession, tables_dir: str, sources: Iterable[str] = NEAR_SOURCES,
                    max_hops: int = MAX_HOPS) -> DataFrame:
    """For every node near one of the sources, the nearest of them (all that tie) and its distance.

    Sources that the list does not name are ignored.
    """
    lines = _lines(spark, tables_dir)
    named = ops.node_degrees(lines).select("node").where(F.col("node").isin(sorted(set(sources))))
    return ops.nearest_sources(_edges(spark, tables_dir), named, max_hops)


def page_rank_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The rank of every node, highest first; written as CSV to ``output`` when given."""
    nodes = ops.node_degrees(_lines(spark, tables_dir)).select("node")
    ranks = ops.page_rank(_edges(spark, tables_dir), nodes).orderBy(F.desc("rank"), "node")
    if output:
        write_csv(ranks, output)
    return ranks


def link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected part of every node, ignoring the direction of links, named by its smallest node id."""
    lines = _lines(spark, tables_dir)
    return node_components(ops.parse_adjacency(lines), ops.node_degrees(lines).select("node"))
