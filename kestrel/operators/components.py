"""Connected components of an undirected graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import checkpointed


def connected_components(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """(node, component) for every node of an edge; the component is its smallest node.

    Each round every node joins the neighbour (or itself) that comes first in
    a fresh pseudo-random order, and the edges are rewritten between the nodes
    joined.  That removes a constant share of the nodes per round whatever the
    shape of the graph, so a chain of a billion nodes takes some dozens of
    rounds.  Neighbours are reduced by partial aggregates: no task holds all
    edges of a hub.  Edges with a null end are ignored; repeated edges and
    loops change nothing.
    """
    pairs = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u is not null and v is not null")
    pairs = checkpointed(pairs.where("u <= v").unionByName(pairs.where("u > v").select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    known = pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct().withColumn("at", F.col("node"))
    open_pairs, turn = pairs.where("u <> v"), 0
    while not open_pairs.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("h"), F.col(c).alias("to"))
        both = open_pairs.unionByName(open_pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        joined = both.groupBy("u").agg(F.least(F.min(order("v")), F.first(order("u")))["to"].alias("to"))
        joined = checkpointed(joined)
        known = checkpointed(
            known.join(joined.withColumnRenamed("u", "at"), "at", "left").select("node", F.coalesce("to", "at").alias("at"))
        )
        open_pairs = checkpointed(
            open_pairs.join(joined, "u").select(F.col("to").alias("a"), "v")
            .join(joined.select(F.col("u").alias("v"), F.col("to").alias("b")), "v")
            .where("a <> b").select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct()
        )
        turn += 1
    smallest = known.groupBy("at").agg(F.min("node").alias("component"))
    return known.join(smallest, "at").select("node", "component")


def node_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, component, nodes): every node's component and its size; a node without links is alone in its own."""
    placed = nodes.join(connected_components(edges), "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    sizes = placed.groupBy("component").agg(F.count("*").alias("nodes"))
    return placed.join(sizes, "component").select("node", "component", "nodes")
