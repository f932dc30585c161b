"""Searches and ranks over a directed, unweighted graph held as an edge table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.relational import merge_minimum
from kestrel.session import ScratchTables, broadcast_or_merge, checkpointed

#: Edges of one node that are kept together; a node with more has them spread over several partitions.
SLICE_EDGES = 100_000


def parse_adjacency(lines: DataFrame, text: str = "value", distinct: bool = True) -> DataFrame:
    """(src, dst) edges from ``node: n1 n2 ...`` lines; ids stay text.

    A line without a colon, or with no neighbour after it, gives no edge.
    Repeated edges are removed unless ``distinct`` is false (the search
    removes them itself, without an extra shuffle).
    """
    line = F.col(text)
    after_colon = F.expr(f"substr(`{text}`, instr(`{text}`, ':') + 1)")
    dsts = F.filter(F.split(after_colon, " "), lambda t: t != F.lit(""))
    rows = lines.where(line.contains(":")).select(
        F.trim(F.substring_index(line, ":", 1), F.lit(" ")).alias("src"), F.explode(dsts).alias("dst")
    )
    return rows.distinct() if distinct else rows


def line_nodes(lines: DataFrame, text: str = "value") -> DataFrame:
    """(node): every node named before the colon of some line."""
    line = F.col(text)
    return lines.where(line.contains(":")).select(F.trim(F.substring_index(line, ":", 1), F.lit(" ")).alias("node"))


def node_degrees(lines: DataFrame, text: str = "value") -> DataFrame:
    """(node, out_degree, in_degree, has_line) for every node named in the list.

    One aggregate over three row kinds (edge tail, edge head, line owner)
    keeps this at a single shuffle after edge deduplication; partial
    aggregation absorbs hubs with huge in-degree.
    """
    edges = parse_adjacency(lines, text)
    zero, one = F.lit(0), F.lit(1)
    tails = edges.select(F.col("src").alias("node"), one.alias("o"), zero.alias("i"), F.lit(False).alias("h"))
    heads = edges.select(F.col("dst").alias("node"), zero.alias("o"), one.alias("i"), F.lit(False).alias("h"))
    owners = line_nodes(lines, text).select("node", zero.alias("o"), zero.alias("i"), F.lit(True).alias("h"))
    return tails.unionByName(heads).unionByName(owners).groupBy("node").agg(
        F.sum("o").cast("bigint").alias("out_degree"),
        F.sum("i").cast("bigint").alias("in_degree"),
        F.max("h").alias("has_line"),
    )


class OutgoingEdges:
    """The edges of a graph, dealt out by their tails and held ready for one search round after the other.

    The edges of a hub are cut into slices of about ``slice_edges``, each dealt
    out by itself.  Whoever follows them sends one copy of the hub to every
    slice, so no task has to hold all edges of a node.  Repeated edges count once.
    """

    def __init__(self, edges: DataFrame, slice_edges: int = SLICE_EDGES):
        partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sizes = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > slice_edges)
        self.hubs = broadcast_or_merge(checkpointed(sizes.select("src", F.ceil(F.col("n") / slice_edges).cast("int").alias("slices"))))
        placed = edges.select("src", "dst").join(self.hubs, "src", "left")
        place = F.coalesce(F.pmod(F.xxhash64("dst"), F.col("slices")), F.lit(0)).cast("int")
        # Equal edges meet in one partition, so removing them needs no second shuffle.
        self.edges = placed.select("src", place.alias("slice"), "dst").repartition(partitions, "src", "slice").distinct().cache()

    def follow(self, frontier: DataFrame, node: str = "node") -> DataFrame:
        """Every row of ``frontier`` with each edge (``src``, ``dst``) that leaves its node."""
        sliced = frontier.withColumn("src", F.col(node)).join(self.hubs, "src", "left")
        copies = sliced.withColumn("slice", F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1)))
        return copies.drop("slices").join(self.edges, ["src", "slice"]).drop("slice")

    def release(self) -> None:
        self.edges.unpersist()


def hop_distances(
    edges: DataFrame,
    source: str,
    target: str | None = None,
    max_hops: int = 6,
    on_round: Callable[[int, DataFrame], None] | None = None,
) -> DataFrame:
    """(node, predecessor, distance) for nodes within ``max_hops`` of ``source``.

    Every predecessor at the minimum distance is kept; the source has
    distance 0 and a null predecessor.  Repeated edges count once.  The
    edges are dealt out by their tails once and cached (the cache keeps
    the partitioning, and a lost block is rebuilt from the short parse
    lineage), so each round shuffles only the frontier.  Each round's
    candidates are cached before the anti join that removes nodes already
    reached: the cached relation is a barrier that stops the optimizer from
    pushing that anti join into the edge table, which would re-shuffle every
    edge in every round.  The rows found in a round are computed once into a
    cache, counted, and checkpointed from it, so the result is a union of
    checkpointed pieces with no lineage back to the edges, and a round's
    lineage never reaches further back than the previous checkpoint.  The search stops
    after the round that reaches ``target``, or when nothing new is found.
    ``on_round(i, known)`` is called after round ``i`` (counted from 0)
    with every row known so far.
    """
    spark = edges.sparkSession
    outgoing = OutgoingEdges(edges)
    known = checkpointed(
        spark.createDataFrame([(source, None, 0)], "node string, predecessor string, distance int")
    )
    frontier = known.select("node")
    reached_target = target is not None and target == source
    for hop in range(1, max_hops + 1):
        if reached_target:
            break
        candidates = (
            outgoing.follow(frontier)
            .select(F.col("dst").alias("node"), F.col("src").alias("predecessor"), F.lit(hop).alias("distance"))
            .cache()
        )
        # Compute the round once: count it from the cache, then checkpoint from the cache.
        fresh = candidates.join(known.select("node"), "node", "left_anti").cache()
        hit = F.lit(False) if target is None else F.col("node") == F.lit(target)
        found, hits = fresh.agg(F.count(F.lit(1)), F.coalesce(F.max(hit), F.lit(False))).first()
        if found == 0:
            fresh.unpersist()
            candidates.unpersist()
            if on_round:
                on_round(hop - 1, known)
            break
        new = checkpointed(fresh)
        fresh.unpersist()
        candidates.unpersist()
        known = known.unionByName(new)
        frontier = new.select("node").distinct()
        if on_round:
            on_round(hop - 1, known)
        reached_target = bool(hits)
    outgoing.release()
    return known


def shortest_path(distances: DataFrame, source: str, target: str, max_hops: int = 6) -> DataFrame:
    """(step, node): one shortest path from ``source`` to ``target``, source first.

    Walking back from the target, each node's predecessor is the smallest
    (text order) one at distance one less.  No rows when the target was not
    reached; one row when source equals target.  The best predecessor of
    every reached node is computed once and checkpointed; the walk then
    looks up at most ``max_hops`` single rows, so only the path itself (a
    bounded number of rows) reaches the Spark driver.
    """
    spark = distances.sparkSession
    best = checkpointed(
        distances.groupBy("node").agg(F.min("predecessor").alias("prev"), F.min("distance").alias("distance"))
    )
    path = []
    current = best.where(F.col("node") == F.lit(target)).first()
    while current is not None and len(path) <= max_hops:
        path.append((int(current["distance"]), current["node"]))
        if current["prev"] is None:
            break
        current = best.where(F.col("node") == F.lit(current["prev"])).first()
    return spark.createDataFrame(sorted(path), "step int, node string")


def search_trace(distances: DataFrame, max_hops: int = 6) -> DataFrame:
    """(iteration, node, predecessor, distance): after round ``i`` the rows with distance <= i + 1."""
    first = F.greatest(F.col("distance") - 1, F.lit(0))
    return distances.select(
        F.explode(F.sequence(first, F.lit(max_hops - 1))).alias("iteration"), "node", "predecessor", "distance"
    )


def reachable_count_by_hop(distances: DataFrame) -> DataFrame:
    """(distance, nodes): distinct nodes first reached at each distance."""
    return distances.groupBy("distance").agg(F.countDistinct("node").alias("nodes"))


def nearest_sources(edges: DataFrame, sources: DataFrame, max_hops: int = 6) -> DataFrame:
    """(node, source, distance): for every node within ``max_hops`` of a source, its nearest sources.

    The search spreads from all sources at once.  Sources at the same smallest
    distance from a node each have a row; a source is its own nearest.
    ``sources`` has one column, ``node``; repeated ones count once.
    """
    outgoing = OutgoingEdges(edges)
    known = checkpointed(sources.select("node", F.col("node").alias("source"), F.lit(0).alias("distance")).distinct())
    for hop in range(1, max_hops + 1):
        frontier = known.where(F.col("distance") == hop - 1).select("node", "source")
        if frontier.isEmpty():
            break
        reached = outgoing.follow(frontier).select(F.col("dst").alias("node"), "source", F.lit(hop).alias("distance"))
        known = checkpointed(merge_minimum(known, reached, ["node"], "distance"))
    outgoing.release()
    return known


def page_rank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tolerance: float = 0.008) -> DataFrame:
    """(node, rank): the share of weight that flows to each node, within ``tolerance`` of the exact solution.

    Each node passes ``damping`` of its rank on in equal parts along its edges,
    or to all nodes if it has none; the rest is dealt out evenly.  ``nodes`` has
    one column, ``node``, with every node once.

    The exact ranks are the sum of what arrives after 0, 1, 2, ... steps, and each
    round adds one of these terms.  If a term is between ``low`` and ``high`` times
    the one before for every node, so is every later one, since only positive
    amounts are added up.  So all terms still to come make up between
    ``low / (1 - low)`` and ``high / (1 - high)`` times the latest.  Their middle is
    added once half the difference is within the tolerance for every node.
    """
    scratch = ScratchTables(edges.sparkSession, "page-rank")
    # Every round sends an amount along every edge, so numbers stand for the names, and amounts have single
    # precision: its rounding is some ten thousand times smaller than the tolerance.
    numbered = scratch.store(nodes.select("node", F.monotonically_increasing_id().alias("id")), "nodes")
    total = numbered.count()
    if total == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    number = lambda end: numbered.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id")).hint("merge")
    between = edges.join(number("src"), "src").select("src_id", "dst").join(number("dst"), "dst")
    outgoing = OutgoingEdges(scratch.store(between.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")), "edges"))
    degrees = outgoing.edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    even = F.lit((1 - damping) / total).cast("float")
    ranks = numbered.join(degrees, numbered["id"] == degrees["src"], "left").select("id", "degree", even.alias("rank"), even.alias("term"))
    ranks, turn = scratch.store(ranks, "round-0"), 0
    at_ends = F.coalesce(F.sum(F.when(F.col("degree").isNull(), F.col("term"))), F.lit(0.0))
    stuck = ranks.agg(at_ends).first()[0]
    while True:
        shares = ranks.where("degree is not null").select(F.col("id").alias("src"), (F.col("term") / F.col("degree")).cast("float").alias("inflow"))
        flow = outgoing.follow(shares, "src").select(F.col("dst").alias("id"), "inflow")
        # One aggregate adds up what flows in and brings each node's own row along.
        arrived = ranks.select("id", F.lit(0.0).cast("float").alias("inflow"), "degree", "rank", "term").unionByName(flow, allowMissingColumns=True)
        arrived = arrived.groupBy("id").agg(F.sum("inflow").alias("inflow"), *[F.max(c).alias(c) for c in ("degree", "rank", "term")])
        arrived = arrived.withColumn("new", damping * (F.col("inflow") + stuck / total))
        turn += 1
        ranks = scratch.store(
            arrived.select(
                "id", "degree", (F.col("rank") + F.col("new")).cast("float").alias("rank"), F.col("new").cast("float").alias("term"),
                F.when(F.col("term") > 0, F.col("new") / F.col("term")).cast("float").alias("growth"),
            ),
            f"round-{turn}",
        )
        scratch.drop(f"round-{turn - 1}")
        stuck, low, high, latest = ranks.agg(at_ends, F.min("growth"), F.max("growth"), F.max(F.col("term") / F.col("rank"))).first()
        least, most = low / (1 - low), high / (1 - high) if high < 1 else float("inf")
        if latest * (most - least) / 2 <= tolerance:
            break
    outgoing.release()
    scratch.drop("edges")
    rank = (F.col("rank") + F.col("term") * F.lit((least + most) / 2)).cast("double")
    return numbered.join(ranks.hint("merge"), "id").select("node", rank.alias("rank"))
