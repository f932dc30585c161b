"""Generic relational building blocks: dedup, ordering, group maxima, top-k, merges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows that are equal in every column (nulls equal) are kept once."""
    return df.dropDuplicates()


def sort_rows(df: DataFrame, keys: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """A total order across output files (range-partitioned sort)."""
    return df.orderBy(*keys, ascending=ascending)


def _null_safe_keys(left: str, right: str, cols: Sequence[str]) -> Column:
    """Null-safe equality of ``cols`` between two aliased join sides."""
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`")) for c in cols],
    )


def keep_group_max(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Every row whose ``value_col`` equals the maximum of its group.

    The maxima come from a partially aggregated ``groupBy`` (skew-safe), and
    the rows are matched back by a semi join on (group, value).  Hashing on
    the value as well spreads a hot group over many tasks, and the maxima
    (one row per group) are small enough for the planner to broadcast.
    """
    maxes = df.groupBy(*group_cols).agg(F.max(value_col).alias(value_col))
    cond = _null_safe_keys("rows", "maxes", [*group_cols, value_col])
    return df.alias("rows").join(maxes.alias("maxes"), cond, "left_semi").select(*df.columns)


def top_ranked(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose rank (1 + number of rows of the group with a strictly greater
    value) is at most ``k``; ties at the boundary are all kept.

    A ``rank() <= k`` filter lets Spark plan a partial ``WindowGroupLimit``
    before the shuffle, so each task forwards at most its own top-k per group
    and a hot group does not move whole into one task.
    """
    spec = Window.partitionBy(*group_cols).orderBy(F.col(value_col).desc())
    return df.withColumn(rank_col, F.rank().over(spec)).where(F.col(rank_col) <= k)


def merge_minimum(known: DataFrame, new: DataFrame, key: Sequence[str], cost: str) -> DataFrame:
    """Union two tables, drop duplicate rows and keep every row at its key's minimum cost."""
    merged = known.unionByName(new).dropDuplicates()
    return keep_group_min(merged, key, cost)


def keep_group_min(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Every row whose ``value_col`` equals the minimum of its group."""
    mins = df.groupBy(*group_cols).agg(F.min(value_col).alias(value_col))
    cond = _null_safe_keys("rows", "mins", [*group_cols, value_col])
    return df.alias("rows").join(mins.alias("mins"), cond, "left_semi").select(*df.columns)


def upsert(
    base: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order: str | Column | None = None,
) -> DataFrame:
    """Incoming rows replace stored rows with the same key; new keys are added.

    When several updates share a key, the one with the greatest ``order``
    wins (ties broken by the whole row, so the result is deterministic);
    without ``order`` the updates are expected to be unique per key and are
    reduced to one row per key the same way.  Returns a DataFrame: Spark
    cannot overwrite a path it is still reading, so write the result to a
    new location.
    """
    cols = updates.columns
    order_col = F.col(order) if isinstance(order, str) else order
    ranked = F.struct(*([order_col.alias("__order")] if order_col is not None else []), *[F.col(c) for c in cols])
    latest = (
        updates.groupBy(*keys)
        .agg(F.max(ranked).alias("__latest"))
        .select(*[F.col(f"__latest.{c}").alias(c) for c in cols])
    )
    cond = _null_safe_keys("stored", "incoming", keys)
    kept = base.alias("stored").hint("merge").join(latest.select(*keys).alias("incoming"), cond, "left_anti")
    return kept.select(*base.columns).unionByName(latest.select(*base.columns))


def count_pairs(sets: DataFrame, items: str, names: tuple[str, str] = ("a", "b"), block: int = 200) -> DataFrame:
    """(a, b, n): in how many rows two items occur together, ``a`` before ``b``.

    ``items`` is an array column of distinct items in ascending order.  A set of
    ``k`` items has ``k * (k - 1) / 2`` pairs, so a set longer than ``block`` is cut
    into blocks, and its pairs of blocks are dealt out over the cluster before
    they are expanded.  Counts are combined before they are shuffled.
    """
    left, right = names
    rows = sets.select(F.col(items).alias("items"))
    short = rows.where(F.size("items").between(2, block)).select(F.col("items").alias("x"), F.col("items").alias("y"))
    last = f"cast((size(items) - 1) div {block} as int)"
    places = f"flatten(transform(sequence(0, {last}), i -> transform(sequence(i, {last}), j -> struct(i, j))))"
    part = lambda place: F.expr(f"slice(items, at.{place} * {block} + 1, {block})")
    long = rows.where(F.size("items") > block).withColumn("at", F.explode(F.expr(places))).select(part("i").alias("x"), part("j").alias("y"))
    partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = long.repartition(partitions, F.xxhash64(F.get("x", F.lit(0)), F.get("y", F.lit(0))))
    pairs = short.unionByName(spread).select(F.explode("x").alias(left), "y")
    pairs = pairs.select(left, F.explode(F.expr(f"filter(y, other -> other > `{left}`)")).alias(right))
    return pairs.groupBy(left, right).agg(F.count(F.lit(1)).alias("n"))
