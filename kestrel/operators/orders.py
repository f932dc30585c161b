"""Orders with their part names: the join form, the denormalized table and lookups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.formatting import order_line
from kestrel.operators.relational import count_pairs

Keys = Iterable[int] | DataFrame | None


def _restrict(df: DataFrame, col: str, keys: Keys) -> DataFrame:
    """Keep rows whose ``col`` is among ``keys``.

    A Python list becomes a typed ``IN`` filter that reaches the Parquet scan;
    a DataFrame of keys (one column) becomes a semi join, for key sets too
    large to ship as a literal.  ``None`` keeps every row.
    """
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        wanted = keys.select(F.col(keys.columns[0]).alias("__key")).distinct()
        return df.join(wanted, df[col] == wanted["__key"], "left_semi")
    values = sorted({int(k) for k in keys})
    if not values:
        return df.limit(0)
    return df.where(F.col(col).isin(values))


def part_names_by_order(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """(orderkey, part_names): the sorted distinct part names of each order's line items.

    ``collect_set`` is combined map-side, so repeated parts of an order are
    dropped before the shuffle and a set never grows past the number of
    distinct names.
    """
    pairs = lineitem.select(F.col("l_orderkey").alias("orderkey"), F.col("l_partkey").alias("partkey"))
    names = part.select(F.col("p_partkey").alias("partkey"), F.col("p_name").alias("name"))
    return (
        pairs.join(names, "partkey")
        .groupBy("orderkey")
        .agg(F.array_sort(F.collect_set("name")).alias("part_names"))
    )


def order_parts(orders: DataFrame, lineitem: DataFrame, part: DataFrame, keys: Keys = None) -> DataFrame:
    """(orderkey, totalprice, part_names) for listed orders with at least one matching part.

    The key filter is applied to both ``orders`` and ``lineitem`` before the
    joins, so it reaches both scans.  Both sides hold one row per order and
    meet in a sort-merge join.
    """
    o = _restrict(orders, "o_orderkey", keys).select(
        F.col("o_orderkey").alias("orderkey"), F.col("o_totalprice").alias("totalprice")
    )
    li = _restrict(lineitem, "l_orderkey", keys)
    return o.hint("merge").join(part_names_by_order(li, part), "orderkey")


def order_report(df: DataFrame) -> DataFrame:
    """(orderkey, totalprice, line) rendered from (orderkey, totalprice, part_names)."""
    return df.select(
        "orderkey", "totalprice", order_line(F.col("orderkey"), F.col("totalprice"), F.col("part_names")).alias("line")
    )


def denormalize_orders(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """``orders.*`` plus ``part_names``; orders without a matching part are dropped.

    The names are aggregated per order key first, then joined to ``orders``
    once, in a sort-merge join in which only ``orders`` is shuffled (the
    aggregate is already partitioned by the order key).
    """
    names = part_names_by_order(lineitem, part)
    side = orders.hint("merge")
    return side.join(names, side["o_orderkey"] == names["orderkey"]).select(*orders.columns, "part_names")


def lookup_orders(denormalized: DataFrame, keys: Keys = None) -> DataFrame:
    """(orderkey, totalprice, part_names) for listed keys, from the denormalized table alone."""
    return _restrict(denormalized, "o_orderkey", keys).select(
        F.col("o_orderkey").alias("orderkey"), F.col("o_totalprice").alias("totalprice"), "part_names"
    )


def part_name_order_counts(denormalized: DataFrame) -> DataFrame:
    """(part_name, orders): how many orders list each part name, from the denormalized table alone.

    Names in an order's array are distinct, so exploding and counting gives
    the number of orders per name; the count is combined map-side.
    """
    return (
        denormalized.select(F.explode("part_names").alias("part_name"))
        .groupBy("part_name")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def parts_bought_together(denormalized: DataFrame) -> DataFrame:
    """(part_a, part_b, orders, lift) of every two part names that some order lists together.

    ``lift`` is the number of orders with both names over the number to expect
    if the names were spread over all orders by chance.
    """
    total = denormalized.count()
    pairs = count_pairs(denormalized, "part_names", ("part_a", "part_b"))
    counts = part_name_order_counts(denormalized)
    side = lambda name, orders: counts.select(F.col("part_name").alias(name), F.col("orders").alias(orders))
    joined = pairs.join(side("part_a", "with_a"), "part_a").join(side("part_b", "with_b"), "part_b")
    lift = F.col("n") * F.lit(float(total)) / (F.col("with_a").cast("double") * F.col("with_b"))
    return joined.select("part_a", "part_b", F.col("n").alias("orders"), lift.alias("lift"))
