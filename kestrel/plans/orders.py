"""Queries over ``orders``, ``lineitem`` and ``part``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import orders as ops
from kestrel.session import scratch_path
from kestrel.sources.files import write_lines
from kestrel.sources.tables import load_table, read_table, write_table

_NAMES = """
WITH names AS (
    SELECT l.l_orderkey AS orderkey,
           coalesce(list_sort(list(DISTINCT p.p_name) FILTER (WHERE p.p_name IS NOT NULL)), []::VARCHAR[]) AS part_names
    FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
    GROUP BY 1
)
"""

ORDER_PARTS_REPORT_SQL = _NAMES + """
SELECT o.o_orderkey AS orderkey, o.o_totalprice AS totalprice,
       'Order #' || o.o_orderkey || ' $' || printf('%.2f', o.o_totalprice) || ': '
       || array_to_string(names.part_names, ', ') AS line
FROM orders o JOIN names ON o.o_orderkey = names.orderkey
"""

DENORMALIZE_ORDERS_SQL = _NAMES + """
SELECT o.*, names.part_names FROM orders o JOIN names ON o.o_orderkey = names.orderkey
"""


PART_NAME_ORDER_COUNTS_SQL = _NAMES + """
SELECT part_name, count(*)::BIGINT AS orders
FROM (SELECT unnest(names.part_names) AS part_name FROM orders o JOIN names ON o.o_orderkey = names.orderkey)
GROUP BY part_name
"""


PARTS_BOUGHT_TOGETHER_SQL = _NAMES + """,
stored AS (SELECT names.* FROM orders o JOIN names ON o.o_orderkey = names.orderkey),
listed AS (SELECT row_number() OVER () AS basket, part_names FROM stored),
items AS (SELECT basket, unnest(part_names) AS name FROM listed),
counts AS (SELECT name, count(*) AS orders FROM items GROUP BY 1),
pairs AS (
    SELECT a.name AS part_a, b.name AS part_b, count(*)::BIGINT AS orders
    FROM items a JOIN items b ON a.basket = b.basket AND a.name < b.name GROUP BY 1, 2
)
SELECT p.*, p.orders * (SELECT count(*) FROM stored)::DOUBLE / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs p JOIN counts a ON a.name = part_a JOIN counts b ON b.name = part_b
"""


def _tables(spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
    orders = load_table(spark, tables_dir, "orders")
    lineitem = load_table(spark, tables_dir, "lineitem", ["l_orderkey", "l_partkey"])
    part = load_table(spark, tables_dir, "part", ["p_partkey", "p_name"])
    return orders, lineitem, part


def order_parts_report_job(spark: SparkSession, tables_dir: str, keys: ops.Keys = None,
                           output: str | None = None) -> DataFrame:
    """Report lines for listed orders (every order when ``keys`` is None), built with joins."""
    orders, lineitem, part = _tables(spark, tables_dir)
    result = ops.order_report(ops.order_parts(orders, lineitem, part, keys))
    if output:
        write_lines(result, output, F.col("line"))
    return result


def denormalize_orders_job(spark: SparkSession, tables_dir: str, target: str | None = None,
                           fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Orders with their sorted distinct part names nested; written to ``target`` when given."""
    orders, lineitem, part = _tables(spark, tables_dir)
    result = ops.denormalize_orders(orders, lineitem, part)
    if target is None and not options:
        return result
    write_table(result.sortWithinPartitions("o_orderkey"), target, fmt, options, mode="overwrite")
    return read_table(spark, target, fmt, options)


def denormalized_orders_report_job(spark: SparkSession, tables_dir: str, keys: ops.Keys = None,
                                   table: str | None = None, output: str | None = None) -> DataFrame:
    """Report lines read from the denormalized table alone, without a join.

    Without ``table`` the denormalized table is first written to a fresh
    folder in the shared checkpoint folder.
    """
    if table is None:
        table = scratch_path(spark, "denormalized-orders")
        denormalize_orders_job(spark, tables_dir, table)
    result = ops.order_report(ops.lookup_orders(read_table(spark, table), keys))
    if output:
        write_lines(result, output, F.col("line"))
    return result


def part_name_order_counts(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Number of orders listing each part name, read from the denormalized orders table.

    Without ``table`` the denormalized table is first written to a fresh
    folder in the shared checkpoint folder.
    """
    if table is None:
        table = scratch_path(spark, "denormalized-orders")
        denormalize_orders_job(spark, tables_dir, table)
    return ops.part_name_order_counts(read_table(spark, table))


def parts_bought_together(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Orders and lift of every two part names ordered together, read from the denormalized orders table.

    Without ``table`` the denormalized table is first written to a fresh
    folder in the shared checkpoint folder.
    """
    if table is None:
        table = scratch_path(spark, "denormalized-orders")
        denormalize_orders_job(spark, tables_dir, table)
    return ops.parts_bought_together(read_table(spark, table).select("part_names"))
