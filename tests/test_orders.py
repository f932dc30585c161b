"""Order reports: key lists, repeated part names, the denormalized table and pushed filters."""

from __future__ import annotations

import datetime as dt

import pytest

from kestrel.operators import orders as ops
from tests.conftest import rows


@pytest.fixture
def tables(spark):
    orders = spark.createDataFrame(
        [(1, 10, "O", 1234.5, dt.datetime(1996, 1, 2), "1-URGENT"),
         (2, 11, "F", 0.125, dt.datetime(1996, 1, 3), "2-HIGH"),
         (3, 12, "F", 99.0, dt.datetime(1996, 1, 4), "3-MEDIUM")],
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string",
    )
    lineitem = spark.createDataFrame([(1, 100), (1, 101), (1, 102), (1, 100), (2, 103), (3, 999)],
                                     "l_orderkey bigint, l_partkey bigint")
    part = spark.createDataFrame([(100, "red bolt"), (101, "blue nut"), (102, "red bolt"), (103, None)],
                                 "p_partkey bigint, p_name string")
    return orders, lineitem, part


def test_report_lines_with_sorted_distinct_names(tables):
    got = rows(ops.order_report(ops.order_parts(*tables, keys=[1, 1, 2, 42])).orderBy("orderkey"))
    assert got == [(1, 1234.5, "Order #1 $1234.50: blue nut, red bolt"), (2, 0.125, "Order #2 $0.13: ")]


def test_empty_key_list_gives_no_rows(tables):
    assert rows(ops.order_parts(*tables, keys=[])) == []


def test_denormalized_lookup_equals_join(tables, spark):
    denorm = ops.denormalize_orders(*tables)
    assert sorted(rows(denorm.select("o_orderkey", "part_names"))) == [(1, ["blue nut", "red bolt"]), (2, [])]
    keys = spark.createDataFrame([(1,), (2,), (2,), (7,)], "k bigint")
    via_join = sorted(rows(ops.order_report(ops.order_parts(*tables, keys=keys))))
    via_table = sorted(rows(ops.order_report(ops.lookup_orders(denorm, keys))))
    assert via_join == via_table


def test_key_filter_reaches_both_scans(spark, sf001):
    from kestrel.plans.orders import order_parts_report_job

    plan = order_parts_report_job(spark, sf001, keys=[5, 7])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PushedFilters: [In(") >= 2 or "In(o_orderkey" in plan and "In(l_orderkey" in plan


def test_orders_meet_their_parts_in_a_merge_join(tables):
    plan = ops.denormalize_orders(*tables)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [o_orderkey" in plan
