"""Generic relational operators on small hand-built tables."""

from __future__ import annotations

from kestrel.operators import relational as rel
from tests.conftest import rows


def test_keep_group_max_is_null_safe_and_keeps_ties(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), ("b", 2), (None, 5), (None, 4)], "g string, v int")
    assert sorted(rows(rel.keep_group_max(df, ["g"], "v")), key=str) == sorted(
        [("a", 3), ("a", 3), ("b", 2), (None, 5)], key=str)


def test_merge_minimum_unions_dedups_and_keeps_every_row_at_the_minimum(spark):
    known = spark.createDataFrame([("x", "p", 1), ("y", "p", 2)], "node string, via string, cost int")
    new = spark.createDataFrame([("x", "q", 1), ("y", "q", 1), ("y", "q", 1), ("z", "q", 4)], "node string, via string, cost int")
    got = sorted(rows(rel.merge_minimum(known, new, ["node"], "cost")))
    assert got == [("x", "p", 1), ("x", "q", 1), ("y", "q", 1), ("z", "q", 4)]


def test_upsert_replaces_adds_and_orders_duplicate_updates(spark):
    base = spark.createDataFrame([(1, "a", 0), (2, "b", 0)], "k int, v string, t int")
    updates = spark.createDataFrame([(2, "late", 9), (2, "early", 1), (3, "new", 5)], "k int, v string, t int")
    assert sorted(rows(rel.upsert(base, updates, ["k"], order="t"))) == [(1, "a", 0), (2, "late", 9), (3, "new", 5)]
    assert rows(rel.upsert(base, updates.limit(0), ["k"])) == rows(base)


def test_sort_rows_gives_a_total_order(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(20)], "a int, b int").repartition(4)
    got = rows(rel.sort_rows(df, ["a", "b"], ascending=[False, True]))
    assert got == sorted(got, key=lambda r: (-r[0], r[1]))


def test_top_ranked_without_groups(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 4), ("d", 1)], "w string, n int")
    assert sorted(rows(rel.top_ranked(df, [], "n", 2))) == [("a", 5, 1), ("b", 5, 1)]
