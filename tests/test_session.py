"""Shared scratch folders and size-checked broadcasts."""

from __future__ import annotations

from kestrel.session import broadcast_if_small, broadcast_or_merge, checkpoint_root, scratch_path


def test_scratch_paths_are_unique_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_broadcast_only_under_the_bound(spark):
    small = spark.createDataFrame([(i, str(i)) for i in range(5)], "k int, v string")
    big = spark.range(100).withColumnRenamed("id", "k")
    _, hinted = broadcast_if_small(small, 10)
    assert hinted
    side, hinted = broadcast_if_small(big, 10)
    assert not hinted
    plan = big.join(side, "k")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    joined = big.join(broadcast_or_merge(small, 10), "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in joined
