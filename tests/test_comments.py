"""Comment scores on hand-built records: null scores, missing authors, zero and negative means."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.operators import comments as ops
from kestrel.sources.files import read_json, write_csv
from kestrel.sources.schemas import COMMENT_SCHEMA
from tests.conftest import rows

SCHEMA = "id string, subreddit string, score bigint, author string, created_utc string"
DATA = [
    ("a", "cats", 10, "ann", "86400"),
    ("a", "cats", 10, "ann", "86400"),  # repeated copy of comment a
    ("b", "cats", 20, None, "86401"),
    ("c", "cats", None, "bob", "172800"),
    ("d", "zero", 5, "cy", "0"),
    ("e", "zero", -5, "[deleted]", "0"),
    ("f", "neg", -3, "dee", "-1"),
    ("g", "Tree", 4, "eve", "1.5"),
]


@pytest.fixture
def comments(spark):
    return spark.createDataFrame(DATA, SCHEMA)


def test_group_average_skips_null_scores(comments):
    got = dict(rows(ops.group_average(comments)))
    assert got["cats"] == pytest.approx(40 / 3)
    assert got["zero"] == 0.0 and got["neg"] == -3.0


def test_group_average_nulls_as_zero(comments):
    got = dict(rows(ops.group_average(comments, nulls_as_zero=True)))
    assert got["cats"] == pytest.approx(40 / 4)


@pytest.mark.parametrize("broadcast", [False, True])
def test_relative_score_drops_non_positive_means(comments, broadcast):
    got = rows(ops.relative_score(comments, broadcast=broadcast))
    mean = 40 / 3
    assert got == [(20 / mean, None), (1.0, "eve"), (10 / mean, "ann"), (10 / mean, "ann")]


def test_broadcast_form_equals_join_form_and_broadcasts(comments):
    plain = ops.relative_score(comments)
    bcast = ops.relative_score(comments, broadcast=True)
    assert sorted(rows(plain), key=str) == sorted(rows(bcast), key=str)
    plan = bcast._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_broadcast_falls_back_beyond_the_size_bound(comments):
    got = rows(ops.relative_score(comments, broadcast=True, max_broadcast_rows=0))
    assert len(got) == 4


def test_split_by_sign_is_case_sensitive_and_routes_zero_negative(comments, spark):
    extra = spark.createDataFrame([("h", "bee", 0, "x", "0"), ("i", "BEE", 1, "y", "0")], SCHEMA)
    got = rows(ops.split_by_sign(comments.unionByName(extra)).orderBy("subreddit", "score"))
    assert got == [("Tree", 4, "eve", "positive"), ("bee", 0, "x", "negative"), ("neg", -3, "dee", "negative"),
                   ("zero", -5, "[deleted]", "negative"), ("zero", 5, "cy", "positive")]


def test_author_summary_counts_distinct_comments(comments):
    got = {r[0]: r[1:] for r in rows(ops.author_summary(comments))}
    assert got["ann"] == (1, 10.0, 1)
    assert got[None] == (1, 20.0, 1)
    assert got["bob"] == (1, None, 1)


def test_top_relative_comments_keeps_ties(spark):
    df = spark.createDataFrame(
        [("1", "s", 4, "a", "0"), ("2", "s", 4, "b", "0"), ("3", "s", 1, "c", "0"), ("4", "t", -1, "d", "0")], SCHEMA
    )
    got = sorted(rows(ops.top_relative_comments(df)))
    assert got == [("s", "1", "a", 4, 4 / 3), ("s", "2", "b", 4, 4 / 3)]


def test_daily_activity_uses_whole_epoch_seconds(comments):
    import datetime

    got = {r[0]: r[1:] for r in rows(ops.daily_activity(comments))}
    assert got[datetime.date(1970, 1, 2)] == (2, 1, 30)
    assert got[datetime.date(1970, 1, 1)] == (2, 1, 0)
    assert got[datetime.date(1969, 12, 31)] == (1, 1, -3)
    assert got[None] == (1, 1, 4)


def test_json_records_with_declared_schema_and_csv_output(spark, tmp_path):
    src = tmp_path / "comments.json"
    # Made-up records for the test; the second lacks an author field.
    src.write_text(
        json.dumps({"subreddit": "x", "score": 1, "author": "p"}) + "\n" + json.dumps({"subreddit": "x", "score": 2}) + "\n"
    )
    df = read_json(spark, str(src), COMMENT_SCHEMA)
    assert df.where("author IS NULL").count() == 1
    out = tmp_path / "avg"
    write_csv(ops.group_average(df), str(out))
    assert [r.value for r in spark.read.text(str(out)).collect()] == ["x,1.5"]


def _python_depths(parents):
    out = {}
    for node in parents:
        seen, cur, steps = set(), parents[node], 1
        while not cur.startswith("t3_"):
            if cur not in parents or cur in seen:
                steps = None
                break
            seen.add(cur)
            cur, steps = parents[cur], steps + 1
        out[node] = steps
    return out


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(-3, 25), min_size=1, max_size=25))
def test_reply_depth_matches_a_plain_walk(spark, links):
    # Made-up reply links for the test: negative numbers reply to a post, others to comment k
    # (which may be missing, the comment itself, or part of a loop).
    parents = {f"t1_{i}": (f"t3_{-k}" if k < 0 else f"t1_{k}") for i, k in enumerate(links)}
    data = [(name[3:], name, parent, "t3_x") for name, parent in parents.items()]
    df = spark.createDataFrame(data, "id string, name string, parent_id string, link_id string")
    got = {f"t1_{i}": d for i, _, d in rows(ops.reply_depth(df))}
    assert got == _python_depths(parents)


def test_json_encodings(spark):
    from kestrel.functions.formatting import encode_json

    df = spark.createDataFrame([("askscience", 12.5, "al")], "subreddit string, average double, author string")
    assert [r.value for r in encode_json(df, "object", ["subreddit", "average"]).collect()] == ['{"askscience":12.5}']
    assert [r.value for r in encode_json(df, "array", ["average", "author"]).collect()] == ['[12.5,"al"]']


def test_odd_parents_and_creation_times(spark):
    data = [("a", "t1_a", None, "t3_x", "99999999999999999"), ("b", "t1_b", "t3_x", "t3_x", "86400"), ("c", "t1_c", "t1_a", "t3_x", "x")]
    df = spark.createDataFrame(data, "id string, name string, parent_id string, link_id string, created_utc string")
    assert {r.id: r.depth for r in ops.reply_depth(df).collect()} == {"a": None, "b": 1, "c": None}
    assert [str(r[0]) for r in df.select(ops.epoch_day()).collect()] == ["None", "1970-01-02", "None"]
