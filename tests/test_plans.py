"""Physical-plan properties: no Python evaluation, pruned scans, pushed filters, checked broadcasts."""

from __future__ import annotations

import re

import pytest

from kestrel.plans import comments, logs, messages, orders, pageviews, text, weather

QUERIES = [
    text.word_count_job, text.top_words, comments.relative_score_job, comments.author_score_summary,
    comments.daily_comment_activity, pageviews.hourly_top_pages_ties_job, pageviews.hourly_top_page_job,
    pageviews.daily_top_titles, weather.widest_range_job, weather.steps_to_threshold,
    weather.previous_day_features, logs.log_correlation_job, logs.top_paths_per_day,
    orders.order_parts_report_job, messages.batch_regression, messages.call_pair_counts,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_comment_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(comments.relative_score_job(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(len(s.split(",")) <= 3 for s in schemas)


def test_order_keys_reach_both_scans_and_broadcast_is_planned(spark, sf001):
    plan = _plan(orders.order_parts_report_job(spark, sf001, keys=[3, 1]))
    assert "In(o_orderkey, [1,3])" in plan and "In(l_orderkey, [1,3])" in plan
    bplan = _plan(comments.relative_score_broadcast_job(spark, sf001))
    assert "BroadcastHashJoin" in bplan


def test_top_k_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(pageviews.daily_top_titles(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_broadcast_form_never_shuffles_comments_by_subreddit(spark, sf001):
    plain = _plan(comments.relative_score_job(spark, sf001))
    bcast = _plan(comments.relative_score_broadcast_job(spark, sf001))
    # The means are checkpointed before the join, so no shuffle on subreddit is left in the plan.
    assert bcast.count("Exchange hashpartitioning(subreddit") == 0
    assert plain.count("Exchange hashpartitioning(subreddit") >= 1
