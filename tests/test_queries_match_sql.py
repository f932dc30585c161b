"""Every query with a plain-SQL statement of its result matches that statement at sf0.01."""

from __future__ import annotations

import os

import pytest

from kestrel.plans import colour, comments, forecast, graph, logs, messages, orders, pageviews, streams, text, weather
from tests.conftest import assert_same_rows, duck_views

CASES = [
    (text.word_count_job, text.WORD_COUNT_SQL),
    (text.word_count_raw_job, text.WORD_COUNT_RAW_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (comments.subreddit_average_job, comments.SUBREDDIT_AVERAGE_SQL),
    (comments.comment_sign_split_job, comments.COMMENT_SIGN_SPLIT_SQL),
    (comments.relative_score_job, comments.RELATIVE_SCORE_SQL),
    (comments.relative_score_broadcast_job, comments.RELATIVE_SCORE_SQL),
    (comments.author_score_summary, comments.AUTHOR_SCORE_SUMMARY_SQL),
    (comments.top_comments_per_subreddit, comments.TOP_COMMENTS_PER_SUBREDDIT_SQL),
    (comments.daily_comment_activity, comments.DAILY_COMMENT_ACTIVITY_SQL),
    (comments.thread_activity, comments.THREAD_ACTIVITY_SQL),
    (comments.comment_reply_depth, comments.COMMENT_REPLY_DEPTH_SQL),
    (comments.subreddit_hourly_activity, comments.SUBREDDIT_HOURLY_ACTIVITY_SQL),
    (orders.part_name_order_counts, orders.PART_NAME_ORDER_COUNTS_SQL),
    (messages.tower_pair_calls, messages.TOWER_PAIR_CALLS_SQL),
    (messages.customer_call_partners, messages.CUSTOMER_CALL_PARTNERS_SQL),
    (pageviews.hourly_peak_views_job, pageviews.HOURLY_PEAK_VIEWS_SQL),
    (pageviews.hourly_top_page_job, pageviews.HOURLY_TOP_PAGE_SQL),
    (pageviews.hourly_top_pages_ties_job, pageviews.HOURLY_TOP_PAGES_TIES_SQL),
    (pageviews.hourly_top_pages_by_file_hour, pageviews.HOURLY_TOP_PAGES_BY_FILE_HOUR_SQL),
    (pageviews.views_by_language_hour, pageviews.VIEWS_BY_LANGUAGE_HOUR_SQL),
    (pageviews.daily_top_titles, pageviews.DAILY_TOP_TITLES_SQL),
    (pageviews.pagecount_hour_mismatches, pageviews.PAGECOUNT_HOUR_MISMATCHES_SQL),
    (streams.hourly_views_stream, pageviews.HOURLY_VIEWS_SQL),
    (pageviews.hourly_language_share, pageviews.HOURLY_LANGUAGE_SHARE_SQL),
    (pageviews.title_trend_by_day, pageviews.TITLE_TREND_BY_DAY_SQL),
    (weather.station_yearly_range, weather.STATION_YEARLY_RANGE_SQL),
    (weather.station_week_anomaly, weather.STATION_WEEK_ANOMALY_SQL),
    (weather.station_dry_spells, weather.STATION_DRY_SPELLS_SQL),
    (weather.weather_etl_job, weather.WEATHER_ETL_SQL),
    (weather.widest_range_job, weather.WIDEST_RANGE_SQL),
    (weather.widest_range_sql_job, weather.WIDEST_RANGE_SQL),
    (weather.daily_temperature_range, weather.DAILY_TEMPERATURE_RANGE_SQL),
    (weather.station_monthly_tmax, weather.STATION_MONTHLY_TMAX_SQL),
    (weather.distinct_observations, weather.DISTINCT_OBSERVATIONS_SQL),
    (weather.previous_day_features, weather.PREVIOUS_DAY_FEATURES_SQL),
    (weather.steps_to_threshold, weather.STEPS_TO_THRESHOLD_SQL),
    (forecast.persistence_baseline_metrics, forecast.PERSISTENCE_BASELINE_SQL),
    (logs.log_correlation_job, logs.LOG_CORRELATION_SQL),
    (logs.stored_log_correlation_job, logs.LOG_CORRELATION_SQL),
    (logs.host_traffic, logs.HOST_TRAFFIC_SQL),
    (logs.total_bytes, logs.TOTAL_BYTES_SQL),
    (logs.hourly_requests, logs.HOURLY_REQUESTS_SQL),
    (logs.top_paths_per_day, logs.TOP_PATHS_PER_DAY_SQL),
    (logs.malformed_log_lines, logs.MALFORMED_LOG_LINES_SQL),
    (streams.host_traffic_stream, logs.HOST_TRAFFIC_SQL),
    (logs.host_sessions, logs.HOST_SESSIONS_SQL),
    (logs.path_requests_by_status, logs.PATH_REQUESTS_BY_STATUS_SQL),
    (graph.shortest_path_job, graph.SHORTEST_PATH_SQL),
    (graph.hop_distances, graph.HOP_DISTANCES_SQL),
    (graph.search_trace, graph.SEARCH_TRACE_SQL),
    (graph.reachable_count_by_hop, graph.REACHABLE_COUNT_BY_HOP_SQL),
    (graph.nearest_sources, graph.NEAREST_SOURCES_SQL),
    (messages.peak_concurrent_calls, messages.PEAK_CONCURRENT_CALLS_SQL),
    (streams.call_archive_stream_job, messages.CALL_ARCHIVE_SQL),
    (logs.path_transitions, logs.PATH_TRANSITIONS_SQL),
    (comments.subreddit_overlap, comments.SUBREDDIT_OVERLAP_SQL),
    (comments.subreddit_keywords_job, comments.SUBREDDIT_KEYWORDS_SQL),
    (orders.parts_bought_together, orders.PARTS_BOUGHT_TOGETHER_SQL),
    (graph.node_degrees, graph.NODE_DEGREES_SQL),
    (orders.order_parts_report_job, orders.ORDER_PARTS_REPORT_SQL),
    (orders.denormalize_orders_job, orders.DENORMALIZE_ORDERS_SQL),
    (orders.denormalized_orders_report_job, orders.ORDER_PARTS_REPORT_SQL),
    (streams.stream_regression_job, messages.REGRESSION_SQL),
    (messages.batch_regression, messages.REGRESSION_SQL),
    (streams.stream_points, messages.STREAM_POINTS_SQL),
    (streams.call_record_stream_job, messages.CALL_RECORDS_SQL),
    (streams.call_seconds_per_customer_stream, messages.CALL_SECONDS_PER_CUSTOMER_SQL),
    (streams.calls_per_hour_stream, messages.CALLS_PER_HOUR_SQL),
    (messages.calls_per_origin_tower, messages.CALLS_PER_ORIGIN_TOWER_SQL),
    (messages.call_pair_counts, messages.CALL_PAIR_COUNTS_SQL),
    (colour.rgb_to_lab_features, colour.RGB_TO_LAB_SQL),
    (colour.rgb_to_hsv_features, colour.RGB_TO_HSV_SQL),
    (colour.count_distinct_labels, colour.COUNT_DISTINCT_LABELS_SQL),
    (colour.colour_label_index, colour.COLOUR_LABEL_INDEX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q, _ in CASES])
def test_query_matches_sql(spark, sf001, duck_sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck_sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[f"{q.__module__.split('.')[-1]}.{q.__name__}" for q, _ in CASES])
def test_query_matches_sql_on_odd_rows(spark, data_root, query, sql):
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables beside the scale folders")
    assert_same_rows(query(spark, odd), duck_views(odd), sql)
