"""Access-log parsing and traffic statistics on hand-built lines."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from kestrel.operators import logs as ops
from kestrel.plans.logs import stored_log_correlation_job
from tests.conftest import rows

# Made-up log lines for the test, covering each way a line can fail the grammar.
GOOD = [
    'h1 - - [01/Aug/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 100',
    'h1 - - [01/Aug/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 100',
    "h2 - - [01/Aug/1995:01:59:59 +0000] \"POST /it's%20here?x=1,2 HTTP/1.1\" 302 0",
    'h3 - - [02/Aug/1995:23:00:00 -0500] "HEAD /b HTTP/1.0" 404 7',
]
BAD = [
    'h4 - - [01/Aug/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 -',
    'h5 - - [01/Aug/1995:00:00:01 -0400] "GET /a" 200 10',
    "garbage line",
    "",
    'h6 - - [01/Aug/1995:00:00:01 -0400] "get /a HTTP/1.0" 200 10',
    'h7 - - [01/Aug/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 10 trailing',
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame([(v,) for v in GOOD + BAD], "value string")


def test_parse_keeps_matching_lines_with_wall_clock_time(lines):
    got = rows(ops.parse_access_log(lines).orderBy("host", "path"))
    assert got[0] == ("h1", dt.datetime(1995, 8, 1, 0, 0, 1), "/a", 100)
    assert len(got) == 4
    assert ("h2", dt.datetime(1995, 8, 1, 1, 59, 59), "/it's%20here?x=1,2", 0) in got


def test_quote_replacement_is_opt_in(lines):
    paths = {r[2] for r in rows(ops.parse_access_log(lines, replace_quotes=True))}
    assert "/it_s%20here?x=1,2" in paths


def test_malformed_and_matching_lines_partition_the_input(lines):
    bad = sorted(r[0] for r in rows(ops.malformed_lines(lines)))
    assert bad == sorted(BAD)
    assert ops.parse_access_log(lines).count() + len(bad) == len(GOOD + BAD)


def test_traffic_statistics(lines):
    logs = ops.parse_access_log(lines)
    assert sorted(rows(ops.host_traffic(logs))) == [("h1", 2, 200), ("h2", 1, 0), ("h3", 1, 7)]
    assert rows(ops.total_bytes(logs)) == [(207,)]
    hourly = sorted(rows(ops.hourly_requests(logs)))
    assert hourly[0] == (dt.datetime(1995, 8, 1, 0, 0), 2, 200, 1)
    top = sorted(rows(ops.top_paths_per_day(logs, k=1)))
    assert top == [(dt.date(1995, 8, 1), "/a", 2, 1), (dt.date(1995, 8, 2), "/b", 1, 1)]


def test_correlation_null_when_counts_are_equal(spark):
    traffic = spark.createDataFrame([("a", 1, 5), ("b", 1, 9)], "host string, requests bigint, bytes bigint")
    assert rows(ops.traffic_correlation(traffic)) == [(2, None, None)]
    empty = spark.createDataFrame([], "host string, requests bigint, bytes bigint")
    assert rows(ops.traffic_correlation(empty)) == [(0, None, None)]
    single = spark.createDataFrame([("a", 3, 5)], "host string, requests bigint, bytes bigint")
    assert rows(ops.traffic_correlation(single)) == [(1, None, None)]


def test_correlation_matches_pearson(spark):
    traffic = spark.createDataFrame([("a", 1, 2), ("b", 2, 4), ("c", 3, 7)], "host string, requests bigint, bytes bigint")
    (n, r, r2), = rows(ops.traffic_correlation(traffic))
    import numpy as np

    assert n == 3 and r == pytest.approx(np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1]) and r2 == pytest.approx(r * r)


def test_request_ids_are_unique_canonical_uuids(lines):
    ided = ops.with_request_ids(ops.parse_access_log(lines))
    ids = [r[0] for r in ided.collect()]
    assert len(ids) == len(set(ids)) == 4
    assert all(len(i) == 36 and i.count("-") == 4 for i in ids)


def test_stored_table_round_trip_equals_parsed_correlation(spark, sf001):
    from kestrel.plans.logs import log_correlation_job

    (n1, r1, q1), = rows(stored_log_correlation_job(spark, sf001))
    (n2, r2, q2), = rows(log_correlation_job(spark, sf001))
    assert n1 == n2 and r1 == pytest.approx(r2, rel=1e-12) and q1 == pytest.approx(q2, rel=1e-12)


def test_load_logs_appends_and_truncates_only_the_target(spark, sf001, tmp_path):
    from kestrel.plans.logs import load_logs_job

    target = str(tmp_path / "logs")
    first = load_logs_job(spark, sf001, target).count()
    assert load_logs_job(spark, sf001, target).count() == 2 * first
    assert load_logs_job(spark, sf001, target, truncate=True).count() == first


def _python_sessions(events, gap):
    out = {}
    for host, t, b in sorted(events):
        cur = out.setdefault(host, [])
        if cur and (t - cur[-1][1]).total_seconds() <= gap:
            s, _, n, total = cur[-1]
            cur[-1] = (s, t, n + 1, total + b)
        else:
            cur.append((t, t, 1, b))
    return sorted((h, s, e, n, b) for h, lst in out.items() for s, e, n, b in lst)


def test_host_sessions_match_a_plain_sessionizer(spark):
    import random

    rnd = random.Random(7)
    start = dt.datetime(2031, 4, 1, 23, 0)
    # Made-up requests for the test, with gaps around 30 minutes and across midnight.
    events = [(f"h{rnd.randint(0, 2)}", start + dt.timedelta(minutes=rnd.choice([0, 5, 29, 30, 31, 45, 90]) * i // 3), rnd.randint(0, 9))
              for i in range(60)]
    df = spark.createDataFrame(events, "host string, datetime timestamp_ntz, bytes bigint")
    got = sorted(rows(ops.host_sessions(df, 30)))
    assert got == _python_sessions(events, 30 * 60)


_PIECES = st.sampled_from([
    "h1", "a.b.c", " - - ", "[01/Aug/1995:00:00:01 -0400]", "[1/Aug/1995:00:00:01 -0400]", " ", '"GET', '"get',
    " /x", " /it's", " HTTP/1.0\"", " HTTP/1.0", '"', " 200", " 12", " -", "\t", "x",
])


@settings(max_examples=60, deadline=None)
@given(st.lists(_PIECES, min_size=1, max_size=12))
@example(["h1", " - - ", "[01/Aug/1995:00:00:01 -0400]", " ", '"GET', " /x", ' HTTP/1.0"', " 200", " 12"])
@example(["a.b.c", " - - ", "[01/Aug/1995:00:00:01 -0400]", " ", '"GET', " /it's", ' HTTP/1.0"', " 200", " -"])
def test_log_grammar_matches_python(spark, pieces):
    import re

    line = "".join(pieces)
    python_re = re.compile(
        r'[^ \t\n\x0b\f\r]+ - - \[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\] '
        r'"[A-Z]+ [^ \t\n\x0b\f\r]+ HTTP/[0-9]\.[0-9]" [0-9]+ [0-9]+'
    )
    df = spark.createDataFrame([(line,)], "value string")
    assert (ops.parse_access_log(df).count() == 1) == bool(python_re.fullmatch(line))


def test_stored_paths_may_have_their_quotes_replaced(spark, tmp_path):
    lines = spark.createDataFrame([("""h - - [01/Apr/2031:00:00:00 +0000] "GET /it's HTTP/1.0" 200 5""",)], "value string")
    for replace, path in ((False, "/it's"), (True, "/it_s")):
        ops.store_logs(lines, str(tmp_path / "logs"), truncate=True, replace_quotes=replace)
        assert [r.path for r in spark.read.parquet(str(tmp_path / "logs")).collect()] == [path]
