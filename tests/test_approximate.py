"""Approximate queries stay within their allowed error of the exact answers."""

from __future__ import annotations

import math


from kestrel.plans import logs, messages, pageviews, weather
from tests.conftest import rows


def _within(estimates: dict, exact: dict, rel: float) -> None:
    assert set(estimates) == set(exact)
    for k, v in exact.items():
        assert abs(estimates[k] - v) <= rel * v, (k, estimates[k], v)


def test_distinct_titles_per_hour(spark, sf001, duck_sf001):
    est = dict(rows(pageviews.approx_distinct_titles_per_hour(spark, sf001)))
    exact = dict(duck_sf001.execute(
        "SELECT hour, count(*) FROM (SELECT DISTINCT hour, lang, title FROM pagecounts) GROUP BY hour").fetchall())
    _within(est, exact, 0.10)


def test_distinct_hosts_per_day(spark, sf001, duck_sf001):
    from kestrel.plans.logs import HOST_TRAFFIC_SQL

    est = dict(rows(logs.approx_distinct_hosts_per_day(spark, sf001)))
    parsed = HOST_TRAFFIC_SQL.split("SELECT host, count(*)")[0]
    exact = dict(duck_sf001.execute(parsed + "SELECT CAST(datetime AS DATE), count(DISTINCT host) FROM parsed GROUP BY 1").fetchall())
    _within(est, exact, 0.10)


def test_distinct_callers_per_day(spark, sf001, duck_sf001):
    from kestrel.plans.messages import CALL_RECORDS_SQL

    est = dict(rows(messages.approx_distinct_callers_per_day(spark, sf001)))
    base = CALL_RECORDS_SQL.replace("SELECT * FROM valid", "")
    exact = dict(duck_sf001.execute(base + 'SELECT CAST("start" AS DATE), count(DISTINCT caller) FROM valid GROUP BY 1').fetchall())
    _within(est, exact, 0.10)


def _position_range(sorted_values, v):
    lo = sum(1 for x in sorted_values if x < v) + 1
    hi = sum(1 for x in sorted_values if x <= v)
    return lo, hi


def test_views_quantiles_by_language(spark, sf001, duck_sf001):
    got = {r[0]: r[1:] for r in rows(pageviews.approx_views_quantiles_by_language(spark, sf001))}
    values = {}
    for lang, views in duck_sf001.execute("SELECT lang, views FROM pagecounts").fetchall():
        values.setdefault(lang, []).append(views)
    assert set(got) == set(values)
    for lang, (n, p50, p95) in got.items():
        vs = sorted(values[lang])
        assert n == len(vs)
        for q, v in ((0.5, p50), (0.95, p95)):
            lo, hi = _position_range(vs, v)
            assert lo <= hi, "the estimate is a value of the language"
            assert lo <= math.ceil((q + 0.01) * n) and hi >= math.floor((q - 0.01) * n)


def test_median_tmax_by_station(spark, sf001, duck_sf001):
    got = {r[0]: r[1:] for r in rows(weather.approx_median_tmax_by_station(spark, sf001))}
    values = {}
    for station, t in duck_sf001.execute("SELECT station, tmax FROM daily_tmax WHERE tmax IS NOT NULL").fetchall():
        values.setdefault(station, []).append(t)
    assert set(got) == set(values)
    for station, (n, median) in got.items():
        vs = sorted(values[station])
        assert n == len(vs)
        lo, hi = _position_range(vs, median)
        assert lo <= math.ceil(0.51 * n) and hi >= math.floor(0.49 * n)
