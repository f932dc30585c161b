"""Dated domain lists against a day-by-day rendering."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from kestrel.llm.url_lists import judge_captures, url_host

DAY = datetime.date(2030, 1, 1)
CAPTURES = "page_id long, url string, fetched_on date, host string"
CHANGES = "domain string, category string, changed_on date, listed boolean"


def day(n):
    return DAY + datetime.timedelta(days=n)


def active_on(changes, host, when):
    """Play back all changes up to a day and see which entries cover the host."""
    state = {}
    known = [c for c in changes if None not in c]
    for domain, category, on, listed in sorted(known, key=lambda c: (c[2], not c[3])):
        if when and on <= when:
            state[domain.lower(), category] = listed
    return sorted(k for k, listed in state.items() if listed and host and f".{host}".endswith(f".{k[0]}"))


def test_captures_meet_the_entries_of_their_day(spark):
    rng = random.Random(2)
    domains = ["a.example.com", "example.com", "com", "b.example.com", "Other.example.org", "ample.com"]
    changes = [(rng.choice(domains), rng.choice("xy"), day(rng.randrange(20)), rng.random() < 0.6) for _ in range(60)]
    changes += changes[:5] + [(None, "x", DAY, True), ("com", "x", None, True)]
    hosts = ["a.example.com", "www.a.example.com", "example.com", "sample.com", "other.example.org", "localhost"]
    captures = [(i, f"https://{rng.choice(hosts)}/p?q=1", day(rng.randrange(-1, 22)), "old") for i in range(300)]
    captures += captures[:3] + [(900, None, DAY, None), (901, "", DAY, None), (902, "https://example.com", None, None),
                                (903, "http://" + "a." * 50_000 + "com/", day(19), None), (904, "mailto:x@example.com", day(19), None)]
    got = judge_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(changes, CHANGES)).collect()
    assert len(got) == len(captures)
    for r in got:
        entries = [(e.domain, e.category) for e in r.entries]
        assert entries == active_on(changes, r.host, r.fetched_on), r
        assert r.blocked == bool(entries)


def test_empty_tables(spark):
    none, captures = spark.createDataFrame([], CHANGES), spark.createDataFrame([(1, "http://a.b/", DAY, None)], CAPTURES)
    assert [r.blocked for r in judge_captures(captures, none).collect()] == [False]
    assert judge_captures(captures.limit(0), none).count() == 0


def test_hosts_of_urls(spark):
    urls = {
        "http://User:pw@Example.COM:80/a": "example.com", "HTTPS://example.com.": "example.com", "http://x?y": "x",
        "ftp://example.com": None, "http:///path": None, "example.com": None, " https://a.b#c": "a.b",
    }
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.host for r in df.select("url", url_host(F.col("url")).alias("host")).collect()} == urls
