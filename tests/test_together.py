"""Items, words and events that occur together or follow each other, against plain Python."""

from __future__ import annotations

import datetime
import random
from collections import Counter
from itertools import combinations

from kestrel.operators.comments import subreddit_keywords
from kestrel.operators.logs import path_transitions
from kestrel.operators.messages import peak_concurrent_calls
from kestrel.operators.relational import count_pairs
from kestrel.plans.streams import call_archive_stream_job
from tests.conftest import rows


def test_pairs_of_large_sets_are_all_counted(spark):
    rng = random.Random(1)
    sets = [sorted(rng.sample([f"i{n:03}" for n in range(60)], k)) for k in (0, 1, 2, 3, 7, 10, 20, 21, 55)]
    want = Counter(pair for s in sets for pair in combinations(s, 2))
    df = spark.createDataFrame([(s,) for s in sets] + [(None,)], "items array<string>")
    for block in (3, 10, 500):
        assert {(a, b): n for a, b, n in rows(count_pairs(df, "items", block=block))} == want


def test_transitions_across_block_borders(spark):
    rng = random.Random(2)
    start = datetime.datetime(2031, 4, 1, 23)
    requests = [
        (rng.choice(["busy", "busy", "rare", "x"]), start + datetime.timedelta(seconds=rng.choice([0, 1, 1799, 1800, 1801, rng.randrange(20_000)])), rng.choice("abc"))
        for _ in range(300)
    ]
    want, hosts = Counter(), {}
    for host in {r[0] for r in requests}:
        own = sorted((t, p) for h, t, p in requests if h == host)
        for (t, a), (u, b) in zip(own, own[1:]):
            if u - t <= datetime.timedelta(minutes=30):
                want[a, b] += 1
                hosts.setdefault((a, b), set()).add(host)
    df = spark.createDataFrame([*requests, ("busy", None, "a")], "host string, datetime timestamp_ntz, path string")
    assert sorted(rows(path_transitions(df))) == sorted((a, b, n, len(hosts[a, b])) for (a, b), n in want.items())


def test_keywords_keep_ties_and_ignore_common_words(spark):
    bodies = [("1", "s", "alpha alpha all"), ("2", "s", "beta beta all"), ("2", "s", "beta beta all"), ("3", "t", "all gamma"), ("4", "t", None), ("5", "u", "[deleted]")]
    df = spark.createDataFrame(bodies, "id string, subreddit string, body string")
    got = {(r.subreddit, r.word): (r["count"], r["rank"]) for r in subreddit_keywords(df, k=2).collect()}
    assert got == {("s", "alpha"): (2, 1), ("s", "beta"): (2, 1), ("t", "gamma"): (1, 1), ("t", "all"): (1, 2)}


def _call(customer, start, end, origin="o"):
    """A made-up call record; times are seconds after 10:59:00."""
    clock = lambda s: (datetime.datetime(2031, 1, 5, 10, 59) + datetime.timedelta(seconds=s)).strftime("%Y%m%d %H%M%S")
    return f"{customer}, {clock(start)}, {clock(end)}, {origin}, d, 1, 2, 0, 1\n"


MESSAGES = "topic string, partition int, offset long, value binary"


def test_peak_of_calls_that_span_hours(spark):
    first = (_call("A", 0, 100) + _call("B", 50, 7000) + _call("C", 100, 200) + _call("D", 6000, 6500) + _call("E", 9, 9) + _call("F", 9, 3, "p")).encode()
    messages = spark.createDataFrame([("t", 0, 1, first), ("t", 0, 1, first), ("t", 0, 2, b"junk")], MESSAGES)
    towers = spark.createDataFrame([(4, "o"), (3, "o")], "CellTower_Id int, nodeId string")
    assert rows(peak_concurrent_calls(messages, towers)) == [("o", 3, 2, datetime.datetime(2031, 1, 5, 10, 59, 50))]


def test_archive_takes_late_repeats_once_across_restarts(spark, tmp_path):
    tables, out = tmp_path / "tables", str(tmp_path / "archive")
    spark.createDataFrame([(1, "o")], "CellTower_Id int, nodeId string").write.parquet(str(tables / "cell_towers.parquet"))
    incoming = tables / "incoming"
    message = lambda offset, text, partition=0: ("calls", partition, offset, text.encode())
    deliveries = [
        [message(1, _call("A", 0, 5) + _call("A", 0, 5)), message(2, "no record\n"), message(2, "no record\n")],
        [message(4, _call("B", 90_000, 90_001)), message(1, _call("A", 0, 5) + _call("A", 0, 5))],
        [message(3, _call("C", 1, 0)), message(4, _call("B", 90_000, 90_001)), message(1, _call("D", 0, 1, "?"), 1)],
        [message(2, "no record\n"), message(3, _call("C", 1, 0))],
    ]
    for batch in deliveries:
        spark.createDataFrame(batch, MESSAGES).coalesce(1).write.mode("append").parquet(str(incoming))
        stream = spark.readStream.schema(MESSAGES).parquet(str(incoming))
        found = call_archive_stream_job(spark, str(tables), output=out, messages=stream)
    got = sorted((r.customer_id, str(r.day), r.seconds, r.origin_tower, r.destination_tower) for r in found.collect())
    assert got == [
        ("A", "2031-01-05", 5, 1, None), ("A", "2031-01-05", 5, 1, None), ("B", "2031-01-06", 1, 1, None),
        ("C", "2031-01-05", -1, 1, None), ("D", "2031-01-05", 1, None, None),
    ]
    assert [r.line for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["no record"]
    assert {p.name for p in (tmp_path / "archive" / "calls").iterdir() if p.is_dir()} == {"day=2031-01-05", "day=2031-01-06"}
