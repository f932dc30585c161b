"""Page-count rankings on hand-built rows and files."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.operators import pageviews as ops
from kestrel.sources.files import read_pagecounts
from tests.conftest import rows

SCHEMA = "file_name string, hour string, lang string, title string, views bigint, size bigint"
F = "pagecounts-20160801-120000"
DATA = [
    (F, "20160801-12", "en", "Main_Page", 500, 1),
    (F, "20160801-12", "en", "Special:Search", 400, 1),
    (F, "20160801-12", "fr", "Big", 300, 1),
    (F, "20160801-12", "EN", "Loud", 11, 1),
    (F, "20160801-12", "en", "Talk:Main_Page", 10, 1),
    (F, "20160801-12", "en", "Apple", 10, 1),
    (F, "20160801-12", "en", "Unpopular_Page", 10, 1),
    (F, "20160801-12", "en", "Unpopular_Page", 10, 1),
    (F, "20160801-12", "en.q", "Quote%22s", 99, 1),
    ("pagecounts-20160801-130000", "20160801-12", "en", "Late", 3, 1),
    ("other-file", "20160801-13", "en", "Odd", 2, 1),
]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(DATA, SCHEMA)


def test_peak_views_exact_filter(pages):
    assert sorted(rows(ops.peak_views(ops.content_pages(pages)))) == [("20160801-12", 10), ("20160801-13", 2)]


def test_top_page_loose_filter_breaks_ties_by_greatest_title(pages):
    got = dict((h, (v, t)) for h, v, t in rows(ops.top_page(ops.content_pages(pages, "loose"))))
    assert got["20160801-12"] == (11, "Loud")
    exact = dict((h, (v, t)) for h, v, t in rows(ops.top_page(ops.content_pages(pages, "exact"))))
    assert exact["20160801-12"] == (10, "Unpopular_Page")


def test_top_pages_with_ties_dedups_and_sorts(pages):
    got = rows(ops.top_pages_with_ties(ops.content_pages(pages)))
    assert got == [
        ("20160801-12", "Apple", 10),
        ("20160801-12", "Talk:Main_Page", 10),
        ("20160801-12", "Unpopular_Page", 10),
        ("20160801-13", "Odd", 2),
    ]


def test_hour_from_file_name(pages):
    got = rows(ops.top_pages_with_ties(ops.content_pages(pages), hour=ops.file_hour()))
    assert ("20160801-13", "Late", 3) in got and (None, "Odd", 2) in got


def test_hour_mismatches_include_foreign_file_names(pages):
    got = sorted(r[3] for r in rows(ops.hour_mismatches(pages)))
    assert got == ["Late", "Odd"]


def test_daily_top_titles_rank_with_ties(pages):
    got = sorted(rows(ops.daily_top_titles(ops.content_pages(pages), k=2)))
    assert got == [("20160801", "Apple", 10, 2), ("20160801", "Talk:Main_Page", 10, 2),
                   ("20160801", "Unpopular_Page", 20, 1)]


def test_raw_pagecount_files_keep_quotes_and_file_name(spark, tmp_path):
    folder = tmp_path / "pc"
    folder.mkdir()
    (folder / "pagecounts-20160801-120000").write_text('20160801-12 en A"b 5 100\n20160801-12 en C 7 100\n')
    (folder / "pagecounts-20160801-130000").write_text("20160801-13 en D 1 10\n")
    df = read_pagecounts(spark, str(folder))
    got = sorted(rows(df))
    assert got[0] == ("pagecounts-20160801-120000", "20160801-12", "en", 'A"b', 5, 100)
    assert len(got) == 3


def test_raw_pagecount_hour_from_file_name(spark, tmp_path):
    folder = tmp_path / "pc"
    folder.mkdir()
    (folder / "pagecounts-20160801-130000").write_text("20160801-12 en A 5 100\n")
    assert [r.hour for r in read_pagecounts(spark, str(folder), hour_from="file").collect()] == ["20160801-13"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["h1", "h2"]), st.sampled_from(["A", "B", "b", "Ä"]), st.integers(0, 4)),
                min_size=1, max_size=20))
def test_winner_and_ties_match_python(spark, data):
    df = spark.createDataFrame([(h, t, v) for h, t, v in data], "hour string, title string, views bigint")
    peak = {}
    for h, t, v in data:
        peak[h] = max(peak.get(h, -1), v)
    ties = sorted({(h, t, v) for h, t, v in data if v == peak[h]})
    winners = {h: max(t.encode("utf-8") for hh, t, v in data if hh == h and v == peak[h]).decode("utf-8") for h in peak}
    assert rows(ops.top_pages_with_ties(df)) == ties
    assert sorted(rows(ops.top_page(df))) == sorted((h, peak[h], winners[h]) for h in peak)
