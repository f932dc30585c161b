"""Licence notices in made-up texts."""

from __future__ import annotations

import textwrap

import pytest

from kestrel.llm.license_templates import GPL, MIT, TEMPLATES
from kestrel.llm.licenses import TemplateSet, document_licenses, find_licenses, notices

KNOWN = TemplateSet(TEMPLATES)


@pytest.mark.parametrize("name, text", TEMPLATES)
def test_every_template_is_closest_to_itself(name, text):
    found = KNOWN.match(text)
    assert (found["license"], found["missing"], found["added"]) == (name, [], [])


@pytest.mark.parametrize("width", [60, 72, 78])
@pytest.mark.parametrize("name, text", TEMPLATES)
def test_every_template_is_found_in_wrapped_lines(name, text, width):
    parts = text.replace(" This program is distributed", "\n\nThis program is distributed").split("\n\n")
    wrapped = "\n\n".join(textwrap.fill(" ".join(p.split()), width, break_on_hyphens=False) for p in parts)
    found = list(notices(KNOWN, f"Some prose.\n\n{wrapped}\n\nMore prose."))
    assert [(m and m["license"], m and m["missing"] + m["added"]) for _, _, m in found] == [(name, [])]


@pytest.mark.parametrize("gap", ["\n", "\n\n", "\n\n---\n\n", "\n\nCopyright (c) 2031 A. Person\n\n"])
def test_neighbouring_notices_are_told_apart(gap):
    changed = MIT.replace("free of charge", "free of any charge")
    for names in (["MIT", "BSD-3-Clause", "MIT"], ["MIT", "MIT"], ["BSD-3-Clause", "MIT", "BSD-3-Clause"]):
        longest = {n: max((t for name, t in TEMPLATES if name == n), key=len) for n in names}
        for mit in (MIT, changed):
            text = gap.join(textwrap.fill(mit if n == "MIT" else longest[n], 72) for n in names)
            assert [m and m["license"] for _, _, m in notices(KNOWN, text)] == names


def test_small_changes_are_reported_and_large_ones_rejected():
    changed = KNOWN.match("Copyright 2031 A. Person\n" + MIT.replace("free of charge", "free of any charge").replace("sublicense, ", ""))
    assert (changed["license"], changed["missing"], changed["added"]) == ("MIT", ["sublicense"], ["any"])
    assert KNOWN.match(MIT[:300]) is None
    assert KNOWN.match("Licensed under the BSD 4-Clause License.") is None
    assert KNOWN.match("He lost his driving license after the accident.") is None


def test_notices_of_a_table(spark):
    wrapped = "Some prose.\nMore.\n" + textwrap.fill(MIT, 60) + "\nprose\n\n\n\nprose\nReleased under the MIT License.\n" + GPL
    rows = [(1, None, 0), (1, None, 0), (2, "", 0), (3, wrapped, 0), (4, "Our licence to print money", 0), (5, "word " * 200_000, 0)]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string, notices int")).collect()}
    assert [got[i].notices for i in (1, 2, 5)] == [[], [], []]
    assert [n.license for n in got[4].notices] == [None]
    assert got[3].notices[0].license == "MIT" and wrapped[got[3].notices[0].start :].startswith("Permission")
    assert find_licenses(spark.createDataFrame([], "text string")).count() == 0


def test_notices_of_the_test_tables(spark, data_root):
    lines = {
        "Released under the MIT License.": "MIT", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    for r in document_licenses(spark, f"{data_root}/sf0.01").collect():
        assert set(r.licenses) == {name for line, name in lines.items() if line in (texts[r.doc_id] or "")}
