"""Tokenizers and word counts on hand-built lines."""

from __future__ import annotations

import gzip

from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.operators.text import top_words, word_count, word_count_raw
from kestrel.sources.files import read_lines, write_lines
from kestrel.operators.text import word_count_line
from tests.conftest import rows

LINES = [
    "The cat's hat -- the_CAT!",
    "",
    "\tnaïve straße  ",
    "\"quoted\" words, don't",
    "non\u00a0breaking space",
    "...",
]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_normalized_words_split_on_ascii_punctuation_and_whitespace(spark):
    got = dict(rows(word_count(_lines(spark, LINES))))
    assert got["the"] == 2
    assert got["cat"] == 2 and got["s"] == 1 and got["hat"] == 1
    assert got["don"] == 1 and got["t"] == 1
    assert got["naïve"] == 1 and got["straße"] == 1
    assert got["non\u00a0breaking"] == 1
    assert "" not in got and all(" " not in w and "_" not in w for w in got)


def test_count_sum_equals_token_total(spark):
    got = rows(word_count(_lines(spark, LINES)))
    assert sum(c for _, c in got) == 14


def test_raw_tokens_keep_case_punctuation_and_nbsp(spark):
    got = dict(rows(word_count_raw(_lines(spark, LINES))))
    assert got["The"] == 1 and got["the_CAT!"] == 1 and got["--"] == 1
    assert got["non\u00a0breaking"] == 1
    assert got["naïve"] == 1 and "" not in got
    assert sum(got.values()) == 13


def test_top_words_keeps_boundary_ties(spark):
    lines = _lines(spark, ["a a a b b c c d"])
    got = sorted(rows(top_words(word_count(lines), 2)))
    assert got == [("a", 3, 1), ("b", 2, 2), ("c", 2, 2)]


def test_gzip_lines_round_trip(spark, tmp_path):
    src = tmp_path / "in.txt.gz"
    with gzip.open(src, "wt", encoding="utf-8") as f:
        f.write("b a\na\n")
    counts = word_count(read_lines(spark, str(src), partitions=2)).orderBy("word")
    out = tmp_path / "out"
    write_lines(counts, str(out), word_count_line())
    written = sorted(r.value for r in spark.read.text(str(out)).collect())
    assert written == ["a 2", "b 1"]


def _python_word_counts(lines):
    import re
    from collections import Counter

    separators = re.compile(r"[\t\n\x0b\x0c\r !-/:-@\[-`{-~]+")
    return Counter(w for line in lines for w in separators.split(line.lower()) if w)


_ALPHABET = st.sampled_from(list("abcXYZ019 _-'\".,!?\t") + ["é", "ß", " ", "Ä"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=_ALPHABET, max_size=30), min_size=1, max_size=8))
def test_word_count_matches_python(spark, lines):
    got = dict(rows(word_count(_lines(spark, lines))))
    assert got == dict(_python_word_counts(lines))


def test_words_are_lower_cased_one_by_one(spark):
    from pyspark.sql import functions as F

    from kestrel.functions.text import normalized_words

    # A capital sigma at the end of a word becomes a final sigma.
    df = spark.createDataFrame([("ΟΔΟΣ.Α",)], "value string")
    assert df.select(normalized_words(F.col("value"))).first()[0] == ["οδος", "α"]
