"""Line rules and document measures against a plain rendering of their definitions."""

from __future__ import annotations

import re
import time
from collections import Counter

from kestrel.llm.line_cleaning import document_quality, failed_rule, judge_lines

PROSE = "The river rose in the night and the lower fields were under water by noon, so the cattle went up."


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(covered), failed,
    )


def test_each_rule_names_bad_lines_and_spares_prose():
    assert failed_rule(b"Great### offer*** today&&& only") == "punctuation"
    assert failed_rule(b"Home | About us | Contact") == "navigation"
    assert failed_rule(b"shoes | hats | coats | gloves | scarves") == "navigation"
    assert failed_rule("© 2030 Example. All rights reserved.".encode()) == "boilerplate"
    for line in (PROSE.encode(), b"", b"   ", b"Really?!", b"| depth | 12 | 14 | 18 | 22 |", b"either/or"):
        assert failed_rule(line) is None


def test_links_and_paths_are_no_menus():
    for line in (
        b"See https://www.example.org/news/2020/report for details.",
        b"<https://example.org/a> <https://example.org/b> <https://example.org/c> <https://example.org/d>",
        b"https://example.org/w?titles=Rain|Snow|Hail|Fog|Wind", b"/usr/share/doc/kestrel/examples/first.txt",
        b"C:/data/2020/05/rain.csv and src/main/python/rain.py", b"On 03/04/2020 he/she paid.",
    ):
        assert failed_rule(line) is None
    assert failed_rule(b"Home / News / Contact") == failed_rule(b"shoes / hats / coats / gloves") == "navigation"
    assert failed_rule(b"x" * 300_000 + b" | " + b"a/" * 100_000 + b" " * 100_000 + b"y") is None


def test_documents_of_links_are_kept(spark):
    text = "\n".join(f"Report{i} on rain{i}: https://www.example.org/news/{i}/report" for i in range(30))
    judged = judge_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert judged.kept and judged.cleaned_text == text


def test_measures_match_their_definitions(spark):
    texts = [
        None, "", " \n\t ", "one", "a b c a b c a", "x\ny\nx\n\nx \nz", "straße naïve \U0001f600 #*$%&|<>",
        "nul\x00 byte\x1fword \x0b\x0cend", "same words here\n" * 40, PROSE * 30, "w" * 5000 + " " + "w" * 5000,
        " ".join(f"w{i}" for i in range(60)),
    ]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(3, "one", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = judge_lines(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain_measures(r.text)
        assert not (r.base_failed and r.kept)


def test_documents_lose_bad_lines_and_are_rejected_when_little_is_left(spark):
    good = "\n".join(" ".join(f"word{i * j}x{j}" for j in range(9)) + "." for i in range(1, 9))
    some, most = "Home | About | Contact\n" + good, good + "\n" + "buy### now!!! here*** \n" * 200
    docs = spark.createDataFrame([(1, good), (2, some), (3, most)], "doc_id long, text string")
    got = {r.doc_id: r for r in judge_lines(docs).collect()}
    assert got[1].kept and got[1].cleaned_text == good and got[1].n_removed_lines == 0
    assert got[2].kept and got[2].cleaned_text == good and got[2].n_removed_lines == 1
    assert not got[3].kept


def test_empty_table(spark):
    assert judge_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_good_documents_are_kept_and_bad_ones_go(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    judged = document_quality(spark, f"{data_root}/sf0.01").join(labels, "doc_id").where("not base_failed")
    good, bad = judged.where("quality = 1"), judged.where("quality = 0")
    assert good.where("kept").count() > 0.99 * good.count()
    assert bad.where("kept").count() < 0.2 * bad.count()


def test_long_rulers_are_read_once():
    started = time.process_time()
    for line in (b"=" * 1_000_000 + b"x", b"=" * 1_000_000, b"=-" * 500_000):
        failed_rule(line)
    assert time.process_time() - started < 5
    assert failed_rule(b"=" * 40) == "punctuation" and failed_rule(b"=" * 40 + b"x") is None


def test_prose_may_mention_a_policy():
    assert failed_rule(b"The court held that the privacy policy was void and ordered a new trial.") is None
    assert failed_rule(b"Read our privacy policy and terms of use.") == "boilerplate"
    assert failed_rule("© 2020 Müller. All rights reserved.".encode()) == "boilerplate"
