"""Benchmark windows found by the automaton against a search word by word."""

from __future__ import annotations

import random
import re

import pytest

from kestrel.llm.decontamination import benchmark_overlap, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_search(text, items, size=10):
    words = WORD.findall(lower(text or ""))
    hit, found = set(), set()
    for item_id, item in items:
        own = WORD.findall(lower(item or ""))
        if item_id is None or not own:
            continue
        windows = [own[i : i + size] for i in range(max(1, len(own) - size + 1))]
        for w in windows:
            for i in range(len(words) - len(w) + 1):
                if words[i : i + len(w)] == w:
                    hit.update(range(i, i + len(w)))
                    found.add(str(item_id))
    return len(words), sorted(hit), sorted(found)


def made_up_tables():
    rng = random.Random(5)
    vocabulary = ["The", "cat", "é", "9", "naïve", "SAT", "on", "a", "mat"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 10, 14])))) for i in range(12)]
    items += [(12, None), (13, ""), (14, "?!"), (None, "the cat"), (3, items[3][1]), (15, items[4][1])]
    texts = [None, "", "...", "cat"] + ["".join(w + rng.choice([" ", "-", ",\n", "  "]) for w in rng.choices(vocabulary, k=60)) for _ in range(20)]
    texts += [f"É😀 start. {text.upper()}! end" for _, text in items if text]
    texts.append("x" * 100_000 + " " + items[0][1] + " y" * 30_000)
    return [(i, t, "kept") for i, t in enumerate(texts)], items


@pytest.mark.parametrize("automaton_bytes", [4_000_000, 600])
def test_hits_match_a_plain_search(spark, automaton_bytes):
    rows, items = made_up_tables()
    docs = spark.createDataFrame(rows + rows[:6], "doc_id long, text string, spans string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_contamination(docs, benchmark, max_automaton_bytes=automaton_bytes).collect()
    assert len(got) == len(rows) + 6
    for r in got:
        assert (r.n_words, r.hit_words, r.item_ids) == plain_search(r.text, items)
        covered = [w for s in r.spans for w in WORD.findall(lower(r.text[s.start : s.end]))]
        words = WORD.findall(lower(r.text or ""))
        assert covered == [words[i] for i in r.hit_words]


def test_spans_do_not_depend_on_the_number_of_automata(spark):
    rows, items = made_up_tables()
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").drop("kept")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    one, several = (find_contamination(docs, benchmark, keep=["doc_id"], max_automaton_bytes=size).collect() for size in (4_000_000, 300))
    assert sorted(one) == sorted(several)


def test_words_with_any_letter_are_found(spark):
    items = [(1, "il va à la gare à midi et revient à la maison"), (2, "Рыба хочет воды"), (3, "Ångström")]
    docs = spark.createDataFrame([(i, f"x {text}, y") for i, text in items] + [(4, "il va la gare midi")], "doc_id long, text string")
    got = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.hit_words, r.item_ids) for r in got} == {r.doc_id: plain_search(r.text, items) for r in got}
    assert {r.doc_id: r.item_ids for r in got} == {1: ["1"], 2: ["2"], 3: ["3"], 4: []}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, no_items).first().hit_words == []
    assert find_contamination(docs.limit(0), docs.toDF("item_id", "text")).count() == 0


def test_report_over_the_test_tables(spark, data_root):
    report = benchmark_overlap(spark, f"{data_root}/sf0.001").collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    items = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").select("item_id", "text").collect()]
    assert len(report) == len(docs)
    for r in report[:60]:
        words, hit, found = plain_search(docs[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (words, len(hit), len(found), bool(hit))
