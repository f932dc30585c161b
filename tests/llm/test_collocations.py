"""Phrases and their scores against plain counting of all phrases."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from kestrel.llm.collocations import FILTER_BITS, CorpusPart, PieceWords, collocations, language_collocations
from kestrel.llm.count_automaton import CountAutomaton, union_counts


def plain_collocations(rows, least=100, longest=5, reported=2000, covered=100):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    found, around = {}, Counter()
    candidates = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    for (lang, p), a in candidates.items():
        for size in range(2, len(p)):
            for i in range(len(p) - size + 1):
                around[lang, p[i : i + size]] = max(a, around[lang, p[i : i + size]])
    for (lang, p), a in candidates.items():
        if not 100 * around[lang, p] >= covered * a:
            n = totals[lang]
            cuts = [(1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            phrase = " ".join(p)
            found.setdefault(lang, []).append((-score, -a, phrase.encode(), phrase, counts[lang, p[:k]], counts[lang, p[k:]], n))
    return {
        (lang, rank, phrase, -a, left, right, n, -score)
        for lang, listed in found.items()
        for rank, (score, a, _, phrase, left, right, n) in enumerate(sorted(listed)[:reported], 1)
    }


def test_phrases_match_plain_counting(spark):
    rng = random.Random(2)
    words = ["the", "The", "of", "new", "york", "city", "hall", "état", "漢字", "x y", "a-b", "#"]
    phrases = ["New York City", "york city hall", "of the", "état of 漢字", "a a a a a a", "x y # a-b the new york"]
    text = lambda: "".join(rng.choice([*words, *phrases]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "! "]) for _ in range(rng.choice([3, 60])))
    rows = [(rng.choice(["en", "en", "en", "de", None, ""]), text()) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("fr", None), ("en", "york city " * 3000), *[("en", "twice told tale")] * 30]
    df = spark.createDataFrame([(t, lang, 1) for lang, t in rows], "text string, lang string, n int")
    for options in ({"least": 20}, {"least": 5, "longest": 3, "reported": 7, "covered": 60}):
        got = [tuple(r) for r in collocations(df, **options).collect()]
        assert set(got) == plain_collocations(rows, **options) and len(got) == len(set(got))


def test_no_frequent_phrase(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([("one two", "en")], "text string, lang string")).count() == 0


def test_automata_add_up():
    rng = random.Random(1)
    make = lambda: Counter(tuple(rng.choices([b"a", b"b", b"bb", b"c"], k=rng.choice([1, 2, 3, 4]))) for _ in range(200))
    parts = [make() for _ in range(4)]
    automata = [CountAutomaton.from_bytes(CountAutomaton.build(sorted(p.items())).to_bytes()) for p in parts]
    want = Counter()
    for phrase, n in sum(parts, Counter()).items():
        for size in range(1, len(phrase) + 1):
            want[phrase[:size]] += n
    assert list(union_counts(automata)) == sorted(want.items())
    alike = CountAutomaton.build([((w, b"x", b"y"), 1) for w in (b"a", b"b", b"c")])
    assert len(alike.nodes) == 4  # the start, and one chain of three nodes for all


def test_collocations_of_the_test_tables(spark, data_root):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()]
    assert {tuple(r) for r in language_collocations(spark, f"{data_root}/sf0.01").collect()} == plain_collocations(rows)


def test_phrases_need_little_room_on_their_way_into_automata():
    # 300,000 made-up words, of which all phrases count.
    rng = random.Random(3)
    text = " ".join(rng.choices(["one", "two", "three"], k=300_000))
    every = np.full(FILTER_BITS // 8, 255, dtype=np.uint8)
    part = CorpusPart(ranges=3, longest=5)
    tracemalloc.start()
    part.add(PieceWords(pa.array([text]), pa.array(["en"])), every, every)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.reset_peak()
    automata = [CountAutomaton.from_bytes(a) for _, a in part.automata()]
    more = tracemalloc.get_traced_memory()[1] - held
    tracemalloc.stop()
    assert sum(n for phrase, n in union_counts(automata) if len(phrase) == 1) == part.size == 300_000
    assert more < 145 * part.size  # bytes
