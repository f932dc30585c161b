"""Removal of repeated passages against a count of all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from kestrel.llm.repeated_passages import documents_without_repeats, remove_repeated_passages


def plain_removal(texts, size):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    counts = Counter(tuple(w[i : i + size]) for w in words.values() for i in range(len(w) - size + 1))
    out = {}
    for k, w in words.items():
        gone = {j for i in range(len(w) - size + 1) if counts[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        out[k] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


@pytest.mark.parametrize("max_variants", [10_000, 2])
def test_removal_matches_a_plain_count(spark, monkeypatch, max_variants):
    monkeypatch.setattr("kestrel.llm.repeated_passages.MAX_VARIANTS", max_variants)
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abé", k=4))
    passage = [word() for _ in range(90)]
    texts = [None, "", " \n", "short text", "same " * 50, "same " * 34, "ab " * 3000, "x" * 10_000]
    for _ in range(60):
        a, b = sorted(rng.choices(range(91), k=2))
        texts.append("\n ".join([word() for _ in range(rng.randrange(30))] + passage[a:b] + [word() for _ in range(rng.randrange(30))]))
    texts += texts[-3:] + [" ".join(passage + passage)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()}
    assert got == plain_removal(dict(enumerate(texts)), 35)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_report_over_the_test_tables(spark, data_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    expected = {k: (n, m, hashlib.sha256(t.encode()).hexdigest()) for k, (n, m, t) in plain_removal(texts, 35).items()}
    got = documents_without_repeats(spark, f"{data_root}/sf0.01").collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == expected
