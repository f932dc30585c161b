"""The stages of the corpus pipeline on made-up documents and on the test tables."""

from __future__ import annotations

import random
from functools import partial

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, spans int"


@pytest.fixture(scope="module")
def documents():
    """Clean, copied, leaked, private and bad documents, odd rows, and columns named like results."""
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    clean, item = prose(90), prose(14)
    texts = {1: clean, 2: clean, 3: clean + " end", 4: prose(40) + " " + item + " " + prose(40), 5: prose(60) + " ann@example.org",
             6: "too short", 7: None, 8: "", 9: "buy### now*** " * 60, 10: "Home | About | Contact\n" + prose(70)}
    return [(i, t, None, None, len(t or ""), "k", None) for i, t in texts.items()], item


def test_stages(spark, documents, tmp_path):
    rows, item = documents
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows + [rows[4]] + [(None, rows[9][1] + " x", None, None, None, None, None)], COLUMNS)
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.dtypes == before.dtypes
        ids.append(sorted((r.doc_id for r in docs.collect()), key=str))
    assert ids == [[1, 10, 2, 3, 4, 5, 5, None], [1, 10, 4, 5, None], [1, 10, 5, None], [1, 10, 5, None]]
    texts = {r.doc_id: r for r in docs.collect()}
    assert texts[1].text == rows[0][1] and texts[5].text.endswith(" <EMAIL>") and texts[5].n_chars == len(texts[5].text)
    assert not texts[10].text.startswith("Home") and texts[1].kept == "k"
    assert min(len(r.token_ids) for r in corpus_pipeline.encode(spark, docs, "").collect()) > 50
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_leaks_of_a_large_benchmark(spark, documents, tmp_path, monkeypatch):
    """Several automata find what one finds, also in documents without an id."""
    rows, item = documents
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    unnamed = [(None, *rows[i][1:]) for i in (0, 3)]
    docs = spark.createDataFrame(rows + unnamed, COLUMNS)
    monkeypatch.setattr(corpus_pipeline, "find_contamination", partial(corpus_pipeline.find_contamination, max_automaton_bytes=100))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.dtypes == docs.dtypes
    assert sorted(kept.collect(), key=str) == sorted((r for r in docs.collect() if item not in (r.text or "")), key=str)


def test_short_answers_drop_no_documents(spark, documents, tmp_path):
    rows, item = documents
    items = [(1, item), (2, rows[0][1].split()[5]), (3, " ".join(rows[0][1].split()[:9]))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, COLUMNS), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 5, 6, 7, 8, 9, 10]


def test_run_over_the_test_tables(spark, data_root):
    result = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert result.columns == ["doc_id", "lang", "source", "n_chars", "token_ids"]
    total = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
    assert 0.4 * total < result.count() < total
