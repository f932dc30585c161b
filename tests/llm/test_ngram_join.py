"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from kestrel.llm.ngram_join import document_components, near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def all_pairs(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0 and component[a] != component[b]:
                old, new = sorted((component[a], component[b]))[::-1]
                component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(s), component[i]) for i, s in sets.items()}


def made_up_texts():
    """Copies, chains of edits, short texts, and a passage that many unlike texts share."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeé", k=5))
    texts = [None, "", " \n", "one", "ONE", "two words", "two  words", "a b c d", "a b c d e", "a b c d e"]
    passage = [word() for _ in range(30)]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([8, 40, 120]))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([1, 4, 12])):
            for _ in range(rng.choice([0, 1, 1, 2])):
                base[rng.randrange(len(base))] = word()
            texts.append(" ".join(base).upper() if rng.random() < 0.2 else "\n".join(base))
    texts += [" ".join(passage + [word() for _ in range(rng.choice([2, 5, 40]))]) for _ in range(25)]
    texts.append("long " * 50_000)
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_components_match_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, n_shingles int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == all_pairs(texts)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_the_test_tables(spark, data_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in document_components(spark, f"{data_root}/sf0.01").collect()}
    assert got == all_pairs(texts)
