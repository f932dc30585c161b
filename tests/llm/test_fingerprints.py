"""Fingerprints against plain votes, neighbours against a sorted list, and the search against all pairs."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from kestrel.llm.fingerprints import add_fingerprints, document_fingerprints, edit_sensitivity, within_radius


def edited_texts(texts):
    """id -> text with its last half replaced by the start of the next one in falling order of ids."""
    ids = sorted(texts, reverse=True)
    out = {}
    for at, i in enumerate(ids):
        own, following = texts[i] or "", texts[ids[(at + 1) % len(ids)]] or ""
        half = len(own) // 2
        out[i] = own[: len(own) - half] + following[:half]
    return out


def made_up_texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeéß漢😀", k=4))
    texts = {i * rng.choice([1, 7]) + 10_000 * i: " ".join(word() for _ in range(rng.choice([1, 2, 30, 300]))) for i in range(-20, 60)}
    return texts | {5: None, 6: "", 7: " \n ", 8: "one", 9: "One", 10: "x", 11: "long words " * 40_000}


def test_edited_texts_and_likeness(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, n_chars int")
    got = {r.doc_id: r for r in edit_sensitivity(docs).collect()}
    want = edited_texts(texts)
    assert got.keys() == texts.keys()
    order = sorted(texts, reverse=True)
    bits = lambda a, b: 1 - (int(a, 16) ^ int(b, 16)).bit_count() / 128
    for at, i in enumerate(order):
        r, following = got[i], got[order[(at + 1) % len(order)]]
        assert r.n_chars == len(texts[i] or "")
        assert r.edited_sha256 == hashlib.sha256(want[i].encode()).hexdigest()
        assert len(r.fingerprint) == 32
        assert r.near_edited == bits(r.fingerprint, r.edited_fingerprint)
        assert r.near_next == bits(r.fingerprint, following.fingerprint)
    assert got[8].fingerprint == got[9].fingerprint != got[10].fingerprint
    assert got[5].fingerprint == got[6].fingerprint == got[7].fingerprint == "0" * 32


def test_bits_are_the_majority_of_weighted_votes(spark):
    texts = ["alpha beta gamma", "beta", "the cat saw the other cat and the dog"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    pairs = [(i, a, b, len(a)) for i, t in enumerate(texts) for a, b in zip(t.split(), [*t.split()[1:], None])]
    terms = spark.createDataFrame(pairs, "id long, a string, b string, w long").select("id", "w", F.xxhash64("a", "b").alias("h0"), F.xxhash64("b", "a", F.lit(1)).alias("h1"))
    votes = {}
    for r in terms.collect():
        for word, h in enumerate((r.h0, r.h1)):
            for bit in range(64):
                votes[r.id, word, bit] = votes.get((r.id, word, bit), 0) + (r.w if h >> bit & 1 else -r.w)
    for r in add_fingerprints(df, "text", ["id"]).collect():
        for word, f in enumerate((r.f0, r.f1)):
            assert [f >> bit & 1 for bit in range(64)] == [int(votes[r.id, word, bit] > 0) for bit in range(64)]


def test_search_finds_every_fingerprint_within_the_radius(spark):
    rng = random.Random(8)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    values = [rng.getrandbits(128) for _ in range(30)]
    for v in list(values):
        for flips in (0, 1, 2, 3, 4, 5, 6):
            values.append(v ^ sum(1 << b for b in rng.sample(range(128), flips)))
    rows = [(i, signed(v & (1 << 64) - 1), signed(v >> 64)) for i, v in enumerate(values)] + [(None, 0, 0), (-1, None, None)]
    df = spark.createDataFrame(rows, "id long, f0 long, f1 long")
    for radius in (0, 3, 5):
        got = [(r.id, r.other, r.distance) for r in within_radius(df.where("id % 20 = 0"), df, radius).collect()]
        want = {
            (i, j, (a ^ b).bit_count()) for i, a in enumerate(values) if i % 20 == 0
            for j, b in enumerate(values) if i != j and (a ^ b).bit_count() <= radius
        }
        assert set(got) == want and len(got) == len(want)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert edit_sensitivity(spark.createDataFrame([], schema)).count() == 0
    alone = edit_sensitivity(spark.createDataFrame([(1, "abcd")], schema)).first()
    assert alone.edited_sha256 == hashlib.sha256(b"abab").hexdigest() and alone.near_next == 1
    # Order: 2, then the texts of 1, then those without an id (the empty text first), then 2 again.
    rows = [(2, "ee"), (1, "aa"), (1, "bb"), (1, "bb"), (None, "cc"), (None, None)]
    got = edit_sensitivity(spark.createDataFrame(rows[::-1], schema)).collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = [(2, digest("ea")), (1, digest("ab")), (1, digest("bb")), (1, digest("b")), (None, digest("")), (None, digest("ce"))]
    assert sorted((r.doc_id or 0, r.edited_sha256) for r in got) == sorted((i or 0, h) for i, h in want)


def test_half_replaced_documents_stay_closer_than_other_documents(spark, data_root):
    got = document_fingerprints(spark, f"{data_root}/sf0.01").select((F.col("near_edited") > F.col("near_next")).alias("closer")).collect()
    texts = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").count()
    assert len(got) == texts and sum(r.closer for r in got) > 0.97 * texts
