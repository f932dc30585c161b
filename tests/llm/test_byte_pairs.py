"""Token ids against the tokenizer library that shares the rank file, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from kestrel.llm.byte_pairs import RANKS_FILE, BytePairs, decode_ids, encode_texts, token_round_trip

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_lines():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(3)
    characters = [chr(c) for c in range(32, 0x2FFF)] + list("ab \n\t'sé1😀՘\u000bA\0\U000323b0") * 150
    texts = ["".join(rng.choices(characters, k=rng.randrange(200))) for _ in range(300)]
    texts += ["".join(rng.choices("abcdeinrst", k=300)) for _ in range(100)]
    return texts + ["", " ", "a" * 20_000, "ab" * 9_000, "it's we'll  don't", "<|endoftext|>", " \n ", "é" * 999]


def test_ids_equal_the_library_and_decode_to_the_text(spark, rank_lines):
    ours = BytePairs(rank_lines)
    expected = library(ours.ranks)
    rows = list(enumerate([None, *odd_texts()])) + [(1, "again")] * 2
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, decoded string")
    got = decode_ids(encode_texts(docs, rank_lines), rank_lines).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.token_ids == expected.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_merges_that_open_a_lower_rank_are_replayed_in_the_right_order():
    # A made-up table in which "abc" comes before "ab", so a merge can open an earlier one.
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"cab", b"ab", b"abcab", b"ca", b"aab", b"bab"]
    ranks = {t: i for i, t in enumerate(tokens)}
    lines = b"\n".join(base64.b64encode(t) + b" %d" % i for t, i in ranks.items())
    ours, expected, rng = BytePairs(lines), library(ranks), random.Random(1)
    texts = ["".join(rng.choices("abc", k=rng.randrange(1, 30))) for _ in range(500)]
    assert ours.encode(texts).to_pylist() == [expected.encode_ordinary(t) for t in texts]


def test_known_pieces_are_forgotten_without_effect(rank_lines, monkeypatch):
    monkeypatch.setattr("kestrel.llm.byte_pairs.MAX_KNOWN_PIECES", 10)
    ours, texts = BytePairs(rank_lines), odd_texts()[:40]
    first = ours.encode(texts).to_pylist()
    assert ours.encode(texts).to_pylist() == first == BytePairs(rank_lines).encode(texts).to_pylist()


def test_report_over_the_test_tables(spark, data_root, rank_lines):
    report = {r.doc_id: r for r in token_round_trip(spark, f"{data_root}/sf0.001").collect()}
    expected = library(BytePairs(rank_lines).ranks)
    for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect():
        ids = expected.encode_ordinary(r.text or "")
        assert report[r.doc_id].n_tokens == len(ids)
        assert report[r.doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert report[r.doc_id].decoded_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()


def test_empty_table(spark, rank_lines):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(docs, rank_lines), rank_lines).count() == 0
