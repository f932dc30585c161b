"""Repeated windows found by backward search against a plain count."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from kestrel.llm.fm_index import WordIndex


@pytest.mark.parametrize("size, alphabet", [(3, 2), (5, 3), (8, 50), (35, 4)])
def test_repeated_windows_match_a_plain_count(size, alphabet):
    rng = np.random.default_rng(size)
    for _ in range(60):
        passage = rng.integers(0, alphabet, 60)
        sequences = []
        for _ in range(rng.integers(1, 12)):
            a, b = sorted(rng.integers(0, 61, 2))
            sequences.append(np.concatenate([rng.integers(0, alphabet, rng.integers(0, 20)), passage[a:b], rng.integers(0, alphabet, rng.integers(0, 20))]))
        weights = rng.choice([1, 1, 1, 2], len(sequences))
        counts = Counter()
        for s, w in zip(sequences, weights):
            for i in range(len(s) - size + 1):
                counts[tuple(s[i : i + size])] += int(w)
        index = WordIndex(np.concatenate(sequences).astype(np.uint64), np.cumsum([0, *map(len, sequences)]), weights)
        got = index.repeated_windows(size)
        for start, s in zip(index.starts, sequences):
            expected = [counts[tuple(s[i : i + size])] > 1 if i + size <= len(s) else False for i in range(len(s))]
            assert got[start : start + len(s)].tolist() == expected
