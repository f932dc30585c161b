"""A compressed full-text index over sequences of words, searched backwards for many sequences at once."""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits with a running count per 64 of them."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & below)


class WordIndex:
    """FM-index of word sequences (a wavelet matrix over their Burrows-Wheeler transform).

    ``words`` holds the sequences end to end, ``starts`` their borders (with the
    end), and ``weights`` how often each sequence occurs in the corpus.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, weights: np.ndarray):
        count = len(starts) - 1
        codes = np.unique(words, return_inverse=True)[1]
        # Each sequence ends in a separator; unlike each other in the order of suffixes, all alike (0) in the text.
        self.starts = starts + np.arange(count + 1)
        separators = self.starts[1:] - 1
        size = len(words) + count
        self.text = np.zeros(size, dtype=np.int64)
        is_word = np.ones(size, dtype=bool)
        is_word[separators] = False
        self.text[is_word] = codes + 1

        suffixes = self._sorted_suffixes(np.where(is_word, self.text + count, np.cumsum(~is_word) - 1))
        owner = np.repeat(np.arange(count), np.diff(self.starts))
        self.weight_before = np.concatenate([[0], np.cumsum(weights[owner][suffixes])])
        last = self.text[suffixes - 1]
        self.first_row = np.concatenate([[0], np.cumsum(np.bincount(self.text))])[:-1]
        self.levels: list[tuple[int, BitVector]] = []
        for shift in range(int(self.text.max(initial=0)).bit_length() - 1, -1, -1):
            bit = (last >> shift & 1).astype(bool)
            self.levels.append((shift, BitVector(bit)))
            last = np.concatenate([last[~bit], last[bit]])
        symbols = np.arange(len(self.first_row))
        self.first_row = self.first_row - self._mapped(symbols, np.zeros(len(symbols), dtype=np.int64))

    @staticmethod
    def _sorted_suffixes(rank: np.ndarray) -> np.ndarray:
        """Suffix array by prefix doubling; separators differ, so it ends with the longest sequence."""
        size, step = len(rank), 1
        order = np.argsort(rank, kind="stable")
        while True:
            ahead = np.zeros(size, dtype=np.int64)
            ahead[: max(0, size - step)] = rank[step:] + 1
            key = rank * (int(rank.max(initial=0)) + 2) + ahead
            order = np.argsort(key, kind="stable")
            rank = np.empty(size, dtype=np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
            step *= 2
            if not size or rank[order[-1]] == size - 1:
                return order

    def _mapped(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for shift, bits in self.levels:
            ones = bits.ones(rows)
            rows = np.where(symbols >> shift & 1, bits.zeros + ones, rows - ones)
        return rows

    def extend_left(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the patterns that have one more symbol in front."""
        both = self._mapped(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        base = self.first_row[symbols]
        return base + both[: len(symbols)], base + both[len(symbols) :]

    def repeated_windows(self, size: int, probe: int = 4) -> np.ndarray:
        """For every place of the text, whether the ``size`` words from there occur twice or more.

        Matching statistics of every indexed sequence: from an end, the match
        is extended backwards as far as it occurs elsewhere.  A match of
        ``size`` words or more settles all windows in it.  A short probe of the
        place where it broke off tells whether any window across it is left.
        """
        marks = np.zeros(len(self.text) + 1, dtype=np.int64)
        begin, end = self.starts[:-1], self.starts[1:] - 1
        at = np.flatnonzero(end - begin >= size)
        begin, end = begin[at], end[at]
        place, low, high = end - 1, np.zeros(len(at), dtype=np.int64), np.full(len(at), len(self.text))
        broken = np.full(len(at), -1)  # where the last match broke off, while that is probed
        while len(begin):
            low, high = self.extend_left(self.text[place], low, high)
            found = self.weight_before[high] - self.weight_before[low] > 1
            probing = broken >= 0
            going = found & (place > np.where(probing, broken, begin))

            ended = ~going & ~probing
            left = np.where(found, place, place + 1)
            long = ended & (end - left >= size)
            np.add.at(marks, left[long], 1)
            np.add.at(marks, end[long] - size + 1, -1)
            end = np.where(long, left + size - 1, np.where(ended, end - 1, end))
            to_probe = ended & ~found & (left - 1 + probe <= end)

            # No window across a probe that is not repeated can be.
            dead = probing & ~going & ~found
            end = np.where(dead, np.minimum(end, broken + probe - 1), end)

            broken = np.where(to_probe, left - 1, np.where(going, broken, -1))
            place = np.where(going, place - 1, np.where(to_probe, left - 2 + probe, end - 1))
            low, high = np.where(going, low, 0), np.where(going, high, len(self.text))
            # A match down to the first word leaves no window further left.
            open_ = (end - begin >= size) & ~(ended & found)
            begin, end, place, low, high, broken = (x[open_] for x in (begin, end, place, low, high, broken))
        return np.cumsum(marks[:-1]) > 0
