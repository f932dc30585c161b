"""Byte-level BPE: encode texts with a given table of ranks, and decode the ids.

A batch of texts is encoded as a whole.  Its distinct pieces (as the split
pattern cuts them) are laid end to end, an inverted index leads from every
mergeable pair of neighbours to its positions, and all merges are replayed in
rank order.  A merge touches only the two pairs beside it.  Pieces met before
keep their ids for later batches of the same task.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.text_batches import with_columns
from kestrel.sources.tables import load_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Letters and digits that came after Unicode 16; the split pattern treats them as other characters.
NEW_LETTERS = (
    r"՘֋-֌࢏౜೜₏₝-₟꟎-꟏꟒꟔꟝-꟢꟱꭬-꭭"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB"
    r"\U00011DF1\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF3\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6"
    r"\U0001DF1F-\U0001DFFF\U0001E6C0-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
NEW_DIGITS = r"\U00011DE0-\U00011DE9\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016FF4-\U00016FF6"


def _split_pattern(letter: str, digit: str) -> regex.Pattern:
    return regex.compile(
        rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"
    )


_PIECES = _split_pattern(r"\p{L}", r"\p{N}")
_NEWER = re.compile(f"[{NEW_LETTERS}{NEW_DIGITS}]")
#: Slower, and needed only for texts with such characters.
_PIECES_WITHOUT_NEWER = _split_pattern(rf"[\p{{L}}--[{NEW_LETTERS}]]", rf"[\p{{N}}--[{NEW_DIGITS}]]")

#: Pieces whose ids a task remembers between batches.
MAX_KNOWN_PIECES = 400_000
#: Pieces whose merges are replayed in one go; more of them leave the processor's cache.
MERGED_TOGETHER = 4_000


def split_pieces(text: str) -> list[str]:
    """The pieces of a text that are encoded separately."""
    # Looking at each different character once is much faster than searching the text.
    newer = not text.isascii() and _NEWER.search("".join(set(text)))
    return (_PIECES_WITHOUT_NEWER if newer else _PIECES).findall(text)


def _read_ranks(rank_lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}


class BytePairs:
    """A table of ranks, and the ids of pieces encoded so far."""

    def __init__(self, rank_lines: bytes):
        self.ranks = _read_ranks(rank_lines)
        #: Rank of the token that two neighbours make, by left * base + right.
        self.base = max(self.ranks.values()) + 3
        self.pairs = {
            self.ranks[token[:i]] * self.base + self.ranks[token[i:]]: rank
            for token, rank in self.ranks.items()
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        }
        self.byte_rank = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.byte_pairs = np.array(
            [[self.ranks.get(bytes([a, b]), -1) for b in range(256)] for a in range(256)], dtype=np.int64
        )
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        #: Ids of all known pieces in a row, and where those of each piece start.
        self.ids = array("i")
        self.starts = array("q", [0])

    def replay_merges(self, pieces: Sequence[bytes]) -> list[list[int]]:
        """Ids of each piece, by merging all pieces together, lowest rank first and left to right."""
        # One unused place after each piece keeps neighbours apart.
        if not pieces:
            return []
        data = np.frombuffer(b"\0".join(pieces) + b"\0", dtype=np.uint8)
        ends = np.array(list(accumulate(len(p) + 1 for p in pieces))) - 1
        symbols = self.byte_rank[data]
        symbols[ends] = -1
        first_pairs = np.full(len(data), -1)
        first_pairs[:-1] = self.byte_pairs[data[:-1], data[1:]]
        first_pairs[ends] = -1
        first_pairs[np.maximum(ends - 1, 0)] = -1
        order = np.argsort(first_pairs, kind="stable")
        ranks, starts = np.unique(first_pairs[order], return_index=True)
        index = {int(r): p.tolist() for r, p in zip(ranks, np.split(order, starts[1:])) if r >= 0}

        # Unused and merged places hold -1 and -2, which no key of ``pairs`` can come from.
        rank_of, base, symbols = self.pairs.get, self.base, symbols.tolist()
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols)))
        out_of_order: set[int] = set()
        queue = list(index)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            for p in sorted(index.pop(rank)):
                q = after[p]
                if rank_of(symbols[p] * base + symbols[q]) != rank:
                    continue
                symbols[p], symbols[q] = rank, -2
                b, r = before[p], after[q]
                after[p], before[r] = r, p
                left, right = rank_of(symbols[b] * base + rank), rank_of(rank * base + symbols[r])
                for new, at in ((left, b), (right, p)):
                    if new is not None:
                        if new in index:
                            index[new].append(at)
                        else:
                            index[new] = [at]
                            heapq.heappush(queue, new)
                        if new < rank:
                            out_of_order.add(p)
        out, start = [], 0
        for end in ends.tolist():
            out.append([s for s in symbols[start:end] if s >= 0])
            start = end + 1
        # A merge that opens one of lower rank must be followed by it at once, before others of its own rank.
        for i in set(np.searchsorted(ends, list(out_of_order)).tolist()) if out_of_order else ():
            out[i] = self.merge_one(pieces[i])
        return out

    def merge_one(self, piece: bytes) -> list[int]:
        """Ids of one piece, always merging the leftmost pair of the lowest rank."""
        symbols = [self.ranks[piece[i : i + 1]] for i in range(len(piece))]
        while True:
            found = [(self.pairs.get(a * self.base + b, self.base), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))]
            rank, i = min(found, default=(self.base, 0))
            if rank == self.base:
                return symbols
            symbols[i : i + 2] = [rank]

    def encode(self, texts: Sequence[str | None]) -> pa.Array:
        """Token ids of each text; a null text has none."""
        if len(self.known) > MAX_KNOWN_PIECES:
            self.forget()
        cut = [split_pieces(t) if t else [] for t in texts]
        pieces = list(chain.from_iterable(cut))
        new = list(set(pieces).difference(self.known))
        coded = [p.encode() for p in new]
        self.known.update(zip(new, count(len(self.starts) - 1)))
        # A piece that is a token itself is not merged.
        to_merge = [c for c in coded if c not in self.ranks]
        blocks = (to_merge[i : i + MERGED_TOGETHER] for i in range(0, len(to_merge), MERGED_TOGETHER))
        merged = chain.from_iterable(map(self.replay_merges, blocks))
        for c in coded:
            self.ids.extend((self.ranks[c],) if c in self.ranks else next(merged))
            self.starts.append(len(self.ids))

        at = np.fromiter(map(self.known.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        starts = np.array(self.starts)
        lengths = np.diff(starts)[at]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.array(self.ids)[np.repeat(starts[at] - before[:-1], lengths) + np.arange(before[-1])]
        ends = before[np.cumsum([0, *map(len, cut)])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


@lru_cache(maxsize=1)
def _table(rank_lines: bytes) -> BytePairs:
    return BytePairs(rank_lines)


def encode_texts(docs: DataFrame, rank_lines: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``, the byte-level BPE ids of the text, without special tokens.

    ``rank_lines`` is the content of a rank file (a base64-coded token and its
    rank per line).  Null and empty texts have no ids.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_lines)
    encode = lambda texts: {"token_ids": _table(ranks.value).encode(texts.to_pylist())}
    return with_columns(docs, encode, "token_ids array<int>", text, keep, finish=lambda: _table.cache_clear())


@lru_cache(maxsize=1)
def _tokens(rank_lines: bytes) -> pa.Array:
    """The bytes of every token, at its rank."""
    ranks = _read_ranks(rank_lines)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def decode_batch(lists: pa.Array, rank_lines: bytes) -> pa.Array:
    """The bytes that each list of ids stands for."""
    lists = lists.fill_null([]) if lists.null_count else lists
    data = _tokens(rank_lines).take(lists.flatten())
    _, at, content = data.buffers()
    at = np.frombuffer(at, dtype=np.int64)[: len(data) + 1] if len(data) else np.zeros(1, dtype=np.int64)
    offsets = at[np.concatenate([[0], np.cumsum(np.diff(np.asarray(lists.offsets)))])]
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets.astype(np.int32)), content])


def decode_ids(tokens: DataFrame, rank_lines: bytes, ids: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for; null ids decode to no bytes."""
    ranks = tokens.sparkSession.sparkContext.broadcast(rank_lines)
    return with_columns(tokens, lambda lists: {"decoded": decode_batch(lists, ranks.value)}, "decoded binary", ids, keep)


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids, and of the bytes decoded from them, for every text of ``documents``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        rank_lines = file.read()
    encoded = encode_texts(load_table(spark, tables_dir, "documents", ["doc_id", "text"]), rank_lines, keep=["doc_id"])
    ranks = spark.sparkContext.broadcast(rank_lines)
    digest = lambda values: [hashlib.sha256(v.as_buffer()).hexdigest() for v in values]

    def digests(ids: pa.Array) -> dict[str, object]:
        # Digests are taken where the ids are, so neither they nor the decoded bytes travel on.
        return {
            "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
            "ids_sha256": digest(pc.binary_join(ids.cast(pa.list_(pa.string())), ",")),
            "decoded_sha256": digest(decode_batch(ids, ranks.value)),
        }

    return with_columns(encoded, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string", "token_ids", ["doc_id"])
