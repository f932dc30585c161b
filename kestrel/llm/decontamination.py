"""Benchmark decontamination: find test questions and answers inside training documents.

All windows of ten consecutive words of the benchmark items go into one
Aho-Corasick automaton, and every document is scanned once.  Matching runs on
normalised text (lower case, words joined by single blanks); word numbers lead
from a match back to its place in the original text.

A benchmark is small next to the documents, but that is measured, not assumed:
if its windows exceed ``max_automaton_bytes`` they are dealt into several
automata, built and used one after the other, and every row carries its findings
from one to the next.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text_batches import with_columns
from kestrel.session import ScratchTables
from kestrel.sources.tables import load_table

WINDOW_WORDS = 10
#: Text of the windows in one automaton, which takes about fifty times as much memory.
MAX_AUTOMATON_BYTES = 4_000_000

#: Lower-cases letters and turns every other ASCII character but digits into a blank.
_NORMALISED = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])

_FOUND = ("n_words", "hit_words", "item_ids", "spans")
_FIELDS = "n_words long, hit_words array<int>, item_ids array<string>, spans array<struct<start:int, end:int>>"


def normalised_words(text: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text."""
    # Splitting bytes knows only ASCII white space, so no letter with the byte 0x85 or 0xA0 is cut apart.
    return text.translate(_NORMALISED).split()


def framed(words: list[bytes]) -> bytes:
    """Words joined and framed by blanks; a single blank if there are none."""
    return b" %b " % b" ".join(words) if words else b" "


def benchmark_windows(
    benchmark: DataFrame, size: int = WINDOW_WORDS, item: str = "item_id", text: str = "text", short_items: bool = True
) -> DataFrame:
    """(item_id, window): every ``size`` consecutive words of an item; an item of fewer words is one window, or none."""

    def cut(texts: pa.Array) -> dict[str, object]:
        out = []
        for raw in texts.cast(pa.binary()).to_pylist():
            words = normalised_words(raw or b"")
            starts = range(max(1 if words and short_items else 0, len(words) - size + 1))
            out.append(sorted({framed(words[i : i + size]) for i in starts}))
        return {"windows": pa.array(out, pa.list_(pa.binary()))}

    items = benchmark.select(F.col(f"`{item}`").cast("string").alias("item_id"), F.col(f"`{text}`").alias("text"))
    cut_items = with_columns(items.where("item_id is not null"), cut, "windows array<binary>", keep=["item_id"])
    return cut_items.select("item_id", F.explode("windows").alias("window"))


@lru_cache(maxsize=1)
def _automaton(windows: tuple[tuple[bytes, str], ...]) -> ahocorasick.Automaton:
    """Built once per task and reused for all of its batches."""
    owners: dict[bytes, set[str]] = defaultdict(set)
    for window, item_id in windows:
        owners[window].add(item_id)
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        automaton.add_word(window.decode("latin-1"), (window.count(b" ") - 1, ids))
    automaton.make_automaton()
    return automaton


def _word_spans(text: bytes, hits: list[int]) -> Iterator[dict[str, int]]:
    """Code-point ranges of the original text that runs of neighbouring hit words cover."""
    places = [m.span() for m in _WORD.finditer(text)]
    runs = np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1)
    for run in runs:
        start = len(text[: places[run[0]][0]].decode())
        yield {"start": start, "end": start + len(text[places[run[0]][0] : places[run[-1]][1]].decode())}


def _scan(texts: pa.Array, windows: tuple[tuple[bytes, str], ...], earlier: Iterable[tuple[list[int], list[str]]]) -> dict[str, object]:
    """Findings of each text, joined with its hit words and items of ``earlier`` scans."""
    automaton = _automaton(windows) if windows else None
    counts, hits, items, spans = [], [], [], []
    for raw, (hit_before, ids_before) in zip(texts.cast(pa.binary()).to_pylist(), earlier):
        words = normalised_words(raw or b"")
        plain = framed(words)
        counts.append(len(words))
        # The automaton takes text: one character per byte.
        found = list(automaton.iter(plain.decode("latin-1"))) if automaton else []
        hit, ids = set(hit_before), set(ids_before)
        if found:
            blanks = np.flatnonzero(np.frombuffer(plain, dtype=np.uint8) == 0x20)
            for last, (end, (size, owners)) in zip(np.searchsorted(blanks, [end for end, _ in found]).tolist(), found):
                hit.update(range(last - size, last))
                ids |= owners
        hits.append(sorted(hit))
        items.append(sorted(ids))
        spans.append(list(_word_spans(raw, hits[-1])) if hit else [])
    return {
        "n_words": pa.array(counts, pa.int64()), "hit_words": pa.array(hits, pa.list_(pa.int32())),
        "item_ids": pa.array(items, pa.list_(pa.string())), "spans": pa.array(spans, pa.list_(_SPAN)),
    }


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None,
    size: int = WINDOW_WORDS, max_automaton_bytes: int = MAX_AUTOMATON_BYTES, short_items: bool = True,
) -> DataFrame:
    """Add each document's word count, hit words, the items found (sorted ids) and the hit spans.

    A document word is hit if it lies in an occurrence of any window of an
    item.  Null or empty texts, and any text against an empty benchmark, have
    no hits.  Repeated rows are reported alike.  An item of fewer than ``size``
    words is looked for as a whole, or not at all without ``short_items``.
    """
    windows = benchmark_windows(benchmark, size, short_items=short_items)
    total = windows.agg(F.sum(F.octet_length("window"))).first()[0] or 0
    blocks = max(1, math.ceil(total / max_automaton_bytes))

    def collected(block: int) -> tuple[tuple[bytes, str], ...]:
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()
        return tuple(sorted((bytes(r.window), r.item_id) for r in rows))

    def scanned(rows: DataFrame, block: int, source: str, columns: list[str]) -> DataFrame:
        own = collected(block)

        def scan(values: pa.Array) -> dict[str, object]:
            if not pa.types.is_struct(values.type):
                return _scan(values, own, repeat(((), ())))
            texts, *earlier = values.flatten()
            return _scan(texts, own, zip(*(e.to_pylist() for e in earlier)))

        return with_columns(rows, scan, _FIELDS, source, columns, finish=lambda: _automaton.cache_clear())

    kept = docs.columns if keep is None else keep
    if blocks == 1:
        return scanned(docs, 0, text, kept)
    # The text travels with its row, once: as a column to return or as one of its own.
    kept = [c for c in kept if c not in _FOUND]
    carried = text if text in kept else "__scanned"
    rows = docs.select(*[f"`{c}`" for c in kept], *([] if text in kept else [F.col(f"`{text}`").alias(carried)]))
    columns, source = rows.columns, carried
    scratch = ScratchTables(docs.sparkSession, "contamination")
    for block in range(blocks - 1):
        stored = scratch.store(scanned(rows, block, source, columns), f"block-{block}")
        if block:
            scratch.drop(f"block-{block - 1}")
        rows, source = stored.withColumn("__found", F.struct(f"`{carried}`", "hit_words", "item_ids")), "__found"
    return scanned(rows, blocks - 1, source, kept)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per row of ``documents``: how many of its words, and which items of ``benchmark``, were found in it."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = find_contamination(docs, load_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"), "spans",
    )
