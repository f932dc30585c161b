"""Remove passages that occur more than once in a corpus, found by full-text indexes of its parts.

A *window* is 35 consecutive words of a document.  Equal windows must meet in
one index, without every document meeting every index.  So each window is
filed under its *anchor*, the eight-word shingle in it with the smallest hash;
neighbouring windows mostly share theirs and form one segment.  Segments whose
anchor occurs once in the corpus have no repeats and go no further.  The
others are dealt out by anchor to shards of bounded size; equal segments
travel once, with a weight.  Each shard builds a compressed index of its
segments and searches it backwards for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.fm_index import WordIndex
from kestrel.llm.text_batches import Words, scrambled, window_hashes, with_columns
from kestrel.session import ScratchTables, broadcast_or_merge
from kestrel.sources.tables import load_table

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
#: Words that one shard indexes, on average.
SHARD_WORDS = 1_000_000
#: Beyond so many different segments under one anchor, its windows are dealt out one by one.
MAX_VARIANTS = 10_000

_INDEX_BITS = np.uint64((1 << 26) - 1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SEGMENTS = "array<struct<anchor:long, content:long, start:int, windows:int>>"


def cut_segments(words: Words, hashes: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: first word (in the batch), windows, anchor and a hash of all their words."""
    none = np.zeros(0, dtype=np.int64)
    if len(hashes) < size:
        return {"first": none, "windows": none, "anchor": none, "content": none}
    shingles = window_hashes(hashes, ANCHOR_WORDS)
    # The leftmost of equal shingles: its place breaks ties.
    least = (scrambled(shingles) & ~_INDEX_BITS) | np.arange(len(shingles), dtype=np.uint64)
    span, step = size - ANCHOR_WORDS + 1, 1
    while 2 * step <= span:
        least, step = np.minimum(least[:-step], least[step:]), 2 * step
    if step < span:
        least = np.minimum(least[: step - span], least[span - step :])
    start = np.flatnonzero(words.row[: len(least)] == words.row[size - 1 :])
    place = (least[start] & _INDEX_BITS).astype(np.int64)
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1] + 1) | (place[1:] != place[:-1])
    runs = np.flatnonzero(new)
    first, windows = start[runs], np.diff(np.append(runs, len(start)))
    powers = np.cumprod(np.full(len(hashes), _BASE))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * powers)])
    unshift = np.cumprod(np.full(len(hashes), _INVERSE))
    content = scrambled((sums[first + windows + size - 1] - sums[first]) * unshift[first] + windows.astype(np.uint64))
    return {"first": first, "windows": windows, "anchor": shingles[place[runs]].view(np.int64), "content": content.view(np.int64)}


def _segments(docs: DataFrame, size: int) -> DataFrame:
    """(id, anchor, content, start, windows) of every segment of every text."""

    def cut(texts: pa.Array) -> dict[str, object]:
        words = Words(texts)
        found = cut_segments(words, words.hashes(), size)
        start = found["first"] - words.first[:-1][words.row[found["first"]]] if len(found["first"]) else found["first"]
        fields = [pa.array(found["anchor"]), pa.array(found["content"]), pa.array(start, pa.int32()), pa.array(found["windows"], pa.int32())]
        borders = np.searchsorted(found["first"], words.first)
        rows = pa.StructArray.from_arrays(fields, ["anchor", "content", "start", "windows"])
        return {"segments": pa.ListArray.from_arrays(pa.array(borders, pa.int32()), rows)}

    return with_columns(docs, cut, f"segments {_SEGMENTS}", "text", ["id"]).select("id", F.explode("segments").alias("s")).select("id", "s.*")


def _with_words(docs: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """(key, anchor, content, offset, weight, words) of the chosen segments, ready to be dealt out by key."""
    wanted = chosen.groupBy("id").agg(F.collect_list(F.struct("start", "windows", "anchor", "content", "weight", "crowded")).alias("wanted"))
    texts = docs.join(broadcast_or_merge(chosen.select("id").distinct()), "id", "left_semi").join(wanted, "id")

    def read(column: pa.Array) -> dict[str, object]:
        words = Words(column.field("text"))
        hashes, out = words.hashes().view(np.int64), []
        for row, segments in enumerate(column.field("wanted").to_pylist()):
            own, made = hashes[words.first[row] : words.first[row + 1]], []
            for s in segments:
                fields = {k: s[k] for k in ("anchor", "content", "weight")}
                if s["crowded"]:
                    for i in range(s["windows"]):
                        window = own[s["start"] + i : s["start"] + i + size]
                        key = int(window_hashes(window.view(np.uint64), size).view(np.int64)[0])
                        made.append(fields | {"key": key, "offset": i, "words": window.tobytes()})
                else:
                    part = own[s["start"] : s["start"] + s["windows"] + size - 1]
                    made.append(fields | {"key": s["anchor"], "offset": 0, "words": part.tobytes()})
            out.append(made)
        kind = pa.struct([("key", pa.int64()), ("anchor", pa.int64()), ("content", pa.int64()), ("offset", pa.int32()), ("weight", pa.int64()), ("words", pa.binary())])
        return {"parts": pa.array(out, pa.list_(kind))}

    packed = texts.select(F.struct("text", "wanted").alias("document"))
    fields = "parts array<struct<key:long, anchor:long, content:long, offset:int, weight:long, words:binary>>"
    return with_columns(packed, read, fields, "document", []).select(F.explode("parts").alias("p")).select("p.*")


def _search_shards(parts: DataFrame, size: int) -> DataFrame:
    """(anchor, content, from, to): ranges of words of a segment that repeated windows cover."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not table:
            return
        sequences = [np.frombuffer(w.as_buffer(), dtype=np.uint64) for w in table["words"]]
        index = WordIndex(np.concatenate(sequences), np.cumsum([0, *map(len, sequences)]), table["weight"].to_numpy())
        # Windows never cross a separator, so runs of repeated ones stay within a segment.
        repeated = np.concatenate([[False], index.repeated_windows(size), [False]])
        begin, end = np.flatnonzero(repeated[1:] & ~repeated[:-1]), np.flatnonzero(repeated[:-1] & ~repeated[1:])
        owner = np.searchsorted(index.starts, begin, side="right") - 1
        shift = table["offset"].to_numpy()[owner] - index.starts[owner]
        yield pa.RecordBatch.from_arrays(
            [table["anchor"].combine_chunks().take(pa.array(owner)), table["content"].combine_chunks().take(pa.array(owner)),
             pa.array(begin + shift, pa.int32()), pa.array(end + shift + size - 1, pa.int32())],
            ["anchor", "content", "from", "to"],
        )

    return parts.select("anchor", "content", "offset", "weight", "words").mapInArrow(search, "anchor long, content long, from int, to int")


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text): texts without the words that any repeated window covers.

    All occurrences of a repeated window go, the first included.  ``kept_text``
    joins the remaining words by single blanks; null and empty texts have none.
    ``doc_id`` must be unique and not null.
    """
    docs = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    scratch = ScratchTables(docs.sparkSession, "repeated-passages")
    segments = _segments(docs, size)
    contents = segments.groupBy("anchor", "content").agg(
        F.count("*").alias("weight"), F.min(F.struct("id", "start", "windows")).alias("first")
    )
    anchors = contents.groupBy("anchor").agg(F.sum("weight").alias("total"), F.count("*").alias("variants")).where("total > 1")
    chosen = scratch.store(
        contents.join(anchors, "anchor").select("first.*", "anchor", "content", "weight", (F.col("variants") > MAX_VARIANTS).alias("crowded")), "segments"
    )
    in_all = chosen.agg(F.sum(F.when(F.col("crowded"), F.col("windows") * size).otherwise(F.col("windows") + size - 1))).first()[0] or 0
    parts = _with_words(docs, chosen, size).repartition(in_all // SHARD_WORDS + 1, "key")
    found = scratch.store(_search_shards(parts, size), "found")

    covered = segments.join(found, ["anchor", "content"]).select("id", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))
    covered = scratch.store(covered.groupBy("id").agg(F.collect_list(F.struct("from", "to")).alias("covered")), "covered")
    scratch.drop("segments", "found")

    def remove(column: pa.Array) -> dict[str, object]:
        counts, removed, kept = [], [], []
        for raw, ranges in zip(column.field("text").cast(pa.binary()).to_pylist(), column.field("covered").to_pylist()):
            words = (raw or b"").split()
            keep = np.ones(len(words), dtype=bool)
            for r in ranges or ():
                keep[r["from"] : r["to"]] = False
            counts.append(len(words))
            removed.append(len(words) - int(keep.sum()))
            kept.append(b" ".join(words[i] for i in np.flatnonzero(keep).tolist()) if ranges else b" ".join(words))
        return {"n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())}

    joined = docs.join(covered.hint("merge"), "id", "left").select(F.col("id").alias(doc_id), F.struct("text", "covered").alias("document"))
    return with_columns(joined, remove, "n_words long, n_removed long, kept_text string", "document", [doc_id])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every text of ``documents``, and a digest of the rest."""
    cleaned = remove_repeated_passages(load_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
