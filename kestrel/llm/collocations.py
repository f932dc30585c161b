"""Phrases whose words stand together far more often than their parts would by chance.

Counting every phrase of a corpus would take more room than the corpus.  But a
phrase is never more frequent than its words and word pairs, so two passes
first count those, by hash, and keep one bit for each frequent hash.  The third
pass looks only at runs of frequent words joined by frequent pairs.  A false
bit costs some work and no result, as the phrases themselves are counted
exactly.

Each part of the corpus is turned into automata that map its phrases to
counts, one for every range of first words; the automata of a range are then
united and their counts added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.count_automaton import CountAutomaton, union_counts
from kestrel.llm.text_batches import Words, byte_table, scrambled, text_slices, window_hashes
from kestrel.session import ScratchTables
from kestrel.sources.tables import load_table

LONGEST = 5
LEAST_COUNT = 100
#: A phrase is dropped if a longer one around it has this share of its count, in per cent.
COVERED = 100
REPORTED = 2000
NO_LANGUAGE = "und"

#: Bits of the filters; each is an array of 32 MB for a corpus of any size.
FILTER_BITS = 1 << 28
#: Words of text that one automaton counts at most, and phrases that one range has on average.
PART_WORDS = 2_000_000
RANGE_PHRASES = 500_000

_PIECE_ENDS = byte_table(b".,;:!?\n\x0b\x0c\r")
_SEPARATORS = _PIECE_ENDS | byte_table(b" \t")


class PieceWords:
    """The words of a batch of texts with a hash that also tells languages apart, and whether the next word follows in the same piece."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        self.words = Words(texts, _SEPARATORS, lower_case=True)
        found = languages.dictionary_encode()
        self.languages = [v.encode() for v in found.dictionary.to_pylist()]
        self.language = found.indices.to_numpy(zero_copy_only=False)[self.words.row].astype(np.int64)
        seeds = np.array([xxhash.xxh3_64_intdigest(v) for v in self.languages], dtype=np.uint64)
        self.plain = self.words.hashes()
        self.hashes = scrambled(self.plain + seeds[self.language]) if len(self.plain) else self.plain
        piece = np.cumsum(_PIECE_ENDS[self.words.data], dtype=np.int64)[self.words.start]
        self.joined = (piece[1:] == piece[:-1]) & (self.words.row[1:] == self.words.row[:-1])

    def pairs(self) -> np.ndarray:
        return window_hashes(self.hashes, 2)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[PieceWords]:
    for batch in batches:
        texts, languages = batch.column("text"), batch.column("lang")
        for start, stop in text_slices(pa.compute.binary_length(texts).to_pylist()):
            yield PieceWords(texts.slice(start, stop - start), languages.slice(start, stop - start))


def _is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def count_hashes(docs: DataFrame, choose: Callable[[PieceWords], np.ndarray]) -> DataFrame:
    """(hash, n): how often each hash that ``choose`` picks occurs in the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for piece in _batches(batches):
            held.append(choose(piece))
            size += len(held[-1])
            if size >= PART_WORDS:
                yield counted(held)
                held, size = [], 0
        if size:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        values, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["hash", "n"])

    return docs.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def frequent_bits(counts: DataFrame, least: int) -> np.ndarray:
    """A filter with the bit of every hash set that occurs at least ``least`` times."""
    frequent = counts.where(F.col("n") >= least).select(F.expr(f"hash & {FILTER_BITS - 1}L").alias("at"))
    rows = frequent.groupBy(F.expr("at div 32768").alias("part")).agg(F.bitmap_construct_agg(F.expr("at % 32768")).alias("bits"))
    bits = np.zeros((FILTER_BITS // 32768, 4096), dtype=np.uint8)
    for r in rows.toLocalIterator():
        bits[r.part] = np.frombuffer(r.bits, dtype=np.uint8)
    return bits.ravel()


class CorpusPart:
    """Phrases of frequent words from up to PART_WORDS words of text, on their way into automata."""

    def __init__(self, ranges: int, longest: int):
        self.ranges, self.longest, self.size = ranges, longest, 0
        self.spelling: dict[int, bytes] = {}
        self.phrases: list[np.ndarray] = []

    def add(self, piece: PieceWords, words: np.ndarray, pairs: np.ndarray) -> None:
        """Count the phrases that begin at each frequent word, given the filters."""
        frequent = _is_set(words, piece.hashes).astype(np.int64)
        if not len(frequent):
            return
        joined = piece.joined & (frequent[:-1] & frequent[1:]).astype(bool)
        joined[joined] = _is_set(pairs, piece.pairs()[joined])
        length = frequent.copy()
        for _ in range(self.longest - 1):
            length[:-1] = np.where(joined, 1 + length[1:], frequent[:-1])
        at = np.flatnonzero(length)
        hashes = np.append(piece.plain, np.zeros(self.longest, dtype=np.uint64))
        columns = [np.where(length[at] > i, hashes[at + i], np.uint64(0)) for i in range(self.longest)]
        language = np.array([xxhash.xxh3_64_intdigest(v) for v in piece.languages], dtype=np.uint64)[piece.language[at]]
        self.phrases.append(np.stack([language, *columns], axis=1))
        self.size += len(at)
        self.spelling |= {xxhash.xxh3_64_intdigest(v): v for v in piece.languages}
        values, first = np.unique(hashes[at], return_index=True)
        data, start, end = piece.words.data, piece.words.start, piece.words.end
        for value, i in zip(values.tolist(), at[first].tolist()):
            if value not in self.spelling:
                self.spelling[value] = data[start[i] : end[i]].tobytes()

    def automata(self) -> Iterator[tuple[int, bytes]]:
        """An automaton for each range of (language, first two words) with phrases here."""
        # Words by their place in sorted order; 0 is the end of a phrase.
        in_order = sorted(self.spelling.items(), key=lambda item: item[1])
        values = np.array([0, *(value for value, _ in in_order)], dtype=np.uint64)
        labels = [b"", *(label for _, label in in_order)]
        by_value = np.argsort(values).astype(np.int32)
        values = values[by_value]
        # The hashes are let go batch by batch, as places take half their room.
        places, dealt = np.empty((self.size, self.longest + 1), dtype=np.int32), np.empty(self.size, dtype=np.int32)
        end = self.size
        while self.phrases:
            hashes = self.phrases.pop()
            rows = slice(end - len(hashes), end)
            places[rows] = by_value[np.searchsorted(values, hashes)]
            dealt[rows] = window_hashes(hashes[:, :3].ravel(), 3)[::3] % np.uint64(self.ranges)
            end = rows.start
        order = np.lexsort([*places.T[::-1], dealt])
        places, dealt = places[order], dealt[order]
        new = np.append(True, (places[1:] != places[:-1]).any(axis=1) | (dealt[1:] != dealt[:-1]))
        rows = np.flatnonzero(new)
        counts, sizes = np.diff(np.append(rows, len(places))), (places[rows] > 0).sum(axis=1)
        places, dealt = places[rows], dealt[rows]
        borders = np.flatnonzero(np.append(True, dealt[1:] != dealt[:-1]))
        for a, b in zip(borders, np.append(borders[1:], len(dealt))):
            listed = zip(places[a:b].tolist(), sizes[a:b].tolist(), counts[a:b].tolist())
            phrases = ((tuple([labels[p] for p in place[:size]]), count) for place, size, count in listed)
            yield int(dealt[a]), CountAutomaton.build(phrases).to_bytes()


def phrase_counts(docs: DataFrame, words: np.ndarray, pairs: np.ndarray, ranges: int, least: int, longest: int) -> DataFrame:
    """(lang, phrase, size, n) of every phrase of up to ``longest`` words that occurs at least ``least`` times."""
    context = docs.sparkSession.sparkContext
    filters = context.broadcast(words), context.broadcast(pairs)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = CorpusPart(ranges, longest)
        for piece in _batches(batches):
            part.add(piece, filters[0].value, filters[1].value)
            if part.size >= PART_WORDS:
                yield from packed(part)
                part = CorpusPart(ranges, longest)
        if part.size:
            yield from packed(part)

    def packed(part: CorpusPart) -> Iterator[pa.RecordBatch]:
        for place, automaton in part.automata():
            yield pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([automaton], pa.binary())], ["place", "automaton"])

    def unite(table: pa.Table) -> pa.Table:
        rows = [
            (phrase[0], b" ".join(phrase[1:]), len(phrase) - 1, n)
            for phrase, n in union_counts(CountAutomaton.from_bytes(a) for a in table["automaton"].to_pylist())
            # Two words or more are all in one range; a single word is spread over several.
            if len(phrase) == 2 or len(phrase) > 2 and n >= least
        ]
        columns = list(zip(*rows)) or [[], [], [], []]
        kinds = (pa.binary(), pa.binary(), pa.int32(), pa.int64())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "phrase", "size", "n"])

    automata = docs.mapInArrow(build, "place int, automaton binary")
    found = automata.groupBy("place").applyInArrow(unite, "lang binary, phrase binary, size int, n long")
    found = found.select(F.col("lang").cast("string"), F.col("phrase").cast("string"), "size", "n")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST_COUNT, longest: int = LONGEST,
    reported: int = REPORTED, covered: int = COVERED,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the best phrases of each language.

    A phrase has 2 to ``longest`` words of one piece of text; pieces end at
    ``.,;:!?`` and line breaks, and A-Z count as a-z.  ``a`` is its number of
    occurrences, ``n`` that of all words of the language.  Cut in two, its parts
    occur ``l`` and ``r`` times, and the cut with the lowest score
    ``floor(1000 * a * n / (l * r))`` counts, the first of equal ones.

    Phrases with fewer than ``least`` occurrences are left out, as are those
    inside a longer phrase that has ``covered`` per cent of their occurrences.
    Repeated rows count each time, null texts have no words, and a null language
    is ``und``.
    """
    scratch = ScratchTables(docs.sparkSession, "collocations")
    docs = docs.select(
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"), F.coalesce(F.col(f"`{lang}`"), F.lit(NO_LANGUAGE)).alias("lang")
    )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _batches(batches):
            n = np.bincount(piece.language, minlength=len(piece.languages))
            yield pa.RecordBatch.from_arrays([pa.array(piece.languages, pa.binary()).cast(pa.string()), pa.array(n)], ["lang", "n"])

    words = frequent_bits(count_hashes(docs, lambda piece: piece.hashes), least)
    filtered = docs.sparkSession.sparkContext.broadcast(words)

    def frequent_pairs(piece: PieceWords) -> np.ndarray:
        frequent = _is_set(filtered.value, piece.hashes)
        return piece.pairs()[piece.joined & frequent[:-1] & frequent[1:]]

    pair_counts = scratch.store(count_hashes(docs, frequent_pairs).where(F.col("n") >= least), "pairs")
    pairs = frequent_bits(pair_counts, least)
    ranges = (pair_counts.agg(F.sum("n")).first()[0] or 0) // RANGE_PHRASES + 1
    counts = scratch.store(phrase_counts(docs, words, pairs, ranges, least, longest), "counts")
    totals = scratch.store(docs.mapInArrow(count_words, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("total")), "totals")

    candidates = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("ws"))
    part = lambda alias, n: counts.select("lang", F.col("phrase").alias(alias), F.col("n").alias(n)).hint("merge")
    cuts = (
        candidates.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
        .select("lang", "phrase", "a", "k", F.expr("array_join(slice(ws, 1, k), ' ')").alias("first"), F.expr("array_join(slice(ws, k + 1, size), ' ')").alias("rest"))
        .join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    )
    exact = lambda c: f"cast({c} as decimal(18, 0))"
    score = F.expr(f"(1000 * {exact('a')} * {exact('total')}) div ({exact('l')} * {exact('r')})")
    scored = cuts.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = "flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> array_join(slice(ws, i, s), ' '))))"
    around = (
        candidates.where("size > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    )
    kept = scored.join(around.hint("merge"), ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered} * a")
    # A language may hold most phrases: its best ones are found in parts first.
    best = [F.desc("cut.score"), F.desc("a"), "phrase"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*best)
    first = kept.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= reported)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= reported)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language of ``documents``."""
    return collocations(load_table(spark, tables_dir, "documents", ["text", "lang"]))
