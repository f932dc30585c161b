"""Licence notices in texts, found by conditional compression.

A block of text that may hold a notice is compressed alone and then once with
each template as a raw dictionary: the template that shrinks it most is the
closest.  In that order the wording is compared word by word; the template
with the fewest differences is confirmed if they are few enough, and the
differing words are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence, Set
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.license_templates import TEMPLATES
from kestrel.llm.text_batches import with_columns
from kestrel.sources.tables import load_table

#: A template is confirmed if at most this share of its words differs.
MAX_CHANGED_SHARE = 0.15
#: Lines without a word of a notice that a block may run across.
MAX_GAP_LINES = 2
#: Words without a hint that may stand at either end of a notice, or between two blocks of one.
MAX_PLAIN_WORDS = 40
#: Blocks that one notice may be cut into.
MAX_PARTS = 4

_HINTS = ("licen", "copyright", "permission", "warrant", "redistribut", "spdx")
_HINT = re.compile(r"licen[sc]e|copyright|permission|warrant|liab|redistribut|software|damages|spdx", re.IGNORECASE)
_TOKEN = re.compile(r"\w+(?:[.-]\w+)*")
_OWNER = re.compile(r"\W*copyright\s+(?:\(c\)|©|[0-9])", re.IGNORECASE)
#: First words of a template that show where a notice begins.
OPENING_WORDS = 3
#: Verbs that notices use alike, and words that carry no meaning.
_SAME = {"released": "licensed", "distributed": "licensed", "available": "licensed", "licenced": "licensed", "licence": "license"}
_EMPTY = frozenset("a an and is the this work version v".split())


def notice_words(text: str) -> list[str]:
    """Lower-case words of a notice, without those on which the wording does not turn."""
    words = (_SAME.get(w, w) for w in map(str.lower, _TOKEN.findall(text)))
    return [w for w in words if w not in _EMPTY]


def candidate_blocks(text: str, openings: Set[tuple[str, ...]] = frozenset()) -> Iterator[tuple[int, int, bool]]:
    """Ranges of lines that may hold a notice, joined across short gaps, and whether each has the opening words of one.

    A second opening, or the owner named before it, starts the next block.
    """
    start = end = None
    opened = False
    at = gap = 0
    for line in text.split("\n"):
        if _HINT.search(line):
            opens = tuple(notice_words(line)[:OPENING_WORDS]) in openings
            if start is not None and (gap > MAX_GAP_LINES or opened and (opens or _OWNER.match(line))):
                yield start, end, opened
                start, opened = None, False
            start, end, gap = at if start is None else start, at + len(line), 0
            opened |= opens
        else:
            gap += 1
        at += len(line) + 1
    if start is not None:
        yield start, end, opened


def _edge_lines(lines: list[str]) -> list[int]:
    """Lengths to which a block can grow over the next lines of its paragraph, the longest first."""
    sizes, size, words = [0], 0, 0
    for line in lines:
        found = len(_TOKEN.findall(line))
        words += found
        if not found or words > MAX_PLAIN_WORDS:
            break
        size += len(line) + 1
        sizes.append(size)
    return sizes[::-1]


def _changes(match: dict[str, object] | None) -> float:
    return len(match["missing"]) + len(match["added"]) if match else float("inf")


def notices(known: TemplateSet, text: str) -> Iterator[tuple[int, int, dict[str, object] | None]]:
    """(start, end, match) of every notice or unconfirmed block.

    A block that does not match word for word is tried again with the lines
    around it and with the blocks after it, as a notice has lines without a hint.
    """
    blocks, i, floor = list(candidate_blocks(text, known.openings)), 0, 0
    while i < len(blocks):
        start, end = max(blocks[i][0], floor), blocks[i][1]
        best, after = (start, end, known.match(text[start:end])), i + 1
        # No edge is longer than this many characters, unless its words are.
        reach = 40 * MAX_PLAIN_WORDS
        before = _edge_lines(text[max(floor, start - reach) : max(start - 1, 0)].split("\n")[::-1]) if start > floor else [0]
        for j in range(i, min(i + MAX_PARTS, len(blocks))):
            if j > i and blocks[j][2] and any(opened for _, _, opened in blocks[i:j]):
                break
            if not _changes(best[2]) or j > i and len(_TOKEN.findall(text[blocks[j - 1][1] : blocks[j][0]])) > MAX_PLAIN_WORDS:
                break
            stop = blocks[j][1]
            border = blocks[j + 1][0] if j + 1 < len(blocks) else len(text)
            behind = _edge_lines(text[stop + 1 : min(stop + reach, border)].split("\n"))
            first, last = max(start - before[0], 0), min(stop + behind[0], len(text))
            match = known.match(text[first:last])
            if _changes(match) >= _changes(best[2]):
                continue
            # Give back the lines that the notice does not need.
            for size in before[1:]:
                if _changes(known.match(text[start - size : last])) > _changes(match):
                    break
                first = start - size
            for size in behind[1:]:
                if _changes(known.match(text[first : stop + size])) > _changes(match):
                    break
                last = stop + size
            best, after = (first, last, known.match(text[first:last])), j + 1
        yield best
        floor, i = best[1], after
        while i < len(blocks) and blocks[i][1] <= floor:
            i += 1


class TemplateSet:
    """Compressors primed with one template each."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.templates = [(name, notice_words(text)) for name, text in templates]
        self.openings = {tuple(words[:OPENING_WORDS]) for _, words in self.templates}
        self.alone = zstandard.ZstdCompressor(level=3)
        raw = (zstandard.ZstdCompressionDict(" ".join(w).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) for _, w in self.templates)
        self.primed = [zstandard.ZstdCompressor(level=3, dict_data=d) for d in raw]

    def ranked(self, block: str) -> list[tuple[float, int]]:
        """(share of the compressed size saved, template number), the largest saving first."""
        data = " ".join(notice_words(block)).encode()
        alone = len(self.alone.compress(data))
        saved = [(1 - len(c.compress(data)) / alone, -k) for k, c in enumerate(self.primed)]
        return [(s, -k) for s, k in sorted(saved, reverse=True)]

    def match(self, block: str) -> dict[str, object] | None:
        """The confirmed template with the fewest differing words, or None; the larger saving settles ties."""
        words, best = notice_words(block), None
        for saved, k in self.ranked(block):
            name, wording = self.templates[k]
            if saved <= 0:
                break
            parts = SequenceMatcher(None, wording, words, autojunk=False).get_matching_blocks()[:-1]
            if not parts:
                continue
            common = {i for p in parts for i in range(p.a, p.a + p.size)}
            missing = [w for i, w in enumerate(wording) if i not in common]
            # Text before and after the notice belongs to the block, not to its wording.
            inside = {i for p in parts for i in range(p.b, p.b + p.size)}
            added = [words[i] for i in range(parts[0].b, max(inside)) if i not in inside]
            changes = len(missing) + len(added)
            # Another number is another version of the licence.
            if changes > MAX_CHANGED_SHARE * len(wording) or any(c.isdigit() for w in missing + added for c in w):
                continue
            if best is None or changes < len(best["missing"]) + len(best["added"]):
                best = {"license": name, "saved": saved, "missing": missing, "added": added}
            if not changes:
                break
        return best


@lru_cache(maxsize=2)
def _prepared(templates: tuple[tuple[str, str], ...]) -> TemplateSet:
    return TemplateSet(templates)


_NOTICE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("license", pa.string()), ("saved", pa.float64()),
     ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))]
)
_FIELDS = (
    "notices array<struct<start:int, end:int, license:string, saved:double, missing:array<string>, added:array<string>>>"
)


def find_licenses(
    docs: DataFrame, text: str = "text", keep: list[str] | None = None, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Add ``notices``: every block that may hold a licence notice, in text order.

    ``license`` is null where no template was confirmed (an unknown or a
    heavily changed licence, or a mere mention).  ``missing`` and ``added``
    are the words by which the block differs from the template.  Null and
    empty texts have no notices.
    """
    templates = tuple(templates)

    def scan(texts: pa.Array) -> dict[str, object]:
        known, out = _prepared(templates), []
        for text in texts.to_pylist():
            low = text.lower() if text else ""
            found = notices(known, text) if any(h in low for h in _HINTS) else ()
            unknown = {"license": None, "saved": None, "missing": [], "added": []}
            out.append([{"start": s, "end": e} | (match or unknown) for s, e, match in found])
        return {"notices": pa.array(out, pa.list_(_NOTICE))}

    return with_columns(docs, scan, _FIELDS, text, keep)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every text of ``documents``, with the blocks that name them."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "text"])
    known = F.filter(F.transform("notices", lambda n: n["license"]), lambda x: x.isNotNull())
    return find_licenses(docs, keep=["doc_id"]).select(
        "doc_id", F.array_sort(F.array_distinct(known)).alias("licenses"), F.size("notices").cast("long").alias("n_blocks"), "notices"
    )
