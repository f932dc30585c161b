"""Line-first quality rules: drop bad lines, then reject documents that lose too much text.

Every line is judged by itself, by three rules: a *punctuation* rule (most
words end in runs of symbols), a *navigation* rule (the line is a row of menu
entries) and a *boilerplate* rule (cookie notices, rights reserved, calls to
subscribe).  Failing lines are removed; a document that loses more than
``max_removed_share`` of its characters is rejected, as is one that fails the
document-wide measures (too short, or mostly repeated three-word windows).
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.text_batches import (
    CONTINUATION, WHITE_SPACE, Words, byte_sums, byte_table, scrambled, window_hashes, with_columns,
)
from kestrel.sources.tables import load_table

MIN_WORDS = 50
MAX_REPEATED_SHARE = 50  # per cent of words in repeated three-word windows
MAX_REMOVED_SHARE = 0.5
#: A line fails the punctuation rule if more than this share of its words hold a run of symbols.
MAX_SYMBOL_RUN_SHARE = 0.3
#: A line of at least so many entries of two words or fewer (their separators count as words) is a menu.
MIN_MENU_ENTRIES = 4
#: A line is boilerplate if phrases of that kind make up this share of it.
MIN_BOILERPLATE_SHARE = 0.2

_SYMBOLS = byte_table(b"#*$%&|<>")
#: Found only from its first symbol on, so that a long ruler is read once.
_SYMBOL_RUN = re.compile(rb"([#*$%&!?=~_^+<>\\/])(?<!\1\1)\1++(?=\s|$)")
#: A slash separates entries only between blanks; elsewhere it belongs to a word, a date or a path.
_MENU_BREAK = re.compile(rb"[|>]|(?<=\s)/(?=\s)|\xc2\xbb|\xc2\xb7|\xe2\x80\xa2|\xe2\x80\xba")
#: URLs, and paths that are absolute or have two slashes or more.
_ADDRESS = re.compile(
    rb"(?<!\S)(?:\S*://\S*|[<(\[]?www\.\S+|(?:[A-Za-z]:|~|\.\.?)?[/\\][^\s/|>][^\s|>]*|[^\s/|>]+/[^\s/|>]+/[^\s|>]*)"
)
_MENU_ENTRY = re.compile(
    rb"home|about( us)?|contact( us)?|log ?in|log ?out|sign (in|up|out)|register|search|menu|site ?map|"
    rb"next|previous|prev|back|top|help|faq|news|blog|shop|cart|products|services|privacy( policy)?|terms( of use)?",
    re.IGNORECASE,
)
_BOILERPLATE = re.compile(
    rb"all rights reserved|accept (all )?cookies|uses? cookies|cookie policy|privacy policy|terms (of use|and conditions)|"
    rb"(enable|requires?) javascript|subscribe to (our|the) newsletter|click here to|share (this|on) (facebook|twitter)|"
    rb"add to (cart|basket)|lorem ipsum",
    re.IGNORECASE,
)

_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "n_lines long, n_removed_lines long, removed_share double, kept boolean"
)


def _menu_entries(line: bytes) -> list[bytes]:
    """The parts of a line between menu separators, without URLs and paths."""
    if not _MENU_BREAK.search(line):
        return [line]
    return [e for part in _MENU_BREAK.split(_ADDRESS.sub(b"", line)) if (e := part.strip())]


def failed_rule(line: bytes) -> str | None:
    """Name of the first rule that a line (UTF-8) fails, or None; lines without words pass."""
    runs = len(_SYMBOL_RUN.findall(line))
    if runs and runs > MAX_SYMBOL_RUN_SHARE * len(line.split()):
        return "punctuation"
    entries = _menu_entries(line)
    if len(entries) > 1:
        if 2 * sum(bool(_MENU_ENTRY.fullmatch(e)) for e in entries) > len(entries):
            return "navigation"
        # Rows of a table open with a bar; a row of links does not.
        if len(entries) >= MIN_MENU_ENTRIES and not line.startswith(b"|") and len(line.split()) <= 3 * len(entries):
            return "navigation"
    # Prose may well mention a policy.
    if sum(len(m[0]) for m in _BOILERPLATE.finditer(line)) >= MIN_BOILERPLATE_SHARE * len(line.strip()) > 0:
        return "boilerplate"
    return None


def repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Per text, how many words lie in a ``size``-word window that occurs twice or more in the text."""
    hashes = window_hashes(words.hashes(), size)
    at = np.flatnonzero(words.row[: len(hashes)] == words.row[size - 1 :][: len(hashes)])
    keys = hashes[at] ^ scrambled(words.row[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(at), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words.row), dtype=bool)
    for i in range(size):
        covered[at[again] + i] = True
    return words.sums(covered)


def _measure(texts: pa.Array, max_removed_share: float) -> dict[str, object]:
    words = Words(texts)
    inside = ~WHITE_SPACE[words.data]
    out: dict[str, object] = {
        "n_words": words.count,
        "word_chars": byte_sums(inside & ~CONTINUATION[words.data], words.offsets),
        "n_symbols": byte_sums(_SYMBOLS[words.data], words.offsets),
        "n_repeat_words": repeated_words(words),
    }
    data = words.data.tobytes()
    again, lines, removed, share, cleaned = [], [], [], [], []
    for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        kept, seen, repeats, all_lines, failing, gone = [], set(), 0, 0, 0, 0
        for line in data[start:stop].split(b"\n"):
            if line.strip():
                all_lines += 1
                repeats += line in seen
                seen.add(line)
                if failed_rule(line):
                    failing += 1
                    gone += len(line)
                    continue
            kept.append(line)
        again.append(repeats)
        lines.append(all_lines)
        removed.append(failing)
        share.append(gone / max(1, stop - start))
        cleaned.append(b"\n".join(kept))
    failed = (words.count < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_SHARE * words.count)
    share = np.array(share, dtype=float)
    return out | {
        "n_dup_lines": pa.array(again, pa.int64()), "base_failed": failed, "n_lines": pa.array(lines, pa.int64()),
        "n_removed_lines": pa.array(removed, pa.int64()), "removed_share": share,
        "kept": ~failed & (share <= max_removed_share), "cleaned_text": pa.array(cleaned, pa.binary()).cast(pa.string()),
    }


def judge_lines(
    docs: DataFrame, text: str = "text", max_removed_share: float = MAX_REMOVED_SHARE, keep: list[str] | None = None,
    with_text: bool = True,
) -> DataFrame:
    """Measures and verdict of every document, with ``cleaned_text`` (its text without failing lines).

    A null text counts as empty: no words, and rejected as too short.  An empty
    table gives an empty result.  Repeated rows are judged alike, each for itself.
    """
    fields = _FIELDS + (", cleaned_text string" if with_text else "")
    return with_columns(docs, lambda t: _measure(t, max_removed_share), fields, text, keep)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the line rules for every row of ``documents``."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return judge_lines(docs, keep=["doc_id"], with_text=False)
