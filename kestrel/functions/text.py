"""Tokenizers as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of ASCII whitespace: space, tab, newline, carriage return, vertical tab, form feed.
ASCII_WHITESPACE = r"[ \t\n\r\x0B\f]+"

# Runs of ASCII whitespace and ASCII punctuation (every printable ASCII
# character that is neither a letter nor a digit).  Non-ASCII characters,
# the non-breaking space included, stay inside words.
WORD_SEPARATORS = r"[\s\p{Punct}]+"


def split_tokens(text: Column, pattern: str) -> Column:
    """Array of the non-empty pieces of ``text`` between matches of ``pattern``."""
    return F.filter(F.split(text, pattern), lambda t: t != F.lit(""))


def raw_tokens(text: Column) -> Column:
    """Whitespace-separated tokens, case and punctuation kept."""
    return split_tokens(text, ASCII_WHITESPACE)


def normalized_words(text: Column, pattern: str = WORD_SEPARATORS) -> Column:
    """Lower-cased words between runs of ``pattern`` (Unicode case mapping)."""
    return F.transform(split_tokens(text, pattern), F.lower)
