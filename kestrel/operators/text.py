"""Word counts over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import WORD_SEPARATORS, normalized_words, raw_tokens
from kestrel.operators.relational import top_ranked


def tokenize(lines: DataFrame, text: str = "value", pattern: str = WORD_SEPARATORS) -> DataFrame:
    """One row ``word`` per normalized token of every line."""
    return lines.select(F.explode(normalized_words(F.col(text), pattern)).alias("word"))


def word_count(lines: DataFrame, text: str = "value", pattern: str = WORD_SEPARATORS) -> DataFrame:
    """(word, count) over normalized tokens; partial counts are combined map-side."""
    return tokenize(lines, text, pattern).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_raw(lines: DataFrame, text: str = "value") -> DataFrame:
    """(word, count) over raw whitespace-separated tokens, case and punctuation kept."""
    tokens = lines.select(F.explode(raw_tokens(F.col(text))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """Words ranked by count; every word tied at the boundary is kept."""
    return top_ranked(counts, [], "count", k).select("word", "count", F.col("rank").cast("int").alias("rank"))


def word_count_line():
    """``word count`` text lines."""
    return F.concat_ws(" ", F.col("word"), F.col("count").cast("string"))
