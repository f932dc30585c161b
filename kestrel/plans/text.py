"""Word-count queries over ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.text import top_words as rank_words
from kestrel.operators.text import word_count, word_count_line, word_count_raw
from kestrel.sources.files import write_lines
from kestrel.sources.tables import load_table

# ASCII whitespace and ASCII punctuation, as a DuckDB (RE2) character class.
WORD_SEPARATORS = r"[\x09-\x0d\x20-\x2f\x3a-\x40\x5b-\x60\x7b-\x7e]+"
_WHITESPACE = r"[\x09-\x0d\x20]+"

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(lower(value), '{WORD_SEPARATORS}')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
ORDER BY word
"""

WORD_COUNT_RAW_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_split_to_array(value, '{_WHITESPACE}')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
ORDER BY word
"""

TOP_WORDS_SQL = f"""
WITH counts AS ({WORD_COUNT_SQL.replace('ORDER BY word', '')})
SELECT word, count, rank FROM (
    SELECT word, count, rank() OVER (ORDER BY count DESC)::INTEGER AS rank FROM counts
) WHERE rank <= 100
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "text_lines", ["value"])


def word_count_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Normalized word counts, sorted by word; writes ``word count`` lines to ``output``."""
    counts = word_count(_lines(spark, tables_dir)).orderBy("word")
    if output:
        write_lines(counts, output, word_count_line())
    return counts


def word_count_raw_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Raw whitespace-token counts, sorted by token; writes ``word count`` lines to ``output``."""
    counts = word_count_raw(_lines(spark, tables_dir)).orderBy("word")
    if output:
        write_lines(counts, output, word_count_line())
    return counts


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent normalized words, with every word tied at the boundary."""
    return rank_words(word_count(_lines(spark, tables_dir)), k)
