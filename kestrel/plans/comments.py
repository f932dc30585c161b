"""Queries over ``comments`` (JSON comment records)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.formatting import json_array
from kestrel.operators import comments as ops
from kestrel.plans.text import WORD_SEPARATORS
from kestrel.sources.files import write_csv, write_json, write_lines
from kestrel.sources.tables import load_table

SUBREDDIT_AVERAGE_SQL = """
SELECT subreddit, avg(score)::DOUBLE AS average FROM comments GROUP BY subreddit
"""

COMMENT_SIGN_SPLIT_SQL = """
SELECT subreddit, score, author, CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS side
FROM comments
WHERE contains(subreddit, 'e') AND score IS NOT NULL
"""

RELATIVE_SCORE_SQL = """
WITH means AS (
    SELECT subreddit, avg(score) AS mean FROM comments WHERE score IS NOT NULL
    GROUP BY subreddit HAVING avg(score) > 0
)
SELECT c.score / m.mean AS relative_score, c.author
FROM comments c JOIN means m ON c.subreddit = m.subreddit
WHERE c.score IS NOT NULL
ORDER BY relative_score DESC
"""

SUBREDDIT_OVERLAP_SQL = """
WITH members AS (SELECT DISTINCT subreddit, author FROM comments WHERE author <> '[deleted]'),
sizes AS (SELECT subreddit, count(*) AS authors FROM members GROUP BY 1),
shared AS (
    SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, count(*)::BIGINT AS shared_authors
    FROM members a JOIN members b ON a.author = b.author AND a.subreddit < b.subreddit GROUP BY 1, 2
)
SELECT s.*, shared_authors / (a.authors + b.authors - shared_authors) AS jaccard
FROM shared s JOIN sizes a ON a.subreddit = subreddit_a JOIN sizes b ON b.subreddit = subreddit_b
"""

SUBREDDIT_KEYWORDS_SQL = rf"""
WITH words AS (
    SELECT subreddit, unnest(regexp_split_to_array(lower(body), '{WORD_SEPARATORS}')) AS word
    FROM (SELECT DISTINCT ON (id) subreddit, body FROM comments) WHERE body <> '[deleted]'
),
counts AS (SELECT subreddit, word, count(*)::BIGINT AS count FROM words WHERE word <> '' GROUP BY 1, 2),
users AS (SELECT word, count(*) AS users FROM counts GROUP BY 1),
weighed AS (
    SELECT subreddit, word, count, count * ln((SELECT count(DISTINCT subreddit) FROM counts)::DOUBLE / users) AS weight
    FROM counts JOIN users USING (word)
),
placed AS (SELECT *, CASE WHEN weight > 0 THEN -ln(weight) ELSE 1e9 END AS place FROM weighed)
SELECT subreddit, word, count, weight, rank FROM (
    SELECT *, (1 + count(*) OVER (
        PARTITION BY subreddit ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1e-9::DOUBLE PRECEDING
    ))::INTEGER AS rank FROM placed
) WHERE rank <= 10
"""

AUTHOR_SCORE_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT ON (id) id, author, score, subreddit FROM comments)
SELECT author, count(*)::BIGINT AS comments, avg(score)::DOUBLE AS average_score,
       count(DISTINCT subreddit)::BIGINT AS subreddits
FROM u GROUP BY author
"""

TOP_COMMENTS_PER_SUBREDDIT_SQL = """
WITH u AS (SELECT DISTINCT ON (id) id, author, score, subreddit FROM comments),
s AS (
    SELECT subreddit, avg(score) AS mean, max(score) AS top FROM u
    GROUP BY subreddit HAVING avg(score) > 0
)
SELECT u.subreddit, u.id, u.author, u.score, u.score / s.mean AS relative_score
FROM u JOIN s ON u.subreddit = s.subreddit AND u.score = s.top
"""

DAILY_COMMENT_ACTIVITY_SQL = """
WITH u AS (SELECT DISTINCT ON (id) id, author, score, created_utc FROM comments)
SELECT CASE WHEN regexp_full_match(created_utc, '[+-]?[0-9]+')
            THEN CAST(DATE '1970-01-01' + CAST(floor(CAST(created_utc AS BIGINT) / 86400) AS INTEGER) AS DATE) END AS day,
       count(*)::BIGINT AS comments,
       count(DISTINCT CASE WHEN author <> '[deleted]' THEN author END)::BIGINT AS authors,
       coalesce(sum(score), 0)::BIGINT AS total_score
FROM u GROUP BY 1
"""


THREAD_ACTIVITY_SQL = """
WITH u AS (SELECT DISTINCT ON (id) id, link_id, parent_id, author FROM comments)
SELECT link_id, count(*)::BIGINT AS comments,
       count(DISTINCT CASE WHEN author <> '[deleted]' THEN author END)::BIGINT AS authors,
       sum(CASE WHEN parent_id = link_id THEN 1 ELSE 0 END)::BIGINT AS top_level
FROM u GROUP BY link_id
"""


COMMENT_REPLY_DEPTH_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT id, name, parent_id, link_id FROM comments),
walk(id, cur, steps) AS (
    SELECT id, parent_id, 1 FROM c
    UNION ALL
    SELECT w.id, p.parent_id, w.steps + 1 FROM walk w JOIN c p ON p.name = w.cur
    WHERE NOT starts_with(w.cur, 't3_') AND w.steps < 100000
)
SELECT c.id, c.link_id, w.steps::INTEGER AS depth
FROM c LEFT JOIN walk w ON w.id = c.id AND starts_with(w.cur, 't3_')
"""


SUBREDDIT_HOURLY_ACTIVITY_SQL = """
WITH u AS (SELECT DISTINCT ON (id) id, subreddit, created_utc FROM comments)
SELECT subreddit,
       CASE WHEN regexp_full_match(created_utc, '[+-]?[0-9]+')
            THEN CAST(((floor(CAST(created_utc AS BIGINT) / 3600) % 24) + 24) % 24 AS INTEGER) END AS hour,
       count(*)::BIGINT AS comments
FROM u GROUP BY 1, 2
"""


def _comments(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return load_table(spark, tables_dir, "comments", columns)


def subreddit_average_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Average score per subreddit; writes headerless CSV to ``output``."""
    result = ops.group_average(_comments(spark, tables_dir, ["subreddit", "score"]))
    if output:
        write_csv(result, output)
    return result


def comment_sign_split_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Comments of subreddits containing ``e``, routed by score sign.

    Writes JSON to ``output/side=positive`` and ``output/side=negative`` in one pass.
    """
    result = ops.split_by_sign(_comments(spark, tables_dir, ["subreddit", "score", "author"]))
    if output:
        write_json(result, output, partition_by=["side"])
    return result


def relative_score_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Score over the subreddit's positive mean, sorted descending; writes JSON arrays."""
    result = ops.relative_score(_comments(spark, tables_dir, ["subreddit", "score", "author"]))
    if output:
        write_lines(result, output, json_array(F.col("relative_score"), F.col("author")))
    return result


def relative_score_broadcast_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """As :func:`relative_score_job`, with the size-checked means broadcast to every task."""
    result = ops.relative_score(_comments(spark, tables_dir, ["subreddit", "score", "author"]), broadcast=True)
    if output:
        write_lines(result, output, json_array(F.col("relative_score"), F.col("author")))
    return result


def author_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: distinct comments, their average score and distinct subreddits."""
    return ops.author_summary(_comments(spark, tables_dir, ["id", "author", "score", "subreddit"]))


def top_comments_per_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subreddit with a positive mean, the comments at its highest score."""
    return ops.top_relative_comments(_comments(spark, tables_dir, ["id", "author", "score", "subreddit"]))


def daily_comment_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of creation: distinct comments, named authors and total score."""
    return ops.daily_activity(_comments(spark, tables_dir, ["id", "author", "score", "created_utc"]))


def thread_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per thread: distinct comments, named authors and replies to the post itself."""
    return ops.thread_activity(_comments(spark, tables_dir, ["id", "link_id", "parent_id", "author"]))


def comment_reply_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each comment's depth in its thread (replies to the post have depth 1); null when the chain breaks."""
    return ops.reply_depth(_comments(spark, tables_dir, ["id", "name", "parent_id", "link_id"]))


def subreddit_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct comments per subreddit and UTC hour of day, to see when each community is active."""
    return ops.hourly_activity(_comments(spark, tables_dir, ["id", "subreddit", "created_utc"]))


def subreddit_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Common authors and their similarity for every two subreddits that share any."""
    return ops.subreddit_overlap(_comments(spark, tables_dir, ["subreddit", "author"]))


def subreddit_keywords_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The ten words that set each subreddit's comments apart from the others'; written as JSON to ``output``."""
    result = ops.subreddit_keywords(_comments(spark, tables_dir, ["id", "subreddit", "body"]))
    if output:
        write_json(result, output)
    return result
