"""Queries over ``pagecounts`` (hourly page-view files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import pageviews as ops
from kestrel.sources.files import tab_separated, write_json, write_lines
from kestrel.sources.tables import load_table

_EXACT = "lang = 'en' AND title <> 'Main_Page' AND NOT contains(title, 'Special:')"
_LOOSE = "lower(lang) = 'en' AND NOT contains(title, 'Main_Page') AND NOT contains(title, 'Special:')"
_FILE_HOUR = "CASE WHEN starts_with(file_name, 'pagecounts-') THEN substr(file_name, 12, 11) END"

HOURLY_PEAK_VIEWS_SQL = f"""
SELECT hour, max(views) AS views FROM pagecounts WHERE {_EXACT} GROUP BY hour
"""

HOURLY_TOP_PAGE_SQL = f"""
WITH kept AS (SELECT hour, title, views FROM pagecounts WHERE {_LOOSE}),
peak AS (SELECT hour, max(views) AS views FROM kept GROUP BY hour)
SELECT peak.hour, peak.views, max(kept.title) AS title
FROM kept JOIN peak ON kept.hour = peak.hour AND kept.views = peak.views
GROUP BY peak.hour, peak.views
ORDER BY peak.hour
"""

HOURLY_TOP_PAGES_TIES_SQL = f"""
WITH kept AS (SELECT hour, title, views FROM pagecounts WHERE {_EXACT}),
peak AS (SELECT hour, max(views) AS views FROM kept GROUP BY hour)
SELECT DISTINCT kept.hour, kept.title, kept.views
FROM kept JOIN peak ON kept.hour = peak.hour AND kept.views = peak.views
ORDER BY kept.hour, kept.title
"""

HOURLY_TOP_PAGES_BY_FILE_HOUR_SQL = f"""
WITH kept AS (SELECT {_FILE_HOUR} AS hour, title, views FROM pagecounts WHERE {_EXACT}),
peak AS (SELECT hour, max(views) AS views FROM kept GROUP BY hour)
SELECT DISTINCT kept.hour, kept.title, kept.views
FROM kept JOIN peak ON kept.hour IS NOT DISTINCT FROM peak.hour AND kept.views = peak.views
ORDER BY kept.hour, kept.title
"""

VIEWS_BY_LANGUAGE_HOUR_SQL = """
SELECT hour, lang, sum(views)::BIGINT AS views, sum(size)::BIGINT AS bytes,
       count(DISTINCT title)::BIGINT AS titles
FROM pagecounts GROUP BY hour, lang
"""

DAILY_TOP_TITLES_SQL = f"""
WITH daily AS (
    SELECT substr(hour, 1, 8) AS day, title, sum(views)::BIGINT AS views
    FROM pagecounts WHERE {_EXACT} GROUP BY 1, 2
)
SELECT day, title, views, rank FROM (
    SELECT day, title, views, rank() OVER (PARTITION BY day ORDER BY views DESC)::INTEGER AS rank FROM daily
) WHERE rank <= 10
"""

PAGECOUNT_HOUR_MISMATCHES_SQL = f"""
SELECT * FROM (SELECT *, {_FILE_HOUR} AS file_hour FROM pagecounts)
WHERE file_hour IS NULL OR hour <> file_hour
"""

HOURLY_LANGUAGE_SHARE_SQL = """
WITH per_lang AS (SELECT hour, lang, sum(views)::BIGINT AS views FROM pagecounts GROUP BY hour, lang)
SELECT hour, lang, views, CASE WHEN sum(views) OVER (PARTITION BY hour) = 0 THEN NULL
                               ELSE views / sum(views) OVER (PARTITION BY hour) END::DOUBLE AS share
FROM per_lang
"""

TITLE_TREND_BY_DAY_SQL = f"""
WITH daily AS (
    SELECT substr(hour, 1, 8) AS day, title, sum(views)::BIGINT AS views
    FROM pagecounts WHERE {_EXACT} GROUP BY 1, 2
)
SELECT d.day, d.title, d.views, d.views - y.views AS change
FROM daily d LEFT JOIN daily y
  ON d.title = y.title
 AND y.day = strftime(strptime(d.day, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d')
"""

HOURLY_VIEWS_SQL = f"""
SELECT hour, sum(views)::BIGINT AS views, count(*)::BIGINT AS rows
FROM pagecounts WHERE {_EXACT} GROUP BY hour
"""


def _pagecounts(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    return load_table(spark, tables_dir, "pagecounts", columns)


def hourly_peak_views_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Highest content-page views per hour (exact English filter); writes ``hour<TAB>views``."""
    kept = ops.content_pages(_pagecounts(spark, tables_dir, ["hour", "lang", "title", "views"]), "exact")
    result = ops.peak_views(kept)
    if output:
        write_lines(result, output, tab_separated("hour", F.col("views").cast("string")))
    return result


def hourly_top_page_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The single most-viewed page per hour (loose filter), ties to the greatest title."""
    kept = ops.content_pages(_pagecounts(spark, tables_dir, ["hour", "lang", "title", "views"]), "loose")
    result = ops.top_page(kept).orderBy("hour")
    if output:
        pair = F.format_string("(%d, '%s')", F.col("views"), F.col("title"))
        write_lines(result, output, tab_separated("hour", pair))
    return result


def hourly_top_pages_ties_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every content page at its hour's maximum (exact filter), distinct, sorted; writes JSON."""
    kept = ops.content_pages(_pagecounts(spark, tables_dir, ["hour", "lang", "title", "views"]), "exact")
    result = ops.top_pages_with_ties(kept)
    if output:
        write_json(result, output)
    return result


def hourly_top_pages_by_file_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the ties job, with the hour taken from each file's name."""
    kept = ops.content_pages(_pagecounts(spark, tables_dir, ["file_name", "lang", "title", "views"]), "exact")
    return ops.top_pages_with_ties(kept, hour=ops.file_hour())


def views_by_language_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, bytes and distinct titles per hour and language."""
    return ops.views_by_language_hour(_pagecounts(spark, tables_dir, ["hour", "lang", "title", "views", "size"]))


def daily_top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten English content pages with the most views per day, ties kept."""
    kept = ops.content_pages(_pagecounts(spark, tables_dir, ["hour", "lang", "title", "views"]), "exact")
    return ops.daily_top_titles(kept)


def pagecount_hour_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose first-field hour disagrees with the hour in the file name."""
    return ops.hour_mismatches(load_table(spark, tables_dir, "pagecounts"))


def approx_distinct_titles_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct (lang, title) pairs per hour."""
    return ops.approx_titles_per_hour(_pagecounts(spark, tables_dir, ["hour", "lang", "title"]))


def approx_views_quantiles_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row counts and approximate median and 95th percentile of views per language."""
    return ops.approx_views_quantiles(_pagecounts(spark, tables_dir, ["lang", "views"]))


def hourly_language_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language code's views and share of all views in each hour."""
    return ops.language_share(_pagecounts(spark, tables_dir, ["hour", "lang", "views"]))


def title_trend_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views of each English content page and the change from its previous day."""
    kept = ops.content_pages(_pagecounts(spark, tables_dir, ["hour", "lang", "title", "views"]), "exact")
    return ops.title_trend_by_day(kept)
