"""Hourly page-view rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.relational import keep_group_max, top_ranked

FILE_PREFIX = "pagecounts-"


def content_filter(match: str = "exact") -> Column:
    """English content pages.

    ``exact``: lang is exactly ``en``, the title is not exactly ``Main_Page``
    and does not contain ``Special:``.  ``loose``: lang is ``en`` in any case
    and the title contains neither ``Main_Page`` nor ``Special:``.
    """
    lang, title = F.col("lang"), F.col("title")
    no_special = ~title.contains("Special:")
    if match == "exact":
        return (lang == F.lit("en")) & (title != F.lit("Main_Page")) & no_special
    if match == "loose":
        return (F.lower(lang) == F.lit("en")) & ~title.contains("Main_Page") & no_special
    raise ValueError(f"unknown match {match!r}")


def content_pages(df: DataFrame, match: str = "exact") -> DataFrame:
    return df.where(content_filter(match))


def file_hour(file_name: str = "file_name") -> Column:
    """``yyyyMMdd-HH`` from a ``pagecounts-yyyyMMdd-HHmmss`` file name; null for other names."""
    name = F.col(file_name)
    return F.when(name.startswith(FILE_PREFIX), F.substring(name, len(FILE_PREFIX) + 1, 11))


def peak_views(df: DataFrame) -> DataFrame:
    """(hour, views): the highest view count per hour."""
    return df.groupBy("hour").agg(F.max("views").alias("views"))


def top_page(df: DataFrame) -> DataFrame:
    """(hour, views, title): one winner per hour; a tie goes to the greatest title.

    ``max(struct(views, title))`` is an ordinary partial aggregate, so the
    winner is exact and skew-safe (``max_by`` would break ties arbitrarily).
    """
    best = df.groupBy("hour").agg(F.max(F.struct("views", "title")).alias("best"))
    return best.select("hour", F.col("best.views").alias("views"), F.col("best.title").alias("title"))


def top_pages_with_ties(df: DataFrame, hour: Column | None = None) -> DataFrame:
    """(hour, title, views): every page at its hour's maximum, distinct, sorted by hour and title."""
    rows = df.select((hour if hour is not None else F.col("hour")).alias("hour"), "title", "views")
    best = keep_group_max(rows, ["hour"], "views")
    return best.dropDuplicates(["hour", "title", "views"]).orderBy("hour", "title")


def views_by_language_hour(df: DataFrame) -> DataFrame:
    """(hour, lang, views, bytes, titles) over every row."""
    return df.groupBy("hour", "lang").agg(
        F.sum("views").alias("views"),
        F.sum("size").alias("bytes"),
        F.countDistinct("title").alias("titles"),
    )


def daily_top_titles(df: DataFrame, k: int = 10) -> DataFrame:
    """(day, title, views, rank) for the top ``k`` titles of each day, ties kept."""
    daily = df.groupBy(F.substring("hour", 1, 8).alias("day"), "title").agg(F.sum("views").alias("views"))
    return top_ranked(daily, ["day"], "views", k).select(
        "day", "title", "views", F.col("rank").cast("int").alias("rank")
    )


def hour_mismatches(df: DataFrame) -> DataFrame:
    """Rows whose first-field hour differs from the hour in their file name."""
    with_hour = df.withColumn("file_hour", file_hour())
    return with_hour.where(F.col("file_hour").isNull() | ~F.col("hour").eqNullSafe(F.col("file_hour")))


def approx_titles_per_hour(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """(hour, titles): HyperLogLog++ estimate of distinct (lang, title) pairs per hour."""
    return df.groupBy("hour").agg(
        F.approx_count_distinct(F.struct("lang", "title"), rsd).cast("double").alias("titles")
    )


def approx_views_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(lang, n, p50, p95): exact row counts and approximate view quantiles per language."""
    q = F.percentile_approx("views", [0.5, 0.95], accuracy)
    return df.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "lang", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def hourly_views(df: DataFrame) -> DataFrame:
    """(hour, views, rows) over English content pages (exact filter); runs on a table or a stream."""
    return content_pages(df, "exact").groupBy("hour").agg(
        F.sum("views").cast("bigint").alias("views"), F.count(F.lit(1)).alias("rows")
    )


def language_share(df: DataFrame) -> DataFrame:
    """(hour, lang, views, share): each language's views and share of all views in its hour.

    The hour totals come from the per-(hour, lang) aggregate, so the window
    runs over one row per language of an hour, never over the page rows.
    """
    from pyspark.sql import Window

    per_lang = df.groupBy("hour", "lang").agg(F.sum("views").alias("views"))
    total = F.sum("views").over(Window.partitionBy("hour"))
    return per_lang.select("hour", "lang", "views", F.try_divide(F.col("views"), total).cast("double").alias("share"))


def title_trend_by_day(df: DataFrame) -> DataFrame:
    """(day, title, views, change): daily views per title and the change from the title's previous day.

    ``change`` compares with the calendar day before; it is null when the
    title had no views that day or the day is not a date.  The previous day comes from joining the
    daily totals with themselves shifted by one day on (day, title), after
    aggregation, so a busy title is one row per day, not its page-count rows.
    """
    daily = df.groupBy(F.substring("hour", 1, 8).alias("day"), "title").agg(F.sum("views").alias("views"))
    as_date = F.try_to_date(F.col("day"), "yyyyMMdd")
    yesterday = daily.select(
        F.date_format(F.date_add(as_date, 1), "yyyyMMdd").alias("day"), "title", F.col("views").alias("before")
    )
    return daily.join(yesterday, ["day", "title"], "left").select(
        "day", "title", "views", (F.col("views") - F.col("before")).alias("change")
    )
