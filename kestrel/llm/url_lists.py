"""Dated domain lists: which list entries applied to a page when it was fetched.

Lists of unwanted domains change: an entry is added on one day and removed on
another.  The dated changes become validity intervals, and every capture is
judged by the entries active on its own day.  An entry covers its domain and
all subdomains.

Captures are first reduced to distinct (host, day) pairs, so a host with very
many pages meets the lists once a day, not once a page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hosts are at most this long; anything longer is not a host.
MAX_HOST_LENGTH = 253


def url_host(url: Column) -> Column:
    """Lower-case host of an http(s) URL without user, port or trailing dot; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?i:https?)://(?:[^/?#@]*@)?([^/?#:@\s]+)", 1))
    host = F.regexp_replace(host, r"\.+$", "")
    return F.when((host != "") & (F.length(host) <= MAX_HOST_LENGTH), host)


def covering_domains(host: Column) -> Column:
    """The host and every parent domain: ``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(domain, category, valid_from, valid_until) from changes (domain, category, changed_on, listed).

    ``listed`` is true for an addition and false for a removal; if both fall on
    one day, the removal counts.  ``valid_until`` is the first day without the
    entry, or null while it is open.  Changes with a null are ignored.
    """
    daily = (
        changes.select(F.lower("domain").alias("domain"), "category", "changed_on", "listed")
        .dropna()
        .groupBy("domain", "category", "changed_on")
        .agg(F.min("listed").alias("listed"))
    )
    in_order = Window.partitionBy("domain", "category").orderBy("changed_on")
    turns = daily.withColumn("before", F.lag("listed", 1, False).over(in_order)).where("listed <> before")
    return (
        turns.withColumn("valid_until", F.lead("changed_on").over(in_order))
        .where("listed")
        .select("domain", "category", F.col("changed_on").alias("valid_from"), "valid_until")
    )


def judge_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_on: str = "fetched_on") -> DataFrame:
    """Add ``host``, ``blocked`` and ``entries``: the list entries active for the capture's host on its day.

    ``entries`` is sorted by domain and category and empty for a capture that
    no entry covers, that has no valid host, or whose day is null.  Columns of
    ``captures`` with these names are replaced; repeated rows are kept.
    """
    added = ("host", "blocked", "entries")
    kept = [c for c in captures.columns if c not in added]
    hosts = captures.withColumn("host", url_host(F.col(f"`{url}`"))).select(*[f"`{c}`" for c in kept], "host")
    days = hosts.select("host", F.col(f"`{fetched_on}`").alias("day")).dropna().distinct()
    intervals = validity_intervals(changes)
    active = (
        days.withColumn("domain", F.explode(covering_domains(F.col("host"))))
        .join(intervals, "domain")
        .where("day >= valid_from and (valid_until is null or day < valid_until)")
        .groupBy(F.col("host").alias("__host"), F.col("day").alias("__day"))
        .agg(F.array_sort(F.collect_list(F.struct("domain", "category", "valid_from"))).alias("entries"))
    )
    none = F.array().cast(active.schema["entries"].dataType)
    return hosts.join(
        active, (hosts["host"] == active["__host"]) & (hosts[fetched_on] == active["__day"]), "left"
    ).select(
        *[hosts[f"`{c}`"] for c in kept], "host", F.col("entries").isNotNull().alias("blocked"), F.coalesce("entries", none).alias("entries")
    )
