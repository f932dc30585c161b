"""Web-server access logs: parsing, traffic statistics and the keyed log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.logs import hour_start, is_log_line, parsed_log_columns
from kestrel.operators.relational import top_ranked
from kestrel.session import checkpointed


def parse_access_log(lines: DataFrame, text: str = "value", replace_quotes: bool = False) -> DataFrame:
    """(host, datetime, path, bytes) for every line matching the log grammar.

    Lines with ``-`` for bytes, no protocol, junk or empty lines are dropped.
    The zone offset is ignored: ``datetime`` is the wall-clock time.  With
    ``replace_quotes`` an apostrophe in the path becomes ``_``.
    """
    line = F.col(text)
    cols = parsed_log_columns(line)
    if replace_quotes:
        cols["path"] = F.translate(cols["path"], "'", "_")
    return lines.where(is_log_line(line)).select(*[c.alias(n) for n, c in cols.items()])


def path_status(lines: DataFrame, text: str = "value") -> DataFrame:
    """(path, status_class, requests, bytes): matching requests per path and status class (``2xx``, ``4xx``...)."""
    from kestrel.functions.logs import log_field

    line = F.col(text)
    requests = lines.where(is_log_line(line)).select(
        log_field(line, 5).alias("path"),
        F.concat(F.substring(log_field(line, 6), 1, 1), F.lit("xx")).alias("status_class"),
        log_field(line, 7).try_cast("bigint").alias("bytes"),
    )
    return requests.groupBy("path", "status_class").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("bytes")
    )


def malformed_lines(lines: DataFrame, text: str = "value") -> DataFrame:
    """Every line that does not match the grammar, unchanged."""
    return lines.where(~is_log_line(F.col(text))).select(text)


def host_traffic(logs: DataFrame) -> DataFrame:
    """(host, requests, bytes) per host."""
    return logs.groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("bytes")
    )


def traffic_correlation(traffic: DataFrame, x: str = "requests", y: str = "bytes") -> DataFrame:
    """(n, r, r2): Pearson correlation across hosts from population moments.

    Null when either standard deviation is zero or there are no hosts.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    stats = traffic.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(xs, ys).alias("cov"),
        F.stddev_pop(xs).alias("sx"),
        F.stddev_pop(ys).alias("sy"),
    )
    r = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("cov") / (F.col("sx") * F.col("sy")))
    return stats.select("n", r.alias("r")).select("n", "r", (F.col("r") * F.col("r")).alias("r2"))


def total_bytes(logs: DataFrame) -> DataFrame:
    """(bytes): the sum over all requests; null when there are none."""
    return logs.agg(F.sum("bytes").cast("bigint").alias("bytes"))


def hourly_requests(logs: DataFrame) -> DataFrame:
    """(hour, requests, bytes, hosts) per wall-clock hour."""
    return logs.groupBy(hour_start(F.col("datetime")).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.countDistinct("host").alias("hosts"),
    )


def top_paths_per_day(logs: DataFrame, k: int = 10) -> DataFrame:
    """(day, path, requests, rank) for the ``k`` most requested paths of each day, ties kept."""
    daily = logs.groupBy(F.to_date("datetime").alias("day"), "path").agg(F.count(F.lit(1)).alias("requests"))
    return top_ranked(daily, ["day"], "requests", k).select(
        "day", "path", "requests", F.col("rank").cast("int").alias("rank")
    )


def approx_hosts_per_day(logs: DataFrame, rsd: float = 0.02) -> DataFrame:
    """(day, hosts): HyperLogLog++ estimate of distinct hosts per day."""
    return logs.groupBy(F.to_date("datetime").alias("day")).agg(
        F.approx_count_distinct("host", rsd).cast("double").alias("hosts")
    )


def with_request_ids(logs: DataFrame) -> DataFrame:
    """(id, host, datetime, path, bytes): a random canonical UUID per request.

    Identical requests stay separate rows with separate ids.
    """
    return logs.select(F.expr("uuid()").alias("id"), "host", "datetime", "path", "bytes")


def keyed_layout(logs: DataFrame) -> DataFrame:
    """Lay rows out for a table keyed by (host, id): each file sorted by host and id.

    There is deliberately no shuffle.  The ids are random, so a shuffle on
    them would be indeterminate: a map task re-run after a lost executor
    would draw new ids and route rows differently from its first attempt.
    Sorting inside each write task keeps every attempt self-contained, a hot
    host never lands in a single task, and the per-file order still lets
    readers skip row groups by host.  Rebalance uneven input (such as one
    large gzip file) when reading it.
    """
    return logs.sortWithinPartitions("host", "id")


def store_logs(
    lines: DataFrame,
    target: str | None,
    fmt: str = "parquet",
    options: dict | None = None,
    truncate: bool = False,
    text: str = "value",
    replace_quotes: bool = False,
) -> None:
    """Parse log lines, give each request a unique id and write them to a table keyed by (host, id).

    Rows are appended by default; ``truncate`` replaces the contents of the
    named target only.  With ``replace_quotes`` an apostrophe in a path becomes ``_``.
    """
    from kestrel.sources.tables import write_table

    rows = with_request_ids(parse_access_log(lines, text, replace_quotes))
    write_table(keyed_layout(rows), target, fmt, options, mode="overwrite" if truncate else "append")


def host_sessions(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(host, session_start, session_end, requests, bytes): each host's requests split into
    sessions wherever more than ``gap_minutes`` pass between consecutive requests.

    Sessions are found in two levels so that a busy host is never sorted
    whole in one task: first inside each (host, day), in parallel, giving
    per-day session pieces; then the pieces (far fewer than requests) are
    ordered per host and a piece joins the previous one when the gap
    between them is short enough.  Requests with no valid time are left out.
    """
    gap = F.lit(gap_minutes * 60)
    rows = logs.where(F.col("datetime").isNotNull()).select(
        "host", "datetime", "bytes", F.to_date("datetime").alias("day")
    )
    in_day = Window.partitionBy("host", "day").orderBy("datetime")
    prev = F.lag("datetime").over(in_day)
    starts = rows.withColumn(
        "new", F.when(prev.isNull() | (F.timestamp_diff("SECOND", prev, F.col("datetime")) > gap), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "piece", F.sum("new").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    pieces = numbered.groupBy("host", "day", "piece").agg(
        F.min("datetime").alias("start"),
        F.max("datetime").alias("end"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").alias("bytes"),
    )
    by_host = Window.partitionBy("host").orderBy("start")
    prev_end = F.lag("end").over(by_host)
    stitched = pieces.withColumn(
        "new", F.when(prev_end.isNull() | (F.timestamp_diff("SECOND", prev_end, F.col("start")) > gap), 1).otherwise(0)
    ).withColumn("session", F.sum("new").over(by_host.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return stitched.groupBy("host", "session").agg(
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    ).drop("session")


def path_transitions(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(from_path, to_path, transitions, hosts): how often a host asked for one path right after another.

    A host's requests are ordered by time, and within a second by path; one
    follows another if at most ``gap_minutes`` lie between them.  Requests with no
    valid time are left out.

    Time is cut into blocks as long as the gap, and each (host, block) is ordered
    by itself, so a busy host is spread over many tasks.  What follows the last
    request of a block is the first one of the next block, or nothing.  Equal
    requests are counted before they are ordered.
    """
    seconds = gap_minutes * 60
    epoch = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("datetime"))
    requests = logs.where("datetime is not null").groupBy("host", epoch.alias("second"), "path").agg(F.count(F.lit(1)).alias("n"))
    requests = checkpointed(requests.withColumn("block", F.floor(F.col("second") / seconds)))
    firsts = requests.groupBy("host", (F.col("block") - 1).alias("block")).agg(F.min(F.struct("second", "path")).alias("later"))
    in_order = Window.partitionBy("host", "block").orderBy("second", "path")
    placed = requests.withColumn("next", F.lead(F.struct("second", "path")).over(in_order))
    at_end = placed.where("next is null").drop("next").join(firsts, ["host", "block"]).withColumnRenamed("later", "next")
    followed = placed.where("next is not null").unionByName(at_end).where(F.col("next.second") - F.col("second") <= seconds)
    again = requests.where("n > 1").select("host", F.col("path").alias("from_path"), F.col("path").alias("to_path"), (F.col("n") - 1).alias("n"))
    steps = followed.select("host", F.col("path").alias("from_path"), F.col("next.path").alias("to_path"), F.lit(1).cast("long").alias("n"))
    by_host = steps.unionByName(again).groupBy("from_path", "to_path", "host").agg(F.sum("n").alias("n"))
    return by_host.groupBy("from_path", "to_path").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("hosts"))
