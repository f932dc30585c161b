"""Queries over ``access_log`` (raw Common Log Format lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.functions.logs import LOG_LINE
from kestrel.operators import logs as ops
from kestrel.session import scratch_path
from kestrel.sources.files import write_lines
from kestrel.sources.tables import load_table, read_table
from pyspark.sql import functions as F

_MATCH = f"regexp_matches(value, '{LOG_LINE}')"
_PARSED = f"""
WITH parsed AS (
    SELECT regexp_extract(value, '{LOG_LINE}', 1) AS host,
           try_strptime(regexp_extract(value, '{LOG_LINE}', 2), '%d/%b/%Y:%H:%M:%S') AS datetime,
           regexp_extract(value, '{LOG_LINE}', 5) AS path,
           TRY_CAST(regexp_extract(value, '{LOG_LINE}', 7) AS BIGINT) AS bytes
    FROM access_log WHERE {_MATCH}
)
"""

HOST_TRAFFIC_SQL = _PARSED + """
SELECT host, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes FROM parsed GROUP BY host
"""

LOG_CORRELATION_SQL = _PARSED + """,
hosts AS (SELECT host, count(*)::DOUBLE AS x, sum(bytes)::DOUBLE AS y FROM parsed GROUP BY host),
stats AS (
    SELECT count(*)::BIGINT AS n, covar_pop(x, y) AS c, stddev_pop(x) AS sx, stddev_pop(y) AS sy FROM hosts
)
SELECT n, CASE WHEN sx > 0 AND sy > 0 THEN c / (sx * sy) END AS r,
       CASE WHEN sx > 0 AND sy > 0 THEN (c / (sx * sy)) ^ 2 END AS r2
FROM stats
"""

TOTAL_BYTES_SQL = _PARSED + """
SELECT sum(bytes)::BIGINT AS bytes FROM parsed
"""

HOURLY_REQUESTS_SQL = _PARSED + """
SELECT date_trunc('hour', datetime) AS hour, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes,
       count(DISTINCT host)::BIGINT AS hosts
FROM parsed GROUP BY 1
"""

TOP_PATHS_PER_DAY_SQL = _PARSED + """,
daily AS (SELECT CAST(datetime AS DATE) AS day, path, count(*)::BIGINT AS requests FROM parsed GROUP BY 1, 2)
SELECT day, path, requests, rank FROM (
    SELECT day, path, requests, rank() OVER (PARTITION BY day ORDER BY requests DESC)::INTEGER AS rank FROM daily
) WHERE rank <= 10
"""

PATH_TRANSITIONS_SQL = _PARSED + """,
steps AS (
    SELECT host, path AS from_path, lead(path) OVER w AS to_path, lead(datetime) OVER w - datetime AS gap
    FROM parsed WHERE datetime IS NOT NULL WINDOW w AS (PARTITION BY host ORDER BY datetime, path)
)
SELECT from_path, to_path, count(*)::BIGINT AS transitions, count(DISTINCT host)::BIGINT AS hosts
FROM steps WHERE gap <= INTERVAL 30 MINUTE GROUP BY 1, 2
"""

HOST_SESSIONS_SQL = _PARSED + """,
timed AS (
    SELECT host, datetime, bytes,
           CASE WHEN lag(datetime) OVER w IS NULL
                  OR datetime - lag(datetime) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
    FROM parsed WHERE datetime IS NOT NULL
    WINDOW w AS (PARTITION BY host ORDER BY datetime)
),
numbered AS (
    SELECT *, sum(new) OVER (PARTITION BY host ORDER BY datetime ROWS UNBOUNDED PRECEDING) AS session FROM timed
)
SELECT host, min(datetime) AS session_start, max(datetime) AS session_end, count(*)::BIGINT AS requests,
       sum(bytes)::BIGINT AS bytes
FROM numbered GROUP BY host, session
"""

PATH_REQUESTS_BY_STATUS_SQL = f"""
SELECT regexp_extract(value, '{LOG_LINE}', 5) AS path,
       substr(regexp_extract(value, '{LOG_LINE}', 6), 1, 1) || 'xx' AS status_class,
       count(*)::BIGINT AS requests,
       sum(TRY_CAST(regexp_extract(value, '{LOG_LINE}', 7) AS BIGINT))::BIGINT AS bytes
FROM access_log WHERE {_MATCH}
GROUP BY 1, 2
"""

MALFORMED_LOG_LINES_SQL = f"""
SELECT value FROM access_log WHERE value IS NULL OR NOT {_MATCH}
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "access_log", ["value"])


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_access_log(_lines(spark, tables_dir))


def log_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation across hosts of request count and bytes served."""
    return ops.traffic_correlation(ops.host_traffic(_requests(spark, tables_dir)))


def host_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per host."""
    return ops.host_traffic(_requests(spark, tables_dir))


def total_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total bytes over every parsed request."""
    return ops.total_bytes(_requests(spark, tables_dir))


def hourly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, bytes and distinct hosts per wall-clock hour."""
    return ops.hourly_requests(_requests(spark, tables_dir))


def top_paths_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested paths of each day, ties kept."""
    return ops.top_paths_per_day(_requests(spark, tables_dir))


def malformed_log_lines(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Lines that do not match the log grammar; written unchanged to a quarantine folder."""
    rejected = ops.malformed_lines(_lines(spark, tables_dir))
    if output:
        write_lines(rejected, output, F.col("value"))
    return rejected


def approx_distinct_hosts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct hosts per day."""
    return ops.approx_hosts_per_day(_requests(spark, tables_dir))


def load_logs_job(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    truncate: bool = False,
    replace_quotes: bool = False,
) -> DataFrame:
    """Parsed requests with a unique id each, stored keyed by (host, id).

    The rows are appended to the table ``target`` (or replace it when
    ``truncate`` is set; only the named target is touched), without a target to a
    fresh one in the shared checkpoint folder.  With ``replace_quotes``
    apostrophes in paths become ``_``.  Returns the stored table.
    """
    if target is None and not options:
        target = scratch_path(spark, "stored-logs")
    ops.store_logs(_lines(spark, tables_dir), target, fmt, options, truncate, replace_quotes=replace_quotes)
    return read_table(spark, target, fmt, options)


def stored_log_correlation_job(spark: SparkSession, tables_dir: str, table: str | None = None,
                               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Correlation of per-host requests and bytes, read back from the stored log table.

    Without ``table`` the log is first loaded into a fresh table in the
    shared checkpoint folder.
    """
    if table is None and not options:
        table = scratch_path(spark, "stored-logs")
        load_logs_job(spark, tables_dir, table, fmt)
    stored = read_table(spark, table, fmt, options)
    return ops.traffic_correlation(ops.host_traffic(stored))


def host_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each host's requests split into sessions at gaps longer than ``gap_minutes``."""
    return ops.host_sessions(_requests(spark, tables_dir), gap_minutes)


def path_requests_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per path and HTTP status class."""
    return ops.path_status(_lines(spark, tables_dir))


def path_transitions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """How often visitors go from one path straight to another, and how many of them do."""
    return ops.path_transitions(_requests(spark, tables_dir), gap_minutes)
