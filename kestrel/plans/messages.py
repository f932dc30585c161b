"""Batch queries over the ``xy_messages`` and ``call_messages`` topics as stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.functions.messages import DECIMAL_NUMBER
from kestrel.operators import messages as ops
from kestrel.sources.tables import load_table

_NUM = DECIMAL_NUMBER.strip("^$")

_POINTS = f"""
WITH fields AS (
    SELECT "partition", "offset", string_split(decode(value), ' ') AS p FROM xy_messages
),
points AS (
    SELECT "partition", "offset", TRY_CAST(p[1] AS DOUBLE) AS x, TRY_CAST(p[2] AS DOUBLE) AS y
    FROM fields
    WHERE len(p) >= 2 AND regexp_full_match(p[1], '{_NUM}') AND regexp_full_match(p[2], '{_NUM}')
      AND isfinite(TRY_CAST(p[1] AS DOUBLE)) AND isfinite(TRY_CAST(p[2] AS DOUBLE))
)
"""

STREAM_POINTS_SQL = _POINTS + """
SELECT "partition", "offset", x, y FROM points
"""

REGRESSION_SQL = _POINTS + """,
sums AS (
    SELECT coalesce(sum(x), 0) AS sumx, coalesce(sum(y), 0) AS sumy, coalesce(sum(x * y), 0) AS sumxy,
           coalesce(sum(x * x), 0) AS sumx2, count(*)::BIGINT AS n, min(x) AS minx, max(x) AS maxx
    FROM points
),
line AS (
    SELECT *, CASE WHEN n > 0 AND minx < maxx
                   THEN (sumxy - sumx * sumy / n) / (sumx2 - sumx * sumx / n) END AS slope
    FROM sums
)
SELECT sumx, sumy, sumxy, sumx2, n, slope, (sumy - slope * sumx) / n AS intercept FROM line
"""

_RECORDS = """
WITH lines AS (
    SELECT unnest(string_split(decode(value), chr(10))) AS line FROM call_messages
),
fields AS (SELECT string_split(line, ', ') AS p FROM lines WHERE line <> ''),
records AS (
    SELECT p[1] AS customer_id,
           try_strptime(p[2], '%Y%m%d %H%M%S') AS "start",
           try_strptime(p[3], '%Y%m%d %H%M%S') AS "end",
           p[4] AS origin, p[5] AS destination, p[6] AS caller, p[7] AS receiver,
           TRY_CAST(p[8] AS INTEGER) AS flag_1, TRY_CAST(p[9] AS INTEGER) AS flag_2
    FROM fields
    WHERE len(p) = 9
      AND regexp_full_match(p[2], '[0-9]{8} [0-9]{6}') AND regexp_full_match(p[3], '[0-9]{8} [0-9]{6}')
      AND regexp_full_match(p[8], '[+-]?[0-9]+') AND regexp_full_match(p[9], '[+-]?[0-9]+')
),
valid AS (
    SELECT * FROM records
    WHERE "start" IS NOT NULL AND "end" IS NOT NULL AND flag_1 IS NOT NULL AND flag_2 IS NOT NULL
)
"""

_ONCE = _RECORDS.replace("FROM call_messages", 'FROM (SELECT DISTINCT ON (topic, "partition", "offset") value FROM call_messages)')

PEAK_CONCURRENT_CALLS_SQL = _ONCE + """,
events AS (
    SELECT origin, "start" AS time, 1 AS change FROM valid WHERE "end" > "start"
    UNION ALL SELECT origin, "end", -1 FROM valid WHERE "end" > "start"
),
changes AS (SELECT origin, time, sum(change) AS change FROM events GROUP BY 1, 2),
running AS (SELECT origin, time, sum(change) OVER (PARTITION BY origin ORDER BY time) AS calls FROM changes),
peaks AS (SELECT DISTINCT ON (origin) origin, calls::BIGINT AS peak_calls, time AS peak_start FROM running ORDER BY origin, calls DESC, time)
SELECT origin, (SELECT min(CellTower_Id) FROM cell_towers WHERE nodeId = origin) AS CellTower_Id, peak_calls, peak_start FROM peaks
"""

CALL_ARCHIVE_SQL = _ONCE + """,
towers AS (SELECT nodeId, min(CellTower_Id) AS id FROM cell_towers GROUP BY 1)
SELECT CAST("start" AS DATE) AS day, customer_id, "start", (epoch("end") - epoch("start"))::BIGINT AS seconds,
       o.id AS origin_tower, d.id AS destination_tower, caller, receiver
FROM valid LEFT JOIN towers o ON o.nodeId = origin LEFT JOIN towers d ON d.nodeId = destination
"""

CALL_RECORDS_SQL = _RECORDS + """
SELECT * FROM valid
"""

CALLS_PER_ORIGIN_TOWER_SQL = _RECORDS + """
SELECT t.CellTower_Id, count(*)::BIGINT AS calls, count(DISTINCT v.customer_id)::BIGINT AS customers
FROM valid v LEFT JOIN cell_towers t ON v.origin = t.nodeId
GROUP BY t.CellTower_Id
"""

CALL_PAIR_COUNTS_SQL = _RECORDS + """,
pairs AS (SELECT DISTINCT caller, reciever AS receiver FROM call_pairs)
SELECT v.caller, v.receiver, count(*)::BIGINT AS calls,
       bool_or(p.caller IS NOT NULL) AS listed
FROM valid v LEFT JOIN pairs p ON v.caller = p.caller AND v.receiver = p.receiver
GROUP BY v.caller, v.receiver
"""

CALL_SECONDS_PER_CUSTOMER_SQL = _RECORDS + """
SELECT customer_id, count(*)::BIGINT AS calls,
       sum(epoch("end") - epoch("start"))::BIGINT AS seconds
FROM valid GROUP BY customer_id
"""

CUSTOMER_CALL_PARTNERS_SQL = _RECORDS + """
SELECT customer_id, count(*)::BIGINT AS calls, count(DISTINCT receiver)::BIGINT AS receivers,
       sum(epoch("end") - epoch("start"))::BIGINT AS seconds
FROM valid GROUP BY customer_id
"""

CALLS_PER_HOUR_SQL = _RECORDS + """
SELECT date_trunc('hour', "start") AS window_start, count(*)::BIGINT AS calls FROM valid GROUP BY 1
"""


TOWER_PAIR_CALLS_SQL = _RECORDS + """
SELECT o.CellTower_Id AS origin_tower, d.CellTower_Id AS destination_tower, count(*)::BIGINT AS calls,
       sum(epoch(v."end") - epoch(v."start"))::BIGINT AS seconds
FROM valid v
LEFT JOIN cell_towers o ON v.origin = o.nodeId
LEFT JOIN cell_towers d ON v.destination = d.nodeId
GROUP BY 1, 2
"""


def _xy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "xy_messages", ["partition", "offset", "value"])


def _calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "call_messages", ["partition", "offset", "value"])


def batch_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The least-squares line through every stored ``x y`` message."""
    return ops.batch_regression(_xy(spark, tables_dir))


def call_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed call records from every stored call-record message."""
    return ops.call_records(_calls(spark, tables_dir))


def calls_per_origin_tower(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and distinct customers per originating cell tower (unknown origins under null)."""
    towers = load_table(spark, tables_dir, "cell_towers")
    return ops.calls_per_origin_tower(call_records(spark, tables_dir), towers)


def call_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per (caller, receiver), flagged when the pair is registered."""
    pairs = load_table(spark, tables_dir, "call_pairs")
    return ops.call_pair_counts(call_records(spark, tables_dir), pairs)


def approx_distinct_callers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct callers per calendar day of call start."""
    return ops.approx_callers_per_day(call_records(spark, tables_dir))


def tower_pair_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and call seconds between origin and destination cell towers (unknown ends under null)."""
    towers = load_table(spark, tables_dir, "cell_towers")
    return ops.tower_pair_calls(call_records(spark, tables_dir), towers)


def customer_call_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: calls, distinct receivers called and total call seconds."""
    return ops.customer_call_partners(call_records(spark, tables_dir))


def peak_concurrent_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most calls in progress at once for each call origin, and when that was first reached."""
    messages = load_table(spark, tables_dir, "call_messages", ["topic", "partition", "offset", "value"])
    return ops.peak_concurrent_calls(messages, load_table(spark, tables_dir, "cell_towers"))
