"""Queries over ``weather_obs`` (daily observations) and ``daily_tmax`` (daily maxima)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import weather as ops
from kestrel.operators.relational import distinct_rows
from kestrel.sources.files import write_json
from kestrel.sources.tables import load_table

WEATHER_ETL_SQL = """
SELECT station, date, value / 10.0::DOUBLE AS tmax FROM weather_obs
WHERE qflag IS NULL AND starts_with(station, 'CA') AND observation = 'TMAX'
"""

_PAIRS = """
WITH d AS (SELECT DISTINCT * FROM weather_obs WHERE qflag IS NULL),
pairs AS (
    SELECT hi.date, hi.station, hi.value - lo.value AS diff
    FROM d hi JOIN d lo ON hi.station = lo.station AND hi.date = lo.date
    WHERE hi.observation = 'TMAX' AND lo.observation = 'TMIN'
)
"""

DAILY_TEMPERATURE_RANGE_SQL = _PAIRS + """
SELECT date, station, diff / 10.0::DOUBLE AS range FROM pairs
"""

WIDEST_RANGE_SQL = _PAIRS + """,
widest AS (SELECT date, max(diff) AS diff FROM pairs GROUP BY date)
SELECT pairs.date, pairs.station, pairs.diff / 10.0::DOUBLE AS range
FROM pairs JOIN widest ON pairs.date = widest.date AND pairs.diff = widest.diff
ORDER BY pairs.date
"""

STATION_YEARLY_RANGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM weather_obs WHERE qflag IS NULL),
hi AS (SELECT station, date, max(value) AS hi FROM d WHERE observation = 'TMAX' GROUP BY station, date),
lo AS (SELECT station, date, min(value) AS lo FROM d WHERE observation = 'TMIN' GROUP BY station, date),
days AS (SELECT hi.station, substr(hi.date, 1, 4) AS year, hi - lo AS diff FROM hi JOIN lo USING (station, date))
SELECT station, year, max(diff) / 10.0::DOUBLE AS range,
       count(*) FILTER (WHERE diff = max_diff)::BIGINT AS days
FROM (SELECT *, max(diff) OVER (PARTITION BY station, year) AS max_diff FROM days)
GROUP BY station, year
"""

STATION_WEEK_ANOMALY_SQL = """
WITH days AS (
    SELECT station, isoyear(date)::INTEGER AS year, weekofyear(date)::INTEGER AS week, tmax::DOUBLE AS t
    FROM daily_tmax WHERE tmax IS NOT NULL
),
weekly AS (SELECT station, year, week, avg(t) AS mean_tmax FROM days GROUP BY 1, 2, 3),
usual AS (SELECT station, week, avg(t) AS usual FROM days GROUP BY 1, 2)
SELECT w.station, w.year, w.week, w.mean_tmax, w.mean_tmax - u.usual AS anomaly
FROM weekly w JOIN usual u ON w.station = u.station AND w.week = u.week
"""

STATION_DRY_SPELLS_SQL = """
WITH d AS (
    SELECT DISTINCT * FROM weather_obs WHERE observation = 'PRCP' AND qflag IS NULL AND value IS NOT NULL
),
dry AS (
    SELECT station, strptime(date, '%Y%m%d')::DATE AS day FROM d GROUP BY station, date HAVING max(value) = 0
),
islands AS (
    SELECT station, day, day - CAST(row_number() OVER (PARTITION BY station ORDER BY day) AS INTEGER) AS grp
    FROM dry
),
runs AS (SELECT station, min(day) AS start, count(*) AS days FROM islands GROUP BY station, grp),
best AS (SELECT station, max(days) AS days FROM runs GROUP BY station)
SELECT r.station, r.days::BIGINT AS longest_spell, min(r.start) AS spell_start
FROM runs r JOIN best b ON r.station = b.station AND r.days = b.days
GROUP BY r.station, r.days
"""

STATION_MONTHLY_TMAX_SQL = """
WITH d AS (SELECT DISTINCT * FROM weather_obs WHERE observation = 'TMAX' AND qflag IS NULL AND value IS NOT NULL)
SELECT station, substr(date, 1, 6) AS month, count(*)::BIGINT AS readings,
       count(DISTINCT date)::BIGINT AS days,
       avg(value / 10.0::DOUBLE) AS avg_tmax, min(value / 10.0::DOUBLE) AS min_tmax,
       max(value / 10.0::DOUBLE) AS max_tmax
FROM d GROUP BY 1, 2
"""

DISTINCT_OBSERVATIONS_SQL = """
SELECT DISTINCT * FROM weather_obs
"""

PREVIOUS_DAY_FEATURES_SQL = """
SELECT t.station, t.date, t.latitude, t.longitude, t.elevation, dayofyear(t.date)::INTEGER AS day,
       t.tmax, y.tmax AS yesterday_tmax
FROM daily_tmax t JOIN daily_tmax y ON t.station = y.station AND y.date = t.date - 1
"""

STEPS_TO_THRESHOLD_SQL = """
WITH d AS (SELECT DISTINCT * FROM daily_tmax),
running AS (
    SELECT station,
           row_number() OVER w AS position,
           sum(coalesce(tmax::DOUBLE, 0.0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
    FROM d
    WINDOW w AS (PARTITION BY station ORDER BY date, coalesce(tmax::DOUBLE, 0.0))
)
SELECT station, min(CASE WHEN total >= 1000.0 THEN position END)::BIGINT AS steps
FROM running GROUP BY station
"""

_OBS_COLUMNS = ["station", "date", "observation", "value", "mflag", "qflag", "sflag", "obstime"]


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "weather_obs", _OBS_COLUMNS)


def _tmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "daily_tmax")


def weather_etl_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Unflagged Canadian TMAX readings in degrees; writes gzipped JSON lines to ``output``."""
    result = ops.clean_observations(_obs(spark, tables_dir))
    if output:
        write_json(result, output, compression="gzip")
    return result


def widest_range_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Stations at each date's greatest temperature range; writes JSON sorted by date."""
    result = ops.widest_range(_obs(spark, tables_dir))
    if output:
        write_json(result, output)
    return result


def widest_range_sql_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The widest-range query as SQL text over a bound view."""
    result = ops.widest_range_sql(_obs(spark, tables_dir))
    if output:
        write_json(result, output)
    return result


def daily_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature range of every paired TMAX and TMIN reading."""
    return ops.daily_range(_obs(spark, tables_dir))


def station_monthly_tmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly statistics of unflagged daily maxima per station."""
    return ops.monthly_tmax(_obs(spark, tables_dir))


def distinct_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows with whole-row duplicates removed."""
    return distinct_rows(_obs(spark, tables_dir))


def previous_day_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily maxima with the same station's value one calendar day earlier."""
    return ops.previous_day_features(_tmax(spark, tables_dir))


def approx_median_tmax_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median daily maximum per station."""
    return ops.approx_median_tmax(_tmax(spark, tables_dir))


def steps_to_threshold(spark: SparkSession, tables_dir: str, threshold: float = 1000.0) -> DataFrame:
    """Days until each station's running sum of daily maxima reaches ``threshold``."""
    return ops.steps_to_threshold(_tmax(spark, tables_dir), threshold=threshold)


def station_yearly_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's widest daily temperature range per year and the days that reached it."""
    return ops.yearly_widest_range(_obs(spark, tables_dir))


def station_week_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's weekly mean daily maximum and its difference from the usual value for that week."""
    return ops.week_anomaly(_tmax(spark, tables_dir))


def station_dry_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's longest run of consecutive dry days and when it started."""
    return ops.dry_spells(_obs(spark, tables_dir))
