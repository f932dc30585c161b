"""Daily weather observations: cleaning, ranges, monthly statistics and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.relational import keep_group_max


def clean_observations(obs: DataFrame, prefix: str = "CA", element: str = "TMAX") -> DataFrame:
    """(station, date, tmax): unflagged readings of one element at stations with a prefix; tmax in degrees."""
    kept = obs.where(
        F.col("qflag").isNull() & F.col("station").startswith(prefix) & (F.col("observation") == F.lit(element))
    )
    return kept.select("station", "date", (F.col("value") / F.lit(10.0)).alias("tmax"))


def _unflagged_distinct(obs: DataFrame, elements: list[str]) -> DataFrame:
    # Filtering first is equivalent to deduplicating first: both depend only on row values.
    kept = obs.where(F.col("qflag").isNull() & F.col("observation").isin(elements))
    return kept.dropDuplicates()


def daily_range_pairs(obs: DataFrame) -> DataFrame:
    """(date, station, diff): every distinct TMAX reading paired with every distinct
    TMIN reading of its station and date, ``diff`` in tenths.

    Readings that differ only in a flag or in obstime are distinct, so they
    multiply in the pairing; unpaired readings vanish.
    """
    distinct = _unflagged_distinct(obs, ["TMAX", "TMIN"])
    tmax = distinct.where(F.col("observation") == "TMAX").select("station", "date", F.col("value").alias("hi"))
    tmin = distinct.where(F.col("observation") == "TMIN").select("station", "date", F.col("value").alias("lo"))
    # Both sides grow with the data: a sort-merge join, never a broadcast guessed from file size.
    return tmax.hint("merge").join(tmin, ["station", "date"]).select(
        "date", "station", (F.col("hi") - F.col("lo")).alias("diff")
    )


def daily_range(obs: DataFrame) -> DataFrame:
    """(date, station, range): (TMAX - TMIN) / 10 per pairing; may be negative."""
    return daily_range_pairs(obs).select("date", "station", (F.col("diff") / F.lit(10.0)).alias("range"))


def widest_range(obs: DataFrame) -> DataFrame:
    """(date, station, range): the pairings at each date's greatest range, sorted by date.

    The greatest pairing of a station-day is its highest TMAX against its
    lowest TMIN, so the pairs are never materialised for the whole table:
    each element is reduced to its extreme value and the number of distinct
    readings holding it (a map-side combined aggregate), the two sides are
    joined once per station-day, the date maxima are kept, and only those
    winners are expanded back to one row per pairing.  Ranked on the integer
    difference so that ties are exact.
    """
    distinct = _unflagged_distinct(obs, ["TMAX", "TMIN"])
    hi = _extreme_count(distinct.where(F.col("observation") == "TMAX"), "hi", "n_hi", lowest=False)
    lo = _extreme_count(distinct.where(F.col("observation") == "TMIN"), "lo", "n_lo", lowest=True)
    # Both aggregates are already partitioned by (station, date): the merge join needs no shuffle.
    days = hi.hint("merge").join(lo, ["station", "date"]).select(
        "date", "station", (F.col("hi") - F.col("lo")).alias("diff"), "n_hi", "n_lo"
    )
    widest = keep_group_max(days, ["date"], "diff")
    # One row per pairing: expand each side's count separately, so no array is longer than the
    # number of readings of one element.
    expanded = widest.select(
        "date", "station", "diff", "n_lo", F.explode(F.array_repeat(F.lit(1), F.col("n_hi").cast("int"))).alias("_")
    ).select("date", "station", "diff", F.explode(F.array_repeat(F.lit(1), F.col("n_lo").cast("int"))).alias("_"))
    return expanded.select("date", "station", (F.col("diff") / F.lit(10.0)).alias("range")).orderBy("date")


def _extreme_count(rows: DataFrame, value_name: str, count_name: str, lowest: bool) -> DataFrame:
    """Per (station, date): the extreme value and how many rows hold it.

    Rows are first counted per value, then each station-day keeps its
    extreme value with that value's count; both steps are partial
    aggregates.
    """
    per_value = rows.groupBy("station", "date", "value").agg(F.count(F.lit(1)).alias("c"))
    pick = F.min_by if lowest else F.max_by
    ext = F.min if lowest else F.max
    return per_value.groupBy("station", "date").agg(
        ext("value").alias(value_name), pick("c", "value").alias(count_name)
    )


# The widest-range query as SQL text over a view named ``obs``.
WIDEST_RANGE_SQL = """
WITH readings AS (
    SELECT DISTINCT * FROM {obs} WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN')
),
per_value AS (
    SELECT station, date, observation, value, count(*) AS c
    FROM readings GROUP BY station, date, observation, value
),
highest AS (
    SELECT station, date, max(value) AS hi, max_by(c, value) AS n_hi
    FROM per_value WHERE observation = 'TMAX' GROUP BY station, date
),
lowest AS (
    SELECT station, date, min(value) AS lo, min_by(c, value) AS n_lo
    FROM per_value WHERE observation = 'TMIN' GROUP BY station, date
),
days AS (
    SELECT h.date, h.station, h.hi - l.lo AS diff, h.n_hi, l.n_lo
    FROM highest h JOIN lowest l ON h.station = l.station AND h.date = l.date
),
widest AS (
    SELECT date, max(diff) AS diff FROM days GROUP BY date
)
SELECT d.date, d.station, d.diff / 10.0D AS range
FROM days d JOIN widest w ON d.date = w.date AND d.diff = w.diff
LATERAL VIEW explode(array_repeat(1, CAST(d.n_hi AS INT))) highs AS high
LATERAL VIEW explode(array_repeat(1, CAST(d.n_lo AS INT))) lows AS low
ORDER BY d.date
"""


def widest_range_sql(obs: DataFrame) -> DataFrame:
    """:func:`widest_range` written as SQL text over the bound view ``obs``."""
    return obs.sparkSession.sql(WIDEST_RANGE_SQL, obs=obs)


def monthly_tmax(obs: DataFrame) -> DataFrame:
    """(station, month, readings, days, avg_tmax, min_tmax, max_tmax) over unflagged TMAX."""
    kept = _unflagged_distinct(obs, ["TMAX"]).where(F.col("value").isNotNull())
    deg = F.col("value") / F.lit(10.0)
    return kept.groupBy("station", F.substring("date", 1, 6).alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("date").alias("days"),
        F.avg(deg).alias("avg_tmax"),
        F.min(deg).alias("min_tmax"),
        F.max(deg).alias("max_tmax"),
    )


#: Daily rows beside the same station's value of the day before, which meets them shifted by a day.
PREVIOUS_DAY = """
SELECT /*+ MERGE(shifted) */ station, date, latitude, longitude, elevation, dayofyear(date) AS day, tmax, yesterday_tmax
FROM {days}
JOIN (SELECT station, date_add(date, 1) AS date, tmax AS yesterday_tmax FROM {days}) AS shifted USING (station, date)
"""


def previous_day_features(df: DataFrame) -> DataFrame:
    """Each daily maximum with the same station's value from exactly one day earlier.

    A day after a gap finds no partner and is dropped, and repeated rows
    multiply.  Adds ``day`` (day of year).  Both sides are the whole table,
    so the join is a sort-merge join rather than a broadcast guessed from
    the compressed file size.
    """
    return df.sparkSession.sql(PREVIOUS_DAY, days=df)


def approx_median_tmax(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(station, n, median_tmax): exact counts and an approximate median of non-null tmax."""
    kept = df.where(F.col("tmax").isNotNull())
    return kept.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("tmax", 0.5, accuracy).alias("median_tmax"),
    )


def steps_to_threshold(
    df: DataFrame,
    key: str = "station",
    order: str = "date",
    value: str = "tmax",
    threshold: float = 1000.0,
    block_width: int = 4096,
) -> DataFrame:
    """(key, steps): rows in order until the running sum first reaches ``threshold``.

    Distinct rows only; a null value counts as zero.  Rows sharing an order
    value are taken by ascending value.  ``steps`` is null if the sum never
    reaches the threshold.

    The running sum is computed in calendar-month blocks so that no task
    holds a whole key: (1) a window per (key, month) gives each row its
    position and running sum inside its month; (2) a per-key scan over the
    month totals (one row per month) gives the sum and row count before each
    month; (3) the first month whose highest in-month prefix lifts the sum
    to the threshold holds the crossing, and only its rows are searched.
    Tracking the highest prefix keeps this right for negative values.  A
    numeric ``order`` is cut into blocks of ``block_width`` consecutive values
    instead of months.
    """
    v = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    order_type = df.schema[order].dataType
    if isinstance(order_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        block = F.year(order) * 12 + F.month(order)
    else:
        block = F.floor(F.col(order) / F.lit(block_width))
    rows = df.dropDuplicates().select(key, order, block.alias("block"), v.alias("v"))
    in_block = Window.partitionBy(key, "block").orderBy(order, "v")
    rows = rows.select(
        key,
        "block",
        F.row_number().over(in_block).alias("position"),
        F.sum("v").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running"),
    )
    blocks = rows.groupBy(key, "block").agg(
        F.max("position").alias("rows"),
        F.max("running").alias("peak"),
        F.max_by("running", "position").alias("total"),
    )
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        key,
        "block",
        F.coalesce(F.sum("total").over(earlier), F.lit(0.0)).alias("sum_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        "peak",
    )
    crossing = (
        blocks.where(F.col("sum_before") + F.col("peak") >= F.lit(threshold))
        .groupBy(key)
        .agg(F.min(F.struct("block", "sum_before", "rows_before")).alias("c"))
        .select(key, "c.block", "c.sum_before", "c.rows_before")
    )
    hits = rows.join(crossing, [key, "block"]).where(F.col("sum_before") + F.col("running") >= F.lit(threshold))
    steps = hits.groupBy(key).agg((F.min("position") + F.min("rows_before")).cast("bigint").alias("steps"))
    keys = rows.select(key).distinct()
    return keys.join(steps, key, "left")


def yearly_widest_range(obs: DataFrame) -> DataFrame:
    """(station, year, range, days): each station's widest daily range in a year and how many
    days reached it.

    A day's widest pairing is its highest unflagged TMAX against its lowest
    unflagged TMIN, so the days are reduced to those extremes (partial
    aggregates) and no pairs are built.
    """
    distinct = _unflagged_distinct(obs, ["TMAX", "TMIN"])
    hi = distinct.where(F.col("observation") == "TMAX").groupBy("station", "date").agg(F.max("value").alias("hi"))
    lo = distinct.where(F.col("observation") == "TMIN").groupBy("station", "date").agg(F.min("value").alias("lo"))
    days = hi.hint("merge").join(lo, ["station", "date"]).select(
        "station", F.substring("date", 1, 4).alias("year"), (F.col("hi") - F.col("lo")).alias("diff")
    )
    widest = keep_group_max(days, ["station", "year"], "diff")
    return widest.groupBy("station", "year", "diff").agg(F.count(F.lit(1)).alias("days")).select(
        "station", "year", (F.col("diff") / F.lit(10.0)).alias("range"), "days"
    )


def week_anomaly(df: DataFrame) -> DataFrame:
    """(station, year, week, mean_tmax, anomaly): each ISO week's mean daily maximum and its
    difference from the station's long-run mean for the same week number.

    ``year`` is the ISO week-numbering year, so the days around New Year
    belong to the week they fall in.  Rows with a null tmax are left out;
    repeated rows count each time.  Both means are partial aggregates, and
    they are joined on (station, week), one row per side per key.
    """
    days = df.where(F.col("tmax").isNotNull()).select(
        "station",
        F.expr("extract(YEAROFWEEK FROM date)").cast("int").alias("year"),
        F.weekofyear("date").alias("week"),
        F.col("tmax").cast("double").alias("t"),
    )
    weekly = days.groupBy("station", "year", "week").agg(F.avg("t").alias("mean_tmax"))
    usual = days.groupBy("station", "week").agg(F.avg("t").alias("usual"))
    return weekly.join(usual, ["station", "week"]).select(
        "station", "year", "week", "mean_tmax", (F.col("mean_tmax") - F.col("usual")).alias("anomaly")
    )


def dry_spells(obs: DataFrame) -> DataFrame:
    """(station, longest_spell, spell_start): each station's longest run of consecutive dry days.

    A day is dry when it has unflagged PRCP readings and all of them are 0;
    a day without a reading ends a run.  Ties go to the earliest run.  Runs
    are found in two levels so that a station with many rows is never one
    task: inside each (station, month) in parallel, then the month pieces
    (a few per month) are stitched per station where they touch.
    """
    readings = _unflagged_distinct(obs, ["PRCP"]).where(F.col("value").isNotNull())
    dry = (
        readings.groupBy("station", "date")
        .agg(F.max("value").alias("wettest"))
        .where(F.col("wettest") == 0)
        .select("station", F.try_to_date("date", "yyyyMMdd").alias("day"))
        .where(F.col("day").isNotNull())
    )
    dry = dry.withColumn("month", F.trunc("day", "month"))
    in_month = Window.partitionBy("station", "month").orderBy("day")
    prev = F.lag("day").over(in_month)
    pieces = (
        dry.withColumn("new", F.when(prev.isNull() | (F.datediff("day", prev) > 1), 1).otherwise(0))
        .withColumn("piece", F.sum("new").over(in_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("station", "month", "piece")
        .agg(F.min("day").alias("start"), F.max("day").alias("end"), F.count(F.lit(1)).alias("days"))
    )
    by_station = Window.partitionBy("station").orderBy("start")
    prev_end = F.lag("end").over(by_station)
    runs = (
        pieces.withColumn("new", F.when(prev_end.isNull() | (F.datediff("start", prev_end) > 1), 1).otherwise(0))
        .withColumn("run", F.sum("new").over(by_station.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("station", "run")
        .agg(F.min("start").alias("start"), F.sum("days").alias("days"))
    )
    longest = keep_group_max(runs, ["station"], "days")
    return longest.groupBy("station", "days").agg(F.min("start").alias("spell_start")).select(
        "station", F.col("days").cast("bigint").alias("longest_spell"), "spell_start"
    )
