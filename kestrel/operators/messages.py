"""Point and call-record messages decoded from a topic, in batch or stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.logs import hour_start
from kestrel.functions.messages import CALL_FIELDS, call_record_columns, payload_text, point_fields, repaired_text
from kestrel.session import checkpointed


def _point_cols(messages: DataFrame) -> DataFrame:
    fields = point_fields(payload_text(F.col("value")))
    return messages.select("partition", "offset", fields["x"].alias("x"), fields["y"].alias("y"), "value")


def stream_points(messages: DataFrame) -> DataFrame:
    """(partition, offset, x, y) for every message whose first two space-separated
    fields are finite decimal numbers; redelivered copies are kept."""
    parsed = _point_cols(messages)
    return parsed.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("partition", "offset", "x", "y")


def malformed_points(messages: DataFrame) -> DataFrame:
    """(partition, offset, value) of the messages that are not points, with their bytes as received."""
    parsed = _point_cols(messages)
    return parsed.where(F.col("x").isNull() | F.col("y").isNull()).select("partition", "offset", "value")


def regression_sums() -> list[Column]:
    """Aggregates of a least-squares fit, usable in batch and in a streaming aggregate."""
    x, y = F.col("x"), F.col("y")
    return [
        F.sum(x).alias("sumx"),
        F.sum(y).alias("sumy"),
        F.sum(x * y).alias("sumxy"),
        F.sum(x * x).alias("sumx2"),
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    ]


def regression_line(sums: DataFrame) -> DataFrame:
    """(sumx, sumy, sumxy, sumx2, n, slope, intercept) from the running sums.

    The line comes from running means and central moments, which stay exact
    enough for x values that are large next to their spread (such as epoch
    seconds); it is null when there are no points or every x is equal.
    """
    sx, sy, sxy, sx2 = (F.col(c) for c in ("sumx", "sumy", "sumxy", "sumx2"))
    return sums.select(
        F.coalesce(sx, F.lit(0.0)).alias("sumx"),
        F.coalesce(sy, F.lit(0.0)).alias("sumy"),
        F.coalesce(sxy, F.lit(0.0)).alias("sumxy"),
        F.coalesce(sx2, F.lit(0.0)).alias("sumx2"),
        F.col("n"),
        "slope",
        "intercept",
    )


def batch_regression(messages: DataFrame) -> DataFrame:
    """The least-squares line through every point of a stored topic."""
    return regression_line(stream_points(messages).agg(*regression_sums()))


def call_records(messages: DataFrame) -> DataFrame:
    """Typed nine-field call records from multi-line messages; other lines are skipped."""
    valid, typed = _call_lines(messages)
    return typed.where(valid).select(*CALL_FIELDS)


def invalid_call_lines(messages: DataFrame) -> DataFrame:
    """(partition, offset, line) of non-empty lines that are not valid call records."""
    valid, typed = _call_lines(messages)
    return typed.where(~valid).select("partition", "offset", "line")


def _call_lines(messages: DataFrame) -> tuple[Column, DataFrame]:
    lines = messages.select(
        "partition", "offset", F.explode(F.split(repaired_text(F.col("value")), "\n")).alias("line")
    ).where(F.col("line") != F.lit(""))
    valid, typed = call_record_columns(F.col("line"))
    out = lines.select("partition", "offset", "line", valid.alias("__valid"), *[c.alias(n) for n, c in typed.items()])
    return F.col("__valid"), out


def calls_per_origin_tower(records: DataFrame, towers: DataFrame) -> DataFrame:
    """(CellTower_Id, calls, customers) per tower matching the origin; unknown origins under null."""
    lookup = towers.select("CellTower_Id", F.col("nodeId").alias("origin"))
    return records.join(lookup, "origin", "left").groupBy("CellTower_Id").agg(
        F.count(F.lit(1)).alias("calls"), F.countDistinct("customer_id").alias("customers")
    )


def call_pair_counts(records: DataFrame, pairs: DataFrame) -> DataFrame:
    """(caller, receiver, calls, listed): calls per pair, flagged when the pair is registered."""
    counts = records.groupBy("caller", "receiver").agg(F.count(F.lit(1)).alias("calls"))
    registered = pairs.select("caller", F.col("reciever").alias("receiver")).distinct().withColumn("listed", F.lit(True))
    return counts.join(registered, ["caller", "receiver"], "left").select(
        "caller", "receiver", "calls", F.coalesce(F.col("listed"), F.lit(False)).alias("listed")
    )


def approx_callers_per_day(records: DataFrame, rsd: float = 0.02) -> DataFrame:
    """(day, callers): HyperLogLog++ estimate of distinct callers per day of call start."""
    return records.groupBy(F.to_date("start").alias("day")).agg(
        F.approx_count_distinct("caller", rsd).cast("double").alias("callers")
    )


def call_seconds() -> list[Column]:
    """Per-customer aggregates: calls and total (end - start) seconds."""
    secs = F.timestamp_diff("SECOND", F.col("start"), F.col("end"))
    return [F.count(F.lit(1)).alias("calls"), F.sum(secs).cast("bigint").alias("seconds")]


def tower_pair_calls(records: DataFrame, towers: DataFrame) -> DataFrame:
    """(origin_tower, destination_tower, calls, seconds): calls between cell towers.

    Both ends are looked up in the (small, size-checked by the caller) tower
    table; an end that matches no tower stays null.
    """
    lookup = towers.select("CellTower_Id", "nodeId")
    origin = lookup.select(F.col("nodeId").alias("origin"), F.col("CellTower_Id").alias("origin_tower"))
    dest = lookup.select(F.col("nodeId").alias("destination"), F.col("CellTower_Id").alias("destination_tower"))
    joined = records.join(origin, "origin", "left").join(dest, "destination", "left")
    return joined.groupBy("origin_tower", "destination_tower").agg(*call_seconds())


def customer_call_partners(records: DataFrame) -> DataFrame:
    """(customer_id, calls, receivers, seconds): calls, distinct receivers and total call seconds per customer."""
    calls, seconds = call_seconds()
    return records.groupBy("customer_id").agg(calls, F.countDistinct("receiver").alias("receivers"), seconds)


def tower_ids(towers: DataFrame, place: str, name: str) -> DataFrame:
    """(place, name): the smallest tower id at each place."""
    return towers.groupBy(F.col("nodeId").alias(place)).agg(F.min("CellTower_Id").alias(name))


def peak_concurrent_calls(messages: DataFrame, towers: DataFrame) -> DataFrame:
    """(origin, CellTower_Id, peak_calls, peak_start): the most calls of each origin in progress at once.

    A call is in progress from its start up to, but not at, its end; records that
    do not end after their start never are.  ``peak_start`` is when the peak was
    first reached.  A message that was delivered again counts once.

    Starts and ends are summed by second, then by hour.  Running sums over the
    hours say how many calls each hour begins with, and every hour is then swept
    by itself, so a busy origin is spread over many tasks.
    """
    once = messages.dropDuplicates(["topic", "partition", "offset"])
    calls = call_records(once).where(F.col("end") > F.col("start"))
    event = lambda time, change: F.struct(F.col(time).alias("time"), F.lit(change).alias("change"))
    events = calls.select("origin", F.explode(F.array(event("start", 1), event("end", -1))).alias("e")).select("origin", "e.*")
    changes = checkpointed(
        events.groupBy("origin", "time").agg(F.sum("change").alias("change")).withColumn("hour", hour_start(F.col("time")))
    )
    before = Window.partitionBy("origin").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = changes.groupBy("origin", "hour").agg(F.sum("change").alias("net"))
    hours = hours.select("origin", "hour", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("open"))
    so_far = Window.partitionBy("origin", "hour").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.withColumn("within", F.sum("change").over(so_far)).join(hours, ["origin", "hour"])
    # The greatest number, and of its times the earliest.
    peaks = running.groupBy("origin", (F.col("open") + F.col("within")).alias("calls")).agg(F.min("time").alias("time"))
    peaks = peaks.groupBy("origin").agg(F.max_by(F.struct("calls", "time"), "calls").alias("peak"))
    return peaks.join(tower_ids(towers, "origin", "CellTower_Id"), "origin", "left").select(
        "origin", "CellTower_Id", F.col("peak.calls").alias("peak_calls"), F.col("peak.time").alias("peak_start")
    )


def archived_calls(messages: DataFrame, towers: DataFrame) -> DataFrame:
    """(day, customer_id, start, seconds, origin_tower, destination_tower, caller, receiver) of every call record."""
    seconds = F.timestamp_diff("SECOND", F.col("start"), F.col("end"))
    joined = (
        call_records(messages).join(tower_ids(towers, "origin", "origin_tower"), "origin", "left")
        .join(tower_ids(towers, "destination", "destination_tower"), "destination", "left")
    )
    return joined.select(
        F.to_date("start").alias("day"), "customer_id", "start", seconds.alias("seconds"), "origin_tower", "destination_tower", "caller", "receiver"
    )
