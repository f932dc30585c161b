"""Streaming queries: running aggregates over tables that arrive as files or messages.

Each query reads its table as a stream, keeps running state in a
checkpoint, and writes every micro-batch's changed rows to a replay-safe
changelog (or appends records to a file sink).  The returned DataFrame is
the final state read back from that output.  Pass ``output`` and
``checkpoint`` to resume a previous run; by default a fresh folder under
the shared checkpoint folder is used and all available input is processed.
The message queries also take ``messages``, any stream with the topic
columns (for example :func:`kestrel.streaming.sources.stream_messages`),
in place of the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.logs import hour_start
from kestrel.operators import logs as log_ops
from kestrel.operators import messages as msg_ops
from kestrel.operators import pageviews as page_ops
from kestrel.session import broadcast_or_merge, scratch_path
from kestrel.sources.tables import load_table
from kestrel.streaming.runner import latest_rows, path_exists, run_archive, run_changelog, run_split
from kestrel.streaming.sources import stream_table


def _folders(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = output or scratch_path(spark, name)
    return base, checkpoint or f"{base.rstrip('/')}/_checkpoint"


def _changelog(spark, stream: DataFrame, keys, name, output, checkpoint, trigger, timeout) -> DataFrame:
    out, cp = _folders(spark, name, output, checkpoint)
    changes = f"{out.rstrip('/')}/changes"
    run_changelog(stream, changes, cp, "update", trigger, timeout)
    return latest_rows(spark, changes, keys, stream.schema)


def _appended(spark: SparkSession, folder: str, stream: DataFrame) -> DataFrame:
    """All rows that micro-batches have written to a folder; none if no batch has run."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], stream.schema)
    return spark.read.parquet(folder).select(*stream.columns)


def _messages(spark, tables_dir, name, messages):
    source = messages if messages is not None else stream_table(spark, tables_dir, name)
    return source.select("partition", "offset", "value")


def hourly_views_stream(spark: SparkSession, tables_dir: str, output: str | None = None,
                        checkpoint: str | None = None, trigger: dict | None = None,
                        timeout: float | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running English content-page views per hour over page-count files as they arrive."""
    stream = stream_table(spark, tables_dir, "pagecounts", max_files_per_trigger).select("hour", "lang", "title", "views")
    return _changelog(spark, page_ops.hourly_views(stream), ["hour"], "hourly-views", output, checkpoint,
                      trigger, timeout)


def host_traffic_stream(spark: SparkSession, tables_dir: str, output: str | None = None,
                        checkpoint: str | None = None, trigger: dict | None = None,
                        timeout: float | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running requests and bytes per host over log lines as they arrive; late lines count."""
    lines = stream_table(spark, tables_dir, "access_log", max_files_per_trigger).select("value")
    running = log_ops.host_traffic(log_ops.parse_access_log(lines))
    return _changelog(spark, running, ["host"], "host-traffic", output, checkpoint, trigger, timeout)


def stream_regression_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                          checkpoint: str | None = None, trigger: dict | None = None,
                          timeout: float | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Least-squares line through every point received so far, updated each micro-batch.

    ``messages`` may be any stream with the topic columns (for example from
    :func:`kestrel.streaming.sources.stream_messages`); by default the
    stored ``xy_messages`` table is streamed.
    """
    sums = msg_ops.stream_points(_messages(spark, tables_dir, "xy_messages", messages)).agg(*msg_ops.regression_sums())
    out, cp = _folders(spark, "regression", output, checkpoint)
    changes = f"{out.rstrip('/')}/changes"
    run_changelog(sums, changes, cp, "update", trigger, timeout)
    return msg_ops.regression_line(latest_rows(spark, changes, [], sums.schema))


def stream_points(spark: SparkSession, tables_dir: str, output: str | None = None,
                  checkpoint: str | None = None, trigger: dict | None = None,
                  timeout: float | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Decoded points of every message as they arrive; malformed messages go to ``output/quarantine``."""
    source = _messages(spark, tables_dir, "xy_messages", messages)
    out, cp = _folders(spark, "points", output, checkpoint)
    run_split(source, {f"{out}/points": msg_ops.stream_points, f"{out}/quarantine": msg_ops.malformed_points}, cp, trigger, timeout)
    return _appended(spark, f"{out}/points", msg_ops.stream_points(source))


def call_record_stream_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                           checkpoint: str | None = None, trigger: dict | None = None,
                           timeout: float | None = None,
        messages: DataFrame | None = None) -> DataFrame:
    """Typed call records from each message as it arrives; invalid lines go to ``output/quarantine``."""
    source = _messages(spark, tables_dir, "call_messages", messages)
    out, cp = _folders(spark, "call-records", output, checkpoint)
    run_split(source, {f"{out}/records": msg_ops.call_records, f"{out}/quarantine": msg_ops.invalid_call_lines}, cp, trigger, timeout)
    return _appended(spark, f"{out}/records", msg_ops.call_records(source))


def call_seconds_per_customer_stream(spark: SparkSession, tables_dir: str, output: str | None = None,
                                     checkpoint: str | None = None, trigger: dict | None = None,
                                     timeout: float | None = None,
        messages: DataFrame | None = None) -> DataFrame:
    """Running calls and call seconds per customer over the call-record stream."""
    source = _messages(spark, tables_dir, "call_messages", messages)
    running = msg_ops.call_records(source).groupBy("customer_id").agg(*msg_ops.call_seconds())
    return _changelog(spark, running, ["customer_id"], "call-seconds", output, checkpoint, trigger, timeout)


def calls_per_hour_stream(spark: SparkSession, tables_dir: str, output: str | None = None,
                          checkpoint: str | None = None, trigger: dict | None = None,
                          timeout: float | None = None,
        messages: DataFrame | None = None) -> DataFrame:
    """Calls per starting clock hour; every record counts however late it arrives."""
    source = _messages(spark, tables_dir, "call_messages", messages)
    running = msg_ops.call_records(source).groupBy(hour_start(F.col("start")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("calls")
    )
    return _changelog(spark, running, ["window_start"], "calls-per-hour", output, checkpoint, trigger, timeout)


def call_archive_stream_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                            checkpoint: str | None = None, trigger: dict | None = None,
                            timeout: float | None = None, messages: DataFrame | None = None) -> DataFrame:
    """An archive of all calls, with tower ids and length, in one folder per day.

    Every message is taken once, also if it is delivered again much later or
    after a restart.  Lines that are no records go to ``output/quarantine``.
    """
    source = messages if messages is not None else stream_table(spark, tables_dir, "call_messages")
    source = source.select("topic", "partition", "offset", "value")
    towers = broadcast_or_merge(load_table(spark, tables_dir, "cell_towers"))
    out, cp = _folders(spark, "call-archive", output, checkpoint)
    archive = lambda batch: msg_ops.archived_calls(batch, towers)
    run_archive(source, {f"{out}/calls": archive, f"{out}/quarantine": msg_ops.invalid_call_lines}, f"{out}/seen", cp, "day", trigger, timeout)
    empty = archive(spark.createDataFrame([], source.schema))
    if not path_exists(spark, f"{out}/calls"):
        return empty
    stored = spark.read.schema(empty.schema).parquet(f"{out}/calls")
    return stored.select(*empty.columns)
