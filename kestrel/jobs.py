"""Command-line jobs over raw inputs: read a raw format, run an operator, write the result.

    python -m kestrel <job> [arguments]

Each job reads the format its data arrives in (text lines, JSON lines with
a declared schema, headerless CSV, page-count files, a table connector or a
message topic) and writes the format its consumers expect.  The operators
are the same ones the table-folder queries in :mod:`kestrel.plans` use.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.formatting import json_array, json_object
from kestrel.ml import colour as colour_ml
from kestrel.ml import forecast as forecast_ml
from kestrel.ml.metrics import regression_metrics
from kestrel.operators import comments, graph, logs, messages, orders, pageviews, text, weather
from kestrel.operators.relational import distinct_rows
from kestrel.sources.files import (
    read_csv,
    read_json,
    read_lines,
    read_pagecounts,
    tab_separated,
    write_csv,
    write_json,
    write_lines,
)
from kestrel.sources.schemas import COLOUR_SCHEMA, COMMENT_SCHEMA, DAILY_TMAX_SCHEMA, OBSERVATION_SCHEMA
from kestrel.sources.tables import read_table, write_table
from kestrel.streaming.runner import run_split, run_changelog
from kestrel.streaming.sources import stream_lines, stream_messages, stream_pagecounts

JOBS: dict[str, Callable[[SparkSession, argparse.Namespace], DataFrame | None]] = {}
PARSERS: dict[str, Callable[[argparse.ArgumentParser], None]] = {}


def job(name: str, *args: tuple):
    """Register a command: its name, its argparse arguments, and the function that runs it."""

    def register(fn):
        JOBS[name] = fn

        def add(p: argparse.ArgumentParser) -> None:
            for flags, kwargs in args:
                p.add_argument(*flags, **kwargs)

        PARSERS[name] = add
        return fn

    return register


IN = (("input",), {"help": "input path"})
OUT = (("output",), {"help": "output path"})
KEYS = (("keys",), {"nargs": "*", "type": int, "help": "order keys"})
FMT = (("--format",), {"default": "parquet", "help": "table connector format"})
OPT = (("--option",), {"action": "append", "default": [], "help": "connector option key=value"})


def _options(ns) -> dict[str, str]:
    return dict(o.split("=", 1) for o in ns.option)


@job("word_count", IN, OUT)
def _word_count(spark, ns):
    counts = text.word_count(read_lines(spark, ns.input)).orderBy("word")
    write_lines(counts, ns.output, text.word_count_line())


@job("word_count_raw", IN, OUT)
def _word_count_raw(spark, ns):
    counts = text.word_count_raw(read_lines(spark, ns.input)).orderBy("word")
    write_lines(counts, ns.output, text.word_count_line())


@job("subreddit_average", IN, OUT, (("--as-json",), {"action": "store_true"}))
def _subreddit_average(spark, ns):
    avg = comments.group_average(read_json(spark, ns.input, COMMENT_SCHEMA))
    if ns.as_json:
        write_lines(avg, ns.output, json_object(F.col("subreddit"), F.col("average")))
    else:
        write_csv(avg, ns.output)


@job("comment_sign_split", IN, OUT)
def _comment_sign_split(spark, ns):
    split = comments.split_by_sign(read_json(spark, ns.input, COMMENT_SCHEMA))
    write_json(split, ns.output, partition_by=["side"])


@job("relative_score", IN, OUT, (("--broadcast",), {"action": "store_true"}))
def _relative_score(spark, ns):
    scores = comments.relative_score(read_json(spark, ns.input, COMMENT_SCHEMA), broadcast=ns.broadcast)
    write_lines(scores, ns.output, json_array(F.col("relative_score"), F.col("author")))


@job("hourly_peak_views", IN, OUT)
def _hourly_peak_views(spark, ns):
    peak = pageviews.peak_views(pageviews.content_pages(read_pagecounts(spark, ns.input), "exact")).orderBy("hour")
    write_lines(peak, ns.output, tab_separated("hour", F.col("views").cast("string")))


@job("hourly_top_page", IN, OUT)
def _hourly_top_page(spark, ns):
    top = pageviews.top_page(pageviews.content_pages(read_pagecounts(spark, ns.input), "loose")).orderBy("hour")
    write_lines(top, ns.output, tab_separated("hour", F.format_string("(%d, '%s')", F.col("views"), F.col("title"))))


@job("hourly_top_pages_ties", IN, OUT, (("--file-hour",), {"action": "store_true"}))
def _hourly_top_pages_ties(spark, ns):
    kept = pageviews.content_pages(read_pagecounts(spark, ns.input), "exact")
    hour = pageviews.file_hour() if ns.file_hour else None
    write_json(pageviews.top_pages_with_ties(kept, hour), ns.output)


@job("weather_etl", IN, OUT)
def _weather_etl(spark, ns):
    write_json(weather.clean_observations(read_csv(spark, ns.input, OBSERVATION_SCHEMA)), ns.output, compression="gzip")


@job("widest_range", IN, OUT, (("--sql",), {"action": "store_true"}))
def _widest_range(spark, ns):
    obs = read_csv(spark, ns.input, OBSERVATION_SCHEMA)
    write_json(weather.widest_range_sql(obs) if ns.sql else weather.widest_range(obs), ns.output)


@job("distinct_observations", IN, OUT)
def _distinct_observations(spark, ns):
    write_csv(distinct_rows(read_csv(spark, ns.input, OBSERVATION_SCHEMA)), ns.output)


@job("log_correlation", IN, (("--quarantine",), {"default": None}))
def _log_correlation(spark, ns):
    lines = read_lines(spark, ns.input)
    if ns.quarantine:
        write_lines(logs.malformed_lines(lines), ns.quarantine, F.col("value"))
    result = logs.traffic_correlation(logs.host_traffic(logs.parse_access_log(lines)))
    result.show(truncate=False)
    return result


@job("load_logs", IN, (("target",), {"nargs": "?", "default": None}), FMT, OPT,
     (("--truncate",), {"action": "store_true"}), (("--replace-quotes",), {"action": "store_true"}),
     (("--partitions",), {"type": int, "default": None}))
def _load_logs(spark, ns):
    lines = read_lines(spark, ns.input, ns.partitions)
    logs.store_logs(lines, ns.target, ns.format, _options(ns), ns.truncate, replace_quotes=ns.replace_quotes)


@job("stored_log_correlation", (("table",), {"nargs": "?", "default": None}), FMT, OPT)
def _stored_log_correlation(spark, ns):
    stored = read_table(spark, ns.table, ns.format, _options(ns))
    result = logs.traffic_correlation(logs.host_traffic(stored))
    result.show(truncate=False)
    return result


@job("shortest_path", IN, OUT, (("source",), {}), (("target",), {}), (("--max-hops",), {"type": int, "default": 6}))
def _shortest_path(spark, ns):
    edges = graph.parse_adjacency(read_lines(spark, ns.input), distinct=False)

    def write_round(i: int, known: DataFrame) -> None:
        known.write.mode("overwrite").json(f"{ns.output}/iteration={i}")

    dist = graph.hop_distances(edges, ns.source, ns.target, ns.max_hops, write_round)
    path = graph.shortest_path(dist, ns.source, ns.target, ns.max_hops)
    path.write.mode("overwrite").json(f"{ns.output}/path")
    path.show(truncate=False)
    return path


def _order_tables(spark, ns):
    opts = _options(ns)

    def table(name):
        return read_table(spark, None if opts else f"{ns.tables}/{name}.parquet", ns.format, {**opts, "table": name} if opts else None)

    return table("orders"), table("lineitem"), table("part")


@job("order_parts_report", (("tables",), {}), OUT, KEYS, FMT, OPT)
def _order_parts_report(spark, ns):
    report = orders.order_report(orders.order_parts(*_order_tables(spark, ns), keys=ns.keys))
    write_lines(report.orderBy("orderkey"), ns.output, F.col("line"))


@job("denormalize_orders", (("tables",), {}), (("target",), {}), FMT, OPT)
def _denormalize_orders(spark, ns):
    denorm = orders.denormalize_orders(*_order_tables(spark, ns))
    write_table(denorm.sortWithinPartitions("o_orderkey"), ns.target, ns.format, _options(ns), mode="overwrite")


@job("denormalized_orders_report", (("table",), {}), OUT, KEYS, FMT, OPT)
def _denormalized_orders_report(spark, ns):
    denorm = read_table(spark, ns.table, ns.format, _options(ns))
    report = orders.order_report(orders.lookup_orders(denorm, ns.keys))
    write_lines(report.orderBy("orderkey"), ns.output, F.col("line"))


@job("stream_regression", (("topic",), {"help": "topic name, or a folder of captured messages for a file format"}), (("output",), {}), (("checkpoint",), {}),
     (("--format",), {"default": "kafka"}), OPT, (("--timeout",), {"type": float, "default": 600.0}),
     (("--interval",), {"default": "10 seconds"}))
def _stream_regression(spark, ns):
    opts = {"subscribe": ns.topic, **_options(ns)} if ns.format == "kafka" else {"path": ns.topic, **_options(ns)}
    source = stream_messages(spark, ns.format, opts)
    sums = messages.stream_points(source).agg(*messages.regression_sums())
    run_changelog(sums, ns.output, ns.checkpoint, "update", {"processingTime": ns.interval}, ns.timeout)


STREAM_ARGS = (
    (("output",), {"help": "output folder"}),
    (("checkpoint",), {"help": "checkpoint folder"}),
    (("--timeout",), {"type": float, "default": None, "help": "seconds to run; default: all available input"}),
    (("--interval",), {"default": "10 seconds", "help": "micro-batch interval when a timeout is given"}),
    (("--max-files",), {"type": int, "default": None, "help": "files per micro-batch"}),
)


def _trigger(ns) -> dict:
    return {"processingTime": ns.interval} if ns.timeout else {"availableNow": True}


@job("host_traffic_stream", IN, *STREAM_ARGS)
def _host_traffic_stream(spark, ns):
    lines = stream_lines(spark, ns.input, ns.max_files)
    running = logs.host_traffic(logs.parse_access_log(lines))
    run_changelog(running, ns.output, ns.checkpoint, "update", _trigger(ns), ns.timeout)


@job("hourly_views_stream", IN, *STREAM_ARGS)
def _hourly_views_stream(spark, ns):
    running = pageviews.hourly_views(stream_pagecounts(spark, ns.input, ns.max_files))
    run_changelog(running, ns.output, ns.checkpoint, "update", _trigger(ns), ns.timeout)


@job("call_record_stream", (("topic",), {"help": "topic name, or a folder of captured messages for a file format"}), *STREAM_ARGS, (("--format",), {"default": "kafka"}), OPT)
def _call_record_stream(spark, ns):
    opts = {"subscribe": ns.topic, **_options(ns)} if ns.format == "kafka" else {"path": ns.topic, **_options(ns)}
    source = stream_messages(spark, ns.format, opts)
    outputs = {f"{ns.output}/records": messages.call_records, f"{ns.output}/quarantine": messages.invalid_call_lines}
    run_split(source, outputs, ns.checkpoint, _trigger(ns), ns.timeout)


@job("colour_model_comparison", IN, (("--seed",), {"type": int, "default": 42}))
def _colour_model_comparison(spark, ns):
    result = colour_ml.compare_classifiers(read_csv(spark, ns.input, COLOUR_SCHEMA), ns.seed)
    result.show(truncate=False)
    return result


@job("tmax_train", IN, (("model",), {}), (("--max-iter",), {"type": int, "default": 100}))
def _tmax_train(spark, ns):
    model, validation = forecast_ml.train_forecaster(read_csv(spark, ns.input, DAILY_TMAX_SCHEMA), max_iter=ns.max_iter)
    forecast_ml.save_model(model, ns.model)
    result = regression_metrics(forecast_ml.score_pairs(model, validation), "tmax", "prediction")
    result.show(truncate=False)
    return result


@job("tmax_test", (("model",), {}), IN)
def _tmax_test(spark, ns):
    model = forecast_ml.load_model(ns.model)
    scored = model.transform(read_csv(spark, ns.input, DAILY_TMAX_SCHEMA))
    kept = scored.where(F.col("tmax").isNotNull() & F.col("yesterday_tmax").isNotNull())
    result = regression_metrics(kept, "tmax", "prediction")
    result.show(truncate=False)
    return result


@job("tmax_tomorrow", (("model",), {}), IN)
def _tmax_tomorrow(spark, ns):
    result = forecast_ml.forecast_next_day(forecast_ml.load_model(ns.model), read_csv(spark, ns.input, DAILY_TMAX_SCHEMA))
    result.show(truncate=False)
    return result


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> DataFrame | None:
    parser = argparse.ArgumentParser(prog="kestrel", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name, add in PARSERS.items():
        add(sub.add_parser(name))
    ns = parser.parse_args(argv)
    session = spark or SparkSession.builder.appName(f"kestrel {ns.job}").getOrCreate()
    return JOBS[ns.job](session, ns)
