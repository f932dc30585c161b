"""Streaming queries over files arriving in batches: final state equals the batch answer,
for any micro-batching and across a restart."""

from __future__ import annotations

import datetime as dt

import pytest

from kestrel.operators import messages as ops
from kestrel.plans import streams
from tests.conftest import rows

MSG = "topic string, partition int, offset bigint, timestamp timestamp_ntz, key binary, value binary"


def _messages(spark, values, start=0):
    t = dt.datetime(2031, 1, 1)
    return spark.createDataFrame(
        [("xy", 0, start + i, t, None, v.encode("utf-8")) for i, v in enumerate(values)], MSG
    )


def _write_table_folder(df, folder, name, part):
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_point_decoding_sets_malformed_messages_aside(spark):
    msgs = _messages(spark, ["1 2", "1.5 -2e1 9", "x=1 y", "7", "", "inf 1", "3  4", " 1 2"])
    assert rows(ops.stream_points(msgs).select("x", "y")) == [(1.0, 2.0), (1.5, -20.0)]
    assert len(rows(ops.malformed_points(msgs))) == 6


def test_regression_is_null_for_constant_x_and_exact_for_a_line(spark):
    const = ops.batch_regression(_messages(spark, ["2 1", "2 5"]))
    assert rows(const.select("n", "slope", "intercept")) == [(2, None, None)]
    line = ops.batch_regression(_messages(spark, ["0 1", "1 3", "2 5"]))
    (n, slope, intercept), = rows(line.select("n", "slope", "intercept"))
    assert n == 3 and slope == pytest.approx(2.0) and intercept == pytest.approx(1.0)
    one = ops.batch_regression(_messages(spark, ["4 9"]))
    assert rows(one) == [(4.0, 9.0, 36.0, 16.0, 1, None, None)]
    empty = ops.batch_regression(_messages(spark, ["junk"]))
    assert rows(empty.select("n", "slope")) == [(0, None)]


def test_stream_regression_survives_restart_and_matches_batch(spark, tmp_path):
    folder = str(tmp_path / "tables")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    first = _messages(spark, ["0 1", "1 3", "bad"])
    second = _messages(spark, ["2 5", "3 7.5", "3 7.5"], start=3)
    _write_table_folder(first, folder, "xy_messages", 0)
    streams.stream_regression_job(spark, folder, output=out, checkpoint=cp)
    _write_table_folder(second, folder, "xy_messages", 1)
    got = rows(streams.stream_regression_job(spark, folder, output=out, checkpoint=cp))
    want = rows(ops.batch_regression(first.unionByName(second)))
    assert got[0][4] == want[0][4] == 5
    assert got[0] == pytest.approx(want[0])
    # A third run with no new files changes nothing.
    assert rows(streams.stream_regression_job(spark, folder, output=out, checkpoint=cp)) == got


def test_host_traffic_stream_matches_batch_with_many_micro_batches(spark, tmp_path):
    from kestrel.operators.logs import host_traffic, parse_access_log

    folder = str(tmp_path / "tables")
    # Made-up log lines for the test, out of time order and with one repeat.
    lines = [
        'a - - [02/Apr/2031:10:00:00 +0000] "GET / HTTP/1.0" 200 5',
        'b - - [01/Apr/2031:10:00:00 +0000] "GET / HTTP/1.0" 200 6',
        'a - - [01/Apr/2031:09:00:00 +0000] "GET / HTTP/1.0" 200 7',
        'a - - [01/Apr/2031:09:00:00 +0000] "GET / HTTP/1.0" 200 7',
        "junk",
    ]
    for i, line in enumerate(lines):
        spark.createDataFrame([(line,)], "value string").write.mode("append").parquet(f"{folder}/access_log.parquet")
    got = sorted(rows(streams.host_traffic_stream(spark, folder, trigger={"availableNow": True})))
    batch = sorted(rows(host_traffic(parse_access_log(spark.read.parquet(f"{folder}/access_log.parquet")))))
    assert got == batch == [("a", 3, 19), ("b", 1, 6)]
    # One file per micro-batch: as many micro-batches as files, same final state.
    import os

    out = str(tmp_path / "one-by-one")
    assert sorted(rows(streams.host_traffic_stream(spark, folder, output=out, max_files_per_trigger=1))) == batch
    files = [f for f in os.listdir(f"{folder}/access_log.parquet") if f.endswith(".parquet")]
    assert len([d for d in os.listdir(f"{out}/changes") if d.startswith("batch=")]) == len(files) >= 5


def test_call_records_stream_and_hourly_counts(spark, tmp_path):
    folder = str(tmp_path / "tables")
    # Made-up call records for the test: one valid, one truncated, one with end before start.
    payload = (
        "AAAAAAAA00, 20310114 174939, 20310114 175541, 1.0|2.0, 3.0|4.0, 111, 222, 1, 0\n"
        "BBBBBBBB01, 20310114 1749\n"
        "CCCCCCCC02, 20310114 180000, 20310114 175950, 1.0|2.0, 3.0|4.0, 333, , 0, 1\n"
    )
    df = spark.createDataFrame([("calls", 0, 0, dt.datetime(2031, 2, 1), None, payload.encode())], MSG)
    df.write.parquet(f"{folder}/call_messages.parquet")
    recs = rows(streams.call_record_stream_job(spark, folder).orderBy("customer_id"))
    assert [r[0] for r in recs] == ["AAAAAAAA00", "CCCCCCCC02"]
    assert recs[1][6] == ""
    secs = sorted(rows(streams.call_seconds_per_customer_stream(spark, folder)))
    assert secs == [("AAAAAAAA00", 1, 362), ("CCCCCCCC02", 1, -10)]
    hours = sorted(rows(streams.calls_per_hour_stream(spark, folder)))
    assert hours == [(dt.datetime(2031, 1, 14, 17), 1), (dt.datetime(2031, 1, 14, 18), 1)]


def test_bytes_that_are_not_text_are_set_aside_and_good_lines_survive(spark, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    # Deliberately corrupted payloads for the test.
    record = b"AAAAAAAA00, 20310114 174939, 20310114 175541, 1|2, 3|4, 111, 222, 1, 0\n"
    message = lambda offset, value: ("topic", 0, offset, dt.datetime(2031, 2, 1), None, value)
    spark.createDataFrame([message(0, b"1 2"), message(1, b"\xff 3")], MSG).write.parquet(f"{folder}/xy_messages.parquet")
    spark.createDataFrame([message(0, b"\xff\xfe, 2031\n" + record)], MSG).write.parquet(f"{folder}/call_messages.parquet")
    for _ in range(2):  # a restart repeats nothing
        assert rows(streams.stream_points(spark, folder, output=f"{out}/xy")) == [(0, 0, 1.0, 2.0)]
        assert [bytes(r.value) for r in spark.read.parquet(f"{out}/xy/quarantine").collect()] == [b"\xff 3"]
        assert [r.customer_id for r in streams.call_record_stream_job(spark, folder, output=f"{out}/calls").collect()] == ["AAAAAAAA00"]
        assert spark.read.parquet(f"{out}/calls/quarantine").count() == 1


def test_regression_of_epoch_seconds(spark):
    line = ops.batch_regression(_messages(spark, [f"{1_900_000_000 + i} {4 * i}" for i in range(3)])).first()
    assert line.slope == pytest.approx(4.0)
    two = ops.batch_regression(_messages(spark, ["1000000000 1", "1000000001 2"])).first()
    assert two.slope == pytest.approx(1.0)


def test_generic_runner_writes_any_file_sink(spark, tmp_path):
    from kestrel.streaming.runner import run_stream
    from kestrel.streaming.sources import stream_messages
    from kestrel.sources.schemas import MESSAGE_SCHEMA

    folder = str(tmp_path / "xy")
    _messages(spark, ["1 2", "3 4", "bad"]).write.parquet(folder)
    points = ops.stream_points(stream_messages(spark, "parquet", {"path": folder}, MESSAGE_SCHEMA))
    out = str(tmp_path / "json")
    run_stream(points, "json", str(tmp_path / "cp"), "append", {"path": out})
    assert sorted((r.x, r.y) for r in spark.read.json(out).collect()) == [(1.0, 2.0), (3.0, 4.0)]
