"""The command-line jobs end to end on small raw files built by the test."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

from kestrel.jobs import main


def _texts(spark, path):
    return sorted(r.value for r in spark.read.text(str(path)).collect())


def test_word_count_job_reads_gzip_text(spark, tmp_path):
    src = tmp_path / "lines.txt.gz"
    with gzip.open(src, "wt") as f:
        f.write("It's a cat.\nA CAT!\n")
    main(["word_count", str(src), str(tmp_path / "out")], spark)
    assert _texts(spark, tmp_path / "out") == ["a 2", "cat 2", "it 1", "s 1"]


def test_comment_jobs_read_json_lines(spark, tmp_path):
    src = tmp_path / "comments.json"
    # Made-up comment records for the test.
    recs = [{"subreddit": "ex", "score": 3, "author": "a"}, {"subreddit": "ex", "score": -1, "author": "b"},
            {"subreddit": "yy", "score": 4}]
    src.write_text("\n".join(json.dumps(r) for r in recs) + "\n\n")
    main(["subreddit_average", str(src), str(tmp_path / "avg")], spark)
    assert _texts(spark, tmp_path / "avg") == ["ex,1.0", "yy,4.0"]
    main(["comment_sign_split", str(src), str(tmp_path / "split")], spark)
    assert {"side=negative", "side=positive"} <= set(os.listdir(tmp_path / "split"))
    main(["relative_score", str(src), str(tmp_path / "rel"), "--broadcast"], spark)
    assert _texts(spark, tmp_path / "rel") == ['[-1.0,"b"]', "[1.0,null]", '[3.0,"a"]']


def test_page_count_jobs_read_raw_files(spark, tmp_path):
    folder = tmp_path / "pc"
    folder.mkdir()
    (folder / "pagecounts-20160801-120000").write_text("20160801-12 en A 5 1\n20160801-12 en B 5 1\n20160801-12 EN C 9 1\n")
    (folder / "pagecounts-20160801-130000").write_text("20160801-12 en D 1 1\n")
    main(["hourly_peak_views", str(folder), str(tmp_path / "peak")], spark)
    assert _texts(spark, tmp_path / "peak") == ["20160801-12\t5"]
    main(["hourly_top_page", str(folder), str(tmp_path / "top")], spark)
    assert _texts(spark, tmp_path / "top") == ["20160801-12\t(9, 'C')"]
    main(["hourly_top_pages_ties", str(folder), str(tmp_path / "ties"), "--file-hour"], spark)
    got = sorted(tuple(r) for r in spark.read.json(str(tmp_path / "ties")).select("hour", "title").collect())
    assert got == [("20160801-12", "A"), ("20160801-12", "B"), ("20160801-13", "D")]


def test_weather_jobs_read_headerless_csv(spark, tmp_path):
    src = tmp_path / "obs.csv"
    src.write_text(
        "CA1,20300101,TMAX,100,,,S,\nCA1,20300101,TMIN,20,,,S,\nCA2,20300101,TMAX,50,,,S,\nCA2,20300101,TMIN,0,,,S,\n"
    )
    main(["weather_etl", str(src), str(tmp_path / "etl")], spark)
    assert spark.read.json(str(tmp_path / "etl")).count() == 2
    main(["widest_range", str(src), str(tmp_path / "w1")], spark)
    main(["widest_range", str(src), str(tmp_path / "w2"), "--sql"], spark)
    a = [tuple(r) for r in spark.read.json(str(tmp_path / "w1")).collect()]
    b = [tuple(r) for r in spark.read.json(str(tmp_path / "w2")).collect()]
    assert a == b == [("20300101", 8.0, "CA1")]


def test_log_jobs_quarantine_store_and_correlate(spark, tmp_path):
    src = tmp_path / "access.log"
    # Made-up log lines for the test.
    src.write_text(
        'a - - [01/Aug/1995:00:00:01 -0400] "GET /x HTTP/1.0" 200 10\n'
        'b - - [01/Aug/1995:00:00:02 -0400] "GET /y HTTP/1.0" 200 30\n'
        'b - - [01/Aug/1995:00:00:02 -0400] "GET /y HTTP/1.0" 200 30\n'
        'c - - [01/Aug/1995:00:00:03 -0400] "GET /z" 200 5\n'
    )
    result = main(["log_correlation", str(src), "--quarantine", str(tmp_path / "bad")], spark)
    assert _texts(spark, tmp_path / "bad") == ['c - - [01/Aug/1995:00:00:03 -0400] "GET /z" 200 5']
    (n, r, _), = [tuple(x) for x in result.collect()]
    assert n == 2 and abs(r - 1.0) < 1e-12
    target = str(tmp_path / "table")
    main(["load_logs", str(src), target], spark)
    stored = main(["stored_log_correlation", target], spark)
    assert [tuple(x) for x in stored.collect()] == [tuple(x) for x in result.collect()]


def test_shortest_path_job_writes_each_round(spark, tmp_path):
    src = tmp_path / "links.txt"
    src.write_text("1: 2\n2: 3\n3: 4\n")
    path = main(["shortest_path", str(src), str(tmp_path / "out"), "1", "3"], spark)
    assert [tuple(r) for r in path.collect()] == [(0, "1"), (1, "2"), (2, "3")]
    assert sorted(d for d in os.listdir(tmp_path / "out") if not d.startswith(".")) == ["iteration=0", "iteration=1", "path"]


def test_order_jobs_over_a_table_folder(spark, sf001, tmp_path):
    main(["order_parts_report", sf001, str(tmp_path / "r1"), "1", "2", "3"], spark)
    main(["denormalize_orders", sf001, str(tmp_path / "denorm")], spark)
    main(["denormalized_orders_report", str(tmp_path / "denorm"), str(tmp_path / "r2"), "3", "2", "1"], spark)
    assert _texts(spark, tmp_path / "r1") == _texts(spark, tmp_path / "r2")
    assert all(t.startswith("Order #") for t in _texts(spark, tmp_path / "r1"))


def test_forecast_jobs_train_test_tomorrow(spark, tmp_path):
    src = tmp_path / "tmax.csv"
    start = dt.date(2030, 1, 1)
    lines = [f"S{s},{start + dt.timedelta(days=i)},{10 * s}.0,0.0,5.0,{(i % 7) + s}.0" for s in range(2) for i in range(60)]
    src.write_text("\n".join(lines) + "\n")
    model = str(tmp_path / "model")
    trained = main(["tmax_train", str(src), model, "--max-iter", "3"], spark)
    assert trained.first()["n"] > 0
    tested = main(["tmax_test", model, str(src)], spark)
    assert tested.first()["n"] == 2 * 59
    tomorrow = main(["tmax_tomorrow", model, str(src)], spark)
    assert sorted(r["date"] for r in tomorrow.collect()) == [start + dt.timedelta(days=60)] * 2


def test_stream_jobs_over_arriving_files(spark, tmp_path):
    logs_in = tmp_path / "logs"
    logs_in.mkdir()
    # Made-up log lines for the test, arriving as two files.
    (logs_in / "a.log").write_text('h - - [01/Aug/1995:00:00:01 -0400] "GET /x HTTP/1.0" 200 10\n')
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    main(["host_traffic_stream", str(logs_in), out, cp], spark)
    (logs_in / "b.log").write_text('h - - [01/Aug/1995:00:00:02 -0400] "GET /y HTTP/1.0" 200 5\nbad\n')
    main(["host_traffic_stream", str(logs_in), out, cp], spark)
    from kestrel.streaming.runner import latest_rows

    schema = "host string, requests bigint, bytes bigint"
    from pyspark.sql.types import _parse_datatype_string

    got = [tuple(r) for r in latest_rows(spark, out, ["host"], _parse_datatype_string(schema)).collect()]
    assert got == [("h", 2, 15)]
    pages = tmp_path / "pages"
    pages.mkdir()
    (pages / "pagecounts-20160801-120000").write_text("20160801-12 en A 5 1\n20160801-12 fr B 9 1\n")
    pout, pcp = str(tmp_path / "pout"), str(tmp_path / "pcp")
    main(["hourly_views_stream", str(pages), pout, pcp], spark)
    assert [tuple(r) for r in spark.read.parquet(pout).select("hour", "views", "rows").collect()] == [("20160801-12", 5, 1)]


def test_message_stream_jobs_over_captured_topic_files(spark, tmp_path):
    from pyspark.sql.types import _parse_datatype_string

    from kestrel.operators.messages import batch_regression
    from kestrel.sources.schemas import MESSAGE_SCHEMA
    from kestrel.streaming.runner import latest_rows

    folder = str(tmp_path / "xy")
    t = dt.datetime(2031, 1, 1)
    msgs = spark.createDataFrame(
        [("xy", 0, i, t, None, v.encode()) for i, v in enumerate(["0 1", "1 3", "2 5", "oops"])], MESSAGE_SCHEMA)
    msgs.write.parquet(folder)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    main(["stream_regression", folder, out, cp, "--format", "parquet", "--timeout", "8", "--interval", "1 second"], spark)
    sums_schema = _parse_datatype_string(
        "sumx double, sumy double, sumxy double, sumx2 double, n bigint, slope double, intercept double")
    got = latest_rows(spark, out, [], sums_schema).first()
    assert got["n"] == 3 and got["sumxy"] == batch_regression(msgs).first()["sumxy"]


def test_call_record_stream_job_over_captured_topic_files(spark, tmp_path):
    from kestrel.sources.schemas import MESSAGE_SCHEMA

    folder = str(tmp_path / "calls")
    # Made-up call records for the test: one valid record and one truncated line.
    payload = "AAAAAAAA00, 20310114 174939, 20310114 175541, 1|2, 3|4, 111, 222, 1, 0\nBBBBBBBB01, 2031\n"
    spark.createDataFrame([("calls", 0, 0, dt.datetime(2031, 2, 1), None, payload.encode())], MESSAGE_SCHEMA) \
        .write.parquet(folder)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    main(["call_record_stream", folder, out, cp, "--format", "parquet"], spark)
    assert [r.customer_id for r in spark.read.parquet(f"{out}/records").collect()] == ["AAAAAAAA00"]
    assert [r.line for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["BBBBBBBB01, 2031"]
