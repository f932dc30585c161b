"""Weather operators on hand-built observations and daily maxima."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.operators import weather as ops
from kestrel.sources.files import read_csv, write_json
from kestrel.sources.schemas import DAILY_TMAX_SCHEMA, OBSERVATION_SCHEMA
from tests.conftest import rows

OBS = "station string, date string, observation string, value int, mflag string, qflag string, sflag string, obstime string"


def _obs(spark, data):
    return spark.createDataFrame(data, OBS)


def test_clean_observations_keeps_unflagged_canadian_tmax(spark):
    df = _obs(spark, [
        ("CA1", "20300101", "TMAX", -25, None, None, "S", None),
        ("CA1", "20300101", "TMAX", 30, None, "X", "S", None),
        ("US1", "20300101", "TMAX", 30, None, None, "S", None),
        ("ca2", "20300101", "TMAX", 30, None, None, "S", None),
        ("CA1", "20300101", "TMIN", 30, None, None, "S", None),
    ])
    assert rows(ops.clean_observations(df)) == [("CA1", "20300101", -2.5)]


def test_range_pairs_multiply_flag_variants_and_drop_unpaired(spark):
    df = _obs(spark, [
        ("S1", "20300101", "TMAX", 100, None, None, "a", None),
        ("S1", "20300101", "TMAX", 100, None, None, "a", None),  # exact repeat
        ("S1", "20300101", "TMAX", 100, None, None, "b", None),  # differs only in sflag
        ("S1", "20300101", "TMIN", 20, None, None, "a", None),
        ("S1", "20300101", "TMIN", 10, None, "X", "a", None),  # flagged
        ("S2", "20300101", "TMAX", 50, None, None, "a", None),  # no TMIN
        ("S3", "20300101", "TMAX", -10, None, None, "a", None),
        ("S3", "20300101", "TMIN", 0, None, None, "a", None),
    ])
    got = sorted(rows(ops.daily_range(df)))
    assert got == [("20300101", "S1", 8.0), ("20300101", "S1", 8.0), ("20300101", "S3", -1.0)]
    widest = rows(ops.widest_range(df))
    assert widest == [("20300101", "S1", 8.0), ("20300101", "S1", 8.0)]
    assert sorted(rows(ops.widest_range_sql(df))) == sorted(widest)


def test_widest_range_keeps_every_station_at_the_maximum(spark):
    df = _obs(spark, [
        ("A", "20300102", "TMAX", 30, None, None, None, None), ("A", "20300102", "TMIN", 10, None, None, None, None),
        ("B", "20300102", "TMAX", 25, None, None, None, None), ("B", "20300102", "TMIN", 5, None, None, None, None),
        ("C", "20300101", "TMAX", 1, None, None, None, None), ("C", "20300101", "TMIN", 0, None, None, None, None),
    ])
    assert rows(ops.widest_range(df)) in (
        [("20300101", "C", 0.1), ("20300102", "A", 2.0), ("20300102", "B", 2.0)],
        [("20300101", "C", 0.1), ("20300102", "B", 2.0), ("20300102", "A", 2.0)],
    )


def test_monthly_tmax(spark):
    df = _obs(spark, [
        ("A", "20300101", "TMAX", 10, None, None, None, None),
        ("A", "20300101", "TMAX", 10, None, None, None, None),
        ("A", "20300101", "TMAX", 20, None, None, "x", None),
        ("A", "20300131", "TMAX", None, None, None, None, None),
        ("A", "20300201", "TMAX", -5, None, None, None, None),
    ])
    got = sorted(rows(ops.monthly_tmax(df)))
    assert got == [("A", "203001", 2, 1, 1.5, 1.0, 2.0), ("A", "203002", 1, 1, -0.5, -0.5, -0.5)]


def _tmax(spark, data):
    return spark.createDataFrame(data, DAILY_TMAX_SCHEMA)


def test_previous_day_never_bridges_a_gap_and_crosses_years(spark):
    d = dt.date
    df = _tmax(spark, [
        ("S", d(2030, 12, 31), 1.0, 2.0, 3.0, 5.0),
        ("S", d(2031, 1, 1), 1.0, 2.0, 3.0, 6.0),
        ("S", d(2031, 1, 3), 1.0, 2.0, 3.0, 7.0),
        ("T", d(2031, 1, 2), 1.0, 2.0, 3.0, None),
        ("T", d(2031, 1, 3), 1.0, 2.0, 3.0, 8.0),
    ])
    got = sorted(rows(ops.previous_day_features(df)))
    assert got == [("S", d(2031, 1, 1), 1.0, 2.0, 3.0, 1, 6.0, 5.0), ("T", d(2031, 1, 3), 1.0, 2.0, 3.0, 3, 8.0, None)]


def _brute_steps(values, threshold):
    total = 0.0
    for i, v in enumerate(values, start=1):
        total += v
        if total >= threshold:
            return i
    return None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-60, 60)), min_size=1, max_size=40), st.integers(1, 300),
       st.integers(1, 20))
def test_steps_to_threshold_matches_a_running_sum(spark, values, threshold, gap):
    # Rows spread over several months, so the crossing can fall in any month block.
    start = dt.date(2030, 12, 1)
    data = [("S", start + dt.timedelta(days=i * gap), 0.0, 0.0, 0.0, None if v is None else float(v))
            for i, v in enumerate(values)]
    got = rows(ops.steps_to_threshold(_tmax(spark, data), threshold=float(threshold)))
    expected = _brute_steps([0.0 if v is None else float(v) for v in values], threshold)
    assert got == [("S", expected)]


def test_approx_median_is_a_station_value(spark):
    data = [("S", dt.date(2030, 1, i), 0.0, 0.0, 0.0, float(i)) for i in range(1, 30)]
    got = rows(ops.approx_median_tmax(_tmax(spark, data + [("S", dt.date(2030, 2, 1), 0.0, 0.0, 0.0, None)])))
    assert got == [("S", 29, 15.0)]


def test_csv_readers_and_gzip_json_writer(spark, tmp_path):
    src = tmp_path / "obs.csv"
    src.write_text("CA1,20300101,TMAX,-25,,,S,0700\nCA1,20300101,TMAX,10,,E,S,0700\n")
    obs = read_csv(spark, str(src), OBSERVATION_SCHEMA)
    out = tmp_path / "etl"
    write_json(ops.clean_observations(obs), str(out), compression="gzip")
    assert any(p.name.endswith(".json.gz") for p in out.iterdir())
    assert [tuple(r) for r in spark.read.json(str(out)).select("station", "date", "tmax").collect()] == [
        ("CA1", "20300101", -2.5)
    ]
    tsrc = tmp_path / "tmax.csv"
    tsrc.write_text("S,2030-01-01,1.5,2.5,3.5,4.5\n")
    assert rows(read_csv(spark, str(tsrc), DAILY_TMAX_SCHEMA)) == [("S", dt.date(2030, 1, 1), 1.5, 2.5, 3.5, 4.5)]


def test_steps_to_threshold_with_a_numeric_order(spark):
    df = spark.createDataFrame([("k", i, float(v)) for i, v in enumerate([400, 400, -900, 500, 600, 300] * 3)],
                               "key string, pos bigint, amount double")
    got = rows(ops.steps_to_threshold(df, "key", "pos", "amount", threshold=1000.0, block_width=2))
    assert got == [("k", _brute_steps([400, 400, -900, 500, 600, 300] * 3, 1000.0))]


def test_dry_spells_cross_month_boundaries_and_need_all_readings_dry(spark):
    data = [("S", d, "PRCP", v, None, None, "a", None) for d, v in [
        ("20300129", 0), ("20300130", 0), ("20300131", 0), ("20300201", 0), ("20300202", 5),
        ("20300203", 0), ("20300204", 0)]]
    data += [("S", "20300130", "PRCP", 3, None, "X", "b", None),   # flagged: ignored
             ("S", "20300203", "PRCP", 1, None, None, "b", None),   # a second reading makes the day wet
             ("T", "20300101", "PRCP", 0, None, None, "a", None)]
    got = sorted(rows(ops.dry_spells(_obs(spark, data))))
    assert got == [("S", 4, dt.date(2030, 1, 29)), ("T", 1, dt.date(2030, 1, 1))]
