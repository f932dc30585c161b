"""The temperature forecaster on a seasonal fixture, its saved form and the next-day forecast."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kestrel.ml import forecast as ml
from kestrel.ml.metrics import regression_metrics
from kestrel.sources.schemas import DAILY_TMAX_SCHEMA
from tests.conftest import rows


@pytest.fixture(scope="module")
def seasonal(spark):
    # Made-up daily maxima: season and latitude terms plus a small day-to-day wobble, with gaps.
    data = []
    for s, lat in enumerate([-40.0, -10.0, 20.0, 50.0]):
        for i in range(0, 400):
            if i % 17 == 5:
                continue
            day = dt.date(2030, 1, 1) + dt.timedelta(days=i)
            season = math.cos(2 * math.pi * (i - 200) / 365.0) * (1 if lat > 0 else -1)
            tmax = 25 - 0.3 * abs(lat) + 10 * season + 3 * math.sin(i * 1.7 + s)
            data.append((f"S{s}", day, lat, 10.0 * s, 100.0 * s, float(tmax)))
    return spark.createDataFrame(data, DAILY_TMAX_SCHEMA)


def test_forecaster_beats_persistence_and_reloads(spark, seasonal, tmp_path):
    model, validation = ml.train_forecaster(seasonal, max_iter=20)
    scored = ml.score_pairs(model, validation)
    (n, _, rmse), = rows(regression_metrics(scored, "tmax", "prediction"))
    (_, _, base), = rows(regression_metrics(validation, "tmax", "yesterday_tmax"))
    assert n > 0 and rmse < base
    path = str(tmp_path / "model")
    ml.save_model(model, path)
    again = ml.load_model(path)
    a = sorted(rows(model.transform(seasonal).select("station", "date", "prediction")))
    b = sorted(rows(again.transform(seasonal).select("station", "date", "prediction")))
    assert a == b and len(a) > 0


def test_next_day_forecast_per_station(spark, seasonal):
    model, _ = ml.train_forecaster(seasonal, max_iter=5)
    extra = spark.createDataFrame([("S0", dt.date(2031, 2, 10), -40.0, 0.0, 0.0, None)], DAILY_TMAX_SCHEMA)
    got = sorted(rows(ml.forecast_next_day(model, seasonal.unionByName(extra))))
    assert [r[0] for r in got] == ["S0", "S1", "S2", "S3"]
    assert got[0][1] == dt.date(2030, 1, 1) + dt.timedelta(days=400)
    assert all(math.isfinite(r[2]) for r in got)


def test_regression_metrics_edge_cases(spark):
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0)], "tmax double, prediction double")
    assert rows(regression_metrics(const)) == [(2, None, 1.0)]
    empty = spark.createDataFrame([], "tmax double, prediction double")
    assert rows(regression_metrics(empty)) == [(0, None, None)]


def test_stations_without_site_values_are_trained_and_forecast(spark):
    import datetime as dt

    day = lambda i: dt.date(2031, 1, 1) + dt.timedelta(days=i)
    site = {"A": (45.0, -120.0, 100.0), "B": (None, -110.0, None)}
    data = [(s, day(i), *site[s], float(i % 7)) for s in site for i in range(60)]
    raw = spark.createDataFrame(data, "station string, date date, latitude float, longitude float, elevation float, tmax float")
    model, validation = ml.train_forecaster(raw, max_iter=2)
    assert {r.station for r in ml.forecast_next_day(model, raw).collect()} == {"A", "B"}
    assert ml.score_pairs(model, validation).count() == validation.count()


def test_merged_pairs_grow_the_same_trees(spark, monkeypatch):
    # Made-up daily maxima in few distinct values, so that every value has a range of its own.
    site = {"A": (45.0, -120.0, 100.0), "B": (None, -110.0, 50.0), "C": (10.0, 5.0, None)}
    data = [
        (s, dt.date(2031 + y, 1, 1) + dt.timedelta(days=i), *site[s], float((i * i + y + k) % 9))
        for k, s in enumerate(site) for y in range(40) for i in range(20)
    ]
    raw = spark.createDataFrame(data, "station string, date date, latitude float, longitude float, elevation float, tmax float")
    sizes, fit = [], ml.GBTRegressor._fit
    monkeypatch.setattr(ml.GBTRegressor, "_fit", lambda self, rows_: (sizes.append(rows_.count()), fit(self, rows_))[1])
    plain, validation = ml.train_forecaster(raw, max_iter=10)
    merged, _ = ml.train_forecaster(raw, max_iter=10, merge_from=0)
    assert sizes[1] < sizes[0] / 2
    want, got = (
        {tuple(r[:2]): r[2] for r in rows(ml.score_pairs(m, validation).select("station", "date", "prediction"))} for m in (plain, merged)
    )
    assert len(want) > 400 and got == pytest.approx(want, abs=1e-6)


def test_a_reloaded_model_of_merged_pairs_forecasts_every_station(spark, seasonal, tmp_path):
    model, _ = ml.train_forecaster(seasonal, max_iter=3, merge_from=0)
    ml.save_model(model, str(tmp_path / "model"))
    # A station that training never saw, without a place, and warmer than any day in training.
    schema = "station string, date date, latitude float, longitude float, elevation float, tmax float"
    new = spark.createDataFrame([("new", dt.date(2031, 2, 10), None, None, None, 60.0)], schema)
    got = rows(ml.forecast_next_day(ml.load_model(str(tmp_path / "model")), seasonal.unionByName(new)))
    assert sorted(r[0] for r in got) == ["S0", "S1", "S2", "S3", "new"]
    assert all(math.isfinite(r[2]) for r in got)
