"""How training rows are dealt out over the cluster before a model is fitted on them."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from kestrel.ml.forecast import train_forecaster
from kestrel.ml.split import dealt_evenly
from kestrel.plans.colour import colour_forest_classifier
from kestrel.sources.schemas import DAILY_TMAX_SCHEMA
from tests.conftest import rows


def _parts_of_fit(monkeypatch, estimator):
    """The sizes of the partitions that each fit of ``estimator`` gets, as a list that fills up."""
    sizes, fit = [], estimator._fit

    def seen(self, dataset):
        sizes.append([r["count"] for r in dataset.groupBy(F.spark_partition_id()).count().collect()])
        return fit(self, dataset)

    monkeypatch.setattr(estimator, "_fit", seen)
    return sizes


def test_every_row_is_kept_and_no_part_is_large(spark):
    one = spark.range(1000).selectExpr("id % 3 AS a", "if(id % 7 = 0, NULL, 'same') AS b").coalesce(1)
    dealt = dealt_evenly(one, least=100)
    sizes = [len(part) for part in dealt.rdd.glom().collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) < 5  # one part for each core, though most rows are alike
    assert sorted(map(str, rows(dealt))) == sorted(map(str, rows(one)))
    assert rows(dealt) == rows(dealt_evenly(one, least=100))
    assert dealt_evenly(one).rdd.getNumPartitions() == 1
    assert dealt_evenly(one, most=100).rdd.getNumPartitions() == 10
    assert rows(dealt_evenly(one.limit(0))) == []


def test_the_forecaster_learns_from_even_parts(spark, monkeypatch):
    # Made-up daily maxima of 40 stations, 20,000 in all.
    days = [dt.date(2030, 1, 1) + dt.timedelta(days=i) for i in range(500)]
    data = [(f"S{s}", day, float(s), 0.0, 0.0, float((s + i) % 11)) for s in range(40) for i, day in enumerate(days)]
    sizes = _parts_of_fit(monkeypatch, GBTRegressor)
    train_forecaster(spark.createDataFrame(data, DAILY_TMAX_SCHEMA), max_iter=1)
    assert len(sizes[0]) == 2 and max(sizes[0]) - min(sizes[0]) < 100


def test_the_colour_forest_learns_from_even_parts(spark, monkeypatch, tmp_path):
    # Made-up samples in one file: 16,000, of which about 12,000 are for training.
    made = spark.range(16_000).selectExpr(
        "int(id % 256) AS R", "int(id % 7) AS G", "int(id % 11) AS B", "if(id % 256 < 100, 'dark', 'light') AS word", "'good' AS confidence")
    made.coalesce(1).write.parquet(str(tmp_path / "colour_samples.parquet"))
    sizes = _parts_of_fit(monkeypatch, RandomForestClassifier)
    assert colour_forest_classifier(spark, str(tmp_path)).count() == 16_000
    assert len(sizes[0]) == 2 and max(sizes[0]) - min(sizes[0]) < 100
