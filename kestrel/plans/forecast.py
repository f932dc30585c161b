"""Daily-maximum forecasting queries over ``daily_tmax``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.ml import forecast as ml
from kestrel.ml.metrics import regression_metrics
from kestrel.operators.weather import previous_day_features
from kestrel.session import scratch_path
from kestrel.sources.tables import load_table

SEED = 42

PERSISTENCE_BASELINE_SQL = """
WITH pairs AS (
    SELECT t.tmax::DOUBLE AS actual, y.tmax::DOUBLE AS predicted
    FROM daily_tmax t JOIN daily_tmax y ON t.station = y.station AND y.date = t.date - 1
    WHERE t.tmax IS NOT NULL AND y.tmax IS NOT NULL
),
stats AS (
    SELECT count(*) AS n, sum((actual - predicted) ^ 2) AS sse, avg(actual) AS mean FROM pairs
),
sst AS (SELECT sum((actual - (SELECT mean FROM stats)) ^ 2) AS sst FROM pairs)
SELECT n::BIGINT AS n,
       CASE WHEN sst > 0 THEN 1 - sse / sst END AS r2,
       CASE WHEN n > 0 THEN sqrt(sse / n) END AS rmse
FROM stats, sst
"""



def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "daily_tmax", ["station", "date", "latitude", "longitude", "elevation", "tmax"])


def persistence_baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """r2 and rmse of predicting each day's maximum by the previous day's."""
    pairs = previous_day_features(_raw(spark, tables_dir))
    kept = pairs.where(F.col("tmax").isNotNull() & F.col("yesterday_tmax").isNotNull())
    return regression_metrics(kept, "tmax", "yesterday_tmax")


def tmax_train_job(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                   max_iter: int = 100) -> DataFrame:
    """Fit the gradient-boosted forecaster, save it to ``model_path`` (overwriting) and
    return its validation metrics (n, r2, rmse)."""
    model, validation = ml.train_forecaster(_raw(spark, tables_dir), max_iter=max_iter, seed=SEED)
    ml.save_model(model, model_path or scratch_path(spark, "tmax-model"))
    return regression_metrics(ml.score_pairs(model, validation), "tmax", "prediction")


def _model(spark: SparkSession, tables_dir: str, model_path: str | None, max_iter: int):
    if model_path is None:
        model_path = scratch_path(spark, "tmax-model")
        tmax_train_job(spark, tables_dir, model_path, max_iter)
    return ml.load_model(model_path)


def tmax_test_job(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                  max_iter: int = 100) -> DataFrame:
    """Reload a saved forecaster and report r2 and rmse on raw daily rows.

    Without ``model_path`` a model is first trained and saved to a fresh
    folder under the shared checkpoint folder.
    """
    if model_path is None:
        model_path = scratch_path(spark, "tmax-model")
        tmax_train_job(spark, tables_dir, model_path, max_iter)
    scored = ml.score_saved_model(model_path, _raw(spark, tables_dir))
    kept = scored.where(F.col("tmax").isNotNull() & F.col("yesterday_tmax").isNotNull())
    return regression_metrics(kept, "tmax", "prediction")


def tmax_tomorrow_job(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                      max_iter: int = 100) -> DataFrame:
    """Forecast each station's maximum for the day after its latest observation."""
    model = _model(spark, tables_dir, model_path, max_iter)
    return ml.forecast_next_day(model, _raw(spark, tables_dir))
