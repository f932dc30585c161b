"""Model metrics computed as single aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(predictions: DataFrame, label: str = "tmax", prediction: str = "prediction") -> DataFrame:
    """(n, r2, rmse): r2 = 1 - SSE/SST and rmse = sqrt(SSE/n), in one pass.

    SST is n times the population variance of the label.  r2 is null when
    SST is zero, rmse when there are no rows.
    """
    y = F.col(label).cast("double")
    err = y - F.col(prediction).cast("double")
    stats = predictions.agg(
        F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"), F.var_pop(y).alias("var")
    )
    sst = F.col("var") * F.col("n")
    return stats.select(
        "n",
        F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"),
        F.when(F.col("n") > 0, F.sqrt(F.col("sse") / F.col("n"))).alias("rmse"),
    )


def weighted_f1(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """Class-size-weighted F1 of a prediction column."""
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    evaluator = MulticlassClassificationEvaluator(labelCol=label, predictionCol=prediction, metricName="f1")
    return float(evaluator.evaluate(predictions))
