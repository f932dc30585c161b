"""Forecasting daily maximum temperature from yesterday's value and site features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import QuantileDiscretizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.ml.split import dealt_evenly, train_validation_split
from kestrel.operators.weather import PREVIOUS_DAY

FEATURES = ["site_latitude", "site_longitude", "site_elevation", "day", "yesterday_tmax"]

#: Stands for an unknown site value; below every real one, so the trees can tell it apart.
UNKNOWN_SITE = -10000

FILL_SITE = "SELECT *, " + ", ".join(
    f"coalesce({c}, float({UNKNOWN_SITE})) AS site_{c}" for c in ("latitude", "longitude", "elevation")
) + " FROM __THIS__"

#: The trees choose among this many ranges of each feature, and split no fewer pairs than these off.
RANGES = 32
LEAST_PAIRS = 30

#: From this many training pairs on, pairs that the trees cannot tell apart are merged.
MERGE_FROM = 100_000


def previous_day_stage() -> SQLTransformer:
    """First stage of a saved model, which lets it accept raw daily rows."""
    return SQLTransformer(statement=PREVIOUS_DAY.format(days="__THIS__"))


def labelled_pairs(raw: DataFrame) -> DataFrame:
    """Previous-day pairs with both tmax and yesterday_tmax present."""
    pairs = previous_day_stage().transform(raw)
    return pairs.where(F.col("tmax").isNotNull() & F.col("yesterday_tmax").isNotNull())


def merge_alike(pairs: DataFrame, by: list[str]) -> DataFrame:
    """One row for all pairs with equal ``by``: their mean tmax and, in ``pairs``, their number.

    A tree for squared loss only uses the number and the sum of the values on each
    side of a split, so it grows the same from these rows, weighted by ``pairs``.
    """
    # As plain integers the ranges keep their order; as they come, trees would take them for categories.
    ranges = [F.col(c).cast("int").alias(c) for c in by]
    return pairs.groupBy(*ranges).agg(F.avg("tmax").alias("tmax"), F.count(F.lit(1)).cast("double").alias("pairs"))


def train_forecaster(
    raw: DataFrame,
    max_iter: int = 100,
    max_depth: int = 5,
    step_size: float = 0.1,
    seed: int = 42,
    fraction: float = 0.75,
    merge_from: int = MERGE_FROM,
) -> tuple[PipelineModel, DataFrame]:
    """Fit gradient-boosted trees on previous-day pairs; return the model and validation pairs.

    Pairs are built before the seeded split, so every pair lands on exactly
    one side.  The returned model starts with the pairing stage and
    therefore scores raw daily rows.

    Boosting passes over its rows hundreds of times.  With ``merge_from`` training
    pairs or more, each feature is first cut into its ranges, at quantiles of all
    pairs, and pairs in the same ranges become one weighted row.
    """
    pairs = labelled_pairs(raw)
    train, validation = train_validation_split(pairs, fraction, seed)
    train = train.cache()
    n_pairs = train.count()
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="tmax",
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=step_size,
        lossType="squared",
        maxBins=RANGES,
        minInstancesPerNode=LEAST_PAIRS,
        seed=seed,
    )
    fill = SQLTransformer(statement=FILL_SITE)
    if n_pairs < max(merge_from, 2 * LEAST_PAIRS):
        prepare, features = [fill], FEATURES
        rows = fill.transform(dealt_evenly(train)).cache()
    else:
        filled, features = fill.transform(train), [f"{c}_range" for c in FEATURES]
        ranges = QuantileDiscretizer(
            numBuckets=RANGES, inputCols=FEATURES, outputCols=features, relativeError=0.001, handleInvalid="keep"
        ).fit(filled)
        prepare = [fill, ranges]
        rows = dealt_evenly(merge_alike(ranges.transform(filled), features)).cache()
        # The least number of pairs is now a weight; half a pair less keeps rounding out of it.
        gbt.setParams(weightCol="pairs", minInstancesPerNode=1, minWeightFractionPerNode=(LEAST_PAIRS - 0.5) / n_pairs)
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    fitted = Pipeline(stages=[assembler, gbt]).fit(rows)
    rows.unpersist()
    train.unpersist()
    return PipelineModel(stages=[previous_day_stage(), *prepare, *fitted.stages]), validation


def score_pairs(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """Score rows that are already previous-day pairs (skips the pairing stage)."""
    return PipelineModel(stages=model.stages[1:]).transform(pairs)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_saved_model(path: str, raw: DataFrame) -> DataFrame:
    """Reload a saved forecaster and score raw daily rows (it builds its own pairs)."""
    return load_model(path).transform(raw)


def next_day_inputs(raw: DataFrame) -> DataFrame:
    """Per station, its latest row with a tmax plus a placeholder for the following day.

    The latest row (greatest date, then greatest tmax) comes from a partial
    ``max(struct)`` aggregate.  The placeholder carries the site features and
    a null tmax, which is not a feature.
    """
    latest = (
        raw.where(F.col("tmax").isNotNull())
        .groupBy("station")
        .agg(F.max(F.struct("date", "tmax", "latitude", "longitude", "elevation")).alias("last"))
        .select("station", "last.*")
    )
    cols = ["station", "date", "latitude", "longitude", "elevation", "tmax"]
    placeholder = latest.select(
        "station",
        F.date_add("date", 1).alias("date"),
        "latitude",
        "longitude",
        "elevation",
        F.lit(None).cast("float").alias("tmax"),
    )
    return latest.select(*cols).unionByName(placeholder)


def forecast_next_day(model: PipelineModel, raw: DataFrame) -> DataFrame:
    """(station, date, prediction) for the day after each station's latest observation."""
    scored = model.transform(next_day_inputs(raw))
    return scored.where(F.col("tmax").isNull()).select("station", "date", F.col("prediction").cast("double"))
