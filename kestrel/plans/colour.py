"""Colour-word classification queries over ``colour_samples``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.ml import colour as ml
from kestrel.ml.metrics import weighted_f1
from kestrel.ml.split import dealt_evenly, mark_split, train_validation_split
from kestrel.sources.tables import load_table

SEED = 42

_LIN = "(CASE WHEN {c} > 0.04045 THEN pow(({c} + 0.055) / 1.055, 2.4) ELSE {c} / 12.92 END)"
_F = "(CASE WHEN {t} > 0.008856 THEN pow({t}, 1.0 / 3.0) ELSE 7.787 * {t} + 16.0 / 116.0 END)"

RGB_TO_LAB_SQL = f"""
WITH lin AS (
    SELECT *, {_LIN.format(c='(R::DOUBLE / 255.0)')} AS lr, {_LIN.format(c='(G::DOUBLE / 255.0)')} AS lg,
           {_LIN.format(c='(B::DOUBLE / 255.0)')} AS lb
    FROM colour_samples
),
xyz AS (
    SELECT *, (0.412453 * lr + 0.357580 * lg + 0.180423 * lb) / 0.95047 AS x,
              (0.212671 * lr + 0.715160 * lg + 0.072169 * lb) AS y,
              (0.019334 * lr + 0.119193 * lg + 0.950227 * lb) / 1.08883 AS z
    FROM lin
),
f AS (SELECT *, {_F.format(t='x')} AS fx, {_F.format(t='y')} AS fy, {_F.format(t='z')} AS fz FROM xyz)
SELECT R, G, B, word, confidence,
       (116.0 * fy - 16.0)::DOUBLE AS labL, (500.0 * (fx - fy))::DOUBLE AS labA, (200.0 * (fy - fz))::DOUBLE AS labB
FROM f
"""

RGB_TO_HSV_SQL = """
WITH c AS (SELECT *, R::DOUBLE / 255.0 AS cr, G::DOUBLE / 255.0 AS cg, B::DOUBLE / 255.0 AS cb FROM colour_samples),
m AS (SELECT *, greatest(cr, cg, cb) AS cmax, greatest(cr, cg, cb) - least(cr, cg, cb) AS spread FROM c),
h AS (
    SELECT *, CASE WHEN spread = 0 THEN 0.0
                   WHEN cr > cg AND cr > cb THEN (cg - cb) / spread
                   WHEN cg > cb THEN 2.0 + (cb - cr) / spread
                   ELSE 4.0 + (cr - cg) / spread END AS sixh
    FROM m
)
SELECT R, G, B, word, confidence,
       (CASE WHEN sixh < 0 THEN sixh / 6.0 + 1.0 ELSE sixh / 6.0 END)::DOUBLE AS H,
       (CASE WHEN spread = 0 THEN 0.0 ELSE spread / cmax END)::DOUBLE AS S,
       cmax::DOUBLE AS V
FROM h
"""

COUNT_DISTINCT_LABELS_SQL = """
SELECT (count(DISTINCT word) + max(CASE WHEN word IS NULL THEN 1 ELSE 0 END))::BIGINT AS n FROM colour_samples
"""

COLOUR_LABEL_INDEX_SQL = """
SELECT word, count(*)::BIGINT AS rows,
       (row_number() OVER (ORDER BY count(*) DESC, word ASC) - 1)::DOUBLE AS label
FROM colour_samples GROUP BY word
"""


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "colour_samples", ["R", "G", "B", "word", "confidence"])


def rgb_to_lab_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour samples with CIE LAB coordinates."""
    return ml.rgb_to_lab(_samples(spark, tables_dir))


def rgb_to_hsv_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour samples with hue, saturation and value."""
    return ml.rgb_to_hsv(_samples(spark, tables_dir))


def count_distinct_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct colour words (sizes the perceptron's output layer)."""
    return ml.count_labels(_samples(spark, tables_dir))


def colour_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Colour words numbered by falling frequency."""
    return ml.label_index(_samples(spark, tables_dir))


def split_colour_samples(spark: SparkSession, tables_dir: str, fraction: float = 0.75,
                                 seed: int = SEED) -> DataFrame:
    """Colour samples marked ``train`` or ``validation`` by a seeded hash split."""
    return mark_split(_samples(spark, tables_dir), fraction, seed)


def _fit(spark, tables_dir, space, model):
    samples = _samples(spark, tables_dir)
    train, validation = train_validation_split(samples, 0.75, SEED)
    n_labels = ml.count_labels(samples).first()["n"] if model == "mlp" else None
    train = dealt_evenly(train).cache()
    fitted = ml.fit_classifier(train, space, model, n_labels, SEED)
    train.unpersist()
    return samples, validation, fitted


def colour_forest_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random forest on RGB features predicting a colour word for every sample."""
    samples, _, model = _fit(spark, tables_dir, "rgb", "forest")
    return ml.predict_words(model, samples)


def colour_mlp_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A multilayer perceptron on LAB features predicting a colour word for every sample."""
    samples, _, model = _fit(spark, tables_dir, "lab", "mlp")
    return ml.predict_words(model, samples)


def colour_prediction_grid(spark: SparkSession, tables_dir: str, lum: float = 70.0, resolution: int = 256,
                           space: str = "rgb", model: str = "forest") -> DataFrame:
    """A classifier's predictions over a LAB slice at luminance ``lum`` (default: the RGB forest's)."""
    samples, _, fitted = _fit(spark, tables_dir, space, model)
    return ml.prediction_grid(fitted, samples, lum, resolution)


def colour_model_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 of RGB and LAB perceptrons and forests fitted on one cached split."""
    return ml.compare_classifiers(_samples(spark, tables_dir), SEED)


def majority_baseline_f1(spark: SparkSession, tables_dir: str) -> float:
    """Weighted F1 of always predicting the most frequent training word on the validation rows."""
    samples = _samples(spark, tables_dir)
    train, validation = train_validation_split(samples, 0.75, SEED)
    top = train.groupBy("word").count().orderBy(F.desc("count"), "word").first()["word"]
    labelled = validation.select(
        (F.col("word") == F.lit(top)).cast("double").alias("label"), F.lit(1.0).alias("prediction")
    )
    return weighted_f1(labelled)
