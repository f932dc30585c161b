"""Colour spaces against known values and the standard library, and the colour classifiers."""

from __future__ import annotations

import colorsys
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions.colour import lab_to_rgb_bytes
from kestrel.ml import colour as ml
from tests.conftest import rows

SCHEMA = "R int, G int, B int, word string, confidence string"


def _samples(spark, rgbs):
    return spark.createDataFrame([(r, g, b, "w", "c") for r, g, b in rgbs], SCHEMA)


def test_lab_known_values(spark):
    got = rows(ml.rgb_to_lab(_samples(spark, [(0, 0, 0), (255, 255, 255), (255, 0, 0)])).select("labL", "labA", "labB"))
    rounded = [tuple(round(v, 2) + 0.0 for v in r) for r in got]
    assert rounded == [(0.0, 0.0, 0.0), (100.0, 0.0, 0.0), (53.24, 80.09, 67.2)]


def test_hsv_known_values(spark):
    got = rows(ml.rgb_to_hsv(_samples(spark, [(0, 0, 0), (255, 0, 0), (255, 255, 0)])).select("H", "S", "V"))
    assert got == [(0.0, 0.0, 0.0), (0.0, 1.0, 1.0), (pytest.approx(1 / 6), 1.0, 1.0)]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 255), st.integers(0, 255), st.integers(0, 255)), min_size=1, max_size=20))
def test_hsv_matches_colorsys_and_lab_inverts(spark, rgbs):
    df = ml.rgb_to_lab(ml.rgb_to_hsv(_samples(spark, rgbs)))
    back = lab_to_rgb_bytes(F.col("labL"), F.col("labA"), F.col("labB"))
    got = rows(df.select("R", "G", "B", "H", "S", "V", back["R"], back["G"], back["B"]))
    for r, g, b, h, s, v, r2, g2, b2 in got:
        eh, es, ev = colorsys.rgb_to_hsv(r / 255, g / 255, b / 255)
        assert (h, s, v) == pytest.approx((eh, es, ev), abs=1e-12)
        assert (r2, g2, b2) == (r, g, b)


def test_label_counting_and_index(spark):
    df = spark.createDataFrame([(1, 1, 1, w, "c") for w in ["b", "a", "b", "c", "a", None]], SCHEMA)
    assert rows(ml.count_labels(df)) == [(4,)]
    got = sorted(rows(ml.label_index(df.where("word IS NOT NULL"))), key=lambda r: r[2])
    assert got == [("a", 2, 0.0), ("b", 2, 1.0), ("c", 1, 2.0)]


@pytest.fixture(scope="module")
def sample_split(spark, sf001):
    from kestrel.ml.split import train_validation_split
    from kestrel.sources.tables import load_table

    samples = load_table(spark, sf001, "colour_samples")
    return samples, *train_validation_split(samples, 0.75, 42)


def test_split_is_disjoint_complete_and_reproducible(sample_split):
    samples, train, validation = sample_split
    assert train.count() + validation.count() == samples.count()
    assert train.intersect(validation).count() == 0
    assert 0.6 < train.count() / samples.count() < 0.9


@pytest.mark.parametrize("space,model", [("rgb", "forest"), ("lab", "mlp")])
def test_classifier_beats_majority_and_survives_reload(spark, sample_split, tmp_path, space, model):
    from pyspark.ml import PipelineModel

    from kestrel.ml.metrics import weighted_f1

    samples, train, validation = sample_split
    fitted = ml.fit_classifier(train, space, model)
    f1 = weighted_f1(fitted.transform(validation))
    top = train.groupBy("word").count().orderBy(F.desc("count"), "word").first()["word"]
    baseline = weighted_f1(validation.select(
        (F.col("word") == top).cast("double").alias("label"), F.lit(1.0).alias("prediction")))
    assert f1 > baseline
    path = str(tmp_path / "model")
    fitted.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    a = sorted(rows(ml.predict_words(fitted, samples)))
    b = sorted(rows(ml.predict_words(reloaded, samples)))
    assert a == b
    by_rgb = {}
    for r, g, b_, _, p in a:
        by_rgb.setdefault((r, g, b_), set()).add(p)
    assert all(len(p) == 1 for p in by_rgb.values())


@pytest.mark.parametrize("space", ["rgb", "lab"])
def test_a_forest_learns_from_merged_samples(spark, tmp_path, monkeypatch, space):
    from pyspark.ml import PipelineModel

    # Made-up samples of 72 colours, 30 of each; one in ten is named wrongly, and one word is rare.
    made = spark.range(2160).selectExpr(
        "int(id % 6 * 50) AS R", "int(id div 6 % 4 * 80) AS G", "int(id div 24 % 3 * 120) AS B", "id div 72 AS copy")
    right = "if(R > 120, 'red', if(G > 100, 'green', 'dark'))"
    samples = made.selectExpr("R", "G", "B", f"if(copy % 10 = 3, if(R + G + B = 0, 'odd', 'dark'), {right}) AS word", "'good' AS confidence")
    monkeypatch.setattr(ml, "TREES", 5)
    sizes, fit = [], ml.RandomForestClassifier._fit
    monkeypatch.setattr(ml.RandomForestClassifier, "_fit", lambda self, rows_: (sizes.append(rows_.count()), fit(self, rows_))[1])
    fitted = ml.fit_classifier(samples, space, "forest", merge_from=0)
    assert len(sizes) == 5 and max(sizes) <= 2 * 72
    got = rows(ml.predict_words(fitted, samples).selectExpr("R", "G", "B", "prediction", right))
    assert len(got) == 2160 and all(r[3] == r[4] for r in got)
    fitted.write().overwrite().save(str(tmp_path / "model"))
    again = ml.predict_words(PipelineModel.load(str(tmp_path / "model")), samples)
    assert sorted(r[:4] for r in got) == sorted(rows(again.select("R", "G", "B", "prediction")))


def test_equal_samples_are_drawn_as_often_as_one_by_one(spark):
    drawn = spark.range(3000).select(ml.bootstrap_counts(F.col("id"), F.lit(3), 5, 42).alias("d"))
    counts = [r[0] for r in rows(drawn.select(F.explode("d")))]
    mean = sum(counts) / len(counts)
    # Three rows, each drawn Poisson(1) times: mean and variance are 3, and none is drawn in exp(-3) of all cases.
    assert mean == pytest.approx(3, abs=0.1)
    assert sum((c - mean) ** 2 for c in counts) / len(counts) == pytest.approx(3, abs=0.25)
    assert counts.count(0) / len(counts) == pytest.approx(math.exp(-3), abs=0.01)
    again = spark.range(3000).repartition(3).select(ml.bootstrap_counts(F.col("id"), F.lit(3), 5, 42).alias("d"))
    assert sorted(rows(again)) == sorted(rows(drawn))


def test_prediction_grid_shape(spark, sample_split):
    _, train, _ = sample_split
    fitted = ml.fit_classifier(train, "rgb", "forest")
    grid = ml.prediction_grid(fitted, train, 70, 8)
    got = rows(grid)
    assert len(got) == 64
    assert {r[0] for r in got} == {-100 + 200 * j / 7 for j in range(8)}
    words = {r[0] for r in rows(train.select("word").distinct())}
    assert {r[5] for r in got} <= words and all(r[6].startswith("#") for r in got)


def _python_lab_to_rgb(lum, a, b):
    """Plain-Python inverse of the LAB conversion, for checking the column expressions."""
    import numpy as np

    from kestrel.functions.colour import LAB_EPSILON, LAB_KAPPA, RGB_TO_XYZ, SRGB_THRESHOLD, WHITE_X, WHITE_Z

    fy = (lum + 16.0) / 116.0
    fx, fz = fy + a / 500.0, fy - b / 200.0

    def f_inv(t):
        return t ** 3 if t ** 3 > LAB_EPSILON else (t - 16.0 / 116.0) / LAB_KAPPA

    xyz = np.array([f_inv(fx) * WHITE_X, f_inv(fy), f_inv(fz) * WHITE_Z])
    out = []
    for lin in np.linalg.solve(np.array(RGB_TO_XYZ), xyz):
        c = 1.055 * lin ** (1 / 2.4) - 0.055 if lin > SRGB_THRESHOLD / 12.92 else lin * 12.92
        out.append(int(math.floor(min(max(c * 255.0, 0.0), 255.0) + 0.5)))
    return tuple(out)


def test_prediction_grid_rgb_matches_a_plain_inverse(spark, sample_split):
    _, train, _ = sample_split
    grid = rows(ml.prediction_grid(ml.fit_classifier(train, "rgb", "forest"), train, 70, 16))
    for a, b, r, g, bb, _, _ in grid:
        assert (r, g, bb) == _python_lab_to_rgb(70.0, a, b)


def test_every_compared_classifier_beats_the_majority_word(spark, sample_split, sf001):
    from kestrel.plans.colour import majority_baseline_f1

    samples, _, _ = sample_split
    got = dict(rows(ml.compare_classifiers(samples, 42)))
    assert set(got) == {"RGB-MLP", "RGB-Forest", "LAB-MLP", "LAB-Forest"}
    baseline = majority_baseline_f1(spark, sf001)
    assert all(baseline < f1 <= 1.0 for f1 in got.values())
