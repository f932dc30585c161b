"""Colour-word classifiers on RGB or LAB features."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.feature import IndexToString, QuantileDiscretizer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.colour import (
    as_columns,
    hsv_sql,
    lab_sql,
    lab_to_rgb_bytes,
    select_sql,
)
from kestrel.ml.split import dealt_evenly

RGB = ["R", "G", "B"]
LAB = ["labL", "labA", "labB"]

#: Size of the forests; their trees choose among this many ranges of each feature.
TREES = 22
DEPTH = 20
RANGES = 32

#: From this many training samples on, samples that a forest cannot tell apart are merged.
MERGE_FROM = 100_000

#: Merged samples that are worth a task of their own while a tree grows.
MERGED_TASK_ROWS = 50_000


def rgb_to_lab(df: DataFrame, input_bytes: bool = True) -> DataFrame:
    """Adds CIE LAB (D65) coordinates labL, labA, labB."""
    return df.withColumns(as_columns(lab_sql(input_bytes=input_bytes)))


def rgb_to_hsv(df: DataFrame, input_bytes: bool = True) -> DataFrame:
    """Adds hue, saturation and value H, S, V in 0..1."""
    return df.withColumns(as_columns(hsv_sql(input_bytes=input_bytes)))


def count_labels(df: DataFrame, label: str = "word") -> DataFrame:
    """(n): exact number of distinct labels, a null label counting as one value."""
    has_null = F.max(F.when(F.col(label).isNull(), 1).otherwise(0))
    return df.agg((F.countDistinct(label) + has_null).cast("bigint").alias("n"))


def label_index(df: DataFrame, label: str = "word") -> DataFrame:
    """(word, rows, label): labels numbered by falling frequency, ties by word.

    The window runs over the aggregated label counts (one row per distinct
    label), never over the samples.
    """
    from pyspark.sql import Window

    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    order = Window.orderBy(F.col("rows").desc(), F.col(label).asc())
    return counts.select(label, "rows", (F.row_number().over(order) - 1).cast("double").alias("label"))


def assemble_features(df: DataFrame, cols: list[str], output: str = "features") -> DataFrame:
    """Packs numeric columns into one feature vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=output).transform(df)


def feature_stages(space: str) -> tuple[list, list[str]]:
    """Pipeline stages that add a feature space's columns, and their names."""
    if space == "rgb":
        return [], RGB
    if space == "lab":
        return [SQLTransformer(statement=select_sql(lab_sql()))], LAB
    raise ValueError(f"unknown colour space {space!r}")


class TreeVote(Transformer, HasInputCols, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Turns each tree's class probabilities into the forest's prediction: the class with the highest mean."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        first, *others = (vector_to_array(F.col(c)) for c in self.getInputCols())
        for tree in others:
            first = F.zip_with(first, tree, lambda a, b: a + b)
        voted = dataset.withColumn("__votes", first)
        best = F.array_position("__votes", F.array_max("__votes")) - 1
        return voted.withColumn(self.getPredictionCol(), best.cast("double")).drop("__votes", *self.getInputCols())


def bootstrap_counts(key: Column, rows: Column, trees: int, seed: int) -> Column:
    """How often each tree draws any of ``rows`` equal rows, as an array; ``key`` tells the groups of rows apart.

    A forest draws every row Poisson(1) times for each tree, so it draws n
    equal rows Poisson(n) times in all.
    """

    @F.pandas_udf("array<double>")
    def draw(keys: pd.Series, counts: pd.Series) -> pd.Series:
        drawn = (np.random.default_rng([seed, k % 2**64]).poisson(n, trees) for k, n in zip(keys.tolist(), counts.tolist()))
        return pd.Series([d.astype(float) for d in drawn])

    return draw(key, rows)


def merged_forest(train: DataFrame, cols: list[str], seed: int) -> list[Transformer]:
    """The fitted stages of a random forest on ``cols`` and ``label`` whose work hardly grows with ``train``.

    Each feature is cut into its ranges at quantiles.  Samples with equal ranges
    and labels become one row with their number: at most ``RANGES`` cubed rows
    for each label.  Every tree draws its own weights for these rows and
    grows by itself, several at a time, from a few partitions: for each of
    them, a tree counts the labels of all its nodes anew.
    """
    ranges = [f"{c}_range" for c in cols]
    cut = QuantileDiscretizer(numBuckets=RANGES, inputCols=cols, outputCols=ranges, relativeError=0.001).fit(train)
    # As plain integers the ranges keep their order; as they come, trees would take them for categories.
    by = [F.col(c).cast("int").alias(c) for c in ranges]
    merged = cut.transform(train).groupBy(*by, "label").agg(F.count(F.lit(1)).alias("rows"))
    draws = bootstrap_counts(F.xxhash64(*ranges, "label"), F.col("rows"), TREES, seed)
    assembler = VectorAssembler(inputCols=ranges, outputCol="features")
    # A tree may draw no row of a rare label, but has to know of all labels.
    label = F.col("label").alias("label", metadata=train.schema["label"].metadata)
    dealt = dealt_evenly(merged.cache(), least=MERGED_TASK_ROWS)
    rows = assembler.transform(dealt).select("features", label, draws.alias("draws")).cache()
    rows.count()
    merged.unpersist()

    def grow(tree: int):
        forest = RandomForestClassifier(
            numTrees=1, maxDepth=DEPTH, maxBins=RANGES, seed=seed + tree, featureSubsetStrategy="sqrt", bootstrap=False, weightCol="drawn",
            cacheNodeIds=True, featuresCol="features", labelCol="label", probabilityCol=f"tree_{tree}", rawPredictionCol="", predictionCol="",
        )
        return forest.fit(rows.withColumn("drawn", F.col("draws")[tree]).where("drawn > 0"))

    with ThreadPoolExecutor(min(TREES, train.sparkSession.sparkContext.defaultParallelism)) as pool:
        trees = list(pool.map(inheritable_thread_target(train.sparkSession)(grow), range(TREES)))
    rows.unpersist()
    vote = TreeVote()
    vote.set(vote.inputCols, [t.getProbabilityCol() for t in trees])
    return [cut, assembler, *trees, vote]


def fit_classifier(
    train: DataFrame,
    space: str,
    model: str,
    n_labels: int | None = None,
    seed: int = 42,
    label: str = "word",
    merge_from: int = MERGE_FROM,
) -> PipelineModel:
    """Fit a colour classifier; the fitted pipeline maps raw rows to ``predicted_word``.

    ``model`` is ``mlp`` (layers [3, 250, number of labels]) or ``forest``
    (22 trees, depth 20).  Labels are indexed by falling frequency.  With
    ``merge_from`` samples or more, a forest learns from merged samples.
    """
    indexer = StringIndexer(inputCol=label, outputCol="label", stringOrderType="frequencyDesc").fit(train)
    stages, cols = feature_stages(space)
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    to_word = IndexToString(inputCol="prediction", outputCol="predicted_word", labels=indexer.labels)
    if model == "mlp":
        k = n_labels if n_labels is not None else len(indexer.labels)
        clf = MultilayerPerceptronClassifier(layers=[3, 250, k], seed=seed, featuresCol="features", labelCol="label")
        fitted = Pipeline(stages=[*stages, indexer, assembler, clf, to_word]).fit(train)
    elif model == "forest" and train.count() >= merge_from:
        prepare = [*stages, indexer]
        forest = merged_forest(PipelineModel(stages=prepare).transform(train), cols, seed)
        fitted = PipelineModel(stages=[*prepare, *forest, to_word])
    elif model == "forest":
        # Each row's place in each tree is kept, not looked up again from the root for every level.
        clf = RandomForestClassifier(
            numTrees=TREES, maxDepth=DEPTH, seed=seed, featuresCol="features", labelCol="label", cacheNodeIds=True)
        fitted = Pipeline(stages=[*stages, indexer, assembler, clf, to_word]).fit(train)
    else:
        raise ValueError(f"unknown model {model!r}")
    # A word that training never saw gets a label of its own, which no prediction meets.
    indexer.setHandleInvalid("keep")
    return fitted


def scoring_model(model: PipelineModel) -> PipelineModel:
    """The fitted pipeline without its label indexer, for rows that carry no label."""
    from pyspark.ml.feature import StringIndexerModel

    return PipelineModel(stages=[s for s in model.stages if not isinstance(s, StringIndexerModel)])


def predict_words(model: PipelineModel, df: DataFrame) -> DataFrame:
    """(R, G, B, word, prediction) for every row of ``df``."""
    scored = scoring_model(model).transform(df)
    return scored.select("R", "G", "B", "word", F.col("predicted_word").alias("prediction"))


def word_colours(samples: DataFrame) -> DataFrame:
    """(word, display_rgb): the mean colour of each word's samples, as ``#rrggbb``."""
    mean = [F.round(F.avg(c)).cast("int") for c in RGB]
    return samples.where(F.col("word").isNotNull()).groupBy("word").agg(F.format_string("#%02x%02x%02x", *mean).alias("display_rgb"))


def prediction_grid(model: PipelineModel, samples: DataFrame, lum: float = 70.0, resolution: int = 256) -> DataFrame:
    """(labA, labB, R, G, B, word, display_rgb) over a LAB slice at luminance ``lum``.

    labA and labB each take ``resolution`` evenly spaced values from -100 to
    100 inclusive; R, G, B are the exact inverse of the LAB conversion,
    clipped to 0-255 and rounded.  ``word`` is the model's prediction and
    ``display_rgb`` the mean colour of that word's ``samples``.
    """
    last = F.lit(float(resolution - 1))
    a_index = (F.col("id") % resolution).cast("double")
    b_index = F.floor(F.col("id") / resolution).cast("double")
    grid = samples.sparkSession.range(resolution * resolution).select(
        (F.lit(-100.0) + F.lit(200.0) * a_index / last).alias("labA"),
        (F.lit(-100.0) + F.lit(200.0) * b_index / last).alias("labB"),
    )
    rgb = lab_to_rgb_bytes(F.lit(float(lum)), F.col("labA"), F.col("labB"))
    grid = grid.select("labA", "labB", *[c.alias(n) for n, c in rgb.items()])
    scored = scoring_model(model).transform(grid)
    scored = scored.select("labA", "labB", "R", "G", "B", F.col("predicted_word").alias("word"))
    return scored.join(word_colours(samples), "word", "left").select("labA", "labB", "R", "G", "B", "word", "display_rgb")


MODELS = (("RGB-MLP", "rgb", "mlp"), ("RGB-Forest", "rgb", "forest"), ("LAB-MLP", "lab", "mlp"), ("LAB-Forest", "lab", "forest"))


def compare_classifiers(samples: DataFrame, seed: int = 42, fraction: float = 0.75) -> DataFrame:
    """(model, f1): weighted F1 of RGB and LAB perceptrons and forests on one split.

    The output layer is sized by the exact number of distinct labels; all
    four pipelines are fitted on the same cached training side and scored on
    the same validation side.
    """
    from kestrel.ml.metrics import weighted_f1
    from kestrel.ml.split import train_validation_split

    spark = samples.sparkSession
    n_labels = count_labels(samples).first()["n"]
    train, validation = (dealt_evenly(d).cache() for d in train_validation_split(samples, fraction, seed))
    scores = []
    for name, space, model in MODELS:
        fitted = fit_classifier(train, space, model, n_labels, seed)
        scores.append((name, weighted_f1(fitted.transform(validation))))
    train.unpersist()
    validation.unpersist()
    return spark.createDataFrame(scores, "model string, f1 double")
