"""Seeded, partitioning-independent train/validation splits, and how training rows are dealt out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1_000_000

#: Training rows that are worth a task of their own, and the most that one task gets.
TASK_ROWS = 5_000
MOST_TASK_ROWS = 1_000_000


def split_bucket(cols: Sequence[str], seed: int) -> Column:
    """A uniform value in [0, 1) hashed from ``cols`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))


def train_validation_split(
    df: DataFrame, fraction: float = 0.75, seed: int = 42, key: Sequence[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into disjoint training and validation sets.

    Each row's side is a hash of its ``key`` columns (all columns by default)
    and the seed, so the split does not depend on partitioning or row order:
    recomputing either side after a lost executor gives the same rows, and
    every row lands on exactly one side.  Identical rows share a side.
    """
    cols = list(key) if key else df.columns
    marked = df.withColumn("__bucket", split_bucket(cols, seed))
    train = marked.where(F.col("__bucket") < fraction).drop("__bucket")
    validation = marked.where(F.col("__bucket") >= fraction).drop("__bucket")
    return train, validation


def mark_split(df: DataFrame, fraction: float = 0.75, seed: int = 42, key: Sequence[str] | None = None) -> DataFrame:
    """``df`` plus ``side`` = ``train`` or ``validation`` (same rule as :func:`train_validation_split`)."""
    cols = list(key) if key else df.columns
    side = F.when(split_bucket(cols, seed) < fraction, F.lit("train")).otherwise(F.lit("validation"))
    return df.withColumn("side", side)


def dealt_evenly(train: DataFrame, least: int = TASK_ROWS, most: int = MOST_TASK_ROWS) -> DataFrame:
    """``train`` in equal parts, one for each core of the cluster, always in the same order.

    Fitting a model passes over its rows up to a thousand times.  The partitions of
    a small compressed file keep most cores idle in each pass, and those of a large
    shuffle cost more to start than to read.  Few rows get fewer parts, of ``least``
    rows each; no part gets more than about ``most``.
    """
    rows = train.count()
    cores = train.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(cores, rows // least), -(-rows // most))
    return train.repartition(parts).sortWithinPartitions(*train.columns)
