"""Readers and writers for line, JSON, CSV and page-count files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.sources.schemas import PAGECOUNT_SCHEMA


def read_lines(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """One row ``value`` per line of a text file or folder, plain or gzip.

    A gzip file cannot be split, so one task reads it whole; ``partitions``
    rebalances such uneven input before the heavy work starts.
    """
    df = spark.read.text(path)
    return df.repartition(partitions) if partitions else df


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines with a declared schema; absent fields read as null."""
    return spark.read.schema(schema).json(path)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, header: bool = False
) -> DataFrame:
    """Typed CSV; empty fields read as null."""
    return spark.read.schema(schema).option("header", str(header).lower()).csv(path)


def read_pagecounts(spark: SparkSession, path: str, hour_from: str = "field") -> DataFrame:
    """Hourly page-count files: ``hour lang title views size`` per line.

    Adds ``file_name`` from the file's own name (``pagecounts-yyyyMMdd-HHmmss``).
    ``hour_from="file"`` replaces ``hour`` by the eleven characters after
    ``pagecounts-`` in that name (null for other names) instead of the first
    field.  Quotes in titles are literal characters, not CSV quoting.
    """
    df = (
        spark.read.schema(PAGECOUNT_SCHEMA)
        .option("sep", " ")
        .option("quote", "")
        .option("escape", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    df = df.select(F.col("_metadata.file_name").alias("file_name"), *PAGECOUNT_SCHEMA.fieldNames())
    if hour_from == "file":
        name = F.col("file_name")
        return df.withColumn("hour", F.when(name.startswith("pagecounts-"), F.substring(name, 12, 11)))
    if hour_from != "field":
        raise ValueError(f"unknown hour_from {hour_from!r}")
    return df


def write_lines(df: DataFrame, path: str, line: Column, mode: str = "overwrite",
                compression: str | None = None) -> None:
    """Write one text line per row, rendered by the ``line`` expression."""
    writer = df.select(line.alias("value")).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def tab_separated(*cols: str | Column) -> Column:
    """``key<TAB>value`` lines, as a text sink writes key/value pairs."""
    return F.concat_ws("\t", *[F.col(c) if isinstance(c, str) else c for c in cols])


def write_json(df: DataFrame, path: str, compression: str | None = None,
               mode: str = "overwrite", partition_by: Sequence[str] | None = None) -> None:
    """JSON lines, optionally gzipped, overwriting the target by default."""
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = False) -> None:
    """Headerless CSV, overwriting the target by default."""
    df.write.mode(mode).option("header", str(header).lower()).csv(path)
