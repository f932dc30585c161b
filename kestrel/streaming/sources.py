"""Streaming sources: a message topic, or files arriving in a folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.tables import table_path


def stream_messages(spark: SparkSession, fmt: str = "kafka", options: Mapping[str, str] | None = None,
                    schema=None) -> DataFrame:
    """Subscribe to a topic through a streaming connector.

    With the Kafka connector pass ``kafka.bootstrap.servers`` and
    ``subscribe``; the rows carry ``topic, partition, offset, timestamp,
    key, value`` with a binary ``value``.  A file format (for example
    Parquet files of captured messages, with a ``path`` option) is read with
    the same columns unless another ``schema`` is given.
    """
    from kestrel.sources.schemas import MESSAGE_SCHEMA

    reader = spark.readStream.format(fmt).options(**dict(options or {}))
    if fmt != "kafka":
        reader = reader.schema(schema or MESSAGE_SCHEMA)
    return reader.load()


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one table of a table folder as a stream of Parquet files.

    A table stored as a folder is streamed file by file as files arrive; a
    table stored as a single file is picked out of its folder by name.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_files(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Read files of one format from a folder as they arrive."""
    reader = spark.readStream.schema(schema).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files (plain or gzip) arriving in a folder, one row ``value`` per line."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stream_pagecounts(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Page-count files arriving in a folder, with each row's ``file_name``."""
    from pyspark.sql import functions as F

    from kestrel.sources.schemas import PAGECOUNT_SCHEMA

    reader = (
        spark.readStream.schema(PAGECOUNT_SCHEMA)
        .option("sep", " ")
        .option("quote", "")
        .option("escape", "")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.csv(path)
    return df.select(F.col("_metadata.file_name").alias("file_name"), *PAGECOUNT_SCHEMA.fieldNames())
