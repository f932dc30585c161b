"""Tables in a folder, and tables behind a connector.

A *table folder* holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Every query in :mod:`kestrel.plans` takes such a folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(
    spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Scan one table of a table folder, projecting ``columns`` at the scan."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_table(
    spark: SparkSession,
    path_or_name: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    view: str | None = None,
) -> DataFrame:
    """Scan a table through any DataFrame connector and optionally register a view.

    ``fmt`` and ``options`` go straight to ``spark.read``; for a keyed store
    such as Cassandra pass its format and ``keyspace``/``table`` options and
    leave ``path_or_name`` empty.
    """
    reader = spark.read.format(fmt).options(**dict(options or {}))
    df = reader.load(path_or_name) if path_or_name else reader.load()
    if view:
        df.createOrReplaceTempView(view)
    return df


def write_table(
    df: DataFrame,
    path_or_name: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
) -> None:
    """Write a table through any DataFrame connector."""
    writer = df.write.format(fmt).mode(mode).options(**dict(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path_or_name:
        writer.save(path_or_name)
    else:
        writer.save()
