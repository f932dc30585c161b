"""Running streaming queries to durable, replay-safe sinks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "batch"


def _start(writer, trigger: dict | None, timeout: float | None) -> StreamingQuery:
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if timeout is None:
        query.awaitTermination()
    else:
        query.awaitTermination(timeout)
        query.stop()
    return query


def run_changelog(
    df: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    output_mode: str = "update",
    trigger: dict | None = None,
    timeout: float | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate, writing each micro-batch's changed rows.

    Every micro-batch lands in ``output_dir/batch=<id>``, overwritten as a
    whole, so a batch replayed after a failure replaces its own output
    instead of duplicating it.  Progress lives in ``checkpoint_dir``; a
    restart resumes without losing or recounting input.  The default trigger
    processes everything available and stops; pass ``timeout`` (seconds)
    with a processing-time trigger to run for a bounded time.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/{BATCH_COL}={batch_id}")

    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, trigger, timeout)


def run_split(
    df: DataFrame,
    outputs: Mapping[str, Callable[[DataFrame], DataFrame]],
    checkpoint_dir: str,
    trigger: dict | None = None,
    timeout: float | None = None,
) -> StreamingQuery:
    """Write several results of each micro-batch, reading the source once.

    ``outputs`` maps a folder to the function that makes its rows from a
    micro-batch.  As in :func:`run_changelog` every micro-batch has a folder of
    its own, which a replay overwrites.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for folder, rows in outputs.items():
            rows(batch).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{BATCH_COL}={batch_id}")
        batch.unpersist()

    return _start(df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir), trigger, timeout)


def run_append(
    df: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    timeout: float | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append new rows to a file sink with exactly-once output."""
    writer = (
        df.writeStream.outputMode("append")
        .format(fmt)
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, trigger, timeout)


def run_stream(
    df: DataFrame,
    sink: str,
    checkpoint_dir: str,
    output_mode: str = "update",
    options: dict | None = None,
    trigger: dict | None = None,
    timeout: float | None = None,
) -> StreamingQuery:
    """Run a streaming query into any sink format (``kafka``, ``parquet``, ``console``, ...).

    Emits the changed rows of each micro-batch in ``update`` mode; stops
    after ``timeout`` seconds when one is given.  ``console`` brings every
    row to the Spark driver and suits only small debugging streams.
    """
    writer = (
        df.writeStream.format(sink)
        .outputMode(output_mode)
        .options(**dict(options or {}))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, trigger, timeout)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def latest_rows(spark: SparkSession, output_dir: str, keys: Sequence[str], schema) -> DataFrame:
    """The final state from a changelog: for each key, its row from the latest batch.

    A partial ``max(struct(batch, ...))`` aggregate, so a hot key is reduced
    map-side.  Without keys the single latest row is returned.  ``schema`` is
    the streaming aggregate's schema, used when no batch has run yet.
    """
    if not path_exists(spark, output_dir):
        return spark.createDataFrame([], schema)
    changes = spark.read.option("basePath", output_dir).parquet(output_dir)
    values = [c for c in changes.columns if c not in keys and c != BATCH_COL]
    # Order by the batch number as a number, whatever type partition discovery gave it.
    latest = F.max(F.struct(F.col(BATCH_COL).cast("bigint"), *[F.col(c) for c in values])).alias("__latest")
    grouped = changes.groupBy(*keys) if keys else changes.groupBy()
    result = grouped.agg(latest).select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in values])
    return result.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def run_archive(
    df: DataFrame,
    outputs: Mapping[str, Callable[[DataFrame], DataFrame]],
    seen_dir: str,
    checkpoint_dir: str,
    partition_by: str | None = None,
    trigger: dict | None = None,
    timeout: float | None = None,
) -> StreamingQuery:
    """As :func:`run_split`, taking every message once however late it is delivered again.

    A message is known by its ``topic``, ``partition`` and ``offset``.  What has
    been taken is kept as a table of offset ranges in ``seen_dir``, a few rows for
    each micro-batch, and only ranges that reach into the offsets at hand are
    read.  So nothing grows in memory, and a restart knows all earlier messages.

    With ``partition_by`` the rows lie in one folder for each of its values, and
    below in one for each micro-batch, which a replay overwrites.
    """
    keys, topic = ["topic", "partition", "offset"], ["topic", "partition"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.dropDuplicates(keys).persist()
        low, high = batch.agg(F.min("offset"), F.max("offset")).first()
        if low is None:
            batch.unpersist()
            return
        new = batch
        if path_exists(spark, seen_dir):
            seen = spark.read.option("basePath", seen_dir).parquet(seen_dir)
            near = seen.where((F.col(BATCH_COL) != batch_id) & (F.col("first") <= high) & (F.col("last") >= low)).select(*topic, "first", "last")
            covers = [batch[c].eqNullSafe(near[c]) for c in topic] + [batch["offset"].between(near["first"], near["last"])]
            new = batch.join(near, covers, "left_anti").persist()
        for folder, rows in outputs.items():
            made = rows(new).withColumn(BATCH_COL, F.lit(batch_id))
            writer = made.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(*([partition_by] if partition_by in made.columns else []), BATCH_COL).parquet(folder)
        # Neighbouring offsets share what is left when their place in the order is taken off.
        run = F.col("offset") - F.row_number().over(Window.partitionBy(*topic).orderBy("offset"))
        ranges = new.select(*topic, "offset", run.alias("run")).groupBy(*topic, "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        ranges.drop("run").write.mode("overwrite").parquet(f"{seen_dir.rstrip('/')}/{BATCH_COL}={batch_id}")
        new.unpersist()
        batch.unpersist()

    return _start(df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir), trigger, timeout)
