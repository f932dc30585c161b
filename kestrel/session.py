"""Session-level helpers: shared scratch folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count we are willing to ship to every task as a broadcast side.
DEFAULT_BROADCAST_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a private folder of its own; on a cluster the
    setting is required, because a machine-local folder is invisible to the
    other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="kestrel-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


class ScratchTables:
    """Intermediate tables of one computation, in a folder of their own under the shared checkpoint root.

    A stored table cuts lineage and survives lost executors.  Drop those that
    the result does not read; the rest lives as long as the result is needed.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = scratch_path(spark, purpose)
        self.names: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the table read back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.names.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables stored here (default: all of them)."""
        for name in names or tuple(self.names):
            if name in self.names:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self.names.discard(name)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> tuple[DataFrame, bool]:
    """Hint ``df`` for broadcast only after proving it has at most ``max_rows`` rows.

    Returns the hinted frame and whether it will be broadcast.  A larger side
    gets a sort-merge hint instead, so neither this hint nor the planner's
    own estimate from compressed file sizes ships it to every task.
    """
    # A plain count: Parquet scans answer it from file footers, and the
    # aggregates this guards are checkpointed before they are counted.
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df), True
    return df.hint("merge"), False


def broadcast_or_merge(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when a count proves it small, else ask for a sort-merge join.

    For a side that grows with the data, the planner's own broadcast choice
    rests on compressed file sizes, and a well-compressed table can look
    small on disk yet not fit in memory.  Counting first (answered from
    Parquet footers for a plain scan) replaces that guess with a bound.
    """
    return broadcast_if_small(df, max_rows)[0]
