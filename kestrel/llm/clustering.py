"""Exact k-means over integer vectors, with whole blocks of vectors kept away from far centroids.

Vectors are put in the order of a Hilbert curve, so that neighbours in the
order are near each other in space, and packed into blocks of a fixed number
of rows.  Each block stores the smallest and greatest value of every component:
its *box*.  No vector of a block can be nearer to a centroid than the box is,
which rules out most centroids for a block at once; the rest are compared
exactly.  Every result equals that of comparing all vectors with all centroids.

All arithmetic is on integers, so results do not depend on how Spark deals the
rows out.  Only the centroids and their sums, of a size independent of the
data, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import ScratchTables
from kestrel.sources.tables import load_table

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
SEED = 2
#: Integer steps per unit of a component.
STEPS = 256
#: Components are held within this bound, so that no squared distance passes 64 bits.
LARGEST = 1 << 27
BLOCK_ROWS = 1024
#: Bits per component that the curve looks at.
CURVE_BITS = 4


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Place of each grid cell (row of non-negative integers below 2**bits) on the Hilbert curve, as sortable bytes."""
    axes = [column.astype(np.uint8) for column in cells.T]
    # From coordinates to the curve: undo the rotation of every level, then take the Gray code.
    for level in range(bits - 1, 0, -1):
        below = np.uint8((1 << level) - 1)
        for i in range(len(axes)):
            turned = (axes[i] >> level & 1).astype(bool)
            swapped = np.where(turned, 0, (axes[0] ^ axes[i]) & below).astype(np.uint8)
            axes[0] = axes[0] ^ np.where(turned, below, swapped)
            axes[i] = axes[i] ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> level & 1, np.uint8((1 << level) - 1), np.uint8(0))
    axes = np.stack([axis ^ flips for axis in axes], axis=1)
    planes = np.concatenate([axes >> level & 1 for level in range(bits - 1, -1, -1)], axis=1)
    return [row.tobytes() for row in np.packbits(planes, axis=1)]


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector of a box, and its squared distance; the smaller number wins ties."""
    at_least = np.square(np.maximum(0, np.maximum(low - centroids, centroids - high))).sum(axis=1)
    at_most = np.square(np.maximum(np.abs(centroids - low), np.abs(high - centroids))).sum(axis=1)
    near = np.flatnonzero(at_least <= at_most.min())
    chosen = centroids[near]
    # Floating-point products of integers are exact (and fast) while all sums stay below 2**53.
    bound = max(np.abs(low).max(), np.abs(high).max(), np.abs(chosen).max())
    kind = np.float64 if 4 * int(bound) ** 2 * vectors.shape[1] < 1 << 53 else np.int64
    x, c = vectors.astype(kind), chosen.astype(kind)
    distances = np.square(x).sum(axis=1)[:, None] - 2 * (x @ c.T) + np.square(c).sum(axis=1)
    best = distances.argmin(axis=1)
    return near[best], distances[np.arange(len(x)), best].astype(np.int64)


def whole_vectors(df: DataFrame, vec_id: str, vector: str, dimensions: int) -> DataFrame:
    """(id, vector) of the rows whose vector has the right length and only finite components, as integers."""
    steps = F.expr(f"transform(v, x -> cast(greatest(-{LARGEST}D, least({LARGEST}D, floor({STEPS}D * x))) as int))")
    return (
        df.select(F.col(f"`{vec_id}`").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("v"))
        .where(f"size(v) = {dimensions} and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
        .select("id", steps.alias("vector"))
    )


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of those hashes."""
    chosen = vectors.where("id is not null").select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).alias("h"), "vector")
    return np.array([r.vector for r in chosen.orderBy("h", "vector").limit(clusters).collect()], dtype=np.int64)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def in_blocks(vectors: DataFrame, low: np.ndarray, high: np.ndarray) -> DataFrame:
    """Blocks of neighbouring vectors: ids, vectors end to end, and the box around them.

    ``low`` and ``high`` span the grid that the curve runs through; vectors
    outside count as on its border.  Equal vectors are told apart by id, so that
    a very common one spreads over many tasks.
    """
    dimensions, steps, span = len(low), (1 << CURVE_BITS) - 1, np.maximum(1, high - low)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.clip((_matrix(batch.column("vector"), dimensions) - low) * steps // span, 0, steps)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(cells), pa.binary())], ["id", "vector", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                x = _matrix(batch.column("vector"), dimensions)
                row = {"ids": batch.column("id").to_pylist(), "vectors": x.astype("<i4").tobytes(), "low": x.min(axis=0), "high": x.max(axis=0)}
                yield pa.RecordBatch.from_pylist([row], schema)

    id_type = vectors.schema["id"].dataType.simpleString()
    schema = pa.schema([
        ("ids", pa.list_(pa.string() if id_type == "string" else pa.int64())), ("vectors", pa.binary()),
        ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64())),
    ])
    placed = vectors.mapInArrow(place, f"id {id_type}, vector array<int>, place binary")
    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").select("id", "vector")
    return ordered.mapInArrow(pack, f"ids array<{id_type}>, vectors binary, low array<bigint>, high array<bigint>")


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, clusters and distances of one block after the other."""
    for batch in batches:
        for i in range(len(batch)):
            ids, packed, low, high = (batch.column(n)[i] for n in ("ids", "vectors", "low", "high"))
            x = np.frombuffer(packed.as_buffer(), dtype="<i4").reshape(-1, centroids.shape[1]).astype(np.int64)
            yield ids.values, x, *nearest(x, low.values.to_numpy(), high.values.to_numpy(), centroids)


def cluster_sums(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per centroid: its number of vectors, the sum of their distances, and the sum of each component, as exact integers."""
    k, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, dimensions + 2), dtype=object)
        for _, x, cluster, distance in _assigned(batches, centroids):
            for c in np.unique(cluster):
                own = cluster == c
                totals[c] += [int(own.sum()), sum(distance[own].tolist()), *x[own].sum(axis=0).tolist()]
        at = np.indices(totals.shape).reshape(2, -1)
        values = pa.array([str(v) for v in totals.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(at[0], pa.int32()), pa.array(at[1], pa.int32()), values], ["cluster", "place", "total"])

    found = blocks.mapInArrow(add_up, "cluster int, place int, total string")
    totals = np.zeros((k, dimensions + 2), dtype=object)
    for r in found.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[r.cluster, r.place] = int(r.total)
    return totals[:, 0], totals[:, 1], totals[:, 2:]


def cluster_vectors(
    df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS,
    rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = SEED,
) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of every whole vector.

    Components become integers, ``floor(256 * x)``.  The first centroids are the
    vectors whose ids hash lowest; each round assigns every vector to the
    nearest centroid and moves the centroids to the floor of their vectors'
    mean (empty ones stay).  A last assignment gives the result.

    Rows whose vector is null, of another length, or has a null or infinite
    component are left out.  Repeated rows count each time; a vector without an
    id is clustered but never a first centroid.  With fewer vectors than
    clusters there are fewer clusters, and an empty table gives an empty result.
    """
    spark = df.sparkSession
    scratch = ScratchTables(spark, "clustering")
    vectors = whole_vectors(df, vec_id, vector, dimensions)
    id_type = vectors.schema["id"].dataType.simpleString()
    if id_type != "string":
        vectors, id_type = vectors.withColumn("id", F.col("id").cast("bigint")), "bigint"
    centroids = first_centroids(vectors, clusters, seed)
    fields = "cluster int, distance bigint"
    if not len(centroids):
        more = "cluster_inertia bigint, inertia bigint, centroid array<bigint>"
        return spark.createDataFrame([], f"`{vec_id}` {id_type}, {fields}, {more}")
    blocks = scratch.store(in_blocks(vectors, centroids.min(axis=0), centroids.max(axis=0)), "blocks")
    for _ in range(rounds):
        counts, _, sums = cluster_sums(blocks, centroids)
        centroids = np.array([s // n if n else c for n, s, c in zip(counts, sums, centroids.astype(object))]).astype(np.int64)
    _, inertia, _ = cluster_sums(blocks, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["id", "cluster", "distance"])

    about = spark.createDataFrame(
        [(i, int(s), int(sum(inertia)), c.tolist()) for i, (s, c) in enumerate(zip(inertia, centroids))],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>",
    )
    found = blocks.mapInArrow(assign, f"id {id_type}, {fields}").join(F.broadcast(about), "cluster")
    return found.select(F.col("id").alias(vec_id), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector of ``embeddings``, with a digest of its centroid."""
    found = cluster_vectors(load_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))
    return found.withColumn("centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")
