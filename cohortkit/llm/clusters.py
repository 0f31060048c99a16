"""Clusters of embeddings around centroids, in exact integer arithmetic.

Each vector's dot products with all centroids are stored.  When centroids move, only
their changed components are multiplied, and the products are added to what is stored;
the nearest centroid then follows from the dot products and the centroids' lengths.
As all numbers are integers, nothing drifts and every run gives the same clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import run_folder
from cohortkit.sources.sinks import hadoop_fs

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
#: Beyond this, a squared distance might not fit 64 bits.
LARGEST = 2**27

STATE = "vec_id long, x array<long>, dots array<long>, cluster int, distance long"
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def integer_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``x``, the components times 1024 rounded down, of all complete vectors."""

    def finite(v: Column) -> Column:
        return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))

    def scaled(v: Column) -> Column:
        whole = F.floor(v * SCALE)
        return F.when(F.abs(v * SCALE) <= LARGEST, whole).otherwise(
            F.raise_error(F.lit("a vector component is too large for exact distances")).cast("long")
        )

    vector = F.col("embedding").cast("array<double>")
    complete = (F.size(vector) == dimensions) & F.forall(vector, finite)
    return embeddings.where(complete).select(F.col("vec_id").cast("long"), F.transform(vector, scaled).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(matrix).reshape(-1)))


def _moved(state: DataFrame, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """``state`` with dot products, cluster and distance for the centroids ``new`` in place of ``old``."""
    change = new - old
    lengths = (new * new).sum(1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, dots = _matrix(batch.column(1)), _matrix(batch.column(2)).copy()
            for k, moves in enumerate(change):
                changed = np.flatnonzero(moves)
                if len(changed):
                    dots[:, k] += x[:, changed] @ moves[changed]
            from_centroid = lengths - 2 * dots
            nearest = from_centroid.argmin(1)  # of equally near ones the first
            distance = (x * x).sum(1) + from_centroid[np.arange(len(x)), nearest]
            columns = [batch.column(0), batch.column(1), _lists(dots), pa.array(nearest.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "x", "dots", "cluster", "distance"])

    return state.select("vec_id", "x", "dots").mapInArrow(update, STATE)


def _sums(state: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """Per cluster with vectors: their number and componentwise sums.

    Tasks add up each batch, so that few rows are left to Spark's aggregation.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster = batch.column(0).to_numpy()
            x = _matrix(batch.column(1)) if len(batch) else None
            found = np.unique(cluster)
            rows = [np.append(x[cluster == k].sum(0), (cluster == k).sum()).tolist() for k in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int32()), pa.array(rows, pa.list_(pa.int64()))], names=["cluster", "sums"]
            )

    parts = state.select("cluster", "x").mapInArrow(add, "cluster int, sums array<long>")
    cells = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
    sums: dict[int, dict[int, int]] = {}
    for row in cells.collect():  # clusters times components
        sums.setdefault(row.cluster, {})[row.pos] = row.total
    return {k: (s[len(s) - 1], [s[i] for i in range(len(s) - 1)]) for k, s in sums.items()}


def cluster_vectors(
    embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Cluster, squared distance, inertia and centroid checksum of every complete vector.

    Vectors of another length and those with a NULL or non-finite component are left out;
    a component of over 131,072 fails the job.  The first centroids are the vectors with
    the smallest hashes of their ids; with fewer vectors than ``clusters`` there are as
    many centroids as vectors, and an empty table gives an empty result.  Repeated rows
    count each.  Only ``vec_id`` and ``embedding`` are read, so other columns don't matter.

    The state of each round is written to the shared work folder, and the one before it
    is removed.  The rounds end early once no centroid moves, as nothing changes from then on.
    """
    spark = embeddings.sparkSession
    vectors = integer_vectors(embeddings, dimensions)
    seed = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(F.asc_nulls_last(seed), "x").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    new = np.array([row.x for row in first], np.int64)
    old = np.zeros_like(new)
    state = vectors.withColumn("dots", F.array_repeat(F.lit(0).cast("long"), len(first)))
    written = None
    for turn in range(rounds + 1):
        path = run_folder(spark, "clusters")
        _moved(state, old, new).write.option("compression", "zstd").parquet(path)
        state = spark.read.schema(STATE).parquet(path)
        if written:
            fs, earlier = hadoop_fs(spark, written)
            fs.delete(earlier, True)
        written = path
        if turn == rounds:
            break
        old, new = new, new.copy()
        for k, (count, total) in _sums(state).items():
            new[k] = [part // count for part in total]
        if (old == new).all():
            break
    checksums = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in new.tolist()]
    inertia = {r.cluster: r.total for r in state.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    summary = spark.createDataFrame(
        [(k, total, sum(inertia.values()), checksums[k]) for k, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return state.select("vec_id", "cluster", "distance").join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of a folder in eight clusters."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
