"""k-means over integer-quantized embeddings, deterministic across runs and partitionings.

Each iteration builds a vantage-point tree over the centroids and broadcasts it. Tasks look up each
vector's nearest centroid and compute partial sums, so vectors are never shuffled, even with skewed clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from formbook.llm.vantage_tree import VantageTree
from formbook.schemas import INT, LONG, build_schema
from formbook.sources.literal import literal_table
from formbook.sources.scratch import materialize

# Limits the broadcast centroids to 128 MiB.
MAX_CENTROID_COMPONENTS = 1 << 24


@dataclass(frozen=True)
class Clustering:
    """The result of a k-means run.

    ``assignments`` has each vector's ``vec_id``, ``cluster`` and squared ``distance``. ``clusters`` has
    each ``cluster`` with its ``centroid``, ``size`` and ``inertia`` (sum of squared distances).
    """

    assignments: DataFrame
    clusters: DataFrame


def cluster_embeddings(
    embeddings: DataFrame,
    dimensions: int = 64,
    clusters: int = 16,
    iterations: int = 3,
    scale: int = 64,
    seed: int = 1,
) -> Clustering:
    """Cluster the ``embedding`` of every ``vec_id``, quantizing each component x to floor(``scale`` * x).

    Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped.
    Duplicate rows count separately, null ids are preserved, and other columns are ignored. Distance ties
    go to the lowest cluster id, and an empty cluster keeps its centroid. With fewer vectors than
    ``clusters``, there is one centroid per vector, so empty input produces two empty tables. Distances
    that overflow 64 bits raise an error.
    """
    if not 0 < clusters * dimensions <= MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"clusters * dimensions must be between 1 and {MAX_CENTROID_COMPONENTS}."
        )
    vectors = materialize(quantize(embeddings, dimensions, scale), "vectors")
    centroids = init_centroids(vectors, clusters, seed).reshape(-1, dimensions)
    for _ in range(iterations if len(centroids) else 0):
        centroids = update_centroids(vectors, centroids)

    assignments = materialize(assign_to_centroids(vectors, centroids), "assignments")
    cluster_stats = assignments.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    schema = build_schema(cluster=INT, centroid=ArrayType(LONG))
    centroids_df = literal_table(
        embeddings.sparkSession, enumerate(centroids.tolist()), schema
    )
    return Clustering(
        assignments, centroids_df.join(cluster_stats, "cluster", "left").na.fill(0)
    )


def quantize(embeddings: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` for each embedding of ``dimensions`` finite components."""
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda value: F.abs(value) < float("inf"))
    return embeddings.filter((F.array_size(values) == dimensions) & is_finite).select(
        "vec_id",
        F.transform(values, lambda value: F.floor(value * scale)).alias("vector"),
    )


def init_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """Select the first ``clusters`` vectors, ordered by SHA-256 of ``seed:vec_id``, as initial centroids.

    Null ids sort last, and rows with the same id are ordered by their components.
    """
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    ordered = vectors.select(sample_key.alias("draw"), "vector").orderBy(
        F.asc_nulls_last("draw"), "vector"
    )
    return np.array([row.vector for row in ordered.take(clusters)], np.int64)


def update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, setting each non-empty cluster's centroid to its mean, rounded down."""
    tree_bc, (num_clusters, dimensions) = (
        _broadcast_tree(vectors, centroids),
        centroids.shape,
    )

    def sum_by_centroid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = VantageTree(*tree_bc.value)
        sums = np.zeros((num_clusters, dimensions + 1), np.int64)
        for batch in batches:
            matrix = _as_matrix(batch["vector"], dimensions)
            nearest, _ = tree.nearest(matrix)
            order = np.argsort(nearest)
            cluster_ids, starts, sizes = np.unique(
                nearest[order], return_index=True, return_counts=True
            )
            sums[cluster_ids] += np.column_stack(
                [np.add.reduceat(matrix[order], starts), sizes]
            )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "total": sums[sums != 0]})

    partial_sums = vectors.select("vector").mapInArrow(
        sum_by_centroid, "cell long, total long"
    )
    cells, totals = partial_sums.groupBy("cell").sum("total").toArrow().columns
    tree_bc.destroy()
    sums = np.zeros((num_clusters, dimensions + 1), np.int64)
    sums.flat[cells.to_numpy()] = totals.to_numpy()
    sizes = sums[:, -1:]
    return np.where(sizes > 0, sums[:, :-1] // sizes.clip(1), centroids)


def assign_to_centroids(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return ``vec_id``, nearest ``cluster`` and squared ``distance``; empty if there are no centroids."""
    schema = build_schema(vectors.select("vec_id").schema, cluster=INT, distance=LONG)
    if not len(centroids):
        return literal_table(vectors.sparkSession, [], schema)
    tree_bc = _broadcast_tree(vectors, centroids)
    dimensions = centroids.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = VantageTree(*tree_bc.value)
        for batch in batches:
            nearest, distances = tree.nearest(_as_matrix(batch["vector"], dimensions))
            yield pa.record_batch(
                [batch["vec_id"], nearest.astype(np.int32), distances], schema.names
            )

    return vectors.mapInArrow(assign, schema)


def _broadcast_tree(vectors: DataFrame, centroids: np.ndarray) -> Broadcast:
    # Broadcast plain arrays so that executors can unpickle them without this package.
    return vectors.sparkSession.sparkContext.broadcast(
        tuple(VantageTree.over(centroids))
    )


def _as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, dimensions)
