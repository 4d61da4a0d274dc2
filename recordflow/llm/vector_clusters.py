"""Vectors grouped around centroids, by Lloyd's rounds that skip most distances.

Each vector carries its cluster, an upper bound on the distance to its own centroid and
a lower bound on that to any other. Moving centroids loosen the bounds. The lower one
loosens by what the vectors of a cluster can lose at most: they lie in a sphere, and
seen from the middle of another centroid's move, only those straight ahead come nearer
by the whole move. Only vectors whose bounds meet are compared with all centroids.

Vectors are whole numbers, so sums and centroids don't depend on the order of adding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from recordflow.llm import tables, vectors

SCALE, COMPONENTS = 1024, 64
CLUSTERS, ROUNDS = 8, 10
SEED = "3"

STATE = "vec_id long, vector array<int>, cluster int, upper double, lower double"
# Widens bounds by more than rounding can err.
_SLACK = 1e-9


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer any other centroid may have come to any of its
    vectors, which lie within ``radius`` of the cluster's old centroid.

    A vector x at angle t from the direction of a move, seen from the middle of the move,
    comes nearer by at most length * cos(t). The sphere covers the angles around its
    centre's up to asin(radius / distance)."""
    move = new - old
    length = np.sqrt((move**2).sum(1))
    ahead = old[:, None] - (old + new)[None] / 2
    away = np.sqrt((ahead**2).sum(2))
    scale = away * length
    cosine = np.divide((ahead * move).sum(2), scale, out=np.ones_like(scale), where=scale > 0)
    covered = np.divide(radius[:, None], away, out=np.ones_like(away), where=away > radius[:, None])
    angle = np.maximum(np.arccos(np.clip(cosine, -1, 1)) - np.arcsin(np.clip(covered, 0, 1)), 0)
    nearer = length * np.clip(np.cos(angle), 0, 1)
    np.fill_diagonal(nearer, 0)
    return nearer.max(1) * (1 + _SLACK) + _SLACK


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] - 2 * vectors.products(rows, centroids) + (centroids**2).sum(1)


def assign(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each row (equal distances: the first), with both bounds."""
    squared = squared_distances(rows, centroids)
    nearest = squared.argmin(1)
    upper = np.sqrt(squared[np.arange(len(rows)), nearest]) * (1 + _SLACK)
    squared[np.arange(len(rows)), nearest] = np.iinfo(np.int64).max
    return nearest, upper, np.sqrt(squared.min(1, initial=np.iinfo(np.int64).max)) * (1 - _SLACK)


def reassign(rows: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray,
             centroids: np.ndarray) -> np.ndarray:
    """Bring clusters and bounds up to date in place; gives the rows compared with all centroids."""
    unsure = np.flatnonzero(upper >= lower)
    own = ((rows[unsure] - centroids[cluster[unsure]])**2).sum(1)
    upper[unsure] = np.sqrt(own) * (1 + _SLACK)
    unsure = unsure[upper[unsure] >= lower[unsure]]
    if len(unsure):
        cluster[unsure], upper[unsure], lower[unsure] = assign(rows[unsure], centroids)
    return unsure


def _round(centroids: np.ndarray, moved: np.ndarray | None = None, loosened: np.ndarray | None = None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = vectors.matrix(batch.column("vector"), centroids.shape[1])
            if moved is None:
                cluster, upper, lower = assign(rows, centroids)
            else:
                cluster, upper, lower = (batch.column(name).to_numpy().copy() for name in ("cluster", "upper", "lower"))
                upper += moved[cluster]
                lower -= loosened[cluster]
                reassign(rows, cluster, upper, lower, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(cluster, pa.int32()), pa.array(upper),
                 pa.array(lower)], ["vec_id", "vector", "cluster", "upper", "lower"])
    return run


def cluster_vectors(rows: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Rows (vec_id, vector) with their cluster after ``rounds`` rounds, and the centroids.

    A round assigns each vector to its nearest centroid and moves each centroid to the
    floor of its vectors' mean; one without vectors stays."""
    state = tables.write_once(rows.mapInArrow(_round(centroids), STATE), "clusters")
    width = centroids.shape[1]
    for _ in range(rounds):
        sums = [F.sum(F.col("vector")[i].cast("long")).alias(f"s{i}") for i in range(width)]
        found = state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.max("upper").alias("radius"), *sums)
        new, radius = centroids.copy(), np.zeros(len(centroids))
        for row in found.collect():  # one row per cluster
            new[row.cluster] = [row[f"s{i}"] // row.n for i in range(width)]
            radius[row.cluster] = row.radius
        moved = np.sqrt(((new - centroids)**2).sum(1)) * (1 + _SLACK)
        step = _round(new, moved, loosening(centroids, new, radius))
        state = tables.write_once(state.mapInArrow(step, STATE), "clusters")
        centroids = new
    return state.select("vec_id", "vector", "cluster"), centroids


def first_centroids(rows: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The vectors whose ids have the smallest hashes with ``seed``."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([row.vector for row in rows.orderBy(key, "vec_id", "vector").limit(clusters).collect()], np.int64)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding of 64 finite components with its cluster, squared distance to the
    centroid, the sums of these over the cluster and over all, and its centroid's digest.

    Other embeddings are left out. Each repeated row counts, a missing id is an empty
    one in the choice of first centroids, and fewer vectors than clusters are a cluster
    each. Other columns are not read."""
    usable = tables.read(spark, folder, "embeddings").where(F.size("embedding") == COMPONENTS)
    rows = tables.write_once(vectors.whole_vectors(usable, SCALE), "vectors")
    centroids = first_centroids(rows, CLUSTERS, SEED)
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    found, centroids = cluster_vectors(rows, centroids)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    centres = spark.createDataFrame(list(zip(range(len(centroids)), centroids.tolist(), digests)),
                                    "cluster int, centre array<long>, centroid_sha256 string")
    squares = F.zip_with("vector", "centre", lambda a, b: (a - b) * (a - b))
    near = found.join(F.broadcast(centres), "cluster").withColumn(
        "distance", F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x))
    near = tables.write_once(near.drop("vector", "centre"), "distances")
    sums = near.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    return near.join(F.broadcast(sums), "cluster").withColumn("inertia", F.lit(total).cast("long")).select(*columns)
