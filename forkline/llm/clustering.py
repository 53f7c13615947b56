"""K-means on integer vectors, with bounds that moved centroids loosen only as far as geometry allows.

Every vector keeps a lower bound on its distance to all centroids but its own. When centroids move, that bound usually
gives way by the largest move. But the vectors of a cluster lie in a sphere around their centroid, and only points
close to the line along which another centroid moves get nearer to it by its full move. In the plane through the
sphere's centre and that line, the largest gain over the sphere follows from the arc that faces the move, so most
bounds loosen by less. Only vectors whose own centroid is not certainly nearer than the bound are compared with all
centroids, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.tables import written
from forkline.llm.vectors import inner_products, integer_vectors, matrix, rows_of
from forkline.sources.tables import read_table

#: Pieces into which the arc of a sphere is divided; more of them give tighter bounds.
ARC = 16
STATE = "vec_id long, vector array<long>, cluster int, distance long, bound double, scanned boolean"


def drift(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """How much nearer each cluster's vectors can have come to any other centroid by its move.

    ``radius`` is the distance of each cluster's farthest vector from its centroid ``before`` the move.
    """
    before, after = before.astype(np.float64), after.astype(np.float64)
    move = np.linalg.norm(after - before, axis=1)
    axis = (after - before) / np.where(move == 0, 1, move)[:, None]
    # Place of sphere centre i in the plane of move j: along the move from its middle, and away from its line.
    away = before[:, None, :] - (before + after)[None, :, :] / 2
    along = (away * axis).sum(axis=2)
    aside = np.sqrt(np.maximum((away**2).sum(axis=2) - along**2, 0))
    turn = np.linspace(0, np.pi / 2, ARC + 1)
    r = radius[:, None, None]
    # Each piece of the arc lies behind its foremost point and outside its innermost one, where the gain is largest.
    x = along[:, :, None] + r * np.cos(turn[:-1])
    y = np.maximum(aside[:, :, None] - r * np.sin(turn[1:]), 0)
    half = move[:, None] / 2
    gain = np.hypot(x + half, y) - np.hypot(x - half, y)
    most = np.clip(gain.max(axis=2), 0, move)
    np.fill_diagonal(most, 0)
    return most.max(axis=1)


def _assign(vectors: DataFrame, centroids: np.ndarray, loosen: np.ndarray | None) -> DataFrame:
    """Nearest centroid of every vector; without ``loosen`` all are compared with all centroids."""
    squares = (centroids**2).sum(axis=1)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch["vector"])
            if loosen is None:
                cluster, distance, bound = np.zeros(len(x), np.int32), np.zeros(len(x), np.int64), np.zeros(len(x))
                scan = np.ones(len(x), bool)
            else:
                cluster = batch["cluster"].to_numpy().copy()
                distance = ((x - centroids[cluster]) ** 2).sum(axis=1)
                bound = batch["bound"].to_numpy() - loosen[cluster]
                # The margin covers rounding, so a tie is always among the vectors compared.
                scan = np.sqrt(distance) * (1 + 1e-9) + 1e-6 >= bound
            far = (x[scan] ** 2).sum(axis=1)[:, None] + squares - 2 * inner_products(x[scan], centroids)
            cluster[scan] = far.argmin(axis=1)
            distance[scan] = far.min(axis=1)
            others = np.sort(far, axis=1)[:, 1] if len(centroids) > 1 else np.full(len(far), np.inf)
            bound[scan] = np.sqrt(others)
            columns = [batch["vec_id"], batch["vector"], *map(pa.array, (cluster, distance, bound, scan))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "cluster", "distance", "bound", "scanned"])

    return vectors.mapInArrow(nearest, STATE)


def _moved(assigned: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centroids at the floor of their vectors' mean, and the old radius of each cluster; empty ones stay."""
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts, far = np.zeros((k, dims), np.int64), np.zeros(k, np.int64), np.zeros(k, np.int64)
        for batch in batches:
            cluster = batch["cluster"].to_numpy()
            np.add.at(sums, cluster, matrix(batch["vector"]) if len(cluster) else np.zeros((0, dims), np.int64))
            counts += np.bincount(cluster, minlength=k)
            np.maximum.at(far, cluster, batch["distance"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k, dtype=np.int32)), rows_of(sums), pa.array(counts), pa.array(far)],
                                         names=["cluster", "sums", "n", "far"])

    each = assigned.select("vector", "cluster", "distance").mapInArrow(add, "cluster int, sums array<long>, n long, far long")
    totals = each.groupBy("cluster").agg(F.sum("n").alias("n"), F.max("far").alias("far"),
                                         F.array(*(F.sum(F.col("sums")[i]) for i in range(dims))).alias("sums"))
    after, radius = centroids.copy(), np.zeros(k)
    for r in totals.where("n > 0").collect():
        after[r["cluster"]] = np.array(r["sums"], np.int64) // r["n"]
        radius[r["cluster"]] = np.sqrt(r["far"]) * (1 + 1e-9)
    return after, radius


def cluster_vectors(vectors: DataFrame, start: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Assign integer ``vector`` rows of one length to centroids that move ``rounds`` times, beginning at ``start``.

    Returns ``vec_id``, ``vector``, ``cluster``, ``distance`` (squared), a lower ``bound`` on the distance to any other
    centroid, and whether the last round ``scanned`` the vector; and the final centroids. Ties go to the lower number.
    Squared distances must fit 63 bits. The driver holds the centroids and their sums only.
    """
    centroids, state, loosen = start.astype(np.int64), vectors.select("vec_id", "vector"), None
    for left in range(rounds, -1, -1):
        state = written(_assign(state, centroids, loosen), "clustering")
        if left:
            after, radius = _moved(state, centroids)
            loosen, centroids = drift(centroids, after, radius) * (1 + 1e-9) + 1e-6, after
    return state, centroids


def embedding_clusters(spark: SparkSession, data_dir: str, k: int = 40, rounds: int = 5, dims: int = 64) -> DataFrame:
    """Clusters of all embeddings, with each vector's squared distance and the inertia of its cluster and of all.

    Components are taken as ``floor(256 * c)``. The first centroids are the vectors with the smallest SHA-256 of
    ``2:`` and their id, in that order (all vectors, if there are fewer than ``k``). Vectors without exactly ``dims``
    components, or with null or non-finite ones, are left out.
    """
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"), 256).where(F.size("vector") == dims)
    order = F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    start = vectors.orderBy(order, "vector").limit(k).collect()
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    if not start:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    assigned, centroids = cluster_vectors(vectors, np.array([r["vector"] for r in start], np.int64), rounds)
    found = assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    total = sum(r["inertia"] for r in found)
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = spark.createDataFrame([(r["cluster"], r["inertia"], total, names[r["cluster"]]) for r in found],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # At most ``k`` rows.
    return assigned.select("vec_id", "cluster", "distance").join(F.broadcast(facts), "cluster").select(columns)
