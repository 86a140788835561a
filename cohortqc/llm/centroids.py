"""Exact integer k-means that updates distances instead of computing them anew.

Components become whole numbers, so every sum, product and distance is exact and no result
depends on how rows are spread over tasks. Each vector keeps its dot products with all
centroids. When a centroid moves, only the components that changed add to them, and these get
fewer from round to round. A vector's cluster then follows from its products and the centroids'
own squares.

Rounds pass their state on in Spark's cache. Its lineage is one projection a round, so what a
lost executor held is computed again from the input. Tasks send a few rows of sums each.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortqc.runtime import settle

#: A component x becomes floor(SCALE * x).
SCALE = 1024
#: Vectors with a component of this size or more are left out: squared distances would not fit 64 bits.
TOO_LARGE = float(1 << 17)


def whole_vectors(vectors: DataFrame, length: int = 64) -> DataFrame:
    """``vec_id, x``: the vectors of ``length`` finite components, as whole numbers."""
    x = F.col("embedding")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) >= TOO_LARGE))
    return vectors.where((F.size(x) == length) & ~odd).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("int")).alias("x"))


def first_centroids(whole: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose id has the smallest hash, in that order."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = whole.where("vec_id is not null").select(mark.alias("mark"), "x").orderBy("mark", "x").limit(k).collect()
    return np.array([r.x for r in rows], dtype=np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _moved(change: np.ndarray, squares: np.ndarray):
    """Adds what changed in the centroids to the dot products and names the nearest centroid."""
    touched = [(c, np.flatnonzero(row)) for c, row in enumerate(change) if row.any()]

    @F.arrow_udf("struct<dots:array<bigint>,cluster:int,distance:bigint>")
    def moved(xs: pa.Array, dots: pa.Array) -> pa.Array:
        x = _matrix(xs, change.shape[1])
        products = _matrix(dots, len(change)) if len(dots.flatten()) else np.zeros((len(x), len(change)), np.int64)
        products = products.copy()
        for c, parts in touched:
            products[:, c] += x[:, parts] @ change[c, parts]
        apart = squares - 2 * products
        cluster = apart.argmin(axis=1)  # the first of equals
        distance = np.take_along_axis(apart, cluster[:, None], 1)[:, 0] + (x * x).sum(axis=1)
        ends = pa.array(np.arange(len(x) + 1) * len(change), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, pa.array(products.ravel())), pa.array(cluster, pa.int32()), pa.array(distance)],
            ["dots", "cluster", "distance"])
    return moved


def _sums(batches):
    """One row for each cluster of a batch: how many vectors, and their sum."""
    for batch in batches:
        if batch.num_rows:
            cluster = batch.column("cluster").to_numpy()
            x = _matrix(batch.column("x"), len(batch.column("x")[0]))
            found = np.unique(cluster)
            yield pa.record_batch({
                "cluster": pa.array(found, pa.int32()), "n": pa.array([int((cluster == c).sum()) for c in found], pa.int64()),
                "total": pa.array([x[cluster == c].sum(axis=0).tolist() for c in found], pa.list_(pa.int64()))})


def _next_centroids(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the rounded-down mean of its vectors; one without vectors stays."""
    sums = state.select("cluster", "x").mapInArrow(_sums, "cluster int, n long, total array<long>")
    total = [F.sum(F.get("total", F.lit(j))) for j in range(centroids.shape[1])]
    out = centroids.copy()
    for cluster, n, parts in sums.groupBy("cluster").agg(F.sum("n"), F.array(*total)).collect():
        out[cluster] = [part // n for part in parts]
    return out


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, length: int = 64, seed: int = 3) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every vector that can be placed.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors that are null, of another length than
    ``length``, or that hold a null, non-finite or very large component have no row. With fewer
    than ``k`` vectors there are fewer clusters. Repeated rows count as often as they occur; a
    row without a vec_id is placed too but is no first centroid. ``distance`` is the squared
    distance to the centroid in whole steps of 1 / 1024, the inertias are its sums over the
    cluster and over all, and the digest is that of the centroid's components, joined by commas.
    """
    whole = whole_vectors(vectors, length)
    centroids = first_centroids(whole, k, seed)
    none = F.array().cast("array<long>")
    if not len(centroids):
        return whole.where("false").selectExpr(
            "vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    state, change = whole.select("vec_id", "x", none.alias("dots")), centroids
    for left in range(rounds, -1, -1):
        step = _moved(change, (centroids * centroids).sum(axis=1))("x", "dots")
        after = state.select("vec_id", "x", step.alias("s")).select("vec_id", "x", "s.*")
        if not left:
            placed = settle(after.select("vec_id", "cluster", "distance"))
            state.unpersist()
            break
        after.persist(StorageLevel.MEMORY_AND_DISK)
        new = _next_centroids(after, centroids)
        state.unpersist()
        state, change, centroids = after, new - centroids, new
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())

    def of_cluster(values) -> F.Column:
        return F.get(F.array(*map(F.lit, values)), F.col("cluster"))

    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return placed.select(
        "vec_id", "cluster", "distance", of_cluster([inertia.get(c, 0) for c in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(digests).alias("centroid_sha256"))
