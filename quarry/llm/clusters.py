"""k-means on integer vectors, exact, with the Shallot search for the nearest centroid.

Each vector keeps its two nearest centroids, an upper bound on the distance to the
first and a lower bound on the distance to all others.  While the bounds stay apart,
nothing is computed.  Otherwise the search starts from the closer of the two and
goes through that centroid's neighbours, nearest first.  A neighbour can only matter
inside a ball around the start, and each better centroid found shrinks the ball.
What is left is compared by squared distances in integers, so ties are exact.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.versions import Versions

MARGIN = 1e-9     # bounds are widened by this share, far more than a double's rounding
STATE = "vec_id long, components array<int>, near int, second int, upper double, lower double"
RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
          "centroid_sha256 string")


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of two integer matrices."""
    difference = a - b
    return np.einsum("ij,ij->i", difference, difference)


class Centroids:
    """Centroids of one round and each one's neighbours by rising distance."""

    def __init__(self, points: np.ndarray, before: Centroids | None = None) -> None:
        self.points = points
        gaps = np.sqrt(np.array([squared(points, p) for p in points], np.float64))
        np.fill_diagonal(gaps, -1)       # each centroid leads its own list
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, 1) * (1 - MARGIN)
        alone = len(points) == 1
        self.safe = np.full(1, np.inf) if alone else self.gaps[:, 1] / 2
        moved = (np.zeros(len(points)) if before is None
                 else np.sqrt(squared(points, before.points)) * (1 + MARGIN))
        self.moved = moved
        self.others_moved = np.array([np.delete(moved, i).max(initial=0)
                                      for i in range(len(points))])

    def search(self, x: np.ndarray, near: np.ndarray, second: np.ndarray):
        """Nearest and second-nearest centroid of each row with their squared distances."""
        d_near, d_second = squared(x, self.points[near]), squared(x, self.points[second])
        swap = (d_second < d_near) | ((d_second == d_near) & (second < near))
        near, second = np.where(swap, second, near), np.where(swap, near, second)
        d_near, d_second = np.where(swap, d_second, d_near), np.where(swap, d_near, d_second)
        start, known, reach = near.copy(), second.copy(), np.sqrt(d_near) * (1 + MARGIN)
        alive = np.arange(len(x))
        for rank in range(1, len(self.points)):
            ball = reach[alive] + np.sqrt(d_second[alive]) * (1 + MARGIN)
            alive = alive[self.gaps[start[alive], rank] <= ball]
            if len(alive) == 0:
                break
            other = self.order[start[alive], rank]
            new = other != known[alive]
            rows, other = alive[new], other[new]
            d = squared(x[rows], self.points[other])
            first = (d < d_near[rows]) | ((d == d_near[rows]) & (other < near[rows]))
            r = rows[first]
            second[r], d_second[r] = near[r], d_near[r]
            near[r], d_near[r] = other[first], d[first]
            later = ~first & (d < d_second[rows])
            r = rows[later]
            second[r], d_second[r] = other[later], d[later]
        return near, second, d_near, d_second

    def assign(self, x, near, second, upper, lower):
        """Bring the state of each row up to date with these centroids."""
        upper, lower = upper + self.moved[near], lower - self.others_moved[near]
        apart = np.maximum(lower, self.safe[near])
        open_ = np.flatnonzero(upper >= apart)
        upper[open_] = np.sqrt(squared(x[open_], self.points[near[open_]])) * (1 + MARGIN)
        open_ = open_[upper[open_] >= apart[open_]]
        if len(open_) and len(self.points) > 1:
            found = self.search(x[open_], near[open_], second[open_])
            near[open_], second[open_] = found[:2]
            upper[open_] = np.sqrt(found[2]) * (1 + MARGIN)
            lower[open_] = np.sqrt(found[3]) * (1 - MARGIN)
        return near, second, upper, lower


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("components").flatten().to_numpy().astype(np.int64).reshape(
        batch.num_rows, -1)


def _assigned(state: DataFrame, centroids: Centroids) -> DataFrame:
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                old = [batch.column(c).to_numpy(zero_copy_only=False).copy()
                       for c in ("near", "second", "upper", "lower")]
                new = centroids.assign(_matrix(batch), *old)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("components"),
                     *(pa.array(a) for a in new)],
                    names=["vec_id", "components", "near", "second", "upper", "lower"])
    return state.mapInArrow(run, STATE)


def _means(state: DataFrame, centroids: Centroids) -> np.ndarray:
    """New centroids: exact means of their vectors, rounded down; one without vectors stays."""
    k, width = centroids.points.shape

    def run(batches):
        sums, counts = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            x, near = _matrix(batch), batch.column("near").to_numpy()
            for c in np.unique(near).tolist():
                sums[c] += x[near == c].sum(0)
            counts += np.bincount(near, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
             pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))],
            names=["c", "i", "total", "n"])
    rows = (state.select("components", "near").mapInArrow(run, "c long, i long, total long, n long")
            .groupBy("c", "i").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    points = centroids.points.copy()
    for r in rows.collect():           # one row per centroid and component
        points[r.c, r.i] = r.total // r.n
    return points


def _distances(state: DataFrame, centroids: Centroids) -> DataFrame:
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                near = batch.column("near")
                distance = squared(_matrix(batch), centroids.points[near.to_numpy()])
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), near, pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])
    return state.select("vec_id", "components", "near").mapInArrow(
        run, "vec_id long, cluster int, distance long")


def integer_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """vec_id and components floor(scale * x) of the vectors that can be clustered."""
    most = math.isqrt((1 << 62) // width) // 2      # squared distances below this fit 64 bits
    numbers = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    usable = (F.size("embedding") == width) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.coalesce(usable, F.lit(False)))
            .select("vec_id", numbers.alias("components"))
            .where(F.forall("components", lambda x: x.between(-most, most)))
            .select("vec_id", F.col("components").cast("array<int>")))


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64,
                    scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign each vector to the nearest of ``k`` centroids after some rounds of k-means.

    Takes vec_id and embedding; other columns play no part.  Components x become the integers
    floor(scale * x).  Vectors of another length than ``width``, null ones, and ones with a null,
    NaN or infinite number, or with numbers too large for exact 64-bit distances, are left out.
    The first centroids are the vectors whose ``seed:vec_id`` has the smallest SHA-256; ones
    without an id come last.  With fewer than ``k`` vectors each starts a centroid.  Equally near
    centroids: the smaller number wins, so of equal centroids only the first gets vectors.
    Repeated rows each count.  Returns vec_id, cluster, distance (squared), cluster_inertia and
    inertia (distances summed over the cluster and over all), and centroid_sha256, the digest of
    the final centroid.  Without usable vectors there are no rows.
    """
    spark = vectors.sparkSession
    tables = Versions(spark, "clusters")
    kept = integer_vectors(vectors, width, scale)
    state = tables.put(kept.select(
        "vec_id", "components", F.lit(0).alias("near"), F.lit(min(1, k - 1)).alias("second"),
        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower")))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = state.select("components", digest.alias("d")).orderBy(
        F.asc_nulls_last("d"), "components").limit(k).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = Centroids(np.array([r.components for r in first], np.int64))
    for _ in range(rounds):
        state = tables.put(_assigned(state, centroids))
        centroids = Centroids(_means(state, centroids), centroids)
    result = tables.put(_distances(_assigned(state, centroids), centroids))
    sums = {r.cluster: r.s for r in result.groupBy("cluster").agg(F.sum("distance").alias("s"))
            .collect()}                # one row per centroid
    summary = spark.createDataFrame(
        [(c, s, sum(sums.values()),
          hashlib.sha256(",".join(map(str, centroids.points[c].tolist())).encode()).hexdigest())
         for c, s in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
