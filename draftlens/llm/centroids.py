"""k-means on integer vectors, with distances ruled out by Ptolemy's inequality.

For a vector x, a centroid c and pivots p and s in Euclidean space,
``d(x, c) d(p, s) >= |d(x, p) d(c, s) - d(x, s) d(c, p)|``.  The distances of
every vector to the pivots are computed once and kept beside it.  In each
round the inequality bounds its distance to every centroid from below, over
fixed pairs of pivots; bounds are rounded down, and centroids that they don't
rule out are compared exactly in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.session import materialize

#: Largest absolute component: squared distances of 64 of them still fit a long.
LARGEST = 1 << 27
#: Pairs of pivots, and the relative error allowed for in bounds (rounding makes less than a thousandth of it).
PAIRS, SLACK = 6, 1e-12


def integer_vectors(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """(vec_id, x): ``embedding`` with each component times ``scale``, rounded down to an integer.

    Vectors of another length, null vectors and those with null or non-finite
    components are left out.  Results beyond +-``LARGEST`` are set to it.
    """
    parts = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall("embedding", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    whole = F.transform(parts, lambda v: F.floor(F.greatest(F.least(v * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    return vectors.where((F.size("embedding") == length) & finite).select(F.col("vec_id").cast("long"), whole.alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return ((x - y) ** 2).sum(axis=1)


def pivot_pairs(points: np.ndarray) -> np.ndarray:
    """Up to ``PAIRS`` pairs of ``points`` that lie far apart, without a common point."""
    apart = np.array([_squares(points, p) for p in points])
    pairs, free = [], np.ones(len(points), bool)
    while len(pairs) < PAIRS and apart.size:
        a, b = np.unravel_index(np.argmax(np.where(free[:, None] & free, apart, 0)), apart.shape)
        if not (free[a] and free[b] and apart[a, b]):
            break
        pairs.append((a, b))
        free[[a, b]] = False
    return np.array(pairs, np.int64).reshape(-1, 2)


def pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_squares(x, p) for p in pivots], axis=1)) if len(pivots) else np.empty((len(x), 0))


def lower_bounds(x_to: np.ndarray, c_to: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """Squared distances that no vector and centroid can be below.

    ``x_to`` and ``c_to`` are their distances to the pivots, two columns per
    pair; ``apart`` holds the distance within each pair.
    """
    bound = np.zeros((len(x_to), len(c_to)))
    for k, within in enumerate(apart):
        one, two = np.outer(x_to[:, 2 * k], c_to[:, 2 * k + 1]), np.outer(x_to[:, 2 * k + 1], c_to[:, 2 * k])
        np.maximum(bound, (np.abs(one - two) - SLACK * (one + two)) / within, out=bound)
    return bound ** 2 * (1 - SLACK)


def nearest(x: np.ndarray, centroids: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and the squared distance."""
    number = bound.argmin(axis=1)
    best = _squares(x, centroids[number])
    for k, centroid in enumerate(centroids):
        left = np.flatnonzero((bound[:, k] <= best) & (number != k))
        distance = _squares(x[left], centroid)
        closer = (distance < best[left]) | ((distance == best[left]) & (k < number[left]))
        number[left[closer]], best[left[closer]] = k, distance[closer]
    return number, best


class _Assigner:
    """Assigns batches of written vectors to the nearest of some centroids."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids, self.n_pivots = centroids, len(pivots)
        self.to_pivots = pivot_distances(centroids, pivots)
        self.apart = np.sqrt(_squares(pivots[::2], pivots[1::2]))

    def __call__(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = _matrix(batch["x"], self.centroids.shape[1]).astype(np.int64)
        to_pivots = _matrix(batch["to_pivots"], self.n_pivots) if self.n_pivots else np.empty((len(x), 0))
        return x, *nearest(x, self.centroids, lower_bounds(to_pivots, self.to_pivots, self.apart))


def _with_pivot_distances(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = pivot_distances(_matrix(batch["x"], pivots.shape[1]).astype(np.int64), pivots)
                offsets = pa.array(np.arange(len(batch) + 1) * len(pivots), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["x"], pa.ListArray.from_arrays(offsets, pa.array(near.ravel()))], ["vec_id", "x", "to_pivots"])

    return points.mapInArrow(run, "vec_id long, x array<int>, to_pivots array<double>")


def _means(points: DataFrame, assign: _Assigner) -> np.ndarray:
    """The rounded-down mean of each centroid's vectors; centroids without vectors stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(assign.centroids), np.zeros(len(assign.centroids), np.int64)
        for batch in batches:
            if len(batch):
                x, number, _ = assign(batch)
                order = np.argsort(number, kind="stable")
                found, starts, sizes = np.unique(number[order], return_index=True, return_counts=True)
                sums[found] += np.add.reduceat(x[order], starts)
                counts[found] += sizes
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])

    parts = points.mapInArrow(run, "cluster long, n long, sums array<long>").select("cluster", "n", F.posexplode("sums"))
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", "col")]
    means = assign.centroids.copy()
    for row in parts.groupBy("cluster", "pos").agg(*exact).collect():  # one row per centroid and component
        means[row["cluster"], row["pos"]] = int(row["col"]) // int(row["n"])
    return means


def cluster_vectors(points: DataFrame, n_clusters: int, rounds: int, salt: str) -> DataFrame:
    """Exact k-means over the rows of :func:`integer_vectors`.

    The first centroids are the vectors with the smallest SHA-256 of ``salt``
    and vec_id, in that order (fewer, if there are fewer vectors).  Each round
    assigns every vector to the nearest centroid, the first of equally near
    ones, and moves centroids to the rounded-down means of their vectors.
    Returns per vector: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (sums of it) and ``centroid_sha256``
    (of the centroid's components, joined by commas).  Vectors without vec_id
    are clustered, but start no cluster while others can; rows that repeat a
    vec_id count each.  No vectors give no rows.  A sum too large for a long is null.
    """
    spark = points.sparkSession
    key = F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(key.asc_nulls_last(), "x").limit(n_clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([r["x"] for r in first], np.int64)
    pivots = centroids[pivot_pairs(centroids).ravel()]
    points = materialize(_with_pivot_distances(points, pivots), "vectors")
    for _ in range(rounds):
        centroids = _means(points, _Assigner(centroids, pivots))
    assign = _Assigner(centroids, pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, number, distance = assign(batch)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    placed = materialize(points.mapInArrow(run, "vec_id long, cluster int, distance long"), "clusters")
    sums = {r["cluster"]: int(r["sum"]) for r in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    fits = lambda n: n if n < 1 << 63 else None
    facts = spark.createDataFrame(
        [(k, fits(s), fits(sum(sums.values())), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest()) for k, s in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
