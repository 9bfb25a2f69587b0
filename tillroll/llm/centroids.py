"""Cluster vectors around centroids, comparing each with few of them.

Vectors hold integers, and all distances that decide something are exact.  What spares work is a projection that
keeps distances in bounds.  A few pivots span a simplex; from its distances to the pivots, any vector gets a place
over that simplex, the apex.  For two apexes the Euclidean distance is at most the true one, and with the last
coordinates added instead of subtracted it is at least the true one.  A vector's distances to the pivots never change,
so its apex is computed once and stored beside it.  In each round only centroids whose lower bound does not pass
the least upper bound, nor the distance to the most promising one, are compared exactly.

Centroids start as given vectors.  A round assigns every vector to the nearest centroid (the first of equally near
ones) and moves each centroid to the componentwise floor of its vectors' mean; one without vectors stays.  Only sums
for each centroid pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIVOTS = 16
#: Beyond this, squared distances might not fit into 64 bits.
LARGEST = 1 << 27
#: Rows that are compared at once.
_ROWS = 4096


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors, row by row or with one other."""
    apart = rows - others
    return np.einsum("...k,...k->...", apart, apart)


class Simplex:
    """Apexes over the simplex that some pivots span."""

    def __init__(self, vectors: np.ndarray, most: int = PIVOTS):
        """Chooses up to `most` pivots from `vectors`, each far from the span of those before it."""
        chosen: list[int] = []
        left = (vectors - vectors[:1]).astype(float)
        scale = max(1.0, float((left**2).sum(1).max(initial=0)))
        if len(vectors):
            chosen.append(0)
        while chosen and len(chosen) < most:
            heights = (left**2).sum(1)
            far = int(heights.argmax())
            if heights[far] <= 1e-3 * scale:  # all vectors lie near the span, and more pivots would add noise
                break
            chosen.append(far)
            axis = left[far] / np.sqrt(heights[far])
            left -= np.outer(left @ axis, axis)
        self.pivots = vectors[chosen]
        apart = (self.pivots - self.pivots[:1]).astype(float)
        # Coordinates of the pivots themselves: pivot k uses the first k axes.
        self.corners = np.linalg.qr(apart[1:].T, mode="r").T if len(chosen) > 1 else np.zeros((0, 0))

    def apexes(self, rows: np.ndarray) -> np.ndarray:
        """Coordinates from the distances to the pivots alone; the last one is the height over the simplex."""
        to = np.stack([squared_distances(rows, p) for p in self.pivots], 1).astype(float)
        right = (to[:, :1] - to[:, 1:] + (self.corners**2).sum(1)) / 2
        flat = np.linalg.solve(self.corners, right.T).T if len(self.corners) else np.zeros((len(rows), 0))
        return np.hstack([flat, np.sqrt(np.maximum(0, to[:, :1] - (flat**2).sum(1, keepdims=True)))])


def nearest(rows: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid and squared distance of each row, and how many exact comparisons that took."""
    flat = (apexes[:, None, :-1] - tops[None, :, :-1]) ** 2
    flat = flat.sum(2)
    low = flat + (apexes[:, None, -1] - tops[None, :, -1]) ** 2
    high = flat + (apexes[:, None, -1] + tops[None, :, -1]) ** 2
    # Room for what floating-point numbers lose; it only costs comparisons.
    room = 1 + 1e-6 * ((apexes**2).sum(1)[:, None] + (tops**2).sum(1))
    first = low.argmin(1)
    best = squared_distances(rows, centroids[first])
    compared = len(rows)
    near = low - room <= np.minimum((high + room).min(1), best)[:, None]
    near[np.arange(len(rows)), first] = False
    for k in range(len(centroids)):
        at = np.flatnonzero(near[:, k] & (low[:, k] - room[:, k] <= best))
        found = squared_distances(rows[at], centroids[k])
        compared += len(at)
        closer = (found < best[at]) | ((found == best[at]) & (k < first[at]))
        best[at[closer]], first[at[closer]] = found[closer], k
    return first, best, compared


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(-1, width)


def with_apexes(vectors: DataFrame, simplex: Simplex, width: int) -> DataFrame:
    """`vectors` (with the array column `vector` of `width` integers) and the column apex."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"], np.int64, width)
            if len(rows) and np.abs(rows).max() >= LARGEST:
                raise ValueError(f"components must lie within {LARGEST}")
            flat = simplex.apexes(rows)
            offsets = pa.array(np.arange(0, flat.size + 1, flat.shape[1]), pa.int32())
            yield batch.append_column("apex", pa.ListArray.from_arrays(offsets, pa.array(flat.ravel())))

    return vectors.mapInArrow(run, vectors.withColumn("apex", F.array(F.lit(0.0))).schema)


def _assigned(placed: DataFrame, simplex: Simplex, centroids: np.ndarray) -> DataFrame:
    """`placed` (id, vector, apex) with cluster and distance instead of the apex."""
    tops = simplex.apexes(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, _ROWS) for k in range(0, len(whole), _ROWS)):
                cluster, distance, _ = nearest(_matrix(batch["vector"], np.int64, centroids.shape[1]), _matrix(batch["apex"], float, tops.shape[1]), centroids, tops)
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return placed.mapInArrow(run, f"id {placed.schema['id'].dataType.simpleString()}, cluster int, distance long")


def _sums(placed: DataFrame, simplex: Simplex, centroids: np.ndarray) -> DataFrame:
    """cluster, number and total (an array of sums) of the vectors nearest to each centroid."""
    tops = simplex.apexes(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for whole in batches:
            for batch in (whole.slice(k, _ROWS) for k in range(0, len(whole), _ROWS)):
                rows = _matrix(batch["vector"], np.int64, centroids.shape[1])
                cluster, _, _ = nearest(rows, _matrix(batch["apex"], float, tops.shape[1]), centroids, tops)
                number += np.bincount(cluster, minlength=len(centroids))
                np.add.at(total, cluster, rows)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(centroids)), pa.int32()), pa.array(number), pa.array(total.tolist(), pa.list_(pa.int64()))], ["cluster", "number", "total"])

    parts = placed.select("vector", "apex").mapInArrow(run, "cluster int, number long, total array<long>").where("number > 0")
    places = parts.select("cluster", "number", F.posexplode("total").alias("place", "part"))
    # Decimals: the sum over all tasks may pass 64 bits.
    sums = places.groupBy("cluster", "place").agg(F.sum("number").alias("number"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    return sums.groupBy("cluster").agg(F.max("number").alias("number"), F.transform(F.array_sort(F.collect_list(F.struct("place", "total"))), lambda x: x["total"]).alias("total"))


def cluster_vectors(placed: DataFrame, simplex: Simplex, start: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """id, cluster and distance of all vectors after `rounds` moves of the centroids, and the centroids.

    `placed` has id, vector and the apex that `with_apexes` adds; it is read once in each round, so it should be stored.
    """
    centroids = start.copy()
    for _ in range(rounds):
        for row in _sums(placed, simplex, centroids).collect():  # one row for each centroid
            centroids[row.cluster] = [int(x) // row.number for x in row.total]
    return _assigned(placed, simplex, centroids), centroids
