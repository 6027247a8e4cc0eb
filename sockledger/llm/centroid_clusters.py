"""Exact k-means over whole-number vectors, with centroids in a vantage-point tree.

Each round builds a tree over the centroids and broadcasts it.  A node holds one
centroid and splits the others by their distance from it.  Every vector searches
best-first: it goes on with the subtree that may hold the nearest centroid, and
leaves out those that lie beyond its best distance so far.  A subtree exactly at
that distance is searched too, since a centroid of a smaller number may be there.
Distances are compared as exact whole numbers, and means are exact as well, so the
clusters depend neither on the order of rows nor on how they are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockledger.llm.exact_sums import exact_sums, whole_numbers
from sockledger.llm.storage import stored
from sockledger.llm.vector_blocks import finite

#: Allows for rounding in the bounds of subtrees; distances themselves are exact.
SLACK = 1e-12
#: Bounds held at a time: vectors times centroids.
HELD = 1 << 20
MOST = 2**63 - 1


def _squared(differences: np.ndarray) -> np.ndarray:
    return (differences * differences).sum(axis=-1)


def _fits(vectors: np.ndarray) -> np.ndarray:
    """Rows whose squared distances from each other fit 64 bits."""
    return np.abs(vectors).max(axis=1, initial=0) < int((2**61 / max(1, vectors.shape[1])) ** 0.5) // 2


class CentroidTree:
    """A vantage-point tree over centroids, rows of whole numbers."""

    def __init__(self, centroids: list[list[int]]):
        rows = np.array(centroids, object)
        self.narrow = bool(_fits(rows).all())
        self.centroids = rows.astype(np.int64) if self.narrow else rows
        self.number: list[int] = []  # of each node's centroid
        self.parts: list[list[tuple[int, float, float]]] = []  # subtrees, and the range of distances in each
        self._grow(np.arange(len(rows)))

    def _grow(self, members: np.ndarray) -> int:
        node = len(self.number)
        self.number.append(int(members[0]))
        self.parts.append([])
        away = np.sqrt(_squared(self.centroids[members[1:]] - self.centroids[members[0]]).astype(np.longdouble))
        order = np.argsort(away, kind="stable")
        for part in (order[:len(order) // 2], order[len(order) // 2:]):
            if len(part):
                self.parts[node].append((self._grow(members[1:][part]), away[part[0]], away[part[-1]]))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid, the smallest of equally near ones, and the squared distance."""
        numbers, squares = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), object)
        narrow = _fits(vectors) if self.narrow else np.zeros(len(vectors), bool)
        for rows, kind in ((np.flatnonzero(narrow), np.int64), (np.flatnonzero(~narrow), object)):
            step = max(1, HELD // len(self.number))
            for start in range(0, len(rows), step):
                part = rows[start:start + step]
                numbers[part], squares[part] = self._search(vectors[part].astype(kind))
        return numbers, squares

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        number = np.array(self.number)
        bounds = np.full((len(vectors), len(number)), np.inf, np.longdouble)
        bounds[:, 0] = 0
        best = np.full(len(vectors), len(number))
        square, radius = np.zeros(len(vectors), vectors.dtype), np.full(len(vectors), np.inf, np.longdouble)
        open_rows = np.arange(len(vectors))
        while len(open_rows):
            node = bounds[open_rows].argmin(axis=1)
            bound = bounds[open_rows, node]
            reached = (bound <= radius[open_rows]) & (bound < np.inf)
            open_rows, node, bound = open_rows[reached], node[reached], bound[reached]
            bounds[open_rows, node] = np.inf
            found = _squared(vectors[open_rows] - self.centroids[number[node]])
            nearer = (best[open_rows] == len(number)) | (found < square[open_rows]) | (
                (found == square[open_rows]) & (number[node] < best[open_rows]))
            away = np.sqrt(found.astype(np.longdouble))
            rows = open_rows[nearer]
            best[rows], square[rows], radius[rows] = number[node][nearer], found[nearer], away[nearer]
            for at in np.unique(node):
                here = node == at
                for part, least, most in self.parts[at]:
                    outside = np.maximum(least - away[here], away[here] - most) - SLACK * (away[here] + most)
                    bounds[open_rows[here], part] = np.maximum(bound[here], outside)
        return best, square


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, length: int = 64, seed: int = 3,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Assign every vector of ``length`` finite components to one of ``clusters`` centroids.

    Components are ``floor(1024 * x)``.  The first centroids are the vectors whose
    hashed ids come first; each round assigns all vectors to their nearest centroid
    (equally near: the smaller number) and moves each centroid to the mean of its
    vectors, rounded down.  A centroid without vectors stays.

    Returns ``id_col, cluster, distance, cluster_inertia, inertia, centroid_sha256``:
    the squared distance, its sums over the cluster and over all, and a hash of the
    centroid.  Distances and sums beyond 64 bits are given as the largest 64-bit
    number, though vectors are compared exactly.  Null vectors, those of other
    lengths and those with a null or non-finite component are left out, so an empty
    table gives an empty result.  Repeated rows count each; rows with a null id are
    assigned but start no cluster.  Other input columns are not read.
    """
    kept = stored(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        (F.size("vector") == length) & finite("vector")), "vectors")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.where("id IS NOT NULL").orderBy(key, "vector").limit(clusters).collect()
    centroids = [whole_numbers(np.array([row["vector"]], np.float64))[0].tolist() for row in first]
    context = vectors.sparkSession.sparkContext
    width = length + 1

    def rows_of(batch: pd.DataFrame) -> np.ndarray:
        return whole_numbers(np.stack(batch["vector"]).astype(np.float64))

    for _ in range(rounds if centroids else 0):
        tree = context.broadcast(CentroidTree(centroids))

        def members(batch: pd.DataFrame) -> np.ndarray:
            """Count and sum of the vectors of each centroid."""
            sums = np.zeros((clusters, width), object)
            rows = rows_of(batch)
            numbers, _ = tree.value.nearest(rows)
            for number in np.unique(numbers):
                own = rows[numbers == number]
                small = own.dtype == object or np.abs(own).max() < 2**62 // len(own)
                sums[number] = [len(own), *(own if small else own.astype(object)).sum(axis=0)]
            return sums.ravel()

        sums = np.array(exact_sums(kept, members, clusters * width), object).reshape(clusters, width)
        tree.unpersist()
        centroids = [[s // row[0] for s in row[1:]] if row[0] else old for old, row in zip(centroids, sums.tolist())]

    tree = context.broadcast(CentroidTree(centroids)) if centroids else None

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if tree is not None and len(batch):
                numbers, squares = tree.value.nearest(rows_of(batch))
                yield pd.DataFrame({"id": batch["id"], "cluster": numbers, "distance": np.minimum(squares, MOST).astype(np.int64)})

    kind = kept.schema["id"].dataType.simpleString()
    assigned = stored(kept.mapInPandas(assign, f"id {kind}, cluster int, distance bigint"), "clusters")
    total = F.sum(F.col("distance").cast("decimal(19,0)"))
    held = lambda column: F.least(column, F.lit(MOST)).cast("bigint")
    sizes = assigned.groupBy("cluster").agg(total.alias("sum"))
    hashes = [(i, sha256(",".join(map(str, row)).encode()).hexdigest()) for i, row in enumerate(centroids)]
    everything = assigned.agg(total).first()[0] or 0
    names = vectors.sparkSession.createDataFrame(hashes, "cluster int, centroid_sha256 string")
    # one row per cluster
    return assigned.join(F.broadcast(sizes.join(names, "cluster")), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", held(F.col("sum")).alias("cluster_inertia"),
        F.lit(min(int(everything), MOST)).cast("bigint").alias("inertia"), "centroid_sha256")
