"""Approximate nearest neighbours by randomly rotated one-bit codes.

Within a block, vectors are taken relative to their centre, brought to length
one, turned by a random rotation and reduced to the signs of their coordinates:
one bit each, packed.  With two scalars per vector (its distance from the centre
and how well its code points its way) the bits give an unbiased estimate of its
inner product with a query, and a bound on the error that holds with high
probability because the rotation is random.

The best estimates are checked first with exact products.  That sets a mark, and
every vector whose estimate plus error bound reaches it is checked as well.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockledger.llm.vector_blocks import best_in_blocks, finite

#: Error bounds are this many standard deviations wide.
DEVIATIONS = 1.9


@lru_cache(maxsize=4)
def rotation(length: int, seed: int = 3) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((length, length)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, the scale that corrects their products, the error's scale, and the centre."""
    length = vectors.shape[1]
    centre = vectors.mean(axis=0)
    turned = (vectors - centre) @ rotation(length)
    distance = np.linalg.norm(turned, axis=1)
    aligned = np.abs(turned).sum(axis=1) / np.sqrt(length) / np.where(distance > 0, distance, 1)
    aligned = np.where(distance > 0, aligned, 1)
    spread = distance * np.sqrt(np.maximum(0, 1 - aligned**2)) / aligned / np.sqrt(max(1, length - 1))
    return np.packbits(turned > 0, axis=1), distance / aligned / np.sqrt(length), spread, centre


def search(queries: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query the vectors checked exactly, which hold its nearest with high probability.

    Estimates are made of vectors and queries brought to a largest component of one,
    so that those of any finite size fit.
    """
    given, asked = vectors, queries
    vectors, queries = vectors / (np.abs(vectors).max() or 1), queries / np.maximum(np.abs(queries).max(axis=1, keepdims=True), np.finfo(float).tiny)
    bits, scale, spread, centre = encode(vectors)
    length, found = vectors.shape[1], []
    signs = 2 * np.unpackbits(bits, axis=1, count=length).astype(np.float32) - 1
    for start in range(0, len(queries), 256):
        part = queries[start:start + 256]
        estimates = (part @ rotation(length)).astype(np.float32) @ signs.T * scale + (part @ centre)[:, None]
        for query, estimate in zip(part, estimates):
            exact = lambda near: (vectors[near] * query).sum(axis=1)
            near = np.argpartition(-estimate, min(k, len(vectors)) - 1)[:k]
            mark = exact(near).min() if len(near) == k else -np.inf
            reach = estimate + DEVIATIONS * np.linalg.norm(query) * spread
            checked = np.union1d(near, np.flatnonzero(reach >= mark))
            with np.errstate(over="ignore"):
                found.append((checked, (given[checked] * asked[len(found)]).sum(axis=1)))
    return found


def nearest_by_codes(vectors: DataFrame, every: int = 20, k: int = 20, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for every ``every``-th id.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller
    id; ``score`` is the exact product in double precision.  Vectors that are
    null, empty, zero or hold a null or non-finite component take no part, and
    vectors of different lengths do not meet.  Rows with a query's own id are not
    among its neighbours.  Other input columns are not read.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & finite("vector") & F.exists("vector", lambda x: x != 0))
    return best_in_blocks(usable, F.col("id") % every == 0, k, search, "double")
