"""Exact top-k by inner product, with vectors grouped by length.

Vectors are sorted by length and cut into buckets.  A query walks the buckets
from the longest vectors down and knows its ``k``-th best product so far.  In a
bucket only vectors whose cosine with the query reaches a local threshold can
still get in.  Above one, no vector of this or any later bucket can, and the walk
ends.  If it is high, each of the query's largest coordinates leaves only a short
range for the same coordinate of such a vector, and vectors outside are passed
over.  If it is low, only those too short are.  What remains is verified with
its exact product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockledger.llm.exact_sums import whole_numbers
from sockledger.llm.vector_blocks import best_in_blocks, finite

#: Vectors in a bucket, coordinates looked at, and the cosine from which they are.
BUCKET, FOCUS, HIGH = 512, 4, 0.7
#: Doubles hold whole numbers exactly up to here.
EXACT = 2.0**53
#: Allows for rounding in lengths and cosines.
SLACK = 1e-9


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Whole-number products that doubles hold exactly."""
    return (vectors @ query).astype(np.int64)


def search(queries: np.ndarray, vectors: np.ndarray, k: int, scale: float = 1024.0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per query the verified vectors, which include its best ``k`` and all ties."""
    whole, asked = whole_numbers(vectors, int(scale)), whole_numbers(queries, int(scale))
    # beyond ordinary doubles, lengths need a longer exponent and products Python's numbers
    kind = np.float64 if whole.dtype == asked.dtype == np.int64 else np.longdouble
    queries, vectors = asked.astype(kind), whole.astype(kind)
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    vectors, lengths, whole = vectors[order], lengths[order], whole[order]
    directions = vectors / np.where(lengths > 0, lengths, 1)[:, None]
    found = []
    for query, numbers in zip(queries, asked):
        size = np.sqrt((query * query).sum())
        exact = bool(size * lengths[0] < EXACT)
        direction = query / (size or 1)
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        taken, scores, least = [], [], -np.inf
        for start in range(0, len(vectors), BUCKET):
            longest = size * lengths[start]
            cosine = least / longest - SLACK if longest > 0 else -np.inf if least <= 0 else np.inf
            if cosine > 1:
                break
            bucket = slice(start, start + BUCKET)
            if cosine >= HIGH:
                middle, reach = direction[focus] * cosine, np.sqrt((1 - direction[focus] ** 2) * (1 - cosine**2))
                away = np.abs(directions[bucket][:, focus] - middle)
                open_end = np.abs(direction[focus]) > cosine
                beyond = np.sign(direction[focus]) * (directions[bucket][:, focus] - middle) > 0
                near = start + np.flatnonzero(((away <= reach + SLACK) | (open_end & beyond)).all(axis=1))
            elif least > 0:
                near = start + np.flatnonzero(lengths[bucket] * size >= least * (1 - SLACK))
            else:
                near = np.arange(start, min(start + BUCKET, len(vectors)))
            if len(near):
                taken.append(near)
                scores.append(_products(vectors[near], query) if exact else (whole[near].astype(object) * numbers.astype(object)).sum(axis=1))
                reached = np.concatenate(scores)
                if len(reached) >= k:
                    mark = np.partition(reached, -k)[-k] if exact else sorted(reached)[-k]
                    least, keep = kind(mark), reached >= mark
                    taken, scores = [np.concatenate(taken)[keep]], [reached[keep]]
        found.append((order[np.concatenate(taken)], np.concatenate(scores)))
    return found


def top_products(vectors: DataFrame, every: int = 100, k: int = 10, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` largest whole-number products for every ``every``-th id.

    Components are ``floor(1024 * x)``.  Returns ``query_id, rank, vec_id, score``,
    best first, ties to the smaller id.  A product beyond 64 bits is given as the
    64-bit number next to it, but ranked by its own value.  Vectors that are null or hold a null or
    non-finite component take no part, and vectors of different lengths do not
    meet.  Rows with a query's own id are not among its results.  Other input
    columns are not read.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & finite("vector"))
    return best_in_blocks(usable, F.col("id") % every == 0, k, search, "bigint")
