"""Search a set of query vectors against all vectors, block by block.

Queries and vectors are dealt to groups and blocks of bounded size by hash, and
every pair of a group and a block is one task's work.  Each returns its best
``k`` per query, so the final ranking sorts a few rows per query and block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most queries and vectors, on average, that meet in one task.
QUERIES, VECTORS = 4096, 8192

#: Takes queries and vectors (rows of doubles) and ``k``; yields, per query, indices
#: of vectors that include its best ``k`` (with all ties), and their scores.
Search = Callable[[np.ndarray, np.ndarray, int], list[tuple[np.ndarray, np.ndarray]]]


#: Makes whole-number products of finite doubles positive, and how many bytes they have then.
SHIFT, BYTES = 1 << 2200, 276


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> dict[str, object]:
    """The ``k`` best ids and scores; ``beyond`` tells scores apart that do not fit 64 bits."""
    if scores.dtype != object:
        best = np.lexsort((ids, -scores))[:k]
        return {"vec_id": ids[best], "score": scores[best], "beyond": b""}
    best = sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))[:k]
    return {"vec_id": ids[best], "score": [int(min(max(scores[i], 1 - 2**63), 2**63 - 1)) for i in best],
            "beyond": [(scores[i] + SHIFT).to_bytes(BYTES) for i in best]}


def finite(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def best_in_blocks(vectors: DataFrame, is_query: Column, k: int, search: Search, score: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best vectors, ties to the smaller id.

    ``vectors`` has columns ``id`` and ``vector``.  A query never meets rows of
    its own id, and only vectors of its own length.  A repeated query row asks
    once; a repeated candidate row is found as often as it is there.
    """
    rows, queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    count = lambda n, most: F.lit(max(1, -(-n // most))).cast("long")
    groups, blocks = count(queries, QUERIES), count(rows, VECTORS)
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    sized = vectors.withColumn("length", F.size("vector"))
    asked = sized.where(is_query).distinct().withColumns({"asks": F.lit(True), "part": F.pmod(F.xxhash64("id"), groups)}).withColumn("block", numbers(blocks))
    given = sized.withColumns({"asks": F.lit(False), "block": F.pmod(F.xxhash64("id"), blocks)}).withColumn("part", numbers(groups))

    def meet(both: pd.DataFrame) -> pd.DataFrame:
        asks = both["asks"].to_numpy()
        found = []
        if asks.any() and not asks.all():
            matrix = np.stack(both["vector"]).astype(np.float64)
            ids = both["id"].to_numpy()
            given_ids = ids[~asks]
            own = np.unique(given_ids, return_counts=True)[1].max()  # rows of its own id a query may find
            for query_id, (near, scores) in zip(ids[asks], search(matrix[asks], matrix[~asks], k + int(own))):
                others = given_ids[near] != query_id
                found.append(pd.DataFrame({"query_id": query_id, **_best(scores[others], given_ids[near][others], k)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": [], "beyond": []})

    found = asked.unionByName(given).groupBy("length", "part", "block").applyInPandas(
        meet, f"query_id bigint, vec_id bigint, score {score}, beyond binary")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), F.desc("beyond"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
