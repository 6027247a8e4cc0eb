"""Whiten embeddings with covariances recovered from variances alone.

The covariance of two dimensions is half of what the variance of their sum exceeds
their own variances by.  So the only statistics taken over the table are sums of
squares, one per dimension and pair of dimensions.  Components are whole numbers,
less the whole number next to their mean before they are squared; what that leaves
of the mean is taken out of the sums afterwards.  All of it is exact, and the
covariance matrix is rounded once, when its eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockledger.llm.exact_sums import exact_sums, whole_numbers
from sockledger.llm.storage import stored
from sockledger.llm.vector_blocks import finite

#: Numbers squared at a time.
HELD = 1 << 20


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector: its columns are components, by falling variance."""

    count: int
    sums: list[int]
    middle: list[int]  # whole numbers next to the means
    unit: int  # components are divided by it, so that their squares fit a double
    directions: np.ndarray
    variances: np.ndarray  # of components, in squared units; 0 where there is none
    explained: np.ndarray


def _from_middle(vectors: np.ndarray, middle: list[int], offset: int) -> np.ndarray:
    whole = whole_numbers(vectors)
    shift = np.array([m - offset for m in middle], object)
    narrow = whole.dtype == np.int64 and all(abs(m) < 2**62 for m in shift)
    return whole - (shift.astype(np.int64) if narrow else shift)


def _squares(rows: np.ndarray) -> np.ndarray:
    """Sums of the squares of each dimension, then of the sum of each pair of dimensions."""
    length = rows.shape[1]
    total = np.zeros(length * (length + 1) // 2, object)
    most = int(np.abs(rows).max(initial=0)) * 2
    step = HELD // max(1, length)
    if most and rows.dtype == np.int64:
        step = min(step, 2**62 // most**2)
        if step == 0:
            rows = rows.astype(object)
    for start in range(0, len(rows), max(1, step)):
        part = rows[start:start + max(1, step)]
        sums = [(part * part).sum(axis=0)]
        for i in range(length - 1):
            pairs = part[:, i + 1:] + part[:, i:i + 1]
            sums.append((pairs * pairs).sum(axis=0))
        total += np.concatenate(sums).astype(object)
    return total


def fit_whitening(vectors: DataFrame, length: int, components: int = 8, offset: int = 100_000) -> Whitening | None:
    """Fit to all rows of ``vector``, finite vectors of one ``length``; null without rows."""
    matrix = lambda batch: np.stack(batch["vector"]).astype(np.float64)

    def sums_of(batch: pd.DataFrame) -> np.ndarray:
        return np.array([len(batch), *_from_middle(matrix(batch), [0] * length, offset).astype(object).sum(axis=0)], object)

    count, *sums = exact_sums(vectors, sums_of, length + 1)
    if not count:
        return None
    middle = [s // count for s in sums]
    squares = exact_sums(vectors, lambda batch: _squares(_from_middle(matrix(batch), middle, offset)), length * (length + 1) // 2)
    rest = [s - count * m for s, m in zip(sums, middle)]
    # variances and covariances times the squared count, exactly
    spread = [count * q - r * r for q, r in zip(squares, rest)]
    exact = [[0] * length for _ in range(length)]
    of_pairs = iter(squares[length:])
    for i in range(length):
        exact[i][i] = spread[i]
        for j in range(i + 1, length):
            both = count * next(of_pairs) - (rest[i] + rest[j]) ** 2
            exact[i][j] = exact[j][i] = (both - spread[i] - spread[j]) // 2
    unit = 1 << (max(spread, default=0) // count**2).bit_length() // 2
    covariance = np.array([[x / (count * unit) ** 2 for x in row] for row in exact]).reshape(length, length)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    real = values > length * np.finfo(float).eps * max(values.max(initial=0), np.finfo(float).tiny)
    variances = np.where(real, values, 0)
    return Whitening(count, sums, middle, unit, directions[:, :components], variances[:components],
                     (variances / (np.trace(covariance) or 1))[:components])


def whiten(vectors: DataFrame, components: int = 8, offset: int = 100_000, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Project every vector on the first principal components, each brought to variance one.

    Components of vectors become ``floor(1024 * x) + offset``.  Returns one row per
    vector and component: ``id_col, component`` (from 1), ``n`` (vectors fitted),
    ``deviation`` (sum over dimensions of the squared difference of ``n`` times the
    vector and the sum of all, exact; null beyond 38 digits), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``, how
    far the covariance of the whitened values is from the identity at most.

    Null vectors and those with a null or non-finite component are left out, and so
    are those of any but the most common length (of equally common ones, the
    greater).  Repeated rows count each.  A component along which the vectors do not
    differ gives 0 and is not part of ``identity_error``.  An empty table gives an
    empty result.  Other input columns are not read.
    """
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(finite("vector"))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    kept = usable.where(F.size("vector") == length)
    fit = fit_whitening(kept, length, components, offset) if length else None

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if fit is None or not len(batch):
                continue
            rows = _from_middle(np.stack(batch["vector"]).astype(np.float64), fit.middle, offset)
            rest = [s - fit.count * m for s, m in zip(fit.sums, fit.middle)]
            scaled = (rows if fit.unit < 2**62 else rows.astype(object)) / fit.unit
            centred = scaled.astype(np.float64) - np.array([r / (fit.count * fit.unit) for r in rest])
            scale = np.sqrt(np.where(fit.variances > 0, fit.variances, 1))
            exact = rows.astype(object) * fit.count - np.array(rest, object)
            yield pd.DataFrame({
                "id": batch["id"], "deviation": [str(x) for x in (exact * exact).sum(axis=1)],
                "values": list(centred @ fit.directions / scale * (fit.variances > 0))})

    kind = kept.schema["id"].dataType.simpleString()
    projected = stored(kept.mapInPandas(project, f"id {kind}, deviation string, values array<double>"), "whitened")
    real = [i for i, variance in enumerate(fit.variances if fit else []) if variance > 0]
    pairs = [(i, j) for i in real for j in real if i <= j]
    found = projected.agg(*[F.covar_pop(F.get("values", F.lit(i)), F.get("values", F.lit(j))) for i, j in pairs]).first() if pairs else []
    error = max((abs(value - (i == j)) for (i, j), value in zip(pairs, found)), default=0.0)
    shares = F.array(*[F.lit(float(x)) for x in (fit.explained if fit else [])]).cast("array<double>")
    return projected.select("id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(fit.count if fit else 0).cast("bigint").alias("n"),
        F.expr("try_cast(deviation AS decimal(38,0))").alias("deviation"), "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"))
