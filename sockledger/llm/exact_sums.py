"""Exact sums of whole numbers of any size over a table.

Every task adds up what it reads and hands on its sums in pieces of 32 bits, which
Spark adds as ordinary 64-bit numbers.  So nothing is rounded and nothing
overflows, and what reaches the driver has the size of one task's sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 32


def _pieces(number: int) -> Iterator[tuple[int, int]]:
    """``(place, value)`` with ``number`` the sum of ``value * 2**(32 * place)``; only the last may be negative."""
    place = 0
    while not -(1 << PIECE - 1) <= number < 1 << PIECE - 1:
        yield place, number & (1 << PIECE) - 1
        number >>= PIECE
        place += 1
    yield place, number


def exact_sums(rows: DataFrame, parts: Callable[[pd.DataFrame], np.ndarray], slots: int) -> list[int]:
    """Sum ``parts(batch)``, an array of ``slots`` whole numbers, over all batches of ``rows``."""
    def of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(slots, object)
        for batch in batches:
            sums += parts(batch).astype(object)
        found = [(slot, *piece) for slot in np.flatnonzero(sums) for piece in _pieces(int(sums[slot]))]
        yield pd.DataFrame(found, columns=["slot", "place", "value"], dtype="int64")

    pieces = rows.mapInPandas(of_partition, "slot bigint, place bigint, value bigint")
    totals = [0] * slots
    for slot, place, value in pieces.groupBy("slot", "place").agg(F.sum("value")).collect():
        totals[slot] += value << PIECE * place
    return totals


def whole_numbers(vectors: np.ndarray, scale: int = 1024) -> np.ndarray:
    """``floor(scale * x)`` of finite doubles: 64-bit numbers, or Python's where those are too short.

    ``scale`` is a power of two, so that the product is exact.
    """
    if np.abs(vectors).max(initial=0) < 2.0**60 / scale:
        return np.floor(vectors * scale).astype(np.int64)
    whole = lambda x: int(x) * scale if abs(x) >= 2.0**53 else int(np.floor(x * scale))
    return np.array([[whole(float(x)) for x in row] for row in vectors], object).reshape(vectors.shape)
