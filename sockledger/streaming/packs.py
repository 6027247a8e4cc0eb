"""The streaming pair join, with many orders to a row.

A stream-stream join writes every row that may still match to its state store and
takes it out again later, which costs far more than the matching.  So the orders that
a task reads are packed first: those of one stretch of time and one share of the items
travel and wait as one row, which holds them by item.  Spark's join brings together the
packs of equal stretch and share, and the orders in them are compared item by item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockledger.functions.time import floor_div
from sockledger.operators.matching import LABELS, PAIR_COLUMNS

#: Length of a stretch, in tolerances of the join, and shares into which items are dealt.
STRETCH, SHARES = 12, 16
#: About how many rows are packed at a time.
TOGETHER = 200_000


def _pack(orders: pa.Table) -> pa.RecordBatch:
    """One row per ``ts`` and ``share``, with its orders by item."""
    orders = orders.sort_by([(name, "ascending") for name in ("ts", "share", "item_id")]).combine_chunks()
    differs = lambda name: np.diff(orders[name].cast(pa.int64()).to_numpy(), prepend=0) != 0
    new = differs("ts") | differs("share")
    new[0] = True
    packs, items = np.flatnonzero(new), np.flatnonzero(new | differs("item_id"))
    column = lambda name: orders[name].combine_chunks()
    ends = lambda starts, end: pa.array(np.append(starts, end), pa.int32())
    lists = pa.ListArray.from_arrays(ends(items, len(orders)), column("order"))
    by_item = pa.MapArray.from_arrays(ends(np.searchsorted(items, packs), len(items)), column("item_id").take(pa.array(items)), lists)
    return pa.RecordBatch.from_arrays([column("ts").take(pa.array(packs)), column("share").take(pa.array(packs)), by_item],
                                      names=["ts", "share", "orders"])


def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of many batches at a time."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= TOGETHER:
            yield pa.Table.from_batches(held)
            held, count = [], 0
    if count:
        yield pa.Table.from_batches(held)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_pack, together(batches))


def _packs(orders: DataFrame, within_seconds: int, sides: tuple[int, ...], *columns: str) -> DataFrame:
    """Orders packed by stretch of time, whose end is the pack's ``ts``, and share of the items.

    An order goes to the stretches in which its time moved by ``sides`` x ``within_seconds`` falls.
    """
    within = 1_000_000 * within_seconds
    width = STRETCH * within
    stretches = F.array_distinct(F.array(*[floor_div(F.unix_micros("ts") + side * within, width) for side in sides]))
    rows = orders.select(
        F.explode(stretches).alias("stretch"), F.pmod(F.hash("item_id"), F.lit(SHARES)).alias("share"), "item_id",
        F.struct(*columns).alias("order")).select(
        F.timestamp_micros((F.col("stretch") + 1) * width).alias("ts"), "share", "item_id", "order")
    kind = rows.schema["order"].dataType.simpleString()
    return rows.mapInArrow(_packed, f"ts timestamp, share int, orders map<bigint, array<{kind}>>")


def sale_packs(sales: DataFrame, within_seconds: int) -> DataFrame:
    """Sales packed by the stretch in which they fall."""
    return _packs(sales, within_seconds, (0,), "partition", "offset", "ts", *LABELS, "price", "qty")


def purchase_packs(purchases: DataFrame, within_seconds: int) -> DataFrame:
    """Purchases packed by every stretch in which a sale within ``within_seconds`` can fall."""
    return _packs(purchases, within_seconds, (-1, 1), "partition", "offset", "ts", "price", "qty")


def match_packs(sales: DataFrame, purchases: DataFrame, within_seconds: int) -> DataFrame:
    """Every sale and purchase of one item at most ``within_seconds`` apart, as ``match_orders`` returns them."""
    # Naming ts keeps what Spark infers about the orders behind the watermark, which has to see rows without any.
    side = lambda packs, name: packs.select("ts", "share", F.when(F.col("ts").isNotNull(), F.col("orders")).alias(name))
    met = side(sales, "sales").join(side(purchases, "purchases"), ["ts", "share"])
    items = met.select(F.explode("sales").alias("item_id", "sales"), "purchases").select(
        "item_id", "sales", F.try_element_at("purchases", F.col("item_id")).alias("purchases")).where("purchases IS NOT NULL")
    both = items.select("item_id", F.explode("sales").alias("sale"), "purchases").select(
        "item_id", "sale", F.explode("purchases").alias("purchase"))
    apart = F.abs(F.unix_micros("sale.ts") - F.unix_micros("purchase.ts"))
    return both.where(apart <= 1_000_000 * within_seconds).select(
        *[F.col(f"{side}.{name}").alias(f"{side}_{name}") for side in ("sale", "purchase") for name in ("partition", "offset", "price", "qty")],
        F.greatest("sale.ts", "purchase.ts").alias("ts"), "item_id", *[f"sale.{name}" for name in LABELS]).select(*PAIR_COLUMNS)
