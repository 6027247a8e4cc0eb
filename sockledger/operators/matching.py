"""Interval join of sales with purchases and the profit of each pair.

A sale and a purchase pair when they are for the same item and their
timestamps are at most ``within`` apart, both ends inclusive; the join is
many-to-many and a pair takes the later timestamp.

Joining on the item alone would compare every sale of a popular item with every
purchase of it.  Instead the join key is ``(item_id, time bucket)`` with buckets
of width ``2 x within``: a sale falls in one bucket, and the closed interval
``[p.ts - within, p.ts + within]`` of a purchase always covers exactly two
adjacent buckets, so each purchase is sent to both and each candidate pair meets
in exactly one of them.  The exact range test is kept as a residual condition.
Hot items are therefore spread over time and every task compares only rows that
are close in time.

Re-delivered copies are removed inside the same shuffle: copies share every
column, so after hash-partitioning on ``(item, bucket)`` the whole-row
duplicates of a record sit in one task and a hash aggregate drops them; the
join then reuses that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockledger.functions.time import floor_div
from sockledger.schemas import MONEY, PAIR_KEY, PAIR_ORDER

DEFAULT_WITHIN_SECONDS = 5
#: Columns a pair takes over from its sale.
LABELS = ("supplier_id", "supplier_name", "item_type")

PAIR_COLUMNS = PAIR_KEY + [
    "ts", "item_id", "supplier_id", "supplier_name", "item_type",
    "sale_price", "sale_qty", "purchase_price", "purchase_qty",
]
PROFIT_COLUMNS = PAIR_KEY + [
    "ts", "item_id", "supplier_name", "item_type", "revenue", "expense", "profit",
]


def match_orders(sales: DataFrame, purchases: DataFrame,
                 within_seconds: int = DEFAULT_WITHIN_SECONDS,
                 distinct: bool = False, labels: tuple[str, ...] = LABELS) -> DataFrame:
    """Every (sale, purchase) of one item with ``|p.ts - s.ts| <= within``.

    Set ``distinct=True`` when both inputs already hold one row per record;
    otherwise re-delivered copies are dropped during the join's shuffle.  That
    needs every column there, so name the sale's ``labels`` a result uses.
    """
    within_us = int(within_seconds * 1_000_000)
    width = 2 * within_us
    s_us = F.unix_micros(F.col("ts"))

    s = sales.select(
        F.col("item_id"),
        floor_div(s_us, width).alias("_tb"),
        F.col("partition").alias("sale_partition"),
        F.col("offset").alias("sale_offset"),
        F.col("ts").alias("sale_ts"),
        *labels,
        F.col("price").alias("sale_price"),
        F.col("qty").alias("sale_qty"),
    )
    p = purchases.select(
        F.col("item_id").alias("_p_item"),
        F.explode(F.array(floor_div(s_us - within_us, width),
                          floor_div(s_us + within_us, width))).alias("_p_tb"),
        F.col("partition").alias("purchase_partition"),
        F.col("offset").alias("purchase_offset"),
        F.col("ts").alias("purchase_ts"),
        F.col("price").alias("purchase_price"),
        F.col("qty").alias("purchase_qty"),
    )
    if not distinct:
        s = s.repartition("item_id", "_tb").distinct()
        p = p.repartition("_p_item", "_p_tb").distinct()

    within = F.expr(f"INTERVAL {within_us} MICROSECONDS")
    cond = ((s["item_id"] == p["_p_item"]) & (s["_tb"] == p["_p_tb"])
            & (p["purchase_ts"] >= s["sale_ts"] - within)
            & (p["purchase_ts"] <= s["sale_ts"] + within))
    return s.join(p, cond, "inner").select(
        *PAIR_KEY,
        F.greatest("sale_ts", "purchase_ts").alias("ts"),
        "item_id", *labels, "sale_price", "sale_qty", "purchase_price", "purchase_qty",
    )


def unmatched_sales(sales: DataFrame, purchases: DataFrame,
                    within_seconds: int = DEFAULT_WITHIN_SECONDS) -> DataFrame:
    """Sales with no purchase of their item within ``within`` either side.

    A left anti join on the same ``(item, time bucket)`` key as
    :func:`match_orders`, so a popular item is again spread over time.  Inputs
    hold one row per record (copies of a purchase would not change the answer,
    copies of a sale would repeat it).
    """
    within_us = int(within_seconds * 1_000_000)
    width = 2 * within_us
    s_us = F.unix_micros(F.col("ts"))
    s = sales.withColumn("_tb", floor_div(s_us, width))
    p = purchases.select(
        F.col("item_id").alias("_p_item"),
        F.explode(F.array(floor_div(s_us - within_us, width),
                          floor_div(s_us + within_us, width))).alias("_p_tb"),
        F.col("ts").alias("_p_ts"))
    within = F.expr(f"INTERVAL {within_us} MICROSECONDS")
    cond = ((s["item_id"] == p["_p_item"]) & (s["_tb"] == p["_p_tb"])
            & (p["_p_ts"] >= s["ts"] - within) & (p["_p_ts"] <= s["ts"] + within))
    return s.join(p, cond, "left_anti").drop("_tb")


def pair_profit(pairs: DataFrame) -> DataFrame:
    """Pairs plus revenue, expense and profit, each side with its own quantity."""
    revenue = (F.col("sale_price") * F.col("sale_qty")).cast(MONEY)
    expense = (F.col("purchase_price") * F.col("purchase_qty")).cast(MONEY)
    return (pairs.withColumn("revenue", revenue)
            .withColumn("expense", expense)
            .withColumn("profit", (F.col("revenue") - F.col("expense")).cast(MONEY)))


def total_profit(pairs: DataFrame) -> DataFrame:
    """Sum of pair profit and the pair count; no row without pairs."""
    return (pairs.agg(F.sum("profit").cast(MONEY).alias("profit"),
                      F.count(F.lit(1)).alias("pairs"))
            .where(F.col("pairs") > 0))


def profit_by_type(pairs: DataFrame) -> DataFrame:
    """Cumulative profit and pair count per sale-side item type."""
    return pairs.groupBy("item_type").agg(
        F.sum("profit").cast(MONEY).alias("profit"), F.count(F.lit(1)).alias("pairs"))


def profit_by_item(pairs: DataFrame) -> DataFrame:
    """Cumulative profit, revenue, expense and pair count per item."""
    return pairs.groupBy("item_id").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("expense").cast(MONEY).alias("expense"),
        F.sum("profit").cast(MONEY).alias("profit"),
        F.count(F.lit(1)).alias("pairs"))


def profit_by_supplier(pairs: DataFrame) -> DataFrame:
    """Profit per sale-side supplier id, named as in its last pair (pair order)."""
    last_name = F.max_by("supplier_name", F.struct(*PAIR_ORDER))
    return pairs.groupBy("supplier_id").agg(
        last_name.alias("supplier_name"),
        F.sum("profit").cast(MONEY).alias("profit"),
        F.count(F.lit(1)).alias("pairs"),
    )
