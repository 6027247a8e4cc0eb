"""Per-order amounts and the all-time aggregates over one order stream.

Inputs are typed orders (see ``operators.records``) with one row per distinct
record.  All aggregations are plain ``groupBy``/``agg`` calls, so Spark combines
partial sums on the map side and only one row per group and task crosses the
shuffle, however skewed the items or types are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockledger.functions.money import unit_average
from sockledger.schemas import MONEY, ORDER_COLUMNS, RECORD_ORDER


def order_amount(orders: DataFrame, name: str) -> DataFrame:
    """Orders plus ``name`` = price x qty, exact in cents."""
    return orders.withColumn(name, (F.col("price") * F.col("qty")).cast(MONEY))


def labelled_amounts(orders: DataFrame, name: str) -> DataFrame:
    """One row per order: its identity, labels and amount (revenue or expense)."""
    return order_amount(orders, name).select(
        "partition", "offset", "ts", "item_id", "supplier_name", "item_type", name)


def total_amount(orders: DataFrame, name: str) -> DataFrame:
    """All-time sum of price x qty and the order count; no row without orders."""
    amount = (F.col("price") * F.col("qty")).cast(MONEY)
    return (orders.agg(F.sum(amount).cast(MONEY).alias(name),
                       F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") > 0))


def unit_costs(orders: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Spend, units and spend per unit, overall or per group (for example type).

    The average is per unit, not per order; it is null when units sum to 0.
    """
    spend = F.sum((F.col("price") * F.col("qty")).cast(MONEY)).cast(MONEY).alias("spend")
    units = F.sum(F.col("qty").cast("bigint")).alias("units")
    count = F.count(F.lit(1)).alias("_n")
    grouped = orders.groupBy(*by) if by else orders
    out = grouped.agg(spend, units, count)
    if not by:
        out = out.where(F.col("_n") > 0)
    return (out.withColumn("avg_cost", unit_average(F.col("spend"), F.col("units")))
            .select(*(by or []), "spend", "units", "avg_cost"))


def latest_per_item(orders: DataFrame) -> DataFrame:
    """The order with the greatest ``(ts, partition, offset)`` for each item.

    ``max_by`` is an ordinary aggregate with a map-side partial, so a hot item
    costs one row per task in the shuffle.  Re-delivered copies are identical
    and need not be removed first.
    """
    others = [c for c in ORDER_COLUMNS if c != "item_id"]
    latest = F.max_by(F.struct(*others), F.struct(*RECORD_ORDER)).alias("_latest")
    return (orders.groupBy("item_id").agg(latest)
            .select("item_id", *[F.col(f"_latest.{c}").alias(c) for c in others]))
