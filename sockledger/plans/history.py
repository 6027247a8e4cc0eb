"""Successive report values (histories), high-water-mark leaders and lateness.

The live application publishes every new value of a running total.  In batch
these are prefix sums in record order ``(ts, partition, offset)`` or pair order
``(ts, sale_partition, sale_offset, purchase_partition, purchase_offset)``,
computed with the bucketed running aggregate of ``operators.prefix``.  Bucket
boundaries come from approximate quantiles of the landed timestamps (for pairs,
of the sale timestamps, which lie within seconds of the pair timestamps).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sockledger.functions.money import unit_average
from sockledger.operators.amounts import order_amount
from sockledger.operators.hourly import flag_late, hourly_sum
from sockledger.operators.prefix import Ranges, bucket_count, peak, range_bounds, running
from sockledger.plans.common import (
    PAIRS_CTE,
    PURCHASES,
    PURCHASES_CTE,
    SALES,
    SALES_CTE,
    landed_orders,
    profit_pairs,
)
from sockledger.schemas import MONEY, PAIR_KEY, PAIR_ORDER, RECORD_ORDER
from sockledger.sources.tables import read_table


def ts_key():
    """The record timestamp in microseconds, the leading order column."""
    return F.unix_micros(F.col("ts"))


def time_bounds(spark: SparkSession, folder: str, table: str) -> Ranges:
    """Balanced timestamp boundaries (microseconds) of a landed record table."""
    return range_bounds(read_table(spark, folder, table), ts_key(), bucket_count(spark))


def offset_bounds(spark: SparkSession, folder: str, table: str) -> Ranges:
    """Balanced offset boundaries of a landed record table."""
    return range_bounds(read_table(spark, folder, table), F.col("offset"), bucket_count(spark))


def record_history(spark: SparkSession, folder: str, table: str,
                   by: list[str] | None = None, units: bool = False) -> DataFrame:
    """Valid records with running ``spend`` (and ``units``) in record order."""
    by = list(by or [])
    orders = order_amount(landed_orders(spark, folder, table), "_amount")
    cols = RECORD_ORDER + by + ["_amount"]
    sums = {"spend": "_amount"}
    if units:
        orders = orders.withColumn("_units", F.col("qty").cast("bigint"))
        cols.append("_units")
        sums["units"] = "_units"
    return running(orders.select(*cols), order=RECORD_ORDER, bucket_key=ts_key(),
                   bounds=time_bounds(spark, folder, table), sums=sums, by=by)


def pair_history(spark: SparkSession, folder: str, by: list[str] | None = None,
                 labels: list[str] | None = None) -> DataFrame:
    """Pairs with ``running_profit`` in pair order, overall or per ``by`` key."""
    by = list(by or [])
    cols = PAIR_ORDER + by + list(labels or []) + ["profit"]
    return running(profit_pairs(spark, folder, tuple(by + list(labels or []))).select(*cols),
                   order=PAIR_ORDER, bucket_key=ts_key(),
                   bounds=time_bounds(spark, folder, SALES),
                   sums={"running_profit": "profit"}, by=by)


def revenue_history(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue after each valid sale, in record order."""
    return record_history(spark, folder, SALES).select(
        "partition", "offset", "ts", F.col("spend").alias("revenue"))


def expense_history(spark: SparkSession, folder: str) -> DataFrame:
    """Total expenses after each valid purchase, in record order."""
    return record_history(spark, folder, PURCHASES).select(
        "partition", "offset", "ts", F.col("spend").alias("expense"))


def avg_cost_history(spark: SparkSession, folder: str) -> DataFrame:
    """Overall spend, units and unit cost after each valid purchase."""
    return record_history(spark, folder, PURCHASES, units=True).select(
        "partition", "offset", "ts", "spend", "units",
        unit_average(F.col("spend"), F.col("units")).alias("avg_cost"))


def avg_cost_by_type_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per-type spend, units and unit cost after each valid purchase of that type."""
    return record_history(spark, folder, PURCHASES, by=["item_type"], units=True).select(
        "partition", "offset", "ts", "item_type", "spend", "units",
        unit_average(F.col("spend"), F.col("units")).alias("avg_cost"))


def profit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Total profit after each pair, in pair order."""
    return pair_history(spark, folder).select(
        *PAIR_KEY, "ts", F.col("running_profit").alias("profit"))


def profit_by_type_history(spark: SparkSession, folder: str) -> DataFrame:
    """Profit of the pair's sock type after each pair, in pair order."""
    return pair_history(spark, folder, by=["item_type"]).select(
        *PAIR_KEY, "ts", "item_type", F.col("running_profit").alias("profit"))


def profit_by_supplier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Profit of the pair's supplier id after each pair, in pair order."""
    return pair_history(spark, folder, by=["supplier_id"], labels=["supplier_name"]).select(
        *PAIR_KEY, "ts", "supplier_id", "supplier_name",
        F.col("running_profit").alias("profit"))


def top_type_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Highest running profit any type ever reached (first to reach it wins)."""
    history = pair_history(spark, folder, by=["item_type"])
    return peak(history, "running_profit", PAIR_ORDER,
                ["item_type", F.col("running_profit").alias("profit")])


def top_supplier_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Highest running profit any supplier id ever reached, named by that pair."""
    history = pair_history(spark, folder, by=["supplier_id"], labels=["supplier_name"])
    return peak(history, "running_profit", PAIR_ORDER,
                ["supplier_id", "supplier_name", F.col("running_profit").alias("profit")])


def late_records(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Valid records of a stream with their hour and lateness flag."""
    orders = landed_orders(spark, folder, table).select("partition", "offset", "ts", "price", "qty")
    return flag_late(orders, offset_bounds(spark, folder, table))


def late_sale_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales that arrive after their clock hour has closed."""
    return (late_records(spark, folder, SALES).where("late")
            .select("partition", "offset", "ts", "window_start", "stream_ts"))


def late_purchase_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid purchases that arrive after their clock hour has closed."""
    return (late_records(spark, folder, PURCHASES).where("late")
            .select("partition", "offset", "ts", "window_start", "stream_ts"))


def hourly_revenue_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per clock hour without the sales that arrived after it closed."""
    on_time = late_records(spark, folder, SALES).where(~F.col("late"))
    return hourly_sum(on_time, (F.col("price") * F.col("qty")).cast(MONEY), "revenue", "orders")


def hourly_expenses_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """Expenses per clock hour without the purchases that arrived after it closed."""
    on_time = late_records(spark, folder, PURCHASES).where(~F.col("late"))
    return hourly_sum(on_time, (F.col("price") * F.col("qty")).cast(MONEY), "expense", "orders")


def _record_history_sql(cte: str, name: str, select: str, by: str = "") -> str:
    partition = f"PARTITION BY {by} " if by else ""
    return f"""WITH {cte},
h AS (
  SELECT *,
         sum(CAST(price * qty AS DECIMAL(38,2))) OVER w AS spend,
         sum(qty::BIGINT) OVER w AS units
  FROM {name}
  WINDOW w AS ({partition}ORDER BY ts, "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT {select} FROM h"""


_AVG = "CASE WHEN units <> 0 THEN CAST(spend AS DOUBLE) / units END AS avg_cost"

REVENUE_HISTORY_SQL = _record_history_sql(
    SALES_CTE, "sales", '"partition", "offset", ts, CAST(spend AS DECIMAL(38,2)) AS revenue')
EXPENSE_HISTORY_SQL = _record_history_sql(
    PURCHASES_CTE, "purchases", '"partition", "offset", ts, CAST(spend AS DECIMAL(38,2)) AS expense')
AVG_COST_HISTORY_SQL = _record_history_sql(
    PURCHASES_CTE, "purchases",
    f'"partition", "offset", ts, CAST(spend AS DECIMAL(38,2)) AS spend, units, {_AVG}')
AVG_COST_BY_TYPE_HISTORY_SQL = _record_history_sql(
    PURCHASES_CTE, "purchases",
    f'"partition", "offset", ts, item_type, CAST(spend AS DECIMAL(38,2)) AS spend, units, {_AVG}',
    by="item_type")

_PAIR_ID = "sale_partition, sale_offset, purchase_partition, purchase_offset"


def _pair_history_sql(select: str, by: str = "") -> str:
    partition = f"PARTITION BY {by} " if by else ""
    return f"""WITH {PAIRS_CTE},
h AS (
  SELECT *, CAST(sum(profit) OVER ({partition}ORDER BY ts, {_PAIR_ID}
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running
  FROM pairs
)
SELECT {select} FROM h"""


PROFIT_HISTORY_SQL = _pair_history_sql(f"{_PAIR_ID}, ts, running AS profit")
PROFIT_BY_TYPE_HISTORY_SQL = _pair_history_sql(
    f"{_PAIR_ID}, ts, item_type, running AS profit", by="item_type")
PROFIT_BY_SUPPLIER_HISTORY_SQL = _pair_history_sql(
    f"{_PAIR_ID}, ts, supplier_id, supplier_name, running AS profit", by="supplier_id")
TOP_TYPE_PEAK_SQL = _pair_history_sql(
    "item_type, running AS profit", by="item_type"
) + f"\nWHERE running > 0 ORDER BY running DESC, ts, {_PAIR_ID} LIMIT 1"
TOP_SUPPLIER_PEAK_SQL = _pair_history_sql(
    "supplier_id, supplier_name, running AS profit", by="supplier_id"
) + f"\nWHERE running > 0 ORDER BY running DESC, ts, {_PAIR_ID} LIMIT 1"


def _late_sql(cte: str, name: str) -> str:
    return f"""WITH {cte},
l AS (
  SELECT "partition", "offset", ts, time_bucket(INTERVAL 1 HOUR, ts) AS window_start,
         max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_ts,
         CAST(price * qty AS DECIMAL(38,2)) AS amount
  FROM {name}
)"""


LATE_SALE_RECORDS_SQL = _late_sql(SALES_CTE, "sales") + """
SELECT "partition", "offset", ts, window_start, stream_ts FROM l
WHERE stream_ts >= window_start + INTERVAL 1 HOUR"""
LATE_PURCHASE_RECORDS_SQL = _late_sql(PURCHASES_CTE, "purchases") + """
SELECT "partition", "offset", ts, window_start, stream_ts FROM l
WHERE stream_ts >= window_start + INTERVAL 1 HOUR"""


def _on_time_sql(cte: str, name: str, label: str) -> str:
    return _late_sql(cte, name) + f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       CAST(sum(amount) AS DECIMAL(38,2)) AS {label}, count(*) AS orders
FROM l WHERE stream_ts IS NULL OR stream_ts < window_start + INTERVAL 1 HOUR
GROUP BY window_start"""


HOURLY_REVENUE_ON_TIME_SQL = _on_time_sql(SALES_CTE, "sales", "revenue")
HOURLY_EXPENSES_ON_TIME_SQL = _on_time_sql(PURCHASES_CTE, "purchases", "expense")
