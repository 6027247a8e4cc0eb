"""Queries over matched sale and purchase pairs: profit per pair, total and by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sockledger.operators import amounts, matching
from sockledger.plans.common import (
    PAIRS_CTE,
    PURCHASES,
    SALES,
    SALES_CTE,
    PURCHASES_CTE,
    distinct_orders,
    profit_pairs,
)


def matched_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale paired with every purchase of its item within 5 seconds."""
    return profit_pairs(spark, folder).select(*matching.PAIR_COLUMNS)


def pair_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, expense and profit of each matched pair."""
    return profit_pairs(spark, folder).select(*matching.PROFIT_COLUMNS)


def total_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of pair profit over all pairs (not revenue minus expenses)."""
    return matching.total_profit(profit_pairs(spark, folder, labels=()))


def profit_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative pair profit per sale-side sock type."""
    return matching.profit_by_type(profit_pairs(spark, folder, labels=("item_type",)))


def profit_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative pair profit per sale-side supplier id, with its newest name."""
    return matching.profit_by_supplier(profit_pairs(spark, folder, labels=("supplier_id", "supplier_name"))).select(
        "supplier_id", "supplier_name", "profit", "pairs")


def profit_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Pair revenue, expense, profit and pair count per item id."""
    return matching.profit_by_item(profit_pairs(spark, folder, labels=()))


def top_type_current(spark: SparkSession, folder: str) -> DataFrame:
    """The sock type with the highest final profit; ties to the first type by bytes."""
    return (matching.profit_by_type(profit_pairs(spark, folder, labels=("item_type",)))
            .orderBy(F.col("profit").desc(), F.col("item_type").asc())
            .limit(1).select("item_type", "profit"))


def top_supplier_current(spark: SparkSession, folder: str) -> DataFrame:
    """The supplier id with the highest final profit; ties to the smallest id."""
    return (matching.profit_by_supplier(profit_pairs(spark, folder, labels=("supplier_id", "supplier_name")))
            .orderBy(F.col("profit").desc(), F.col("supplier_id").asc())
            .limit(1).select("supplier_id", "supplier_name", "profit"))


def unmatched_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales that found no purchase of their item within 5 seconds, with revenue."""
    cols = ["ts", "item_id", "supplier_name", "item_type", "price", "qty"]
    sales = distinct_orders(spark, folder, SALES, cols)
    purchases = distinct_orders(spark, folder, PURCHASES, ["ts", "item_id"])
    lonely = matching.unmatched_sales(sales, purchases)
    return amounts.labelled_amounts(lonely, "revenue")


def type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per sock type: purchase spend, units and unit cost next to pair profit."""
    costs = amounts.unit_costs(
        distinct_orders(spark, folder, PURCHASES, ["item_type", "price", "qty"]), ["item_type"])
    profit = matching.profit_by_type(profit_pairs(spark, folder, labels=("item_type",)))
    return (costs.join(profit, "item_type", "full_outer")
            .select("item_type", "spend", "units", "avg_cost", "profit",
                    F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs")))


MATCHED_PAIRS_SQL = f"""WITH {PAIRS_CTE}
SELECT sale_partition, sale_offset, purchase_partition, purchase_offset, ts, item_id,
       supplier_id, supplier_name, item_type, sale_price, sale_qty, purchase_price, purchase_qty
FROM pairs"""

PAIR_PROFIT_SQL = f"""WITH {PAIRS_CTE}
SELECT sale_partition, sale_offset, purchase_partition, purchase_offset, ts, item_id,
       supplier_name, item_type, revenue, expense, profit
FROM pairs"""

TOTAL_PROFIT_SQL = f"""WITH {PAIRS_CTE}
SELECT CAST(sum(profit) AS DECIMAL(38,2)) AS profit, count(*) AS pairs
FROM pairs HAVING count(*) > 0"""

PROFIT_BY_TYPE_SQL = f"""WITH {PAIRS_CTE}
SELECT item_type, CAST(sum(profit) AS DECIMAL(38,2)) AS profit, count(*) AS pairs
FROM pairs GROUP BY item_type"""

PROFIT_BY_SUPPLIER_SQL = f"""WITH {PAIRS_CTE}
SELECT supplier_id,
       arg_max(supplier_name, (ts, sale_partition, sale_offset, purchase_partition, purchase_offset)) AS supplier_name,
       CAST(sum(profit) AS DECIMAL(38,2)) AS profit, count(*) AS pairs
FROM pairs GROUP BY supplier_id"""

TOP_TYPE_CURRENT_SQL = f"""WITH {PAIRS_CTE}
SELECT item_type, CAST(sum(profit) AS DECIMAL(38,2)) AS profit
FROM pairs GROUP BY item_type
ORDER BY profit DESC, encode(item_type) ASC LIMIT 1"""

TOP_SUPPLIER_CURRENT_SQL = f"""WITH {PAIRS_CTE},
by_supplier AS (
  SELECT supplier_id,
         arg_max(supplier_name, (ts, sale_partition, sale_offset, purchase_partition, purchase_offset)) AS supplier_name,
         CAST(sum(profit) AS DECIMAL(38,2)) AS profit
  FROM pairs GROUP BY supplier_id
)
SELECT supplier_id, supplier_name, profit FROM by_supplier
ORDER BY profit DESC, supplier_id ASC LIMIT 1"""

TYPE_SUMMARY_SQL = f"""WITH {PAIRS_CTE},
costs AS (
  SELECT item_type, CAST(sum(price * qty) AS DECIMAL(38,2)) AS spend, sum(qty)::BIGINT AS units,
         CASE WHEN sum(qty) <> 0 THEN CAST(sum(price * qty) AS DOUBLE) / sum(qty) END AS avg_cost
  FROM purchases GROUP BY item_type
),
profits AS (
  SELECT item_type, CAST(sum(profit) AS DECIMAL(38,2)) AS profit, count(*) AS pairs
  FROM pairs GROUP BY item_type
)
SELECT coalesce(c.item_type, p.item_type) AS item_type, c.spend, c.units, c.avg_cost,
       p.profit, coalesce(p.pairs, 0)::BIGINT AS pairs
FROM costs c FULL OUTER JOIN profits p ON c.item_type = p.item_type"""

UNMATCHED_SALES_SQL = f"""WITH {SALES_CTE},
{PURCHASES_CTE}
SELECT s."partition", s."offset", s.ts, s.item_id, s.supplier_name, s.item_type,
       CAST(s.price * s.qty AS DECIMAL(38,2)) AS revenue
FROM sales s
WHERE NOT EXISTS (
  SELECT 1 FROM purchases p
  WHERE p.item_id = s.item_id
    AND p.ts BETWEEN s.ts - INTERVAL 5 SECOND AND s.ts + INTERVAL 5 SECOND
)"""

PROFIT_BY_ITEM_SQL = f"""WITH {PAIRS_CTE}
SELECT item_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(expense) AS DECIMAL(38,2)) AS expense,
       CAST(sum(profit) AS DECIMAL(38,2)) AS profit, count(*) AS pairs
FROM pairs GROUP BY item_id"""
