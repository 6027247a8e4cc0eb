"""Clock-hour reports over sales, purchases and pairs (nothing dropped as late)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sockledger.operators.hourly import hourly_sum
from sockledger.plans.common import (
    PAIRS_CTE,
    PURCHASES,
    SALES,
    distinct_orders,
    profit_pairs,
)
from sockledger.schemas import MONEY


AMOUNT_COLUMNS = ["ts", "price", "qty"]


def _amount():
    return (F.col("price") * F.col("qty")).cast(MONEY)


def hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and sale count per clock hour of the sale timestamp."""
    return hourly_sum(distinct_orders(spark, folder, SALES, AMOUNT_COLUMNS), _amount(), "revenue", "orders")


def hourly_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """Expenses and purchase count per clock hour of the purchase timestamp."""
    return hourly_sum(distinct_orders(spark, folder, PURCHASES, AMOUNT_COLUMNS), _amount(), "expense", "orders")


def hourly_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Pair profit and pair count per clock hour of the later pair timestamp."""
    return hourly_sum(profit_pairs(spark, folder, labels=()), F.col("profit"), "profit", "pairs")


def hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, expenses and profit side by side for every hour with any of them."""
    keys = ["window_start", "window_end"]
    revenue = hourly_revenue(spark, folder).select(*keys, "revenue")
    expense = hourly_expenses(spark, folder).select(*keys, "expense")
    profit = hourly_profit(spark, folder).select(*keys, "profit")
    return (revenue.join(expense, keys, "full_outer").join(profit, keys, "full_outer")
            .select(*keys, "revenue", "expense", "profit"))


def _hourly_sql(cte_name: str, amount: str, label: str, count_label: str) -> str:
    return f"""WITH {PAIRS_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
       CAST(sum({amount}) AS DECIMAL(38,2)) AS {label}, count(*) AS {count_label}
FROM {cte_name} GROUP BY 1"""


HOURLY_REVENUE_SQL = _hourly_sql("sales", "price * qty", "revenue", "orders")
HOURLY_EXPENSES_SQL = _hourly_sql("purchases", "price * qty", "expense", "orders")
HOURLY_PROFIT_SQL = _hourly_sql("pairs", "profit", "profit", "pairs")

HOURLY_SUMMARY_SQL = f"""WITH {PAIRS_CTE},
r AS (SELECT time_bucket(INTERVAL 1 HOUR, ts) AS h, CAST(sum(price * qty) AS DECIMAL(38,2)) AS revenue
      FROM sales GROUP BY 1),
e AS (SELECT time_bucket(INTERVAL 1 HOUR, ts) AS h, CAST(sum(price * qty) AS DECIMAL(38,2)) AS expense
      FROM purchases GROUP BY 1),
p AS (SELECT time_bucket(INTERVAL 1 HOUR, ts) AS h, CAST(sum(profit) AS DECIMAL(38,2)) AS profit
      FROM pairs GROUP BY 1),
hours AS (SELECT h FROM r UNION SELECT h FROM e UNION SELECT h FROM p)
SELECT hours.h AS window_start, hours.h + INTERVAL 1 HOUR AS window_end,
       r.revenue, e.expense, p.profit
FROM hours LEFT JOIN r ON r.h = hours.h LEFT JOIN e ON e.h = hours.h LEFT JOIN p ON p.h = hours.h"""
