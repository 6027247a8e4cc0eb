"""Queries that render results as the messages and records the topics carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sockledger.functions.money import amount_text, ratio_to_cents
from sockledger.operators import formats
from sockledger.operators.amounts import order_amount
from sockledger.plans import history, hourly, orders, pairs
from sockledger.plans.common import PAIRS_CTE, PURCHASES_CTE, SALES, SALES_CTE, distinct_orders
from sockledger.schemas import PAIR_KEY


def encode_sale_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales written back as canonical positional order text."""
    sales = distinct_orders(spark, folder, SALES)
    return sales.select("partition", "offset", formats.encode_order(sales).alias("value"))


def sale_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid sale as the keyed JSON envelope the serving-table sink consumes."""
    sales = order_amount(distinct_orders(spark, folder, SALES), "_sale")
    return sales.select("partition", "offset", F.col("item_id").cast("string").alias("key"),
                        formats.sale_envelope(F.col("_sale")).alias("value"))


def _keyed_messages(df: DataFrame, keys: list[str], template: str, amount: str) -> DataFrame:
    return df.select(*keys, F.col("item_id").cast("string").alias("key"),
                     formats.order_message(template, F.col(amount)).alias("value"))


def sale_revenue_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sale revenue messages keyed by item id."""
    return _keyed_messages(orders.sale_revenue(spark, folder), ["partition", "offset"],
                           formats.SALE_MESSAGE, "revenue")


def purchase_expense_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per-purchase expense messages keyed by item id."""
    return _keyed_messages(orders.purchase_expense(spark, folder), ["partition", "offset"],
                           formats.PURCHASE_MESSAGE, "expense")


def pair_profit_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per-pair profit messages keyed by item id."""
    return _keyed_messages(pairs.pair_profit(spark, folder), PAIR_KEY,
                           formats.PAIR_MESSAGE, "profit")


def totals_text(spark: SparkSession, folder: str) -> DataFrame:
    """Final total revenue, expenses and profit as bare amounts."""
    parts = [
        orders.total_revenue(spark, folder).select(F.lit("revenue").alias("report"),
                                                   amount_text(F.col("revenue")).alias("value")),
        orders.total_expenses(spark, folder).select(F.lit("expenses").alias("report"),
                                                    amount_text(F.col("expense")).alias("value")),
        pairs.total_profit(spark, folder).select(F.lit("profit").alias("report"),
                                                 amount_text(F.col("profit")).alias("value")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def hourly_text(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly revenue, expenses and profit as bare amounts, one row per hour and report."""
    parts = [
        hourly.hourly_revenue(spark, folder).select(
            F.lit("revenue").alias("report"), "window_start", amount_text(F.col("revenue")).alias("value")),
        hourly.hourly_expenses(spark, folder).select(
            F.lit("expenses").alias("report"), "window_start", amount_text(F.col("expense")).alias("value")),
        hourly.hourly_profit(spark, folder).select(
            F.lit("profit").alias("report"), "window_start", amount_text(F.col("profit")).alias("value")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def avg_cost_by_type_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per-type unit cost messages, rounded half up to cents."""
    costs = orders.avg_cost_by_type(spark, folder).where(F.col("units") != 0)
    value = formats.render(formats.TYPE_COST_MESSAGE, type=F.col("item_type"),
                           amount=amount_text(ratio_to_cents(F.col("spend"), F.col("units"))))
    return costs.select("item_type", value.alias("value"))


def avg_cost_text(spark: SparkSession, folder: str) -> DataFrame:
    """Overall unit cost message, rounded half up to cents."""
    costs = orders.avg_cost(spark, folder).where(F.col("units") != 0)
    value = formats.render(formats.COST_MESSAGE,
                           amount=amount_text(ratio_to_cents(F.col("spend"), F.col("units"))))
    return costs.select(value.alias("value"))


def top_type_text(spark: SparkSession, folder: str) -> DataFrame:
    """The most profitable type (high-water mark) as its message."""
    top = history.top_type_peak(spark, folder)
    return top.select(formats.render(formats.TOP_TYPE_MESSAGE, type=F.col("item_type"),
                                     amount=amount_text(F.col("profit"))).alias("value"))


def top_supplier_text(spark: SparkSession, folder: str) -> DataFrame:
    """The supplier generating the most profit (high-water mark) as its message."""
    top = history.top_supplier_peak(spark, folder)
    return top.select(formats.render(formats.TOP_SUPPLIER_MESSAGE, name=F.col("supplier_name"),
                                     amount=amount_text(F.col("profit"))).alias("value"))


ENCODE_SALE_RECORDS_SQL = f"""WITH {SALES_CTE}
SELECT "partition", "offset",
       concat_ws(';', item_id::VARCHAR, supplier_id::VARCHAR, supplier_name, item_type,
                 price::VARCHAR, qty::VARCHAR) AS value
FROM sales"""

SALE_REVENUE_TEXT_SQL = f"""WITH {SALES_CTE}
SELECT "partition", "offset", item_id::VARCHAR AS key,
       supplier_name || '-' || item_type || '[' || item_id::VARCHAR || '] teve uma venda no valor de '
       || CAST(price * qty AS DECIMAL(38,2))::VARCHAR || '€' AS value
FROM sales"""

PURCHASE_EXPENSE_TEXT_SQL = f"""WITH {PURCHASES_CTE}
SELECT "partition", "offset", item_id::VARCHAR AS key,
       supplier_name || '-' || item_type || '[' || item_id::VARCHAR || '] foi realizada uma compra no valor de '
       || CAST(price * qty AS DECIMAL(38,2))::VARCHAR || '€' AS value
FROM purchases"""

PAIR_PROFIT_TEXT_SQL = f"""WITH {PAIRS_CTE}
SELECT sale_partition, sale_offset, purchase_partition, purchase_offset, item_id::VARCHAR AS key,
       supplier_name || '-' || item_type || '[' || item_id::VARCHAR || '] teve um lucro de  : '
       || profit::VARCHAR || '€' AS value
FROM pairs"""

TOTALS_TEXT_SQL = f"""WITH {PAIRS_CTE}
SELECT 'revenue' AS report, CAST(sum(price * qty) AS DECIMAL(38,2))::VARCHAR AS value FROM sales HAVING count(*) > 0
UNION ALL
SELECT 'expenses', CAST(sum(price * qty) AS DECIMAL(38,2))::VARCHAR FROM purchases HAVING count(*) > 0
UNION ALL
SELECT 'profit', CAST(sum(profit) AS DECIMAL(38,2))::VARCHAR FROM pairs HAVING count(*) > 0"""

HOURLY_TEXT_SQL = f"""WITH {PAIRS_CTE}
SELECT 'revenue' AS report, time_bucket(INTERVAL 1 HOUR, ts) AS window_start,
       CAST(sum(price * qty) AS DECIMAL(38,2))::VARCHAR AS value FROM sales GROUP BY 2
UNION ALL
SELECT 'expenses', time_bucket(INTERVAL 1 HOUR, ts), CAST(sum(price * qty) AS DECIMAL(38,2))::VARCHAR
FROM purchases GROUP BY 2
UNION ALL
SELECT 'profit', time_bucket(INTERVAL 1 HOUR, ts), CAST(sum(profit) AS DECIMAL(38,2))::VARCHAR
FROM pairs GROUP BY 2"""

# Half-up rounding of spend / units on integer cents (HUGEINT keeps it exact).
_CENTS = """CAST(sign(spend) * sign(units) * ((2 * abs(CAST(spend * 100 AS HUGEINT)) + abs(units))
                                     // (2 * abs(units))) AS DECIMAL(38,0)) / 100"""

AVG_COST_BY_TYPE_TEXT_SQL = f"""WITH {PURCHASES_CTE},
c AS (SELECT item_type, CAST(sum(price * qty) AS DECIMAL(38,2)) AS spend, sum(qty)::BIGINT AS units
      FROM purchases GROUP BY item_type)
SELECT item_type, 'Tipo ' || item_type || ' , preco medio : '
       || CAST({_CENTS} AS DECIMAL(38,2))::VARCHAR || '€' AS value
FROM c WHERE units <> 0"""

AVG_COST_TEXT_SQL = f"""WITH {PURCHASES_CTE},
c AS (SELECT CAST(sum(price * qty) AS DECIMAL(38,2)) AS spend, sum(qty)::BIGINT AS units, count(*) AS n
      FROM purchases)
SELECT 'Preco medio de um par de meias: ' || CAST({_CENTS} AS DECIMAL(38,2))::VARCHAR || '€' AS value
FROM c WHERE n > 0 AND units <> 0"""

TOP_TYPE_TEXT_SQL = f"""SELECT 'Tipo mais lucrativo ' || item_type || ': ' || profit::VARCHAR || '€' AS value
FROM ({history.TOP_TYPE_PEAK_SQL})"""

TOP_SUPPLIER_TEXT_SQL = f"""SELECT 'Supplier gerando mais lucro ' || supplier_name || ': ' || profit::VARCHAR || '€' AS value
FROM ({history.TOP_SUPPLIER_PEAK_SQL})"""
