"""Queries over one order stream: validation, parsing, amounts and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sockledger.operators import amounts, records
from sockledger.plans.common import (
    PURCHASES,
    PURCHASES_CTE,
    SALES,
    SALES_CTE,
    distinct_orders,
    landed_orders,
)
from sockledger.sources.tables import read_table

LATEST_COLUMNS = ["item_id", "partition", "offset", "ts", "supplier_id",
                  "supplier_name", "item_type", "price", "qty"]


def valid_sale_records(spark: SparkSession, folder: str) -> DataFrame:
    """Sale records with exactly six fields, value as landed."""
    return records.six_field_records(read_table(spark, folder, SALES))


def valid_purchase_records(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase records with exactly six fields, value as landed."""
    return records.six_field_records(read_table(spark, folder, PURCHASES))


def parse_sale_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales as typed orders."""
    return records.parse_orders(read_table(spark, folder, SALES))


def parse_purchase_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid purchases as typed orders."""
    return records.parse_orders(read_table(spark, folder, PURCHASES))


def record_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid records of both streams with the first reason each fails."""
    sales = records.record_rejects(read_table(spark, folder, SALES), "sale")
    purchases = records.record_rejects(read_table(spark, folder, PURCHASES), "purchase")
    return sales.unionByName(purchases)


def sale_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue (price x qty) of each valid sale."""
    return amounts.labelled_amounts(distinct_orders(spark, folder, SALES), "revenue")


def purchase_expense(spark: SparkSession, folder: str) -> DataFrame:
    """Expense (price x qty) of each valid purchase."""
    return amounts.labelled_amounts(distinct_orders(spark, folder, PURCHASES), "expense")


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """All-time revenue and sale count."""
    return amounts.total_amount(distinct_orders(spark, folder, SALES, ["price", "qty"]), "revenue")


def total_expenses(spark: SparkSession, folder: str) -> DataFrame:
    """All-time expenses and purchase count."""
    return amounts.total_amount(distinct_orders(spark, folder, PURCHASES, ["price", "qty"]), "expense")


def avg_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per unit bought over all purchases."""
    return amounts.unit_costs(distinct_orders(spark, folder, PURCHASES, ["price", "qty"]))


def avg_cost_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Spend per unit bought for each sock type."""
    return amounts.unit_costs(distinct_orders(spark, folder, PURCHASES, ["item_type", "price", "qty"]),
                              ["item_type"])


def latest_sale_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid sale of each item."""
    return amounts.latest_per_item(landed_orders(spark, folder, SALES)).select(*LATEST_COLUMNS)


def latest_purchase_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid purchase of each item."""
    return amounts.latest_per_item(landed_orders(spark, folder, PURCHASES)).select(*LATEST_COLUMNS)


def _valid_sql(table: str) -> str:
    return f"""SELECT DISTINCT ON ("partition", "offset") "partition", "offset", ts, value
FROM {table}
WHERE value IS NOT NULL
  AND len(string_split(regexp_replace(value, ';+$', ''), ';')) = 6"""


VALID_SALE_RECORDS_SQL = _valid_sql(SALES)
VALID_PURCHASE_RECORDS_SQL = _valid_sql(PURCHASES)

PARSE_SALE_RECORDS_SQL = f"WITH {SALES_CTE}\nSELECT * FROM sales"
PARSE_PURCHASE_RECORDS_SQL = f"WITH {PURCHASES_CTE}\nSELECT * FROM purchases"


def _rejects_sql(table: str, stream: str) -> str:
    return f"""SELECT '{stream}' AS stream, "partition", "offset", ts, value,
  CASE
    WHEN value IS NULL OR len(f) <> 6 THEN 'field_count'
    WHEN NOT (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL) THEN 'bad_item_id'
    WHEN NOT (regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL) THEN 'bad_supplier_id'
    WHEN NOT regexp_full_match(f[5], '-?[0-9]{{1,18}}([.][0-9]+)?') THEN 'bad_price'
    WHEN NOT (regexp_full_match(f[6], '-?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL) THEN 'bad_qty'
  END AS reason
FROM (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", ts, value,
         string_split(regexp_replace(value, ';+$', ''), ';') AS f
  FROM {table}
)"""


RECORD_REJECTS_SQL = f"""SELECT * FROM (
{_rejects_sql(SALES, 'sale')}
UNION ALL
{_rejects_sql(PURCHASES, 'purchase')}
) WHERE reason IS NOT NULL"""

SALE_REVENUE_SQL = f"""WITH {SALES_CTE}
SELECT "partition", "offset", ts, item_id, supplier_name, item_type,
       CAST(price * qty AS DECIMAL(38,2)) AS revenue
FROM sales"""

PURCHASE_EXPENSE_SQL = f"""WITH {PURCHASES_CTE}
SELECT "partition", "offset", ts, item_id, supplier_name, item_type,
       CAST(price * qty AS DECIMAL(38,2)) AS expense
FROM purchases"""

TOTAL_REVENUE_SQL = f"""WITH {SALES_CTE}
SELECT CAST(sum(price * qty) AS DECIMAL(38,2)) AS revenue, count(*) AS orders
FROM sales HAVING count(*) > 0"""

TOTAL_EXPENSES_SQL = f"""WITH {PURCHASES_CTE}
SELECT CAST(sum(price * qty) AS DECIMAL(38,2)) AS expense, count(*) AS orders
FROM purchases HAVING count(*) > 0"""

AVG_COST_SQL = f"""WITH {PURCHASES_CTE}
SELECT CAST(sum(price * qty) AS DECIMAL(38,2)) AS spend, sum(qty)::BIGINT AS units,
       CASE WHEN sum(qty) <> 0 THEN CAST(sum(price * qty) AS DOUBLE) / sum(qty) END AS avg_cost
FROM purchases HAVING count(*) > 0"""

AVG_COST_BY_TYPE_SQL = f"""WITH {PURCHASES_CTE}
SELECT item_type, CAST(sum(price * qty) AS DECIMAL(38,2)) AS spend, sum(qty)::BIGINT AS units,
       CASE WHEN sum(qty) <> 0 THEN CAST(sum(price * qty) AS DOUBLE) / sum(qty) END AS avg_cost
FROM purchases GROUP BY item_type"""


def _latest_sql(cte: str, name: str) -> str:
    return f"""WITH {cte}
SELECT item_id, "partition", "offset", ts, supplier_id, supplier_name, item_type, price, qty
FROM {name}
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1"""


LATEST_SALE_PER_ITEM_SQL = _latest_sql(SALES_CTE, "sales")
LATEST_PURCHASE_PER_ITEM_SQL = _latest_sql(PURCHASES_CTE, "purchases")
