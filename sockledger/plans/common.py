"""Shared inputs of the query plans: typed orders and pairs from a table folder.

Each query is a function ``(spark, folder) -> DataFrame`` over the tables in
``folder``.  The helpers here build the common upstream: the landed records
parsed into orders (copies still present, a narrow projection of the scan), the
distinct orders, and the matched pairs with their profit.

The DuckDB statements are reference definitions of the same results over the
same tables (registered as views under their table names); the tests compare
the Spark plans with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sockledger.operators.catalog import FEED_TOPICS
from sockledger.operators.matching import LABELS, match_orders, pair_profit
from sockledger.operators.records import distinct_records, orders_landed
from sockledger.sources.tables import read_table

SALES = "sale_records"
PURCHASES = "purchase_records"
STREAMS = ("sale", "purchase")


def landed_orders(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Typed orders of a record table, re-delivered copies still present."""
    return orders_landed(read_table(spark, folder, table))


def distinct_orders(spark: SparkSession, folder: str, table: str,
                    columns: list[str] | None = None) -> DataFrame:
    """One typed order per distinct valid record, with ``columns`` and the record key."""
    orders = landed_orders(spark, folder, table)
    if columns:
        keep = ["partition", "offset"] + [c for c in columns if c not in ("partition", "offset")]
        orders = orders.select(*keep)
    return distinct_records(orders)


def all_landed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed orders of both streams, told apart by ``stream``, with the feed ``topic`` that priced them."""
    sales, purchases = (landed_orders(spark, folder, table).select(F.lit(stream).alias("stream"), F.lit(topic).alias("topic"), "*")
                        for table, stream, topic in zip((SALES, PURCHASES), STREAMS, FEED_TOPICS))
    return sales.unionByName(purchases)


def profit_pairs(spark: SparkSession, folder: str, labels: tuple[str, ...] = LABELS) -> DataFrame:
    """Matched pairs of the sale and purchase tables with revenue, profit and the sale's ``labels``."""
    pairs = match_orders(landed_orders(spark, folder, SALES),
                         landed_orders(spark, folder, PURCHASES), labels=labels)
    return pair_profit(pairs)


def orders_cte(table: str, name: str) -> str:
    """DuckDB CTE ``name``: distinct valid records of ``table`` as typed orders."""
    return f"""{name}_landed AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", ts, value
  FROM {table}
),
{name}_split AS (
  SELECT "partition", "offset", ts, value,
         string_split(regexp_replace(value, ';+$', ''), ';') AS f
  FROM {name}_landed WHERE value IS NOT NULL
),
{name} AS (
  SELECT "partition", "offset", ts,
         TRY_CAST(f[1] AS BIGINT) AS item_id, TRY_CAST(f[2] AS BIGINT) AS supplier_id,
         f[3] AS supplier_name, f[4] AS item_type,
         TRY_CAST(f[5] AS DECIMAL(38,2)) AS price, TRY_CAST(f[6] AS INTEGER) AS qty
  FROM {name}_split
  WHERE len(f) = 6
    AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[5], '-?[0-9]{{1,18}}([.][0-9]+)?')
    AND regexp_full_match(f[6], '-?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL
)"""


SALES_CTE = orders_cte(SALES, "sales")
PURCHASES_CTE = orders_cte(PURCHASES, "purchases")

#: DuckDB CTE ``orders``: the valid orders of both streams and their feed topics.
ORDERS_CTE = f"""{SALES_CTE}, {PURCHASES_CTE},
orders AS (
  SELECT 'sale' AS stream, 'db_info_sales' AS topic, * FROM sales
  UNION ALL SELECT 'purchase', 'db_info_suppliers', * FROM purchases
)"""

#: DuckDB CTE ``pairs``: every sale and purchase of one item within 5 seconds.
PAIRS_CTE = f"""{SALES_CTE},
{PURCHASES_CTE},
pairs AS (
  SELECT s."partition" AS sale_partition, s."offset" AS sale_offset,
         p."partition" AS purchase_partition, p."offset" AS purchase_offset,
         greatest(s.ts, p.ts) AS ts, s.item_id, s.supplier_id, s.supplier_name,
         s.item_type, s.price AS sale_price, s.qty AS sale_qty,
         p.price AS purchase_price, p.qty AS purchase_qty,
         CAST(s.price * s.qty AS DECIMAL(38,2)) AS revenue,
         CAST(p.price * p.qty AS DECIMAL(38,2)) AS expense,
         CAST(s.price * s.qty - p.price * p.qty AS DECIMAL(38,2)) AS profit
  FROM sales s JOIN purchases p
    ON s.item_id = p.item_id
   AND p.ts BETWEEN s.ts - INTERVAL 5 SECOND AND s.ts + INTERVAL 5 SECOND
)"""
