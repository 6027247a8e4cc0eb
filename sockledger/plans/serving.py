"""The serving table after loading every item's latest sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sockledger.operators.serving import SERVING_COLUMNS, merge_serving, serving_updates
from sockledger.plans.common import SALES, SALES_CTE, landed_orders
from sockledger.schemas import SERVING
from sockledger.session import new_work_dir
from sockledger.sources.tables import read_table


def merged_serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """``serving_orders`` with every item's latest valid sale merged in."""
    updates = serving_updates(landed_orders(spark, folder, SALES))
    merged = merge_serving(read_table(spark, folder, "serving_orders"), updates)
    return merged.select(*SERVING_COLUMNS)


def serving_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load every item's latest valid sale into a copy of ``serving_orders``, written to a fresh work folder."""
    path = new_work_dir(spark, "serving-table")
    merged_serving_table(spark, folder).write.parquet(path)
    return spark.read.schema(SERVING).parquet(path)


SERVING_TABLE_UPSERT_SQL = f"""WITH {SALES_CTE},
latest AS (
  SELECT item_id::VARCHAR AS id, supplier_name AS name, item_type AS type,
         CAST(CAST(price * qty AS DECIMAL(38,2)) AS DOUBLE) AS sale
  FROM sales
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT id, name, type, sale FROM latest
UNION ALL
SELECT id, name, type, sale FROM serving_orders WHERE id NOT IN (SELECT id FROM latest)"""
