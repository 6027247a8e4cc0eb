"""Stored orders: a star schema with the catalog's history, and the repair of rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sockledger.operators.prefix import as_of
from sockledger.operators.records import distinct_records, repair_rejects
from sockledger.plans.common import ORDERS_CTE, all_landed_orders
from sockledger.plans.orders import RECORD_REJECTS_SQL, record_rejects
from sockledger.plans.stock import CATALOG_HISTORY_SQL, catalog_history
from sockledger.schemas import MONEY, ORDER_COLUMNS, RAW_RECORDS, RECORD_KEY
from sockledger.session import new_work_dir
from sockledger.sources.tables import read_table
from sockledger.streaming.sinks import held, log_changes

ORDER_KEY = ["stream", *RECORD_KEY]
VERSION_KEY = ["topic", "sock_id", "version"]


def order_facts(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Orders of both streams with their amount and the catalog version in force at their own time."""
    history = versions.select("topic", F.col("sock_id").alias("item_id"), F.col("valid_from").alias("ts"),
                              F.col("version").alias("place"), "version")
    amount = (F.col("price") * F.col("qty")).cast(MONEY).alias("amount")
    rows = orders.select("stream", "topic", *RECORD_KEY, "ts", "item_id", "qty", amount)
    return as_of(rows, history, by=["topic", "item_id"], order=["ts", "place"], values=["version"]).select(
        *ORDER_KEY, "ts", "item_id", "version", "qty", "amount")


def load_warehouse(orders: DataFrame, versions: DataFrame, store: str, load: int) -> DataFrame:
    """Bring ``<store>/catalog_versions`` and ``<store>/orders`` up to date; return the orders.

    Load number ``load`` (from 0) adds the rows that are new or differ, so the same
    input changes neither table.
    """
    spark = orders.sparkSession
    log_changes(versions, f"{store}/catalog_versions", VERSION_KEY, load)
    facts = order_facts(orders, held(spark, f"{store}/catalog_versions", versions.schema, VERSION_KEY))
    log_changes(facts, f"{store}/orders", ORDER_KEY, load, orders.count())
    return held(spark, f"{store}/orders", facts.schema, ORDER_KEY)


def order_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load both order streams and the catalog's history into a new star schema; return its orders."""
    return load_warehouse(all_landed_orders(spark, folder), catalog_history(spark, folder), new_work_dir(spark, "warehouse"), 0)


def store_repaired(outcomes: DataFrame, store: str, run: int) -> None:
    """Add repaired orders to ``<store>/orders``; the others stay in ``<store>/quarantine`` with their reason.

    A later run with the same records adds nothing.
    """
    log_changes(outcomes.where("repaired").select("stream", *ORDER_COLUMNS), f"{store}/orders", ORDER_KEY, run)
    log_changes(outcomes.where("NOT repaired").select("stream", *RAW_RECORDS.names, "reason"), f"{store}/quarantine", ORDER_KEY, run)


def repair_rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Recover rejected records that have only one reading into a store of all valid orders; one row per reject."""
    store = new_work_dir(spark, "order-store")
    log_changes(distinct_records(all_landed_orders(spark, folder)).select("stream", *ORDER_COLUMNS), f"{store}/orders", ORDER_KEY, 0)
    outcomes = repair_rejects(record_rejects(spark, folder), read_table(spark, folder, "sock_suppliers"))
    store_repaired(outcomes, store, 1)
    return outcomes.drop("value").select(*ORDER_KEY, "ts", "reason", "repaired", *ORDER_COLUMNS[3:])


ORDER_WAREHOUSE_LOAD_SQL = f"""WITH {ORDERS_CTE}, versions AS ({CATALOG_HISTORY_SQL})
SELECT stream, "partition", "offset", ts, item_id,
       (SELECT max(v.version) FROM versions v
        WHERE v.topic = o.topic AND v.sock_id = o.item_id AND v.valid_from <= o.ts) AS version,
       qty, CAST(price * qty AS DECIMAL(38,2)) AS amount
FROM orders o"""

REPAIR_REJECTED_ORDERS_SQL = f"""WITH split AS (
  SELECT *, string_split(regexp_replace(value, ';+$', ''), ';') AS f, len(f) AS n FROM ({RECORD_REJECTS_SQL})
),
cut AS (
  SELECT *, trim(f[1], ' ' || chr(9)) AS item, trim(f[2], ' ' || chr(9)) AS supplier,
         array_to_string(f[3:n - 3], ';') AS name, f[n - 2] AS kind,
         regexp_replace(trim(f[n - 1], ' ' || chr(9)), ',([0-9]{{1,2}})$', '.\\1') AS price_text, trim(f[n], ' ' || chr(9)) AS units
  FROM split
),
judged AS (
  SELECT *, coalesce(n >= 6
    AND (n = 6 OR EXISTS (SELECT 1 FROM sock_suppliers s WHERE s.id = TRY_CAST(supplier AS BIGINT) AND s.name = cut.name))
    AND regexp_full_match(item, '-?[0-9]+') AND TRY_CAST(item AS BIGINT) IS NOT NULL
    AND regexp_full_match(supplier, '-?[0-9]+') AND TRY_CAST(supplier AS BIGINT) IS NOT NULL
    AND regexp_full_match(price_text, '-?[0-9]{{1,18}}([.][0-9]+)?')
    AND regexp_full_match(units, '-?[0-9]+') AND TRY_CAST(units AS INTEGER) IS NOT NULL, false) AS repaired
  FROM cut
)
SELECT stream, "partition", "offset", ts, reason, repaired,
       CASE WHEN repaired THEN TRY_CAST(item AS BIGINT) END AS item_id,
       CASE WHEN repaired THEN TRY_CAST(supplier AS BIGINT) END AS supplier_id,
       CASE WHEN repaired THEN name END AS supplier_name, CASE WHEN repaired THEN kind END AS item_type,
       CASE WHEN repaired THEN TRY_CAST(price_text AS DECIMAL(38,2)) END AS price,
       CASE WHEN repaired THEN TRY_CAST(units AS INTEGER) END AS qty
FROM judged"""
