"""Check landed records and orders before their reports are trusted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sockledger.functions.text import is_valid_record
from sockledger.operators.catalog import checked_feed
from sockledger.operators.prefix import as_of
from sockledger.plans.catalog import CATALOG_FEED_REJECTS_SQL, DECODE_CATALOG_FEED_SQL, decode_catalog_feed
from sockledger.plans.common import ORDERS_CTE, PURCHASES, SALES, all_landed_orders
from sockledger.plans.orders import RECORD_REJECTS_SQL
from sockledger.plans.stock import CATALOG_VALUES
from sockledger.schemas import RECORD_ORDER
from sockledger.sources.tables import read_table

TOPICS = {SALES: "sock_sales_topic", PURCHASES: "sock_purchases_topic"}


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lost, repeated and rejected records of every landed partition."""
    def landed(rows: DataFrame, source: str, topic: Column, rejected: Column) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), topic.alias("topic"), "partition", "offset", "ts", rejected.alias("rejected"))

    streams = [landed(read_table(spark, folder, table), table, F.lit(topic), ~is_valid_record(F.col("value")))
               for table, topic in TOPICS.items()]
    feed = landed(checked_feed(read_table(spark, folder, "catalog_feed")), "catalog_feed", F.col("topic"), F.col("reason").isNotNull())
    where = ["source", "topic", "partition"]
    records = reduce(DataFrame.unionByName, [*streams, feed]).groupBy(*where, "offset").agg(
        F.count("*").alias("landings"), F.max("ts").alias("ts"), F.max("rejected").alias("rejected"))
    span = F.max("offset").cast("decimal(38,0)") - F.min("offset") + 1
    return records.groupBy(*where).agg(
        F.count("*").alias("records"), F.sum(F.col("landings") - 1).alias("repeats"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), (span - F.count("*")).cast("decimal(38,0)").alias("missing"),
        F.count_if("rejected").alias("rejected"), F.max("ts").alias("last_ts"))



def order_catalog_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each order says that the catalog in force at its time does not: one row per finding.

    A purchase is made at the catalog's price, a sale at a markup of 1 to 50 whole
    percent over it, give or take a cent.
    """
    entries = decode_catalog_feed(spark, folder).select(
        "topic", F.col("sock_id").alias("item_id"), *RECORD_ORDER, F.struct(*CATALOG_VALUES).alias("entry"))
    orders = all_landed_orders(spark, folder).drop("qty")
    found = as_of(orders, entries, by=["topic", "item_id"], order=RECORD_ORDER, values=["entry"])
    price, cost = F.col("price"), F.col("entry.buy_price")
    # The nearest allowed percentage; if that one misses the price, all do.
    nearest = F.round(F.try_divide((price - cost).cast("double") * 100, cost.cast("double")))
    percent = F.least(F.greatest(nearest, F.lit(1.0)), F.lit(50.0)).cast("int")
    marked_up = F.abs(price * 100 - cost * (percent + 100)) <= 1
    fits = {**{c: F.col(c) == F.col(f"entry.{c}") for c in ("supplier_id", "supplier_name", "item_type")},
            "price": F.when(F.col("stream") == "sale", marked_up).otherwise(price == cost)}
    findings = F.when(F.col("entry").isNull(), F.array(F.lit("no_entry"))).otherwise(
        F.array_compact(F.array(*[F.when(~fit, F.lit(name)) for name, fit in fits.items()])))
    return found.select("stream", "partition", "offset", F.explode(findings).alias("finding"), "ts", "item_id")


LANDING_AUDIT_SQL = f"""WITH landed AS (
  SELECT 'sale_records' AS source, 'sock_sales_topic' AS topic, "partition", "offset", ts FROM sale_records
  UNION ALL SELECT 'purchase_records', 'sock_purchases_topic', "partition", "offset", ts FROM purchase_records
  UNION ALL SELECT 'catalog_feed', topic, "partition", "offset", ts FROM catalog_feed
),
rejects AS (
  SELECT CASE stream WHEN 'sale' THEN 'sock_sales_topic' ELSE 'sock_purchases_topic' END AS topic, stream || '_records' AS source,
         "partition", count(*) AS rejected FROM ({RECORD_REJECTS_SQL}) GROUP BY ALL
  UNION ALL SELECT topic, 'catalog_feed', "partition", count(*) FROM ({CATALOG_FEED_REJECTS_SQL}) GROUP BY ALL
)
SELECT l.source, l.topic, l."partition", count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS repeats,
       min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS DECIMAL(38,0)) AS missing,
       coalesce(any_value(rejected), 0) AS rejected, max(ts) AS last_ts
FROM landed l LEFT JOIN rejects r ON l.source = r.source AND l.topic = r.topic AND l."partition" = r."partition"
GROUP BY l.source, l.topic, l."partition\""""

ORDER_CATALOG_AUDIT_SQL = f"""WITH {ORDERS_CTE}, decoded AS ({DECODE_CATALOG_FEED_SQL}),
found AS (
  SELECT o.*, (SELECT arg_max(d, (d.ts, d."partition", d."offset")) FROM decoded d
               WHERE d.topic = o.topic AND d.sock_id = o.item_id AND d.ts <= o.ts) AS e
  FROM orders o
),
checked AS (
  SELECT *, unnest(CASE WHEN e IS NULL THEN ['no_entry'] ELSE [
      CASE WHEN supplier_id <> e.supplier_id THEN 'supplier_id' END,
      CASE WHEN supplier_name <> e.supplier_name THEN 'supplier_name' END,
      CASE WHEN item_type <> e.item_type THEN 'item_type' END,
      CASE WHEN stream = 'purchase' AND price <> e.buy_price
             OR stream = 'sale' AND len(list_filter(range(1, 51), lambda p: abs(price * 100 - e.buy_price * (100 + p)) <= 1)) = 0
           THEN 'price' END] END) AS finding
  FROM found
)
SELECT stream, "partition", "offset", finding, ts, item_id FROM checked WHERE finding IS NOT NULL"""
