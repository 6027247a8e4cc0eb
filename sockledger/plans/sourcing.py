"""What purchases would have cost from the cheapest supplier of the same type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sockledger.operators.offers import cheapest_over_time
from sockledger.operators.prefix import as_of
from sockledger.plans.catalog import DECODE_CATALOG_FEED_SQL, decode_catalog_feed
from sockledger.plans.common import PURCHASES, PURCHASES_CTE, landed_orders
from sockledger.schemas import MONEY, RECORD_ORDER


def best_offers(catalog: DataFrame) -> DataFrame:
    """Per sock type, the cheapest priced sock from each ``ts`` on at which that may change."""
    entry = F.struct("item_type", "supplier_id", "buy_price")
    in_order = Window.partitionBy("sock_id").orderBy(*RECORD_ORDER)
    changes = catalog.withColumn("changed", ~entry.eqNullSafe(F.lag(entry).over(in_order))).where("changed")
    offers = changes.withColumn("since", F.unix_micros("ts")).withColumn("until", F.lead("since").over(in_order))
    best = cheapest_over_time(offers.where("buy_price > 0"), "item_type", ["buy_price", "sock_id", "supplier_id"])
    return best.select("item_type", F.timestamp_micros("at").alias("ts"), F.col("sock_id").alias("best_item_id"),
                       F.col("supplier_id").alias("best_supplier_id"), F.col("buy_price").alias("best_price"))


def sourcing_savings(spark: SparkSession, folder: str) -> DataFrame:
    """What each purchase would have saved at the cheapest offer for its sock type at that moment."""
    best = best_offers(decode_catalog_feed(spark, folder).where("topic = 'db_info_suppliers'"))
    purchases = landed_orders(spark, folder, PURCHASES).select(*RECORD_ORDER, "item_id", "item_type", "price", "qty")
    found = as_of(purchases, best, by=["item_type"], order=["ts"], values=["best_item_id", "best_supplier_id", "best_price"])
    return found.select("partition", "offset", "ts", "item_id", "best_item_id", "best_supplier_id", "best_price",
                        ((F.col("price") - F.col("best_price")) * F.col("qty")).cast(MONEY).alias("saving"))


SOURCING_SAVINGS_SQL = f"""WITH {PURCHASES_CTE}, decoded AS ({DECODE_CATALOG_FEED_SQL}),
offers AS (
  SELECT *, lead(ts) OVER (PARTITION BY sock_id ORDER BY ts, "partition", "offset") AS until
  FROM decoded WHERE topic = 'db_info_suppliers'
),
best AS (
  SELECT p."partition", p."offset", p.ts, p.item_id, p.price, p.qty, arg_min(o, (o.buy_price, o.sock_id)) AS o
  FROM purchases p LEFT JOIN offers o
    ON o.item_type = p.item_type AND o.buy_price > 0 AND o.ts <= p.ts AND (o.until IS NULL OR p.ts < o.until)
  GROUP BY ALL
)
SELECT "partition", "offset", ts, item_id, o.sock_id AS best_item_id, o.supplier_id AS best_supplier_id,
       o.buy_price AS best_price, CAST((price - o.buy_price) * qty AS DECIMAL(38,2)) AS saving
FROM best"""
