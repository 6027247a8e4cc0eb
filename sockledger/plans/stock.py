"""Stock and margin queries: units by item, first-in first-out costs, catalog prices over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sockledger.operators.prefix import Steps, as_of, bucket_count, range_bounds, running
from sockledger.plans.catalog import DECODE_CATALOG_FEED_SQL, decode_catalog_feed
from sockledger.plans.common import PURCHASES, PURCHASES_CTE, SALES, SALES_CTE, landed_orders
from sockledger.schemas import MONEY, RECORD_ORDER

#: Units of an item that are costed together.  Every order moves one at least, so no
#: task gets many more rows than this for one item, however much of it is sold.
UNITS = 1 << 16

CATALOG_VALUES = ["supplier_id", "supplier_name", "item_type", "buy_price"]


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """One version per sock and feed topic for each change of price, type or supplier, with its period."""
    in_order = Window.partitionBy("topic", "sock_id").orderBy(*RECORD_ORDER)
    values = F.struct(*CATALOG_VALUES)
    messages = decode_catalog_feed(spark, folder).withColumn(
        "changes", (~values.eqNullSafe(F.lag(values).over(in_order))).cast("bigint"))
    versions = messages.withColumn("version", F.sum("changes").over(in_order)).groupBy(
        "topic", "sock_id", "version", *CATALOG_VALUES).agg(F.min("ts").alias("valid_from"), F.count("*").alias("messages"))
    following = Window.partitionBy("topic", "sock_id").orderBy("version")
    return versions.select("topic", "sock_id", "version", *CATALOG_VALUES, "valid_from",
                           F.lead("valid_from").over(following).alias("valid_to"), "messages")


def sale_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale's margin over the catalog price in force when it was made."""
    prices = decode_catalog_feed(spark, folder).where("topic = 'db_info_sales'").select(
        F.col("sock_id").alias("item_id"), *RECORD_ORDER, "buy_price")
    sales = landed_orders(spark, folder, SALES).select(*RECORD_ORDER, "item_id", "price", "qty")
    revenue = (F.col("price") * F.col("qty")).cast(MONEY)
    return as_of(sales, prices, by=["item_id"], order=RECORD_ORDER, values=["buy_price"]).select(
        "partition", "offset", "ts", "item_id", revenue.alias("revenue"), "buy_price",
        (revenue - F.col("buy_price") * F.col("qty")).cast(MONEY).alias("margin"))


def _movements(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases (``sold`` 0) and sales (1) with the units they move."""
    cols = ["partition", "offset", "ts", "item_id", F.col("qty").cast("bigint").alias("qty")]
    bought, sold = (landed_orders(spark, folder, table).select(*cols) for table in (PURCHASES, SALES))
    return bought.withColumn("sold", F.lit(0)).unionByName(sold.withColumn("sold", F.lit(1)))


def stock_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Units bought and sold per item, and the lowest its balance ever stood, from zero."""
    moves = _movements(spark, folder).withColumn("moved", F.when(F.col("sold") == 0, F.col("qty")).otherwise(-F.col("qty")))
    order, time = ["ts", "sold", "partition", "offset"], F.unix_micros("ts")
    stood = running(moves, order=order, bucket_key=time, bounds=range_bounds(moves, time, bucket_count(spark)),
                    sums={"balance": "moved"}, by=["item_id"])
    units = lambda side: F.sum(F.when(F.col("sold") == side, F.col("qty")).otherwise(0))
    return stood.groupBy("item_id").agg(
        units(0).alias("bought"), units(1).alias("sold"), F.sum("moved").alias("balance"),
        F.min(F.struct("balance", *order)).alias("least"),
    ).select("item_id", "bought", "sold", "balance", F.col("least.balance").alias("lowest"), F.col("least.ts").alias("lowest_at"))


def fifo_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale's profit with its units costed first in, first out against the units bought.

    Units of an item are numbered in the order they were bought, and likewise
    sold.  What the first ``n`` units cost follows from the purchase that unit ``n``
    lies in, so a sale costs the difference between two such sums: no sale is
    joined with the purchases it spans.
    """
    numbered, rows_in = {}, {}
    for table in (PURCHASES, SALES):
        rows = landed_orders(spark, folder, table).where("qty > 0").select(
            "partition", "offset", "ts", "item_id", "price", F.col("qty").cast("bigint").alias("units"),
            (F.col("price") * F.col("qty")).cast(MONEY).alias("amount"))
        time = F.unix_micros("ts")
        bounds = range_bounds(rows, time, bucket_count(spark))
        rows_in[table] = bounds.rows
        numbered[table] = running(rows, order=RECORD_ORDER, bucket_key=time, by=["item_id"], bounds=bounds,
                                  sums={"through": "units", "spent": "amount"})
    before = F.col("through") - F.col("units")
    lots = numbered[PURCHASES].select("item_id", before.alias("unit"), F.struct(
        before.alias("first"), "through", (F.col("spent") - F.col("amount")).cast(MONEY).alias("spent"), "price").alias("lot"))
    ends = F.explode(F.array(F.struct(before.alias("unit"), F.lit(-1).alias("sign")), F.struct(F.col("through").alias("unit"), F.lit(1).alias("sign"))))
    sale = F.struct("partition", "offset", "ts", F.col("units").alias("qty"), "price").alias("sale")
    asked = numbered[SALES].select("item_id", sale, ends.alias("end")).select("item_id", "sale", "end.*")
    points = asked.unionByName(lots, allowMissingColumns=True)
    found = running(points, order=["unit"], bucket_key=F.col("unit"), by=["item_id"], maxes={"at": "lot"},
                    bounds=Steps(UNITS, rows_in[PURCHASES] + 2 * rows_in[SALES])).where("sale IS NOT NULL")
    unit = F.when(F.col("at").isNotNull(), F.least("unit", "at.through"))  # null: no such item was bought
    cost = F.col("at.spent") + (unit - F.col("at.first")) * F.col("at.price")
    return (found.groupBy("item_id", "sale").agg(
                F.coalesce(F.sum(unit * F.col("sign")), F.lit(0)).alias("costed_units"),
                F.coalesce(F.sum((cost * F.col("sign")).cast(MONEY)), F.lit(0)).cast(MONEY).alias("cost"))
            .select("sale.partition", "sale.offset", "sale.ts", "item_id", F.col("sale.qty").cast("int").alias("qty"), "costed_units", "cost",
                    (F.col("sale.price") * F.col("costed_units") - F.col("cost")).cast(MONEY).alias("profit")))


CATALOG_HISTORY_SQL = f"""WITH decoded AS ({DECODE_CATALOG_FEED_SQL}),
flagged AS (
  SELECT *, CASE WHEN lag((supplier_id, supplier_name, item_type, buy_price)) OVER w
                   IS DISTINCT FROM (supplier_id, supplier_name, item_type, buy_price) THEN 1 ELSE 0 END AS changes
  FROM decoded WINDOW w AS (PARTITION BY topic, sock_id ORDER BY ts, "partition", "offset")
),
numbered AS (
  SELECT *, CAST(sum(changes) OVER (PARTITION BY topic, sock_id ORDER BY ts, "partition", "offset"
                                    ROWS UNBOUNDED PRECEDING) AS BIGINT) AS version FROM flagged
),
versions AS (
  SELECT topic, sock_id, version, supplier_id, supplier_name, item_type, buy_price, min(ts) AS valid_from, count(*) AS messages
  FROM numbered GROUP BY ALL
)
SELECT topic, sock_id, version, supplier_id, supplier_name, item_type, buy_price, valid_from,
       lead(valid_from) OVER (PARTITION BY topic, sock_id ORDER BY version) AS valid_to, messages
FROM versions"""

SALE_MARGINS_SQL = f"""WITH {SALES_CTE}, decoded AS ({DECODE_CATALOG_FEED_SQL}),
priced AS (
  SELECT s."partition", s."offset", s.ts, s.item_id, CAST(s.price * s.qty AS DECIMAL(38,2)) AS revenue, s.qty,
         (SELECT arg_max(d.buy_price, (d.ts, d."partition", d."offset")) FROM decoded d
          WHERE d.topic = 'db_info_sales' AND d.sock_id = s.item_id AND d.ts <= s.ts) AS buy_price
  FROM sales s
)
SELECT "partition", "offset", ts, item_id, revenue, buy_price, CAST(revenue - buy_price * qty AS DECIMAL(38,2)) AS margin FROM priced"""

STOCK_MOVEMENT_SQL = f"""WITH {SALES_CTE}, {PURCHASES_CTE},
moves AS (
  SELECT item_id, ts, 0 AS sold, "partition", "offset", qty::BIGINT AS qty FROM purchases
  UNION ALL SELECT item_id, ts, 1, "partition", "offset", qty::BIGINT FROM sales
),
stood AS (
  SELECT *, CAST(sum(CASE sold WHEN 0 THEN qty ELSE -qty END) OVER (
              PARTITION BY item_id ORDER BY ts, sold, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS BIGINT) AS balance FROM moves
)
SELECT item_id, CAST(sum(CASE sold WHEN 0 THEN qty ELSE 0 END) AS BIGINT) AS bought,
       CAST(sum(CASE sold WHEN 1 THEN qty ELSE 0 END) AS BIGINT) AS sold,
       CAST(sum(CASE sold WHEN 0 THEN qty ELSE -qty END) AS BIGINT) AS balance,
       min(balance) AS lowest, arg_min(ts, (balance, ts, sold, "partition", "offset")) AS lowest_at
FROM stood GROUP BY item_id"""

#: Unit by unit, as the rule is stated: only for small tables.
FIFO_PROFIT_SQL = f"""WITH {SALES_CTE}, {PURCHASES_CTE},
bought AS (
  SELECT item_id, price, row_number() OVER (PARTITION BY item_id ORDER BY ts, "partition", "offset") AS n
  FROM (SELECT *, unnest(range(qty)) FROM purchases WHERE qty > 0)
),
sold AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY ts, "partition", "offset") AS n
  FROM (SELECT *, unnest(range(qty)) FROM sales WHERE qty > 0)
)
SELECT s."partition", s."offset", s.ts, s.item_id, s.qty, count(b.price) AS costed_units,
       CAST(coalesce(sum(b.price), 0) AS DECIMAL(38,2)) AS cost,
       CAST(coalesce(sum(CASE WHEN b.price IS NOT NULL THEN s.price - b.price END), 0) AS DECIMAL(38,2)) AS profit
FROM sold s LEFT JOIN bought b ON s.item_id = b.item_id AND s.n = b.n GROUP BY ALL"""
