"""Fixed schemas of the tables and shapes the library reads and writes.

Nothing is inferred: landed records, catalog tables and feed messages are read
with these types, so a drifting source fails loudly instead of silently
changing a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 2)

#: Landed order records, as they come off a partitioned message log.
RAW_RECORDS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

#: Landed catalog feed messages (JSON envelopes), one topic per consumer.
FEED_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SUPPLIERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

SOCKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("buy_price", T.FloatType()),
    T.StructField("supplier_id", T.LongType()),
])

#: What became of a submitted supplier or sock, with all it holds; equal rows are one,
#: offered ``copies`` times.
LOAD_OUTCOMES = T.StructType([
    T.StructField("entity", T.StringType()),
    *SOCKS.fields[:1],
    T.StructField("name", T.StringType()),
    *SOCKS.fields[1:],
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("copies", T.LongType()),
])

SERVING = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("sale", T.DoubleType()),
])

PRICE_MARKUPS = T.StructType([
    T.StructField("sock_id", T.LongType()),
    T.StructField("pct", T.IntegerType()),
    T.StructField("set_at", T.TimestampType()),
])

#: Typed orders, the output of parsing a landed record.
ORDERS = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("qty", T.IntegerType()),
])

ORDER_COLUMNS = [f.name for f in ORDERS.fields]

#: Records that are not valid orders, with the first failing check.
REJECTS = T.StructType([T.StructField("stream", T.StringType()), *RAW_RECORDS.fields, T.StructField("reason", T.StringType())])

#: Low-water marks of a stream; ``offset`` and ``item_id`` are -1, to tell them from orders.
MARKS = T.StructType([f for f in ORDERS.fields if f.name in ("offset", "ts", "item_id")])

#: Messages of a report.
MESSAGES = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

#: Messages of the catalog feed as published.
FEED_ENVELOPES = T.StructType([T.StructField("topic", T.StringType()), *MESSAGES.fields])

#: Matched pairs with their profit.
PAIRS = T.StructType([
    T.StructField("sale_partition", T.IntegerType()),
    T.StructField("sale_offset", T.LongType()),
    T.StructField("purchase_partition", T.IntegerType()),
    T.StructField("purchase_offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("revenue", MONEY),
    T.StructField("expense", MONEY),
    T.StructField("profit", MONEY),
    T.StructField("supplier_id", T.LongType()),
])

#: Identity of a landed record within one stream.
RECORD_KEY = ["partition", "offset"]
#: Arrival-independent record order used by every history.
RECORD_ORDER = ["ts", "partition", "offset"]
#: Identity of a matched pair.
PAIR_KEY = ["sale_partition", "sale_offset", "purchase_partition", "purchase_offset"]
#: Pair order, the deterministic order in which pairs are folded.
PAIR_ORDER = ["ts"] + PAIR_KEY

TABLE_SCHEMAS = {
    "sale_records": RAW_RECORDS,
    "purchase_records": RAW_RECORDS,
    "catalog_feed": FEED_MESSAGES,
    "sock_suppliers": SUPPLIERS,
    "supplier_submissions": SUPPLIERS,
    "socks": SOCKS,
    "sock_submissions": SOCKS,
    "serving_orders": SERVING,
    "price_markups": PRICE_MARKUPS,
}
