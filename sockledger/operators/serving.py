"""The serving table: the last sale of every item, keyed by the item id as text.

Rows carry the ``(ts, partition, offset)`` of the sale they come from, so a
merge keeps the newer of the stored row and the incoming one.  The merge is
idempotent and order-independent: replaying a batch, or applying batches in
any grouping, yields the same table.  Rows loaded from an existing table
without that version lose to any sale of their item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockledger.operators.amounts import latest_per_item
from sockledger.schemas import MONEY, RECORD_ORDER

SERVING_COLUMNS = ["id", "name", "type", "sale"]
VERSIONED_COLUMNS = SERVING_COLUMNS + ["_ver"]


def serving_updates(sales: DataFrame) -> DataFrame:
    """One serving row per item from its latest sale in ``sales``, with its version."""
    latest = latest_per_item(sales)
    return latest.select(
        F.col("item_id").cast("string").alias("id"),
        F.col("supplier_name").alias("name"),
        F.col("item_type").alias("type"),
        (F.col("price") * F.col("qty")).cast(MONEY).cast("double").alias("sale"),
        F.struct(*RECORD_ORDER).alias("_ver"),
    )


def with_version(table: DataFrame) -> DataFrame:
    """An existing serving table as versioned rows (no version: oldest)."""
    if "_ver" in table.columns:
        return table.select(*VERSIONED_COLUMNS)
    ver_type = "struct<ts:timestamp,partition:int,offset:bigint>"
    return table.select(*SERVING_COLUMNS, F.lit(None).cast(ver_type).alias("_ver"))


def merge_serving(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current`` by id, the newer version winning."""
    rows = with_version(current).unionByName(with_version(updates))
    newest = F.max_by(F.struct(*VERSIONED_COLUMNS),
                      F.struct(F.col("_ver").isNotNull(), F.col("_ver"))).alias("_row")
    return rows.groupBy("id").agg(newest).select(*[F.col(f"_row.{c}").alias(c)
                                                   for c in VERSIONED_COLUMNS])
