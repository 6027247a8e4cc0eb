"""Landed order records: field-count filter, typed parsing and rejects.

A record is ``item_id;supplier_id;supplier_name;item_type;price;qty``.  Trailing
separators are ignored, so ``...;3;`` still carries six fields while
``...;2.00;`` carries five.  Parsing checks the fields in a fixed order and a
record that fails goes to the rejects with the first failing check.

The functions that keep re-delivered copies (``*_landed``) are narrow
projections of the scan; callers remove copies where the copies would change a
result, ideally inside a shuffle they need anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sockledger.functions.money import text_to_cents
from sockledger.functions.text import SEPARATOR, is_integer_text, is_price_text, is_valid_record, record_fields
from sockledger.schemas import ORDER_COLUMNS

FIELD_COUNT = 6

#: Reject reasons, in the order the checks run.
REASONS = ["field_count", "bad_item_id", "bad_supplier_id", "bad_price", "bad_qty"]


def _fields(value: Column) -> list[Column]:
    parts = record_fields(value)
    return [F.get(parts, i) for i in range(FIELD_COUNT)]


def _field_count_ok(value: Column) -> Column:
    return F.coalesce(F.size(record_fields(value)) == FIELD_COUNT, F.lit(False))


def reject_reason(value: Column) -> Column:
    """The first failing check of a record, or null for a valid record."""
    item, supplier, _, _, price, qty = _fields(value)
    return (
        F.when(~_field_count_ok(value), F.lit("field_count"))
        .when(~is_integer_text(item, "bigint"), F.lit("bad_item_id"))
        .when(~is_integer_text(supplier, "bigint"), F.lit("bad_supplier_id"))
        .when(~is_price_text(price), F.lit("bad_price"))
        .when(~is_integer_text(qty, "int"), F.lit("bad_qty"))
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per landed record.

    Re-delivered copies share ``(partition, offset)`` and are identical in every
    column, so removing whole-row duplicates keeps exactly one row per record.
    Grouping on all columns lets Spark use a hash aggregate with a map-side
    partial (a key subset with ``first()`` over strings would sort instead), and
    the caller's projection decides how wide the shuffle is: select the columns
    a query needs, and the record key, before calling this.
    """
    return df.distinct()


def six_field_records_landed(raw: DataFrame) -> DataFrame:
    """Records with exactly six fields, as landed; contents are not checked."""
    return raw.where(_field_count_ok(F.col("value")))


def six_field_records(raw: DataFrame) -> DataFrame:
    """Distinct records with exactly six fields, value kept as landed."""
    return distinct_records(six_field_records_landed(raw).select(
        "partition", "offset", "ts", "value"))


def orders_landed(raw: DataFrame, *more: str) -> DataFrame:
    """Typed orders from valid records, re-delivered copies still present.

    ``more`` names columns of ``raw`` to keep beside them.

    Validity is one pattern match (it runs as a scan filter).
    """
    return typed_orders(raw.where(is_valid_record(F.col("value"))), *more)


def typed_orders(valid: DataFrame, *more: str) -> DataFrame:
    """Typed orders from records that are known to be valid.

    The fields are cut from one split of the record, shared by all six columns.
    """
    item, supplier, name, kind, price, qty = _fields(F.col("value"))
    return valid.select(
        "partition",
        "offset",
        "ts",
        item.try_cast("bigint").alias("item_id"),
        supplier.try_cast("bigint").alias("supplier_id"),
        name.alias("supplier_name"),
        kind.alias("item_type"),
        text_to_cents(price).alias("price"),
        qty.try_cast("int").alias("qty"),
        *more,
    )


def parse_orders(raw: DataFrame) -> DataFrame:
    """One typed order per distinct valid record."""
    return distinct_records(orders_landed(raw)).select(*ORDER_COLUMNS)


def rejects_landed(raw: DataFrame, stream: str) -> DataFrame:
    """Invalid records with the first failing check, copies still present.

    The cheap validity filter runs first; the ordered checks that name the
    reason run only on the (few) invalid records.
    """
    return raw.where(~is_valid_record(F.col("value"))).select(
        F.lit(stream).alias("stream"), "partition", "offset", "ts", "value",
        reject_reason(F.col("value")).alias("reason"),
    )


def record_rejects(raw: DataFrame, stream: str) -> DataFrame:
    """One row per distinct invalid record of a stream, with its reason."""
    return distinct_records(rejects_landed(raw, stream))


def repair_rejects(rejects: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Read rejected records whose fault has only one reading as the orders they were meant to be.

    Mended are blanks around numbers, a decimal comma before the cents, and separators
    inside a supplier's name, if ``suppliers`` (id, name) holds exactly that name.  The
    order columns are null where ``repaired`` is false.
    """
    parts = record_fields(F.col("value"))
    count = F.size(parts)
    number = lambda i: F.regexp_replace(F.get(parts, i), r"\A[ \t]+|[ \t]+\z", "")
    fields = rejects.select(
        "*", number(F.lit(0)).alias("_item"), number(F.lit(1)).alias("_supplier"),
        F.when(count >= FIELD_COUNT, F.array_join(F.slice(parts, 3, F.greatest(count - 5, F.lit(0))), SEPARATOR)).alias("_name"),
        F.get(parts, count - 3).alias("_type"),
        F.regexp_replace(number(count - 2), r",([0-9]{1,2})\z", ".$1").alias("_price"), number(count - 1).alias("_qty"),
        (count > FIELD_COUNT).alias("_surplus"))
    known = suppliers.select(F.col("id").alias("_id"), F.col("name").alias("_known")).distinct()
    named = fields.join(known, F.col("_surplus") & (F.col("_supplier").try_cast("bigint") == F.col("_id"))
                        & (F.col("_name") == F.col("_known")), "left")
    repaired = (F.col("_name").isNotNull() & (~F.col("_surplus") | F.col("_known").isNotNull())
                & is_integer_text(F.col("_item"), "bigint") & is_integer_text(F.col("_supplier"), "bigint")
                & is_price_text(F.col("_price")) & is_integer_text(F.col("_qty"), "int"))
    values = {"item_id": F.col("_item").try_cast("bigint"), "supplier_id": F.col("_supplier").try_cast("bigint"),
              "supplier_name": F.col("_name"), "item_type": F.col("_type"), "price": text_to_cents(F.col("_price")),
              "qty": F.col("_qty").try_cast("int")}
    return named.withColumn("repaired", repaired).select(
        *rejects.columns, "repaired", *[F.when(F.col("repaired"), v).alias(n) for n, v in values.items()])
