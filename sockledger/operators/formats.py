"""Text formats: positional order records, JSON envelopes and report messages."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sockledger.functions.money import amount_text
from sockledger.functions.text import SEPARATOR

# Report message templates, one per published report, as the live application
# words them (Portuguese; amounts with two decimals and the euro sign U+20AC).
SALE_MESSAGE = "{name}-{type}[{id}] teve uma venda no valor de {amount}€"
PURCHASE_MESSAGE = "{name}-{type}[{id}] foi realizada uma compra no valor de {amount}€"
PAIR_MESSAGE = "{name}-{type}[{id}] teve um lucro de  : {amount}€"
TYPE_COST_MESSAGE = "Tipo {type} , preco medio : {amount}€"
COST_MESSAGE = "Preco medio de um par de meias: {amount}€"
TOP_TYPE_MESSAGE = "Tipo mais lucrativo {type}: {amount}€"
TOP_SUPPLIER_MESSAGE = "Supplier gerando mais lucro {name}: {amount}€"

#: Self-describing schema part of a serving-table envelope.
SALE_ENVELOPE_SCHEMA = (
    '{"type":"struct","fields":['
    '{"type":"string","optional":false,"field":"id"},'
    '{"type":"string","optional":false,"field":"name"},'
    '{"type":"string","optional":false,"field":"type"},'
    '{"type":"double","optional":false,"field":"sale"}'
    '],"optional":false}'
)

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def render(template: str, **values: Column) -> Column:
    """Fill ``{name}`` placeholders of a template with columns, as one ``concat``."""
    parts: list[Column] = []
    pos = 0
    for match in _PLACEHOLDER.finditer(template):
        if match.start() > pos:
            parts.append(F.lit(template[pos:match.start()]))
        parts.append(values[match.group(1)].cast("string"))
        pos = match.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def encode_order(df: DataFrame) -> Column:
    """Canonical order text ``item;supplier;name;type;price;qty``.

    Integers in plain decimal, the price with two decimals, texts unchanged.
    Null when a text would break the record (it holds the separator) or a field
    is missing, instead of writing a record that parses differently.
    """
    texts_ok = ~F.col("supplier_name").contains(SEPARATOR) & ~F.col("item_type").contains(SEPARATOR)
    return F.when(texts_ok, F.concat(
        F.col("item_id").cast("string"), F.lit(SEPARATOR),
        F.col("supplier_id").cast("string"), F.lit(SEPARATOR),
        F.col("supplier_name"), F.lit(SEPARATOR),
        F.col("item_type"), F.lit(SEPARATOR),
        amount_text(F.col("price")), F.lit(SEPARATOR),
        F.col("qty").cast("string")))


def sale_envelope(amount: Column) -> Column:
    """JSON envelope of a sale for the serving table: id, name, type and sale.

    ``to_json`` escapes quotes and control characters in the texts.
    """
    payload = F.to_json(F.struct(
        F.col("item_id").cast("string").alias("id"),
        F.col("supplier_name").alias("name"),
        F.col("item_type").alias("type"),
        amount.cast("double").alias("sale")))
    return F.concat(F.lit('{"schema":' + SALE_ENVELOPE_SCHEMA + ',"payload":'), payload, F.lit("}"))


def order_message(template: str, amount: Column) -> Column:
    """A per-order or per-pair message with supplier name, type, item and amount."""
    return render(template, name=F.col("supplier_name"), type=F.col("item_type"),
                  id=F.col("item_id"), amount=amount_text(amount))
