"""Report messages and record encodings against DuckDB, plus exact round trips."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sockledger.operators.records import parse_orders
from sockledger.plans import orders, texts
from tests.oracle import assert_same

CASES = [
    (texts.encode_sale_records, texts.ENCODE_SALE_RECORDS_SQL),
    (texts.sale_revenue_text, texts.SALE_REVENUE_TEXT_SQL),
    (texts.purchase_expense_text, texts.PURCHASE_EXPENSE_TEXT_SQL),
    (texts.pair_profit_text, texts.PAIR_PROFIT_TEXT_SQL),
    (texts.totals_text, texts.TOTALS_TEXT_SQL),
    (texts.hourly_text, texts.HOURLY_TEXT_SQL),
    (texts.avg_cost_by_type_text, texts.AVG_COST_BY_TYPE_TEXT_SQL),
    (texts.avg_cost_text, texts.AVG_COST_TEXT_SQL),
    (texts.top_type_text, texts.TOP_TYPE_TEXT_SQL),
    (texts.top_supplier_text, texts.TOP_SUPPLIER_TEXT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(query(spark, folder), folder, sql) > 0


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_encoded_sales_parse_back_unchanged(spark, request, which):
    folder = request.getfixturevalue(which)
    encoded = texts.encode_sale_records(spark, folder).withColumn("ts", F.current_timestamp())
    reparsed = parse_orders(encoded).drop("ts")
    original = orders.parse_sale_records(spark, folder).drop("ts")
    assert reparsed.count() == original.count()
    assert reparsed.subtract(original).count() == 0
    assert original.subtract(reparsed).count() == 0


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_sale_envelopes_carry_the_sale(spark, request, which):
    folder = request.getfixturevalue(which)
    sales = {(r["partition"], r["offset"]): r for r in orders.sale_revenue(spark, folder).collect()}
    envelopes = texts.sale_envelopes(spark, folder).collect()
    assert len(envelopes) == len(sales)
    for env in envelopes:
        sale = sales[(env["partition"], env["offset"])]
        doc = json.loads(env["value"])
        payload = doc["payload"]
        assert env["key"] == str(sale["item_id"]) == payload["id"]
        assert payload["name"] == sale["supplier_name"] and payload["type"] == sale["item_type"]
        assert Decimal(str(payload["sale"])).quantize(Decimal("0.01")) == sale["revenue"]
        assert set(doc) == {"schema", "payload"}


def test_ratio_rounds_half_up_exactly(spark):
    from sockledger.functions.money import ratio_to_cents
    rows = [("0.05", 2), ("-0.05", 2), ("10.00", 3), ("-10.00", 3), ("1.00", -8), ("7.00", 0),
            ("15000.00", 3000001), ("15000.01", 3000001), ("123456789012345678901234567890.01", 2)]
    df = spark.createDataFrame(rows, "spend string, units bigint").select(
        ratio_to_cents(F.col("spend").cast("decimal(38,2)"), F.col("units")).alias("v"))
    got = [r["v"] for r in df.collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("3.33"), Decimal("-3.33"),
                   Decimal("-0.13"), None, Decimal("0.00"), Decimal("0.01"),
                   Decimal("61728394506172839450617283945.01")]
