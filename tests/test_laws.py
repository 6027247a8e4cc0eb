"""Laws that tie the reports together, checked on the landed tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sockledger.plans import history, hourly, orders, pairs


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


def _last(df, col, order):
    return df.orderBy(*[F.col(c).desc() for c in order]).first()[col]


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_hours_add_up_to_the_totals(spark, request, which):
    folder = request.getfixturevalue(which)
    assert _sum(hourly.hourly_revenue(spark, folder), "revenue") == \
        orders.total_revenue(spark, folder).first()["revenue"]
    assert _sum(hourly.hourly_expenses(spark, folder), "expense") == \
        orders.total_expenses(spark, folder).first()["expense"]
    assert _sum(hourly.hourly_profit(spark, folder), "profit") == \
        pairs.total_profit(spark, folder).first()["profit"]


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_histories_end_at_the_totals(spark, request, which):
    folder = request.getfixturevalue(which)
    assert _last(history.revenue_history(spark, folder), "revenue", ["ts", "partition", "offset"]) == \
        orders.total_revenue(spark, folder).first()["revenue"]
    assert _last(history.profit_history(spark, folder), "profit",
                 ["ts", "sale_partition", "sale_offset", "purchase_partition", "purchase_offset"]) == \
        pairs.total_profit(spark, folder).first()["profit"]


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_a_positive_current_leader_never_exceeds_the_peak(spark, request, which):
    folder = request.getfixturevalue(which)
    current = pairs.top_type_current(spark, folder).first()
    peak = history.top_type_peak(spark, folder).first()
    if current["profit"] > 0:
        assert peak is not None and current["profit"] <= peak["profit"]
    current = pairs.top_supplier_current(spark, folder).first()
    peak = history.top_supplier_peak(spark, folder).first()
    if current["profit"] > 0:
        assert peak is not None and current["profit"] <= peak["profit"]


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_rejects_and_valid_orders_partition_the_records(spark, request, which):
    folder = request.getfixturevalue(which)
    rejects = orders.record_rejects(spark, folder)
    for stream, query, table in [("sale", orders.parse_sale_records, "sale_records"),
                                 ("purchase", orders.parse_purchase_records, "purchase_records")]:
        distinct = spark.read.parquet(f"{folder}/{table}.parquet").select("partition", "offset").distinct()
        valid = query(spark, folder).select("partition", "offset")
        bad = rejects.where(F.col("stream") == stream).select("partition", "offset")
        assert valid.count() + bad.count() == distinct.count()
        assert valid.intersect(bad).count() == 0
