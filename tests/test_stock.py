"""Stock, margin and audit queries against their reference statements and laws."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sockledger.operators import prefix
from sockledger.plans import audit, orders, stock
from tests.oracle import assert_same

QUERIES = [
    (stock.catalog_history, stock.CATALOG_HISTORY_SQL),
    (stock.sale_margins, stock.SALE_MARGINS_SQL),
    (stock.stock_movement, stock.STOCK_MOVEMENT_SQL),
    (audit.landing_audit, audit.LANDING_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_matches_reference_statement(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert assert_same(query(spark, path), path, sql) > 0


def test_fifo_costs_match_unit_by_unit(spark, odd, scratch_dir):
    # quantities cut to three digits at most, so that the statement can list every unit
    for table in ("sale_records", "purchase_records"):
        spark.read.parquet(f"{odd}/{table}.parquet").withColumn("value", F.regexp_replace("value", r";(\d{1,3})\d*(;*)$", ";$1$2")).coalesce(
            1).write.parquet(f"{scratch_dir}/{table}")
    # one file per table, as the statement reads them
    from glob import glob
    from os import rename
    for table in ("sale_records", "purchase_records"):
        rename(glob(f"{scratch_dir}/{table}/*.parquet")[0], f"{scratch_dir}/{table}.parquet")
    assert assert_same(stock.fifo_profit(spark, scratch_dir), scratch_dir, stock.FIFO_PROFIT_SQL) > 0


def test_sales_beyond_what_was_bought_are_dealt_to_many_buckets(spark, scratch_dir, monkeypatch):
    # made up: one item of which far more was sold than bought
    records = lambda count, price: spark.range(count).selectExpr(
        "0 AS partition", "id AS offset", "timestamp_seconds(1700000000 + id) AS ts", f"'7;1;Acme;ankle;{price};10' AS value")
    records(20, "2.00").write.parquet(f"{scratch_dir}/purchase_records.parquet")
    records(400, "3.00").write.parquet(f"{scratch_dir}/sale_records.parquet")
    monkeypatch.setattr(stock, "UNITS", 100)
    largest = []

    def watched(df, **how):
        if how["order"] == ["unit"]:
            bucket = prefix.floor_div(how["bucket_key"], how["bounds"].width)
            largest.append(df.groupBy("item_id", bucket.alias("bucket")).count().agg(F.max("count")).first()[0])
        return prefix.running(df, **how)

    monkeypatch.setattr(stock, "running", watched)
    found = stock.fifo_profit(spark, scratch_dir).agg(F.sum("costed_units"), F.sum("cost"), F.sum("profit"), F.count("*")).first()
    assert tuple(found) == (200, 400, 200, 400) and largest[0] <= 30


def test_margins_cover_all_revenue(spark, odd):
    assert stock.sale_margins(spark, odd).agg(F.sum("revenue")).first()[0] == orders.total_revenue(spark, odd).first()["revenue"]


def test_margins_are_looked_up_in_more_tasks_as_sales_grow(spark, odd, monkeypatch):
    monkeypatch.setattr(prefix, "TASK_ROWS", 100)
    plan = stock.sale_margins(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    tasks = [int(n) for n in re.findall(r"RepartitionByExpression \[_seg#\d+\], (\d+)", plan)]
    assert tasks and min(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_ranges_of_many_items_are_added_up_in_more_tasks_as_sales_grow(spark, odd, monkeypatch):
    monkeypatch.setattr(prefix, "TASK_ROWS", 100)
    plan = stock.sale_margins(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    tasks = [int(n) for n in re.findall(r"RepartitionByExpression \[_key_item_id#\d+L?\], (\d+)", plan)]
    assert tasks and min(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))
