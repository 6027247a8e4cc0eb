"""Catalog audit, sourcing, warehouse, repair and forecast against statements and laws."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sockledger.operators import prefix
from sockledger.operators.offers import cheapest_over_time
from sockledger.operators.records import record_rejects, repair_rejects
from sockledger.plans import audit, forecast, orders, sourcing, warehouse
from sockledger.plans.common import SALES, all_landed_orders, distinct_orders
from sockledger.plans.stock import catalog_history
from sockledger.schemas import RAW_RECORDS, SUPPLIERS
from sockledger.sources.tables import read_table
from tests.oracle import assert_same, same_rows

QUERIES = [
    (audit.order_catalog_audit, audit.ORDER_CATALOG_AUDIT_SQL),
    (sourcing.sourcing_savings, sourcing.SOURCING_SAVINGS_SQL),
    (warehouse.order_warehouse_load, warehouse.ORDER_WAREHOUSE_LOAD_SQL),
    (warehouse.repair_rejected_orders, warehouse.REPAIR_REJECTED_ORDERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_matches_reference_statement(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert assert_same(query(spark, path), path, sql) > 0


def test_cheapest_offer_at_every_moment(spark):
    offers = [("a", 3, 9, 5), ("a", 0, None, 7), ("a", 4, 6, 1), ("a", 6, 7, 1), ("b", 2, 5, 2), ("b", 8, 9, 3), ("b", 9, 9, 0)]
    got = cheapest_over_time(spark.createDataFrame(offers, "kind string, since long, until long, price int"), "kind", ["price"])
    found = {(r["kind"], r["at"]): r["price"] for r in got.collect()}
    moments = {(k, t) for k, s, u, _ in offers for t in (s, u) if t is not None and s != u}
    assert set(found) == moments
    for kind, at in moments:
        assert found[kind, at] == min((p for k, s, u, p in offers if k == kind and s <= at and (u is None or at < u)), default=None)


def test_no_offers(spark):
    offers = spark.createDataFrame([], "kind string, since long, until long, price int")
    assert cheapest_over_time(offers, "kind", ["price"]).isEmpty()


def test_only_single_readings_are_repaired(spark):
    # records made up for the test
    values = {
        " 12\t;1;Ann;crew;3,50;2;;": (12, "Ann", "crew", Decimal("3.50"), 2),
        "12;2;Bo; & Co;crew;3.5;2": (12, "Bo; & Co", "crew", Decimal("3.50"), 2),
        "12;2;Bo;& Co;crew;3.5;2": None, "12;1;Bo; & Co;crew;3.5;2": None, "x12;1;Ann;crew;3.5;2": None,
        "12;1;Ann;crew;3.5;2.5": None, "12;1;Ann;crew;3,505;2": None, "12;1;Ann;crew;3.5": None, ";;": None, None: None,
    }
    raw = spark.createDataFrame([(0, i, datetime(2024, 1, 1), v) for i, v in enumerate(values)], RAW_RECORDS)
    suppliers = spark.createDataFrame([(1, "Ann"), (2, "Bo; & Co"), (2, "Bo; & Co")], SUPPLIERS)
    rows = repair_rejects(record_rejects(raw, "sale"), suppliers).collect()
    columns = ["item_id", "supplier_name", "item_type", "price", "qty"]
    assert {r["value"]: tuple(r[c] for c in columns) if r["repaired"] else None for r in rows} == values
    assert len(rows) == len(values)


def test_a_second_repair_adds_nothing(spark, odd, scratch_dir):
    outcomes = repair_rejects(orders.record_rejects(spark, odd), read_table(spark, odd, "sock_suppliers"))
    counts = []
    for run in (0, 1):
        warehouse.store_repaired(outcomes, scratch_dir, run)
        counts.append([spark.read.parquet(f"{scratch_dir}/{t}").count() for t in ("orders", "quarantine")])
    assert counts[0] == counts[1] == [outcomes.where("repaired").count(), outcomes.where("NOT repaired").count()]


def test_loading_again_changes_no_table(spark, odd, scratch_dir):
    rows, versions = all_landed_orders(spark, odd), catalog_history(spark, odd)
    tables = ("orders", "catalog_versions")
    loaded = warehouse.load_warehouse(rows.where("offset % 2 = 0"), versions, scratch_dir, 0).count()
    assert loaded < warehouse.load_warehouse(rows, versions, scratch_dir, 1).count()
    before = [spark.read.parquet(f"{scratch_dir}/{t}").count() for t in tables]
    facts = warehouse.load_warehouse(rows, versions, scratch_dir, 2)
    assert before == [spark.read.parquet(f"{scratch_dir}/{t}").count() for t in tables] == [facts.count(), versions.count()]
    assert facts.where("stream = 'sale'").agg(F.sum("amount")).first()[0] == orders.total_revenue(spark, odd).first()["revenue"]


def test_a_warehouse_is_read_in_more_tasks_as_it_grows(spark, odd, scratch_dir, monkeypatch):
    monkeypatch.setattr(prefix, "TASK_ROWS", 500)
    facts = warehouse.load_warehouse(all_landed_orders(spark, odd), catalog_history(spark, odd), scratch_dir, 0)
    tasks = re.search(r"RepartitionByExpression \[stream#\d+, partition#\d+, offset#\d+L?\], (\d+)",
                      facts._jdf.queryExecution().optimizedPlan().toString())
    assert tasks and int(tasks[1]) >= facts.count() / 500 > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_forecast_beats_the_day_before(spark, sf_mid):
    got = forecast.demand_forecast(spark, sf_mid).cache()
    hourly = forecast.hourly_units(distinct_orders(spark, sf_mid, SALES, ["ts", "item_id", "qty"]))
    sold = {(r["item_id"], r["hour"]): r["units"] for r in hourly.collect()}
    last = max(hour for _, hour in sold)
    rows = {(r["item_id"], int(r["second"]) // 3600): (r["units"], r["forecast"]) for r in got.withColumn("second", F.unix_seconds("hour_start")).collect()}
    known = {item for item, hour in sold if hour <= last - 24}
    assert set(rows) == {(item, hour) for item in known for hour in range(last - 23, last + 1)}
    assert all(units == sold.get(key, 0) and expected >= 0 for key, (units, expected) in rows.items())
    miss = sum(abs(units - expected) for units, expected in rows.values())
    assert miss <= 0.9 * sum(abs(units - sold.get((item, hour - 24), 0)) for (item, hour), (units, _) in rows.items())


def test_forecast_ignores_the_day_it_forecasts(spark):
    day = datetime(2024, 1, 1)
    sales = spark.createDataFrame([(day + timedelta(hours=h), 1, 3 if h < 48 else 99) for h in range(72)], "ts timestamp, item_id long, qty int")
    hourly = forecast.hourly_units(sales)
    start = hourly.agg(F.max("hour")).first()[0] - 23
    assert {r["forecast"] for r in forecast.expected_units(hourly, start).collect()} == {3.0}
    assert same_rows(forecast.expected_units(hourly.where(F.col("hour") < start), start), forecast.expected_units(hourly, start)) == 24
    assert forecast.expected_units(hourly.where("false"), start).isEmpty()
