"""Golden values on a twelve-order history worked out by hand.

The orders are made up for the test.  They exercise the inclusive 5-second
bound (a purchase exactly 5 s after or before a sale, one that misses by 1 ms),
a purchase shared by two sales, a pair whose later timestamp falls into the
next hour, a sale on an hour boundary, and a loss that unseats the leaders.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from sockledger.plans import history, hourly, orders, pairs, serving
from sockledger.schemas import RAW_RECORDS, SERVING

D = Decimal

SALES = [
    (1, datetime(2024, 1, 1, 0, 0, 10), "1;1;Socks4U;invisible;5.00;4"),
    (2, datetime(2024, 1, 1, 0, 0, 12), "1;1;Socks4U;invisible;4.50;2"),
    (3, datetime(2024, 1, 1, 0, 30, 0), "5;2;Meltoc;low-cute;3.00;5"),
    (4, datetime(2024, 1, 1, 0, 45, 0), "9;3;Somes;over the calf;5.00;1"),
    (5, datetime(2024, 1, 1, 0, 59, 58), "6;2;Meltoc;over the calf;7.00;3"),
    (6, datetime(2024, 1, 1, 1, 0, 0), "2;1;Socks4U;low-cute;2.00;1"),
    (7, datetime(2024, 1, 1, 1, 20, 0), "4;2;Meltoc;invisible;7.00;1"),
]
PURCHASES = [
    (1, datetime(2024, 1, 1, 0, 0, 15), "1;1;Socks4U;invisible;3.79;1"),
    (2, datetime(2024, 1, 1, 0, 29, 55), "5;2;Meltoc;low-cute;2.61;2"),
    (3, datetime(2024, 1, 1, 0, 45, 5, 1000), "9;3;Somes;over the calf;4.15;2"),
    (4, datetime(2024, 1, 1, 1, 0, 2), "6;2;Meltoc;over the calf;5.05;1"),
    (5, datetime(2024, 1, 1, 1, 20, 1), "4;2;Meltoc;invisible;6.39;5"),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    for name, rows in (("sale_records", SALES), ("purchase_records", PURCHASES)):
        landed = [(0, seq, ts, value) for seq, ts, value in rows]
        spark.createDataFrame(landed, RAW_RECORDS).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([], SERVING).write.parquet(f"{folder}/serving_orders.parquet")
    return folder


def test_pairs_and_their_profit(spark, golden):
    got = {(r["sale_offset"], r["purchase_offset"]): r["profit"]
           for r in pairs.pair_profit(spark, golden).collect()}
    assert got == {(1, 1): D("16.21"), (2, 1): D("5.21"), (3, 2): D("9.78"),
                   (5, 4): D("15.95"), (7, 5): D("-24.95")}


def test_totals_are_not_revenue_minus_expenses(spark, golden):
    assert orders.total_revenue(spark, golden).first()["revenue"] == D("79.00")
    assert orders.total_expenses(spark, golden).first()["expense"] == D("54.31")
    assert pairs.total_profit(spark, golden).first()["profit"] == D("22.20")


def test_unit_costs(spark, golden):
    by_type = {r["item_type"]: (r["spend"], r["units"]) for r in
               orders.avg_cost_by_type(spark, golden).collect()}
    assert by_type == {"invisible": (D("35.74"), 6), "low-cute": (D("5.22"), 2),
                       "over the calf": (D("13.35"), 3)}
    overall = orders.avg_cost(spark, golden).first()
    assert (overall["spend"], overall["units"]) == (D("54.31"), 11)
    assert abs(overall["avg_cost"] - 54.31 / 11) < 1e-12


def test_hours(spark, golden):
    def by_hour(df, col):
        return {r["window_start"].hour: r[col] for r in df.collect()}

    assert by_hour(hourly.hourly_revenue(spark, golden), "revenue") == {0: D("70.00"), 1: D("9.00")}
    assert by_hour(hourly.hourly_expenses(spark, golden), "expense") == {0: D("17.31"), 1: D("37.00")}
    assert by_hour(hourly.hourly_profit(spark, golden), "profit") == {0: D("31.20"), 1: D("-9.00")}


def test_peak_and_current_leaders(spark, golden):
    peak_type = history.top_type_peak(spark, golden).first()
    assert (peak_type["item_type"], peak_type["profit"]) == ("invisible", D("21.42"))
    current_type = pairs.top_type_current(spark, golden).first()
    assert (current_type["item_type"], current_type["profit"]) == ("over the calf", D("15.95"))
    peak_sup = history.top_supplier_peak(spark, golden).first()
    assert (peak_sup["supplier_name"], peak_sup["profit"]) == ("Meltoc", D("25.73"))
    current_sup = pairs.top_supplier_current(spark, golden).first()
    assert (current_sup["supplier_name"], current_sup["profit"]) == ("Socks4U", D("21.42"))


def test_serving_table_holds_the_last_sale_per_item(spark, golden):
    got = {r["id"]: r["sale"] for r in serving.serving_table_upsert(spark, golden).collect()}
    assert got == {"1": 9.0, "2": 2.0, "4": 7.0, "5": 15.0, "6": 21.0, "9": 5.0}
