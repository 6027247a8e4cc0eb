"""Streaming jobs: final state against the batch queries, over restarts and re-deliveries."""

from __future__ import annotations

import time
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sockledger.operators import matching
from sockledger.operators.hourly import flag_late, hourly_sum
from sockledger.operators.prefix import range_bounds
from sockledger.plans import history, hourly, live, orders, pairs, serving
from sockledger.schemas import ORDERS, PAIRS, RAW_RECORDS
from sockledger.sources.jdbc import create_statement, upsert_statement
from sockledger.sources.tables import read_table, stream_table, table_path
from sockledger.streaming import jobs
from sockledger.streaming.ingest import BLOCK, LandedOffsets, LandedPacks, _packed, _unpacked, ingest, low_water
from sockledger.streaming.sinks import log_of, log_rows, newest, rows_in, run_to_end
from tests.oracle import same_rows, spark_rows


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Two shuffle partitions are enough here; each costs a query some time to set up."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def batch_totals(spark, folder):
    sales = orders.total_revenue(spark, folder).select(F.lit("sale").alias("stream"), F.col("revenue").alias("amount"), "orders")
    return sales.unionByName(orders.total_expenses(spark, folder).select(
        F.lit("purchase").alias("stream"), F.col("expense").alias("amount"), "orders"))


EXACT = [
    (live.sale_records_ingest, orders.parse_sale_records),
    (live.purchase_records_ingest, orders.parse_purchase_records),
    (live.stream_record_rejects, orders.record_rejects),
    (live.stream_totals, batch_totals),
    (live.stream_avg_cost_by_type, orders.avg_cost_by_type),
    (live.stream_avg_cost, orders.avg_cost),
    (live.stream_serving_upsert, serving.serving_table_upsert),
]
PAIRED = [
    (live.stream_match_orders, pairs.pair_profit),
    (live.stream_total_profit, pairs.total_profit),
    (live.stream_hourly_profit, hourly.hourly_profit),
    (live.stream_profit_by_supplier, pairs.profit_by_supplier),
]
IN_ORDER = [(live.stream_top_type, history.top_type_peak), (live.stream_top_supplier, history.top_supplier_peak)]


ALL = EXACT + PAIRED + IN_ORDER


@pytest.mark.parametrize("stream_query,batch_query", ALL, ids=[p[0].__name__ for p in ALL])
def test_one_batch_equals_batch_query(spark, sf_small, stream_query, batch_query):
    assert same_rows(stream_query(spark, sf_small), batch_query(spark, sf_small)) > 0


@pytest.fixture(scope="module")
def landings(spark, odd, tmp_path_factory):
    """A function that lands the records of ``odd`` in three steps, partition 0 well ahead of the rest.

    The second step delivers all of the first again.
    """
    def land(folder: str, step: int) -> None:
        for table in ("sale_records", "purchase_records"):
            raw = read_table(spark, odd, table)
            part = F.floor(3 * F.col("offset") / (raw.agg(F.max("offset")).first()[0] + 1))
            part = F.least(F.lit(2), F.when(F.col("partition") == 0, part).otherwise(part + 1))
            raw.where(part <= step if step == 1 else part == step).coalesce(1).write.mode("append").parquet(table_path(folder, table))
        if step == 0:
            read_table(spark, odd, "serving_orders").write.parquet(table_path(folder, "serving_orders"))
    return land


@pytest.mark.parametrize("stream_query,batch_query", EXACT, ids=[p[0].__name__ for p in EXACT])
def test_stopped_and_restarted_between_landings(spark, odd, scratch_dir, landings, stream_query, batch_query):
    for step in range(3):
        landings(scratch_dir, step)
        found = stream_query(spark, scratch_dir, f"{scratch_dir}/work")
    assert same_rows(found, batch_query(spark, odd)) > 0


def on_time_pairs(spark, folder):
    """Pairs of which neither record is more than five seconds behind an earlier one of its partition."""
    found = pairs.pair_profit(spark, folder)
    for side, parse in (("sale", orders.parse_sale_records), ("purchase", orders.parse_purchase_records)):
        records = parse(spark, folder)
        flagged = flag_late(records, range_bounds(records, F.col("offset"), 4))
        late = flagged.where("stream_ts > ts + INTERVAL 5 SECONDS")
        found = found.join(late.select(F.col("partition").alias(f"{side}_partition"), F.col("offset").alias(f"{side}_offset")),
                           [f"{side}_partition", f"{side}_offset"], "left_anti")
    return found.select(*matching.PROFIT_COLUMNS)


def test_pairs_over_restarts(spark, odd, scratch_dir, landings):
    work = f"{scratch_dir}/work"
    for step in range(3):
        landings(scratch_dir, step)
        found = live.stream_match_orders(spark, scratch_dir, work, 4)
        run_to_end(*[jobs.run_report(spark, work, name) for name in ("total_profit", "hourly_profit", "profit_by_supplier")])
    stored = Counter(spark_rows(found, matching.PROFIT_COLUMNS))
    assert max(stored.values()) == 1
    sure, possible = (set(spark_rows(df, matching.PROFIT_COLUMNS)) for df in (on_time_pairs(spark, odd), pairs.pair_profit(spark, odd)))
    assert len(sure) > 1000 and sure <= stored.keys() <= possible
    kept = rows_in(spark, f"{work}/pairs", PAIRS)
    assert same_rows(jobs.report(spark, work, "total_profit"), matching.total_profit(kept)) == 1
    assert same_rows(jobs.report(spark, work, "hourly_profit"), hourly_sum(kept, F.col("profit"), "profit", "pairs")) > 0
    assert same_rows(jobs.report(spark, work, "profit_by_supplier"), matching.profit_by_supplier(kept)) > 0


@pytest.mark.parametrize("stream_query,late,all_hours,on_time,name", [
    (live.stream_hourly_revenue, history.late_sale_records, hourly.hourly_revenue, history.hourly_revenue_on_time, "revenue"),
    (live.stream_hourly_expenses, history.late_purchase_records, hourly.hourly_expenses, history.hourly_expenses_on_time, "expense"),
])
def test_hours_lose_late_orders_at_most(spark, odd, scratch_dir, landings, stream_query, late, all_hours, on_time, name):
    for step in range(3):
        landings(scratch_dir, step)
        found = {r["window_start"]: r["orders"] for r in stream_query(spark, scratch_dir, f"{scratch_dir}/work", 4).collect()}
    most = {r["window_start"]: r["orders"] for r in all_hours(spark, odd).collect()}
    least = {r["window_start"]: r["orders"] for r in on_time(spark, odd).collect()}
    assert late(spark, odd).count() > 0
    assert all(least.get(hour, 0) <= found.get(hour, 0) <= count for hour, count in most.items()) and found.keys() <= most.keys()


def landed(spark, folder, table, rows):
    """Append made-up records (partition, offset, minute of the day, value) to a landing table."""
    day = datetime(2026, 3, 2)
    spark.createDataFrame([(p, o, day + timedelta(minutes=m), v) for p, o, m, v in rows], RAW_RECORDS).coalesce(1).write.mode(
        "append").parquet(table_path(folder, table))


def test_out_of_order_sale_in_an_open_hour_counts(spark, scratch_dir):
    batches = [[(0, 0, 10, "1;1;a;b;1.00;1")], [(0, 1, 50, "1;1;a;b;2.00;1")], [(0, 2, 20, "1;1;a;b;4.00;1")],
               [(1, 0, 65, "1;1;a;b;8.00;1")], [(0, 3, 30, "1;1;a;b;16.00;1")],  # partition 1 is an hour ahead
               [(0, 4, 70, "1;1;a;b;32.00;1")], [(0, 5, 40, "1;1;a;b;64.00;1")]]  # the last one is late
    for rows in batches:
        landed(spark, scratch_dir, "sale_records", rows)
        hours = live.stream_hourly_revenue(spark, scratch_dir, f"{scratch_dir}/work").orderBy("window_start").collect()
    assert [r["revenue"] for r in hours] == [Decimal("23.00"), Decimal("40.00")]


def test_leader_keeps_its_peak_over_restarts(spark, scratch_dir):
    price = "123456789012345678.00"
    steps = [("1;1;first;crew;5.00;1", "1;1;first;crew;1.00;1"), (f"2;2;big;knee;{price};1", "2;2;big;knee;1.00;1"),
             ("2;2;big;knee;1.00;1", f"2;2;big;knee;{price};1"), ("1;1;first;crew;9.00;1", "1;1;first;crew;1.00;1")]
    for at, (sale, purchase) in enumerate(steps):
        landed(spark, scratch_dir, "sale_records", [(0, at, at, sale)])
        landed(spark, scratch_dir, "purchase_records", [(0, at, at, purchase)])
        found = live.stream_top_supplier(spark, scratch_dir, f"{scratch_dir}/work").first()
        assert found.asDict() == ({"supplier_id": 1, "supplier_name": "first", "profit": Decimal("4.00")} if at == 0 else
                                  {"supplier_id": 2, "supplier_name": "big", "profit": Decimal(price) - 1})


def test_waiting_orders_expire_with_the_slowest_partition(spark, scratch_dir):
    work, order = f"{scratch_dir}/work", "7;1;a;b;2.00;1"
    landings = [  # sales and purchases as (partition, offset, minute, value); partition 1 starts late and is an hour behind
        ([(0, 0, 10, order), (0, 1, 70, order)], [(0, 0, 70, order), (0, 1, 71, order)]),
        ([(1, 0, 5, order), (1, 1, 9, order)], [(1, 0, 5, order)]),
        ([(1, 2, 11, order)], [(1, 1, 10, order)]),
        ([(1, 3, 300, order), (0, 2, 300, order)], [(1, 2, 300, order), (0, 2, 299, order)]),
    ]
    found, waiting = [], []
    for sold, bought in landings:
        landed(spark, scratch_dir, "sale_records", sold)
        landed(spark, scratch_dir, "purchase_records", bought)
        for stream, table in live.STREAMS.items():
            run_to_end(*ingest(spark, stream_table(spark, scratch_dir, table), stream, f"{work}/{stream}"))
            run_to_end(low_water(spark, f"{work}/{stream}", 2))
        query = jobs.pair_orders(spark, work)
        query.awaitTermination()
        found.append(rows_in(spark, f"{work}/pairs", PAIRS).count())
        waiting.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert found == [1, 2, 3, 5]  # at minute 70, at 5, at 10 with a sale from the start, then two sales with one purchase
    assert waiting[2] > waiting[3]


def test_waiting_orders_share_rows_of_state(spark, scratch_dir):
    time = F.timestamp_seconds(F.lit(1_772_409_600) + F.col("id") % 300)
    orders = spark.range(20_000, numPartitions=1).select(  # made up: five busy minutes of 400 items
        F.lit(0).alias("partition"), F.col("id").alias("offset"), time.alias("ts"), (F.col("id") % 400).alias("item_id"), F.lit(1).alias("supplier_id"),
        F.lit("a").alias("supplier_name"), F.lit("b").alias("item_type"), F.lit("2.00").alias("price"), F.lit(1).alias("qty"))
    orders = orders.select(*[F.col(f.name).cast(f.dataType) for f in ORDERS])
    for stream in live.STREAMS:
        orders.write.parquet(f"{scratch_dir}/{stream}/orders")
    query = jobs.pair_orders(spark, scratch_dir)
    query.awaitTermination()
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] < 1000
    assert rows_in(spark, f"{scratch_dir}/pairs", PAIRS).count() == matching.match_orders(orders, orders, distinct=True).count() > 20_000


def test_landed_offsets_take_one_bit_each():
    held = {}
    processor = LandedOffsets()
    processor.landed = SimpleNamespace(get=lambda: held.get("bits"), update=lambda value: held.update(bits=value))
    rows = lambda offsets: iter([pd.DataFrame({"partition": 0, "offset": list(offsets), "micros": 0, "value": ""})])
    take = lambda offsets: [o for part in processor.handleInputRows((0, 3), rows(offsets), None) for o in part["offset"]]
    every_second = range(3 * BLOCK, 4 * BLOCK, 2)
    assert take([*every_second, 3 * BLOCK]) == list(every_second)
    assert take(range(3 * BLOCK, 3 * BLOCK + 4)) == [3 * BLOCK + 1, 3 * BLOCK + 3]
    assert len(held["bits"][0]) == BLOCK / 8


def test_records_reach_their_state_in_packs():
    offsets = [*range(BLOCK - 500, BLOCK + 500), BLOCK - 1, BLOCK]  # the last two come again
    records = pa.RecordBatch.from_pydict({  # made up; a time or text may be missing
        "partition": pa.array([o % 2 for o in offsets], pa.int32()), "offset": offsets, "micros": [o if o % 7 else None for o in offsets],
        "value": [str(o) if o % 5 else None for o in offsets], "block": [o // BLOCK for o in offsets]})
    packs = [pack for batch in _packed(iter([records[:300], records[300:]])) for pack in batch.to_pylist()]
    assert sorted((pack["partition"], pack["block"]) for pack in packs) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    found = []
    for pack in packs:
        held, processor = {}, LandedPacks()
        processor.landed = SimpleNamespace(get=lambda: held.get("bits"), update=lambda value: held.update(bits=value))
        for again in (False, True):
            new = processor.handleInputRows((pack["partition"], pack["block"]), iter([pd.DataFrame({"records": [pack["records"]]})]), None)
            rows = [row for part in new for batch in _unpacked(iter([pa.RecordBatch.from_pandas(part)])) for row in batch.to_pylist()]
            assert not (again and rows)
            found += rows
    assert sorted(found, key=lambda row: row["offset"]) == records.drop_columns(["block"]).to_pylist()[:-2]


def test_log_reads_a_repeated_batch_once(spark, scratch_dir):
    rows = lambda *values: spark.createDataFrame(list(values), "key string, value int")
    path, schema = f"{scratch_dir}/log", rows(("", 0)).schema
    for batch, values in [(0, [("a", 1), ("b", 1)]), (1, [("a", 2)]), (1, [("a", 2)]), (10, [("b", 0)])]:
        log_rows(rows(*values), path, batch)
    assert log_of(spark, path, schema).count() == 4 and log_of(spark, path, schema, 1).count() == 1
    assert sorted((r["key"], r["value"]) for r in newest(log_of(spark, path, schema), ["key"]).collect()) == [("a", 2), ("b", 0)]


def test_database_statements():
    assert create_statement("t", [("id", "text"), ("sale", "double precision")], "id") == (
        "CREATE TABLE IF NOT EXISTS t (id text, sale double precision, PRIMARY KEY (id))")
    assert upsert_statement("t", "s", ["id", "sale"], "id") == (
        "INSERT INTO t (id, sale) SELECT id, sale FROM s ON CONFLICT (id) DO UPDATE SET sale = EXCLUDED.sale")
