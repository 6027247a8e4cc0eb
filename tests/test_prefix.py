"""Bucketed running totals against a brute-force running sum in plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sockledger.operators import prefix
from sockledger.operators.prefix import Ranges, as_of, bucket_of, range_bounds, running


def _rows(n=400, seed=7):
    """Made-up rows for the test: key, order value, sequence, amount."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = rng.choice(["a", "b", "c"])
        # a burst of equal order values, values outside any sampled range, negatives
        pos = rng.choice([rng.randint(-50, 400), 150, 150, 150, 10_000])
        rows.append((key, pos, i, rng.randint(-20, 30)))
    rows += rows[:15]  # whole-row copies count once
    return rows


def _brute(rows, by_key):
    seen = sorted(set(rows), key=lambda r: (r[1], r[2]))
    out, totals, best = {}, {}, {}
    for key, pos, seq, amount in seen:
        group = key if by_key else None
        prev = best.get(group)
        totals[group] = totals.get(group, 0) + amount
        best[group] = amount if prev is None else max(prev, amount)
        out[(key, pos, seq)] = (totals[group], prev)
    return out


def _check(spark, layout, by_key):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, pos long, seq long, amount long")
    got = running(df, order=["pos", "seq"], bucket_key=F.col("pos"), bounds=layout,
                  sums={"total": "amount"}, by=["k"] if by_key else None)
    got_max = running(df, order=["pos", "seq"], bucket_key=F.col("pos"), bounds=layout,
                      maxes={"prev_max": "amount"}, by=["k"] if by_key else None, exclusive=True)
    want = _brute(rows, by_key)
    totals = {(r["k"], r["pos"], r["seq"]): r["total"] for r in got.collect()}
    prevs = {(r["k"], r["pos"], r["seq"]): r["prev_max"] for r in got_max.collect()}
    assert set(totals) == set(want)
    for key, (total, prev) in want.items():
        assert totals[key] == total, key
        assert prevs[key] == prev, key


def test_running_matches_brute_force_with_sampled_layout(spark):
    df = spark.createDataFrame(_rows(), "k string, pos long, seq long, amount long")
    layout = range_bounds(df, F.col("pos"), 12)
    _check(spark, layout, by_key=False)
    _check(spark, layout, by_key=True)


def test_running_matches_brute_force_with_sliced_ranges(spark):
    layout = Ranges(cuts=(0, 100, 200, 300), per_range=5)
    _check(spark, layout, by_key=False)
    _check(spark, layout, by_key=True)


def test_bucket_numbers_never_decrease(spark):
    layout = Ranges(cuts=(0, 100, 200, 300), per_range=4)
    values = list(range(-30, 360, 7)) + [10**9]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r["b"] for r in df.select(bucket_of(F.col("v"), layout).alias("b")).orderBy("v").collect()]
    assert got == sorted(got)
    assert min(got) == 0 and max(got) == layout.count - 1


def test_as_of_matches_brute_force(spark):
    """Made-up prices and sales, most of them of one key, with equal times and keys without history."""
    rng = random.Random(3)
    row = lambda n, keys: (rng.choice(keys), rng.randint(0, 60), n)
    history = [(*row(n, "aaab"), rng.randint(1, 9)) for n in range(80)]
    events = [row(n, "aaaabc") for n in range(300)]
    frame = lambda rows, extra: spark.createDataFrame(rows, f"key string, at int, seq int{extra}").withColumn("at", F.timestamp_seconds("at"))
    found = as_of(frame(events + events[:20], ""), frame(history, ", price int"), ["key"], ["at", "seq"], ["price"])
    best = lambda key, at: max(((t, n, price) for k, t, n, price in history if k == key and t <= at), default=(None,))[-1]
    assert {r["seq"]: r["price"] for r in found.collect()} == {n: best(key, at) for key, at, n in events}
    assert found.count() == len(events)


def test_tasks_and_buckets_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(prefix, "TASK_ROWS", 100)
    rows = spark.range(5000).selectExpr("id AS k", "id AS v")
    bounds = prefix.range_bounds(rows, F.col("k"), 4)
    assert bounds.rows == 5000 and bounds.count >= 100
    ran = prefix.running(rows, order=["k"], bucket_key=F.col("k"), bounds=bounds, sums={"total": "v"})
    assert "REPARTITION_BY_NUM" in ran._jdf.queryExecution().toString() and ran.agg(F.max("total")).first()[0] == 4999 * 2500
