"""The bucketed interval join against a brute-force pairing in plain Python."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from sockledger.operators.matching import match_orders, unmatched_sales
from sockledger.schemas import ORDERS
from sockledger.streaming.packs import match_packs, purchase_packs, sale_packs

BASE = datetime(2026, 3, 2, 0, 0, 0)


def _orders(rng, n, items):
    """Made-up orders for the test."""
    rows = []
    for offset in range(n):
        # times cluster on multiples of 5 s, exactly on them or a microsecond off,
        # so that pairs sit on bucket edges and on the inclusive 5-second bound
        step = rng.randint(0, 60) * 5
        jitter = rng.choice([0, 0, 1, -1, 999_999, -999_999, rng.randint(-4_000_000, 4_000_000)])
        ts = BASE + timedelta(seconds=step, microseconds=jitter)
        item = rng.choice(items)
        rows.append((offset % 3, offset, ts, item, 1, "s", "t", Decimal("1.00"), 1))
    return rows


def _brute(sales, purchases, within):
    out = set()
    for s in sales:
        for p in purchases:
            if s[3] == p[3] and abs((p[2] - s[2]).total_seconds()) <= within:
                out.add((s[0], s[1], p[0], p[1]))
    return out


def test_bucketed_join_finds_exactly_the_brute_force_pairs(spark):
    rng = random.Random(11)
    items = [7] * 8 + [1, 2, 3]  # one hot item
    sales, purchases = _orders(rng, 300, items), _orders(rng, 200, items)
    s_df = spark.createDataFrame(sales, ORDERS)
    p_df = spark.createDataFrame(purchases + purchases[:20], ORDERS)  # re-delivered copies
    got = {(r[0], r[1], r[2], r[3]) for r in match_orders(s_df, p_df).collect()}
    assert got == _brute(sales, purchases, 5)

    lonely = {(r["partition"], r["offset"])
              for r in unmatched_sales(s_df, spark.createDataFrame(purchases, ORDERS)).collect()}
    paired_sales = {(a, b) for a, b, _, _ in got}
    assert lonely == {(s[0], s[1]) for s in sales} - paired_sales


def test_packed_orders_meet_in_the_same_pairs(spark):
    rng = random.Random(12)
    items = [7] * 8 + [1, 2, -3]
    sales, purchases = (spark.createDataFrame(_orders(rng, n, items), ORDERS).coalesce(1) for n in (900, 600))
    packs = sale_packs(sales, 5), purchase_packs(purchases, 5)
    assert max(side.count() for side in packs) <= 40
    found, expected = match_packs(*packs, 5), match_orders(sales, purchases, distinct=True)
    assert found.columns == expected.columns and expected.count() > 1000
    assert sorted(found.collect()) == sorted(expected.collect())
