"""Order-stream queries against their DuckDB definitions, on clean and odd tables."""

from __future__ import annotations

import pytest

from sockledger.plans import orders
from tests.oracle import assert_same

CASES = [
    (orders.valid_sale_records, orders.VALID_SALE_RECORDS_SQL),
    (orders.valid_purchase_records, orders.VALID_PURCHASE_RECORDS_SQL),
    (orders.parse_sale_records, orders.PARSE_SALE_RECORDS_SQL),
    (orders.parse_purchase_records, orders.PARSE_PURCHASE_RECORDS_SQL),
    (orders.record_rejects, orders.RECORD_REJECTS_SQL),
    (orders.sale_revenue, orders.SALE_REVENUE_SQL),
    (orders.purchase_expense, orders.PURCHASE_EXPENSE_SQL),
    (orders.total_revenue, orders.TOTAL_REVENUE_SQL),
    (orders.total_expenses, orders.TOTAL_EXPENSES_SQL),
    (orders.avg_cost, orders.AVG_COST_SQL),
    (orders.avg_cost_by_type, orders.AVG_COST_BY_TYPE_SQL),
    (orders.latest_sale_per_item, orders.LATEST_SALE_PER_ITEM_SQL),
    (orders.latest_purchase_per_item, orders.LATEST_PURCHASE_PER_ITEM_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(query(spark, folder), folder, sql) > 0
