"""Pair, history, lateness and hourly queries against their DuckDB definitions."""

from __future__ import annotations

import pytest

from sockledger.plans import history, hourly, pairs
from tests.oracle import assert_same

CASES = [
    (pairs.matched_pairs, pairs.MATCHED_PAIRS_SQL),
    (pairs.pair_profit, pairs.PAIR_PROFIT_SQL),
    (pairs.total_profit, pairs.TOTAL_PROFIT_SQL),
    (pairs.profit_by_type, pairs.PROFIT_BY_TYPE_SQL),
    (pairs.profit_by_supplier, pairs.PROFIT_BY_SUPPLIER_SQL),
    (pairs.top_type_current, pairs.TOP_TYPE_CURRENT_SQL),
    (pairs.top_supplier_current, pairs.TOP_SUPPLIER_CURRENT_SQL),
    (pairs.type_summary, pairs.TYPE_SUMMARY_SQL),
    (pairs.unmatched_sales, pairs.UNMATCHED_SALES_SQL),
    (pairs.profit_by_item, pairs.PROFIT_BY_ITEM_SQL),
    (history.revenue_history, history.REVENUE_HISTORY_SQL),
    (history.expense_history, history.EXPENSE_HISTORY_SQL),
    (history.avg_cost_history, history.AVG_COST_HISTORY_SQL),
    (history.avg_cost_by_type_history, history.AVG_COST_BY_TYPE_HISTORY_SQL),
    (history.profit_history, history.PROFIT_HISTORY_SQL),
    (history.profit_by_type_history, history.PROFIT_BY_TYPE_HISTORY_SQL),
    (history.profit_by_supplier_history, history.PROFIT_BY_SUPPLIER_HISTORY_SQL),
    (history.top_type_peak, history.TOP_TYPE_PEAK_SQL),
    (history.top_supplier_peak, history.TOP_SUPPLIER_PEAK_SQL),
    (history.late_sale_records, history.LATE_SALE_RECORDS_SQL),
    (history.late_purchase_records, history.LATE_PURCHASE_RECORDS_SQL),
    (history.hourly_revenue_on_time, history.HOURLY_REVENUE_ON_TIME_SQL),
    (history.hourly_expenses_on_time, history.HOURLY_EXPENSES_ON_TIME_SQL),
    (hourly.hourly_revenue, hourly.HOURLY_REVENUE_SQL),
    (hourly.hourly_expenses, hourly.HOURLY_EXPENSES_SQL),
    (hourly.hourly_profit, hourly.HOURLY_PROFIT_SQL),
    (hourly.hourly_summary, hourly.HOURLY_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(query(spark, folder), folder, sql) > 0
