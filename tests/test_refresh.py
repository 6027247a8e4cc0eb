"""Whole-history jobs: every report recomputed, every report's messages, the live app."""

from __future__ import annotations

from pyspark.sql import functions as F

from sockledger.operators.prefix import running
from sockledger.plans import history, live, texts


def _last(messages, topic):
    rows = messages.where(F.col("topic") == topic).orderBy(F.col("ts").desc()).limit(1).collect()
    return rows[0]["value"] if rows else None


def test_live_app_final_messages_match_batch(spark, sf_small):
    final = {(r["report"], r["key"]): r["value"] for r in live.order_reports_stream(spark, sf_small).collect()}
    totals = {r["report"]: r["value"] for r in texts.totals_text(spark, sf_small).collect()}
    assert final[("totals", "sale")] == totals["revenue"]
    assert final[("totals", "purchase")] == totals["expenses"]
    assert final[("total_profit", "total_profit")] == totals["profit"]
    assert final[("top_type", "leader")] == texts.top_type_text(spark, sf_small).first()["value"]
    assert final[("top_supplier", "leader")] == texts.top_supplier_text(spark, sf_small).first()["value"]
    assert final[("avg_cost", "avg_cost")] == texts.avg_cost_text(spark, sf_small).first()["value"]
    hours = {r["window_start"]: r["value"] for r in texts.hourly_text(spark, sf_small)
             .where("report = 'revenue'").collect()}
    live_hours = {k: v for (rep, k), v in final.items() if rep == "hourly_revenue"}
    assert len(live_hours) == len(hours)
