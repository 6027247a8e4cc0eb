"""Streaming queries over the record tables, run to the end of the available input.

Each function reads the tables of ``folder`` as streams, runs the streaming jobs
in a work folder until the available input is drained, and returns the final
state as a batch DataFrame.  By default the work folder is a fresh one under the
session's checkpoint folder; with an earlier one as ``work`` the jobs go on where
they stopped.  ``partitions`` is the number of partitions of a record stream whose
input comes in parts: nothing expires before all of them have been heard of.  In
production the same jobs run with a processing-time trigger over Kafka sources
(``sockledger.sources.streams``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sockledger.functions.money import unit_average
from sockledger.operators.matching import PROFIT_COLUMNS
from sockledger.operators.serving import SERVING_COLUMNS, merge_serving
from sockledger.plans.common import PURCHASES, SALES
from sockledger.schemas import ORDERS, PAIRS, REJECTS
from sockledger.session import new_work_dir
from sockledger.sources.tables import read_table, stream_table
from sockledger.streaming import app, jobs
from sockledger.streaming.ingest import ingest, low_water
from sockledger.streaming.sinks import rows_in, run_to_end

STREAMS = {"sale": SALES, "purchase": PURCHASES}


def _ingested(spark: SparkSession, folder: str, work: str | None, *streams: str, partitions: int = 0) -> str:
    """Drain record streams into a work folder; with ``partitions``, mark how far they have come."""
    work = work or new_work_dir(spark, "live")
    run_to_end(*[query for stream in streams
                 for query in ingest(spark, stream_table(spark, folder, STREAMS[stream]), stream, f"{work}/{stream}")])
    if partitions:
        run_to_end(*[low_water(spark, f"{work}/{stream}", partitions) for stream in streams])
    return work


def _paired(spark: SparkSession, folder: str, work: str | None, partitions: int) -> str:
    """Drain both streams and the pair join into a work folder."""
    work = _ingested(spark, folder, work, *STREAMS, partitions=partitions)
    run_to_end(jobs.pair_orders(spark, work))
    return work


def _report(spark: SparkSession, work: str, name: str) -> DataFrame:
    """Drain one report and return its current values."""
    run_to_end(jobs.run_report(spark, work, name))
    return jobs.report(spark, work, name)


def sale_records_ingest(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Typed sale orders landed by the ingest job (rejects go to their own table)."""
    return rows_in(spark, f"{_ingested(spark, folder, work, 'sale')}/sale/orders", ORDERS)


def purchase_records_ingest(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Typed purchase orders landed by the ingest job (rejects go to their own table)."""
    return rows_in(spark, f"{_ingested(spark, folder, work, 'purchase')}/purchase/orders", ORDERS)


def stream_record_rejects(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Records of both streams that the ingest jobs set aside, with the first reason."""
    work = _ingested(spark, folder, work, *STREAMS)
    sales, purchases = (rows_in(spark, f"{work}/{stream}/rejects", REJECTS) for stream in STREAMS)
    return sales.unionByName(purchases)


def stream_totals(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Final state of the live revenue and expense totals."""
    return _report(spark, _ingested(spark, folder, work, *STREAMS), "totals")


def stream_hourly_revenue(spark: SparkSession, folder: str, work: str | None = None, partitions: int = 1) -> DataFrame:
    """Final state of the live hourly revenue (no grace for late sales)."""
    return _report(spark, _ingested(spark, folder, work, "sale", partitions=partitions), "hourly_revenue")


def stream_hourly_expenses(spark: SparkSession, folder: str, work: str | None = None, partitions: int = 1) -> DataFrame:
    """Final state of the live hourly expenses (no grace for late purchases)."""
    return _report(spark, _ingested(spark, folder, work, "purchase", partitions=partitions), "hourly_expenses")


def _unit_costs(spark: SparkSession, folder: str, name: str, by: list[str], work: str | None) -> DataFrame:
    state = _report(spark, _ingested(spark, folder, work, "purchase"), name)
    return state.select(*by, "spend", "units", unit_average(F.col("spend"), F.col("units")).alias("avg_cost"))


def stream_avg_cost_by_type(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Final state of the live unit cost per sock type."""
    return _unit_costs(spark, folder, "avg_cost_by_type", ["item_type"], work)


def stream_avg_cost(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Final state of the live overall unit cost over all purchases."""
    return _unit_costs(spark, folder, "avg_cost", [], work).where("units IS NOT NULL")


def stream_match_orders(spark: SparkSession, folder: str, work: str | None = None, partitions: int = 1) -> DataFrame:
    """The pairs stored by the streaming join."""
    return rows_in(spark, f"{_paired(spark, folder, work, partitions)}/pairs", PAIRS).select(*PROFIT_COLUMNS)


def stream_total_profit(spark: SparkSession, folder: str, work: str | None = None, partitions: int = 1) -> DataFrame:
    """Final state of the live total profit and pair count over the stored pairs."""
    return _report(spark, _paired(spark, folder, work, partitions), "total_profit").where("pairs > 0")


def stream_hourly_profit(spark: SparkSession, folder: str, work: str | None = None, partitions: int = 1) -> DataFrame:
    """Final state of the live hourly profit over the stored pairs."""
    return _report(spark, _paired(spark, folder, work, partitions), "hourly_profit")


def stream_profit_by_supplier(spark: SparkSession, folder: str, work: str | None = None, partitions: int = 1) -> DataFrame:
    """Final state of the live profit per supplier id over the stored pairs."""
    return _report(spark, _paired(spark, folder, work, partitions), "profit_by_supplier")


def _leader(spark: SparkSession, folder: str, name: str, key: str, label: str, work: str | None, partitions: int) -> DataFrame:
    work = _paired(spark, folder, work, partitions)
    run_to_end(jobs.log_rises(spark, work, key, label))
    return jobs.leader(_report(spark, work, name))


def stream_top_type(spark: SparkSession, folder: str, work: str | None = None, partitions: int = 1) -> DataFrame:
    """Live high-water-mark leader among sock types."""
    return _leader(spark, folder, "top_type", "item_type", "item_type", work, partitions).select(
        F.col("key").alias("item_type"), F.col("peak").alias("profit"))


def stream_top_supplier(spark: SparkSession, folder: str, work: str | None = None, partitions: int = 1) -> DataFrame:
    """Live high-water-mark leader among supplier ids."""
    return _leader(spark, folder, "top_supplier", "supplier_id", "supplier_name", work, partitions).select(
        F.col("key").cast("bigint").alias("supplier_id"), F.col("label").alias("supplier_name"), F.col("peak").alias("profit"))


def stream_serving_upsert(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The serving table kept current from the sale stream, after the input is drained."""
    latest = _report(spark, _ingested(spark, folder, work, "sale"), "serving")
    return merge_serving(read_table(spark, folder, "serving_orders"), latest).select(*SERVING_COLUMNS)


def order_reports_stream(spark: SparkSession, folder: str, work: str | None = None, partitions: int = 1) -> DataFrame:
    """Run every live report over the record streams; return the messages of the aggregate reports."""
    work = work or new_work_dir(spark, "reports")
    app.drain_reports(spark, stream_table(spark, folder, SALES), stream_table(spark, folder, PURCHASES), work, partitions)
    return app.published(spark, work, list(app.STATE_MESSAGES))
