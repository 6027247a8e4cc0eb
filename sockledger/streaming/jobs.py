"""The live reports, each a streaming aggregate over stored orders or pairs.

Nothing is late in what is stored, so running totals need no watermark and Spark
keeps them in its state store.  Two things do let go of the past: the pair join
drops orders that can no longer match, and an hour closes to sales and purchases
once all partitions of their stream have passed it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import localcontext

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from sockledger.operators.hourly import hourly_sum
from sockledger.operators.matching import DEFAULT_WITHIN_SECONDS, PROFIT_COLUMNS, pair_profit
from sockledger.operators.prefix import bucket_count, range_bounds, running
from sockledger.operators.serving import serving_updates
from sockledger.schemas import MONEY, ORDERS, PAIR_ORDER, PAIRS
from sockledger.streaming.ingest import with_low_water
from sockledger.streaming.packs import match_packs, purchase_packs, sale_packs
from sockledger.streaming.sinks import BATCH, follow, follow_log, keep, keep_state_on_disk, log_of, log_rows, log_updates, made, newest, start


def _amount() -> Column:
    return (F.col("price") * F.col("qty")).cast(MONEY)


def _sum(amount: Column, name: str) -> Column:
    return F.sum(amount).cast(MONEY).alias(name)


def pair_orders(spark: SparkSession, work: str, trigger: str | None = None,
                within_seconds: int = DEFAULT_WITHIN_SECONDS) -> StreamingQuery:
    """Store every sale and purchase of one item within ``within_seconds`` in ``<work>/pairs``, once.

    An order waits until every partition of both streams is too far ahead to bring it
    a counterpart.  One that is itself more than ``within_seconds`` behind its own
    partition may come too late for its pairs.
    """
    keep_state_on_disk(spark)
    # A counterpart may be ``within_seconds`` older than an order that is itself as much behind its partition.
    sales, purchases = (
        with_low_water(spark, f"{work}/{stream}", f"{2 * within_seconds + 1} seconds", lambda orders: packs(orders, within_seconds), "share")
        for stream, packs in (("sale", sale_packs), ("purchase", purchase_packs)))
    found = pair_profit(match_packs(sales, purchases, within_seconds))
    return keep(found.select(*PROFIT_COLUMNS, "supplier_id"), f"{work}/pairs", f"{work}/checkpoints/pairs", trigger)


def _orders(spark: SparkSession, work: str, stream: str) -> DataFrame:
    return follow(spark, f"{work}/{stream}/orders", ORDERS)


def totals(spark: SparkSession, work: str) -> DataFrame:
    """Total amount and number of orders per stream."""
    named = lambda stream: _orders(spark, work, stream).select(F.lit(stream).alias("stream"), _amount().alias("amount"))
    return named("sale").unionByName(named("purchase")).groupBy("stream").agg(
        _sum(F.col("amount"), "amount"), F.count("*").alias("orders"))


def hourly(spark: SparkSession, work: str, stream: str, name: str) -> DataFrame:
    """Amount ``name`` and order count per clock hour, without orders that come once the hour is over."""
    return hourly_sum(with_low_water(spark, f"{work}/{stream}"), _amount(), name, "orders")


def unit_costs(spark: SparkSession, work: str, *by: str) -> DataFrame:
    """Spend and units bought, per ``by`` or overall."""
    return _orders(spark, work, "purchase").groupBy(*by).agg(_sum(_amount(), "spend"), F.sum(F.col("qty").cast("bigint")).alias("units"))


def profits(spark: SparkSession, work: str, by: str | None = None) -> DataFrame:
    """Profit and number of pairs: overall, per clock ``hour``, or per ``supplier`` with its latest name."""
    pairs, values = follow(spark, f"{work}/pairs", PAIRS), [_sum(F.col("profit"), "profit"), F.count("*").alias("pairs")]
    if by == "hour":
        return hourly_sum(pairs, F.col("profit"), "profit", "pairs")
    if by == "supplier":
        return pairs.groupBy("supplier_id").agg(F.max_by("supplier_name", F.struct(*PAIR_ORDER)).alias("supplier_name"), *values)
    return pairs.groupBy().agg(*values)


def latest_sales(spark: SparkSession, work: str) -> DataFrame:
    """The latest sale of every item, as a row of the serving table."""
    return serving_updates(_orders(spark, work, "sale"))


#: How far a key's profit moved in a micro-batch: its sum, and the highest value on
#: the way, with the pair that reached it.  ``since`` holds the micro-batch and the
#: pair's place in pair order, negated, so that the greatest is the earliest.
RISES = "key string, total decimal(38,2), peak decimal(38,2), since array<bigint>, label string"


def log_rises(spark: SparkSession, work: str, key: str, label: str, trigger: str | None = None) -> StreamingQuery:
    """Log per ``key`` how far the profit of stored pairs rose in each micro-batch.

    A key may have a large part of all pairs, so its running values are computed in
    parallel ranges and only their summary goes on to the key's state.
    """
    path = made(spark, f"{work}/rises-{key}")

    def summarise(pairs: DataFrame, batch: int) -> None:
        time = F.unix_micros("ts")
        rows = pairs.select(*PAIR_ORDER, F.col(key).cast("string").alias("key"), F.col(label).alias("label"), "profit")
        bounds = range_bounds(rows, time, bucket_count(rows.sparkSession))
        ran = running(rows, order=PAIR_ORDER, bucket_key=time, bounds=bounds, sums={"value": "profit"}, by=["key"])
        since = F.array(F.lit(-batch).cast("bigint"), *[-(time if c == "ts" else F.col(c)).cast("bigint") for c in PAIR_ORDER])
        top = F.max(F.struct(F.col("value").cast(MONEY).alias("peak"), since.alias("since"), "label")).alias("top")
        log_rows(ran.groupBy("key").agg(_sum(F.col("profit"), "total"), top).select("key", "total", "top.*"), path, batch)

    return start(follow(spark, f"{work}/pairs", PAIRS).writeStream.foreachBatch(summarise), f"{work}/checkpoints/rises-{key}", trigger)


class Peaks(StatefulProcessor):
    """Keeps a key's profit and the highest value it ever had, from the rises of its micro-batches."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("peak", f"{RISES.partition(', ')[2]}, last bigint")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        total, peak, since, label, last = self.state.get() or (0, None, None, None, -1)
        with localcontext(prec=76):
            for rise in sorted(rows, key=lambda row: row[BATCH]):
                if rise[BATCH] <= last:
                    continue  # a micro-batch that ran again
                if peak is None or total + rise["peak"] > peak:
                    peak, since, label = total + rise["peak"], list(rise["since"]), rise["label"]
                total, last = total + rise["total"], rise[BATCH]
        self.state.update((total, peak, since, label, last))
        yield Row(key=key[0], total=total, peak=peak, since=since, label=label)

    def close(self) -> None:
        pass


def peaks(spark: SparkSession, work: str, key: str) -> DataFrame:
    """Profit per ``key`` and the highest value it ever had, from the logged rises."""
    keep_state_on_disk(spark)
    rises = follow_log(spark, f"{work}/rises-{key}", _schema(RISES))
    return rises.groupBy("key").transformWithState(Peaks(), _schema(RISES), "update", "none")


def _schema(text: str) -> T.StructType:
    return T._parse_datatype_string(text)


def leader(state: DataFrame) -> DataFrame:
    """The key that first reached the highest value above 0, as its row of ``peaks``."""
    return state.where("peak > 0").orderBy(F.desc("peak"), F.desc("since")).limit(1)


#: Every report's updates and keys.
REPORTS: dict[str, tuple[Callable[[SparkSession, str], DataFrame], list[str]]] = {
    "totals": (totals, ["stream"]),
    "hourly_revenue": (lambda spark, work: hourly(spark, work, "sale", "revenue"), ["window_start"]),
    "hourly_expenses": (lambda spark, work: hourly(spark, work, "purchase", "expense"), ["window_start"]),
    "avg_cost_by_type": (lambda spark, work: unit_costs(spark, work, "item_type"), ["item_type"]),
    "avg_cost": (unit_costs, []),
    "total_profit": (profits, []),
    "hourly_profit": (lambda spark, work: profits(spark, work, "hour"), ["window_start"]),
    "profit_by_supplier": (lambda spark, work: profits(spark, work, "supplier"), ["supplier_id"]),
    "top_type": (lambda spark, work: peaks(spark, work, "item_type"), ["key"]),
    "top_supplier": (lambda spark, work: peaks(spark, work, "supplier_id"), ["key"]),
    "serving": (latest_sales, ["id"]),
}


def run_report(spark: SparkSession, work: str, name: str, trigger: str | None = None,
               then: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Log a report's updates in ``<work>/reports/<name>``; ``then(updates, batch)`` may pass them on.

    After a failure ``then`` may get the same micro-batch again.
    """
    keep_state_on_disk(spark)
    rows, path = REPORTS[name][0](spark, work), f"{work}/reports/{name}"
    pass_on = None if then is None else lambda batch: then(log_of(spark, path, rows.schema, batch), batch)
    return log_updates(rows, path, f"{work}/checkpoints/{name}", trigger, pass_on)


def report(spark: SparkSession, work: str, name: str) -> DataFrame:
    """A report's current values."""
    updates, keys = REPORTS[name]
    return newest(log_of(spark, f"{work}/reports/{name}", updates(spark, work).schema), keys).drop(BATCH)
