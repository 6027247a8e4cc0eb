"""Land a record stream: each record once, as a typed order or as a reject.

A stream partition numbers its records by offset.  What has landed is one bit per
offset, in Spark's state store, in blocks of ``BLOCK`` offsets.  So a re-delivery of
any age is recognised, and gaps between offsets cost no more than their bits.  Records
travel to that state and back in packs, as Spark hands rows to it one by one.

``low_water`` follows the stored orders and marks how far every partition has come.
Jobs that close hours or let go of waiting orders take their watermark from these
marks, so a partition that is behind the others loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from sockledger.functions.text import is_valid_record
from sockledger.operators.records import rejects_landed, typed_orders
from sockledger.schemas import MARKS, ORDERS
from sockledger.streaming.packs import together
from sockledger.streaming.sinks import follow, follow_log, keep, keep_state_on_disk, log_rows, made, start

#: Offsets whose bits are kept together, as a power of two.
BLOCK_BITS = 15
BLOCK = 1 << BLOCK_BITS


class LandedOffsets(StatefulProcessor):
    """Passes on records whose offsets are new in their block."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.landed = handle.getValueState("landed", "bits binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        held = self.landed.get()
        bits = np.frombuffer(held[0], np.uint8).copy() if held else np.zeros(BLOCK // 8, np.uint8)
        for batch in rows:
            place = batch["offset"].to_numpy() % BLOCK
            byte, bit = place >> 3, (1 << (place & 7)).astype(np.uint8)
            new = (bits[byte] & bit == 0) & ~batch["offset"].duplicated().to_numpy()
            np.bitwise_or.at(bits, byte, bit)
            yield batch[new]
        self.landed.update((bits.tobytes(),))

    def close(self) -> None:
        pass


def _pack(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, records.schema) as stream:
        stream.write(records)
    return sink.getvalue().to_pybytes()


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of one partition and block that are read together as one row."""
    for records in together(batches):
        records = records.sort_by([("partition", "ascending"), ("block", "ascending")])
        partition, block = (records[name].to_numpy() for name in ("partition", "block"))
        starts = np.flatnonzero(np.append(True, (np.diff(partition) != 0) | (np.diff(block) != 0)))
        rows = records.select(["partition", "offset", "micros", "value"])
        packs = [_pack(rows.slice(start, end - start)) for start, end in zip(starts, [*starts[1:], len(rows)])]
        yield pa.RecordBatch.from_arrays([pa.array(partition[starts]), pa.array(block[starts]), pa.array(packs, pa.binary())],
                                         names=["partition", "block", "records"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pack in batch["records"]:
            yield from pa.ipc.open_stream(pack.as_buffer())


class LandedPacks(LandedOffsets):
    """The same for records in packs."""

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        packs = [pa.ipc.open_stream(pack).read_all() for batch in rows for pack in batch["records"]]
        offsets = (pack.select(["offset"]).to_pandas() for pack in packs)
        # the offsets come first, so that their end is reached and the state written
        for new, pack in zip(super().handleInputRows(key, offsets, timerValues), packs):
            yield pd.DataFrame({"records": [_pack(pack.take(pa.array(new.index)))]})


def landed_once(records: DataFrame) -> DataFrame:
    """A stream's records, without those whose partition and offset have come before."""
    keyed = records.select("partition", "offset", F.unix_micros("ts").alias("micros"), "value",
                           F.shiftright("offset", BLOCK_BITS).alias("block"))
    packs = keyed.mapInArrow(_packed, "partition int, block bigint, records binary")
    new = packs.groupBy("partition", "block").transformWithStateInPandas(LandedPacks(), "records binary", "append", "none")
    return new.mapInArrow(_unpacked, "partition int, offset bigint, micros bigint, value string").select(
        "partition", "offset", F.timestamp_micros("micros").alias("ts"), "value")


def ingest(spark: SparkSession, raw: DataFrame, stream: str, work: str, trigger: str | None = None) -> list[StreamingQuery]:
    """Keep ``<work>/orders`` and ``<work>/rejects`` up to date with a record stream.

    Every distinct record ends in exactly one of the two, also across restarts.
    """
    keep_state_on_disk(spark)
    valid = is_valid_record(F.col("value"))
    return [keep(typed_orders(landed_once(raw.where(valid))), f"{work}/orders", f"{work}/checkpoints/orders", trigger),
            keep(rejects_landed(landed_once(raw.where(~valid)), stream), f"{work}/rejects", f"{work}/checkpoints/rejects", trigger)]


def low_water(spark: SparkSession, work: str, partitions: int = 1, trigger: str | None = None) -> StreamingQuery:
    """Mark in ``<work>/marks`` the time that all partitions of the stored orders have reached.

    A partition has reached the latest time among its orders.  There is no mark until
    ``partitions`` of them have orders: set it to the number the stream has, so that
    one which starts late loses nothing.
    """
    reached = follow(spark, f"{work}/orders", ORDERS).groupBy("partition").agg(F.max("ts").alias("ts"))
    path = made(spark, f"{work}/marks")

    def mark(latest: DataFrame, batch: int) -> None:
        low = latest.agg(F.min("ts").alias("ts"), F.count("*").alias("heard")).where(F.col("heard") >= partitions)
        log_rows(low.select(*[F.col("ts") if f.name == "ts" else F.lit(-1).cast(f.dataType).alias(f.name) for f in MARKS]), path, batch)

    return start(reached.writeStream.outputMode("complete").foreachBatch(mark), f"{work}/checkpoints/marks", trigger)


def with_low_water(spark: SparkSession, work: str, delay: str = "0 seconds",
                   change: Callable[[DataFrame], DataFrame] = lambda orders: orders, number: str = "offset") -> DataFrame:
    """The stored orders as a stream whose watermark is ``delay`` behind the low-water mark.

    ``change`` may reshape the orders before; their time stays in ``ts``, and ``number``
    names a column that is neither null nor negative.

    Spark takes the least watermark of a query's inputs.  The marks are an input of
    their own here, and the first one: a trigger lists them before the orders, so it
    never meets a mark without the orders that led to it.
    """
    orders, marks = change(follow(spark, f"{work}/orders", ORDERS)), follow_log(spark, f"{work}/marks", MARKS)
    # Read from the marks, -1 is no constant by which Spark could tell that nothing of them is wanted.
    value = lambda name: F.col("offset" if name == number else name) if name in (number, *MARKS.names) else F.lit(None)
    marks = marks.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in orders.schema])
    both = marks.withWatermark("ts", delay).unionByName(orders.withWatermark("ts", delay))
    # The condition names ts so that it stays behind the watermark, which has to see the marks.
    return both.where(F.when(F.col("ts").isNotNull(), F.col(number) >= 0))
