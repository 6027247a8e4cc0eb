"""Clock-hour reports and the no-grace lateness rule.

Hours are half-open UTC clock hours.  In batch every row counts in its own
hour; the live reports instead drop a row once its hour has closed, meaning some
earlier record of the same stream partition already carried a timestamp at or
past the end of that hour.  :func:`flag_late` applies that rule exactly in batch
with a running maximum per stream partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sockledger.functions.time import HOUR
from sockledger.operators.prefix import Ranges, running
from sockledger.schemas import MONEY


def hourly_sum(df: DataFrame, amount: Column, name: str, count_name: str,
               ts: str = "ts") -> DataFrame:
    """Sum of ``amount`` and row count per clock hour; empty hours give no row."""
    return (df.groupBy(F.window(ts, HOUR).alias("_w"))
            .agg(F.sum(amount).cast(MONEY).alias(name), F.count(F.lit(1)).alias(count_name))
            .select(F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), name, count_name))


def flag_late(orders: DataFrame, offset_bounds: Ranges) -> DataFrame:
    """Orders plus ``window_start``, ``window_end``, ``stream_ts`` and ``late``.

    ``stream_ts`` is the greatest timestamp among earlier records (lower offset)
    of the same partition; a record is late when it is at or past the end of the
    record's hour.  ``offset_bounds`` split the offsets into balanced ranges (see
    ``operators.prefix.range_bounds``).  Re-delivered copies count once.
    """
    window = F.window("ts", HOUR)
    flagged = running(
        orders, order=["offset"], bucket_key=F.col("offset"), bounds=offset_bounds,
        maxes={"stream_ts": "ts"}, by=["partition"], exclusive=True,
    )
    return (flagged
            .withColumn("window_start", window.start)
            .withColumn("window_end", window.end)
            .withColumn("late", F.coalesce(F.col("stream_ts") >= F.col("window_end"),
                                           F.lit(False))))
