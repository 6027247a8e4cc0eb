"""The catalog feed: the whole joined catalog republished on a fixed interval.

Every snapshot re-reads the socks and suppliers (for example with
``sources.jdbc.jdbc_snapshot``), joins them and publishes one JSON envelope per
sock to each feed topic.  The schedule is a streaming query over Spark's
``rate`` source, one tick per trigger, whose ``foreachBatch`` publishes a
snapshot; its checkpoint numbers the snapshots.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sockledger.operators.catalog import FEED_TOPICS, catalog_envelopes, catalog_join
from sockledger.schemas import FEED_ENVELOPES
from sockledger.sources.streams import send
from sockledger.streaming.sinks import log_of, log_rows

Reader = Callable[[], DataFrame]


def snapshot_messages(socks: DataFrame, suppliers: DataFrame,
                      topics: list[str] | None = None) -> DataFrame:
    """One envelope per catalog sock for each topic: topic, key (sock id), value."""
    envelopes = catalog_envelopes(catalog_join(socks, suppliers, exact_price=False))
    out = None
    for topic in topics or FEED_TOPICS:
        part = envelopes.select(F.lit(topic).alias("topic"),
                                F.col("id").cast("string").alias("key"), "value")
        out = part if out is None else out.unionByName(part)
    return out


def publish_snapshot(socks: DataFrame, suppliers: DataFrame, path: str, snapshot: int,
                     servers: str | None = None) -> None:
    """Publish one snapshot to both topics: into the log at ``path``, and to Kafka if given.

    Publishing a snapshot again changes nothing in the log.
    """
    messages = snapshot_messages(socks, suppliers)
    log_rows(messages, path, snapshot)
    if servers:
        send(messages, servers)


def published_feed(spark: SparkSession, path: str) -> DataFrame:
    """Every published message: topic, key, value and the snapshot (``batch``) it is from."""
    return log_of(spark, path, FEED_ENVELOPES)


def catalog_feed_stream(spark: SparkSession, socks: Reader, suppliers: Reader, path: str,
                        checkpoint: str, interval: str = "5 seconds",
                        servers: str | None = None) -> StreamingQuery:
    """Republish the joined catalog every ``interval`` until the query is stopped."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", "1").load()

    def publish(_: DataFrame, epoch_id: int) -> None:
        publish_snapshot(socks(), suppliers(), path, epoch_id, servers)

    return (ticks.writeStream.foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())
