"""Where streaming jobs keep their results.

Rows that never change, such as orders and pairs, go through Spark's own file sink,
which lists what belongs to it, so that every row is there once.

Values that are updated go to a log: Parquet partitioned by the micro-batch that
brought them.  A micro-batch that runs again after a failure brings the same rows
again, so reading a log as distinct rows gives each once, and the newest row of a key
is its current value.  Nothing is rewritten, and readers never lose a file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sockledger.operators.prefix import dealt

BATCH = "batch"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None) -> StreamingQuery:
    """Start a query: ``trigger=None`` drains what is available now and stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**({"processingTime": trigger} if trigger else {"availableNow": True})).start()


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait until queries that drain their input have done so."""
    for query in queries:
        query.awaitTermination()


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep the state of queries started from now on in RocksDB, which large and custom state needs."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def made(spark: SparkSession, path: str) -> str:
    """``path``, as a folder that is there, so that readers can start before writers."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def rows_in(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that Spark's file sink has written to ``path``."""
    return spark.read.schema(schema).parquet(made(spark, path))


def follow(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The same rows as a stream."""
    return spark.readStream.schema(schema).parquet(made(spark, path))


def keep(rows: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append a stream's rows to ``path``, each once."""
    made(rows.sparkSession, path)
    return start(rows.writeStream.format("parquet").option("path", path), checkpoint, trigger)


def log_rows(rows: DataFrame, path: str, batch: int) -> None:
    """Add the rows that micro-batch ``batch`` brings, all different, to a log."""
    rows.withColumn(BATCH, F.lit(batch).cast("bigint")).write.mode("append").partitionBy(BATCH).parquet(path)


def _logged(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])


def follow_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A log's rows and their ``batch`` as a stream; they come again where their micro-batch ran again."""
    return follow(spark, path, _logged(schema))


def log_of(spark: SparkSession, path: str, schema: T.StructType, batch: int | None = None) -> DataFrame:
    """Every row of a log once, with its ``batch``; or what one micro-batch brought."""
    rows = spark.read.schema(_logged(schema)).parquet(made(spark, path))
    return (rows if batch is None else rows.where(F.col(BATCH) == batch)).distinct()


def newest(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key that its latest micro-batch brought."""
    row = F.max_by(F.struct(*log.columns), BATCH).alias("row")
    return log.groupBy(*keys).agg(row).where("row IS NOT NULL").select("row.*")


def held(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], before: int | None = None) -> DataFrame:
    """The newest row of each key in a large log, in as many tasks as it needs; or what it was ``before`` a batch."""
    rows = spark.read.schema(_logged(schema)).parquet(made(spark, path))
    rows = rows if before is None else rows.where(F.col(BATCH) < before)
    return newest(dealt(rows, rows.count(), *keys), keys).drop(BATCH)


def log_changes(rows: DataFrame, path: str, keys: list[str], batch: int, count: int = 0) -> None:
    """Log the rows, one per key, that differ from what the log held before ``batch``.

    So loading the same rows again, as the same batch or as a later one, changes nothing.
    ``count`` is about how many rows there are: name it where they may be many.
    """
    whole = lambda df: dealt(df.select("*", F.struct(*rows.columns).alias("_row")), count, "_row")
    earlier = held(rows.sparkSession, path, rows.schema, keys, batch)
    log_rows(whole(rows).distinct().join(whole(earlier), "_row", "left_anti").drop("_row"), path, batch)


def log_updates(rows: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                then: Callable[[int], None] | None = None) -> StreamingQuery:
    """Log the values that a streaming aggregate updates; ``then(batch)`` runs when they are there."""
    made(rows.sparkSession, path)

    def write(updates: DataFrame, batch: int) -> None:
        log_rows(updates, path, batch)
        if then is not None:
            then(batch)

    return start(rows.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)
