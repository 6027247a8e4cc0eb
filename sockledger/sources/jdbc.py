"""Relational catalog and serving-table connectors over JDBC.

The catalog lives in a relational database.  :func:`jdbc_snapshot` reads a table
or the result of a query in full (the periodic snapshot of the catalog feed),
split into parallel range reads when a numeric partition column is given.
:func:`jdbc_upsert` merges a batch into a table keyed by one column: the batch
is reduced by the caller to one row per key, written to a staging table with
Spark's JDBC writer (overwrite, so a replayed batch is harmless) and merged by
one ``INSERT ... ON CONFLICT`` statement, which PostgreSQL runs as an upsert.

Credentials come from the caller through ``properties``.  The JDBC driver jar
must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_snapshot(spark: SparkSession, url: str, table: str | None = None,
                  query: str | None = None, properties: dict[str, str] | None = None,
                  partition_column: str | None = None, lower_bound: int | None = None,
                  upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a table (or a query's result) in full, optionally as parallel ranges."""
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url)
    reader = reader.option("dbtable", table) if table else reader.option("query", query)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


#: Column types of tables created for an upsert, by Spark type.
COLUMN_TYPES = {"string": "text", "double": "double precision", "bigint": "bigint", "int": "integer", "timestamp": "timestamp"}


def create_statement(table: str, columns: list[tuple[str, str]], key: str) -> str:
    """``CREATE TABLE IF NOT EXISTS`` with ``columns`` (name, type) and a primary key."""
    fields = ", ".join(f"{name} {kind}" for name, kind in columns)
    return f"CREATE TABLE IF NOT EXISTS {table} ({fields}, PRIMARY KEY ({key}))"


def upsert_statement(table: str, staging: str, columns: list[str], key: str) -> str:
    """``INSERT ... ON CONFLICT (key) DO UPDATE`` from the staging table."""
    cols = ", ".join(columns)
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in columns if c != key)
    return (f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} "
            f"ON CONFLICT ({key}) DO UPDATE SET {updates}")


def jdbc_upsert(spark: SparkSession, batch: DataFrame, url: str, table: str,
                properties: dict[str, str], key: str = "id") -> None:
    """Merge ``batch`` (one row per ``key``) into ``table`` through a staging table.

    The table is created if it does not exist.
    """
    staging = f"{table}_staging"
    batch.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", staging) \
        .options(**properties).save()
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        if k in ("user", "password"):
            props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(create_statement(table, [(c, COLUMN_TYPES.get(t, t)) for c, t in batch.dtypes], key))
        stmt.executeUpdate(upsert_statement(table, staging, batch.columns, key))
        stmt.close()
    finally:
        conn.close()
