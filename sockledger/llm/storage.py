"""Reliable intermediate tables, kept in the shared folder the cluster names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sockledger.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the written table.

    The result has no lineage left to recompute, and it survives the loss of
    any executor.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
