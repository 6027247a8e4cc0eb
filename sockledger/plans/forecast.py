"""Forecast of each item's hourly sales a day ahead.

Sales follow the time of day, and single large orders say little about the next day.
So the pace of the shop (orders an hour, by hour of the day) is learned over all items,
and of each item only the median of its units relative to that pace, hours without a
sale included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sockledger.functions.time import floor_div
from sockledger.plans.common import SALES, distinct_orders
from sockledger.session import new_work_dir

DAY = 24


def hourly_units(sales: DataFrame) -> DataFrame:
    """Units and orders per item and ``hour``, numbered since 1970 in UTC."""
    return sales.groupBy("item_id", floor_div(F.unix_seconds("ts"), 3600).alias("hour")).agg(
        F.sum("qty").alias("units"), F.count("*").alias("orders"))


def expected_units(hourly: DataFrame, start: int) -> DataFrame:
    """Units expected of every item sold before hour ``start``, for each of the 24 hours from then on.

    Only sales before ``start`` count.  Nothing is expected at an hour of the day that
    the history has not seen.
    """
    history = hourly.where(F.col("hour") < start)
    first = history.agg(F.min("hour")).first()[0]
    first = start if first is None else first
    of_day = (F.col("hour") % DAY).alias("of_day")
    per_hour = history.groupBy("hour").agg(F.sum("orders").alias("orders"))
    pace = (hourly.sparkSession.range(first, start).withColumnRenamed("id", "hour").join(per_hour, "hour", "left")
            .groupBy(of_day).agg(F.avg(F.coalesce("orders", F.lit(0))).alias("pace")))

    sold = history.select("item_id", "units", of_day).join(pace, "of_day").select(
        "item_id", (F.col("units") / F.col("pace")).alias("level"), F.lit(1).cast("bigint").alias("hours"))
    unsold = history.groupBy("item_id").agg((F.lit(start - first) - F.count("*")).alias("hours")).select(
        "item_id", F.lit(0.0).alias("level"), "hours").where("hours > 0")
    level = sold.unionByName(unsold).groupBy("item_id").agg(F.percentile("level", 0.5, F.col("hours")).alias("level"))
    ahead = level.select("*", F.explode(F.sequence(F.lit(start), F.lit(start + DAY - 1))).alias("hour")).select("*", of_day)
    forecast = F.greatest(F.col("level") * F.coalesce("pace", F.lit(0.0)), F.lit(0.0))
    return ahead.join(pace, "of_day", "left").select("item_id", F.col("hour").cast("bigint").alias("hour"), forecast.alias("forecast"))


def _hour_start() -> Column:
    return F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start")


def write_forecast(hourly: DataFrame, after: int, path: str) -> None:
    """Learn from all sales and write what the 24 hours following hour ``after`` should bring."""
    expected_units(hourly, after + 1).select("item_id", _hour_start(), "forecast").write.parquet(path)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the last day of sales from those before it, beside what was sold; write the next day's forecast."""
    work = new_work_dir(spark, "forecast")
    hourly_units(distinct_orders(spark, folder, SALES, ["ts", "item_id", "qty"])).write.parquet(f"{work}/hourly_units")
    hourly = spark.read.parquet(f"{work}/hourly_units")
    last = hourly.agg(F.max("hour")).first()[0] or 0
    write_forecast(hourly, last, f"{work}/next_day")
    return expected_units(hourly, last - DAY + 1).join(hourly, ["item_id", "hour"], "left").select(
        "item_id", _hour_start(), F.coalesce("units", F.lit(0).cast("bigint")).alias("units"), "forecast")
