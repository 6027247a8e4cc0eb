"""Running (prefix) sums and maxima over an ordered table, computed in parallel.

A running total over all rows, or over a few keys, is a window with no or
almost no partitioning: Spark would sort the whole table in one task.  Here the
rows are first cut into contiguous ranges of the ordering column ("buckets")
whose boundaries are approximate quantiles, so every bucket holds about the same
number of rows.  Each bucket computes its own running values with an ordinary
window, the small table of per-bucket totals gets a running value of its own,
and each row adds the totals of all earlier buckets of its key.  Sums and maxima
combine this way because they are associative.

Only one full shuffle happens (hash on key plus bucket).  The rows are made
distinct right after it: that drops re-delivered copies (they share the bucket
and the key, so they meet in one task) and, because a distinct needs every
column, it keeps Catalyst from pruning the running-value branch and the
bucket-total branch differently, so both read the same shuffle and the input
(for example a join) is computed once.  Pass only the columns the result needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sockledger.functions.time import floor_div
from sockledger.session import shuffle_partitions

#: Quantile ranges of every layout; buckets are equal slices of them.  The search
#: for a range is compiled code, so their number stays small.
RANGES = 32
#: Rows that a task gets at most on average: larger tables are dealt to more tasks
#: than the session's shuffle parallelism.
TASK_ROWS = 250_000


@dataclass(frozen=True)
class Ranges:
    """Bucket layout of an integer key: quantile cut points, each range split evenly.

    ``cuts`` holds the approximate minimum, the inner quantiles and the
    approximate maximum of the key.  A key falls in the range between two
    consecutive cuts (found by binary search) and then in one of ``per_range``
    equal-width slices of it, so the number of buckets can follow the data
    (thousands of buckets for a large table) while the search stays small.
    ``rows`` is the number of rows that the layout was made for.
    """

    cuts: tuple[int, ...]
    per_range: int = 1
    rows: int = 0

    @property
    def count(self) -> int:
        return max(1, len(self.cuts) - 1) * self.per_range


@dataclass(frozen=True)
class Steps:
    """Buckets of equal ``width``, for a key of which only so many rows can lie within one.

    ``rows`` is the number of rows to lay out.
    """

    width: int
    rows: int = 0


def bucket_count(spark: SparkSession) -> int:
    """Twice the shuffle parallelism, so that every task gets work."""
    return max(2, 2 * shuffle_partitions(spark))


def dealt(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """Shuffle ``df`` by columns, into more tasks than usual where its number of ``rows`` needs them.

    A fixed number of tasks also keeps Spark from merging them by their compressed size.
    """
    tasks = [max(shuffle_partitions(df.sparkSession), -(-rows // TASK_ROWS))] if rows > TASK_ROWS else []
    return df.repartition(*tasks, *by)


def range_bounds(sample_of: DataFrame, key: Column, buckets: int) -> Ranges:
    """A layout of about ``buckets`` balanced buckets for the values of an integer key.

    There are more of them for a table that needs more tasks.  Approximate quantiles
    are computed by a distributed aggregation and ``RANGES + 1`` numbers reach the
    driver.  Any layout gives correct results; a good one only balances the work.
    """
    probs = [i / RANGES for i in range(0, RANGES + 1)]
    values, rows = sample_of.select(key.cast("long").alias("_k")).agg(
        F.percentile_approx("_k", probs, 4 * RANGES), F.count("_k")).first()
    cuts = tuple(sorted(set(values or ())))
    per_range = max(1, -(-max(buckets, 2 * rows // TASK_ROWS) // max(1, len(cuts) - 1)))
    return Ranges(cuts, per_range, rows)


def bucket_of(key: Column, ranges: Ranges) -> Column:
    """Bucket number of ``key``; non-decreasing in ``key``.

    The range is the number of inner cuts ``<= key``, a binary search written as
    nested CASEs; the slice within it is a ``width_bucket`` between the range's
    cuts, clamped so that keys beyond the sampled minimum or maximum stay in the
    first or last slice.
    """
    inner = list(ranges.cuts[1:-1])

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(key >= F.lit(inner[mid - 1]), search(mid, hi)).otherwise(search(lo, mid - 1))

    coarse = search(0, len(inner))
    if len(ranges.cuts) < 2:
        return coarse.cast("int")
    cuts = F.array(*[F.lit(c).cast("long") for c in ranges.cuts])
    low = F.element_at(cuts, coarse + 1)
    high = F.element_at(cuts, coarse + 2)
    n = ranges.per_range
    fine = F.coalesce(F.width_bucket(key, low, high, F.lit(n)), F.lit(1))
    fine = F.least(F.greatest(fine, F.lit(1)), F.lit(n))
    return (coarse * n + fine - 1).cast("int")


def _window(by: list[str], order: list[str | Column], end) -> Window:
    spec = Window.partitionBy(*by) if by else Window.partitionBy()
    return spec.orderBy(*order).rowsBetween(Window.unboundedPreceding, end)


def running(df: DataFrame, order: list[str], bucket_key: Column, bounds: Ranges | Steps,
            sums: dict[str, str] | None = None, maxes: dict[str, str] | None = None,
            by: list[str] | None = None, exclusive: bool = False) -> DataFrame:
    """Add running sums and maxima in ``order`` within each ``by`` group.

    ``bucket_key`` is an integer column that is non-decreasing in ``order``
    (for example the timestamp in microseconds when ``order`` starts with it);
    ``bounds`` is the bucket layout, as a rule from :func:`range_bounds`.  With ``exclusive`` each row sees
    only the rows before it (null when there are none); otherwise itself too.
    Whole-row copies are counted once.
    """
    sums = sums or {}
    maxes = maxes or {}
    by = list(by or [])
    frame_end = -1 if exclusive else Window.currentRow

    # One segment per (key, bucket), held in a single never-null struct column:
    # the shuffle, both windows and the final equi-join all use it, so the join
    # reuses the shuffle's partitioning and infers no not-null filter that would
    # make the two branches differ.
    bucket = (floor_div(bucket_key, bounds.width) if isinstance(bounds, Steps) else bucket_of(bucket_key, bounds)).alias("_bucket")
    data = dealt(df.withColumn("_seg", F.struct(*[F.col(c) for c in by], bucket)), bounds.rows, "_seg").distinct()

    within_w = _window(["_seg"], order, frame_end)
    within = data.select(
        "*",
        *[F.sum(c).over(within_w).alias(f"_w_{n}") for n, c in sums.items()],
        *[F.max(c).over(within_w).alias(f"_w_{n}") for n, c in maxes.items()],
    )
    totals = data.groupBy("_seg").agg(
        F.count(F.lit(1)).alias("_t_rows"),
        *[F.sum(c).alias(f"_t_{n}") for n, c in sums.items()],
        *[F.max(c).alias(f"_t_{n}") for n, c in maxes.items()],
    )
    # Where most keys have few rows, there are almost as many segments as rows.
    keys = [f"_key_{c}" for c in by]
    if by:
        totals = dealt(totals.select("*", *[F.col(f"_seg.{c}").alias(k) for c, k in zip(by, keys)]), bounds.rows, *keys)
    before_w = _window(keys, ["_seg._bucket"], -1)
    offsets = totals.select(
        "_seg",
        F.sum("_t_rows").over(before_w).alias("_o_rows"),
        *[F.sum(f"_t_{n}").over(before_w).alias(f"_o_{n}") for n in sums],
        *[F.max(f"_t_{n}").over(before_w).alias(f"_o_{n}") for n in maxes],
    )
    # Rows in earlier buckets are never negative, so this filter keeps every row.
    # It keeps the row count alive: with only maxima to compute, the optimizer
    # would otherwise drop the distinct from the totals branch (a maximum does not
    # care about copies) and shuffle a second, narrower copy of the input instead
    # of reusing the one shuffle.
    joined = (within.join(offsets, "_seg", "left")
              .where(F.coalesce(F.col("_o_rows"), F.lit(0)) >= 0))
    outputs = {}
    for n in sums:
        kind = joined.schema[f"_w_{n}"].dataType
        w, o = F.col(f"_w_{n}"), F.col(f"_o_{n}")
        total = F.coalesce(w, F.lit(0)) + F.coalesce(o, F.lit(0))
        outputs[n] = F.when(w.isNotNull() | o.isNotNull(), total.cast(kind))
    for n in maxes:
        outputs[n] = F.greatest(F.col(f"_w_{n}"), F.col(f"_o_{n}"))
    return joined.select(*df.columns, *[v.alias(n) for n, v in outputs.items()])


def as_of(events: DataFrame, history: DataFrame, by: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Add to each event the ``values`` of the latest ``history`` row of its key, at its time or before.

    Both tables have the key columns ``by`` and ``order``, which starts with a timestamp
    and tells rows of equal times apart.  The two are merged and cut into ranges of
    time, and each range hands its last values on to the next, so neither a key with
    many events nor one with a long history ends up in one task.  Values are null
    where no history row is early enough.  Copies of an event count once.
    """
    known = history.select(*by, *order, F.struct(*order, *values).alias("_known"), F.lit(0).alias("_event"))
    merged = known.unionByName(events.withColumn("_event", F.lit(1)), allowMissingColumns=True)
    time = F.unix_micros(order[0])
    bounds = range_bounds(merged, time, bucket_count(events.sparkSession))
    carried = running(merged, order=[order[0], "_event", *order[1:]], bucket_key=time, bounds=bounds,
                      maxes={"_latest": "_known"}, by=by)
    return carried.where("_event = 1").select(*events.columns, *[F.col(f"_latest.{v}").alias(v) for v in values])


def peak(history: DataFrame, value: str, order: list[str], columns: list[str]) -> DataFrame:
    """The row with the highest positive ``value``; ties go to the earliest in ``order``.

    A distributed top-1: each task keeps its best row and one row per task is
    merged.  No row when no value exceeds 0.
    """
    return (history.where(F.col(value) > 0)
            .orderBy(F.col(value).desc(), *[F.col(c).asc() for c in order])
            .limit(1)
            .select(*columns))
