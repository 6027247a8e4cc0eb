"""The cheapest of many offers that come and go, at every moment.

A running minimum can't forget an offer that has ended, and comparing every moment
with every open offer grows with the square of a popular group.  So each offer's period
is cut into the few aligned blocks of time, of lengths 1, 2, 4, ..., that exactly cover
it, and each block keeps its cheapest offer.  A moment lies in one block of each
length, so the cheapest offer open then is the best of those blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cheapest_over_time(offers: DataFrame, by: str, rank: list[str]) -> DataFrame:
    """For each ``by`` and each moment at which one of its offers begins or ends, the best offer from then on.

    ``offers`` holds ``since`` and ``until`` (null: still open), in microseconds, and the
    columns ``rank``; the best offer is the least by these.  Gives ``by``, ``at`` and
    ``rank``, which is null while nothing is on offer.
    """
    first, last = offers.agg(F.min("since"), F.max(F.greatest("since", "until"))).first()
    first, last = first or 0, last or 0
    levels = F.expr(f"sequence(0, {(last - first + 1).bit_length()})")
    until = F.coalesce("until", F.lit(last + 1)) - first
    changes = F.array_compact(F.array("since", "until"))
    spans = offers.select(by, F.struct(*rank).alias("offer"), changes.alias("changes"), (F.col("since") - first).alias("since"),
                          until.alias("until")).where("since < until")

    # At each level, the part not covered by longer blocks has at most one block at either end.
    ends = spans.select("*", F.explode(levels).alias("level")).select(
        by, "offer", "level", F.expr("shiftright(since + shiftleft(1L, level) - 1, level)").alias("low"),
        F.expr("shiftright(until, level)").alias("high")).where("low < high")
    blocks = ends.select(by, "offer", "level", F.explode(F.expr(
        "array_compact(array(if(low % 2 = 1, low, null), if(high % 2 = 1, high - 1, null)))")).alias("block"))
    best = blocks.groupBy(by, "level", "block").agg(F.min("offer").alias("offer"))

    moments = spans.select(by, F.explode("changes").alias("at")).distinct()
    looked_up = moments.select("*", F.explode(levels).alias("level")).withColumn("block", F.expr(f"shiftright(at - {first}L, level)"))
    return looked_up.join(best, [by, "level", "block"], "left").groupBy(by, "at").agg(F.min("offer").alias("offer")).select(
        by, "at", *[F.col(f"offer.{c}").alias(c) for c in rank])
