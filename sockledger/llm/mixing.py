"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated as often as
a document may be used.  A document's virtual finish time is the number of
source words up to and including it, divided by the source's target.  Taking all
queues' documents in order of finish time serves each source in proportion to
its target at every moment; the mix is that order, cut at the total budget.

Both orders are running sums over the whole table.  They are computed in slots:
the shuffled order is a uniform hash and every stretch of virtual time serves
about the same number of words, so slots of equal width hold equal work however
large a source is (far beyond the cut, where only large sources still queue, they
widen).  A small table of slot totals supplies what precedes a slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sockledger.llm.storage import stored

#: Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float,
                   max_repeats: int) -> DataFrame:
    """Words to take from each source of ``sources(source, source_size)``.

    Sources in order of name (null last) get ``weights`` in turn and share
    ``share`` times all words; no target exceeds ``max_repeats`` times its
    source's size, and what that leaves over goes to the others by weight.

    With sources ordered by the level (words per unit of weight) at which they
    are used up, ``level`` below is what the rest would share if all before were
    used up; it rises while that is true and falls after, so the common level is
    its maximum.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    return (
        sources
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onward))
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "target", "budget")
    )


def _running(rows: DataFrame, queue: list[str], slot: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the running sum of ``size`` in ``order`` within ``queue``, slot by slot."""
    slots = rows.groupBy(*queue, slot).agg(F.sum("size").alias("slot_size"))
    earlier = Window.partitionBy(*queue).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(*[F.col(c).alias(f"slot_{c}") for c in [*queue, slot]],
                         F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("earlier"))
    same = [F.col(c).eqNullSafe(F.col(f"slot_{c}")) for c in [*queue, slot]]
    within = Window.partitionBy(*queue, slot).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("in_slot", F.sum("size").over(within)).join(slots, same)
            .withColumn(name, F.col("earlier") + F.col("in_slot"))
            .drop("in_slot", "earlier", *[f"slot_{c}" for c in [*queue, slot]]))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                max_repeats: int = 2, seed: int = 7, slots: int = 1024, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Every possible use of every document, in mixing order, marked as taken or not.

    Returns ``doc_id, source, size, source_size, target, repeat, position, taken``:
    ``max_repeats`` rows per document (``repeat`` from 0).  ``position`` is the
    number of words in the mix up to the end of this use; uses are taken while it
    stays within the budget.  Null texts and texts without words have size 0 and
    are taken where their turn comes.  A null source is a source of its own.
    Equal rows are separate documents.  The order depends on ``seed`` and the
    rows only, so reruns agree.  Other input columns are not read.
    """
    sized = stored(documents.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size")), "mixing")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, max_repeats)
    shuffled = sized.withColumn("turn", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "slot", F.floor((F.col("turn") / F.lit(2.0 ** 64) + 0.5) * slots))
    queued = _running(shuffled, ["source"], "slot", ["turn", "doc_id", "size"], "queued")
    known = targets.withColumnRenamed("source", "of_source")
    uses = (
        queued.join(known, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("finish", F.coalesce(F.try_divide(
            F.col("repeat") * F.col("source_size") + F.col("queued"), F.col("target")), F.lit(0.0)))
        .withColumn("slot", F.floor(slots * F.when(F.col("finish") <= 2, F.col("finish")).otherwise(
            1 + F.log2("finish"))))
    )
    mixed = _running(uses, [], "slot", ["finish", "source", "repeat", "turn", "doc_id", "size"], "position")
    return mixed.select("doc_id", "source", "size", "source_size", "target", "repeat", "position",
                        (F.col("position") <= F.col("budget")).alias("taken"))
