"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockledger.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on the smallest node around it."""
    around = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    centre = around.select(F.col("high").alias("node"), F.col("low").alias("other")).where("other > node")
    return centre.join(least, "node", "left").select(
        F.col("other").alias("high"), F.coalesce("least", "node").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return least.select("high", F.col("least").alias("low")).unionByName(moved).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)``: every node that has a link, with the smallest node it can reach.

    ``edges`` holds links ``(a, b)`` of orderable nodes in either direction;
    repeats and links of a node to itself are allowed, nulls are not links.
    Each round replaces links by links to smaller nodes and at least about
    halves the longest path, until every node hangs directly on its root.  A
    round keeps at most one link per node and neighbour, so it never grows, and
    is written out, so a lost executor costs one round at most.
    """
    links = stored(edges.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "components")
    state = None
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now
