"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again by their projections on random
directions, at the median of a sample of the node.  Vectors next to a split go to
both sides, so that few near pairs are parted, and what one tree parts another
keeps together.  All vectors of a leaf are compared, and their links are joined
into components.  Leaves hold ``LEAF`` vectors at most, whatever the table's size.

A second pass counts links, among members of components only.  Two vectors may share
several leaves; the leaf of the smallest number counts them.  Members of a large
component that lie within half the angle of a link from its centre are all linked
with each other, by the triangle inequality, so those are counted without comparing
them, and a group of any size costs no more than its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sockledger.llm.components import components
from sockledger.llm.storage import stored
from sockledger.llm.vector_blocks import finite

#: Most vectors of a leaf, and members from which a component is large.
LEAF, LARGE = 2048, 64
#: Vectors a node's splits are fitted on, and levels of splits fitted at once.
SAMPLE, LEVELS = 4096, 6
#: Half the width of the overlap at a split: shares of how far projections of linked
#: vectors differ at most, as a rule, and of the spread of the node's projections.
OVERLAP, SPREAD = 0.25, 0.1


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors brought to length one."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@lru_cache(maxsize=64)
def _directions(length: int, tree: int, depth: int) -> np.ndarray:
    drawn = np.random.default_rng([length, tree, depth]).standard_normal((length, LEVELS))
    return drawn / np.linalg.norm(drawn, axis=0)


def _splits(sample: pd.DataFrame, depth: int, leaf: int, similarity: float) -> pd.DataFrame:
    """Where a node and its descendants are split, in the order of a heap, and how far the sides overlap."""
    rows = unit_rows(sample["vector"])
    count, tree = sample["count"].iloc[0], sample["tree"].iloc[0]
    levels = min(LEVELS, int(np.ceil(np.log2(2 * count / leaf))))
    heights = rows @ _directions(rows.shape[1], tree, depth)
    linked = np.sqrt(2 - 2 * similarity) / np.sqrt(rows.shape[1])
    cuts, overlaps, members = [], [], [np.arange(len(rows))]
    for node in range(2**levels - 1):
        own = heights[members[node], (node + 1).bit_length() - 1]
        cuts.append(float(np.median(own)) if len(own) else 0.0)
        overlaps.append(min(OVERLAP * linked, SPREAD * float(own.std())) if len(own) else 0.0)
        members += [members[node][own <= cuts[-1]], members[node][own > cuts[-1]]]
    return pd.DataFrame({"node": [sample["node"].iloc[0]], "cuts": [cuts], "overlaps": [overlaps]})


def _descend(rows: pd.DataFrame, depth: int) -> pd.DataFrame:
    """Each vector with every place below its node that it reaches."""
    units = unit_rows(rows["vector"])
    heights = np.empty((len(rows), LEVELS))
    for tree in rows["tree"].unique():
        own = (rows["tree"] == tree).to_numpy()
        heights[own] = units[own] @ _directions(units.shape[1], tree, depth)
    sizes = rows["cuts"].map(len).to_numpy()
    cuts, overlaps = (np.stack([np.resize(x, 2**LEVELS) for x in rows[name]]) for name in ("cuts", "overlaps"))
    even = rows["key"].map(hash_bit).to_numpy()
    at, place = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for level in range(LEVELS):
        going = place < sizes[at]
        height, cut, overlap = heights[at, level], cuts[at, place % 2**LEVELS], overlaps[at, place % 2**LEVELS]
        above = (height > cut) | ((height == cut) & even[at])
        both = np.abs(height - cut) < overlap
        low, high = going & (~above | both), going & (above | both)
        place = np.concatenate([place[~going], 2 * place[low] + 1, 2 * place[high] + 2])
        at = np.concatenate([at[~going], at[low], at[high]])
    return pd.DataFrame({"key": rows["key"].to_numpy()[at], "tree": rows["tree"].to_numpy()[at],
                         "node": rows["node"].to_numpy()[at], "place": place})


def hash_bit(key: str) -> bool:
    """Deals keys at exactly a split to its two sides."""
    return ord(key[-1]) % 2 == 1


def leaves(vectors: DataFrame, similarity: float, trees: int, leaf: int) -> DataFrame:
    """``(key, tree, node)``: the leaves that each vector of ``(key, vector)`` lies in."""
    tree = F.explode(F.sequence(F.lit(1), F.lit(trees)))
    places = vectors.select("key", F.size("vector").alias("length"), tree.alias("tree")).select(
        "key", "tree", F.xxhash64("tree", "length").alias("node"))
    depth = 0
    while True:
        large = stored(places.groupBy("tree", "node").count().where(F.col("count") > leaf).drop("tree"), "nodes")
        if large.isEmpty():
            return places
        inside = places.join(large, "node").join(vectors, "key")
        drawn = F.pmod(F.xxhash64("key", "node"), F.lit(1 << 31)) * F.col("count") < F.lit(SAMPLE << 31)
        splits = stored(inside.where(drawn).groupBy("node").applyInPandas(
            lambda sample: _splits(sample, depth, leaf, similarity), "node bigint, cuts array<double>, overlaps array<double>"), "splits")

        def below(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, rows in batch.groupby(batch["vector"].map(len)):
                    yield _descend(rows, depth)

        found = inside.join(splits, "node").mapInPandas(below, "key string, tree int, node bigint, place bigint").select(
            "key", "tree", F.xxhash64("node", "place").alias("node"))
        places = stored(places.join(large, "node", "left_anti").select("key", "tree", "node").unionByName(found), "leaves")
        depth += 1


def _roots(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it can reach."""
    root = np.arange(len(near))
    while True:
        least = np.minimum(root, np.where(near, root[None, :], len(near)).min(axis=1, initial=len(near)))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _near(rows: pd.DataFrame, similarity: float) -> np.ndarray:
    units = unit_rows(rows["vector"])
    near = units @ units.T >= similarity
    np.fill_diagonal(near, False)
    return near


def _links(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links that connect all linked vectors of a leaf, one per vector at most."""
    near = _near(rows, similarity)
    linked = np.flatnonzero(near.any(axis=1))
    root = _roots(near[np.ix_(linked, linked)])
    keys = rows["key"].to_numpy()[linked]
    return pd.DataFrame({"a": keys, "b": keys[root]})[root != np.arange(len(root))]


def _link_counts(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links of each vector of a leaf, but for those that another leaf or a core counts."""
    near = _near(rows, similarity)
    numbers = np.concatenate(rows["leaves"].to_numpy())
    owners = np.repeat(np.arange(len(rows)), rows["leaves"].map(len))
    earlier = numbers < rows["leaf"].iloc[0]
    cores = rows["core"].notna().to_numpy()
    groups = [pd.Series(owners[earlier]).groupby(numbers[earlier]),
              pd.Series(np.flatnonzero(cores)).groupby(rows["core"].to_numpy()[cores])]
    for group in (members.to_numpy() for grouped in groups for _, members in grouped):
        near[np.ix_(group, group)] = False
    return pd.DataFrame({"key": rows["key"], "links": near @ rows["copies"].to_numpy()})


def _cores(members: DataFrame, similarity: float) -> DataFrame:
    """``(key, core)`` of members near enough to the centre of their large component."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for root, rows in batch.groupby("root"):
                total = unit_rows(rows["vector"]).sum(axis=0)
                yield pd.DataFrame({"root": root, "at": np.arange(len(total)), "value": total})

    def central(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby("root"):
                centre = np.asarray(rows["centre"].iloc[0])
                height = unit_rows(rows["vector"]) @ centre / (np.linalg.norm(centre) or 1)
                # a little more than half the angle's cosine, for rounding
                yield rows.loc[height > np.sqrt((1 + similarity) / 2) + 1e-12, ["key", "root"]]

    large = stored(members.groupBy("root").count().where(F.col("count") >= LARGE).select("root"), "large")
    inside = members.join(large, "root").select("key", "root", "vector")
    centres = inside.mapInPandas(sums, "root string, at int, value double").groupBy("root", "at").agg(
        F.sum("value").alias("value")).groupBy("root").agg(F.array_sort(F.collect_list(F.struct("at", "value")))["value"].alias("centre"))
    return inside.join(centres, "root").mapInPandas(central, "key string, root string").withColumnRenamed("root", "core")


def _key(vector: Column) -> Column:
    """128 bits that tell different vectors apart."""
    return F.concat_ws("-", F.hex(F.xxhash64(vector)), F.hex(F.xxhash64(F.lit(1), vector)))


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.95, trees: int = 4, leaf: int = LEAF,
                           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Links between vectors whose cosine is ``similarity`` or more, and their components.

    Returns ``id_col, n_links, component_id, kept``, one row per input row: the other
    rows it is linked with, the smallest id it can reach, its own included, and
    whether that is its own.  No found link is below ``similarity``; a pair that no
    tree keeps together is missed, which is rare (``trees`` makes it rarer).

    Equal vectors are compared once and linked with each other.  Vectors that are
    null, empty or zero or hold a null or non-finite component link with nothing, and
    neither do rows with a null id; those are kept.  Vectors of different lengths do
    not meet.  Other input columns are not read.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable = F.col("id").isNotNull() & finite("vector") & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    keyed = rows.withColumn("key", F.when(usable, _key(F.col("vector"))))
    distinct = stored(keyed.where("key IS NOT NULL").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    found = stored(leaves(distinct.select("key", "vector"), similarity, trees, leaf), "leaves")

    links = found.join(distinct, "key").select("key", "vector", "node").groupBy("node").applyInPandas(
        lambda rows: _links(rows, similarity), "a string, b string")
    below = components(links)
    reached = below.unionByName(below.select(F.col("root").alias("node"), "root").distinct())
    members = stored(distinct.join(reached.withColumnRenamed("node", "key"), "key"), "members")
    cores = stored(_cores(members, similarity), "cores")
    shared = found.join(members.select("key"), "key").groupBy("key").agg(F.collect_set("node").alias("leaves"))
    counted = members.join(shared, "key").join(cores, "key", "left").select(
        "key", "copies", "vector", "core", "leaves", F.explode("leaves").alias("leaf")).groupBy("leaf").applyInPandas(
        lambda rows: _link_counts(rows, similarity), "key string, links bigint")
    in_core = members.join(cores, "key").groupBy("core").agg(F.sum("copies").alias("core_copies"))
    linked = counted.groupBy("key").agg(F.sum("links").alias("links")).join(cores.join(in_core, "core"), "key", "left")
    first = members.groupBy("root").agg(F.min("id").alias("first"))
    groups = members.select("key", "root", "copies").join(first, "root").join(linked, "key").select(
        "key", "first", (F.col("links") + F.coalesce(F.col("core_copies"), "copies") - 1).alias("links"))
    alone = distinct.where("copies > 1").join(members, "key", "left_anti").select(
        "key", F.col("id").alias("first"), (F.col("copies") - 1).alias("links"))
    return keyed.select("id", "key").join(stored(groups.unionByName(alone), "groups"), "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("first", "id").alias("component_id"), F.coalesce("first", "id").eqNullSafe(F.col("id")).alias("kept"))
