"""Near-duplicate documents by SimHash fingerprints and covering hashing.

A document's 64-bit fingerprint is the bitwise majority of its shingles' hashes.
Documents whose fingerprints differ in at most ``radius`` bits are linked.

To find every such pair, each bit position gets a nonzero vector of ``radius + 1``
bits, and each nonzero vector ``v`` of that length gives one mask: the positions
whose vector has an odd product with ``v``.  The vectors of any ``radius``
positions leave some ``v`` orthogonal to all of them, so whichever bits a pair
differs in, one mask leaves them all out, and the pair is equal under that mask.
For a radius of 3 that takes 15 masks of about 34 bits.

Equal fingerprints are one node, so copies cost nothing here.  A bucket that
still holds more than ``BUCKET`` different fingerprints is split again by other
masks of the same kind; each split fixes about half of the bits left open, until
too few remain for that many fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockledger.llm.components import components
from sockledger.llm.storage import stored

BITS = 64
#: Most fingerprints compared with each other in one group.
BUCKET = 1024
#: Shingles whose votes are counted at a time; bounds the memory of a long text.
VOTES = 255 * 256


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Unsigned SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are split at ASCII white space.  A text of
    fewer words is one shingle; a null text or one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    count = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, VOTES):
        votes = np.unpackbits(hashes[at:at + VOTES].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += np.add.reduceat(votes, np.arange(0, len(votes), 255), axis=0).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, print)`` of every document; ``print`` holds the 64 bits as a signed long."""
    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text, shingle) for text in batch[text_col]], np.uint64)
            yield pd.DataFrame({"doc_id": batch[id_col], "print": prints.view(np.int64)})

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInPandas(of_batches, f"doc_id {kind}, print bigint")


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """Signed 64-bit masks such that any ``radius`` bit positions are left out of one."""
    vectors = 2 ** (radius + 1) - 1
    of_position = np.random.default_rng(level).permutation(np.arange(BITS) % vectors + 1)
    odd = lambda v: np.bitwise_count(of_position & v) % 2
    return [int(np.packbits(odd(v).astype(np.uint8), bitorder="little").view("<i8")[0]) for v in range(1, vectors + 1)]


def _spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what pairs within ``radius`` connect, one per node at most."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
    label = np.arange(len(prints))
    while True:
        least = np.where(near, label[None, :], len(prints)).min(axis=1)
        if (least == label).all():
            return [(int(prints[i]), int(prints[j])) for i, j in enumerate(label) if i != j]
        label = least


def near_links(prints: DataFrame, radius: int, bucket: int = BUCKET) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` has distinct fingerprints in column ``print``.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for group in batch["prints"] for link in _spanning_links(np.asarray(group), radius)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    found, level = [], 0
    open_buckets = prints.select(F.lit(0).cast("long").alias("within"), "print")
    while True:
        masks = covering_masks(radius, level)
        keys = [F.xxhash64("within", F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)]
        keyed = open_buckets.select("print", F.explode(F.array(*keys)).alias("bucket"))
        sizes = stored(keyed.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("print").alias("a"), F.max("print").alias("b")).where("size > 1"), "buckets")
        found.append(sizes.where("size = 2").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).select("a", "b"))
        more = keyed.join(sizes.where("size > 2").select("bucket", "size"), "bucket")
        found.append(more.where(F.col("size") <= bucket).groupBy("bucket").agg(F.collect_list("print").alias("prints"))
                     .select("prints").mapInPandas(compare, "a bigint, b bigint"))
        if sizes.where(F.col("size") > bucket).isEmpty():
            return reduce(DataFrame.unionByName, found)
        open_buckets = stored(more.where(F.col("size") > bucket).select(F.col("bucket").alias("within"), "print"), "buckets")
        level += 1


def near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``id_col, fingerprint, component_id``, one row per input row:
    the fingerprint as 16 hexadecimal digits, and the smallest id that can be
    reached over links, the document's own included.  Documents without words
    (null texts too) all have fingerprint zero and are linked like any other.
    Other input columns are not read.
    """
    prints = stored(fingerprints(documents, shingle, id_col, text_col), "fingerprints")
    roots = components(near_links(prints.select("print").distinct(), radius))
    rooted = stored(prints.join(roots.withColumnRenamed("node", "print"), "print", "left")
                    .select("doc_id", "print", F.coalesce("root", "print").alias("root")), "fingerprints")
    groups = stored(rooted.groupBy("root").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("size"))
                    .where("size > 1").drop("size"), "groups")
    return rooted.join(groups, "root", "left").select(
        F.col("doc_id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.coalesce("first_id", "doc_id").alias("component_id"))
