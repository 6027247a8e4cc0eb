"""The corpus operators applied to the standard tables, one function per job.

Each takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and returns
one row per document, page or query vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sockledger.llm.bpe import round_trip_digests
from sockledger.llm.centroid_clusters import cluster
from sockledger.llm.languages import identify_languages, train_languages
from sockledger.llm.length_buckets import top_products
from sockledger.llm.mixing import mix_sources
from sockledger.llm.one_bit_codes import nearest_by_codes
from sockledger.llm.projection_forest import near_duplicate_vectors
from sockledger.llm.quality import score_quality, train_quality
from sockledger.llm.simhash import near_duplicates
from sockledger.llm.url_filters import judge_urls, rule_table
from sockledger.llm.whitening import whiten
from sockledger.sources.tables import read_table

#: Action, host and path of the crawl's URL rules.
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the near-duplicate group it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=3, radius=3)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding."""
    return nearest_by_codes(read_table(spark, folder, "embeddings"), every=20, k=20)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from heuristics over the same documents."""
    documents = read_table(spark, folder, "documents")
    return score_quality(documents, train_quality(documents))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_languages(documents.where(~held_out))
    return identify_languages(documents, model).withColumn("held_out", held_out)


def top_quantized_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 largest whole-number products of every 100th embedding."""
    return top_products(read_table(spark, folder, "embeddings"), every=100, k=10)


def mixed_source_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes from every document, and its source's target."""
    uses = mix_sources(read_table(spark, folder, "documents"))
    return uses.groupBy("doc_id").agg(
        F.sum(F.when(F.col("repeat") == 0, F.col("size"))).alias("size"),
        F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken"))


def bpe_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return round_trip_digests(read_table(spark, folder, "documents"), word_tokenizer())


def word_tokenizer() -> str:
    """The word vocabulary's definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by the rule that decides its URL."""
    return judge_urls(read_table(spark, folder, "pages"), rule_table(spark, URL_RULES))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every 64-dimensional embedding, from ten rounds of exact k-means."""
    return cluster(read_table(spark, folder, "embeddings"), clusters=8, rounds=10, length=64, seed=3)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding, at a cosine of 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"), similarity=0.95)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight whitened components of every embedding; ``deviation`` is null beyond 64 bits."""
    return whiten(read_table(spark, folder, "embeddings"), components=8).withColumn(
        "deviation", F.expr("try_cast(deviation AS bigint)"))
