"""Fingerprints, passages, languages, quality, mixing and encoding against plain versions.

All texts and ids here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sockledger.llm import bpe, quality, simhash
from sockledger.llm.components import components
from sockledger.llm.languages import codewords, identify_languages, train_languages
from sockledger.llm.mixing import mix_sources
from sockledger.llm.queries import word_tokenizer

TEXT = "doc_id long, text string"
LONG = "supercalifragilistic" * 2000


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(count)]


def odd_rows() -> list[tuple]:
    """Null, empty, blank, tiny, very long and repeated texts."""
    return [(1, None), (2, ""), (3, " \n\t"), (4, "a"), (5, LONG), (6, "Éa b\x0bC"), (7, "12 34"), (7, "12 34")]


# near-duplicates

def plain_fingerprint(text: str | None, shingle: int = 3) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    hashes = [xxhash.xxh64(" ".join(found[i:i + shingle]).encode(), seed=42).intdigest()
              for i in range(max(1, len(found) - shingle + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], radius: int) -> list[int]:
    """Index of the first print each one can reach."""
    label = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            label[i] = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= radius)
    return label


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    base = words(rng, 300)
    texts = [text for _, text in odd_rows()[:7]]
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(300)] = "x"
        texts.append(" ".join(copy))
    rows = spark.createDataFrame(list(enumerate(texts)), TEXT)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(rows).collect()}
    prints = [plain_fingerprint(text) for text in texts]
    assert found == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, plain_groups(prints, 3)))}


def test_overfull_buckets_are_split_without_losing_links(spark):
    rng = random.Random(2)
    prints = list({sum(1 << rng.randrange(12) for _ in range(rng.randint(0, 3))) | rng.choice([0, 1 << 40]) for _ in range(150)})
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "print long"), radius=1, bucket=4)
    roots = {r["node"]: r["root"] for r in components(links).collect()}
    groups = plain_groups(prints, 1)
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            assert (roots.get(a, a) == roots.get(b, b)) == (groups[i] == groups[j])


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(2, 2), (70, 71), (71, 70)]
    roots = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {k: v for k, v in roots.items() if k != v} == (
        {i: 100 for i in range(101, 161)} | {i: 5 for i in range(6, 40)} | {71: 70})


def test_no_documents_no_groups(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], TEXT)).count() == 0


# shared passages


# languages

def test_languages_on_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs, train_languages(docs.where(~held_out))).join(docs, "doc_id").where(held_out)
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.98 * total > 0


def test_languages_of_odd_texts(spark):
    model = train_languages(spark.createDataFrame([("the cat", "en"), ("die katze", "de"), (None, "fr"), ("x", None)], "text string, lang string"))
    assert model.languages == ["de", "en"]
    rows = spark.createDataFrame(odd_rows(), TEXT)
    found = [(r["doc_id"], r["lang_pred"]) for r in identify_languages(rows, model).collect()]
    assert sorted(i for i, lang in found if lang == "und") == [1, 2, 3, 7, 7] and len(found) == 8
    nothing = train_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in identify_languages(rows, nothing).collect()} == {"und"}


@pytest.mark.parametrize("languages", [0, 1, 2, 4, 6, 30])
def test_codewords_differ_and_every_bit_divides(languages):
    code = codewords(languages)
    assert len({tuple(row) for row in code.tolist()}) == languages or languages < 2
    assert (np.abs(code.sum(axis=0)) < max(1, languages)).all()


# quality

def test_quality_without_labels_agrees_with_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    judged = docs.join(labels, "doc_id")
    scored = quality.score_quality(judged, quality.train_quality(judged, sample=1500)).join(labels, "doc_id").toPandas()
    kept = scored.groupby("quality")["keep"].mean()
    assert kept[1] > 0.99 and kept[0] < 0.1


def test_quality_of_odd_texts(spark):
    rows = spark.createDataFrame(odd_rows(), TEXT)
    scores = quality.score_quality(rows, quality.train_quality(rows)).collect()
    assert len(scores) == 8 and all(r["score"] == 0 for r in scores if r["doc_id"] <= 3)
    empty = spark.createDataFrame([], TEXT)
    assert quality.score_quality(empty, quality.train_quality(empty)).count() == 0


# mixing

def plain_targets(sizes: list[int], weights: list[float], budget: float) -> list[float]:
    """Share out by weight again and again, holding back what exceeds twice a size."""
    full: dict[int, float] = {}
    while True:
        rest = budget - sum(full.values())
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        targets = [full.get(i, rest * w / open_weight if open_weight else 0.0) for i, w in enumerate(weights)]
        over = {i: 2.0 * sizes[i] for i, t in enumerate(targets) if i not in full and t > 2 * sizes[i]}
        if not over:
            return targets
        full |= over


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    sources = {"a": 900, "b": 40, "c": 300, "é": 10, None: 60}
    rows = [(i, " ".join(["w"] * rng.randint(0, 30)), source) for i, source in enumerate(s for s, n in sources.items() for _ in range(n))]
    rows += [(5000, None, "a"), (5001, "", "b"), (5001, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    uses = mix_sources(docs).toPandas()
    sizes = [sum(len((t or "").split()) for _, t, s in rows if s == source) for source in sources]
    expected = plain_targets(sizes, [3, 1, 2, 3, 1], 1.5 * sum(sizes))
    for source, target in zip(sources, expected):
        own = uses[uses["source"].isna() if source is None else uses["source"] == source]
        assert own["target"].iloc[0] == pytest.approx(target)
        assert abs(own.loc[own["taken"], "size"].sum() - target) <= 60
    assert len(uses) == 2 * len(rows)
    again = mix_sources(docs.repartition(5)).where("taken").agg(F.sum(F.xxhash64("doc_id", "repeat") % 1000)).first()
    assert again == mix_sources(docs).where("taken").agg(F.sum(F.xxhash64("doc_id", "repeat") % 1000)).first()


def test_nothing_to_mix(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


# encoding

@pytest.fixture(scope="module")
def definition() -> str:
    with open(word_tokenizer(), encoding="utf-8") as file:
        return file.read()


def test_encoding_by_halves_equals_encoding_in_one_go(definition):
    tokenizer, rng = bpe.tokenizer_from(definition), random.Random(5)
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "ABCé́üßçñ", "!'’'s't're#$%'", "0123456789", "日本語のテキスト😀👍🏽", "aaaa", "theingandourstion"]
    for _ in range(300):
        text = "".join("".join(rng.choices(rng.choice(alphabets), k=rng.choice([1, 3, 40, 200]))) +
                       rng.choice(["", "", "", " ", "\n ", "<|endoftext|>"]) for _ in range(rng.randint(0, 12)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        for piece in (70, 150, bpe.PIECE):
            assert np.frombuffer(bpe.encode_texts([text], tokenizer, piece=piece)[0], "<u4").tolist() == expected


def test_round_trips_of_odd_texts(spark, definition):
    tokenizer = bpe.tokenizer_from(definition)
    rows = spark.createDataFrame(odd_rows(), TEXT)
    for r in bpe.encode_documents(rows, word_tokenizer()).join(rows.distinct(), "doc_id").collect():
        expected = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["token_ids"] == expected and r["n_tokens"] == len(expected)
        assert bpe.decode_ids(expected, definition) == tokenizer.decode(expected, skip_special_tokens=False)
    assert bpe.round_trip_digests(rows, word_tokenizer()).count() == 8


def test_long_stretches_are_not_remembered(definition):
    tokenizer = bpe.tokenizer_from(definition)
    rng = random.Random(4)
    blobs = ["".join(rng.choices("abcdefgh", k=10_000)) for _ in range(20)]
    known = {}
    for blob in blobs:
        packed, = bpe.encode_texts([f"a short start {blob} end"], tokenizer, known)
        assert np.frombuffer(packed, "<u4").tolist() == tokenizer.encode(f"a short start {blob} end", add_special_tokens=False).ids
    assert set(known) == {"a", "short", "start", "end"}


@pytest.mark.parametrize("text", [
    "今天天气很好，我们一起去公园散步。孩子们在湖边喂鸭子，老人们在树下下棋。晚上我们回家做饭，然后看了一部电影。" * 3,
    "आज मौसम बहुत अच्छा है और हम सब पार्क में घूमने गए। बच्चे झील के पास खेल रहे थे। शाम को हम घर लौटे और साथ में खाना बनाया।",
    "Сегодня была хорошая погода, и мы пошли гулять в парк. Дети кормили уток у озера. Вечером мы вернулись домой и вместе приготовили ужин.",
], ids=["chinese", "hindi", "russian"])
def test_clean_texts_of_any_script_get_no_bad_vote(text):
    assert quality.BAD not in quality.votes(text)
