"""Score text quality without hand-made labels.

Simple heuristics vote on every document: good, bad, or no opinion.  They overlap
and err, each in its own way.  Expectation-maximisation finds how often each one
says what about good and about bad documents, from how they agree over the whole
corpus, and with that the probability that a document is good.  Those
probabilities train a logistic scorer over hashed character n-grams, which
judges what the heuristics were never told to look at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockledger.llm.grams import gram_counts

SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
OTHERS = b"0123456789\"'(),-.:;?" + SYMBOLS
SPACE = b" \t\n\r\x0b\x0c"
#: Bytes that go on with a character in UTF-8; without them, bytes count characters.
CONTINUED = bytes(range(0x80, 0xC0))
#: Marks that end a sentence in Latin, Arabic, Indic, Ethiopic and East Asian scripts.
ENDS = tuple(mark.encode() for mark in ".?!؟۔।॥።。？！")
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters: no blanks between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3000-\u30ff\u3400-\u9fff\uff00-\uff65\U00020000-\U0003ffff]+")
GOOD, BAD, NONE = 1, -1, 0
HEURISTICS = 7


def _judge(value: float, good: tuple[float, float], fair: tuple[float, float]) -> int:
    """Good within the first range, no opinion within the second, else bad."""
    return GOOD if good[0] <= value <= good[1] else NONE if fair[0] <= value <= fair[1] else BAD


def _stutter(words: list) -> float:
    """Share of words that repeat the word before."""
    return sum(map(eq, words, words[1:])) / max(1, len(words))


def votes(text: str | None) -> tuple[int, ...]:
    """What each heuristic says.

    They look at symbols, capitals, letters, repeated lines, words said again at
    once, word length and sentences.  The last two have no opinion on texts that are
    largely in scripts without blanks between words.
    """
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (BAD,) * HEURISTICS
    share = lambda chars: 1 - len(data.translate(None, chars + SPACE)) / solid
    solid = len(data.translate(None, SPACE))
    lines = [line for line in data.split(b"\n") if line.strip()]
    if text.isascii():
        spaced, chars, ends = True, solid, sum(word[-1:] in b".?!" for word in words)
    else:
        chars = len(data.translate(None, CONTINUED + SPACE))
        spaced = chars - sum(map(len, UNSPACED.findall(text))) > 0.7 * chars
        ends = sum(word.endswith(ENDS) for word in words)
    return (
        _judge(share(SYMBOLS), (0, 0.01), (0, 0.04)),
        _judge(share(CAPITALS), (0, 0.1), (0, 0.25)),
        _judge(1 - share(OTHERS), (0.93, 1), (0.78, 1)),
        _judge(len(set(lines)) / len(lines), (0.9, 1), (0.7, 1)) if len(lines) > 2 else NONE,
        _judge(_stutter(words), (0, 0.03), (0, 0.1)),
        _judge(chars / len(words), (3.5, 9), (2.5, 12)) if spaced else NONE,
        _judge(ends / len(words), (0.02, 0.3), (0.005, 0.5)) if spaced and len(words) > 20 else NONE,
    )


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of good for each vote pattern, by expectation-maximisation.

    ``patterns`` has a row of votes per pattern and ``counts`` how many documents
    have it.  Heuristics look for different faults, and a bad document passes most
    of them; so there is one class of good documents and one of bad documents per
    fault.  In each class every heuristic that has an opinion has its own chance of
    saying bad; having none says nothing.  At first a document belongs to the
    faults it is accused of.
    """
    accused = patterns == BAD
    classes = np.column_stack([~accused.any(axis=1), accused]) + 0.01
    classes /= classes.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        weights = classes * counts[:, None]
        chance = np.tile(np.log(weights.sum(axis=0) + 1), (len(patterns), 1))
        for column in patterns.T:
            bad, good = (weights[column == vote].sum(axis=0) + 0.5 for vote in (BAD, GOOD))
            chance[column == BAD] += np.log(bad / (bad + good))
            chance[column == GOOD] += np.log(good / (bad + good))
        classes = np.exp(chance - chance.max(axis=1, keepdims=True))
        classes /= classes.sum(axis=1, keepdims=True)
    return classes[:, 0]


def features(text: str, slots: int) -> np.ndarray:
    """Square roots of n-gram shares, then the share of words that repeat the one before."""
    counts = gram_counts(text, slots)
    return np.append(np.sqrt(counts / max(1, counts.sum())), _stutter(text.split())).astype(np.float32)


@dataclass
class QualityModel:
    """Weights of the logistic scorer; ``accuracies`` maps vote patterns to the probability of good."""

    weights: np.ndarray
    bias: float
    accuracies: dict[tuple[int, ...], float]

    def score(self, text: str | None) -> float:
        if not (text or "").split():
            return 0.0
        return float(1 / (1 + np.exp(-(features(text, len(self.weights) - 1) @ self.weights + self.bias))))


def _fit(rows: np.ndarray, good: np.ndarray, rounds: int = 400, shrink: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities as labels, by accelerated gradient descent."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    good = good.astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for _ in range(rounds):
        wrong = 1 / (1 + np.exp(-rows @ ahead)) - good
        new = ahead - np.float32(2) * (rows.T @ wrong / np.float32(max(1, len(rows))) + np.float32(shrink) * ahead)
        weights, ahead = new, new + np.float32(0.95) * (new - weights)
    return weights[:-1], float(weights[-1])


def train_quality(documents: DataFrame, sample: int = 4000, slots: int = 2048, seed: int = 5,
                  id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Weigh the heuristics over all documents, then fit the scorer on about ``sample`` of them.

    The sample is drawn by a hash of the id, so reruns agree.  The driver receives
    a count per vote pattern (3 to the power of 7 at most) and the sample's features.
    """
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"votes": [votes(text) for text in batch[text_col]]})

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch[text_col].fillna("")
            yield pd.DataFrame({"votes": [votes(text) for text in texts],
                                "features": [features(text, slots).tobytes() for text in texts]})

    seen = documents.select(text_col).mapInPandas(vote, "votes array<int>").groupBy("votes").count().collect()
    patterns, counts = [tuple(row["votes"]) for row in seen], np.array([row["count"] for row in seen])
    good = estimate_accuracies(np.array(patterns).reshape(-1, HEURISTICS), counts)
    accuracies = dict(zip(patterns, good.tolist()))
    share = min(1.0, sample / max(1, counts.sum()))
    drawn = documents.where(F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(1_000_000)) < share * 1_000_000)
    rows = drawn.select(text_col).mapInPandas(describe, "votes array<int>, features binary").collect()
    known = np.frombuffer(b"".join(row["features"] for row in rows), np.float32).reshape(-1, slots + 1)
    return QualityModel(*_fit(known, np.array([accuracies[tuple(row["votes"])] for row in rows])), accuracies)


def score_quality(documents: DataFrame, model: QualityModel, least: float = 0.5, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id_col, weak_label, score, keep`` of every document.

    ``weak_label`` is the probability of good by the heuristics alone, ``score``
    the trained scorer's; documents of at least ``least`` are kept.  Null texts
    and texts without words score 0.  Equal rows each return a row; other input
    columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = np.array([shared.value.score(text) for text in batch[text_col]], float)
            weak = [shared.value.accuracies.get(votes(text)) for text in batch[text_col]]
            yield pd.DataFrame({id_col: batch[id_col], "weak_label": weak, "score": scores, "keep": scores >= least})

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInPandas(
        score, f"`{id_col}` {kind}, weak_label double, score double, keep boolean")
