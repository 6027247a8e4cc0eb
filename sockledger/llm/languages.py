"""Language identification by error-correcting output codes.

Every language has a codeword of bits.  For each bit a binary classifier over
byte n-grams tells the languages with a 1 from those with a 0.  A text's bits
need not all be right: it gets the language whose codeword is nearest, where
every bit's loss is weighted by how well that bit's classifier knows the
language.  If two codewords are about equally near, the text is ambiguous.

Training is counting: the classifiers follow in closed form from each language's
n-gram frequencies, which Spark sums over all training texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sockledger.llm.grams import gram_counts

UNKNOWN = "und"
#: Up to this many languages every way to split them in two is a bit.
EXHAUSTIVE = 6


def codewords(languages: int, seed: int = 1) -> np.ndarray:
    """One row of +1 and -1 per language; every column has both."""
    if languages <= EXHAUSTIVE:
        columns = [(1, *rest) for rest in product((1, -1), repeat=max(0, languages - 1)) if -1 in rest]
        return np.array(columns, int).reshape(len(columns), languages).T
    bits = 10 * int(np.ceil(np.log2(languages)))
    draws = np.random.default_rng(seed).choice([-1, 1], (200, languages, bits))
    apart = [np.min((bits - code @ code.T + 2 * bits * np.eye(languages)) / 2) for code in draws]
    code = draws[int(np.argmax(apart))]
    return code[:, np.abs(code.sum(axis=0)) < languages]


@dataclass
class LanguageModel:
    """Codewords, the bits' n-gram weights, and each bit's weight for each language."""

    languages: list[str]
    code: np.ndarray
    grams: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None, margin: float) -> tuple[str, float, bool]:
        """Language, its share of the belief (0 to 1), and whether the runner-up is within ``margin``."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        counts = gram_counts(text.lower(), len(self.grams))
        evidence = counts @ self.grams / np.sqrt(max(1, counts.sum()))
        losses = np.sum(self.trust * np.logaddexp(0, -self.code * evidence), axis=1)
        belief = np.exp(losses.min() - losses)
        belief /= belief.sum()
        best = int(np.argmin(losses))
        second = max((b for i, b in enumerate(belief) if i != best), default=0.0)
        return self.languages[best], float(belief[best]), bool(belief[best] - second < margin)


def train_languages(documents: DataFrame, slots: int = 1 << 14, text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Learn from every row that has a text and a language.

    The driver receives ``slots`` counts per language, whatever the number of rows.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = defaultdict(lambda: np.zeros(slots, np.int64))
        for batch in batches:
            for text, lang in zip(batch[text_col], batch[lang_col]):
                totals[lang] += gram_counts(text.lower(), slots)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "slot": used, "n": counts[used]})

    labelled = documents.select(text_col, F.col(lang_col).cast("string").alias(lang_col)).dropna()
    sums = labelled.mapInPandas(count, "lang string, slot bigint, n bigint").groupBy("lang", "slot").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(sums["lang"].unique())
    counts = np.ones((len(languages), slots))
    np.add.at(counts, (np.searchsorted(languages, sums["lang"]) if languages else [], sums["slot"].astype(int)), sums["n"])
    shares = counts / counts.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    side = lambda sign: ((code == sign).T @ shares) / (code == sign).sum(axis=0)[:, None]
    grams = np.log(side(1) / side(-1)).T
    trust = np.maximum(code * (shares @ grams), 1e-9)
    return LanguageModel(languages, code, grams.astype(np.float32), trust / trust.sum(axis=1, keepdims=True))


def identify_languages(documents: DataFrame, model: LanguageModel, margin: float = 0.2,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score, ambiguous`` of every document, from its text alone.

    ``score`` is the winner's share of the belief.  A null text, one without any
    letter, and every text under a model that learned no language get ``und``,
    score 0 and count as ambiguous.  Equal rows each return a row; other input
    columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([shared.value.predict(text, margin) for text in batch[text_col]],
                                 columns=["lang_pred", "score", "ambiguous"])
            found.insert(0, id_col, batch[id_col].to_numpy())
            yield found

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, text_col).mapInPandas(
        predict, f"`{id_col}` {kind}, lang_pred string, score double, ambiguous boolean")
