"""Toxicity scores from logistic regression fitted by FTRL-proximal.

A text's features are its distinct hashed words, word stems (the first four and
five letters, which inflected forms share), word pairs and skip-grams (pairs
with one word between).  The per-coordinate learning rates suit features of
very different frequency, and the L1 penalty leaves few weights, so the model
is small enough to travel with every task.

The model is fitted on at most ``sample`` labelled texts, in one task.

Edge cases: null and empty texts have no features and get the score of the
bias; without labelled toxic texts every score is 0; repeated labels count each;
other columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.shingles import MIX_1, mix
from paddock.llm.storage import store

BITS = 22
WORDS = re.compile(r"\w+")


class WordFeatures(dict):
    """Feature numbers of texts; hashes of up to ``limit`` words are kept."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit
        self.hashes = np.zeros((1024, 3), np.uint64)

    def __missing__(self, word: str) -> int:
        number = len(self)
        if number == len(self.hashes):
            self.hashes = np.concatenate([self.hashes, np.zeros_like(self.hashes)])
        self.hashes[number] = [xxhash.xxh3_64_intdigest(part, seed) for seed, part in
                               enumerate((word, word[:4], word[:5]))]
        self[word] = number
        return number

    def of(self, text: str | None) -> np.ndarray:
        """Feature numbers, repeats included; 0 is left to the bias."""
        if len(self) > self.limit:
            self.clear()
        words = WORDS.findall((text or "").lower())
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        hashes = self.hashes[numbers]
        whole = hashes[:, 0]
        pairs = mix(whole[:-1] * MIX_1 + whole[1:])
        skips = mix(whole[:-2] * MIX_1 - whole[2:])
        found = np.concatenate([hashes.ravel(), pairs, skips])
        return 1 + (found >> np.uint64(64 - BITS)).astype(np.int64)


class FtrlProximal:
    """Logistic regression on binary features, one coordinate step per text."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(2**BITS + 1), np.zeros(2**BITS + 1)

    def weights(self, features: np.ndarray) -> np.ndarray:
        z = self.z[features]
        kept = np.sign(z) * np.maximum(0, np.abs(z) - np.where(features > 0, self.l1, 0))
        return -kept / ((self.beta + np.sqrt(self.n[features])) / self.alpha + self.l2)

    def learn(self, features: np.ndarray, label: int) -> None:
        weights = self.weights(features)
        slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        n = self.n[features]
        self.z[features] += slope - (np.sqrt(n + slope**2) - np.sqrt(n)) / self.alpha * weights
        self.n[features] = n + slope**2


def fit_toxicity(labelled: DataFrame, passes: int = 3) -> pd.DataFrame:
    """Nonzero weights (feature, weight) from ``labelled`` (text, label)."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, rows = WordFeatures(), []
        for batch in batches:
            rows += [(np.append(0, np.unique(reader.of(text))).astype(np.int32), label)
                     for text, label in zip(batch["text"], batch["label"])]
        if not any(label for _, label in rows):
            return
        model, draw = FtrlProximal(), np.random.default_rng(1)
        rows.sort(key=lambda row: (len(row[0]), row[0].tobytes()))  # the same order for any layout
        for _ in range(passes):
            for at in draw.permutation(len(rows)):
                model.learn(*rows[at])
        weights = model.weights(np.arange(len(model.z)))
        kept = np.flatnonzero(weights)
        yield pd.DataFrame({"feature": kept, "weight": weights[kept]})

    return labelled.repartition(1).mapInPandas(fit, "feature int, weight double").toPandas()


def toxicity_column(model: pd.DataFrame, text: str = "text") -> Column:
    """The score of a text column, 0 to 1."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader, weights = WordFeatures(), np.zeros(2**BITS + 1)
        weights[model["feature"]] = model["weight"]
        weighed = weights != 0
        for texts in batches:
            sums = np.full(len(texts), weights[0] if len(model) else -np.inf)
            for i, text in enumerate(texts):
                features = reader.of(text)
                sums[i] += weights[np.unique(features[weighed[features]])].sum()
            yield pd.Series(1 / (1 + np.exp(-np.maximum(sums, -700))) * bool(len(model)))

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                   label_col: str = "toxic", score_col: str = "score", sample: int = 15_000) -> DataFrame:
    """``docs`` with a toxicity score, learned from ``labels`` (id_col, label_col)."""
    chosen = store(labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
                   .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
                   .orderBy(F.xxhash64("id"), "id", "label").limit(sample), "label-sample")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    model = fit_toxicity(texts.join(chosen, "id").select("text", "label"))
    return docs.withColumn(score_col, toxicity_column(model, text_col))
