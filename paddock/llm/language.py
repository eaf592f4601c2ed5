"""Language identification: first the family, then the language within it.

Texts become relative frequencies of hashed letter n-grams (one to three
letters, case folded, every run of other characters one gap).  Linear support
vector machines separate each pair of families, and within a family each pair
of its languages; at either level the class with the highest mean certainty
over its pairs wins.

The machines are fitted on a sample of about ``per_language`` labelled texts of
each language (a fixed bound, in expectation) inside one task, and only their weights
travel.

Edge cases: a text that is null or has no letter is ``und`` with score 0, also
when no labelled text exists; with one known language every other text gets
it with score 1; null labels are not learned from; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import store

UNDETERMINED = "und"

# Families of ISO 639-1 codes; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


class LetterGrams:
    """Unit vectors of hashed letter n-gram frequencies."""

    def __init__(self, size: int = 4096):
        self.size = size
        letters = np.zeros(0x110000, np.uint32)
        for point in range(0x110000):
            if (char := chr(point)).isalpha():
                letters[point] = ord(char.lower()[0])
        self.letters = letters

    def counts(self, text: str | None) -> np.ndarray | None:
        """How often each hashed n-gram occurs; None without letters."""
        points = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)
        letters = self.letters[points]
        seen = letters > 0
        if not seen.any():
            return None
        seen[1:] |= seen[:-1]  # one gap after each word
        one = letters[seen]
        total = np.zeros(self.size, np.int64)
        grams = one.copy()
        for width in range(3):
            if width:
                grams = grams[:-1] * np.uint32(0x01000193) ^ one[width:]
            mixed = (grams + np.uint32(width)) * np.uint32(0x9E3779B1)
            total += np.bincount((mixed >> np.uint32(16)) % np.uint32(self.size), minlength=self.size)
        return total

    def matrix(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """One row per text, and which rows hold letters."""
        rows, known = np.zeros((len(texts), self.size), np.float32), np.zeros(len(texts), bool)
        for i, text in enumerate(texts):
            counts = self.counts(text)
            if counts is not None:
                rows[i], known[i] = np.sqrt(counts / counts.sum()), True
        return rows, known


def fit_machine(rows: np.ndarray, first: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights and bias of a linear machine; positive where ``first`` is true.

    Minimises the squared hinge loss, both classes weighing alike, by
    accelerated gradient steps.
    """
    sign = np.where(first, 1.0, -1.0).astype(np.float32)
    share = np.where(first, 0.5 / first.sum(), 0.5 / (~first).sum()).astype(np.float32)
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (rows @ ahead))
        gradient = -2 * rows.T @ (share * sign * short) + penalty * ahead
        moved = ahead - gradient / np.float32(4 + penalty)  # rows have length sqrt(2)
        ahead = moved + np.float32(step / (step + 3)) * (moved - weights)
        weights = moved
    return weights


def fit_pairs(rows: np.ndarray, classes: np.ndarray, level: str) -> list[tuple]:
    """(level, first, second, weights) for each pair of classes."""
    fitted = []
    for first, second in combinations(sorted(set(classes)), 2):
        chosen = (classes == first) | (classes == second)
        fitted.append((level, first, second, fit_machine(rows[chosen], classes[chosen] == first)))
    return fitted


def fit_languages(labelled: DataFrame, per_language: int = 1000, size: int = 4096) -> pd.DataFrame:
    """Machines (level, first, second, weights) from ``labelled`` (id, text, lang).

    The level is ``family``, or the family whose languages a machine separates;
    a class without rival stands alone with null ``second``.
    """
    labelled = labelled.filter("lang is not null")
    totals = store(labelled.groupBy("lang").count(), "language-totals")  # a row per language
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.lit(1_000_000 * per_language) / F.col("count")
    sample = labelled.join(totals, "lang").filter(draw).select("text", "lang")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, parts, names = LetterGrams(size), [], []
        for batch in batches:
            rows, known = grams.matrix(batch["text"].tolist())
            parts.append(rows[known])
            names.extend(batch["lang"][known])
        if not names:
            return
        rows, names = np.concatenate(parts), np.array(names, object)
        families = np.array([family_of(name) for name in names], object)
        machines = fit_pairs(rows, families, "family")
        for family in sorted(set(families)):
            own = families == family
            machines += [("family", family, None, None)]
            machines += [(family, name, None, None) for name in sorted(set(names[own]))]
            machines += fit_pairs(rows[own], names[own], family)
        yield pd.DataFrame(machines, columns=["level", "first", "second", "weights"])

    return sample.repartition(1).mapInPandas(
        fit, "level string, first string, second string, weights array<float>").toPandas()


class LanguageModel:
    """Predicts languages with fitted machines."""

    def __init__(self, machines: pd.DataFrame, size: int = 4096):
        self.grams = LetterGrams(size)
        self.levels = {}
        for level, own in machines.groupby("level"):
            alone = own["second"].isna()
            pairs = own[~alone]
            classes = own["first"][alone].tolist()
            self.levels[level] = (classes, [(classes.index(a), classes.index(b)) for a, b in zip(pairs["first"], pairs["second"])],
                                  np.array(pairs["weights"].tolist(), np.float32).reshape(len(pairs), size + 1))

    def _choose(self, level: str, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best class of each row at one level, and its certainty."""
        classes, pairs, weights = self.levels[level]
        certain = np.zeros((len(rows), len(classes)))
        for (a, b), machine in zip(pairs, weights):
            first = 1 / (1 + np.exp(-4 * np.clip(rows @ machine[:-1] + machine[-1], -20, 20)))
            certain[:, a] += first
            certain[:, b] += 1 - first
        certain = certain / (len(classes) - 1) if pairs else certain + 1
        best = certain.argmax(axis=1)
        return np.array(classes, object)[best], certain[np.arange(len(rows)), best]

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if self.levels:
            rows, known = self.grams.matrix(texts)
            families, certainty = self._choose("family", rows)
            for family in set(families[known]):
                own = known & (families == family)
                names[own], within = self._choose(family, rows[own])
                scores[own] = certainty[own] * within
        return pd.DataFrame({"lang_pred": names, "score": scores})


def language_column(machines: pd.DataFrame, text: str = "text", block: int = 1000) -> Column:
    """struct(lang_pred, score) of a text column."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(machines)
        for texts in batches:
            values = texts.tolist()
            yield pd.concat([model.predict(values[at:at + block]) for at in range(0, len(values), block)])

    # Else a filter on the result would run the model a second time, in more workers.
    return predict.asNondeterministic()(text)


def identify_languages(docs: DataFrame, learn_from: Column, text_col: str = "text", lang_col: str = "lang",
                       id_col: str = "doc_id", per_language: int = 1000) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learned from its rows that
    fulfil ``learn_from``."""
    labelled = docs.filter(learn_from).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                              F.col(lang_col).alias("lang"))
    machines = fit_languages(labelled, per_language)
    return (docs.withColumn("__language", language_column(machines, text_col))
            .select(*[docs[name] for name in docs.columns if name not in ("lang_pred", "score")], "__language.*"))
