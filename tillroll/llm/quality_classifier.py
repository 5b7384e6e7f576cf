"""Score text quality with Naive Bayes support vectors.

A text is the set of n-grams it holds: words, runs of three characters, and runs of one word repeated.
Each n-gram's indicator is scaled by how much more often it stands in good texts than in poor
ones (the log of the ratio of counts), and a linear model with hinge loss is fitted to that by dual
coordinate descent. A sigmoid fitted on texts that the model hasn't seen turns margins into scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labelled import held_out, logistic, sigmoid_fit, training_texts

#: Texts of each label to learn from, at most.
PER_CLASS = 2500
#: Learn n-grams that stand in so many of the texts at least, and so many of them at most.
LEAST_TEXTS, MOST_GRAMS = 4, 150_000


def grams(text: str) -> set:
    """The n-grams of a text; words are strings, characters and repeats are tuples."""
    words = text.split()
    out = set(words)
    out.update(zip(text, text[1:], text[2:]))
    same = bytes(map(eq, words, words[1:]))  # 1 where a word is its predecessor again
    out.update((n,) for n in range(1, 7) if b"\x01" * n in same)
    return out


def descend(rows: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, size: int, cost: float = 1.0, passes: int = 12) -> np.ndarray:
    """The weights of a linear hinge-loss model with L2 penalty, one dual variable at a time."""
    weights, dual, y = np.zeros(size), np.zeros(len(rows)), 2 * labels - 1
    square, rng = [max(float(v @ v), 1e-12) for v in values], np.random.default_rng(0)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            slope = y[i] * float(weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - slope / square[i], 0.0), cost)
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * y[i] * values[i]
                dual[i] = new
    return weights


class QualityModel:
    """Fitted on texts and labels; ``score`` gives each text the probability of label 1."""

    def __init__(self, texts: list[str], labels: np.ndarray):
        sets = [grams(t) for t in texts]
        many = Counter(g for s in sets for g in s)
        known = sorted((g for g, n in many.items() if n >= LEAST_TEXTS), key=lambda g: (-many[g], str(g)))[:MOST_GRAMS]
        self.place = {g: i for i, g in enumerate(known)}
        rows = [self._places(s) for s in sets]
        self.slope, self.offset = 1.0, 0.0
        if len(set(labels.tolist())) < 2:  # nothing to tell apart
            self.ratio, self.weights = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
            return
        unseen = np.arange(len(rows)) % 4 == 3
        if len(set(labels[~unseen].tolist())) == 2 and len(set(labels[unseen].tolist())) == 2:
            self._fit([r for r, u in zip(rows, unseen) if not u], labels[~unseen])
            self.slope, self.offset = sigmoid_fit(np.array([self._margin(r) for r, u in zip(rows, unseen) if u]), labels[unseen])
        self._fit(rows, labels)

    def _places(self, found: set) -> np.ndarray:
        """Places of known n-grams; the last place stands for the constant."""
        return np.array([*map(self.place.__getitem__, found & self.place.keys()), len(self.place)], np.int64)

    def _fit(self, rows: list[np.ndarray], labels: np.ndarray) -> None:
        size = len(self.place) + 1
        good, poor = (1 + np.bincount(np.concatenate([r for r, y in zip(rows, labels) if y == k]), minlength=size) for k in (1, 0))
        self.ratio = np.log((good / good.sum()) / (poor / poor.sum()))
        self.ratio[-1] = 1.0
        self.weights = descend(rows, [self._scaled(r) for r in rows], labels, size)

    def _scaled(self, row: np.ndarray) -> np.ndarray:
        """The scaled indicators of a text, at length 1 whatever the length of the text."""
        value = self.ratio[row]
        return value / max(float(np.sqrt(value @ value)), 1e-12)

    def _margin(self, row: np.ndarray) -> float:
        return float(self.weights[row] @ self._scaled(row))

    def score(self, texts: list[str]) -> np.ndarray:
        return logistic(self.slope * np.array([self._margin(self._places(grams(t))) for t in texts], float) + self.offset)


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from ``least`` on).

    Learns from labels outside the held-out quarter only, and scores whole texts; a null text
    is scored as an empty one. Without labels of both kinds, every score is 0.5.
    """
    model = docs.sparkSession.sparkContext.broadcast(QualityModel(*training_texts(docs, labels, "quality", PER_CLASS)))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.value.score(["" if t is None else t for t in batch]), dtype=float)

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.pandas_udf(score, "double")("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least).cast("int"))
