"""Labelled texts for training classifiers, and the split that keeps some labels back."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, seed: int = 5) -> tuple[list[str], np.ndarray]:
    """At most ``per_class`` texts of each of the labels 0 and 1, in a seeded order, with their labels.

    The chosen ids are few by that bound, so documents meet them without being shuffled.
    Rows without id, label or text teach nothing.
    """
    usable = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label")).distinct()
    order = F.xxhash64(F.lit(seed), "doc_id")
    chosen = [usable.filter(F.col("label") == y).orderBy(order, "doc_id").limit(per_class) for y in (0, 1)]
    rows = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "label").collect()
    rows.sort(key=lambda r: (hash((r["doc_id"], seed)), r["text"]))  # mixes the classes, alike in every run
    return [r["text"] for r in rows], np.array([r["label"] for r in rows], int)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def sigmoid_fit(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt's method, by Newton steps)."""
    pos, neg = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (pos + 1) / (pos + 2), 1 / (neg + 2))
    x, beta = np.c_[margins, np.ones(len(margins))], np.array([1.0, 0.0])
    for _ in range(50):
        p = logistic(x @ beta)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (beta - [1, 0]))
        beta = beta - np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])
