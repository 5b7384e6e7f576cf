"""Find toxic texts with a small convolutional network, trained in numpy.

A word's vector is the mean of hashed vectors of itself and its character n-grams, so new
forms of a known stem are recognised. One of their dimensions starts from how much more often
toxic texts hold the word part, as a few words in a long text are too faint a start otherwise. Filters over one, two and three words slide over the
text, the highest response of each counts (max pooling), and a logistic layer weighs them. How high
the outcome has to be is calibrated for each language, which is told from the text's own words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.labelled import held_out, logistic, training_texts

#: Texts of each label to learn from, at most.
PER_CLASS = 2000
BUCKETS, WIDTH = 1 << 17, 8
#: Number of filters by the words that they span.
FILTERS = {1: 6, 2: 4, 3: 4}
#: Words whose responses a scorer keeps before it starts afresh.
KNOWN = 200_000
#: Frequent words that tell languages apart.
COMMON_WORDS = {
    "en": {"the", "of", "and", "to", "in", "is", "that", "it", "was", "for", "with", "are"},
    "de": {"der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "nicht", "ein", "sich"},
    "fr": {"le", "la", "les", "et", "des", "une", "est", "dans", "que", "pour", "qui", "sur"},
    "es": {"el", "los", "las", "y", "del", "una", "por", "con", "para", "como", "se", "un"},
}
_WORD = re.compile(r"[^\W_]+")


def buckets_of(word: str) -> list[int]:
    """The hash buckets of a word and of its runs of four and five characters, ends marked."""
    marked = f"<{word}>"
    parts = {marked} | {marked[i:i + n] for n in (4, 5) for i in range(len(marked) - n + 1)}
    return [crc32(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in parts]


class Words:
    """Numbers for words, and their hash buckets laid end to end; number 0 is no word.

    The frequent words of each language come first, so that small numbers tell the language.
    """

    def __init__(self):
        self.number, self.flat, self.ends = {"": 0}, [BUCKETS], [0, 1]
        self.of(" ".join(w for words in COMMON_WORDS.values() for w in words))
        self.telling = np.zeros((len(self.number), len(COMMON_WORDS)))
        for k, words in enumerate(COMMON_WORDS.values()):
            self.telling[[self.number[w] for w in words], k] = 1

    def of(self, text: str) -> np.ndarray:
        words = _WORD.findall(text.lower())
        for w in words:
            if w not in self.number:
                self.number[w] = len(self.number)
                self.flat += buckets_of(w)
                self.ends.append(len(self.flat))
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def language(self, row: np.ndarray) -> str:
        """The language whose frequent words a text holds most often; '' if it has none."""
        hits = np.bincount(row[row < len(self.telling)], minlength=len(self.telling)) @ self.telling
        return list(COMMON_WORDS)[int(hits.argmax())] if hits.any() else ""


class ToxicityModel:
    """Fitted on texts and labels; ``score`` gives each text a score whose limit is the same in every language."""

    def __init__(self, texts: list[str], labels: np.ndarray, limit: float = 0.3, passes: int = 5):
        rng = np.random.default_rng(0)
        self.limit = limit
        self.vectors = np.r_[rng.normal(0, 0.1, (BUCKETS, WIDTH)), np.zeros((1, WIDTH))].astype("f4")
        self.filters = {k: rng.normal(0, 0.1, (k, WIDTH, n)).astype("f4") for k, n in FILTERS.items()}
        for f in self.filters.values():
            f[:, 0, ::2] += 1
        self.bias = np.zeros(sum(FILTERS.values()), "f4")
        self.out, self.base = rng.normal(0.2, 0.1, sum(FILTERS.values())).astype("f4"), 0.0
        self.limits = {}
        if len(set(labels.tolist())) == 2:
            words = Words()
            rows = [words.of(t) for t in texts]
            flat, ends = np.array(words.flat), np.array(words.ends)
            unseen = (np.arange(len(rows)) % 5 == 4) & (len(rows) >= 50)
            self.vectors[:, 0] = self._lean(rows, labels, np.flatnonzero(~unseen), flat, ends)
            self._train(rows, labels, np.flatnonzero(~unseen), flat, ends, passes, rng)
            self._calibrate(texts, labels, np.flatnonzero(unseen if unseen.any() else ~unseen))
        self.responses = self._responses()

    def _responses(self) -> np.ndarray:
        """What each bucket adds to each filter at each of its places: convolution by adding up."""
        return np.concatenate([self.vectors @ f[j] for f in self.filters.values() for j in range(len(f))], axis=1)

    def _pooled(self, each: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest response per text and filter, from responses by word."""
        out, at = [], 0
        for k, n in FILTERS.items():
            total = each[:, at:at + n].copy()
            for j in range(1, k):
                total[:-j] += each[j:, at + j * n:at + (j + 1) * n]
            out.append(total)
            at += k * n
        total = np.concatenate(out, axis=1)
        return np.maximum.reduceat(total, starts, axis=0), total

    def _lean(self, rows, labels, chosen, flat, ends) -> np.ndarray:
        """How far each bucket leans towards toxic texts: the log of the ratio of texts that hold it, less for few texts."""
        held = np.zeros((2, BUCKETS + 1))
        for i in chosen:
            words = np.unique(rows[i])
            here = np.unique(np.concatenate([flat[ends[w]:ends[w + 1]] for w in words] or [flat[:1]]))
            held[labels[i], here] += 1
        share = [(held[y] + 1) / ((labels[chosen] == y).sum() + 2) for y in (0, 1)]
        lean = np.log(share[1] / share[0]) * held.sum(axis=0) / (held.sum(axis=0) + 3)
        lean[BUCKETS] = 0
        return lean

    def _train(self, rows, labels, chosen, flat, ends, passes, rng) -> None:
        """Stochastic gradient steps, each scaled by the gradients seen so far (Adagrad)."""
        seen = {"v": np.full((BUCKETS + 1, 1), 1e-3, "f4"), "b": 1e-3, "o": 1e-3, "base": 1e-3} | {k: 1e-3 for k in FILTERS}
        weigh = {y: len(chosen) / (2 * max(1, (labels[chosen] == y).sum())) for y in (0, 1)}
        for _ in range(passes):
            order = rng.permutation(chosen)
            for at in range(0, len(order), 24):
                part = order[at:at + 24]
                # Two empty words end each text, so that no filter reaches into the next.
                texts = [np.r_[rows[i], 0, 0] for i in part]
                starts = np.r_[0, np.cumsum([len(t) for t in texts])[:-1]]
                words, back = np.unique(np.concatenate(texts), return_inverse=True)
                count = ends[words + 1] - ends[words]
                heads = np.r_[0, np.cumsum(count)[:-1]]
                parts = flat[np.repeat(ends[words] - heads, count) + np.arange(count.sum())]
                vectors = np.add.reduceat(self.vectors[parts], heads, axis=0) / count[:, None].astype("f4")
                each = np.concatenate([vectors @ f[j] for f in self.filters.values() for j in range(len(f))], axis=1)[back]
                top, total = self._pooled(each, starts)
                active = np.maximum(top + self.bias, 0)
                wrong = ((logistic(active @ self.out + self.base) - labels[part]) * np.array([weigh[y] for y in labels[part]]) / len(part)).astype("f4")
                to_top = wrong[:, None] * self.out[None, :] * (active > 0)
                stops = np.r_[starts[1:], len(total)]
                best = np.array([s + total[s:e].argmax(axis=0) for s, e in zip(starts, stops)])
                to_words, f0 = np.zeros_like(vectors), 0
                for k, n in FILTERS.items():
                    change = np.zeros_like(self.filters[k])
                    for j in range(k):
                        place = back[np.minimum(best[:, f0:f0 + n] + j, len(back) - 1)]
                        g = to_top[:, f0:f0 + n]
                        change[j] = np.einsum("tfd,tf->df", vectors[place], g)
                        np.add.at(to_words, place.ravel(), (g[:, :, None] * self.filters[k][j].T[None]).reshape(-1, WIDTH))
                    seen[k] = seen[k] + change**2
                    self.filters[k] -= 0.05 * change / np.sqrt(seen[k])
                    f0 += n
                own = np.repeat(np.arange(len(words)), count)
                moved = np.abs(to_words).sum(axis=1)[own] > 0
                own, at_bucket = own[moved], parts[moved]
                g = to_words[own] / count[own][:, None]
                np.add.at(seen["v"], at_bucket, np.mean(g**2, axis=1, keepdims=True))
                np.subtract.at(self.vectors, at_bucket, 0.05 * g / np.sqrt(seen["v"][at_bucket]))
                self.vectors[BUCKETS] = 0
                for name, grad in (("o", active.T @ wrong), ("b", to_top.sum(axis=0)), ("base", wrong.sum())):
                    seen[name] = seen[name] + grad**2
                    step = 0.05 * grad / np.sqrt(seen[name])
                    if name == "o":
                        self.out -= step
                    elif name == "b":
                        self.bias -= step
                    else:
                        self.base -= float(step)

    def _calibrate(self, texts, labels, chosen) -> None:
        """Per language the outcome that parts its texts best, from texts not trained on; 'all' for other texts."""
        self.responses = self._responses()
        outcome, languages = self.outcomes([texts[i] for i in chosen])
        for name in ("all", *COMMON_WORDS):
            own = np.array([name in ("all", k) for k in languages])
            x, y = outcome[own], labels[chosen][own]
            if min((y == 0).sum(), (y == 1).sum()) < 5 and name != "all":
                continue
            at = np.sort(x)
            cuts = np.r_[at[0] - 1, (at[1:] + at[:-1]) / 2, at[-1] + 1]
            right = np.array([np.mean((x >= c)[y == 1]) * (y == 1).any() + 2 * np.mean((x < c)[y == 0]) * (y == 0).any() for c in cuts])
            good = cuts[right >= right.max() - 1e-9]
            self.limits[name] = float((good.min() + good.max()) / 2)

    def outcomes(self, texts: list[str]) -> tuple[np.ndarray, list[str]]:
        """The network's outcome and the language of each text."""
        if not hasattr(self, "words") or len(self.words.number) > KNOWN:
            self.words, self.table, self.filled = Words(), np.zeros((KNOWN // 8, self.responses.shape[1]), "f4"), 0
        out, languages = [], []
        for text in texts:
            row = self.words.of(text)
            n = len(self.words.number)
            if n > self.filled:
                if n > len(self.table):
                    self.table = np.r_[self.table, np.zeros((max(n, len(self.table)), self.table.shape[1]), "f4")]
                ends = np.array(self.words.ends[self.filled:n + 1])
                parts = np.array(self.words.flat[ends[0]:])
                self.table[self.filled:n] = np.add.reduceat(self.responses[parts], ends[:-1] - ends[0], axis=0) / np.diff(ends)[:, None]
                self.filled = n
            top = np.full(len(self.bias), -np.inf, "f4")
            for i in range(0, max(1, len(row)), 100_000):  # a very long text in parts that overlap
                top = np.maximum(top, self._pooled(self.table[np.r_[row[i:i + 100_002], 0, 0]], np.zeros(1, int))[0][0])
            out.append(float(np.maximum(top + self.bias, 0) @ self.out + self.base))
            languages.append(self.words.language(row))
        return np.array(out), languages

    def score(self, texts: list[str]) -> np.ndarray:
        if not self.limits:
            return np.zeros(len(texts))
        outcome, languages = self.outcomes(texts)
        limits = np.array([self.limits.get(k, self.limits["all"]) for k in languages])
        return logistic(outcome - limits + np.log(self.limit / (1 - self.limit)))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("words", "table", "filled")}


def toxicity_scores(docs: DataFrame, labels: DataFrame, limit: float = 0.3) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from ``limit`` on).

    Learns from labels outside the held-out quarter only, and scores whole texts; a null text
    is scored as an empty one. Without labels of both kinds, every score is 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(ToxicityModel(*training_texts(docs, labels, "toxic", PER_CLASS), limit))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.value.score(["" if t is None else t for t in batch]), dtype=float)

    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.pandas_udf(score, "double")("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= limit).cast("int"))
