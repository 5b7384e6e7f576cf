import random
from zlib import crc32

import numpy as np

from tests.llm.texts import frame, sentence
from tillroll.llm import labelled, quality_classifier, toxicity


def test_hinge_loss_model_meets_its_optimality_conditions():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 5))
    y = (x[:, 0] + 0.3 * rng.normal(size=60) > 0).astype(int)
    w = quality_classifier.descend([np.arange(5)] * 60, list(x), y, 5, passes=3000)

    def loss(v):
        return v @ v / 2 + np.maximum(0, 1 - (2 * y - 1) * (x @ v)).sum()

    assert all(loss(w) <= loss(w + 0.01 * rng.normal(size=5)) + 1e-6 for _ in range(200))


def scored(spark, make, job, column):
    """Texts made for the test: a third of each language is of the kind to be found."""
    rng, rows, labels = random.Random(8), [], []
    for i in range(600):
        label = int(rng.random() < 0.35)
        rows.append((i, make(rng, label), "a"))
        labels.append((i, label, "z"))
    rows += [(1000, None, "a"), (1001, "", "a"), (None, "one", "a"), (1002, "word " * 150_000, "a")]
    labels += [(1, None, "z"), (None, 1, "z"), (3000, 1, "z")]
    got = job(frame(spark, rows), spark.createDataFrame(labels, f"doc_id long, {column} int, lang string")).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all(r.held_out == (r.doc_id is not None and crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    truth = dict((i, y) for i, y, _ in labels[:600])
    held = [(r.predicted, truth[r.doc_id]) for r in got if r.held_out and r.doc_id in truth]
    return np.mean([p == y for p, y in held])


def test_quality_of_held_out_texts(spark):
    def make(rng, good):
        words = sentence(rng, rng.randrange(30, 90), 400).split()
        return " ".join(words if good else rng.choice(([w + "###" for w in words], [w for w in words for _ in range(6)])))

    assert scored(spark, make, quality_classifier.quality_scores, "quality") > 0.95


def test_toxicity_of_held_out_texts(spark):
    def make(rng, toxic):
        words = sentence(rng, rng.randrange(30, 90), 400).split() + rng.choice((["the", "of"], ["der", "und"]))
        for _ in range(3 * toxic):  # a made-up stem with endings not seen before
            words[rng.randrange(len(words))] = f"grubbel{rng.randrange(10**6)}"
        return " ".join(words)

    assert scored(spark, make, toxicity.toxicity_scores, "toxic") > 0.95


def test_nothing_to_learn_from(spark):
    docs, labels = frame(spark, [(1, "a b", "a")]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.score for r in quality_classifier.quality_scores(docs, labels).collect()] == [0.5]
    assert [r.score for r in toxicity.toxicity_scores(docs, labels).collect()] == [0.0]
    assert quality_classifier.quality_scores(docs.limit(0), labels).count() == 0
    assert labelled.training_texts(docs, labels, "toxic", 5)[0] == []
