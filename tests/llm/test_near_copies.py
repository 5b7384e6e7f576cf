import random

import numpy as np
import pytest

from tests.llm.texts import corpus, frame, sentence
from tillroll.llm import near_copies


def test_registers_estimate_probability_similarity():
    rng = np.random.default_rng(4)
    items = rng.integers(0, 2**63, 40).astype(np.uint64)
    v, w = rng.integers(0, 4, 40).astype(float), rng.integers(0, 4, 40).astype(float)
    both = np.flatnonzero((v > 0) & (w > 0))
    want = sum(1 / np.maximum(v / v[i], w / w[i]).sum() for i in both)
    a, b = (near_copies.registers(items[x > 0], x[x > 0], 20_000) for x in (v, w))
    assert (a == b).mean() == pytest.approx(want, abs=0.015)


def expected(rows):
    """Connected texts by comparing all with all."""
    sets = {i: set(near_copies.shingles(t)[0].tolist()) if t else set() for i, t, _ in rows}
    root = {i: i for i in sets}

    def top(x):
        return x if root[x] == x else top(root[x])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                root[max(top(a), top(b))] = min(top(a), top(b))
    return {i: top(i) for i in sets}


def test_classes_match_comparing_all_pairs(spark):
    rng, rows = random.Random(7), corpus(n=30)
    for group, size in enumerate((2, 3, 25, 60)):  # altered copies, more and more unlike the first
        words = sentence(rng, 120).split()
        for i in range(size):
            copy = list(words)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = f"n{rng.random()}"
            rows.append((1000 * (group + 1) + i, " ".join(copy), "a"))
    rows += [(9000 + i, "a b c", "a") for i in range(3)]
    docs = frame(spark, rows)
    assert {r.doc_id: r.class_id for r in near_copies.text_classes(docs).collect()} == expected(rows)
    kept = near_copies.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(expected(rows).values()))


def test_copies_far_from_the_commonest_text_are_connected(spark):
    rng, rows = random.Random(1), []
    copies = [sentence(rng, 400).split()]
    for i in range(400):  # copies of copies, with up to 12 words replaced each time
        copy = list(rng.choice(copies))
        for _ in range(rng.randrange(0, 13)):
            copy[rng.randrange(len(copy))] = f"n{rng.random()}"
        copies.append(copy)
        rows.append((i, " ".join(copy), "a"))
    assert {r.doc_id: r.class_id for r in near_copies.text_classes(frame(spark, rows)).collect()} == expected(rows)


def test_repeated_passages_do_not_hide_copies(spark):
    rng, rows = random.Random(2), []
    for i in range(0, 40, 4):
        text, line = sentence(rng, 500), sentence(rng, 10)
        half = " ".join(text.split()[:250])
        rows += [(i, text, "a"), (i + 1, f"{text} {line}" + f" {line}" * 300, "a"), (i + 2, f"{text}" + f" {half}" * 50, "a")]
    assert {r.doc_id: r.class_id for r in near_copies.text_classes(frame(spark, rows)).collect()} == {i: i - i % 4 for i, _, _ in rows}


def test_odd_tables(spark):
    docs = frame(spark, [(None, "a b c d e f", "a"), (1, None, "a"), (2, "", "a"), (3, "a b c d e f", "a")])
    assert near_copies.text_classes(docs.limit(0)).count() == 0
    assert near_copies.text_classes(docs).count() == 4


def test_repeated_and_missing_ids(spark):
    rng = random.Random(3)
    one, two, three = (sentence(rng, 60) for _ in range(3))
    rows = [(1, one, "a"), (5, one + " end", "a"), (5, two, "a"), (None, three, "a"), (None, three + " end", "a"), (None, two, "a"), (7, "", "a")]
    kept = near_copies.one_of_each(frame(spark, rows + rows[:6])).collect()
    assert len(kept) == 4 and {(r.doc_id, r.text) for r in kept} - {(None, three), (None, three + " end")} == {(1, one), (5, two), (7, "")}
