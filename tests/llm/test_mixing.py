import re
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.texts import corpus, frame
from tillroll.llm import mixing


def test_highest_quotients_match_a_seat_by_seat_count():
    rng = np.random.default_rng(1)
    for _ in range(50):
        votes, limits, seats = rng.integers(0, 50, 8).astype(float), rng.integers(0, 40, 8), int(rng.integers(0, 200))
        want = np.zeros(8, int)
        for _ in range(min(seats, int(limits[votes > 0].sum()))):
            want[np.argmax(np.where((want < limits) & (votes > 0), votes / (2 * want + 1), -1))] += 1
        got = mixing.highest_quotients(votes, seats, limits)
        assert got.sum() == want.sum() and sorted(votes / (2 * got + 1)) == pytest.approx(sorted(votes / (2 * want + 1)))


def test_targets_stop_at_three_times_a_source():
    assert mixing.capped_targets([10, 90, 0], [1, 1, 1]) == [30, 70, 0]
    assert sum(mixing.capped_targets([5, 5, 90], [1, 2, 3])) == pytest.approx(100)


def test_each_source_comes_near_its_target(spark):
    rows = corpus()
    got = {r.doc_id: r for r in mixing.document_shares(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    taken, size = defaultdict(int), defaultdict(int)
    for i, text, source in rows:
        assert got[i]["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert 0 <= got[i].taken <= 3 * got[i]["size"]
        taken[source] += got[i].taken
        size[source] += got[i]["size"]
    for i, _, source in rows:
        assert got[i].source_size == size[source] and abs(taken[source] - got[i].target) <= 32
    again = {r.doc_id: r.taken for r in mixing.document_shares(frame(spark, rows[::-1]).repartition(5)).collect()}
    assert again == {i: r.taken for i, r in got.items()}


def test_mixed_documents_hold_the_words_taken(spark):
    docs = frame(spark, corpus())
    got, want = defaultdict(int), {r.doc_id: r.taken for r in mixing.document_shares(docs).collect() if r.taken}
    out = mixing.mixed_documents(docs)
    assert out.columns == docs.columns
    texts = {i: t for i, t, _ in corpus()}
    for r in out.collect():
        assert texts[r.doc_id].startswith(r.text) and r.n_chars == len(r.text)
        got[r.doc_id] += len(r.text.split())
    assert got == want
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
