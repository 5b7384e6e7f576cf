import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import corpus, frame, sentence
from tillroll.llm import repeated_bytes


def expected(rows, length):
    """Look up every string of every text in a table of all strings."""
    texts = [(i, (t or "").encode()) for i, t, _ in rows]
    often = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if often[t[k:k + length]] > 1:
                gone[k:k + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = int((gone[:-1] & ~np.r_[False, gone[:-1]][:len(t)]).sum())
        out.append((i, len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace")))
    return sorted(out)


@pytest.mark.parametrize("part", [1 << 19, 700])
def test_removed_bytes_match_a_table_of_all_strings(spark, monkeypatch, part):
    monkeypatch.setattr(repeated_bytes, "PART", part)
    rng = random.Random(11)
    passages = [sentence(rng, n) for n in (65, 75, 90, 120, 300)]
    rows = corpus(n=20) + [(100 + i, f"{sentence(rng, rng.randrange(60))} {rng.choice(passages)} {sentence(rng, rng.randrange(60))} {rng.choice(passages)}", "a") for i in range(40)]
    for i in range(12):  # altered copies
        words = passages[-1].split()
        words[rng.randrange(300)] = "x"
        rows.append((200 + i, " ".join(words), "b"))
    exact = sentence(rng, 100)[:400]
    rows += [(300, exact, "a"), (301, "é" + exact + "ü", "a"), (302, exact[:399], "a"), (303, "ab" * 500, "a"), (304, "z" * 401, "a"), (305, "q" * 400, "a"), (306, "ab" * 150 + exact, "a")]
    got = sorted(tuple(r) for r in repeated_bytes.repeat_report(frame(spark, rows).repartition(3)).collect())
    assert got == expected(rows, 400)


def test_odd_tables(spark):
    text = sentence(random.Random(1), 100)
    docs = frame(spark, [(None, text, "a"), (1, text, "a"), (1, text, "a"), (1, text[:450] + "!", "a"), (2, None, "a")])
    assert sorted((r.doc_id or 0, r.n_bytes - r.n_removed) for r in repeated_bytes.repeat_report(docs).collect()) == [(0, 0), (1, 0), (1, 0), (1, 1), (2, 0)]
    assert repeated_bytes.repeat_report(docs.limit(0)).count() == 0
