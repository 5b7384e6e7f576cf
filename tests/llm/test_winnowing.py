import hashlib
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.texts import corpus, frame
from tillroll.llm import winnowing


def test_neighbours_edits_and_equal_texts(spark):
    rows = [(3 * i, t, s) for i, t, s in corpus()] + [(1000, "same " * 3 + "a b c d e f", "a"), (1003, "same " * 3 + "a b c d e f", "a")]
    got = {r.doc_id: r for r in winnowing.fingerprint_report(frame(spark, rows).repartition(4)).collect()}
    texts = [(i, t or "") for i, t, _ in sorted(rows)]
    for k, (i, text) in enumerate(texts):
        after = texts[(k + 1) % len(texts)][1]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b, c = (set(x.split()) for x in (got[i].fingerprint, got[i].edited_fingerprint, got[texts[(k + 1) % len(texts)][0]].fingerprint))
        assert got[i].near_edited == pytest.approx(2 * len(a & b) / (len(a) + len(b)) if a or b else 1)
        assert got[i].near_next == pytest.approx(2 * len(a & c) / (len(a) + len(c)) if a or c else 1)
    assert got[1000].near_next == 1 and got[1000].fingerprint == got[1003].fingerprint != ""


def picked(text):
    """The (word, hash) pairs that winnowing keeps, window by window."""
    words = [xxhash.xxh64_intdigest(w.encode(), 42) for w in text.split()]
    words += [0] * (4 - len(words)) if words else []
    runs = []
    for i in range(len(words) - 3):
        run = 0
        for w in words[i:i + 4]:
            run = (run << 1 ^ w) % 2**64
        runs.append((run >> 20 ^ 1 << 43) - (1 << 43))  # as a signed number, which decides what is smallest
    kept = {}
    for i in range(max(len(runs) - 7, min(1, len(runs)))):
        least = min(runs[i:i + 8])
        kept[max(j for j in range(i, min(i + 8, len(runs))) if runs[j] == least)] = least % 2**44
    return sorted(kept.items())


def prints(spark, texts):
    rows = winnowing.with_prints(spark.createDataFrame(list(enumerate(texts)), "i int, t string"), F.col("t"), "p")
    return [list(zip(r.p_at, r.p, strict=True)) for r in rows.orderBy("i").collect()]


def test_the_smallest_hash_of_each_window_is_kept(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", *(" ".join("w" * n) for n in range(1, 14)), "x " * 30]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for _ in range(40)] + [t for _, t, _ in corpus()]
    assert prints(spark, texts) == [picked(t or "") for t in texts]
    assert [at for at, _ in prints(spark, ["x " * 30])[0]] == list(range(7, 27))


def test_positions_go_on_in_very_long_texts(spark):
    text = " ".join(str(i % 1000 * (i % 7)) for i in range(2**20 - 50)) + " x" * 200 + " the end of it"
    got = prints(spark, [text])[0]
    assert got == picked(text) and got[-1][0] > 2**20


def test_shared_runs_of_eleven_words_share_a_print(spark):
    first, second = prints(spark, [" ".join(f"a{i}" for i in range(40)), "z y " + " ".join(f"a{i}" for i in range(13, 24)) + " k l m"])
    assert {h for _, h in first} & {h for _, h in second}


@pytest.mark.parametrize("per_range", [1, 2, 50])
def test_the_next_document_is_found_across_ranges(spark, per_range):
    docs = frame(spark, [(i, str(i), "a") for i in (1, 2, 5, 900, 901, 5000)])
    rows = winnowing.beside_next(docs, per_range)
    from pyspark.sql import Window

    after = rows.withColumn("next", F.lead("row.doc_id").over(Window.partitionBy("at").orderBy("guest", "place"))).filter("not guest")
    assert {r[0]: r[1] for r in after.select("row.doc_id", "next").collect()} == {1: 2, 2: 5, 5: 900, 900: 901, 901: 5000, 5000: 1}
    assert winnowing.fingerprint_report(docs.limit(0)).count() == 0


def test_ranges_stay_small_when_ids_lie_unevenly(spark):
    ids = [None, *range(300), 10**12, 2**62, 2**62 + 1]
    rows = winnowing.beside_next(frame(spark, [(i, str(i), "a") for i in ids]), 20)
    assert max(r["count"] for r in rows.groupBy("at").count().collect()) <= 40
    got = {r.doc_id: r.near_next for r in winnowing.fingerprint_report(frame(spark, [(i, "a b c d e", "a") for i in ids])).collect()}
    assert len(got) == len(ids) and set(got.values()) == {1.0}
