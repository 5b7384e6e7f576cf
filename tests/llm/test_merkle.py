from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.texts import corpus, frame
from tillroll.llm.merkle import manifest_report


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row, text) -> str:
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return hashed("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climbed(digests: list[str], fanout: int) -> tuple[str, list[list]]:
    """The hash on top, and for each leaf the hashes before and after its own on every level."""
    proofs, under = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        starts = range(0, len(digests), fanout)
        for s in starts:
            run = digests[s:s + fanout]
            for k in range(len(run)):
                for i in under[s + k]:
                    proofs[i].append((run[:k], run[k + 1:]))
        digests, under = [hashed("".join(digests[s:s + fanout])) for s in starts], [sum(under[s:s + fanout], []) for s in starts]
    return digests[0], proofs


def by_hand(rows, fanout: int) -> list[tuple]:
    trees = {}
    for row in rows:
        trees.setdefault(row.source, []).append((row.doc_id is not None, row.doc_id or 0, leaf(row, row.text), leaf(row, row.received)))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    tops = [climbed([r[2] for r in sorted(trees[s])], fanout) for s in order]
    root, upper = climbed([top for top, _ in tops], fanout)
    out = []
    for source, (top, proofs), above in zip(order, tops, upper):
        for (known, doc_id, digest, folded), proof in zip(sorted(trees[source]), proofs):
            others = "".join("".join(b + a) for b, a in proof + above)
            for before, after in proof + above:
                folded = hashed("".join(before) + folded + "".join(after))
            out.append((doc_id if known else None, digest, top, root, hashed(others), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("fanout, block_levels", [(2, 0), (2, 2), (3, 1), (16, 3)])
def test_roots_and_proofs_equal_those_made_by_hand(spark, fanout, block_levels):
    rows = corpus() + [(3, "again", "a"), (None, "x", "a"), (7, "twice", "solo"), (7, "twice", "solo"), (904, "Long " * 200_000, "ü")]
    docs = frame(spark, rows).withColumn("received", F.when(F.col("doc_id") % 4 == 0, F.lower("text")).otherwise(F.col("text"))).repartition(3)
    got = manifest_report(docs, "received", fanout, block_levels).collect()
    assert sorted(map(tuple, got), key=str) == by_hand(docs.collect(), fanout)
    assert {r.doc_id for r in got if not r.verified} == {904}


def test_few_rows(spark):
    assert manifest_report(frame(spark, [])).count() == 0
    only = manifest_report(frame(spark, [(1, None, None)])).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.verified and only.proof_sha256 == hashed("")
