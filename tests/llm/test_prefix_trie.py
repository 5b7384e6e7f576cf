import hashlib
import random

import pytest

from tillroll.llm.prefix_trie import prefix_trie


def by_hand(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, children = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def invented(seed: int) -> dict[int, list[tuple]]:
    """Made-up conversations that often start alike; one text is told by many, and three are long."""
    rng = random.Random(seed)
    out = {i: [(rng.choice(["user", "bot"]), rng.choice(["x", "y y", "z ", ""])) for _ in range(rng.randrange(7))] for i in range(300)}
    out |= {1000 + 3 * i: [("user", "hello there"), ("bot", "hi")] for i in range(200)}
    long = [("user", "x")] * 60
    return out | {70_000: long, 200_000: long[:59] + [("bot", "z")], 300_000: long}


@pytest.mark.parametrize("range_turns, merged_ranges", [(40, 2), (300, 3), (10**6, 256)])
def test_nodes_equal_those_found_by_hand(spark, range_turns, merged_ranges):
    conversations = invented(range_turns)
    turns = spark.createDataFrame([(c, n, *t, "more") for c, ts in conversations.items() for n, t in enumerate(ts)],
                                  "conv_id long, turn int, role string, text string, path string")
    named = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(turns.repartition(5), named, range_turns, merged_ranges).collect()
    assert sorted(map(tuple, got), key=str) == by_hand(conversations)


def test_odd_rows(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, 5, "user", "b"), (1, None, None, None), (2, 1, "", ""), (2, 1, "", ""), (None, 1, "user", "lost")]
    got = prefix_trie(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got), key=str) == by_hand({1: [("", ""), ("user", "b")], 2: [("", ""), ("", "")]})
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
    long = spark.createDataFrame([(7, 0, "user", "word " * 400_000), (8, 0, "user", "word " * 400_000)], schema)
    assert {r.depth: r.saved_tokens for r in prefix_trie(long).collect()} == {0: 400_000, 1: 400_000}
