"""The trie of conversation prefixes: which turns many conversations share from the start.

Conversations are sorted by their turns, so all that share a prefix lie side by side, and neighbours are
joined by an edge as deep as the prefix they share. Edges are taken in descending depth: a union-find merges
the components on both sides, and each merge is a node at which conversations part. The
turns between two such nodes are nodes with one child.

Each task does this for one range of the sorted conversations. Nodes that may reach beyond a range stay
open: of each range only those few components remain, one for each depth at either end at most. These
contracted forests of neighbouring ranges are merged in the same way, many at a time, until none is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import saved, word_count

#: Turns of a range at most, on average, and how many ranges' forests are merged at once.
RANGE_TURNS, MERGED_RANGES = 200_000, 256
_KEY = 16  # bytes of the hash that names a prefix
_NODE = ("first_range int, last_range int, depth int, prefix binary, conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, parent_conv_id long, parent_prefix binary, ")
_OPEN = "place int, path binary, words binary"
_COLUMNS = [c.split()[0] for c in (_NODE + _OPEN).split(", ")]
_NO_ENDS = sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per conversation: ``path``, the hashes of its prefixes from the first turn on, and ``words`` of each turn.

    Paths that start alike belong to conversations that start alike.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"), word_count(text).cast("int").alias("words"))
    told = turns.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("told"))
    told = conversations.select("conv_id").filter("conv_id is not null").distinct().join(told, "conv_id", "left")

    def chained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = []
            for digests in batch["digests"]:
                key, path = b"", []
                for i in range(0, len(digests or ""), 2 * _KEY):
                    key = md5(key + digests[i:i + 2 * _KEY].encode()).digest()
                    path.append(key)
                paths.append(b"".join(path))
            words = [b"" if w is None else np.asarray(w, "<i4").tobytes() for w in batch["words"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "path": paths, "words": words})

    return told.select("conv_id", F.array_join("told.digest", "").alias("digests"), F.col("told.words").alias("words")).mapInPandas(chained, "conv_id long, path binary, words binary")


def _find(links: list[int], x: int) -> int:
    while links[x] != x:
        links[x] = x = links[links[x]]
    return x


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths share: equal prefixes have equal hashes, longer ones can't be equal again."""
    low, high = 0, min(len(a), len(b)) // _KEY
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[_KEY * (mid - 1):_KEY * mid] == b[_KEY * (mid - 1):_KEY * mid] else (low, mid - 1)
    return low


class Component:
    """Neighbouring conversations under one node, which has not got all its children yet."""

    __slots__ = ("depth", "floor", "node", "convs", "least", "children", "leaves", "saved", "ends", "path", "words", "first", "last")

    def __init__(self, path: bytes, words: bytes, convs: int, least: int, ends: str | None, first: int, last: int, children: int = 0, leaves: int = 0, saved: int = 0):
        self.path, self.words, self.depth, self.floor = path, np.frombuffer(words, "<i4"), len(path) // _KEY, -1
        self.convs, self.least, self.ends, self.first, self.last = convs, least, ends, first, last
        self.children, self.leaves, self.saved = children, leaves, saved


def merged(parts: list[Component], is_open: bool) -> Iterator[tuple]:
    """Merge sorted components; yields the finished nodes, then the components that stay open, as rows.

    With ``is_open``, conversations before and after these may share any prefix with the first and the last.
    """
    owner, same, closed = list(range(len(parts))), [], []
    rows, parents = [], []

    def new_node() -> int:
        same.append(len(same))
        closed.append(None)
        return len(same) - 1

    def raise_to(part: Component, depth: int) -> None:
        """Finish the nodes below ``depth``: nothing else can join them."""
        while part.depth > depth:
            at = part.depth
            part.leaves = part.leaves or 1
            part.saved += (part.convs - 1) * int(part.words[at - 1]) if at else 0
            closed[_find(same, part.node)] = part.least
            part.node = new_node()
            rows.append((part.first, part.last, at, part.path[_KEY * (at - 1):_KEY * at] if at else b"", part.least, part.convs, part.children, part.leaves, part.saved, part.ends or _NO_ENDS))
            parents.append((part.node, part.path[_KEY * (at - 2):_KEY * (at - 1)] if at > 1 else b""))
            part.depth, part.children, part.ends = at - 1, 1, None

    for part in parts:
        part.node = new_node()
    if is_open and parts:
        parts[0].floor, parts[-1].floor = parts[0].depth, parts[-1].depth
    edges = [(_shared(a.path, b.path), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
    for depth, i in sorted(edges, key=lambda e: (-e[0], e[1])):
        left, right = parts[_find(owner, i)], parts[_find(owner, i + 1)]
        if max(left.floor, right.floor) > depth:
            left.floor, right.floor = max(left.floor, depth), max(right.floor, depth)
            continue
        raise_to(left, depth)
        raise_to(right, depth)
        same[_find(same, right.node)] = _find(same, left.node)
        owner[_find(owner, i + 1)] = _find(owner, i)
        left.convs, left.least, left.ends = left.convs + right.convs, min(left.least, right.least), left.ends or right.ends
        left.children, left.leaves, left.saved = left.children + right.children, left.leaves + right.leaves, left.saved + right.saved
        left.first, left.last, left.floor = min(left.first, right.first), max(left.last, right.last), max(left.floor, right.floor)
    remaining = [part for i, part in enumerate(parts) if owner[i] == i]
    for part in remaining:
        raise_to(part, part.floor)
    for row, (node, prefix) in zip(rows, parents):
        parent = closed[_find(same, node)]
        yield *row, parent, prefix if parent is None and row[2] else None, None, None, None
    for place, part in enumerate(remaining if is_open else []):
        yield (part.first, part.last, part.depth, None, part.least, part.convs, part.children, part.leaves, part.saved, part.ends, None, None,
               place, part.path[:_KEY * part.depth], part.words[:part.depth].tobytes())


def _frames(rows: Iterator[tuple], size: int = 50_000) -> Iterator[pd.DataFrame]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield _frame(some)
            some = []
    yield _frame(some)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=_COLUMNS)
    return frame.astype({"parent_conv_id": "Int64", "place": "Int32"})


def _range_forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge one range of sorted conversations. Equal ones come in several rows, with ids in ascending order."""
    from pyspark import TaskContext

    at, parts, ids = TaskContext.get().partitionId(), [], None
    for batch in batches:
        for path, words, convs, least, text in zip(*(batch[c] for c in ("path", "words", "convs", "least", "ids"))):
            path = bytes(path)
            if parts and parts[-1].path == path:
                ids.update(b"," + text.encode())
                parts[-1].convs, parts[-1].least = parts[-1].convs + convs, min(parts[-1].least, least)
            else:
                if parts:
                    parts[-1].ends = ids.hexdigest()
                parts.append(Component(path, bytes(words), convs, least, None, at, at))
                ids = sha256(text.encode())
    if parts:
        parts[-1].ends = ids.hexdigest()
        yield from _frames(merged(parts, is_open=True))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, range_turns: int = RANGE_TURNS, merged_ranges: int = MERGED_RANGES) -> DataFrame:
    """One row per node: a sequence of first turns (role, text) that some conversation starts with.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number, null first, those of equal number by
    hash; a null role or text is empty. ``conversations`` can name conversations without any turn. Rows without
    a conv_id are left out. Without any conversation there is no node.

    Returned are conv_id (the smallest of the n_convs conversations that start so), depth (0 for the root,
    which has no turn), parent_conv_id, n_convs, n_children, n_leaves (nodes without children from here on
    down), saved_tokens (words that needn't be read again if shared turns are read once, from here on down) and
    ends_sha256, the hash of the ids of the conversations that end here.

    A conversation is kept together, with 20 bytes for each turn. Of conversations that are all equal, each task
    keeps one, however many there are.
    """
    paths = saved(conversation_paths(turns, turns if conversations is None else conversations), "conversation_paths")
    alike = paths.groupBy("path", F.shiftright("conv_id", 16).alias("run")).agg(
        F.first("words").alias("words"), F.count("*").alias("convs"), F.min("conv_id").alias("least"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    total = paths.agg(F.coalesce(F.sum(F.octet_length("path") / _KEY + 1), F.lit(0))).first()[0]
    # Small tables are cut further, so that every core has a range.
    ranges = 1 + int(max(total // range_turns, min(total // 2_000, int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))))
    alike = saved(alike, "equal_conversations").repartitionByRange(ranges, "path").sortWithinPartitions("path", "run")
    forest = saved(alike.mapInPandas(_range_forest, _NODE + _OPEN), "range_forests")
    nodes, rounds, width = forest.filter("place is null"), None, 1

    def neighbours(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["first_range", "place"])
        parts = [Component(bytes(r.path), bytes(r.words), r.n_convs, r.conv_id, r.ends_sha256, r.first_range, r.last_range, r.n_children, r.n_leaves, r.saved_tokens) for r in rows.itertuples()]
        return _frame(list(merged(parts, is_open=not last)))

    while width < ranges or rounds is None:
        width *= merged_ranges
        last = width >= ranges
        forest = saved(forest.filter("place is not null").groupBy(F.floor(F.col("first_range") / width)).applyInPandas(neighbours, _NODE + _OPEN), "merged_forests")
        done = forest.filter("place is null")
        rounds = done if rounds is None else rounds.unionByName(done)
    # A parent that was open in its child's range was finished in a later round. It is looked up by range, so that
    # the root's many children are spread.
    above = rounds.select(F.explode(F.sequence("first_range", "last_range")).alias("first_range"), (F.col("depth") + 1).alias("depth"),
                          F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("above"))
    shown = ["conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return nodes.unionByName(rounds).join(above, ["first_range", "depth", "parent_prefix"], "left").select(*shown).withColumn("depth", F.col("depth").cast("long"))
