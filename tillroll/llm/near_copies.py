"""Find near copies of texts with ProbMinHash, banding and an exact check.

A text is the set of its five-word shingles. Each shingle arrives at random registers at random times, and
each register keeps the first arrival; two texts then agree in a register with their probability Jaccard
similarity. All shingles weigh the same, however often a text repeats them, so that this is the similarity
of the sets, by which near copies are told.
Texts that agree in a whole band of registers are candidates, and their shingle sets are compared exactly.

Groups of copies can be very large, so only the texts of small groups are compared pair by pair.
A large group has a pivot, which all its others are compared with: texts close to the pivot are connected
through it. Each text further away is then compared with all that met the pivot, in blocks. For that it is enough
to know where each text differs from the pivot: two texts differ where just one of them does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import saved
from tillroll.llm.components import connected_components
from tillroll.llm.hashing import Spans, U, mixed

SHINGLE, SIMILARITY = 5, 0.8
BANDS, ROWS = 16, 4
#: Groups of so many different texts are compared all with all.
SMALL = 12
#: So many texts of a larger group, about, are compared with as many others at once.
BLOCK = 256
#: So many different shingles are counted at once.
COLUMNS = 4096


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a text's shingles and their counts. A shorter text is one shingle, a blank one none."""
    words = text.encode("utf-8", "surrogatepass").split()
    if not words:
        return np.zeros(0, U), np.zeros(0, np.int64)
    data = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(data)]
    k = min(SHINGLE, len(words))
    return np.unique(Spans(data).of(starts[: len(words) - k + 1], ends[k - 1 :]), return_counts=True)


def registers(items: np.ndarray, weights: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The item that arrives first at each register.

    Each item arrives again and again, after exponential waits with its weight as rate, each
    time at a random register. An item is done once it is later than every register's first arrival.
    """
    best, who = np.full(size, np.inf), np.zeros(size, U)
    now, turn = np.zeros(len(items)), 0
    while len(items):
        many = max(1, -(-6 * size // len(items)))
        seeds = mixed(items[:, None] + (np.arange(turn, turn + many, dtype=U) * U(0xA0761D6478BD642F))[None, :])
        waits = -np.log(((seeds >> U(11)).astype(float) + 0.5) / 2.0**53) / weights[:, None]
        times = now[:, None] + np.cumsum(waits, axis=1)
        at = (mixed(seeds) % U(size)).astype(np.int64).ravel()
        order = np.argsort(-times.ravel(), kind="stable")  # the earliest is written last
        first, came = np.full(size, np.inf), np.zeros(size, U)
        first[at[order]], came[at[order]] = times.ravel()[order], np.repeat(items, many)[order]
        sooner = first < best
        best[sooner], who[sooner] = first[sooner], came[sooner]
        going = times[:, -1] < best.max()
        items, weights, now, turn = items[going], weights[going], times[going, -1], turn + many
    return who


def sketched(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, ``copy`` (its text's hash), ``same`` (equal for equal shingle sets with equal counts) and its bands' hashes."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                items, counts = shingles(text) if isinstance(text, str) else ((), ())
                if not len(items):
                    rows.append((None, None))
                    continue
                same = mixed(np.sum(mixed(items * (2 * counts.astype(U) + U(1))), dtype=U, keepdims=True))
                bands = registers(items, np.ones(len(items))).reshape(BANDS, ROWS)
                keys = mixed(np.arange(BANDS, dtype=U))
                for column in bands.T:
                    keys = mixed(keys * U(31) + column)
                rows.append((int(same.astype(np.int64)[0]), keys.astype(np.int64)))
            same, bands = zip(*rows) if rows else ((), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "copy": batch["copy"], "same": pd.array(same, "Int64"), "bands": list(bands)})

    return docs.select("doc_id", "text", F.xxhash64("text").alias("copy")).mapInPandas(sketch, "doc_id long, copy long, same long, bands array<long>")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, star, d, n, apart): the Jaccard distance of each pair's shingle sets, the size of b's, and for a star where b and its pivot a differ."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for x, y, star in zip(batch["x"], batch["y"], batch["star"]):
                x, y = np.frombuffer(x, np.int64), np.frombuffer(y, np.int64)
                apart = np.setxor1d(x, y, assume_unique=True)
                rows.append((2 * len(apart) / (len(x) + len(y) + len(apart)), len(y), apart.tobytes() if star else None))
            d, n, apart = zip(*rows) if rows else ((), (), ())
            yield batch[["a", "b", "star"]].assign(d=d, n=n, apart=list(apart))

    left, right = sets.select(F.col("node").alias("a"), F.col("set").alias("x")), sets.select(F.col("node").alias("b"), F.col("set").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "star", "x", "y").mapInPandas(compare, "a long, b long, star boolean, d double, n long, apart binary")


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many items each set on the left has in common with each on the right."""
    sets = left + right
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    items, at = np.unique(np.concatenate(sets), return_inverse=True)
    sides = np.zeros((2, len(items)), bool)
    sides[(row >= len(left)).astype(int), at] = True
    both = sides.all(axis=0)
    row, at = row[both[at]], (np.cumsum(both) - 1)[at[both[at]]]
    order = np.argsort(at, kind="stable")
    row, at = row[order], at[order]
    counts = np.zeros((len(left), len(right)))
    for start in range(0, int(both.sum()), COLUMNS):
        now = slice(*np.searchsorted(at, (start, start + COLUMNS)))
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[row[now], at[now] - start] = 1
        counts += has[: len(left)] @ has[len(left) :].T
    return counts


def _forest(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Of the links between rows and columns, as many as connect the same ones."""
    rows, columns = np.ones(near.shape[0], bool), np.ones(near.shape[1], bool)
    for first in range(len(rows)):
        ahead = [first] if rows[first] else []
        rows[first] = False
        while ahead:
            i = ahead.pop()
            for j in np.flatnonzero(near[i] & columns):
                columns[j] = False
                yield i, j
                for k in np.flatnonzero(near[:, j] & rows):
                    rows[k] = False
                    yield k, j
                    ahead.append(k)


def _far_links(stars: DataFrame, limit: float) -> DataFrame:
    """(a, b): links of the texts far from their pivot with all others that were compared with it.

    Far texts are dealt into blocks, and all texts into others; each two blocks meet in a group of
    their own. So no task has to hold a large group, and one without far texts costs nothing.
    """
    def link(group: pd.DataFrame) -> pd.DataFrame:
        left, right = group[group["seeks"]], group[~group["seeks"]]
        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        x, y = ([np.frombuffer(s, np.int64) for s in side["apart"]] for side in (left, right))
        differ = np.array([len(s) for s in x])[:, None] + np.array([len(s) for s in y])[None, :] - 2 * _common(x, y)
        union = (left["n"].to_numpy()[:, None] + right["n"].to_numpy()[None, :] + differ) / 2
        links = np.array(list(_forest(differ <= limit * union)), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": left["b"].to_numpy()[links[:, 0]], "b": right["b"].to_numpy()[links[:, 1]]})

    far = F.col("d") > limit
    sizes = stars.groupBy("a").agg(F.ceil(F.count_if(far) / BLOCK).alias("lefts"), F.ceil(F.count("*") / BLOCK).alias("rights")).filter("lefts > 0")
    place = F.xxhash64("b")
    dealt = stars.join(sizes, "a").select("a", "b", "n", "apart", far.alias("far"), "lefts", "rights", F.pmod(place, "lefts").alias("left"), F.pmod(place, "rights").alias("right"))
    zero, text = F.lit(0).cast("long"), ["a", "b", "n", "apart"]
    seeking = dealt.filter("far").select(*text, F.lit(True).alias("seeks"), "left", F.explode(F.sequence(zero, F.col("rights") - 1)).alias("right"))
    # Two far texts need to meet once only.
    last = F.when(F.col("far"), F.col("left")).otherwise(F.col("lefts") - 1)
    others = dealt.select(*text, F.lit(False).alias("seeks"), F.explode(F.sequence(zero, last)).alias("left"), "right")
    # As one key: by three, rows that already lie together by pivot would stay in one task.
    return seeking.union(others).groupBy(F.struct("a", "left", "right").alias("meeting")).applyInPandas(link, "a long, b long")


def _is_document() -> Column:
    """A document is its id and its text, so that rows which share an id are told apart."""
    return F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("copy"))


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, set): the shingle hashes of one document for each wanted (id, copy, node)."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "set": [shingles(t)[0].tobytes() for t in batch["text"]]})

    found = docs.select("doc_id", "text").filter("text is not null").join(wanted, _is_document())
    return found.select("node", "text").mapInPandas(sets, "node long, set binary").dropDuplicates(["node"])


def _pairs(groups: DataFrame) -> DataFrame:
    """(a, b, star): all pairs of a small group, and each text of a large one with its pivot."""
    small, large = groups.filter(F.col("n") <= SMALL), groups.filter(F.col("n") > SMALL)
    other = small.select("group", F.col("node").alias("b"))
    each = small.join(other, "group").filter("node < b").select(F.col("node").alias("a"), "b", F.lit(False).alias("star"))
    # The pivot is the text that is most often in large company: the least altered copy.
    known = large.groupBy("node").agg(F.sum("n").alias("known"))
    ranked = large.join(known, "node").select("group", "node", F.struct("known", "node").alias("rank"))
    pivots = ranked.groupBy("group").agg(F.max("rank")["node"].alias("a"))
    stars = ranked.join(pivots, "group").filter("node <> a").select("a", F.col("node").alias("b"), F.lit(True).alias("star"))
    return each.union(stars).groupBy("a", "b").agg(F.bool_or("star").alias("star"))


def _classes(docs: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, copy, class) for each document; the class is null for texts without words."""
    limit = 1 - similarity + 1e-9
    rows = saved(sketched(docs), "sketches")
    texts = rows.filter("same is not null").groupBy("same").agg(F.min(F.struct("doc_id", "copy")).alias("one"), F.first("bands").alias("bands"))
    banded = texts.select(F.col("same").alias("node"), "one", F.explode("bands").alias("group"))
    groups = saved(banded.join(banded.groupBy("group").agg(F.count("*").alias("n")).filter("n > 1"), "group"), "bands")
    sets = saved(_shingle_sets(docs, groups.select(F.col("one.doc_id").alias("id"), "one.copy", "node").distinct()), "shingle_sets")
    near = saved(_compared(_pairs(groups), sets), "distances")
    links = near.filter(F.col("d") <= limit).select("a", "b").union(_far_links(near.filter("star"), limit))
    classes = connected_components(links)
    return rows.join(classes.withColumnRenamed("node", "same"), "same", "left").select("doc_id", "copy", F.coalesce("component", "same").alias("class"))


def text_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for each document; class_id is the smallest id among its near copies.

    Near copies are connected by steps of at least ``similarity``. Copies of one text count as
    one text throughout, however many there are. Texts without words stand alone, as do all
    that resemble no other. Repeated ids share a class only if their texts do.
    """
    named = _classes(docs, similarity)
    first = named.filter("class is not null").groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return named.join(first, "class", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each class one row with the smallest id stays.

    Rows without words all stay.
    """
    named = saved(_classes(docs, SIMILARITY), "classes")
    rows = named.filter("class is not null").groupBy("class", "doc_id", "copy").agg(F.count("*").alias("n"))
    first = rows.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "copy", "n")).alias("first"))
    stay = first.select(F.col("first.doc_id").alias("id"), "first.copy", "first.n")
    blank = named.filter("class is null").select(F.col("doc_id").alias("id"), "copy")
    single = docs.join(stay.filter("n = 1").select("id", "copy").union(blank), _is_document(), "left_semi")
    # Rows equal in id and text are rare; only they are gathered to keep one.
    return single.union(docs.join(stay.filter("n > 1"), _is_document(), "left_semi").dropDuplicates(["doc_id", "text"]))
