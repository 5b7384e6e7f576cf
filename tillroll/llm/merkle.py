"""A tree of hashes over a table, and a proof for each of its rows.

Rows are leaves. The leaves of one tree (here: of one source), in order, are hashed in runs of
``FANOUT``, the results again, until one hash stands for the tree. The trees' hashes are put together
in the same way into the root of the table. A row's proof holds the other hashes of its run on each
level: with it, anyone who holds the root can check the row alone.

Leaves lie in aligned blocks, each of which is hashed by one task. The levels above the blocks come
from a butterfly exchange: in each round, groups of ``FANOUT`` blocks that stand at the same place in
neighbouring subtrees swap the hashes of those subtrees. Every block hashes its own ancestors, so after
the last round each has its whole way to the root, and nothing has to be passed down again.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import saved

FANOUT = 16
#: Levels of the tree inside a block: it holds FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 3
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_HEX = 64


def leaf_digest(*values: Column) -> Column:
    """Hash of several values: each as its UTF-8 length, a colon and itself, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _runs(digests: list[str], fanout: int, levels: int | None) -> tuple[list[list[str]], str]:
    """The runs of each level as joined text, and the hash on top, after ``levels`` levels or when one is left."""
    out = []
    while len(digests) > 1 if levels is None else len(out) < levels:
        out.append(["".join(digests[i:i + fanout]) for i in range(0, len(digests), fanout)])
        digests = [_hashed(run) for run in out[-1]]
    return out, digests[0]


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """Add the position of each row in its tree, from 0, and the tree's number of rows.

    Rows are cut into ranges of the order, numbered there, and moved up by the ranges before. So one tree can
    hold most of the table.
    """
    cut = saved(rows.repartitionByRange(tree, *order).withColumn("range", F.spark_partition_id()), "ranges")
    of_tree = Window.partitionBy(tree)
    before = of_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(tree, "range").count().select(
        tree, "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"), F.sum("count").over(of_tree).alias("n"))
    place = F.row_number().over(Window.partitionBy(tree, "range").orderBy(*order)) - 1
    return (cut.withColumn("place", place).join(starts, [tree, "range"])
            .withColumn("place", F.col("place") + F.col("start")).drop("range", "start"))


def butterfly(nodes: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Take each node (tree, place, n, digest) to the top of its tree: ``digest`` becomes that of the top.

    ``proof`` gets one entry a round: the run of joined hashes, and the node's ancestor's place there. In round
    r a node holds the hash of its subtree of fanout ** r nodes. It swaps with the nodes at the same place in the
    other subtrees of the run. The last subtree may have fewer nodes than that; then each of its nodes
    stands in at further places, evenly.
    """
    now = saved(nodes.withColumn("proof", F.array().cast("array<struct<at:int,run:string>>")), "butterfly")
    most, width = now.agg(F.max("n")).first()[0] or 0, 1
    while width < most:
        subtree, low = F.floor(F.col("place") / width), F.col("place") % width
        last = F.ceil(F.col("n") / width) - 1
        held = F.col("n") - last * width
        at = (subtree % fanout).cast("int")
        places = F.when((subtree == last) & (at > 0), F.sequence(low, F.lit(width - 1).cast("long"), held)).otherwise(F.array(low))
        swaps = now.filter(F.col("n") > width).select(
            "tree", F.floor(subtree / fanout).alias("above"), at.alias("at"), "digest", "place", "n", "proof", low.alias("low"), F.explode(places).alias("meets"))
        own = F.when(F.col("meets") == F.col("low"), F.struct("place", "n", "proof"))
        met = swaps.groupBy("tree", "above", "meets").agg(F.sort_array(F.collect_list(F.struct("at", "digest", own.alias("own")))).alias("met"))
        met = met.withColumn("run", F.array_join("met.digest", ""))
        risen = met.select("tree", "run", F.explode("met").alias("one")).filter("one.own is not null").select(
            "tree", "one.own.place", "one.own.n", F.sha2("run", 256).alias("digest"),
            F.array_append("one.own.proof", F.struct(F.col("one.at").alias("at"), F.col("run").alias("run"))).alias("proof"))
        now = saved(risen.unionByName(now.filter(F.col("n") <= width)), "butterfly")
        width *= fanout
    return now


def proved(leaves: DataFrame, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check leaves (tree, key, leaf, received) against the root of all of them.

    ``tree`` is a text; trees are ordered by it, bytewise, and leaves by key, then by leaf. ``received`` is the
    leaf's hash as someone else holds it. Returned are key, leaf, subroot (of the tree), root, proof_sha256
    (hash of the proof's hashes in order, from the leaf up), folded_root, which follows from
    ``received`` and the proof, and verified: whether that is the root. An empty table gives an empty one.
    """
    size = fanout ** block_levels
    rows = saved(numbered(leaves, "tree", "key", "leaf").withColumn("block", F.floor(F.col("place") / size)), "leaves")

    def local(block: pd.DataFrame) -> tuple[pd.DataFrame, list[list[str]], str]:
        block = block.sort_values("place")
        return block, *_runs(block["leaf"].tolist(), fanout, block_levels if block["n"].iloc[0] > size else None)

    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "n": [-(-int(block["n"].iloc[0]) // size)], "digest": [local(block)[2]]})

    blocks = butterfly(rows.groupBy("tree", "block").applyInPandas(top, "tree string, place long, n long, digest string"), fanout)
    trees = numbered(blocks.filter("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), "tree", "of")
    trees = butterfly(trees.drop("of"), fanout).select("place", F.col("digest").alias("root"), F.col("proof").alias("upper")).join(
        trees.select("place", F.col("of").alias("tree")), "place").drop("place")
    ways = blocks.join(trees, "tree").select("tree", F.col("place").alias("block"), F.col("digest").alias("subroot"), "root", F.concat("proof", "upper").alias("proof"))

    def folded(block: pd.DataFrame, way: pd.DataFrame) -> pd.DataFrame:
        block, levels, _ = local(block)
        way, out = way.iloc[0], []
        above = [(_HEX * step["at"], step["run"]) for step in way["proof"]]
        for i, digest in enumerate(block["received"]):
            others, steps = [], []
            for runs in levels:
                steps.append((_HEX * (i % fanout), runs[i // fanout]))
                i //= fanout
            for at, run in steps + above:
                before, after = run[:at], run[at + _HEX:]
                others += before, after
                digest = _hashed(before + digest + after)
            out.append((_hashed("".join(others)), digest))
        proofs, roots = zip(*out)
        return pd.DataFrame({"key": block["key"], "leaf": block["leaf"], "subroot": way["subroot"], "root": way["root"], "proof_sha256": proofs, "folded_root": roots})

    checked = rows.groupBy("tree", "block").cogroup(ways.groupBy("tree", "block")).applyInPandas(
        folded, f"key {dict(leaves.dtypes)['key']}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def manifest_report(docs: DataFrame, received: str = "text", fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``docs``, one tree a source, and check the texts in column ``received`` against it.

    Documents without a source form the first tree. Repeated rows are leaves of their own; of equal ids, the
    smaller leaf comes first. Null and empty texts are different leaves.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    others = [F.col(c) for c in LEAF_COLUMNS if c != "text"]
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").alias("key"), leaf_digest(*others, F.col("text")).alias("leaf"),
                         leaf_digest(*others, F.col(f"`{received}`")).alias("received"))
    return proved(saved(leaves, "leaf_digests"), fanout, block_levels).withColumnRenamed("key", "doc_id")
