"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import saved


def _stars(pairs: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or not larger) neighbours on its smallest one."""
    least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    hung = pairs.join(least, "a")
    if larger:
        return hung.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the edges (a, b); a component is named by its smallest node.

    Alternates large and small stars until nothing moves: each round halves the depth of
    every tree, works on pairs only, and never gathers a component or a node's neighbours.
    Nodes are longs. No edges give an empty table.
    """
    now = saved(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    size = None
    while True:
        both = now.union(now.select("b", "a"))
        large = _stars(both, larger=True).filter("a <> b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        now = saved(_stars(down, larger=False).filter("a <> b").distinct(), "components")
        # Once every node hangs on its root alone, a further round changes nothing.
        then, size = size, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if then == size or size[0] == 0:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
