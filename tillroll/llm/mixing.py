"""Mix text sources to target weights by highest quotients.

Every source has a weight. Its target is its weighted share of all words, but at most
``repeats`` times its own words; what it can't supply goes to the others by weight. Targets
are then cut into blocks of equal word count and handed out by Sainte-Laguë's quotients
(target / 1, 3, 5, ...): first to sources, then, within a source, to its shards. In a shard,
documents lie end to end in a seeded order, and the shard's quota takes blocks from the start
of that line, going round again when the quota exceeds it. So quotas are whole numbers, nearly all
documents are taken whole, and the same seed gives the same mix.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import nested, replaced, saved, word_count

#: Shards of one source at most. A shard is one sorted run of a window, which can spill.
MAX_SHARDS = 20_000


def capped_targets(sizes: list[int], weights: list[float], repeats: int = 3) -> list[float]:
    """Share the sum of ``sizes`` by weight, no share above ``repeats`` times its size."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > repeats * sizes[i]}
        for i in full or free:
            targets[i] = float(repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        free -= full
        left -= sum(targets[i] for i in full)
    return targets


def highest_quotients(votes: np.ndarray, seats: int, limits: np.ndarray) -> np.ndarray:
    """Seats per party by the quotients votes / (2 k + 1), none above its limit.

    A divisor that gives just under ``seats`` seats is found by halving; only the last few
    seats are then given one by one, so billions of seats cost no more than ten.
    """
    votes, limits = np.asarray(votes, float), np.asarray(limits, np.int64)
    limits = np.where(votes > 0, limits, 0)
    seats = int(min(seats, limits.sum()))
    if seats <= 0:
        return np.zeros(len(votes), np.int64)

    def given(divisor: float) -> np.ndarray:
        return np.minimum(limits, np.floor(votes / divisor + 0.5).astype(np.int64))

    low, high = votes[votes > 0].min() / (2.0 * limits.max() + 2), 4 * votes.max()
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (low, mid) if given(mid).sum() <= seats else (mid, high)
    out = given(high)
    while out.sum() < seats:
        out[int(np.argmax(np.where(out < limits, votes / (2 * out + 1), -1.0)))] += 1
    return out


def mix(rows: DataFrame, weights: dict[str | None, float] | None = None, repeats: int = 3, block_words: int = 32,
        docs_per_shard: int = 1000, seed: int = 17) -> DataFrame:
    """Decide how many words the mix takes of each row.

    ``rows`` has ``doc_id``, ``source``, ``size`` (words) and anything else; added are
    ``source_size``, ``target`` (of the source) and ``taken``: whole passes over the document
    plus, for the document where a quota ends, its first words.
    Without ``weights``, sources in code point order, the null source last, weigh 1, 2, 3,
    1, ... A source that ``weights`` leaves out weighs nothing. Rows without words get 0;
    an empty table gives an empty mix.

    One row per source comes to the driver: as many as the mixture names.
    """
    spark = rows.sparkSession
    found = rows.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("words")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["words"] or 0 for r in found]
    weigh = [float(i % 3 + 1) if weights is None else float(weights.get(r["source"], 0)) for i, r in enumerate(found)]
    used = [i for i, w in enumerate(weigh) if w > 0]
    shares = dict(zip(used, capped_targets([sizes[i] for i in used], [weigh[i] for i in used], repeats)))
    targets = [shares.get(i, 0.0) for i in range(len(found))]
    limits = [math.ceil(repeats * s / block_words) for s in sizes]
    blocks = highest_quotients(np.array(targets), round(sum(targets) / block_words), np.array(limits)) if found else []
    plan = spark.createDataFrame(
        [(i, r["source"], sizes[i], targets[i], int(blocks[i]), min(MAX_SHARDS, -(-r["n"] // docs_per_shard))) for i, r in enumerate(found)],
        "place int, name string, source_size long, target double, blocks long, shards long",
    )

    def by_shard(pdf: pd.DataFrame) -> pd.DataFrame:
        limit = np.ceil(repeats * pdf["line"].to_numpy() / block_words)
        return pdf.assign(quota=highest_quotients(pdf["line"].to_numpy(), int(pdf["blocks"].iloc[0]), limit))[["place", "shard", "line", "quota"]]

    order = F.xxhash64(F.lit(seed), "doc_id")
    dealt = rows.join(plan, rows["source"].eqNullSafe(plan["name"])).withColumn("shard", F.pmod(F.xxhash64(F.lit(~seed), "doc_id"), "shards"))
    quotas = (dealt.groupBy("place", "shard").agg(F.sum("size").alias("line"), F.first("blocks").alias("blocks"))
              .groupBy("place").applyInPandas(by_shard, "place int, shard long, line long, quota long"))
    line = Window.partitionBy("place", "shard").orderBy(order, "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    words = F.least(F.col("quota") * block_words, F.col("line") * repeats)
    start = F.sum("size").over(line) - F.col("size")
    return (dealt.join(saved(quotas, "mix_quotas"), ["place", "shard"]).withColumn("start", start).withColumn("words", words)
            .withColumn("taken", F.when(F.col("size") > 0, F.floor(F.col("words") / F.col("line")) * F.col("size")
                                        + F.greatest(F.lit(0), F.least("size", F.col("words") % F.col("line") - F.col("start")))).otherwise(0).cast("long"))
            .drop("place", "shard", "name", "blocks", "shards", "line", "quota", "start", "words"))


def document_shares(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target and taken, at the default weights."""
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix_sizes")
    return mix(sized).select("doc_id", "size", "source_size", "target", "taken", "source")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as it is taken, in the columns of ``docs``.

    The document where a quota ends comes with the words that are taken of it, from its start.
    """
    rows = mix(nested(docs, F.col("doc_id"), F.col("source"), word_count(F.col("text")).alias("size")))
    rest = F.col("taken") % F.col("size")
    pieces = F.split("row.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")  # each word with the space before it
    part = F.when(rest > 0, F.array(F.array_join(F.slice(pieces, 1, rest.cast("int")), ""))).otherwise(F.array().cast("array<string>"))
    whole = F.array_repeat("row.text", F.floor(F.col("taken") / F.col("size")).cast("int"))
    out = rows.filter("taken > 0").withColumn("copy", F.explode(F.concat(whole, part)))
    return out.select(*replaced(docs, F.col("copy")))
