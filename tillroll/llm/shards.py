"""Deal rows out to numbered shards by jump consistent hashing, and number them within each shard.

A row's key alone decides its shard, for a given number of shards: no table of ranges or ring of
shards is kept. The key's hash seeds a random sequence of ever longer jumps over the shard numbers;
the last number before the jumps leave the range is the shard. Appending a shard only adds a number
that some jumps now land on, so rows move into the new shard and nowhere else.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import saved

#: Multiplier of the random sequence: key = key * MULTIPLIER + 1, modulo 2**64.
MULTIPLIER = 2862933555777941757
#: Rows of one shard that are sorted and numbered together, on average.
RUN_ROWS = 10_000
_LOW, _HIGH = MULTIPLIER & 0xFFFFFFFF, MULTIPLIER >> 32
_WORD = (1 << 32) - 1
_JUMPS = 16


def _low_product(x: Column, factor: int) -> Column:
    """The lower 32 bits of the product of two 32-bit numbers."""
    upper = F.shiftleft((x * F.lit(factor >> 16)).bitwiseAND(0xFFFF), 16)
    return (x * F.lit(factor & 0xFFFF) + upper).bitwiseAND(_WORD)


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0, of each 64-bit key.

    Longs that overflow are errors in SQL, so the key is kept as two halves of 32 bits. About
    log(shards) jumps are needed; they are made in small groups, and groups after the last jump are skipped.
    """
    def jump(at: Column, _: Column) -> Column:
        first = at["low"] * F.lit(_LOW & 0xFFFF) + 1
        second = F.shiftright(first, 16) + at["low"] * F.lit(_LOW >> 16)
        low = F.shiftleft(second.bitwiseAND(0xFFFF), 16).bitwiseOR(first.bitwiseAND(0xFFFF))
        high = (F.shiftright(second, 16) + _low_product(at["high"], _LOW) + _low_product(at["low"], _HIGH)).bitwiseAND(_WORD)
        drawn = (F.shiftright(high, 1) + 1).cast("double")
        after = F.floor((at["next"] + 1) * (F.lit(float(1 << 31)) / drawn)).cast("long")
        return F.when(at["next"] < shards, F.struct(high.alias("high"), low.alias("low"), at["next"].alias("shard"), after.alias("next"))).otherwise(at)

    def jumps(at: Column, _: Column) -> Column:
        return F.when(at["next"] < shards, F.aggregate(F.sequence(F.lit(1), F.lit(_JUMPS)), at, jump)).otherwise(at)

    start = F.struct(F.shiftright(key, 32).bitwiseAND(_WORD).alias("high"), key.bitwiseAND(_WORD).alias("low"),
                     F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(-(-shards // _JUMPS))), start, jumps, lambda at: at["shard"].cast("int"))


def shard_of(key: str, shards: int) -> Column:
    """The shard of a column of any plain type; null keys share one shard."""
    return jump_hash(F.xxhash64(F.col(f"`{key}`")), shards)


def in_shards(rows: DataFrame, key: str, shards: int, run_rows: int = RUN_ROWS) -> DataFrame:
    """``rows`` as the struct ``row``, with its shard and its slot there, from 0 without gaps.

    Slots follow a hash of the whole row, so a shard is shuffled, and comes out the same in every run.
    The hash also cuts large shards into runs that are numbered apart and then moved up by the
    runs before them: a key that holds many different rows does not end in one task. Equal rows get
    slots next to each other. An empty table gives an empty one; ``rows`` is read three times.
    """
    bits = max(0, math.ceil(math.log2(max(1, rows.count()) / (shards * run_rows))))
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    dealt = rows.select(row.alias("row"), shard_of(key, shards).alias("shard"), F.xxhash64(row).alias("place"))
    dealt = dealt.withColumn("run", F.shiftright("place", 64 - bits) if bits else F.lit(0).cast("long"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "run").count().select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    slot = F.row_number().over(Window.partitionBy("shard", "run").orderBy("place")) - 1
    return dealt.withColumn("slot", slot.cast("long")).join(starts, ["shard", "run"]).select("row", "shard", (F.col("slot") + F.col("start")).alias("slot"), "run")


def write_shards(rows: DataFrame, key: str, shards: int, path: str) -> None:
    """Write ``rows`` as Parquet under ``path``, one folder ``shard=N`` for each shard, in slot order in each file.

    Where ``rows`` has a column ``shard`` of its own, the folders are named ``shard_=N``.
    """
    name = "shard"
    while name in {c.lower() for c in rows.columns}:
        name += "_"
    dealt = in_shards(rows, key, shards).repartition("shard", "run").sortWithinPartitions("shard", "slot")
    dealt.select("row.*", F.col("shard").alias(name)).write.partitionBy(name).parquet(path)


def shard_report(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Where each document lies: doc_id, size, text_crc32, law, shard, slot, and its shard once one is appended.

    A document's size is its text's UTF-8 bytes and the 8 of its id. A null text has no bytes, as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    sized = saved(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")), "shard_sizes")
    return in_shards(sized, "doc_id", shards).select(
        "row.*", F.lit("key").alias("law"), "shard", "slot",
        jump_hash(F.xxhash64("row.doc_id"), shards + 1).alias("grown_shard"))
