import zlib

from pyspark.sql import functions as F

from tests.llm.texts import corpus, frame
from tillroll.llm.shards import in_shards, jump_hash, shard_report, write_shards


def jump(key: int, shards: int) -> int:
    at, after = -1, 0
    while after < shards:
        at = after
        key = (key * 2862933555777941757 + 1) % 2**64
        after = int((at + 1) * (2.0**31 / ((key >> 33) + 1)))
    return at


def test_published_and_recomputed_shards(spark):
    known = [(1, 1, 0), (42, 57, 43), (0xDEAD10CC, 1, 0), (0xDEAD10CC, 666, 361), (256, 1024, 520)]
    for key, shards, shard in known:
        assert spark.range(1).select(jump_hash(F.lit(key).cast("long"), shards)).first()[0] == shard
    keys = [*range(-50, 50), 2**63 - 1, -2**63, *(k * 0x9E3779B97F4A7C15 % 2**63 for k in range(300))]
    rows = spark.createDataFrame([(k,) for k in keys], "k long")
    for shards in (1, 2, 24, 1000):
        assert [r[0] for r in rows.select(jump_hash(F.col("k"), shards)).collect()] == [jump(k % 2**64, shards) for k in keys]


def test_documents_keep_their_shard_and_fill_its_slots(spark):
    rows = corpus() + [(5, "again", "a"), (None, "x", "a"), (None, "x", "a"), (900, "long " * 300_000, "b")]
    got = shard_report(frame(spark, rows), 4).collect()
    texts = {(i, zlib.crc32((t or "").encode()), len((t or "").encode()) + 8) for i, t, _ in rows}
    assert len(got) == len(rows) and {(r.doc_id, r.text_crc32, r.size) for r in got} == texts
    for shard in range(4):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    moved = [r for r in got if r.grown_shard != r.shard]
    assert moved and all(r.grown_shard == 4 for r in moved)
    assert len({r.shard for r in got if r.doc_id is None}) == 1
    assert shard_report(frame(spark, []), 4).count() == 0


def test_a_key_with_most_rows_is_numbered_in_parts(spark, scratch):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("k"), F.col("id").alias("shard"))
    dealt = in_shards(rows, "k", 3, run_rows=100)
    sizes = dealt.groupBy("shard", "run").count()
    assert sizes.agg(F.max("count")).first()[0] < 500
    per = {r.shard: (r.n, r.top) for r in dealt.groupBy("shard").agg(F.countDistinct("slot").alias("n"), F.max("slot").alias("top")).collect()}
    assert all(n == top + 1 for n, top in per.values()) and sum(n for n, _ in per.values()) == 3000
    write_shards(rows, "k", 3, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(back.columns) == ["k", "shard", "shard_"] and back.groupBy("k").agg(F.countDistinct("shard_").alias("n")).filter("n > 1").count() == 0
    assert back.count() == 3000
