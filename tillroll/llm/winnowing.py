"""Winnowing fingerprints of documents, and how alike neighbouring and edited texts are.

Every run of four words is hashed; of each eight consecutive hashes the smallest is kept, the
rightmost among equals, with its position. Two texts that share eleven consecutive words
always share a fingerprint.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import nested, words_of

GRAM, WINDOW = 4, 8
#: Low bits of a window's smallest hash that give way to its place there.
LOW_BITS = 20
#: So many ranges of ids at most, as their borders and first ids pass through one task.
RANGES = 10_000


def with_prints(rows: DataFrame, text: Column, name: str) -> DataFrame:
    """Add the winnowed fingerprints of ``text``, in text order: 44-bit hashes as ``name``, and the words they start at as ``name_at``.

    The hash of a run rolls: it is the last one shifted by a bit, without the word that leaves and with the one that
    comes. A text under four words has one fingerprint, a text without words none.
    """
    words, hashes, grams, least = (f"{name}_{step}" for step in ("words", "hashes", "grams", "least"))
    rows = rows.withColumn(words, words_of(text))
    missing = F.when(F.size(words) > 0, F.greatest(F.lit(GRAM) - F.size(words), F.lit(0))).otherwise(0)
    rows = rows.withColumn(hashes, F.concat(F.transform(words, lambda x: F.xxhash64(x)), F.array_repeat(F.lit(0).cast("long"), missing)))

    def gram(x: Column, i: Column) -> Column:
        run = F.shiftleft(x, GRAM - 1)
        for j in range(1, GRAM):
            run = run.bitwiseXOR(F.shiftleft(F.get(hashes, i + j), GRAM - 1 - j))
        return run.bitwiseAND(-1 << LOW_BITS).bitwiseOR(WINDOW - 1)

    rows = rows.withColumn(grams, F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (GRAM - 1), F.lit(0))), gram))
    # The smallest of two, four, then eight neighbours. Each step to the right takes 1 off the low bits, so that the
    # rightmost of equal hashes is the smallest number.
    span, last = 1, grams
    while span < WINDOW:
        rows = rows.withColumn(f"{least}{span}", F.transform(last, lambda x, i: F.least(x, F.get(last, i + span) - span)))
        span, last = 2 * span, f"{least}{span}"
    full = F.greatest(F.size(last) - (WINDOW - 1), F.least(F.lit(1), F.size(last)))
    rows = rows.withColumn(least, F.slice(last, F.lit(1), full))
    # A window that picks the same place as the one before has it one step further left.
    picks = F.filter(least, lambda x, i: ~F.get(least, i - 1).eqNullSafe(x - 1))
    at = F.array_distinct(F.transform(least, lambda x, i: i + (WINDOW - 1) - x.bitwiseAND(WINDOW - 1).cast("int")))
    rows = rows.withColumn(name, F.transform(picks, lambda x: F.shiftrightunsigned(x, LOW_BITS))).withColumn(f"{name}_at", at)
    return rows.drop(words, hashes, grams, least, *[f"{least}{2 ** i}" for i in range(WINDOW.bit_length() - 1)])


def likeness(a: Column, b: Column) -> Column:
    """The share of hashes in common, twice the common ones over both counts; 1 for two empty sets."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)


def beside_next(docs: DataFrame, per_range: int = 1000) -> DataFrame:
    """Rows of ``docs`` with their id range, each range followed by the first row of the next one.

    The borders of the ranges are quantiles of the ids, which keep about ``per_range`` rows together (more, where
    that would take over RANGES ranges), however unevenly the ids lie. So every row finds its successor within its range, whatever the size
    of the table; after the last range comes the first again. ``guest`` marks the borrowed rows.
    """
    parts = min(-(-docs.count() // per_range), RANGES)
    borders = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 1 / (4 * parts)) if parts > 1 else []
    place = F.struct(F.col("doc_id"), F.xxhash64("text").alias("copy"))
    rows = nested(docs, F.col("doc_id").cast("double").alias("id"), place.alias("place"))
    # Ids that are equal as doubles share a range, so the ranges keep the order of the ids. Null ids come first.
    # There is always a border at 0, as at least one is needed.
    ranges = Bucketizer(splits=[-math.inf, *sorted({0.0, *borders}), math.inf], inputCol="id", outputCol="range", handleInvalid="keep")
    rows = ranges.transform(rows).select("row", F.when(F.col("id").isNull(), -1).otherwise(F.col("range").cast("long")).alias("range"), "place")
    # One small row per range: its first place, and the range before it.
    starts = rows.groupBy("range").agg(F.min("place").alias("start"))
    order = Window.orderBy("range")
    before = starts.select("start", F.coalesce(F.lag("range").over(order), F.max("range").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("before"))
    rows = rows.join(before, F.col("place").eqNullSafe(F.col("start")), "left")
    stands = F.array(F.struct(F.col("range").alias("at"), F.lit(False).alias("guest")), F.struct(F.col("before").alias("at"), F.lit(True).alias("guest")))
    return rows.select("row", "place", F.inline(stands)).filter("at is not null")


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited form of it, and compare both with the next document.

    In the edited form the last quarter of the characters gives way to as many from the start
    of the next document, by id; the last document is followed by the first. Null texts are
    empty. Rows that share an id follow each other in the order of their texts' hashes.
    """
    run = Window.partitionBy("at").orderBy("guest", "place")
    text = F.coalesce("row.text", F.lit(""))
    rows = beside_next(docs).select(F.col("row.doc_id").alias("doc_id"), text.alias("text"), "at", "guest", "place")
    rows = rows.withColumn("next", F.lead("text").over(run)).withColumn("n", F.length("text"))
    cut = F.floor(F.col("n") / 4).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n") - cut), F.substring("next", F.lit(1), cut)))
    rows = with_prints(with_prints(rows, F.col("text"), "prints"), F.col("edited"), "edited_prints")
    rows = rows.withColumn("own", F.array_distinct("prints")).withColumn("other", F.array_distinct("edited_prints"))
    rows = rows.withColumn("following", F.lead("own").over(run)).filter("not guest")

    def shown(hashes: str) -> Column:
        return F.array_join(F.transform(hashes, lambda x: F.lpad(F.lower(F.hex(x)), 11, "0")), " ")

    return rows.select("doc_id", F.col("n").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), shown("own").alias("fingerprint"), shown("other").alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("other")).alias("near_edited"), likeness(F.col("own"), F.col("following")).alias("near_next"), F.col("prints_at").alias("positions"))
