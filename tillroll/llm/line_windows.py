"""Remove repeated passages of three or more lines, wherever in the corpus they first stood.

Every three consecutive lines form a window. A window that stood earlier (in a document with
a smaller id, or higher up in the same one) is a repeat; all lines that repeats cover go. Each
removed line therefore still stands somewhere earlier. A single repeated line stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import SPACES, has_word, lines_of, nested, replaced, words_of

WINDOW = 3


def _key() -> list[Column]:
    """A document is its id and its text, so that rows which share an id are told apart."""
    return [F.col("doc_id"), F.xxhash64("text").alias("copy")]


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, copy, starts): per document, where its repeated windows start, counted in lines from 0."""
    hashes = F.transform(lines_of(F.col("text")), lambda x: F.when(has_word(x), F.xxhash64(F.trim(x, F.lit(SPACES)))))
    lines = docs.select(*_key(), hashes.alias("lines"))
    three = F.transform("lines", lambda x, i: F.when(
        (i + WINDOW <= F.size("lines")) & F.coalesce(x, *[F.get("lines", i + j) for j in range(1, WINDOW)]).isNotNull(),
        F.struct(F.xxhash64(*[F.coalesce(F.get("lines", i + j), F.lit(0)) for j in range(WINDOW)]).alias("window"), i.alias("start"))))
    each = lines.select("doc_id", "copy", F.inline(F.filter(three, lambda x: x.isNotNull())))
    place = F.struct("doc_id", "copy", "start")
    first = each.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first < last").select("window", "first")
    later = each.join(first, "window").filter(place > F.col("first"))
    return later.groupBy("doc_id", "copy").agg(F.collect_set("start").alias("starts"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` as ``row`` with the text that is left, n_lines and n_removed.

    Ids may be null or repeated: null ids come first, equal ids are ordered by text, and rows
    equal in both lose the same lines. Null and short texts lose nothing.
    """
    found = repeated_windows(docs).select(F.col("doc_id").alias("id"), F.col("copy").alias("of"), "starts")
    rows = nested(docs, *_key()).join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("copy") == F.col("of")), "left")
    rows = rows.withColumn("lines", lines_of(F.col("row.text")))
    covered = F.flatten(F.transform("starts", lambda s: F.sequence(s, s + WINDOW - 1)))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), covered)
    rows = rows.withColumn("stay", F.when(F.col("starts").isNotNull(), stay))
    left = F.when(F.col("stay").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n"))
    return rows.select("row", left.alias("left"), F.size("lines").cast("long").alias("n_lines"),
                       F.coalesce(F.size("lines") - F.size("stay"), F.lit(0)).cast("long").alias("n_removed"))


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: its id, lines, removed lines and the text that is left."""
    return without_repeats(docs).select("row.doc_id", "n_lines", "n_removed", F.col("left").alias("text"))


def unrepeated_documents(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages; one that consisted of them goes as a whole."""
    return without_repeats(docs).filter((F.col("n_removed") == 0) | (F.size(words_of(F.col("left"))) > 0)).select(*replaced(docs, F.col("left")))
