"""Quality rules: texts that are too short or repeat themselves, and lines a host repeats everywhere.

A line that stands in many different documents of one host (menus, notices, licence lines) is
not content. Lines are normalised and hashed, the different documents that hold each are counted per
host, and lines above the limit are removed; a document of which little is left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import SPACE_RUN, SPACES, has_word, lines_of, nested, replaced, saved, words_of

WINDOW = 8
#: A column name that documents don't have.
KEPT = "kept by the quality rules"


def _normal(line: Column) -> Column:
    return F.regexp_replace(F.lower(F.trim(line, F.lit(SPACES))), SPACE_RUN, " ")


def with_measures(rows: DataFrame, text: Column) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    n_repeat_words counts the words that lie in an eight-word window found more than once in
    the text. All are 0 for a null or blank text, which fails as too short.
    """
    def after(k: int):
        return lambda x, i: F.xxhash64(x, *[F.get("words", i + j) for j in range(1, k)])

    def spans(a: Column, b: Column) -> Column:
        return F.least(F.lit(WINDOW), b - a)

    n_windows = F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))
    rows = (rows.withColumn("words", words_of(text)).withColumn("lines", F.filter(lines_of(text), has_word))
            .withColumn("windows", F.slice(F.transform("words", after(WINDOW)), F.lit(1), n_windows))
            # Only a text that repeats a window needs them sorted: equal ones are then neighbours.
            .withColumn("repeats", F.size(F.array_distinct("windows")) < F.size("windows"))
            .withColumn("sorted", F.when(F.col("repeats"), F.array_sort(F.transform("windows", lambda x, i: F.struct(x.alias("h"), i.alias("i"))))))
            .withColumn("pairs", F.when(F.col("repeats"), F.zip_with(
                F.slice("sorted", F.lit(1), F.size("sorted") - 1), F.slice("sorted", F.lit(2), F.size("sorted") - 1),
                lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))))
            .withColumn("starts", F.sort_array(F.array_distinct(F.flatten(F.filter("pairs", lambda p: p.isNotNull()))))))
    repeated = F.aggregate(F.zip_with(F.slice("starts", F.lit(1), F.size("starts") - 1), F.slice("starts", F.lit(2), F.size("starts") - 1), spans),
                           F.lit(WINDOW), lambda total, x: total + x)
    rows = rows.select("*", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       F.when(F.col("repeats"), repeated).otherwise(0).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rows.drop("words", "lines", "windows", "repeats", "sorted", "pairs", "starts").withColumn("base_failed", failed)


def frequent_lines(docs: DataFrame, host: str = "source", share: float = 0.05, at_least: int = 50) -> DataFrame:
    """(host, frequent): per host the hashes of lines that too many of its documents hold.

    The limit is ``share`` of the host's different texts, and ``at_least`` documents in any
    case. Copies of a text count once: a copied document is not boilerplate. A host has at most
    1 / ``share`` times as many frequent lines as its documents have lines on average.
    """
    # Hosts are hashed, so that a null host is a host like any other.
    lines = F.array_distinct(F.transform(F.filter(lines_of(F.col("text")), has_word), lambda x: F.xxhash64(_normal(x))))
    each = docs.select(F.xxhash64(host).alias("host"), F.xxhash64("text").alias("copy"), F.explode(F.concat(lines, F.array(F.lit(None).cast("long")))).alias("line"))
    counts = saved(each.distinct().groupBy("host", "line").agg(F.count("*").alias("n")).filter((F.col("n") > at_least) | F.col("line").isNull()), "line_counts")
    limits = counts.filter("line is null").select("host", F.greatest(F.lit(at_least), F.col("n") * share).alias("most"))
    over = counts.filter("line is not null").join(limits, "host").filter("n > most").groupBy("host").agg(F.collect_list("line").alias("frequent"))
    return saved(over, "frequent_lines")  # of known size: the planner sees that documents needn't move to meet it


def judged(docs: DataFrame, host: str = "source", left: float = 0.2) -> DataFrame:
    """Rows of ``docs`` as ``row`` with their measures, the text without frequent lines, and ``kept``.

    ``kept`` is false for a text that fails the base rules, and for one that keeps less than
    ``left`` of its words once frequent lines are gone. Works on any number of hosts, on
    repeated rows and on an empty table.
    """
    rows = with_measures(nested(docs, F.xxhash64(host).alias("host")), F.col("row.text")).join(frequent_lines(docs, host), "host", "left")
    rare = F.filter(lines_of(F.col("row.text")), lambda x: ~(has_word(x) & F.array_contains("frequent", F.xxhash64(_normal(x)))))
    rows = rows.withColumn("clean", F.when(F.col("frequent").isNull(), F.col("row.text")).otherwise(F.array_join(rare, "\n")))
    same = F.col("clean").eqNullSafe(F.col("row.text"))
    return rows.withColumn("kept", ~F.col("base_failed") & (same | (F.size(words_of(F.col("clean"))) >= left * F.col("n_words"))))


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document its measures and whether it stays."""
    return judged(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that stay, without the lines that their host repeats."""
    # Written before it is filtered: the planner would else repeat the measures within the filter.
    return saved(judged(docs).select(*replaced(docs, F.col("clean")), F.col("kept").alias(KEPT)), "judged").filter(F.col(f"`{KEPT}`")).drop(KEPT)
