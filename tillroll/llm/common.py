"""Column expressions and storage shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import work_dir
from tillroll.sources.sinks import materialize

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    bare = F.trim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE_RUN))


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def lines_of(text: Column) -> Column:
    """The lines of a text, blank ones included; one empty line for a null text."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def has_word(line: Column) -> Column:
    return F.trim(line, F.lit(SPACES)) != ""


def nested(docs: DataFrame, *columns: Column) -> DataFrame:
    """The whole input row as the struct ``row``, beside working columns.

    Extra input columns can then have any name without clashing with working columns.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *columns)


def replaced(docs: DataFrame, text: Column) -> list[Column]:
    """The columns of ``docs`` out of ``row``, with another text and, where present, its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return [(new[c] if c in new else F.col(f"row.`{c}`")).alias(c) for c in docs.columns]


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that every executor sees, so a lost executor costs
    only its own tasks, and nothing upstream runs twice.
    """
    return materialize(df, work_dir(df.sparkSession, "llm", name, fresh=True))
