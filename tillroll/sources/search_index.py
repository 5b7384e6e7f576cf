"""Stored lines that free-text searches read only in part.

Beside the lines of each day lie the endings of all words in them, in order: a text stands inside a word where one
of its endings starts with that text. A search looks its tokens up there, which reads a few pages of each day, and then
reads the lines only of days that hold all tokens. Days can be replaced one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.sales import display_text, search_rows
from tillroll.session import work_dir
from tillroll.sources import sinks

#: Characters kept of each ending. Longer tokens are looked up by their start; the lines decide.
ENDING = 24


def word_endings(rows: DataFrame, day: str) -> DataFrame:
    """Each distinct ending of the words shown in ``rows``, once a day.

    Most values repeat on a day, so each is split into words only once. No word spans two columns.
    """
    values = rows.select(day, F.explode(F.array(*[F.col(c).cast("string") for c in rows.columns])).alias("value")).distinct()
    words = values.select(day, F.explode(F.split(display_text(values, ["value"]), " ")).alias("word")).where("word <> ''").distinct()
    starts = F.sequence(F.lit(1), F.char_length("word"))
    return words.select(day, F.explode(F.transform(starts, lambda i: F.substring("word", i, F.lit(ENDING)))).alias("ending")).distinct()


def store_days(rows: DataFrame, root: str, day: str) -> None:
    """Store ``rows`` for searches under ``root``; the days in them replace what was stored for these days.

    ``day`` names the date column. It must be filled in every row. The rows are worked out once: their words and
    days come from what was written.
    """
    rows = sinks.materialize(rows, work_dir(rows.sparkSession, "intermediate", fresh=True))
    part = rows.withColumn("day", F.col(day))
    endings = word_endings(rows, day).withColumnRenamed(day, "day")
    sinks.replace_parts({"lines": part, "endings": endings}, root, "day", part, order={"endings": ["ending"]})


def days_with(spark: SparkSession, root: str, text: str) -> list | None:
    """The days whose lines hold every token of ``text``; None stands for all days, if there is no token."""
    tokens = sorted({t[:ENDING] for t in text.lower().split()})
    if not tokens:
        return None
    ending = F.col("ending")
    endings = sinks.read_parts(spark, root, "endings", "day")
    found = F.lit(False)
    for token in tokens:
        found = found | ending.startswith(token)
    # One row for each calendar day at most reaches the driver.
    days = endings.where(found).groupBy("day").agg(*[F.max(ending.startswith(t)).alias(f"has_{i}") for i, t in enumerate(tokens)])
    return [r.day for r in days.where(" and ".join(f"has_{i}" for i in range(len(tokens)))).select("day").collect()]


def search(spark: SparkSession, root: str, text: str, mode: str = "tokens") -> DataFrame:
    """The stored lines that hold ``text``, as ``search_rows`` finds them in modes 'tokens' and 'phrase'."""
    if mode not in ("tokens", "phrase"):
        raise ValueError(f"stored lines can't be searched in mode {mode!r}")
    days = days_with(spark, root, text)
    lines = sinks.read_parts(spark, root, "lines", "day")
    if days is not None:
        lines = lines.where(F.col("day").isin(days))
    return search_rows(lines.drop("day"), text, mode=mode)
