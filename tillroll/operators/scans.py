"""Large tables dealt out by key, and ordered scans without unbounded window partitions.

A running "last marker so far" over a whole file would put the file in one
task. ``carry_forward`` splits each partition key into fixed blocks of
positions: a window runs inside each block, a small per-block summary carries
the last marker across blocks, and a join puts the two together. Work per task
is bounded by the block size however large one file is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
#: About how many rows one task holds.
ROWS_PER_TASK = 200_000


def task_count(table: DataFrame) -> int:
    """How many tasks share the rows of a table.

    Texts that repeat take far less room in files and shuffles than in memory. So this follows from the number of
    rows, which the files of a stored table name, and not from bytes.
    """
    return max(2, -(-table.count() // ROWS_PER_TASK))


def meet(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """A join of two tables that both grow: neither is sent whole to every task, however small its files are."""
    return left.join(right.hint("merge"), on, how)


def carry_forward(df: DataFrame, part: list[str], order: str, marker: str, out: str = "carried",
                  block_rows: int = BLOCK_ROWS, tasks: int | None = None) -> DataFrame:
    """Add ``out`` = the greatest ``marker`` at or before each row within ``part``.

    ``marker`` is NULL on ordinary rows and a value that grows with ``order`` on marker
    rows (typically a struct whose first field is the position), so the greatest marker
    so far is the nearest one above. The blocks are shared by ``tasks`` tasks, if given.
    """
    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition(tasks, *part, "_blk") if tasks else rows

    blocks = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_rows)))
    d = dealt(blocks)
    w_in = Window.partitionBy(*part, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_local", F.max(marker).over(w_in))
    # Finding the greatest struct sorts a task's rows, so they are dealt out first: a task that reads files may get any number.
    summary = dealt(blocks.select(*part, "_blk", marker)).groupBy(*part, "_blk").agg(F.max(marker).alias("_blk_last"))
    w_blocks = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, "_blk", F.max("_blk_last").over(w_blocks).alias("_carry"))
    return (
        d.join(carry, [*part, "_blk"], "left")
        .withColumn(out, F.coalesce("_local", "_carry"))
        .drop("_blk", "_local", "_carry")
    )
