"""Receipt, payment and item facts that are kept up to date day by day.

A receipt belongs to one day, and so do its payments and cancellations. New, late and corrected till records
therefore change the facts of their own days only. A refresh merges them into the stored raw tables,
computes the facts of those days again and replaces them in all three fact tables at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.money import dsum, rnd
from tillroll.operators import allocation as al
from tillroll.operators import receipts as rc
from tillroll.plans.sales_inputs import SalesInputs
from tillroll.session import work_dir
from tillroll.sources import sinks, sync
from tillroll.sources.tables import SYNC_TABLES

RAW_TABLES = ("pos_lines", "pos_payments", "pos_cancels")


def fact_tables(inputs: SalesInputs) -> dict[str, DataFrame]:
    """The three fact tables of the given sales inputs, whose kept lines are worked out once for all."""
    inputs.stage(work_dir(inputs.spark, "intermediate", fresh=True))
    return {
        "receipt_facts": rc.receipt_net_view(inputs.net),
        "payment_facts": al.cash_residual_view(inputs.cash_allocation),
        "item_facts": inputs.item_allocation.drop("qty"),
    }


class StoredDays(SalesInputs):
    """Sales inputs out of the stored raw tables; only the folders of the chosen days are read."""

    def __init__(self, spark: SparkSession, root: str, days: list[str]):
        super().__init__(spark, root)
        self.days = days

    def table(self, name: str) -> DataFrame:
        rows = sync.read_store(self.spark, f"{self.data_dir}/{name}", SYNC_TABLES[name][0])
        return rows.where(F.col(sync.PARTITION).isin(self.days)).drop(sync.PARTITION)


def refresh_facts(spark: SparkSession, batch: dict[str, DataFrame], root: str) -> list[str]:
    """Take a batch of raw rows into the store under ``root``; returns the days that it touches.

    ``batch`` has rows of each table in RAW_TABLES. Rows may be new, late, corrected or already known. A
    cancellation removes its receipt, also one stored long ago. Rows without a date are stored, but touch no
    day. The same batch again gives the same facts.
    """
    touched = set()
    for name in RAW_TABLES:
        schema, date_col = SYNC_TABLES[name]
        sync.upsert_day_partitions(batch[name], f"{root}/{name}", schema, date_col)
        # One text for each calendar day reaches the driver.
        touched |= {r[0] for r in sync.with_partition_day(batch[name], date_col).select(sync.PARTITION).distinct().collect()}
    days = sorted(touched - {sync.UNKNOWN_DAY})
    if days:
        facts = {name: rows.withColumn("day", F.col("business_date")) for name, rows in fact_tables(StoredDays(spark, root, days)).items()}
        sinks.replace_parts(facts, root, "day", spark.createDataFrame([(day,) for day in days], "day string").select(F.to_date("day").alias("day")))
    return days


def read_facts(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current rows of one fact table."""
    return sinks.read_parts(spark, root, name, "day").drop("day")


def fact_days(spark: SparkSession, root: str, rewritten: list[str]) -> DataFrame:
    """What the facts hold for each day: receipts, their net sales, money allocated to tenders, and items.

    ``rewritten`` are the days that the last refresh touched.
    """
    day = "business_date"
    receipts = read_facts(spark, root, "receipt_facts").groupBy(day).agg(F.count("*").alias("receipts"), rnd(dsum("net_sales")).alias("net_sales"))
    paid = read_facts(spark, root, "payment_facts").groupBy(day).agg(rnd(dsum("allocated")).alias("allocated"))
    items = read_facts(spark, root, "item_facts").groupBy(day).agg(F.count("*").alias("items"))
    return receipts.join(paid, day, "left").join(items, day, "left").select(
        day, "receipts", "net_sales", F.coalesce("allocated", F.lit(0.0)).alias("allocated"), F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        F.date_format(day, "yyyy-MM-dd").isin(rewritten).alias("rewritten"))
