"""Lazy inputs of the sales jobs, built once per (session, data folder).

Every property is a lazy DataFrame; nothing runs until a job acts on it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import allocation as al
from tillroll.operators import receipts as rc
from tillroll.operators import sales as sl
from tillroll.sources import sinks
from tillroll.sources.sync import extract_range
from tillroll.sources.tables import read_table


class SalesInputs:
    """``spec`` limits lines and payments to the filter's dates, so the scan skips all others."""

    def __init__(self, spark: SparkSession, data_dir: str, spec: sl.SalesFilter | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.dates = (spec or sl.SalesFilter()).bounds()

    def stage(self, path: str) -> None:
        """Write the kept lines and the net sales of receipts under ``path``; what is built from them later reads them there."""
        self.kept = sinks.materialize(self.kept, f"{path}/kept")
        self.net = sinks.materialize(self.net, f"{path}/net")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw_lines(self) -> DataFrame:
        return extract_range(self.table("pos_lines"), "c_date", *self.dates)

    @cached_property
    def raw_payments(self) -> DataFrame:
        return extract_range(self.table("pos_payments"), "c_date", *self.dates)

    @cached_property
    def cancels(self) -> DataFrame:
        return self.table("pos_cancels")

    @cached_property
    def items(self) -> DataFrame:
        return self.table("item_master")

    @cached_property
    def promotions(self) -> DataFrame:
        return self.table("promotions")

    @cached_property
    def clean_lines(self) -> DataFrame:
        return sl.conform_lines(self.raw_lines)[0]

    @cached_property
    def kept(self) -> DataFrame:
        return sl.drop_cancelled_receipts(self.clean_lines, self.cancels)

    @cached_property
    def payments(self) -> DataFrame:
        return sl.clean_payments(self.raw_payments)

    @cached_property
    def totals(self) -> DataFrame:
        return rc.receipt_totals(self.kept)

    @cached_property
    def receipt_payments(self) -> DataFrame:
        return rc.receipt_payments(self.totals, self.payments)

    @cached_property
    def base(self) -> DataFrame:
        return rc.receipt_base(self.kept)

    @cached_property
    def net(self) -> DataFrame:
        return rc.receipt_net(self.base)

    @cached_property
    def tender_totals(self) -> DataFrame:
        return rc.tender_totals(self.receipt_payments)

    @cached_property
    def item_base(self) -> DataFrame:
        return rc.item_base(self.kept)

    @cached_property
    def cash_allocation(self) -> DataFrame:
        return al.cash_residual_allocation(self.net, self.tender_totals)

    @cached_property
    def tender_allocation(self) -> DataFrame:
        return al.tender_allocation(self.receipt_payments)

    @cached_property
    def item_allocation(self) -> DataFrame:
        return al.item_allocation(self.item_base, self.net)
