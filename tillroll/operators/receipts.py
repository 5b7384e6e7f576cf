"""Receipt model: per-receipt sums, net sales, tenders and per-item bases.

All aggregates group on RK (or RK plus item), which the clean lines are already
hash-partitioned on, so none of them adds a shuffle. Money sums are exact
decimals; the ``*_view`` functions round half-up to two decimals for output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import dec, dsum, rnd
from tillroll.functions.rules import CASH_TYPE, receipt_tax_rule
from tillroll.operators.sales import RK, line_net


def receipt_totals(kept: DataFrame) -> DataFrame:
    """Per kept receipt: line net sales and tax (decimal), source = greatest of its lines."""
    return kept.groupBy(*RK).agg(
        F.max("source_database").alias("source_database"),
        dec(F.sum(line_net(kept))).alias("net_total"),
        dsum("tax_amt").alias("tax_total"),
    )


def union_totals(lines: DataFrame) -> DataFrame:
    """Receipt totals of lines that carry their own net amount; a store has one source, the greatest of its lines."""
    sources = lines.groupBy("store_name").agg(F.max("source_database").alias("source_database"))
    totals = lines.groupBy(*RK).agg(dec(rnd(dsum("net_amount"))).alias("net_total"), dec(rnd(dsum("tax_amt"))).alias("tax_total"))
    return totals.join(sources, "store_name")


def receipt_totals_view(totals: DataFrame) -> DataFrame:
    return totals.select(*RK, "source_database", rnd("net_total").alias("net_total"), rnd("tax_total").alias("tax_total"))


def receipt_payments(totals: DataFrame, payments: DataFrame) -> DataFrame:
    """Clean payments of kept receipts with the receipt's net sales and tax (rounded) attached."""
    t = totals.select(*RK, rnd("net_total").alias("net_total"), rnd("tax_total").alias("tax_total"))
    return payments.join(t, RK, "inner").select(
        *RK, "payment_name", "payment_type", "tender_amt", "c_date", "net_total", "tax_total"
    )


def till_reconciliation(lines: DataFrame, totals: DataFrame, payments: DataFrame) -> DataFrame:
    """Bills against payments per store and day.

    ``lines`` are all clean lines, those of cancelled receipts included; ``totals`` has the kept
    receipts. Every payment falls on a bill, on a cancelled receipt, or on no receipt at all, so the
    three tender sums add up to everything that was paid.
    """
    bills = totals.select(*RK, dec(rnd("net_total")).alias("net"), F.lit(True).alias("bill"))
    known = lines.select(*RK).distinct().join(bills, RK, "left").withColumn("known", F.lit(True))
    paid = payments.groupBy(*RK).agg(F.count("*").alias("n"), dsum("tender_amt").alias("paid"))
    rows = known.join(paid, RK, "full")
    bill, orphan = F.col("bill").isNotNull(), F.col("known").isNull()

    def tender(where: F.Column) -> F.Column:
        return rnd(F.coalesce(F.sum(F.when(where, F.col("paid"))), dec(F.lit(0))))

    return rows.where(bill | F.col("n").isNotNull()).groupBy("store_name", "business_date").agg(
        F.count("bill").alias("receipts"),
        rnd(F.coalesce(F.sum("net"), dec(F.lit(0)))).alias("net_sales"),
        F.count_if(bill & F.col("n").isNull()).alias("unpaid_receipts"),
        tender(bill).alias("tendered"),
        tender(~bill & ~orphan).alias("cancelled_tender"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_payments"),
        tender(orphan).alias("orphan_tender"),
    )


def receipt_base(kept: DataFrame) -> DataFrame:
    """Per kept receipt: amount, promotion discount, service, tax split by takeaway, item amount, qty."""
    takeaway = F.col("take_away_item") == "Y"
    return kept.groupBy(*RK).agg(
        F.max("source_database").alias("source_database"),
        dsum("sub_total").alias("sub_total"),
        dsum("pro_disc_amt").alias("pro_disc_amt"),
        dsum("svc_amt").alias("svc_amt"),
        dsum("tax_amt").alias("tax_all"),
        F.sum(F.when(takeaway, dec("tax_amt")).otherwise(dec(F.lit(0)))).alias("tax_takeaway"),
        dsum("item_sub_total").alias("item_amount"),
        F.sum("qty").alias("qty"),
        F.bool_or(takeaway).alias("any_takeaway"),
    )


NET_COLUMNS = [
    *RK, "source_database", "sub_total", "pro_disc_amt", "svc_amt", "tax_all", "tax_takeaway", "item_amount",
    "qty", "any_takeaway", "tax_to_allocate", "net_sales", "net_rule",
]


def receipt_net(base: DataFrame) -> DataFrame:
    """Net sales per receipt under its source's tax rule (``disc_amt`` is not deducted here)."""
    rule = receipt_tax_rule("source_database")
    tax = F.when(rule == "all_tax", F.col("tax_all")).otherwise(F.col("tax_takeaway"))
    return base.select(
        *base.columns,
        tax.alias("tax_to_allocate"),
        (F.col("sub_total") - F.col("pro_disc_amt") + F.col("svc_amt") - tax).alias("net_sales"),
        rule.alias("net_rule"),
    )


def receipt_net_view(net: DataFrame) -> DataFrame:
    money = {"sub_total", "pro_disc_amt", "svc_amt", "tax_all", "tax_takeaway", "item_amount", "tax_to_allocate", "net_sales"}
    return net.select(*[rnd(c).alias(c) if c in money else F.col(c) for c in NET_COLUMNS])


def tender_totals(rp: DataFrame) -> DataFrame:
    """Tender per receipt and payment type, with the receipt's non-cash total on each row."""
    per = rp.groupBy(*RK, "payment_type").agg(dsum("tender_amt").alias("tender"))
    w = Window.partitionBy(*RK)
    non_cash = F.sum(F.when(F.col("payment_type") != CASH_TYPE, F.col("tender")).otherwise(dec(F.lit(0)))).over(w)
    return per.withColumn("non_cash_total", non_cash)


def tender_totals_view(tt: DataFrame) -> DataFrame:
    return tt.select(*RK, "payment_type", rnd("tender").alias("tender"), rnd("non_cash_total").alias("non_cash_total"))


def item_base(kept: DataFrame) -> DataFrame:
    """Per kept receipt and item: sums, discount name, last order time, takeaway flag and the
    receipt's takeaway item amount."""
    per = kept.groupBy(*RK, "item_name").agg(
        dsum("sub_total").alias("sub_total"),
        dsum("item_sub_total").alias("item_amount"),
        F.sum("qty").alias("qty"),
        dsum("pro_disc_amt").alias("pro_disc_amt"),
        dsum("svc_amt").alias("svc_amt"),
        dsum("tax_amt").alias("tax_amt"),
        F.max("disc_name").alias("disc_name"),
        F.max("order_datetime").alias("last_order"),
        F.bool_or(F.col("take_away_item") == "Y").alias("takeaway"),
    )
    w = Window.partitionBy(*RK)
    ta = F.sum(F.when(F.col("takeaway"), F.col("item_amount")).otherwise(dec(F.lit(0)))).over(w)
    return per.withColumn("receipt_takeaway_amount", ta)


def item_base_view(ib: DataFrame) -> DataFrame:
    money = {"sub_total", "item_amount", "pro_disc_amt", "svc_amt", "tax_amt", "receipt_takeaway_amount"}
    cols = [*RK, "item_name", "sub_total", "item_amount", "qty", "pro_disc_amt", "svc_amt", "tax_amt",
            "disc_name", "last_order", "takeaway", "receipt_takeaway_amount"]
    return ib.select(*[rnd(c).alias(c) if c in money else F.col(c) for c in cols])
