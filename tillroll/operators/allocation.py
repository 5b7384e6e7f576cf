"""Allocating receipt net sales to tenders and items, and daily fact rollups.

Every allocation is a window partitioned by RK over data already partitioned
by RK, so it runs in place after the receipt aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import dec, rnd
from tillroll.functions.rules import CASH_TYPE
from tillroll.operators.sales import RK


def cash_residual_allocation(net: DataFrame, tt: DataFrame) -> DataFrame:
    """Non-cash tenders at face value; one CASH row per receipt with the net sales left over.

    ``net`` is receipt_net, ``tt`` tender_totals (decimal). Tendered cash itself is ignored.
    """
    # One join gives both: each tender's own row, and the cash row beside the receipt's first tender, or beside none.
    kind = F.col("payment_type")
    tenders = tt.withColumn("first_type", F.min("payment_type").over(Window.partitionBy(*RK)))
    left = F.greatest(F.col("net_sales") - F.coalesce("non_cash_total", dec(F.lit(0))), dec(F.lit(0)))

    def row(payment_type: Column, allocated: Column) -> Column:
        return F.struct(payment_type.alias("payment_type"), allocated.alias("allocated"))

    rows = F.array(F.when(kind != CASH_TYPE, row(kind, F.col("tender"))), F.when(kind.eqNullSafe(F.col("first_type")), row(F.lit(CASH_TYPE), left)))
    return net.select(*RK, "net_sales").join(tenders, RK, "left").select(*RK, F.inline(F.array_compact(rows)))


def cash_residual_view(df: DataFrame) -> DataFrame:
    return df.select(*RK, "payment_type", rnd("allocated").alias("allocated"))


def tender_allocation(rp: DataFrame) -> DataFrame:
    """Spread each receipt's net over its tenders: tax off, non-cash scaled, cash the rest.

    Over receipt_payments rows (net_total, tax_total per receipt). A tender is cash when its
    raw name contains 'CASH'; one without a name is not. With T all tenders, C cash tenders, base = max(t - tax*t/T, 0),
    N the non-cash bases: k = 1 if N = 0, max(net,0)/N if C = 0, else min(1, max(net,0)/N);
    non-cash gets k*base, cash shares max(net - k*N, 0) by tender. Returns one unrounded
    row per RK and payment_type with ``tender`` and ``allocated``.
    """
    w = Window.partitionBy(*RK)
    t = F.col("tender_amt")
    is_cash = F.coalesce(F.upper(F.col("payment_name")).contains("CASH"), F.lit(False))
    tax, net = F.col("tax_total"), F.col("net_total")
    step1 = rp.select(
        *RK, "payment_type", "tender_amt", "net_total", "tax_total",
        is_cash.alias("is_cash"),
        F.sum(t).over(w).alias("T"),
        F.sum(F.when(is_cash, t).otherwise(F.lit(0.0))).over(w).alias("C"),
    )
    base = F.greatest(
        t - F.when(F.col("T") != 0, tax * t / F.col("T")).otherwise(F.lit(0.0)), F.lit(0.0)
    )
    step2 = step1.withColumn("base", base).withColumn(
        "N", F.sum(F.when(~F.col("is_cash"), F.col("base")).otherwise(F.lit(0.0))).over(w)
    )
    net_pos = F.greatest(net, F.lit(0.0))
    N, C = F.col("N"), F.col("C")
    k = F.when(N == 0, F.lit(1.0)).when(C == 0, net_pos / N).otherwise(F.least(F.lit(1.0), net_pos / N))
    alloc = F.when(~F.col("is_cash"), k * F.col("base")).otherwise(
        F.when(C > 0, F.greatest(net - k * N, F.lit(0.0)) * t / C).otherwise(F.lit(0.0))
    )
    return (
        step2.withColumn("allocated", alloc)
        .groupBy(*RK, "payment_type")
        .agg(F.sum("tender_amt").alias("tender"), F.sum("allocated").alias("allocated"))
    )


def tender_allocation_view(df: DataFrame) -> DataFrame:
    return df.select(*RK, "payment_type", rnd("tender").alias("tender"), rnd("allocated").alias("allocated"))


def item_allocation(ib: DataFrame, net: DataFrame) -> DataFrame:
    """Spread each receipt's net sales over its items by amount (unrounded DOUBLE).

    share = item amount / receipt item amount; item_net = share * (sub_total -
    pro_disc_amt + svc_amt) - item_tax, with item_tax = tax * share under 'all_tax', or
    tax * item amount / takeaway amount on takeaway items under 'takeaway_tax'.
    """
    r = net.select(
        *RK,
        F.col("item_amount").cast("double").alias("r_item_amount"),
        (F.col("sub_total") - F.col("pro_disc_amt") + F.col("svc_amt")).cast("double").alias("r_gross"),
        F.col("tax_to_allocate").cast("double").alias("r_tax"),
        "net_rule",
    )
    j = ib.join(r, RK, "inner")
    amt = F.col("item_amount").cast("double")
    ta = F.col("receipt_takeaway_amount").cast("double")
    has = F.col("r_item_amount") != 0
    share = F.when(has, amt / F.col("r_item_amount")).otherwise(F.lit(0.0))
    tax = F.when(~has, F.lit(0.0)).when(F.col("net_rule") == "all_tax", F.col("r_tax") * share).otherwise(
        F.when(F.col("takeaway") & (ta != 0), F.col("r_tax") * amt / ta).otherwise(F.lit(0.0))
    )
    return j.select(
        *RK, "item_name",
        share.alias("share"),
        tax.alias("item_tax"),
        F.when(has, share * F.col("r_gross") - tax).otherwise(F.lit(0.0)).alias("item_net"),
        F.col("qty"),
    )


def daily_store_totals(net: DataFrame) -> DataFrame:
    return net.groupBy("business_date", "store_name").agg(
        F.count(F.lit(1)).alias("receipts"), rnd(F.sum("net_sales")).alias("net_sales")
    )


def daily_payment_type_totals(cash_alloc: DataFrame) -> DataFrame:
    """Day totals per payment type; each (receipt, type) occurs once in the payment facts."""
    return cash_alloc.groupBy("business_date", "payment_type").agg(
        rnd(F.sum(dec("allocated"))).alias("allocated"), F.count(F.lit(1)).alias("receipts")
    )


def daily_item_totals(items: DataFrame) -> DataFrame:
    return items.groupBy("business_date", "item_name").agg(
        rnd(F.sum("item_net")).alias("item_net"), F.sum("qty").alias("qty")
    )
