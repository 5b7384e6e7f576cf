"""Sales analytics jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``. The saved filters below
are the analyst's standing views; every job also exposes its operator so other
filters can be passed programmatically.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import date_preset
from tillroll.functions.money import rnd
from tillroll.operators import allocation as al
from tillroll.operators import receipts as rc
from tillroll.operators import reports as rp
from tillroll.operators import sales as sl
from tillroll.operators.sales import SalesFilter
from tillroll.plans.sales_inputs import SalesInputs
from tillroll.session import work_dir
from tillroll.sources import search_index, sinks

# The analyst's standing report view: two outlets, Friday to Sunday, paid by VISA or cash.
ANALYST_FILTER = SalesFilter(
    date_from=dt.date(2024, 2, 1), date_to=dt.date(2024, 3, 31),
    outlets=("Amberfield Plaza", "Birchgate Point"), weekdays=(4, 5, 6), payments=("VISA", "CASH"),
)
# The filter panel state whose facet choices are listed.
PANEL_FILTER = SalesFilter(
    date_from=dt.date(2024, 2, 1), date_to=dt.date(2024, 3, 31), outlets=("Amberfield Plaza",), payments=("VISA",),
)
SEARCH_TEXT = "spicy Ramen visa"
# Searches that the analyst runs again and again.
SAVED_SEARCHES = (SEARCH_TEXT, "2024-02-14 plaza", "staff meal", "voucher 100")
TENDER_ANALYSIS = ("GRABPAY", "NETS")
AVERAGE_RANGE = (dt.date(2024, 2, 1), dt.date(2024, 2, 29))

# The day on which managers open their overview, and the ranges that it shows.
GLANCE_DAY = dt.date(2024, 4, 17)
GLANCE_PRESETS = {
    "Today": ("today", None), "Yesterday": ("yesterday", None), "Last 7 Days": ("last_n_days", 7), "Last 30 Days": ("last_n_days", 30),
    "This Month": ("this_month", None), "Last Month": ("last_month", None), "This Year": ("this_year", None), "Last Year": ("last_year", None),
}


def conform_sales_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean lines; rows without a date are written as they came to ``rejected_lines`` under ``out_dir``."""
    lines, rejected = sl.conform_lines(SalesInputs(spark, data_dir).raw_lines)
    sinks.materialize(rejected, f"{out_dir or work_dir(spark, 'conformed', fresh=True)}/rejected_lines")
    return lines


def drop_cancelled_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesInputs(spark, data_dir).kept


def drop_cancelled_items(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return sl.drop_cancelled_items(s.clean_lines, s.cancels)


def canonical_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.canonical_payments(SalesInputs(spark, data_dir).raw_payments)


def brand_of_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.brand_of_store(SalesInputs(spark, data_dir).raw_lines)


def receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.receipt_totals_view(SalesInputs(spark, data_dir).totals)


def receipt_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesInputs(spark, data_dir).receipt_payments


def lines_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return sl.with_category(s.kept, s.items)


def latest_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.latest_category(SalesInputs(spark, data_dir).items)


def lines_with_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return sl.lines_with_payment_methods(s.kept, s.payments)


def wastage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return sl.wastage_lines(s.kept, s.payments)


def receipt_base(spark: SparkSession, data_dir: str) -> DataFrame:
    base = SalesInputs(spark, data_dir).base
    money = {"sub_total", "pro_disc_amt", "svc_amt", "tax_all", "tax_takeaway", "item_amount"}
    return base.select(*[rnd(c).alias(c) if c in money else F.col(c) for c in base.columns])


def receipt_net(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.receipt_net_view(SalesInputs(spark, data_dir).net)


def tender_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.tender_totals_view(SalesInputs(spark, data_dir).tender_totals)


def item_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.item_base_view(SalesInputs(spark, data_dir).item_base)


def cash_residual_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.cash_residual_view(SalesInputs(spark, data_dir).cash_allocation)


def tender_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.tender_allocation_view(SalesInputs(spark, data_dir).tender_allocation)


def item_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return SalesInputs(spark, data_dir).item_allocation.drop("qty")


def daily_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.daily_store_totals(SalesInputs(spark, data_dir).net)


def daily_payment_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.daily_payment_type_totals(SalesInputs(spark, data_dir).cash_allocation)


def daily_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.daily_item_totals(SalesInputs(spark, data_dir).item_allocation)


def active_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.active_stores(SalesInputs(spark, data_dir).kept)


def facet_options(spark: SparkSession, data_dir: str, spec: SalesFilter = PANEL_FILTER) -> DataFrame:
    s = SalesInputs(spark, data_dir, spec)
    return sl.facet_options(s.kept, s.payments, s.items, spec)


def filter_sales(spark: SparkSession, data_dir: str, spec: SalesFilter = ANALYST_FILTER) -> DataFrame:
    s = SalesInputs(spark, data_dir, spec)
    return sl.filter_sales(s.kept, s.payments, spec, s.items)


def detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return sl.detail_report(s.kept, s.payments, s.items)


def search_lines(spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT) -> DataFrame:
    return sl.search_rows(detail_report(spark, data_dir), text)


def saved_searches(spark: SparkSession, data_dir: str, texts=SAVED_SEARCHES, out_dir: str | None = None) -> DataFrame:
    """The detail lines that each saved search finds, with its text in column ``search``.

    The detail report is stored once under ``out_dir``, with an index of its words; each search then reads only days
    that hold all its tokens.
    """
    root = out_dir or work_dir(spark, "searchable_lines", fresh=True)
    search_index.store_days(detail_report(spark, data_dir), root, "date")
    found = [search_index.search(spark, root, text).select(F.lit(text).alias("search"), "*") for text in texts]
    return functools.reduce(DataFrame.unionByName, found)


def report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.report_totals(detail_report(spark, data_dir))


def paid_with_tenders(spark: SparkSession, data_dir: str, tenders=TENDER_ANALYSIS, out_dir: str | None = None) -> DataFrame:
    """Lines of the receipts paid with ``tenders``; all payments of these receipts are written to ``payments`` under ``out_dir``."""
    s = SalesInputs(spark, data_dir)
    lines, payments = sl.paid_with(s.kept, s.raw_payments, list(tenders))
    sinks.materialize(payments, f"{out_dir or work_dir(spark, 'paid_with_tenders', fresh=True)}/payments")
    return lines


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return sl.sales_calendar(SalesInputs(spark, data_dir).kept)


def _payment_daily(kept: DataFrame, payments: DataFrame) -> DataFrame:
    """Daily payment report; receipt totals and the tender allocation feed several branches, so
    they are written once to the shared folder and read back instead of being recomputed."""
    stage = work_dir(kept.sparkSession, "intermediate", fresh=True)
    totals = sinks.materialize(rc.receipt_totals(kept), f"{stage}/receipt_totals")
    alloc = sinks.materialize(al.tender_allocation(rc.receipt_payments(totals, payments)), f"{stage}/tender_allocation")
    return rp.payment_daily(alloc, totals)


def payment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return rp.payment_report(_payment_daily(s.kept, s.payments), "daily")


def payment_report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return rp.payment_report(_payment_daily(s.kept, s.payments), "monthly")


def payment_report_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return rp.payment_report(_payment_daily(s.kept, s.payments), "weekly")


def payment_report_period(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return rp.payment_report(_payment_daily(s.kept, s.payments), "period")


def totals_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.totals_only(payment_report_monthly(spark, data_dir))


def order_report_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.order_payment_report(payment_report_monthly(spark, data_dir))


def sales_at_a_glance(spark: SparkSession, data_dir: str, as_of: dt.date = GLANCE_DAY) -> DataFrame:
    """Receipts and net sales per outlet for all preset date ranges, from today to last year."""
    ranges = {name: date_preset(preset, as_of, days) for name, (preset, days) in GLANCE_PRESETS.items()}
    since, until = min(lo for lo, _ in ranges.values()), max(hi for _, hi in ranges.values())
    return rp.sales_in_ranges(SalesInputs(spark, data_dir, SalesFilter(date_from=since, date_to=until)).totals, ranges)


def printed_detail_report(spark: SparkSession, data_dir: str, column: str = "nett_sales", ascending: bool = False) -> DataFrame:
    """The whole detail report as displayed, sorted by a chosen column."""
    return rp.printed_detail(detail_report(spark, data_dir), column, ascending)


def edited_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that tills sent again with changed figures."""
    return sl.edited_resends(SalesInputs(spark, data_dir).kept)


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which menu items are bought together, to plan bundles."""
    return sl.items_bought_together(SalesInputs(spark, data_dir).kept)


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.top_stores(SalesInputs(spark, data_dir).net)


def written_discounts(kept: DataFrame, totals: DataFrame, brands: DataFrame | None = None) -> DataFrame:
    """Daily discount report; its sums feed outlet and brand rows, so they are written once."""
    stage = work_dir(kept.sparkSession, "intermediate", fresh=True)
    return rp.discount_daily(sinks.materialize(rp.discount_sums(kept, totals, brands), f"{stage}/discount_sums"))


def written_products(lines_cat: DataFrame, payments: DataFrame, totals: DataFrame, grain: str, brands: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Inputs of the product report at a grain, written once, as the report reads them several times."""
    rows = rp.product_outlet_rows(lines_cat, payments, totals, grain, brands)
    stage = work_dir(lines_cat.sparkSession, "intermediate", fresh=True)
    outlet, receipts = (sinks.materialize(df, f"{stage}/{name}") for df, name in zip(rows, ("product_rows", "outlet_receipts")))
    return outlet, receipts


def discount_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return rp.discount_report(written_discounts(s.kept, s.totals), "daily")


def discount_report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return rp.discount_report(written_discounts(s.kept, s.totals), "monthly")


def product_report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    return rp.product_report_from(*written_products(sl.with_category(s.kept, s.items), s.payments, s.totals, "monthly"), "monthly")


def _promotion_lines(s: SalesInputs) -> DataFrame:
    return rp.promotion_lines(sl.with_category(s.kept, s.items), s.promotions)


def promotion_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.promotion_matches(_promotion_lines(SalesInputs(spark, data_dir)))


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did each promotion sell more than the same weekdays just before it?"""
    s = SalesInputs(spark, data_dir)
    return rp.promotion_uplift(sl.with_category(s.kept, s.items), s.promotions)


def promotion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion report; the matched lines feed detail, month and summary rows, so they are
    written once."""
    stage = work_dir(spark, "intermediate", fresh=True)
    matched = sinks.materialize(_promotion_lines(SalesInputs(spark, data_dir)), f"{stage}/promotion_lines")
    return rp.promotion_report(matched, "monthly")


def discount_report_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounts per outlet and week."""
    s = SalesInputs(spark, data_dir)
    return rp.discount_report(written_discounts(s.kept, s.totals), "weekly")


def _product_report(s: SalesInputs, grain: str) -> DataFrame:
    rows = written_products(sl.with_category(s.kept, s.items), s.payments, s.totals, grain, rp.store_brands(s.kept))
    return rp.product_report_from(*rows, grain, bill_share=True)


def product_report_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sales per outlet and week, with the share of bill sales."""
    return _product_report(SalesInputs(spark, data_dir), "weekly")


def promotion_report_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each promotion sold per outlet and week."""
    stage = work_dir(spark, "intermediate", fresh=True)
    matched = sinks.materialize(_promotion_lines(SalesInputs(spark, data_dir)), f"{stage}/promotion_lines")
    return rp.promotion_report(matched, "weekly", sum_rounded=True)


def _trading_days(kept: DataFrame) -> int:
    return kept.agg(F.count_distinct("business_date")).first()[0]


def discount_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounts of each brand per trading day and active store."""
    s = SalesInputs(spark, data_dir)
    report = rp.discount_report(written_discounts(s.kept, s.totals), "period")
    return rp.brand_summary(report, sl.active_stores(s.kept), _trading_days(s.kept), ["discount_sales", "quantity", "transactions"],
                            [F.asc("outlet"), F.asc("discount_sales"), F.asc_nulls_last("discount_name")])


def product_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sales of each brand per trading day and active store."""
    s = SalesInputs(spark, data_dir)
    return rp.brand_summary(_product_report(s, "period"), sl.active_stores(s.kept), _trading_days(s.kept),
                            ["sales", "transactions", "quantity", "wastage", "bill_sales"],
                            [F.asc("outlet"), F.asc_nulls_last("item_name"), F.asc_nulls_last("category")])


def till_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpaid bills, money taken on cancelled bills and payments without a bill, per store and day."""
    s = SalesInputs(spark, data_dir)
    return rc.till_reconciliation(s.clean_lines, s.totals, s.payments)


def daily_average(spark: SparkSession, data_dir: str, date_range=AVERAGE_RANGE) -> DataFrame:
    lo, hi = date_range
    spec = SalesFilter(date_from=lo, date_to=hi)
    s = SalesInputs(spark, data_dir, spec)
    lines = sl.filter_sales(s.kept, s.payments, spec)
    pays = sl.filter_payments(s.payments, lines)
    period = rp.payment_report(_payment_daily(lines, pays), "period")
    return rp.daily_average(period, (hi - lo).days + 1)


def outlet_average(spark: SparkSession, data_dir: str) -> DataFrame:
    s = SalesInputs(spark, data_dir)
    period = rp.payment_report(_payment_daily(s.kept, s.payments), "period")
    return rp.outlet_average(period, sl.active_stores(s.kept))


def sales_report_run(spark: SparkSession, data_dir: str, spec: SalesFilter = ANALYST_FILTER,
                     out_dir: str | None = None) -> DataFrame:
    """The analyst's report run: one filter for lines and payments, four reports at four grains.

    Daily payment and discount reports, daily product sums and matched promotions are written once, and
    all grains come from these tables, so the filtered sales are not recomputed per grain. Every
    report is written as a table under ``out_dir``; returns the monthly payment report.
    """
    s = SalesInputs(spark, data_dir, spec)
    out_dir = out_dir or work_dir(spark, "sales_report_run", fresh=True)
    lines = sl.filter_sales(s.kept, s.payments, spec, s.items)
    lines = sinks.materialize(lines, f"{out_dir}/_filtered_lines")
    pays = sinks.materialize(sl.filter_payments(s.payments, lines), f"{out_dir}/_filtered_payments")
    totals = sinks.materialize(rc.receipt_totals(lines), f"{out_dir}/_receipt_totals")
    pay_daily = sinks.materialize(_payment_daily(lines, pays), f"{out_dir}/payment_daily_base")
    disc_daily = sinks.materialize(written_discounts(lines, totals), f"{out_dir}/discount_daily_base")
    lines_cat = sl.with_category(lines, s.items)
    products = written_products(lines_cat, pays, totals, "daily")
    promo = sinks.materialize(rp.promotion_lines(lines_cat, s.promotions), f"{out_dir}/_promotion_lines")
    brands = rp.store_brands(lines)
    reports = {}
    for grain in ("daily", "weekly", "monthly", "period"):
        weekly = grain == "weekly"
        rows = rp.coarser_products(*(df.drop("brand") for df in products), grain, brands if weekly else None)
        reports[f"payment_{grain}"] = rp.payment_report(pay_daily, grain)
        reports[f"discount_{grain}"] = rp.discount_report(disc_daily, grain)
        reports[f"product_{grain}"] = rp.product_report_from(*rows, grain, bill_share=weekly)
        reports[f"promotion_{grain}"] = rp.promotion_report(promo, grain, sum_rounded=weekly)
    written = sinks.write_reports(reports, out_dir)
    return spark.read.parquet(written["payment_monthly"])
