"""Side outputs of jobs, read back as written."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import reports as rp
from tillroll.operators.sales import RK, SalesFilter
from tillroll.plans import journal_jobs, procurement_jobs, sales_jobs
from tillroll.sources.sinks import read_parts


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_rows_without_a_date_are_rejected_and_kept(spark, odd, tmp_path):
    sales_jobs.conform_sales_lines(spark, odd, str(tmp_path))
    undated = spark.read.parquet(f"{odd}/pos_lines.parquet").where("c_date is null")
    assert spark.read.parquet(f"{tmp_path}/rejected_lines").exceptAll(undated).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/rejected_lines").count() == undated.count()


def test_payments_of_chosen_receipts_are_written(spark, odd, tmp_path):
    lines = sales_jobs.paid_with_tenders(spark, odd, out_dir=str(tmp_path))
    payments = spark.read.parquet(f"{tmp_path}/payments")
    assert payments.count() > 0
    assert payments.join(lines, RK, "left_anti").isEmpty() and lines.join(payments, RK, "left_anti").isEmpty()


def test_packs_hold_every_order_line_once_and_reruns_change_nothing(spark, odd, tmp_path):
    first = procurement_jobs.order_pack_contents(spark, odd, str(tmp_path)).toPandas()
    again = procurement_jobs.order_pack_contents(spark, odd, str(tmp_path))
    lines = procurement_jobs.weekly_order_lines(spark, odd)
    assert len(first) == again.count() == lines.count() > 0
    assert again.select(lines.columns).exceptAll(lines).isEmpty()
    by_outlet = spark.read.parquet(f"{tmp_path}/by_outlet")
    assert by_outlet.count() == len(first)


def test_sales_union_holds_both_kinds_of_lines(spark, odd, tmp_path):
    union = journal_jobs.journal_sales_union(spark, odd, str(tmp_path))
    counts = {r.journal: r["count"] for r in union.groupBy((F.col("source_database") == "JOURNAL").alias("journal")).count().collect()}
    journal = journal_jobs.journal_as_sales(spark, odd)
    assert counts == {True: journal.where("c_date is not null").count(), False: sales_jobs.drop_cancelled_receipts(spark, odd).count()}
    assert spark.read.parquet(f"{tmp_path}/rejected_lines").count() == journal.where("c_date is null").count()
    takeaway = union.where("order_channel = 'TAKEAWAY'").select(F.max(F.abs(F.col("net_amount") * 1.09 - F.col("sub_total")))).first()[0]
    assert takeaway is not None and takeaway < 1e-6


def test_supplies_orders_add_up_to_the_monthly_quantities(spark, odd, tmp_path):
    lines = procurement_jobs.monthly_supplies_run(spark, odd, str(tmp_path))
    key = ["file", "supplier", F.upper("outlet").alias("outlet")]
    total = {(r.file, r.supplier, r.outlet): r.q for r in lines.groupBy(*key).agg(F.round(F.sum("qty"), 6).alias("q")).collect()}
    orders = procurement_jobs.monthly_supply_orders(spark, odd).select(*key, F.round("quantity", 6).alias("q")).collect()
    assert total == {(r.file, r.supplier, r.outlet): r.q for r in orders} and total
    procurement_jobs.monthly_supplies_run(spark, odd, str(tmp_path))
    written = read_parts(spark, str(tmp_path), "orders", "file")
    assert written.select(lines.columns).exceptAll(lines).isEmpty() and written.count() == lines.count()
    folders = {tuple(p.split("/")[-4::2]) for p in glob.glob(f"{tmp_path}/orders/file=*/run=*/supplier=*/*.parquet")}
    assert {(f[5:], s[9:]) for f, s in folders} == {(r.file, r.supplier) for r in lines.select("file", "supplier").distinct().collect()}


def test_combined_reports_cover_outlets_of_both_systems(spark, odd, tmp_path):
    report = journal_jobs.combined_report_run(spark, odd, str(tmp_path))
    lines = spark.read.parquet(f"{tmp_path}/_lines")
    outlets = {r.outlet for r in report.where("level = 'outlet_total'").select("outlet").distinct().collect()}
    assert outlets == {r.store_name for r in lines.select("store_name").distinct().collect()}
    sold = lines.agg(F.sum("net_amount")).first()[0]
    billed = report.where("level = 'outlet_total'").agg(F.sum("bill_sales")).first()[0]
    assert abs(sold - billed) < 0.06 * report.count()
    # A store's sales stand under one brand, in all reports.
    brand = {r.store_name: f"{r.brand} All" for r in rp.store_brands(lines).collect()}
    for name, measure in (("discount_report", "discount_sales"), ("product_report", "sales")):
        sums = {}
        rows = spark.read.parquet(f"{tmp_path}/{name}").groupBy("level", "outlet").agg(F.sum(measure).alias("x"), F.count("*").alias("n")).collect()
        for r in rows:
            outlet = r.outlet if r.level == "brand" else brand[r.outlet]
            sums.setdefault(outlet, {}).setdefault(r.level, [0, 0])
            sums[outlet][r.level] = [sums[outlet][r.level][0] + r.x, sums[outlet][r.level][1] + r.n]
        assert sums and all(abs(s["brand"][0] - s["outlet"][0]) < 0.051 * (s["brand"][1] + s["outlet"][1]) for s in sums.values())
    assert "outlet" in spark.read.parquet(f"{tmp_path}/promotion_report").columns


def test_written_reports_equal_the_single_ones(spark, odd, tmp_path):
    """With a filter that lets everything pass, each written report is that of its own job."""
    sales_jobs.sales_report_run(spark, odd, SalesFilter(), str(tmp_path))
    single = {"payment_monthly": sales_jobs.payment_report_monthly, "discount_daily": sales_jobs.discount_daily, "discount_weekly": sales_jobs.discount_report_weekly,
              "product_monthly": sales_jobs.product_report_monthly, "product_weekly": sales_jobs.product_report_weekly,
              "promotion_monthly": sales_jobs.promotion_report, "promotion_weekly": sales_jobs.promotion_report_weekly}
    for name, job in single.items():
        written, want = spark.read.parquet(f"{tmp_path}/{name}"), job(spark, odd)
        assert written.columns == want.columns and written.count() == want.count() > 0
        # Sums of doubles may end differently in the last place, on either side of a half.
        assert written.exceptAll(want).count() <= want.count() / 500, name
