"""Weekly reports, brand summaries and the till reconciliation, on cases worked by hand."""

import datetime as dt

from tillroll.operators import receipts as rc
from tillroll.operators import reports as rp

D = dt.date(2024, 12, 30)
KEY = "store_name string, sales_no string, business_date date"


def test_till_reconciliation(spark):
    lines = spark.createDataFrame([("S", n, D) for n in ("1", "1", "2", "3", "4")] + [("T", "9", D)], KEY)
    totals = spark.createDataFrame([("S", "1", D, 10.0), ("S", "2", D, 5.255), ("S", "3", D, 1.0)], KEY + ", net_total double")
    totals = totals.withColumn("net_total", totals.net_total.cast("decimal(28,6)"))
    payments = spark.createDataFrame([("S", "1", D, 6.0), ("S", "1", D, 4.9), ("S", "3", D, 0.0), ("S", "4", D, 7.0), ("S", "8", D, 2.0), ("S", "8", D, 3.0), ("U", "1", D, 1.5)],
                                     KEY + ", tender_amt double")
    out = {r.store_name: tuple(r)[2:] for r in rc.till_reconciliation(lines, totals, payments).collect()}
    assert out == {"S": (3, 16.26, 1, 10.9, 7.0, 2, 5.0), "U": (0, 0.0, 0, 0.0, 0.0, 1, 1.5)}


def test_brand_summary_divides_by_days_then_stores(spark):
    report = spark.createDataFrame(
        [("A All", "x", 1000.0, 50.0, "brand"), ("A All", "y", 7.0, 50.0, "brand"), ("B All", "x", 90.0, 100.0, "brand"), ("S", "x", 1.0, 1.0, "outlet")],
        "outlet string, discount_name string, discount_sales double, discount_ratio double, level string")
    active = spark.createDataFrame([("A", 4), ("ALL", 9)], "brand string, active_stores long")
    out = rp.brand_summary(report, active, 10, ["discount_sales"], [report.outlet.asc(), report.discount_sales.asc()])
    # 7 / 10 = 0.7, / 4 = 0.175 -> 0.2; brand B has no active store: 90 / 10 / 9 = 1
    assert sorted(map(tuple, out.collect())) == [(1, "A All", "y", 0.2, 50.0), (2, "A All", "x", 25.0, 50.0), (3, "B All", "x", 1.0, 100.0)]


def test_weekly_discounts_average_only_days_with_rows(spark):
    def day(n, ratio):
        return (D + dt.timedelta(n), "S", "x", 1.05, 1.0, 2, 3.0, ratio, ratio, ratio, "outlet")

    daily = spark.createDataFrame([day(0, 50.0), day(3, 100.0)], "business_date date, outlet string, discount_name string, discount_sales double, quantity double, "
                                  "transactions long, bill_sales double, discount_ratio double, qty_ratio double, tc_ratio double, level string")
    assert tuple(rp.discount_report(daily, "weekly").first()) == ("2025-W01 (30/12~5/1)", "S", "x", 2.1, 2.0, 4, 6.0, 75.0, 75.0, 75.0, "outlet")


def test_weekly_promotions_add_up_shown_amounts(spark):
    rows = [("p", "S", "1", D, item, None, [], [], 0.25, 1.0) for item in ("a", "b")]
    matched = spark.createDataFrame(rows, "promotion_id string, " + KEY + ", item_name string, disc_name string, products array<string>, discounts array<string>, sub_total double, qty double")
    out = {r["name"]: (r.period, r.sales, r.transactions, r.sales_ratio) for r in rp.promotion_report(matched, "weekly", sum_rounded=True).collect()}
    assert out == {"a": ("2025-W01", 0.3, 1, 50.0), "b": ("2025-W01", 0.3, 1, 50.0), "All": ("2025-W01", 0.6, 2, 100.0), "Total": ("SUMMARY", 0.6, 2, 100.0)}
