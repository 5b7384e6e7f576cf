"""Hand-worked cases for the formulas: allocations, net sales, labels, parsing, MOQ and order dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions.calendar import sheet_date, week_range_label
from tillroll.functions.rules import canonical_payment
from tillroll.functions.text import parse_amount, utrim, utrim_column
from tillroll.operators import allocation as al
from tillroll.operators import journal as jr
from tillroll.operators import masters as ms
from tillroll.operators import procurement as pr
from tillroll.operators import receipts as rc
from tillroll.operators import reports as rp
from tillroll.operators import sales as sl
from tillroll.sources.tables import POS_CANCELS, POS_LINES

D = dt.date(2024, 3, 1)
TS = dt.datetime(2024, 3, 1, 12, 0)


def rp_rows(spark, net, tax, tenders):
    rows = [("S", "1", D, name, name.upper(), amt, TS, float(net), float(tax)) for name, amt in tenders]
    return spark.createDataFrame(
        rows, "store_name string, sales_no string, business_date date, payment_name string, payment_type string, "
              "tender_amt double, c_date timestamp_ntz, net_total double, tax_total double")


@pytest.mark.parametrize("net,tax,tenders,expected", [
    (100, 9, [("VISA", 109.0)], {"VISA": 100.0}),
    (100, 10, [("VISA", 55.0), ("CASH", 55.0)], {"VISA": 50.0, "CASH": 50.0}),
    (100, 0, [("VISA", 150.0), ("CASH", 10.0)], {"VISA": 100.0, "CASH": 0.0}),
    (100, 0, [("VISA", 30.0), ("MASTER CARD", 20.0)], {"VISA": 60.0, "MASTER CARD": 40.0}),
    (-5, 0, [("VISA", 10.0)], {"VISA": 0.0}),
])
def test_tender_allocation(spark, net, tax, tenders, expected):
    out = al.tender_allocation_view(al.tender_allocation(rp_rows(spark, net, tax, tenders))).collect()
    assert {r.payment_type: r.allocated for r in out} == expected


def line(src, item, sub, tax=0.0, svc=0.0, take="N", disc=0.0, pro=0.0, sales_no="1", store="S"):
    return (src, store, sales_no, None, item, None, take, 1.0, sub, sub - pro, disc, pro, svc, tax, TS, TS)


def kept_of(spark, rows, cancels=()):
    raw = spark.createDataFrame(rows, POS_LINES)
    clean, _ = sl.conform_lines(raw)
    return sl.drop_cancelled_receipts(clean, spark.createDataFrame(list(cancels), POS_CANCELS))


@pytest.mark.parametrize("tenders,expected", [
    ([(None, 109.0)], {"OTHER": 100.0}),
    ([(None, 54.5), ("VISA", 54.5)], {"OTHER": 50.0, "VISA": 50.0}),
    ([(None, 54.5), ("CASH", 54.5)], {"OTHER": 50.0, "CASH": 50.0}),
])
def test_a_tender_without_a_name_is_not_cash(spark, tenders, expected):
    rows = rp_rows(spark, 100, 9, [(name or "other", amount) for name, amount in tenders]).withColumn(
        "payment_name", F.when(F.col("payment_name") != "other", F.col("payment_name")))
    assert {r.payment_type: r.allocated for r in al.tender_allocation_view(al.tender_allocation(rows)).collect()} == expected


def test_cash_residual(spark):
    kept = kept_of(spark, [line("SRC_DINE_EAST", "A", 100.0)])
    net = rc.receipt_net(rc.receipt_base(kept))
    pays = rp_rows(spark, 100, 0, [("VISA", 120.0)])
    out = al.cash_residual_view(al.cash_residual_allocation(net, rc.tender_totals(pays))).collect()
    assert {r.payment_type: r.allocated for r in out} == {"VISA": 120.0, "CASH": 0.0}


def test_item_allocation_takeaway_rule(spark):
    kept = kept_of(spark, [line("SRC_DINE_EAST", "A", 60.0, tax=5.4, svc=6.0),
                           line("SRC_DINE_EAST", "B", 40.0, tax=3.6, take="Y")])
    net = rc.receipt_net(rc.receipt_base(kept))
    assert net.select(F.round("net_sales", 2).cast("double")).first()[0] == 102.4
    out = {r.item_name: round(r.item_net, 6) for r in al.item_allocation(rc.item_base(kept), net).collect()}
    assert out == {"A": 63.6, "B": 38.8}


def test_line_net_and_receipt_net_differ(spark):
    kept = kept_of(spark, [line("SRC_DINE_MAIN", "A", 100.0, tax=9.0, disc=10.0)])
    assert rc.receipt_totals_view(rc.receipt_totals(kept)).first().net_total == 90.0
    assert rc.receipt_net_view(rc.receipt_net(rc.receipt_base(kept))).first().net_sales == 100.0


def test_cancellation_policies(spark):
    rows = [line("SRC_QUICK", "A", 10.0), line("SRC_QUICK", "B", 5.0)]
    cancels = [("SRC_QUICK", " S ", "1", "A", 1.0, TS)]
    assert kept_of(spark, rows, cancels).count() == 0
    clean, _ = sl.conform_lines(spark.createDataFrame(rows, POS_LINES))
    kept_items = sl.drop_cancelled_items(clean, spark.createDataFrame(cancels, POS_CANCELS))
    assert [r.item_name for r in kept_items.collect()] == ["B"]


def test_conform_trims_and_quarantines(spark):
    rows = [("SRC_QUICK", "\tS　", " 1 ", "", " A ", " ", None, None, 2.0, None, None, None, None, None, TS, None),
            ("SRC_QUICK", "\tS　", " 1 ", "", " A ", " ", None, None, 2.0, None, None, None, None, None, TS, None),
            ("SRC_QUICK", "S", "2", None, "B", None, "y", 1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, None, None)]
    clean, rejects = sl.conform_lines(spark.createDataFrame(rows, POS_LINES))
    out = clean.collect()
    assert rejects.count() == 1 and len(out) == 1
    r = out[0]
    assert (r.store_name, r.sales_no, r.item_no, r.disc_name, r.take_away_item, r.qty, r.item_sub_total) == \
        ("S", "1", None, None, "N", 0.0, 2.0)


def test_daily_ratio_means(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 3, 1), "S", "VISA", 10.0, 10, 10.0, 100.0, 100.0, "tender"),
         (dt.date(2024, 3, 2), "S", "VISA", 100.0, 100, 100.0, 10.0, 10.0, "tender")],
        "business_date date, outlet string, payment_type string, payment_sales double, receipts long, "
        "bill_sales double, sales_ratio double, tc_ratio double, level string")
    r = rp.payment_report(daily, "monthly").first()
    assert (r.period, r.sales_ratio, r.receipts, r.payment_sales) == ("2024-03", 55.0, 110, 110.0)


def test_labels_and_parsing(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30), "$1,234.50", "(5.00)", "1.2.3", 45293.0)],
                               "d date, a string, b string, c string, serial double")
    r = df.select(
        week_range_label("d").alias("w"), parse_amount("a").alias("a"), parse_amount("b").alias("b"),
        parse_amount("c").alias("c"),
        sheet_date(F.col("serial"), F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("string"), D).alias("s"),
    ).first()
    assert (r.w, r.a, r.b, r.c, r.s) == ("2025-W01 (30/12~5/1)", 1234.5, 5.0, 0.0, dt.date(2024, 1, 2))


def test_day_month_text_takes_nearest_year(spark):
    df = spark.createDataFrame([("30-Dec",), ("2-jan",), ("11/03/2024",), ("2024-03-12",)], "t string")
    out = [r.d for r in df.select(sheet_date(F.lit(None).cast("double"), F.lit(None).cast("timestamp_ntz"),
                                             F.col("t"), dt.date(2024, 1, 1)).alias("d")).collect()]
    assert out == [dt.date(2023, 12, 30), dt.date(2024, 1, 2), dt.date(2024, 3, 11), dt.date(2024, 3, 12)]


def test_order_week_calendar(spark):
    msgs = spark.createDataFrame([(dt.datetime(2024, 1, 5, 9),), (dt.datetime(2024, 3, 8, 23),)], "received timestamp_ntz")
    out = {r.as_of: r for r in ms.order_week_calendar(msgs).collect()}
    a = out[dt.date(2024, 1, 5)]
    assert (a.previous_friday, a.next_week_start, a.next_week_end) == (
        dt.date(2023, 12, 29), dt.date(2024, 1, 8), dt.date(2024, 1, 14))
    b = out[dt.date(2024, 3, 8)]
    assert (b.previous_friday, b.next_week_start, b.week_of_month) == (dt.date(2024, 3, 1), dt.date(2024, 3, 11), 2)


def test_canonical_payment_rules(spark):
    names = ["CASH VOUCHER", " cash ", None, "", "GrabPay", "STAFF MEAL", "mc", "Visa "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r.c for r in df.select(canonical_payment("n").alias("c")).collect()] == [
        "VOUCHER", "CASH", "UNKNOWN", "UNKNOWN", "GRABPAY", "STAFF MEAL", "MASTER CARD", "VISA"]


def test_moq_boundaries(spark):
    amounts = spark.createDataFrame(
        [("f", o, "Dine-In", "Brightclean Supplies", 1.0, a) for o, a in (("o1", 0.0), ("o2", 149.99), ("o3", 150.0))]
        + [("f", "o4", "KIOSKO", "Brightclean Supplies", 0.0, 0.0), ("f", "o5", "Dine-In", "Tidychem", 0.0, 0.0)],
        "file string, outlet string, brand string, supplier string, quantity double, amount double")
    out = {r.outlet: r.status for r in pr.check_moq(amounts).collect()}
    assert out == {"o1": "below", "o2": "below", "o3": "above"}


def test_monthly_order_date(spark):
    amounts = spark.createDataFrame(
        [("supplies_2024_05_r1.xlsx", "o", "Brightclean Supplies", 2.0, 10.0, [0, 3])],
        "file string, outlet string, supplier string, quantity double, amount double, delivery_days array<int>")
    assert pr.monthly_orders(amounts).first().order_date == dt.date(2024, 6, 3)


def test_journal_discount_and_service_proration(spark):
    lines = spark.createDataFrame(
        [("f", 2, 1, "R1", "S", "item", "A", "Dine", 1.0, 60.0, 0.0, 0.0, 0.0, "", "", "N"),
         ("f", 3, 1, "R1", "S", "item", "B", "Take", 1.0, 40.0, 0.0, 0.0, 0.0, "", "", "Y"),
         ("f", 4, 1, "R1", "S", "discount", "D", "$DISC", 1.0, 0.0, -10.0, 10.0, 0.0, "", "", "N")],
        "file string, row_no int, receipt_row int, receipt_no string, store_name string, line_kind string, "
        "item_code string, item_name string, qty double, sub_total double, disc_amt double, pro_disc_amt double, "
        "tax_amt double, category_code string, sales_category string, take_away_item string")
    prorated = jr.prorate_discounts(lines)
    charges = spark.createDataFrame([("f", 1, 5.4)], "file string, receipt_row int, service_charge double")
    out = {r.item_code: r for r in jr.prorate_service(prorated, charges).collect()}
    assert round(out["A"].pro_disc_amt, 6) == 6.0 and round(out["B"].pro_disc_amt, 6) == 4.0
    assert round(out["A"].item_sub_total, 6) == 59.4 and round(out["B"].item_sub_total, 6) == 36.0
    assert round(out["A"].sub_total, 6) == 65.4 and round(out["B"].sub_total, 6) == 40.0
    assert out["D"].pro_disc_amt == 10.0


def test_search_modes_and_presets(spark):
    from tillroll.functions.calendar import date_preset

    df = spark.createDataFrame([("Spicy Ramen", "VISA"), ("Ramen, spicy!", "CASH")], "item string, pay string")
    assert sl.search_rows(df, "ramen spicy").count() == 2
    assert sl.search_rows(df, "spicy ramen", mode="phrase").count() == 1
    assert sl.search_rows(df, "ramen spicy cash", mode="loose").count() == 1
    assert date_preset("last_month", dt.date(2024, 3, 8)) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert date_preset("last_n_days", dt.date(2024, 3, 8), 7) == (dt.date(2024, 3, 2), dt.date(2024, 3, 8))


def test_report_sort_reads_display_numbers(spark):
    df = spark.createDataFrame([("a", "$ 1,234"), ("b", "$ 99"), ("c", "$ 1,000.5")], "outlet string, sales string")
    out = [(r.position, r.outlet) for r in rp.sort_report(df, "sales", ascending=False).collect()]
    assert sorted(out) == [(1, "a"), (2, "c"), (3, "b")]


def test_columns_are_trimmed_like_any_text(spark):
    texts = ["a", "a b", " a", "a\t", "\u3000a\u3000", "é", "é ", " \x7f", "~", "!", "\x1fa", "a\x85", "", " ", None, "茶 ", "a茶", "茶a\u00a0"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", utrim_column("t").alias("got"), utrim("t").alias("want")).collect()
    for r in rows:
        assert r.got == r.want == (r.t if r.t is None else r.t.strip())
