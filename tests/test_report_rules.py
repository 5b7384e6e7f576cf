"""Filters, listings and reports of the sales, each computed again in plain Python from the same kept lines."""

import collections
import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tillroll.operators import sales as sl
from tillroll.operators.sales import SalesFilter
from tillroll.plans import sales_jobs as sj
from tillroll.plans.sales_inputs import SalesInputs


class Sales:
    """The sales inputs of one folder as rows."""

    def __init__(self, spark, folder):
        self.inputs = SalesInputs(spark, folder)
        self.lines = sl.with_category(self.inputs.kept, self.inputs.items).collect()
        self.net = {receipt(r): money(r.net_total) for r in self.inputs.totals.collect()}
        self.brands = {r.source_database: r.brand for r in sj.brand_of_store(spark, folder).collect()}
        self.paid = collections.defaultdict(set)
        for r in self.inputs.payments.collect():
            self.paid[receipt(r)].add(r.payment_type)


def receipt(r):
    return r.store_name, r.sales_no, r.business_date


def money(x):
    return Decimal(str(x or 0))


def rounded(x, digits):
    return float(Decimal(x).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def share(part, whole):
    return float(100 * part / whole) if whole > 0 else 0.0


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def sales(spark, odd):
    return Sales(spark, odd)


def week(day):
    year, number, _ = day.isocalendar()
    return f"{year}-W{number:02d}"


VALUES = {
    "sources": lambda s, r: [r.source_database], "outlets": lambda s, r: [r.store_name], "months": lambda s, r: [f"{r.business_date:%Y-%m}"],
    "weeks": lambda s, r: [week(r.business_date)], "weekdays": lambda s, r: [r.business_date.weekday()], "products": lambda s, r: [r.item_name],
    "categories": lambda s, r: [r.category_code], "discounts": lambda s, r: [r.disc_name], "payments": lambda s, r: s.paid[receipt(r)],
}


def passes(s, r, spec, but=None):
    lo, hi = sorted((spec.date_from or dt.date.min, spec.date_to or dt.date.max))
    plain = lambda v: v.strip().upper() if isinstance(v, str) else v
    return lo <= r.business_date <= hi and all(
        name == but or not getattr(spec, name) or {plain(v) for v in getattr(spec, name)} & {plain(v) for v in values(s, r)}
        for name, values in VALUES.items())


def test_filters(spark, sales):
    def common(name, n=2):
        seen = collections.Counter(v for r in sales.lines for v in VALUES[name](sales, r) if v not in (None, ""))
        return tuple(v for v, _ in seen.most_common(n))

    specs = [sj.ANALYST_FILTER, SalesFilter(), SalesFilter(date_from=dt.date(2024, 4, 1), date_to=dt.date(2024, 2, 1)), SalesFilter(outlets=("nowhere",))]
    specs += [SalesFilter(**{name: common(name)}) for name in VALUES]
    specs.append(SalesFilter(outlets=(f" {common('outlets')[0].lower()} ",), payments=("visa",), categories=common("categories", 4)))
    s = sales.inputs
    for spec in specs:
        got = sl.filter_sales(s.kept, s.payments, spec, s.items).collect()
        want = [tuple(r)[:-1] for r in sales.lines if passes(sales, r, spec)]
        assert collections.Counter(tuple(r) for r in got) == collections.Counter(want), spec


def test_facets_show_what_all_other_filters_leave(spark, odd, sales):
    facets = {"outlet": "outlets", "month": "months", "week": "weeks", "product": "products", "category": "categories", "discount": "discounts", "payment": "payments"}
    want = {(facet, v) for facet, name in facets.items() for r in sales.lines if passes(sales, r, sj.PANEL_FILTER, but=name)
            for v in VALUES[name](sales, r) if v not in (None, "")}
    got = [tuple(r) for r in sj.facet_options(spark, odd).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len({f for f, _ in want}) > 4


def test_detail_report_and_its_totals(spark, odd, sales):
    def net(r):
        tax = 0 if r.source_database == "SRC_DINE_MAIN" and r.take_away_item == "N" else money(r.tax_amt)
        return money(r.sub_total) - money(r.disc_amt) - money(r.pro_disc_amt) - tax + money(r.svc_amt)

    want = [(r.business_date, r.store_name, r.sales_no, r.item_name, r.category_code, rounded(money(r.qty), 1), rounded(money(r.sub_total), 1), r.disc_name,
             rounded(money(r.disc_amt) + money(r.pro_disc_amt), 1), rounded(net(r), 1)) for r in sales.lines]
    detail = sj.detail_report(spark, odd).collect()
    assert collections.Counter(tuple(r)[:3] + tuple(r)[4:] for r in detail) == collections.Counter(want)
    totals = sj.report_totals(spark, odd).first()
    assert totals.rows == len(want)
    for column in ("qty", "sales", "discount_sales", "nett_sales"):
        assert totals[column] == rounded(sum(money(r[column]) for r in detail), 1)
    left_out = {"WASTAGE", "STAFF MEAL"}
    assert totals.receipts == len({receipt(r) for r in sales.lines if not sales.paid[receipt(r)] & left_out})


def test_discount_report_per_day(spark, odd, sales):
    groups = collections.defaultdict(list)
    for r in sales.lines:
        if r.disc_amt > 0:
            groups[str(r.business_date), r.store_name, r.disc_name or ""].append(r)
    rows = collections.defaultdict(lambda: [Decimal(0)] * 4)
    for (day, store, name), lines in groups.items():
        bills = {receipt(r) for r in lines}
        sums = [sum(money(r.disc_amt) for r in lines), sum(1 if r.source_database == "SRC_DINE_MAIN" else money(r.qty) for r in lines),
                Decimal(len(bills)), sum(sales.net[b] for b in bills)]
        for outlet in (store, f"{sales.brands[max(r.source_database for r in lines)]} All"):
            rows[day, outlet, name] = [a + b for a, b in zip(rows[day, outlet, name], sums)]
    whole = collections.defaultdict(lambda: [Decimal(0)] * 4)
    for (day, outlet, _), sums in rows.items():
        whole[day, outlet] = [a + b for a, b in zip(whole[day, outlet], sums)]
    got = {(r.period, r.outlet, r.discount_name): r for r in sj.discount_daily(spark, odd).collect()}
    assert got.keys() == rows.keys() and rows
    for key, (amount, qty, bills, bill_sales) in rows.items():
        r, all_names = got[key], whole[key[:2]]
        assert (r.discount_sales, r.quantity, r.transactions, r.bill_sales) == (rounded(amount, 1), rounded(qty, 1), bills, rounded(bill_sales, 1))
        assert (r.discount_ratio, r.qty_ratio, r.tc_ratio) == pytest.approx([share(a, b) for a, b in zip((amount, qty, bills), all_names)], abs=0.00501)
        assert r.level == ("brand" if key[1].endswith(" All") else "outlet")


def test_product_report_per_month(spark, odd, sales):
    groups, outlets = collections.defaultdict(list), collections.defaultdict(list)
    for r in sales.lines:
        groups[f"{r.business_date:%Y-%m}", r.store_name, r.item_name, r.category_code].append(r)
        outlets[f"{r.business_date:%Y-%m}", r.store_name].append(r)

    def sums(lines):
        wasted = [r for r in lines if "WASTAGE" in sales.paid[receipt(r)]]
        return (sum(money(r.sub_total) for r in lines), Decimal(len({receipt(r) for r in lines})), sum(money(r.qty) for r in lines),
                sum((money(r.qty) for r in wasted), Decimal(0)), sum(sales.net[receipt(r)] for r in lines))

    got = {tuple(r)[:4]: r for r in sj.product_report_monthly(spark, odd).collect() if r.level == "outlet"}
    assert got.keys() == groups.keys()
    whole = {key: sums(lines) for key, lines in outlets.items()}
    for key, lines in groups.items():
        r, (amount, bills, qty, wasted, bill_sales), (o_amount, o_bills, o_qty, o_wasted, _) = got[key], sums(lines), whole[key[:2]]
        assert (r.sales, r.transactions, r.quantity, r.wastage, r.bill_sales) == (rounded(amount, 1), bills, rounded(qty, 1), rounded(wasted, 1), rounded(bill_sales, 1))
        assert (r.sales_ratio, r.tc_ratio, r.qty_ratio, r.wastage_ratio) == pytest.approx(
            [share(amount, o_amount), share(bills, o_bills), share(qty, o_qty), share(wasted, o_qty + o_wasted)], abs=0.00501)
