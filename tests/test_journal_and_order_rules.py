"""Journal summaries and order checks, each computed again in plain Python from the tables they start from."""

import collections
import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from tillroll.operators import procurement as pr
from tillroll.plans import journal_jobs as jj
from tillroll.plans import procurement_jobs as pj


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def parse(spark, odd):
    return jj.staged(spark, odd)


@pytest.fixture(scope="module")
def summary(parse):
    return {(r.file, r.receipt_row): r for r in parse.summary.collect()}


def channel(line, terminal):
    if line.sales_category in ("DINE-IN", "TAKEAWAY", "DELIVERY"):
        return line.sales_category
    if line.svc_amt > 0:
        return "DINE-IN"
    if line.take_away_item == "Y":
        return "TAKEAWAY"
    return {"T004": "DINE-IN", "T005": "DINE-IN", "T006": "DINE-IN", "T001": "TAKEAWAY"}.get(terminal, "UNKNOWN")


def test_order_channels_and_their_summary_per_store(spark, odd, parse, summary):
    lines = parse.valid_lines.collect()
    channels = {(r.file, r.row_no): channel(r, summary[r.file, r.receipt_row].terminal) for r in lines}
    assert {(r.file, r.row_no): r.order_channel for r in jj.order_channel(spark, odd).collect()} == channels and len(set(channels.values())) > 2
    stores = collections.defaultdict(list)
    for r in lines:
        if r.sub_total > 0 and r.item_name != "Stock":
            stores[summary[r.file, r.receipt_row].store_code].append(r)
    got = {r.store_code: r for r in jj.store_channel_summary(spark, odd).collect()}
    assert got.keys() == stores.keys()
    for store, rows in stores.items():
        found, sums = got[store], collections.defaultdict(float)
        bills, days = collections.defaultdict(set), [summary[r.file, r.receipt_row].date for r in rows]
        for r in rows:
            c = channels[r.file, r.row_no]
            net = r.sub_total / 1.09 if c in ("TAKEAWAY", "DELIVERY") else r.sub_total
            bills[c].add((r.file, r.receipt_row))
            for name, value in ((c, r.sub_total), (c + " net", net), (c + " service", r.svc_amt), ("all", r.sub_total), ("net", net), ("tax", r.tax_amt)):
                sums[name] += value
        assert found.total_transactions == len(set().union(*bills.values()))
        assert [found[f"{c}_transactions"] for c in ("dine_in", "takeaway", "delivery", "unknown")] == [len(bills[c]) for c in ("DINE-IN", "TAKEAWAY", "DELIVERY", "UNKNOWN")]
        shown = (found.dine_in_sales, found.dine_in_service_charge, found.takeaway_sales, found.takeaway_net_sales, found.delivery_sales, found.delivery_net_sales,
                 found.unknown_sales, found.total_sales, found.total_net_sales, found.total_tax)
        names = ("DINE-IN", "DINE-IN service", "TAKEAWAY", "TAKEAWAY net", "DELIVERY", "DELIVERY net", "UNKNOWN", "all", "net", "tax")
        assert shown == pytest.approx([sums[n] for n in names], abs=0.00501)
        dated = [d for d in days if d]
        assert (found.first_date, found.last_date) == ((min(dated), max(dated)) if dated else (None, None))
        assert found.order_types_found == ", ".join(sorted(c for c in bills if bills[c]))


def test_profile_and_wastage_log(spark, odd, parse, summary):
    groups = collections.defaultdict(list)
    for r in parse.receipts.collect():
        for key in (("all", None), ("tender", r.payment_type), ("store", r.store_code)):
            groups[key].append(r)
    got = {(r.level, r.key): tuple(r)[2:] for r in jj.journal_profile(spark, odd).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        total = sum(Decimal(str(r.total_amount)) for r in rows).quantize(Decimal("0.01"), ROUND_HALF_UP)
        days = [r.date for r in rows if r.date]
        assert got[key] == (len(rows), float(total), min(days, default=None), max(days, default=None), len({r.store_code for r in rows if r.store_code is not None}))
    wasted = {key: (r.receipt_no, r.store_name, r.date, r.total_amount) for key, r in summary.items() if r.is_wastage}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jj.journal_wastage_log(spark, odd).collect()} == wasted


def test_supplier_week_adds_up(spark, odd):
    days = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
    want = collections.defaultdict(lambda: [0.0] * 7)
    for r in pj.weekly_order_lines(spark, odd).collect():
        want[r.supplier, r.product, r.outlet][r.delivery_date.weekday()] += r.qty
    want = {k: v for k, v in want.items() if sum(v)}
    for (supplier, product, _), week in list(want.items()):
        total = want.setdefault((supplier, product, "TOTAL"), [0.0] * 7)
        want[supplier, product, "TOTAL"] = [a + b for a, b in zip(total, week)]
    got = {(r.supplier, r.product, r.outlet): r for r in pj.supplier_weekly_summary(spark, odd).collect()}
    assert got.keys() == want.keys() and want
    for key, week in want.items():
        assert [got[key][d] for d in (*days, "total")] == pytest.approx([*week, sum(week)])


def test_missing_outlets_and_who_submitted(spark, odd):
    covered = {(r.supplier, r.outlet_code) for r in pj.coverage_checklist(spark, odd).collect() if r.status == "covered"}
    required = collections.defaultdict(set)
    for r in pj.supplier_requirements(spark, odd).collect():
        required[r.supplier].add(r.outlet_code)
    want = {s: (len(codes), len([c for c in codes if (s, c) in covered]), sorted(c for c in codes if (s, c) not in covered)) for s, codes in required.items()}
    assert {r.supplier: (r.required, r.found, r.missing_codes) for r in pj.missing_outlets(spark, odd).collect()} == want
    picks = {r.outlet_code: (True, r.message_id, r.received) for r in pj.weekly_attachment_picks(spark, odd).collect()}
    outlets = {r.code: (r.name, *picks.get(r.code, (False, None, None))) for r in pj.outlet_master_clean(spark, odd).collect()}
    assert {r.outlet_code: tuple(r)[1:] for r in pj.submission_status(spark, odd).collect()} == outlets and picks


def test_claims_against_the_checklist(spark):
    # Suppliers and claims are made up for the test.
    checklist = [("Ocean Fish Co", "A1", "covered", ""), ("Ocean Bakery", "A1", "missing", ""), ("Ocean Bakery", "A2", "covered", ""), ("Greens", "A1", "covered", "")]
    claims = [(1, 1, "A1", "ocean fish"), (1, 2, "A1", "OCEANIC"), (1, 3, "A2", "Ocean Fish Co"), (1, 4, "A2", "greens ltd"), (1, 5, "A1", "Dairy"), (1, 6, "A1", "  ")]
    got = pr.cross_check_claims(spark.createDataFrame(claims, "message_id long, line_no int, outlet_code string, claimed_supplier string"),
                                spark.createDataFrame(checklist, "supplier string, outlet_code string, status string, remark string"))
    assert {r.line_no: (r.matched_supplier, r.covered) for r in got.collect()} == {
        1: ("Ocean Fish Co", True), 2: ("Ocean Fish Co", True), 3: ("Ocean Bakery", True), 4: ("Greens", False), 5: (None, False), 6: (None, False)}
