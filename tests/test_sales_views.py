"""Views of the sales lines, each against plain Python over the same lines."""

import collections
import itertools
import os

import pytest

from tillroll.plans import journal_jobs as jj
from tillroll.plans import sales_jobs as sj


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def kept(spark, odd):
    return sj.drop_cancelled_receipts(spark, odd).collect()


def test_sales_at_a_glance(spark, odd):
    totals = sj.receipt_totals(spark, odd).collect()
    rows = {(r.preset, r.outlet): r for r in sj.sales_at_a_glance(spark, odd).collect()}
    ranges = {"Today": ("2024-04-17",) * 2, "Yesterday": ("2024-04-16",) * 2, "Last 7 Days": ("2024-04-11", "2024-04-17"), "Last 30 Days": ("2024-03-19", "2024-04-17"),
              "This Month": ("2024-04-01", "2024-04-30"), "Last Month": ("2024-03-01", "2024-03-31"), "This Year": ("2024-01-01", "2024-12-31"), "Last Year": ("2023-01-01", "2023-12-31")}
    want = {}
    for preset, (lo, hi) in ranges.items():
        want[preset, "TOTAL"] = [0, 0]
        for t in totals:
            if lo <= str(t.business_date) <= hi:
                for outlet in (t.store_name, "TOTAL"):
                    entry = want.setdefault((preset, outlet), [0, 0])
                    entry[0], entry[1] = entry[0] + 1, entry[1] + round(100 * t.net_total)
    assert {k: [r.receipts, round(100 * r.net_sales)] for k, r in rows.items()} == want
    assert all((str(r.date_from), str(r.date_to)) == ranges[r.preset] for r in rows.values())
    assert rows["Last Year", "TOTAL"].net_sales == 0


def test_edited_resends(spark, odd, kept):
    measures = {"qty", "sub_total", "item_sub_total", "disc_amt", "pro_disc_amt", "svc_amt", "tax_amt"}
    versions = collections.defaultdict(list)
    for r in kept:
        if r.order_datetime:
            versions[tuple(v for k, v in r.asDict().items() if k not in measures)].append(r.sub_total)
    want = {k: (len(v), min(v), max(v), round(sum(v) - max(v), 2)) for k, v in versions.items() if len(v) > 1}
    got = {tuple(r)[:10]: tuple(r)[10:] for r in sj.edited_resends(spark, odd).collect()}
    assert got == want and want


def test_items_bought_together(spark, odd, kept):
    baskets = collections.defaultdict(set)
    for r in kept:
        if r.item_name:
            baskets[r.store_name, r.sales_no, r.business_date].add(r.item_name)
    one = collections.Counter(i for b in baskets.values() for i in b)
    two = collections.Counter(p for b in baskets.values() for p in itertools.combinations(sorted(b), 2))
    got = {(r.item_a, r.item_b): tuple(r)[2:] for r in sj.items_bought_together(spark, odd).collect()}
    assert {k: v[:3] for k, v in got.items()} == {(a, b): (n, one[a], one[b]) for (a, b), n in two.items()}
    assert all(v[3] == pytest.approx(v[0] * len(baskets) / (v[1] * v[2])) for v in got.values())


def test_printed_detail_report(spark, odd):
    shown = sj.printed_detail_report(spark, odd).orderBy("position").collect()
    detail = sj.detail_report(spark, odd).collect()

    def key(r):
        return (-r.nett_sales, r.date, r.outlet, r.bill, r.item_name or "", r.payment, r.category, r.qty, r.sales, r.discount_name or "", r.discount_sales)

    def money(x: float) -> str:
        return f"$ {x + 0.0:,.1f}"

    want = [(r.date, r.outlet, r.bill, r.payment, r.item_name or "", r.category, r.qty, money(r.sales), r.discount_name or "", money(r.discount_sales), money(r.nett_sales))
            for r in sorted(detail, key=key)]
    assert [r.position for r in shown] == list(range(1, len(detail) + 1))
    assert [tuple(r)[1:] for r in shown] == want


def test_journal_till_overlap(spark, odd):
    days = collections.defaultdict(lambda: ([set(), 0.0, 0], [set(), 0.0, 0]))
    for r in jj.journal_sales_union(spark, odd).select("store_name", "business_date", "source_database", "sales_no", "net_amount").collect():
        side = days[r.store_name, r.business_date][r.source_database == "JOURNAL"]
        side[0].add(r.sales_no)
        side[1], side[2] = side[1] + r.net_amount, side[2] + 1
    got = {tuple(r)[:2]: r for r in jj.journal_till_overlap(spark, odd).collect()}
    assert set(got) == set(days)
    for k, (till, journal) in days.items():
        r = got[k]
        assert (r.till_receipts, r.journal_receipts) == (len(till[0]), len(journal[0]))
        assert (r.till_net, r.journal_net) == pytest.approx((till[1], journal[1]), abs=0.011)
        both = till[2] > 0 and journal[2] > 0
        assert r.found_in == ("both" if both else "till" if till[2] else "journal")
        assert r.counted_twice == (max(0.0, min(r.till_net, r.journal_net)) if both else 0.0)
