"""Promotions against a plain comparison of every line with every promotion."""

import datetime as dt
import os

import pytest

from tillroll.operators import reports as rp
from tillroll.operators import sales as sl
from tillroll.plans.sales_inputs import SalesInputs

LISTS = {"outlets": "store_name", "categories": "category_code", "products": "item_name", "discounts": "disc_name"}


@pytest.fixture(scope="module")
def tables(spark):
    s = SalesInputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    lines = sl.with_category(s.kept, s.items).cache()
    return lines, s.promotions, lines.collect(), s.promotions.collect()


def named(value: str | None) -> str | None:
    return None if value is None else value.strip().upper()


def applies(promotion, line) -> bool:
    """All conditions but the dates."""
    if promotion.weekdays and line.business_date.weekday() not in promotion.weekdays:
        return False
    return all(not promotion[c] or line[column] is not None and named(line[column]) in [named(x) for x in promotion[c]] for c, column in LISTS.items())


def receipt(line) -> tuple:
    return line.store_name, line.sales_no, line.business_date


def test_every_line_meets_its_promotions(tables):
    lines, promotions, all_lines, all_promotions = tables
    want = {}
    for p in all_promotions:
        for line in all_lines:
            if (p.date_from or dt.date.min) <= line.business_date <= (p.date_to or dt.date.max) and applies(p, line):
                key = (p.id, *receipt(line), line.item_name)
                want[key] = want.get(key, 0) + 1
    matched = rp.promotion_lines(lines, promotions)
    got = {(r.promotion_id, *receipt(r), r.item_name): r.lines for r in rp.promotion_matches(matched).collect()}
    assert got == want and len({p for p, *_ in want}) > 5
    assert "NestedLoop" not in matched._jdf.queryExecution().executedPlan().toString()


def test_uplift_compares_with_the_weeks_before(tables):
    lines, promotions, all_lines, all_promotions = tables
    trading = {line.business_date for line in all_lines}
    got = {r.promotion_id: tuple(r)[1:] for r in rp.promotion_uplift(lines, promotions).collect()}
    dated = [p for p in all_promotions if p.date_from and p.date_to and p.date_from <= p.date_to]
    assert set(got) == {p.id for p in dated} and dated
    for p in dated:
        back = dt.timedelta(7 * -(-((p.date_to - p.date_from).days + 1) // 7))
        want = []
        for since, until in ((p.date_from, p.date_to), (p.date_from - back, p.date_to - back)):
            met = [line for line in all_lines if since <= line.business_date <= until and applies(p, line)]
            want += [sum(line.sub_total for line in met), len(set(map(receipt, met))), sum(since <= d <= until for d in trading)]
        assert got[p.id][0] == p.date_from - back and got[p.id][1:7] == pytest.approx(want, abs=0.006)
        if want[3] > 0 and want[2]:
            assert got[p.id][7] == pytest.approx(100 * (want[0] / want[2] / (want[3] / want[5]) - 1), abs=0.01)
        else:
            assert got[p.id][7] is None
