"""Receipt-journal parsing on a small made-up journal, and the bounded ordered scan."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tillroll.operators import journal as jr
from tillroll.operators import scans
from tillroll.operators.scans import carry_forward
from tillroll.sources.tables import JOURNAL_ROWS


def cells(*vals):
    out = []
    for v in vals:
        if v is None:
            out.append(None)
        elif isinstance(v, float):
            out.append((None, v, None))
        elif isinstance(v, dt.datetime):
            out.append((None, None, v))
        else:
            out.append((v, None, None))
    return out


def item(code, name, qty, amount, tax, void=None):
    row = [code, None, name, None, None, qty, None, None, amount, tax]
    if void:
        row += [None] * 7 + [void]
    return cells(*row)


# A made-up journal: two files, a receipt number repeated across them, a void, a staff meal.
ROWS = {
    "j1.xlsx": [
        cells("ELECTRONIC JOURNAL", None, "Store 101"),
        cells(None, None),
        cells("101-A000001", None, dt.datetime(2024, 1, 5, 12, 30, 0), "T004", "0042"),
        cells(None, "Table 3"),
        item("0123", "Ramen", 2.0, 20.0, 1.65),
        item("SK1", "Tea $DISC", 1.0, -2.0, 0.0),
        item("0124", "Gyoza", 1.0, 5.0, 0.41, void="X"),
        cells(None, None, "Service Charge 10%", None, None, None, "10%", "1.80", 0.0),
        cells(None, None, "GST 9%", None, None, None, None, None, 1.65),
        cells(None, None, "CASH: 21.45"),
        cells(None, None, None, None, None, None, "RCP. AMOUNT", 21.45, 1.65),
        cells("101-B000002", None, "2024-01-06 00:00:00"),
        cells(None, "13:05:09", None, "T001", "777"),
        item("0500", "STAFF MEAL SET", 1.0, 0.0, 0.0),
        cells(None, None, "VISA", None, None, None, None, 0.0),
    ],
    "j2.xlsx": [
        cells("101-A000001", None, "2024-01-07 10:11:12", "T002", "0099"),
        item("123", "Ramen", 1.0, 10.0, 0.83),
        cells(None, None, "TRANVOID"),
        cells(None, None, "NETS", None, None, None, None, 10.0),
    ],
}


def journal(spark, stage_dir=None):
    rows = [(f, i + 1, c) for f, rs in ROWS.items() for i, c in enumerate(rs)]
    raw = spark.createDataFrame(rows, JOURNAL_ROWS)
    stock = spark.createDataFrame(
        [(1, "Stock", "Dept", "AC", "x"), (2, "0123", " kitchen ", "dine-in", "Ramen"), (3, "0123", "X", "Y", "dup"),
         (4, "SK1", "Takeaway Pack", "TAKEAWAY", "Tea")],
        "row_no long, stock string, dept string, ac_group string, descrip1 string")
    outlets = spark.createDataFrame([("D01", " 101 ", "Amberfield Plaza")], "code string, pos_code string, pos_store string")
    return jr.JournalParse(raw, stock, outlets, stage_dir)


def test_segments_and_headers(spark):
    p = journal(spark)
    seg = p.segments.select("file", "row_no", "receipt_row").collect()
    assert min(r.row_no for r in seg if r.file == "j1.xlsx") == 3
    h = {(r.file, r.receipt_row): r for r in p.headers.collect()}
    a = h[("j1.xlsx", 3)]
    assert (a.receipt_no, a.store_name, a.date, a.time, a.terminal, a.cashier) == (
        "101-A000001", "Amberfield Plaza", dt.date(2024, 1, 5), "12:30:00", "T004", "0042")
    b = h[("j1.xlsx", 12)]
    assert (b.date, b.time, b.terminal, b.cashier) == (dt.date(2024, 1, 6), "00:00:00", "T001", "777")


def test_lines_charges_and_receipts(spark):
    p = journal(spark)
    lines = {r.row_no: r for r in p.lines.where(F.col("file") == "j1.xlsx").collect()}
    assert set(lines) == {5, 6, 9, 14}
    assert (lines[5].category_code, lines[5].sales_category, lines[5].take_away_item) == ("KITCHEN", "DINE-IN", "N")
    assert (lines[6].line_kind, lines[6].pro_disc_amt, lines[6].take_away_item) == ("discount", 2.0, "Y")
    assert (lines[9].line_kind, lines[9].item_name, lines[9].tax_amt) == ("tax", "GST 9%", 1.65)
    sc = {(r.file, r.receipt_row): r.service_charge for r in p.charges.collect()}
    assert sc[("j1.xlsx", 3)] == 1.8
    receipts = {(r.file, r.receipt_row): r for r in p.receipts.collect()}
    assert list(receipts) == [("j1.xlsx", 3)]
    r = receipts[("j1.xlsx", 3)]
    assert (r.payment_type, r.payment_amount, r.total_amount, r.tax_amount) == ("CASH", 21.45, 21.45, 1.65)
    pays = p.payments.collect()
    assert [(x.payment_name, x.tender_amt, x.c_date) for x in pays] == [("CASH", 21.45, dt.datetime(2024, 1, 5, 12, 30))]
    j2 = {r.row_no: r for r in p.lines.where(F.col("file") == "j2.xlsx").collect()}
    assert j2[2].category_code == "KITCHEN"


def test_tasks_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(scans, "ROWS_PER_TASK", 1)
    p = journal(spark)
    rows = sum(map(len, ROWS.values()))
    for step in (p.segments, p.lines, p.final_lines):
        assert step.rdd.getNumPartitions() >= rows


def test_written_steps_give_the_same_results(spark, scratch, monkeypatch):
    # Made up for this test: receipts that open right after one another, and one without a second row.
    more = [cells("102-A000001", None, "T001"), cells("102-A000002", None, "2024-01-08 09:00:00"), cells(None, None), cells("102-A000003")]
    monkeypatch.setitem(ROWS, "j3.xlsx", more)
    plain, written = journal(spark), journal(spark, scratch)
    for step in ("headers", "summary", "final_lines", "payments"):
        a, b = (sorted(map(repr, getattr(p, step).collect())) for p in (plain, written))
        assert a == b and a


def test_carry_forward_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for part in ("a", "b"):
        for pos in range(1, 400):
            rows.append((part, pos, pos if rnd.random() < 0.05 else None))
    df = spark.createDataFrame(rows, "part string, pos int, mark int")
    got = {(r.part, r.pos): r.carried for r in carry_forward(df, ["part"], "pos", "mark", block_rows=16).collect()}
    for part in ("a", "b"):
        last = None
        for pos in range(1, 400):
            m = next(x[2] for x in rows if x[0] == part and x[1] == pos)
            last = m if m is not None else last
            assert got[(part, pos)] == last
