"""Order mail and order forms on small made-up inputs."""

import datetime as dt

from tillroll.operators import masters as ms
from tillroll.operators import procurement as pr
from tillroll.sources.tables import WORKBOOK_CELLS

T0 = dt.datetime(2024, 3, 5, 9)


def outlets(spark):
    return ms.outlet_master_clean(spark.createDataFrame(
        [(" d01 ", "Amberfield", "Dine-In Amberfield Plaza", "Dine-In - Amberfield", "AMB, Amber Outlet，D01",
          " Amber@Outlets.example.com", "addr 1", "MON, THU", None, "Amberfield Plaza", "101"),
         ("D02", "Birchgate", "Dine-In Birchgate Mall", None, None, "birch@outlets.example.com", "addr 2",
          "周三,周六", "QUICKBITE", "Birchgate Point", "102")],
        "code string, name string, full_name string, email_name string, aliases string, email string, "
        "address string, delivery_day string, brand string, pos_store string, pos_code string"))


def test_outlet_master_clean(spark):
    o = {r.code: r for r in outlets(spark).collect()}
    assert o["D01"].aliases == ["AMB", "Amber Outlet", "D01"] and o["D01"].brand == "Dine-In"
    assert o["D01"].delivery_days == [0, 3] and o["D02"].delivery_days == [2, 5]
    assert o["D01"].email == "amber@outlets.example.com"


def msg(mid, sender, name, subject, body, minutes, names):
    # Made-up mail for the test; attachment contents are placeholder bytes.
    return (mid, sender, name, subject, body, T0 + dt.timedelta(minutes=minutes),
            [(n, bytearray(b"x")) for n in names])


def cell(file, sheet, r, c, text=None, num=None, ts=None, fill=None, visible=True):
    return (file, sheet, visible, r, c, text, num, ts, fill)


def form(file, sheet, outlet_text, qty_rows, visible=True):
    """A made-up weekly order form sheet for the week of 2024-03-11."""
    cs = [cell(file, sheet, 5, 6, outlet_text, visible=visible), cell(file, sheet, 8, 6, "12/03/2024", visible=visible)]
    days = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
    cs += [cell(file, sheet, 10, 6 + i, d, visible=visible) for i, d in enumerate(days)]
    cs.append(cell(file, sheet, 11, 2, "Description", visible=visible))
    cs += [cell(file, sheet, 11, 6 + i, num=float(45362 + i), visible=visible) for i in range(7)]
    for k, (product, qtys) in enumerate(qty_rows):
        r = 12 + k
        cs.append(cell(file, sheet, r, 2, product, visible=visible))
        cs += [cell(file, sheet, r, 6 + i, num=q, visible=visible) if isinstance(q, float)
               else cell(file, sheet, r, 6 + i, q, visible=visible) for i, q in enumerate(qtys) if q is not None]
    return cs


def test_order_forms_to_lines_and_checklist(spark):
    rows = (form("Amberfield_Week11_u1.xlsx", "Harbor Seafood ", "AMBERFIELD", [("Salmon", [2.0, None, "3"]),
                                                                             ("Tuna", ["nil", 1.0])])
            + form("Amberfield_Week11_u1.xlsx", "Old", "Amberfield", [("Eel", [5.0])], visible=False)
            + form("Birchgate_Week11_u2.xlsx", "HARBOR SEAFOOD", "Somewhere (Mon/Tue/Wed/Thu)", [("Crab", [1.0])]))
    cells = spark.createDataFrame(rows, WORKBOOK_CELLS)
    week = dt.date(2024, 3, 11)
    sheets = pr.sheets_with_orders(cells, week)
    got = {(r.file, r.supplier): r.positive_cells for r in sheets.collect()}
    assert got == {("Amberfield_Week11_u1.xlsx", "HARBOR SEAFOOD"): 2, ("Birchgate_Week11_u2.xlsx", "HARBOR SEAFOOD"): 1}
    lines = {(r.outlet, r.product, r.delivery_date): r.qty for r in pr.order_lines(cells, sheets, week).collect()}
    assert lines == {("Amberfield", "Salmon", dt.date(2024, 3, 11)): 2.0, ("Amberfield", "Salmon", dt.date(2024, 3, 13)): 3.0,
                     ("Amberfield", "Tuna", dt.date(2024, 3, 12)): 1.0, ("Birchgate", "Crab", dt.date(2024, 3, 11)): 1.0}
    resolved = {r.raw_text: r.outlet_code for r in pr.resolve_outlet_names(cells, outlets(spark)).collect()}
    assert resolved == {"AMBERFIELD": "D01", "Somewhere (Mon/Tue/Wed/Thu)": "UNKNOWN"}
    req = spark.createDataFrame([("Harbor Seafood", "D01"), ("Harbor Seafood", "D02"), ("Kumo", "D01")],
                                "supplier string, outlet_code string")
    sched = spark.createDataFrame([("Harbor Seafood", "ALL", [1, 3])], "supplier string, outlet_code string, days array<int>")
    checks = pr.delivery_day_check(cells, outlets(spark), sched, week)
    checklist = pr.coverage_checklist(req, sheets, pr.sheet_outlets(cells, outlets(spark)), checks)
    out = {(r.supplier, r.outlet_code): (r.status, r.remark) for r in checklist.collect()}
    assert out == {
        ("Harbor Seafood", "D01"): ("covered", ""),
        ("Harbor Seafood", "Birchgate"): ("warning", "Somewhere (Mon/Tue/Wed/Thu)"),
        ("Harbor Seafood", "D02"): ("warning", "sheet resolves elsewhere"),
        ("Kumo", None): ("failed", "Supplier file not found"),
    }


def test_an_emptied_later_block_overrides_the_earlier_one(spark):
    f, s = "Amberfield_Week11_u1.xlsx", "Harbor Seafood"
    later = [cell(f, s, 20, 2, "description"), *[cell(f, s, 20, 6 + i, num=float(45362 + i)) for i in range(7)],
             cell(f, s, 21, 2, "Salmon"), cell(f, s, 21, 6, num=0.0)]
    cells = spark.createDataFrame(form(f, s, "AMBERFIELD", [("Salmon", [2.0]), ("Tuna", [1.0])]) + later, WORKBOOK_CELLS)
    week = dt.date(2024, 3, 11)
    lines = pr.order_lines(cells, pr.sheets_with_orders(cells, week), week)
    assert [(r["product"], r.qty) for r in lines.collect()] == [("Tuna", 1.0)]


def test_changed_quantities_of_any_week_and_block(spark):
    cells = form("Birchgate_Week11.xlsx", " Harbor ", "Birchgate", [("Salmon", [1.0, 2.0, 0.0, "4"])])
    marks = {6: "ffffff00 ", 8: "FFFFFF00", 9: "FFF0F032"}  # by column; 7 is unmarked, 8 orders nothing
    cells = [c[:8] + (marks.get(c[4]),) + c[9:] if c[3] == 12 else c for c in cells]
    got = pr.amended_quantities(spark.createDataFrame(cells, WORKBOOK_CELLS), 2024).collect()
    assert {(r.outlet, r.supplier, r.product, str(r.delivery_date), r.qty) for r in got} == {
        ("Birchgate", "HARBOR", "Salmon", "2024-03-11", 1.0), ("Birchgate", "HARBOR", "Salmon", "2024-03-14", 4.0)}


def test_every_supplier_and_every_file_is_listed(spark):
    suppliers = spark.createDataFrame([("Harbor",), ("Tidy Foods",), ("Late",)], "supplier string")
    files = spark.createDataFrame([("HARBOR_Week11.xlsx",), ("New_TidyFoods.xlsx",), ("Other.xlsx",)], "file string")
    got = {(r.supplier, r.file, r.match) for r in pr.match_supplier_files(suppliers, files).collect()}
    assert got == {("Harbor", "HARBOR_Week11.xlsx", "prefix"), ("Tidy Foods", "New_TidyFoods.xlsx", "contains"),
                   ("Late", None, "missing"), (None, "Other.xlsx", "unmatched")}
