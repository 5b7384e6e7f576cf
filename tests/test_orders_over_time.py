"""Order forms: late arrivals, coverage over weeks, workbooks as files, and names that don't match exactly."""

import datetime as dt
import io
import os
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from test_sync_and_files import xlsx_bytes
from tillroll.operators import procurement as pr
from tillroll.operators import scans
from tillroll.plans import procurement_jobs as pj
from tillroll.streaming.merge import append_new

MONDAY = dt.date(2024, 3, 11)


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def form(file: str, sheet: str, qty: float | None) -> list[tuple]:
    """A made-up order form: day names, their dates, and one product."""
    head = [(file, sheet, True, 3, 6 + i, d, None, None, None) for i, d in enumerate(("Mon", "Tue", "Wed"))]
    dates = [(file, sheet, True, 4, 6 + i, None, None, dt.datetime(2024, 3, 11 + i), None) for i in range(3)]
    return head + dates + [(file, sheet, True, 5, 7, None, qty, None, None)] * (qty is not None)


def test_late_forms_replace_or_join_the_pack(spark):
    columns = "file string, sheet string, visible boolean, row_no int, col_no int, text string, num double, ts timestamp_ntz, fill string"
    cells = spark.createDataFrame(
        form("A_1.xlsx", "Fish", 2.0) + form("A_2.xlsx", "Fish", 1.0) + form("A_3.xlsx", "Fish", None) + form("A_4.xlsx", "Fish", 5.0)
        + form("B_1.xlsx", "Fish", 4.0) + form("B_2.xlsx", "Meat", None) + form("C_1.xlsx", "Fish", None), columns)
    day = dt.datetime(2024, 3, 8, 23)
    uploads = spark.createDataFrame(
        [("A_1.xlsx", day), ("A_2.xlsx", day), ("A_2.xlsx", day + dt.timedelta(3)), ("A_3.xlsx", day + dt.timedelta(2)),
         ("A_4.xlsx", day + dt.timedelta(1)), ("B_1.xlsx", None), ("B_2.xlsx", day + dt.timedelta(9))], "file string, uploaded timestamp_ntz")
    pack = pr.append_orders(cells, pr.arrivals(uploads), MONDAY, dt.date(2024, 3, 8))
    assert sorted(map(tuple, pack.collect())) == [
        ("A", "FISH", "A_3.xlsx", "Fish", True), ("B", "FISH", "B_1.xlsx", "Fish", False), ("B", "MEAT", "B_2.xlsx", "Meat", True)]


def test_coverage_of_a_week_equals_that_weeks_sheets(spark, odd):
    history = pj.order_coverage_history(spark, odd)
    required = {}
    for r in pj.supplier_requirements(spark, odd).collect():
        required.setdefault(r.supplier, set()).add(r.outlet_code)
    cells = pj._cells(spark, odd)
    resolved = {(r.file, r.sheet): r.outlet_code for r in pr.sheet_outlets(cells, pj._outlets(spark, odd)).collect()}
    assert history.count() == 26 * len(required)
    for week in (MONDAY, dt.date(2024, 4, 1)):
        got = {}
        for r in pr.sheets_with_orders(cells, week).collect():
            got.setdefault(r.supplier, set()).add(resolved[r.file, r.sheet])
        for r in history.where(F.col("week_start") == week).collect():
            want, found = required[r.supplier], got.get(r.supplier.strip().upper(), set()) - {"EMPTY", "UNKNOWN"}
            assert tuple(r)[2:] == (len(want), len(found), len(want & found), sorted(want - found), sorted(found - want))
    assert history.agg(F.sum("present")).first()[0] > 0


def ranked(text: str, outlets) -> tuple | None:
    text = re.sub(r"\s+", " ", text.upper()).strip()

    def start(value: str) -> str:
        return re.sub(r"[\W_]", "", value.upper())[:4]

    def rank(o) -> int | None:
        name, full = re.sub(r"\s+", " ", o["name"].upper()).strip(), re.sub(r"\s+", " ", (o["full_name"] or "").upper()).strip().split(" ")
        rules = (text == name, name and name in text, len(full) > 1 and " ".join(full[-2:]) in text,
                 o["code"] in re.split(r"[^A-Z0-9]+", text), start(text) and start(text) == start(name))
        return next((i for i, hit in enumerate(rules, 1) if hit), None)

    hits = [(rank(o), o["code"]) for o in outlets]
    return min((h for h in hits if h[0]), default=None)


def test_fuzzy_names_keep_their_ranks(spark, odd):
    outlets = pj._outlets(spark, odd)
    rows = outlets.collect()
    texts = [r.raw_text for r in pj.resolve_outlet_names(spark, odd).collect() if r.raw_text]
    some = rows[5]
    texts += [f"xx{some['name'].lower()}yy", f"order for {some['code'].lower()}, thanks", some["name"][:4] + "zzz", (some["full_name"] or "").upper() + " ltd", "nobody", "a"]
    found = pr.fuzzy_outlet_match(spark.createDataFrame([(t,) for t in texts] + [(None,), ("  ",)], "raw_text string"), outlets)
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    want = {t: ranked(t, rows) for t in texts}
    assert {r.raw_text: (r["rank"], r.outlet_code) for r in found.collect()} == {t: w for t, w in want.items() if w}


def test_intake_looks_only_through_the_days_of_a_batch(spark, scratch):
    path = f"{scratch}/intake"

    def batch(*rows):
        return spark.createDataFrame([(i, None if d is None else dt.datetime(2024, 3, d)) for i, d in rows], "id int, received timestamp_ntz")

    append_new(batch((1, 1), (1, 1), (2, 2), (9, None)), path, ["id"], "received")
    append_new(batch((2, 2), (3, 2), (4, 5), (9, None)), path, ["id"], "received")
    append_new(batch((2, 2), (3, 2), (4, 5), (9, None)), path, ["id"], "received")
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4, 9]
    assert sorted(os.listdir(path))[-4:] == ["day=2024-03-01", "day=2024-03-02", "day=2024-03-05", "day=__HIVE_DEFAULT_PARTITION__"]


def test_workbook_files_are_read_or_set_aside(spark, scratch):
    sheet = [("B", 1, "Description"), ("F", 1, 45362), ("B", 2, " Ramen "), ("F", 2, 2), ("B", 3, "Tea"), ("F", 3, 1), ("B", 4, "Tea"), ("F", 4, 3),
             ("B", 6, "Description"), ("F", 6, 45363), ("B", 7, "Ramen"), ("F", 7, 4)]
    cells = {}
    for column, row, value in sheet:
        text = isinstance(value, str)
        style = ' s="1"' if value in (45362, 45363) else ""
        cells.setdefault(row, []).append(f'<c r="{column}{row}" t="inlineStr"><is><t>{value}</t></is></c>' if text else f'<c r="{column}{row}"{style}><v>{value}</v></c>')
    source, made = zipfile.ZipFile(io.BytesIO(xlsx_bytes())), io.BytesIO()
    with zipfile.ZipFile(made, "w") as out:
        for name in source.namelist():
            rows = "".join(f'<row r="{r}">{"".join(c)}</row>' for r, c in cells.items())
            body = re.sub(rb"<sheetData>.*</sheetData>", f"<sheetData>{rows}</sheetData>".encode(), source.read(name)) if name.endswith("sheet1.xml") else source.read(name)
            out.writestr(name, body)
    whole = made.getvalue()
    files = [(1, "Dunmore_Week11.XLSX", whole), (2, "Dunmore_Week11.XLSX", whole[:-40]), (3, "~$Dunmore.xlsx", whole), (4, "photo.jpg", b"made up"), (5, "empty.xlsx", b"")]
    spark.createDataFrame([(i, n, bytearray(c)) for i, n, c in files], "file_id long, name string, content binary").write.parquet(f"{scratch}/workbook_files.parquet")
    lines = pj.order_file_intake(spark, scratch, f"{scratch}/out").collect()
    monday = dt.date(2024, 3, 11)
    assert sorted(map(tuple, lines)) == [
        (1, "Dunmore_Week11.XLSX", "Harbor", "Dunmore", "HARBOR", "Ramen", monday + dt.timedelta(1), 4.0),
        (1, "Dunmore_Week11.XLSX", "Harbor", "Dunmore", "HARBOR", "Tea", monday, 4.0)]
    assert {r.file_id for r in spark.read.parquet(f"{scratch}/out/unreadable_files").collect()} == {2, 5}
    assert spark.read.parquet(f"{scratch}/out/cells").select("file_id").distinct().count() == 1


CELLS = "file string, sheet string, visible boolean, row_no int, col_no int, text string, num double, ts timestamp_ntz, fill string"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cells_are_never_sent_whole_to_every_task(spark):
    cells = spark.createDataFrame(form("A_1.xlsx", "Fish", 2.0), CELLS)
    assert "Broadcast" not in plan_of(pr.form_lines(cells, 2024))
    assert "Broadcast" not in plan_of(pr.order_lines(cells, pr.sheets_with_orders(cells, MONDAY), MONDAY))


def test_more_cells_take_more_tasks(spark, monkeypatch):
    cells = spark.createDataFrame(form("A_1.xlsx", "Fish", 2.0) + form("B_1.xlsx", "Fish", 2.0), CELLS)
    monkeypatch.setattr(scans, "ROWS_PER_TASK", 2)
    for sheets in (pr.sheets_with_orders(cells, MONDAY), pr.sheets_by_week(cells, 2024)):
        assert re.search(r"hashpartitioning\(file#\d+, sheet#\d+, 7\), REPARTITION_BY_NUM", plan_of(sheets))
        assert sheets.count() == 2


def test_file_match_reads_order_forms_once(spark, scratch):
    spark.createDataFrame(form("A_1.xlsx", "Fish", 2.0), CELLS).write.parquet(f"{scratch}/workbook_cells.parquet")
    spark.createDataFrame([("Fish",)], "supplier string").write.parquet(f"{scratch}/supplier_contacts.parquet")
    matches = pj.supplier_file_match(spark, scratch)
    assert not [f for f in matches.inputFiles() if "workbook_cells" in f]
    assert [r.supplier for r in matches.collect()] == ["Fish"]
