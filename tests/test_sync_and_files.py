"""Day-partitioned sync, streaming merge, snapshots and the spreadsheet reader."""

import datetime as dt
import glob
import io
import os
import zipfile

from pyspark.sql import functions as F

from tillroll.sources import sinks, sync
from tillroll.sources.tables import MAIL_MESSAGES, POS_LINES
from tillroll.sources.workbook import workbook_cells_from_files
from tillroll.streaming import merge as st


def lines(spark, rows):
    return spark.createDataFrame(rows, POS_LINES)


def row(store, no, day, qty=1.0):
    ts = dt.datetime(2024, 3, day, 12) if day else None
    return ("SRC_QUICK", store, no, "I1", "Ramen", None, "N", qty, 10.0, 10.0, 0.0, 0.0, 0.0, 0.9, ts, ts)


def sorted_rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_upsert_is_idempotent_and_keeps_late_rows(spark, scratch):
    store = os.path.join(scratch, "store")
    first = lines(spark, [row("S", "1", 1), row("S", "1", 1), row("S", "2", 2), row("S", "3", None)])
    sync.upsert_day_partitions(first, store, POS_LINES, "c_date")
    once = sorted_rows(sync.read_store(spark, store, POS_LINES))
    assert len(once) == 3
    sync.upsert_day_partitions(first, store, POS_LINES, "c_date")
    assert sorted_rows(sync.read_store(spark, store, POS_LINES)) == once
    late = lines(spark, [row("S", "9", 1), row("S", "1", 1, qty=2.0)])
    sync.upsert_day_partitions(late, store, POS_LINES, "c_date")
    after = sync.read_store(spark, store, POS_LINES)
    assert after.count() == 5
    assert {r.partition_day for r in after.collect()} == {"2024-03-01", "2024-03-02", "unknown"}


def test_incremental_extract_rereads_one_day(spark, scratch):
    store = os.path.join(scratch, "store")
    source = lines(spark, [row("S", str(i), d) for i, d in enumerate([1, 2, 3, 5], 1)])
    sync.upsert_day_partitions(source, store, POS_LINES, "c_date")
    nxt = sync.incremental_extract(spark, source, store, POS_LINES, "c_date")
    assert {r.c_date.day for r in nxt.collect()} == {5}


def test_a_lagging_source_and_undated_rows_are_read(spark, scratch):
    store = os.path.join(scratch, "store")
    first = lines(spark, [row("S", "1", 20), row("S", "2", 10)]).withColumn(
        "source_database", F.when(F.col("sales_no") == "1", "A").otherwise("B"))
    sync.upsert_day_partitions(first, store, POS_LINES, "c_date")
    more = lines(spark, [row("S", "3", 11), row("S", "4", 11), row("S", "5", 11), row("S", "6", 1)]).withColumn(
        "source_database", F.when(F.col("sales_no") == "3", "B").when(F.col("sales_no") == "6", "C").otherwise("A")).withColumn(
        "c_date", F.when(F.col("sales_no") != "5", F.col("c_date")))
    nxt = sync.incremental_extract(spark, first.unionByName(more), store, POS_LINES, "c_date")
    assert {r.sales_no for r in nxt.collect()} == {"1", "2", "3", "5", "6"}


def test_a_date_as_upper_bound_includes_its_day(spark):
    import datetime as dt

    rows = lines(spark, [row("S", "1", 2), row("S", "2", 3)])
    assert [r.sales_no for r in sync.extract_range(rows, "c_date", until=dt.date(2024, 3, 2)).collect()] == ["1"]


def test_only_changed_months_are_extracted_again(spark, scratch):
    store, extracts = os.path.join(scratch, "store"), os.path.join(scratch, "extracts")

    def sold(no: str, month: int, day: int = 5):
        ts = dt.datetime(2024, month, day, 12)
        return ("SRC_QUICK", "S", no, "I1", "Ramen", None, "N", 1.0, 10.0, 10.0, 0.0, 0.0, 0.0, 0.9, ts, ts)

    def refreshed(*rows) -> list[str]:
        if rows:
            sync.upsert_day_partitions(lines(spark, list(rows)), store, POS_LINES, "c_date")
        return sync.refresh_changed_months(spark, store, POS_LINES, extracts)

    assert refreshed(sold("1", 1), sold("2", 1, 31), sold("3", 2), row("S", "4", None)) == ["2024-01", "2024-02"]
    assert refreshed() == []
    assert refreshed(sold("5", 2, 29), sold("6", 12, 31)) == ["2024-02", "2024-12"]
    assert len(glob.glob(f"{extracts}/extracts/month=2024-01/run=*")) == 1
    stored = sinks.read_parts(spark, extracts, "extracts", "month")
    assert sorted((str(r.month)[:7], r.sales_no) for r in stored.collect()) == [
        ("2024-01", "1"), ("2024-01", "2"), ("2024-02", "3"), ("2024-02", "5"), ("2024-12", "6")]


def test_month_bounds_reach_the_scan(spark, scratch):
    lines(spark, [row("S", "1", 1)]).write.parquet(f"{scratch}/l")
    plan = spark.read.parquet(f"{scratch}/l").where(sync.in_months("c_date", ["2024-03", "2024-12"]))
    assert plan.count() == 1 and "2025-01-01" in plan._jdf.queryExecution().optimizedPlan().toString()
    plan = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(c_date,2024-03-01" in plan


def test_repair_keeps_the_good_rows_of_a_broken_day(spark, scratch):
    store = os.path.join(scratch, "store")
    source = lines(spark, [row("S", "1", 1), row("S", "2", 2)])
    sync.upsert_day_partitions(source, store, POS_LINES, "c_date")
    for path in glob.glob(os.path.join(store, "partition_day=2024-03-01", "*.parquet")):
        with open(path, "wb") as fh:
            fh.write(b"made up for the test: not a table file")
    gone = sync.with_partition_day(lines(spark, [row("S", "9", 1)]), "c_date")  # no longer in the source
    gone.write.mode("append").partitionBy(sync.PARTITION).parquet(store)
    report = sync.repair_partitions(spark, store, source, POS_LINES, "c_date").collect()
    assert {(r.partition_day, r.repaired) for r in report} == {("2024-03-01", True), ("2024-03-02", False)}
    assert {r.sales_no for r in sync.read_store(spark, store, POS_LINES).collect()} == {"1", "2", "9"}


def test_backfill_merges_only_its_range_from_sources_with_other_columns(spark, scratch):
    store = os.path.join(scratch, "store")
    sync.upsert_day_partitions(lines(spark, [row("S", "0", 9)]), store, POS_LINES, "c_date")
    a = lines(spark, [row("A", "1", 1), row("A", "1", 1), row("A", "2", 3), row("A", "3", 4), row("A", "4", None)])
    extracts = {"ONE": a.drop("source_database"), "TWO": a.drop("source_database", "item_no")}
    for order in (extracts, dict(reversed(extracts.items()))):
        out = sync.backfill_range(order, store, POS_LINES, "c_date", dt.date(2024, 3, 1), dt.date(2024, 3, 3))
        assert {(r.source_database, r.sales_no, r.item_no) for r in out.collect()} == {
            ("SRC_QUICK", "0", "I1"), ("ONE", "1", "I1"), ("ONE", "2", "I1"), ("TWO", "1", None), ("TWO", "2", None)}
        assert out.count() == 5


def test_a_table_of_part_files_is_streamed(spark, scratch):
    lines(spark, [row("S", "1", 1), row("S", "2", 2)]).repartition(2).write.parquet(os.path.join(scratch, "in", "pos_lines.parquet"))
    out = st.merge_lines_stream(spark, os.path.join(scratch, "in"), os.path.join(scratch, "s"), os.path.join(scratch, "c"), "pos_lines.parquet")
    assert out.count() == 2
    assert [f for f in os.listdir(os.path.join(scratch, "c", "commits")) if f.isdigit()] == ["0"]  # a backlog is merged once


def test_waiting_mail_is_taken_in_once(spark, scratch):
    mail = [(i, "a@example.com", None, None, None, dt.datetime(2024, 3, i), [("order.xlsx", None)]) for i in (1, 2)]  # made up
    spark.createDataFrame(mail, MAIL_MESSAGES).repartition(2).write.parquet(os.path.join(scratch, "in", "mail.parquet"))
    outlets = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "outlets.parquet"))
    out = st.mail_intake_stream(spark, os.path.join(scratch, "in"), outlets, os.path.join(scratch, "t"), os.path.join(scratch, "c"), "mail.parquet")
    assert out.count() == 2
    assert [f for f in os.listdir(os.path.join(scratch, "c", "commits")) if f.isdigit()] == ["0"]


def test_stream_merge_restarts_without_loss_or_repeats(spark, scratch):
    src = os.path.join(scratch, "incoming")
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    lines(spark, [row("S", "1", 1), row("S", "2", 2)]).write.parquet(os.path.join(src, "b1"))
    st.merge_lines_stream(spark, os.path.join(src, "*"), store, ckpt)
    lines(spark, [row("S", "2", 2), row("S", "3", 1)]).write.parquet(os.path.join(src, "b2"))
    out = st.merge_lines_stream(spark, os.path.join(src, "*"), store, ckpt)
    again = st.merge_lines_stream(spark, os.path.join(src, "*"), store, ckpt)
    assert out.count() == 3 and again.count() == 3


MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def xlsx_bytes() -> bytes:
    """A tiny hand-built workbook: a visible sheet with text, a number, a date and a yellow cell,
    and a hidden sheet."""
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>'
                           '<sheet name="Harbor" sheetId="1" r:id="rId1"/>'
                           '<sheet name="Old" sheetId="2" state="hidden" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                                      '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}"><si><t>Description</t></si><si><r><t>Mon</t></r></si></sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><fills><fill><patternFill patternType="none"/></fill>'
                         '<fill><patternFill patternType="gray125"/></fill>'
                         '<fill><patternFill patternType="solid"><fgColor rgb="FFFFFF00"/></patternFill></fill></fills>'
                         '<cellXfs><xf numFmtId="0" fillId="0"/><xf numFmtId="14" fillId="0"/>'
                         '<xf numFmtId="0" fillId="2"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData>'
                                    '<row r="1"><c r="B1" t="s"><v>0</v></c><c r="F1" t="s"><v>1</v></c></row>'
                                    '<row r="2"><c r="F2" s="1"><v>45362</v></c><c r="G2" s="2"><v>3</v></c>'
                                    '<c r="H2" t="inlineStr"><is><t>nil</t></is></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1"><v>1</v></c></row>'
                                    '</sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, xml in parts.items():
            z.writestr(name, xml)
    return buf.getvalue()


def test_workbook_reader(spark):
    files = spark.createDataFrame(
        [("Birchgate_Week11.xlsx", bytearray(xlsx_bytes())), ("broken.xlsx", bytearray(b"not a zip")),
         ("~$Birchgate_Week11.xlsx", bytearray(b"lock"))], "file string, content binary")
    cells = {(r.file, r.sheet, r.row_no, r.col_no): r for r in workbook_cells_from_files(files).collect()}
    assert cells[("Birchgate_Week11.xlsx", "Harbor", 1, 2)].text == "Description"
    assert cells[("Birchgate_Week11.xlsx", "Harbor", 1, 6)].text == "Mon"
    assert cells[("Birchgate_Week11.xlsx", "Harbor", 2, 6)].ts == dt.datetime(2024, 3, 11)
    yellow = cells[("Birchgate_Week11.xlsx", "Harbor", 2, 7)]
    assert (yellow.num, yellow.fill) == (3.0, "FFFFFF00")
    assert cells[("Birchgate_Week11.xlsx", "Old", 1, 1)].visible is False
    broken = [r for k, r in cells.items() if k[0] == "broken.xlsx"]
    assert len(broken) == 1 and broken[0].error.startswith("BadZipFile")
    assert not any(k[0].startswith("~$") for k in cells)
