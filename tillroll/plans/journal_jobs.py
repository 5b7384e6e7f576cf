"""Receipt-journal jobs: each takes (spark, data_dir) and returns a DataFrame.

The journal arrives as ``journal_rows`` (one row per spreadsheet row), with the
``stock_master`` and ``outlets`` dimensions in the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import allocation as al
from tillroll.operators import journal as jr
from tillroll.operators import receipts as rc
from tillroll.operators import reports as rp
from tillroll.operators import sales as sl
from tillroll.plans import sales_jobs as sj
from tillroll.plans.sales_inputs import SalesInputs
from tillroll.session import work_dir
from tillroll.sources import sinks, snapshots
from tillroll.sources.tables import read_table

JOURNAL_TABLES = ["receipts", "lines", "payments"]


def parse(spark: SparkSession, data_dir: str, stage_dir: str | None = None) -> jr.JournalParse:
    return jr.JournalParse(
        read_table(spark, data_dir, "journal_rows"),
        read_table(spark, data_dir, "stock_master"),
        read_table(spark, data_dir, "outlets"),
        stage_dir,
    )


def staged(spark: SparkSession, data_dir: str) -> jr.JournalParse:
    """A parse whose classified rows and headers are written once, for queries that read them
    from several branches."""
    return parse(spark, data_dir, work_dir(spark, "intermediate", fresh=True))


def journal_receipt_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse(spark, data_dir).segments.drop("cells")


def journal_receipt_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse(spark, data_dir).headers


def journal_row_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse(spark, data_dir).classes.select("file", "row_no", "receipt_row", "kind", "is_void", "is_term")


def journal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse(spark, data_dir).lines


def discount_proration(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse(spark, data_dir).prorated.select(
        "file", "row_no", "receipt_row", "line_kind", "sub_total", "disc_amt", "pro_disc_amt", "item_sub_total"
    )


def service_proration(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir).final_lines


def journal_service_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse(spark, data_dir).charges


def journal_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir).payments


def journal_wastage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir).wastage


def stock_master_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return jr.stock_master_clean(read_table(spark, data_dir, "stock_master"))


def order_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    p = staged(spark, data_dir)
    return jr.order_channel(p.valid_lines, p.summary).select("file", "row_no", "order_channel")


def _as_sales(p: jr.JournalParse) -> DataFrame:
    return jr.journal_as_sales(p.valid_lines, p.summary)


def journal_as_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _as_sales(staged(spark, data_dir)).drop("file", "receipt_row", "store_code", "date", "category_code")


def journal_sales_union(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All sales in one table, from tills and journals; undated journal lines go to ``rejected_lines`` under ``out_dir``."""
    return _sales_union(SalesInputs(spark, data_dir), staged(spark, data_dir), out_dir or work_dir(spark, "sales_union", fresh=True))


def _sales_union(s: SalesInputs, p: jr.JournalParse, out_dir: str) -> DataFrame:
    as_sales = sinks.materialize(_as_sales(p), f"{out_dir}/journal_lines")
    lines, rejected = jr.sales_union(sl.with_category(s.kept, s.items), as_sales)
    sinks.materialize(rejected, f"{out_dir}/rejected_lines")
    return lines


def journal_till_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlets and days that are in both the receipt journal and the till data."""
    return jr.till_overlap(journal_sales_union(spark, data_dir))


def combined_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The monthly reports over till and journal sales together, so that every outlet appears in one report.

    Writes the payment, discount, product and promotion reports under ``out_dir``; returns the payment report.
    """
    out_dir = out_dir or work_dir(spark, "combined_report_run", fresh=True)
    s, p = SalesInputs(spark, data_dir), staged(spark, data_dir)
    lines = sinks.materialize(_sales_union(s, p, out_dir), f"{out_dir}/_lines")
    columns = ["source_database", "store_name", "sales_no", "payment_name", "tender_amt", "c_date"]
    journal = p.payments.withColumn("source_database", F.lit("JOURNAL"))
    payments = sl.clean_payments(s.raw_payments.select(*columns).unionByName(journal.select(*columns)))
    payments = sinks.materialize(payments, f"{out_dir}/_payments")
    totals = sinks.materialize(rc.union_totals(lines), f"{out_dir}/_receipt_totals")
    alloc = sinks.materialize(al.tender_allocation(rc.receipt_payments(totals, payments)), f"{out_dir}/_tender_allocation")
    brands = rp.store_brands(lines)
    written = sinks.write_reports({
        "payment_report": rp.payment_report(rp.payment_daily(alloc, totals), "monthly"),
        "discount_report": rp.discount_report(sj.written_discounts(lines, totals, brands), "monthly"),
        "product_report": rp.product_report_from(*sj.written_products(lines, payments, totals, "monthly", brands), "monthly"),
        "promotion_report": rp.promotion_report(rp.promotion_lines(lines, s.promotions), "monthly"),
    }, out_dir)
    return spark.read.parquet(written["payment_report"])


def store_channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return jr.store_channel_summary(_as_sales(staged(spark, data_dir)))


def journal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return jr.journal_profile(staged(spark, data_dir).receipts)


def _fill_nulls(df: DataFrame) -> DataFrame:
    """NULL text becomes '' and NULL numbers 0, as the stored journal tables expect."""
    out = []
    for f in df.schema:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(""))
        elif isinstance(f.dataType, T.NumericType):
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        out.append(c.alias(f.name))
    return df.select(*out)


def write_journal(p: jr.JournalParse, root: str, snapshot_id: str | None = None) -> str:
    """Store receipts, lines and payments as one new snapshot (replacing the previous load
    for readers), plus the wastage log as a side output; returns the snapshot id."""
    tables = {
        "receipts": p.receipts,
        "lines": _fill_nulls(p.valid_lines),
        "payments": _fill_nulls(p.payments),
        "wastage_log": p.wastage,
    }
    return snapshots.write_snapshot(tables, root, snapshot_id)


def journal_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Parse the journal, store the three tables as a new snapshot and return its receipts."""
    root = root or work_dir(spark, "journal", fresh=True)
    write_journal(parse(spark, data_dir, work_dir(spark, "intermediate", fresh=True)), root)
    _, tables = snapshots.latest_snapshot(spark, root, JOURNAL_TABLES)
    return tables["receipts"]


def latest_journal_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the journal twice as dated snapshots, then read back the newest complete one.

    Returns the receipts of that snapshot with its id.
    """
    root = root or work_dir(spark, "journal", fresh=True)
    p = parse(spark, data_dir, work_dir(spark, "intermediate", fresh=True))
    write_journal(p, root, "2024-01-01T000000000000")
    write_journal(p, root, "2024-02-01T000000000000")
    sid, tables = snapshots.latest_snapshot(spark, root, JOURNAL_TABLES)
    return tables["receipts"].withColumn("snapshot", F.lit(sid))
