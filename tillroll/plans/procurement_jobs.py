"""Weekly procurement and order-mail jobs: each takes (spark, data_dir) and returns a DataFrame.

The run date ``as_of`` and the target week come in as parameters (never the
clock). The defaults are the week this deployment reports on: mail collected
from Friday 2024-03-01 to Friday 2024-03-08 for the week of Monday 2024-03-11.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import masters as ms
from tillroll.operators import messages as mg
from tillroll.operators import procurement as pr
from tillroll.session import work_dir
from tillroll.sources import sinks
from tillroll.sources.tables import read_table
from tillroll.sources.workbook import workbook_cells_from_files

AS_OF = dt.date(2024, 3, 8)
#: First and last order week of the coverage history; text dates without a year fall in this one.
HISTORY = (dt.date(2024, 1, 1), dt.date(2024, 6, 24))
SUBJECT_TEMPLATE = "Orders for {month} week {week}"
BODY_TEMPLATE = "Dear {supplier}, please find attached the orders for week {week} of {month}."


class Week:
    """Dates of one procurement run, derived from its run date."""

    def __init__(self, as_of: dt.date = AS_OF):
        cal = ms.order_week(as_of)
        self.as_of = as_of
        self.start: dt.date = cal["next_week_start"]
        self.end: dt.date = cal["next_week_end"]
        self.window_start: dt.date = cal["previous_friday"]
        self.week_of_month: int = cal["week_of_month"]
        self.iso_week = f"{self.start.isocalendar()[1]:02d}"


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _outlets(spark, d) -> DataFrame:
    return ms.outlet_master_clean(_t(spark, d, "outlets"))


def _messages(spark, d) -> DataFrame:
    return _t(spark, d, "mail_messages")


def _cells(spark, d) -> DataFrame:
    return _t(spark, d, "workbook_cells")


# ---- master data ----

def outlet_master_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _outlets(spark, data_dir)


def delivery_schedule_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.delivery_schedule_clean(_t(spark, data_dir, "delivery_rules"))


def supplier_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.supplier_requirements(_t(spark, data_dir, "supplier_contacts"))


def order_week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.order_week_calendar(_messages(spark, data_dir))


# ---- order mail ----

def _attributed_window(spark, d, week: Week) -> DataFrame:
    return mg.attribute(mg.in_window(_messages(spark, d), week.window_start, week.as_of), _outlets(spark, d))


def attribute_messages(spark: SparkSession, data_dir: str, week: Week | None = None) -> DataFrame:
    week = week or Week()
    return _attributed_window(spark, data_dir, week).select(
        "message_id", "received", "sender_email", "outlet_code", "matched_by"
    )


def unmatched_senders(spark: SparkSession, data_dir: str, week: Week | None = None) -> DataFrame:
    return mg.unmatched_senders(_attributed_window(spark, data_dir, week or Week()))


def latest_message_per_sender(spark: SparkSession, data_dir: str, week: Week | None = None) -> DataFrame:
    week = week or Week()
    return mg.latest_message(mg.in_window(_messages(spark, data_dir), week.window_start, week.as_of))


def _weekly_picks(spark, d, week: Week) -> DataFrame:
    return mg.weekly_picks(_attributed_window(spark, d, week), _outlets(spark, d), week.iso_week)


def weekly_attachment_picks(spark: SparkSession, data_dir: str, week: Week | None = None) -> DataFrame:
    return _weekly_picks(spark, data_dir, week or Week())


def amendment_attachment_picks(spark: SparkSession, data_dir: str, week: Week | None = None) -> DataFrame:
    return mg.amendment_picks(_attributed_window(spark, data_dir, week or Week()))


def _ledger_picks(spark, d, week: Week) -> DataFrame:
    cols = [F.col("attachment_name").alias("file_name"), "sender_email", "subject", "received"]
    weekly = _weekly_picks(spark, d, week).select(*cols, F.lit("weekly").alias("kind"))
    amend = mg.amendment_picks(_attributed_window(spark, d, week)).select(*cols, F.lit("amendment").alias("kind"))
    return weekly.unionByName(amend)


def attachment_ledger(spark: SparkSession, data_dir: str, ledger_path: str | None = None,
                      week: Week | None = None) -> DataFrame:
    """Append this run's picks to the attachment ledger (a fresh one unless a path is given)."""
    week = week or Week()
    path = ledger_path or work_dir(spark, "attachment_ledger", fresh=True)
    return mg.update_ledger(spark, _ledger_picks(spark, data_dir, week), path)


def submission_status(spark: SparkSession, data_dir: str, week: Week | None = None) -> DataFrame:
    picks = _weekly_picks(spark, data_dir, week or Week()).select(
        F.col("outlet_code").alias("code"), "message_id", "received"
    )
    return _outlets(spark, data_dir).join(picks, "code", "left").select(
        F.col("code").alias("outlet_code"), "name", F.col("message_id").isNotNull().alias("submitted"),
        "message_id", "received",
    )


def strip_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return mg.strip_signatures(_messages(spark, data_dir))


def order_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return mg.extract_claims(mg.attribute(_messages(spark, data_dir), _outlets(spark, data_dir)))


# ---- order forms ----

def sheets_with_orders(spark: SparkSession, data_dir: str, week: Week | None = None) -> DataFrame:
    return pr.sheets_with_orders(_cells(spark, data_dir), (week or Week()).start)


def _order_lines(spark, d, week: Week) -> DataFrame:
    """The week's order lines; the sheets that order are read by several branches, so they are written once."""
    cells = _cells(spark, d)
    stage = work_dir(spark, "intermediate", fresh=True)
    sheets = sinks.materialize(pr.sheets_with_orders(cells, week.start), f"{stage}/sheets_with_orders")
    return pr.order_lines(cells, sheets, week.start)


def weekly_order_lines(spark: SparkSession, data_dir: str, week: Week | None = None) -> DataFrame:
    return _order_lines(spark, data_dir, week or Week())


def supplier_outlet_map(spark: SparkSession, data_dir: str, week: Week | None = None) -> DataFrame:
    by_supplier, _by_outlet = pr.supplier_outlet_map(sheets_with_orders(spark, data_dir, week))
    return by_supplier


def outlet_supplier_map(spark: SparkSession, data_dir: str, week: Week | None = None) -> DataFrame:
    _by_supplier, by_outlet = pr.supplier_outlet_map(sheets_with_orders(spark, data_dir, week))
    return by_outlet


def amended_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.amended_sheets(_cells(spark, data_dir))


def amended_quantities(spark: SparkSession, data_dir: str, year: int = AS_OF.year) -> DataFrame:
    """Quantities that outlets marked as changed, to tell the suppliers."""
    return pr.amended_quantities(_cells(spark, data_dir), year)


def append_late_orders(spark: SparkSession, data_dir: str, week: Week | None = None, out_dir: str | None = None) -> DataFrame:
    """The weekly pack with the forms that arrived after it was made; it is written to ``weekly_pack`` under ``out_dir``."""
    week = week or Week()
    pack = pr.append_orders(_cells(spark, data_dir), pr.arrivals(_t(spark, data_dir, "form_uploads")), week.start, week.as_of)
    return sinks.materialize(pack, f"{out_dir or work_dir(spark, 'late_orders', fresh=True)}/weekly_pack")


def order_coverage_history(spark: SparkSession, data_dir: str, first: dt.date = HISTORY[0], last: dt.date = HISTORY[1]) -> DataFrame:
    """For every order week and supplier: outlets that had to order against those that did."""
    cells = _cells(spark, data_dir)
    return pr.coverage_history(supplier_requirements(spark, data_dir), pr.sheets_by_week(cells, first.year),
                               pr.sheet_outlets(cells, _outlets(spark, data_dir)), first, last)


def order_file_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = HISTORY[0].year) -> DataFrame:
    """What each outlet ordered, out of order workbooks as files.

    Lock files and other kinds of files are skipped. The cells of all workbooks are written to ``cells`` under
    ``out_dir``, files that can't be read to ``unreadable_files``, with the reason.
    """
    out_dir = out_dir or work_dir(spark, "order_files", fresh=True)
    files = _t(spark, data_dir, "workbook_files").where(F.lower("name").endswith(".xlsx") & ~F.col("name").startswith("~$"))
    # Names recur, so the number of a file stays with its name.
    labelled = files.select(F.concat_ws("/", "name", "file_id").alias("file"), "content")
    read = sinks.materialize(workbook_cells_from_files(labelled), f"{out_dir}/_read")
    cells = read.where("error is null").drop("error")
    sinks.materialize(_named(read.where("error is not null").select("file", "error")), f"{out_dir}/unreadable_files")
    sinks.materialize(_named(cells), f"{out_dir}/cells")
    return _named(pr.form_lines(cells, year)).select(
        "file_id", "file", "sheet", F.substring_index("file", "_", 1).alias("outlet"), "supplier", "product", "delivery_date", "qty")


def _named(rows: DataFrame) -> DataFrame:
    """Rows whose ``file`` is a name, '/' and a file number, with the number as ``file_id`` and the name as ``file``."""
    label = F.col("file")
    return rows.withColumns({"file_id": F.substring_index(label, "/", -1).cast("long"), "file": F.regexp_replace(label, "/[^/]*$", "")})


def supplier_weekly_summary(spark: SparkSession, data_dir: str, week: Week | None = None) -> DataFrame:
    return pr.supplier_summary(_order_lines(spark, data_dir, week or Week()))


def resolve_outlet_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.resolve_outlet_names(_cells(spark, data_dir), _outlets(spark, data_dir))


def fuzzy_outlet_match(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = pr.sheet_outlets(_cells(spark, data_dir), _outlets(spark, data_dir))
    return pr.fuzzy_outlet_match(texts, _outlets(spark, data_dir))


def address_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.address_mismatches(_cells(spark, data_dir), _outlets(spark, data_dir))


def _delivery_checks(spark, d, week: Week, resolved: DataFrame | None = None) -> DataFrame:
    sched = ms.delivery_schedule_clean(_t(spark, d, "delivery_rules"))
    return pr.delivery_day_check(_cells(spark, d), _outlets(spark, d), sched, week.start, resolved)


def delivery_day_check(spark: SparkSession, data_dir: str, week: Week | None = None) -> DataFrame:
    return _delivery_checks(spark, data_dir, week or Week())


def _checklist(spark, d, week: Week) -> DataFrame:
    """Coverage checklist; the sheet resolutions feed three branches, so they are written once."""
    cells = _cells(spark, d)
    stage = work_dir(spark, "intermediate", fresh=True)
    resolved = sinks.materialize(pr.sheet_outlets(cells, _outlets(spark, d)), f"{stage}/sheet_outlets")
    sheets = sinks.materialize(pr.sheets_with_orders(cells, week.start), f"{stage}/sheets_with_orders")
    return pr.coverage_checklist(
        ms.supplier_requirements(_t(spark, d, "supplier_contacts")), sheets, resolved,
        _delivery_checks(spark, d, week, resolved),
    )


def coverage_checklist(spark: SparkSession, data_dir: str, week: Week | None = None) -> DataFrame:
    return _checklist(spark, data_dir, week or Week())


def missing_outlets(spark: SparkSession, data_dir: str, week: Week | None = None) -> DataFrame:
    req = ms.supplier_requirements(_t(spark, data_dir, "supplier_contacts"))
    return pr.missing_outlets(req, _checklist(spark, data_dir, week or Week()))


def supplier_file_match(spark: SparkSession, data_dir: str, week: Week | None = None) -> DataFrame:
    """Which consolidated file of the week goes to which supplier."""
    week = week or Week()
    files = _order_lines(spark, data_dir, week).select(F.concat("supplier", F.lit(_pack_suffix(week))).alias("file")).distinct()
    files = sinks.materialize(files, f"{work_dir(spark, 'intermediate', fresh=True)}/pack_names")  # few names out of all order lines
    return pr.match_supplier_files(_t(spark, data_dir, "supplier_contacts"), files)


def _claims_check(spark, d, week: Week, checklist: DataFrame) -> DataFrame:
    claims = mg.extract_claims(_attributed_window(spark, d, week)).where(F.col("outlet_code").isNotNull())
    return pr.cross_check_claims(claims, checklist)


def claim_cross_check(spark: SparkSession, data_dir: str, week: Week | None = None) -> DataFrame:
    week = week or Week()
    return _claims_check(spark, data_dir, week, _checklist(spark, data_dir, week))


def _pack_suffix(week: Week) -> str:
    """What follows the supplier in the name of its consolidated file."""
    return f"_Week{week.iso_week}_{week.start.strftime('%Y%m%d')}.xlsx"


def _dispatch(spark, d, week: Week, supplier_map: DataFrame) -> DataFrame:
    month = week.start.strftime("%B %Y")
    fmt = lambda t: t.replace("{month}", month).replace("{week}", str(week.week_of_month))
    return mg.dispatch_manifest(supplier_map, _t(spark, d, "supplier_contacts"), _pack_suffix(week),
                                fmt(SUBJECT_TEMPLATE), fmt(BODY_TEMPLATE))


def dispatch_manifest(spark: SparkSession, data_dir: str, week: Week | None = None) -> DataFrame:
    week = week or Week()
    return _dispatch(spark, data_dir, week, supplier_outlet_map(spark, data_dir, week))


def pack_manifest(lines: DataFrame, week: Week) -> DataFrame:
    return lines.groupBy("supplier", "outlet", "file", "sheet").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("total_qty")
    ).select(F.lit(week.start).alias("week_start"), "supplier", "outlet", "file", "sheet", "lines", "total_qty")


def write_order_packs(lines: DataFrame, week: Week, out_dir: str) -> None:
    """One pack per (week, supplier) and one per (week, outlet); a rerun replaces that week only."""
    packs = lines.withColumn("week_start", F.lit(week.start).cast("string"))
    for by in ("supplier", "outlet"):
        (packs.hint("rebalance", F.col("week_start"), F.col(by)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("week_start", by).parquet(f"{out_dir}/by_{by}"))


def weekly_order_packs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       week: Week | None = None) -> DataFrame:
    week = week or Week()
    out_dir = out_dir or work_dir(spark, "order_packs", fresh=True)
    lines = sinks.materialize(_order_lines(spark, data_dir, week), f"{out_dir}/_lines")
    write_order_packs(lines, week, out_dir)
    return pack_manifest(lines, week)


def order_pack_contents(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        week: Week | None = None) -> DataFrame:
    """Write the week's order packs and return their rows as read back, each order line once."""
    week = week or Week()
    out_dir = out_dir or work_dir(spark, "order_packs", fresh=True)
    lines = sinks.materialize(_order_lines(spark, data_dir, week), f"{out_dir}/_lines")
    write_order_packs(lines, week, out_dir)
    schema = lines.withColumn("week_start", F.lit(week.start)).schema  # names of digits stay text
    packs = spark.read.schema(schema).parquet(f"{out_dir}/by_supplier").where(F.col("week_start") == F.lit(week.start))
    return packs.select("week_start", "supplier", "outlet", "product", "delivery_date", "qty", "file", "sheet")


def weekly_procurement_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           week: Week | None = None) -> DataFrame:
    """Pick order mail, record it in the ledger, consolidate forms by supplier, check coverage,
    cross-check mail claims and prepare the dispatch manifest. Nothing is sent.

    Returns the coverage checklist as written.
    """
    week = week or Week()
    out_dir = out_dir or work_dir(spark, "procurement_run", fresh=True)
    mg.update_ledger(spark, _ledger_picks(spark, data_dir, week), f"{out_dir}/attachment_ledger")
    cells = _cells(spark, data_dir)
    sheets = sinks.materialize(pr.sheets_with_orders(cells, week.start), f"{out_dir}/sheets_with_orders")
    lines = sinks.materialize(pr.order_lines(cells, sheets, week.start), f"{out_dir}/order_lines")
    write_order_packs(lines, week, f"{out_dir}/packs")
    resolved = sinks.materialize(pr.sheet_outlets(cells, _outlets(spark, data_dir)), f"{out_dir}/sheet_outlets")
    checklist = sinks.materialize(
        pr.coverage_checklist(
            ms.supplier_requirements(_t(spark, data_dir, "supplier_contacts")), sheets,
            resolved, _delivery_checks(spark, data_dir, week, resolved),
        ),
        f"{out_dir}/coverage_checklist",
    )
    sinks.materialize(_claims_check(spark, data_dir, week, checklist), f"{out_dir}/claim_cross_check")
    by_supplier, _ = pr.supplier_outlet_map(sheets)
    sinks.materialize(_dispatch(spark, data_dir, week, by_supplier), f"{out_dir}/dispatch_manifest")
    return checklist


# ---- monthly supplies ----

def supplies_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.supplies_lines(_cells(spark, data_dir))


def _amounts(spark, d) -> DataFrame:
    cells = _cells(spark, d)
    return pr.supplies_amounts(cells, pr.supplies_lines(cells))


def supplies_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _amounts(spark, data_dir).drop("delivery_days")


def moq_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.check_moq(_amounts(spark, data_dir))


def monthly_supply_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.monthly_orders(_amounts(spark, data_dir))


def monthly_supplies_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the month's supplies orders and the minimum-order check; returns the order lines.

    Each supplier's order of a supplies file has a folder of its own. A rerun replaces the orders of its files only.
    """
    out_dir = out_dir or work_dir(spark, "supplies_run", fresh=True)
    cells = _cells(spark, data_dir)
    stage = work_dir(spark, "intermediate", fresh=True)
    lines = sinks.materialize(pr.supplies_lines(cells), f"{stage}/supplies_lines")
    amounts = sinks.materialize(pr.supplies_amounts(cells, lines), f"{stage}/supplies_amounts")
    checks = pr.check_moq(amounts)
    orders = sinks.materialize(pr.supply_order_lines(lines, pr.monthly_orders(amounts), checks), f"{stage}/order_lines")
    sinks.replace_parts({"orders": orders, "minimum_order_check": checks}, out_dir, "file", lines.select("file"), within={"orders": ["supplier"]})
    return orders
