"""Procurement from order-form workbooks held as a long cell table.

Cells are ``(file, sheet, visible, row_no, col_no, text, num, ts, fill)`` with
rows and columns from 1. Position carries meaning, so most steps are equi-joins
on ``(file, sheet, col_no)`` or ``(file, sheet, row_no)`` plus a row-range
residual; windows are only ever partitioned by sheet, which a spreadsheet
bounds. Cells are dealt out by sheet once, and these steps meet in place. Outlets, schedules and supplier rules are small fixed tables and are
broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import DAY_ABBREVIATIONS, first_allowed_day, parse_weekdays, sheet_date
from tillroll.functions.rules import DEFAULT_BRAND, MOQ_RULES, SUPPLY_BANDS, SUPPLY_ORDER_DAYS
from tillroll.functions.text import (alnum_upper, blank_to_null, collapse_ws, normalize_name, strip_all_ws, try_double,
                                     upper_trim, utrim)
from tillroll.operators.scans import meet, task_count

SHEET = ["file", "sheet"]
DAY_COLUMNS = (6, 12)
_DAY_WORDS = {d.lower(): i for i, d in enumerate(DAY_ABBREVIATIONS)}
_DAY_WORDS.update({n: i for i, n in enumerate(
    ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"))})
_DAY_LIST = r"\(?(mon|tue|wed|thu|fri|sat|sun)(/(mon|tue|wed|thu|fri|sat|sun)){3}\)?$"


def order_forms(cells: DataFrame, visible_only: bool = True) -> DataFrame:
    """Cells of weekly order forms: not lock files ('~$') nor supplies workbooks."""
    f = F.col("file")
    out = cells.where(~f.startswith("~$") & ~f.startswith("supplies_"))
    return out.where(F.col("visible")) if visible_only else out


def by_sheet(forms: DataFrame, cells: DataFrame) -> DataFrame:
    """The rows of ``forms``, taken from ``cells``, with each sheet whole in one task."""
    return forms.repartition(task_count(cells), *SHEET)


def _sheet_cols(df: DataFrame) -> DataFrame:
    return df.withColumn("outlet", F.substring_index("file", "_", 1)).withColumn("supplier", upper_trim("sheet"))


def _day_index(text_col: F.Column) -> F.Column:
    m = F.create_map(*[x for k, v in _DAY_WORDS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.lower(utrim(text_col)))


def day_header_rows(forms: DataFrame, max_row: int = 29) -> DataFrame:
    """Rows within the first ``max_row`` whose F-L text has day names, Monday and at least three."""
    lo, hi = DAY_COLUMNS
    days = forms.where(
        (F.col("row_no") <= max_row) & F.col("col_no").between(lo, hi) & F.col("text").isNotNull()
    ).withColumn("_day", _day_index(F.col("text"))).where(F.col("_day").isNotNull())
    return (
        days.groupBy(*SHEET, "row_no")
        .agg(F.count(F.lit(1)).alias("_n"), F.bool_or(F.col("_day") == 0).alias("_mon"))
        .where((F.col("_n") >= 3) & F.col("_mon"))
        .select(*SHEET, F.col("row_no").alias("header_row"))
    )


def _cell_date(week_start: dt.date) -> F.Column:
    return sheet_date(F.col("num"), F.col("ts"), F.col("text"), week_start)


def dated_columns(forms: DataFrame, header_rows: DataFrame, week_start: dt.date) -> DataFrame:
    """Dates under each day header (the next row, columns F-L): (file, sheet, date_row, col_no, date)."""
    lo, hi = DAY_COLUMNS
    nxt = header_rows.select(*SHEET, (F.col("header_row") + 1).alias("row_no"))
    return (
        meet(forms.where(F.col("col_no").between(lo, hi)), nxt, [*SHEET, "row_no"])
        .select(*SHEET, F.col("row_no").alias("date_row"), "col_no", _cell_date(week_start).alias("date"))
        .where(F.col("date").isNotNull())
    )


def sheets_with_orders(cells: DataFrame, week_start: dt.date) -> DataFrame:
    """Visible order sheets with a positive number below a date row, in a target-week column."""
    week_end = week_start + dt.timedelta(days=6)
    forms = by_sheet(order_forms(cells), cells)
    cols = dated_columns(forms, day_header_rows(forms), week_start).where(
        F.col("date").between(F.lit(week_start), F.lit(week_end))
    )
    positive = forms.where(F.col("num") > 0).select(*SHEET, "row_no", "col_no")
    hits = meet(positive, cols, [*SHEET, "col_no"]).where(F.col("row_no") > F.col("date_row"))
    per = hits.select(*SHEET, "row_no", "col_no").distinct().groupBy(*SHEET).agg(
        F.count(F.lit(1)).alias("positive_cells")
    )
    return _sheet_cols(per).select("file", "sheet", "outlet", "supplier", "positive_cells")


def _has_value(df: DataFrame) -> F.Column:
    return (F.coalesce(utrim("text"), F.lit("")) != "") | F.col("num").isNotNull() | F.col("ts").isNotNull()


def _blocks(forms: DataFrame) -> DataFrame:
    """Rows of order blocks: (file, sheet, row_no, b_text, block_row); the block's first row is its header."""
    b = forms.where((F.col("col_no") == 2) & _has_value(forms)).select(
        *SHEET, "row_no", utrim("text").alias("b_text")
    ).dropDuplicates([*SHEET, "row_no"])
    w_sheet = Window.partitionBy(*SHEET).orderBy("row_no")
    b = b.withColumn("_island", F.col("row_no") - F.row_number().over(w_sheet))
    is_desc = F.lower(F.coalesce(F.col("b_text"), F.lit(""))) == "description"
    w_island = Window.partitionBy(*SHEET, "_island").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("block_row", F.max(F.when(is_desc, F.col("row_no"))).over(w_island))
    return b.where(F.col("block_row").isNotNull()).drop("_island")


def _product_rows(forms: DataFrame, blocks: DataFrame) -> DataFrame:
    """The product rows of blocks, without totals: (file, sheet, row_no, block_row, product)."""
    totals = forms.where((F.col("col_no") == 5) & F.lower(F.coalesce("text", F.lit(""))).contains("total")).select(
        *SHEET, "row_no"
    ).distinct()
    return meet(blocks.where(F.col("row_no") > F.col("block_row")), totals, [*SHEET, "row_no"], "left_anti").select(
        *SHEET, "row_no", "block_row", F.col("b_text").alias("product")
    )


def _block_quantities(forms: DataFrame, blocks: DataFrame, rows: DataFrame, near: dt.date) -> DataFrame:
    """The dated quantity cells of product rows, with their fill; text dates take the year nearest to ``near``."""
    days = forms.where(F.col("col_no").between(*DAY_COLUMNS))
    headers = blocks.where(F.col("row_no") == F.col("block_row")).select(*SHEET, "row_no")
    dates = meet(days, headers, [*SHEET, "row_no"]).select(
        *SHEET, F.col("row_no").alias("block_row"), "col_no", _cell_date(near).alias("delivery_date")
    ).where(F.col("delivery_date").isNotNull())
    qty = F.coalesce(F.col("num"), try_double(F.col("text")))
    ordered = meet(days.select(*SHEET, "row_no", "col_no", qty.alias("qty"), "fill"), rows, [*SHEET, "row_no"])
    return meet(ordered, dates, [*SHEET, "block_row", "col_no"])


def order_lines(cells: DataFrame, sheets: DataFrame, week_start: dt.date) -> DataFrame:
    """Unpivot order blocks of the given sheets into (outlet, supplier, product, date, qty).

    A block opens at 'description' in B and runs over the following rows up to the first
    row without a B value; total rows (E holds 'total') are skipped. A product in several
    blocks of a sheet takes the block opening lowest on the sheet, even if that one orders
    nothing. Per (outlet, supplier) only the sheet of the greatest file name counts.
    """
    week_end = week_start + dt.timedelta(days=6)
    chosen = sheets.groupBy("outlet", "supplier").agg(F.max(F.struct("file", "sheet")).alias("s")).select(
        "outlet", "supplier", F.col("s.file").alias("file"), F.col("s.sheet").alias("sheet")
    )
    forms = meet(by_sheet(order_forms(cells), cells), by_sheet(chosen.select(*SHEET), cells), SHEET, "left_semi")
    blocks = _blocks(forms)
    last = F.max("block_row").over(Window.partitionBy(*SHEET, "product"))
    rows = _product_rows(forms, blocks).withColumn("_win", last).where(F.col("block_row") == F.col("_win")).drop("_win")
    lines = _block_quantities(forms, blocks, rows, week_start).where(
        F.col("delivery_date").between(F.lit(week_start), F.lit(week_end)) & (F.col("qty") > 0)
    )
    per = lines.groupBy(*SHEET, "product", "delivery_date").agg(F.max_by("qty", "row_no").alias("qty"))
    return _sheet_cols(per).select(
        "outlet", "supplier", "file", "sheet", "product", "delivery_date", "qty"
    )


def supplier_outlet_map(sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outlets per supplier and, the reverse view, suppliers per outlet."""
    by_supplier = sheets.groupBy("supplier").agg(
        F.array_sort(F.collect_set("outlet")).alias("outlets"), F.count(F.lit(1)).alias("sheets")
    ).select("supplier", "outlets", F.size("outlets").cast("long").alias("outlet_count"), "sheets")
    by_outlet = sheets.groupBy("outlet").agg(
        F.array_sort(F.collect_set("supplier")).alias("suppliers"), F.count(F.lit(1)).alias("sheets")
    ).select("outlet", "suppliers", F.size("suppliers").cast("long").alias("supplier_count"), "sheets")
    return by_supplier, by_outlet


AMENDMENT_FILL = "FFFFFF00"


# Yellow shades with which outlets mark a changed quantity.
YELLOW_FILLS = ("FFFF00", "FFFFFF00", "FF00FF00", "FFD966", "FFF200", "FFEB9C", "FFE066", "FFD700", "FFE135", "FFD800", "FFE100")


def _is_yellow(fill: F.Column) -> F.Column:
    """A listed shade, or an opaque ARGB colour with much red and green and little blue."""
    red, green, blue = (F.conv(F.substring(fill, i, 2), 16, 10).cast("int") for i in (3, 5, 7))
    return fill.isin(*YELLOW_FILLS) | (fill.rlike("^FF[0-9A-F]{6}$") & (red > 200) & (green > 200) & (blue < 100))


def amended_sheets(cells: DataFrame, mode: str = "strict") -> DataFrame:
    """Visible order sheets with amendment marks: any cell filled pure yellow ('strict'), or
    ('loose') a quantity cell (columns F-L) in any yellow mark."""
    fill = upper_trim("fill")
    if mode == "loose":
        lo, hi = DAY_COLUMNS
        cond = F.col("col_no").between(lo, hi) & _is_yellow(fill)
    else:
        cond = fill == AMENDMENT_FILL
    y = order_forms(cells).where(cond)
    return _sheet_cols(y.groupBy(*SHEET).agg(F.count(F.lit(1)).alias("yellow_cells"))).select(
        "file", "sheet", "outlet", "supplier", "yellow_cells"
    )


def amended_quantities(cells: DataFrame, year: int) -> DataFrame:
    """Quantities that outlets marked as changed, by product and day, from all visible order forms.

    Every block of a sheet counts, and every week. Text dates without a year fall in ``year``.
    """
    forms = by_sheet(order_forms(cells), cells)
    blocks = _blocks(forms)
    middle = dt.date(year, 7, 2)  # from here, the nearest date without a year is always in this one
    marked = _block_quantities(forms, blocks, _product_rows(forms, blocks), middle).where(
        (F.col("qty") != 0) & _is_yellow(upper_trim("fill"))
    )
    return _sheet_cols(marked).select(
        "file", "sheet", "row_no", "col_no", "outlet", "supplier", "product", "delivery_date", "qty"
    )


def sheets_showing_week(cells: DataFrame, week_start: dt.date, max_row: int = 30) -> DataFrame:
    """Visible order sheets with a target-week date anywhere in their first ``max_row`` rows."""
    week_end = week_start + dt.timedelta(days=6)
    forms = order_forms(cells).where(F.col("row_no") <= max_row)
    hit = forms.where(_cell_date(week_start).between(F.lit(week_start), F.lit(week_end)))
    return _sheet_cols(hit.select(*SHEET).distinct())


def arrivals(uploads: DataFrame) -> DataFrame:
    """When each form first reached the back office; forms without a known time are left out."""
    return uploads.where(F.col("uploaded").isNotNull()).groupBy("file").agg(F.min("uploaded").alias("arrived"))


def append_orders(cells: DataFrame, arrived: DataFrame, week_start: dt.date, packed_on: dt.date) -> DataFrame:
    """The weekly pack after late forms were added: one sheet per outlet and supplier.

    The pack was made at the end of ``packed_on``, from the ordering sheets of all forms that had
    arrived by then or whose arrival isn't known. A sheet of a later form that shows a date of the target week
    takes the place of the earlier one, or is added, even without quantities; the last to arrive wins.
    """
    key = ["outlet", "supplier"]
    after = arrived.where(F.to_date("arrived") > F.lit(packed_on))
    in_time = sheets_with_orders(cells, week_start).join(after, "file", "left_anti")
    pack = in_time.groupBy(*key).agg(F.max(F.struct("file", "sheet")).alias("old"))
    late = sheets_showing_week(cells, week_start).join(after, "file").groupBy(*key).agg(F.max(F.struct("arrived", "file", "sheet")).alias("new"))
    return pack.join(late, key, "full").select(
        *key, F.coalesce("new.file", "old.file").alias("file"), F.coalesce("new.sheet", "old.sheet").alias("sheet"), F.col("new").isNotNull().alias("appended"))


WEEKDAY_COLUMNS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def supplier_summary(lines: DataFrame) -> DataFrame:
    """Per supplier and product: outlet x weekday quantities with a TOTAL row; zero outlets left out."""
    wd = F.weekday("delivery_date")
    per = lines.groupBy("supplier", "product", "outlet").agg(
        *[F.sum(F.when(wd == i, F.col("qty")).otherwise(0.0)).alias(c) for i, c in enumerate(WEEKDAY_COLUMNS)]
    )
    total = sum((F.col(c) for c in WEEKDAY_COLUMNS), F.lit(0.0))
    per = per.withColumn("total", total).where(F.col("total") != 0)
    tot = per.groupBy("supplier", "product").agg(
        *[F.sum(c).alias(c) for c in WEEKDAY_COLUMNS], F.sum("total").alias("total")
    ).withColumn("outlet", F.lit("TOTAL"))
    cols = ["supplier", "product", "outlet", *WEEKDAY_COLUMNS, "total"]
    return per.select(*cols).unionByName(tot.select(*cols))


def _norm(c: F.Column) -> F.Column:
    return F.lower(strip_all_ws(c))


def name_candidates(outlets_clean: DataFrame) -> DataFrame:
    """Normalised names (short, full, mail, aliases) -> outlet code, smallest code per name."""
    names = F.concat(F.array("name", "full_name", "email_name"), F.coalesce("aliases", F.array().cast("array<string>")))
    return (
        outlets_clean.select("code", F.explode(names).alias("n"))
        .where(F.col("n").isNotNull())
        .select(_norm(F.col("n")).alias("_norm"), "code")
        .where(F.col("_norm") != "")
        .groupBy("_norm").agg(F.min("code").alias("_code"))
    )


def resolve_text(df: DataFrame, text_col: str, outlets_clean: DataFrame, out: str) -> DataFrame:
    """Resolve free outlet text to a code by exact normalised name or alias (case and spacing
    ignored), retrying without a trailing list of four day abbreviations; 'EMPTY' for blank
    text, 'UNKNOWN' when nothing matches."""
    cand = F.broadcast(name_candidates(outlets_clean))
    n = _norm(F.col(text_col))
    j = (
        df.withColumn("_norm", n)
        .join(cand, "_norm", "left")
        .withColumnRenamed("_code", "_c1")
        .withColumn("_norm", F.regexp_replace(n, _DAY_LIST, ""))
        .join(cand, "_norm", "left")
        .withColumnRenamed("_code", "_c2")
    )
    blank = F.col(text_col).isNull() | (utrim(text_col) == "")
    code = F.when(blank, F.lit("EMPTY")).otherwise(F.coalesce("_c1", "_c2", F.lit("UNKNOWN")))
    return j.withColumn(out, code).drop("_norm", "_c1", "_c2")


def cell_text(forms: DataFrame, row: int, col: int, name: str) -> DataFrame:
    return forms.where((F.col("row_no") == row) & (F.col("col_no") == col)).groupBy(*SHEET).agg(
        F.first(F.coalesce(F.col("text"), F.col("num").cast("string")), ignorenulls=True).alias(name)
    )


def sheet_outlets(cells: DataFrame, outlets_clean: DataFrame) -> DataFrame:
    """Every visible order sheet with its F5 text resolved, and its file's outlet resolved."""
    forms = order_forms(cells)
    sheets = _sheet_cols(forms.select(*SHEET).distinct())
    f5 = sheets.join(cell_text(forms, 5, 6, "raw_text"), SHEET, "left")
    r = resolve_text(f5, "raw_text", outlets_clean, "outlet_code")
    return resolve_text(r, "outlet", outlets_clean, "file_outlet_code")


def resolve_outlet_names(cells: DataFrame, outlets_clean: DataFrame) -> DataFrame:
    """One row per distinct F5 text (NULL is one) with its resolved code and sheet count."""
    return sheet_outlets(cells, outlets_clean).groupBy("raw_text", "outlet_code").agg(
        F.count(F.lit(1)).alias("sheets")
    )


def _starts(text: F.Column) -> F.Column:
    """All runs of one to three characters of a text: one of them starts any text that it contains."""
    at = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.flatten(F.transform(at, lambda i: F.transform(F.array(*[F.lit(n) for n in (1, 2, 3)]), lambda n: F.substring(text, i, n))))


def fuzzy_outlet_match(texts: DataFrame, outlets_clean: DataFrame) -> DataFrame:
    """Ranked fuzzy match of distinct free texts to outlets.

    Ranks: 1 equal to the name; 2 contains the name; 3 contains the last two words of the
    full name; 4 holds the code as a whole word; 5 first four letters or digits agree.
    Texts meet only outlets with which they share a key: three characters that start what they
    must contain, a word that is the code, or the first four letters. The outlet table is a small
    dimension and broadcast.
    """
    t = texts.select("raw_text").where(F.col("raw_text").isNotNull() & (utrim("raw_text") != "")).distinct()
    t = t.withColumn("_u", collapse_ws(F.upper("raw_text")))

    def keys(kind: str, values: F.Column) -> F.Column:
        return F.transform(values, lambda v: F.concat(F.lit(kind), v))

    offered = F.array_distinct(F.concat(
        keys("text ", _starts(F.col("_u"))), keys("code ", F.split("_u", r"[^A-Z0-9]+")), keys("start ", F.array(F.substring(alnum_upper("_u"), 1, 4)))))
    name = collapse_ws(F.upper("name"))
    last_two = F.regexp_extract(collapse_ws(F.upper(F.coalesce("full_name", F.lit("")))), r"(\S+ \S+)$", 1)
    start = F.substring(alnum_upper("name"), 1, 4)

    def rule(rank: int, kind: str, key: F.Column, held: F.Column) -> F.Column:
        return F.struct(F.lit(rank).alias("rank"), F.when(key != "", F.concat(F.lit(kind), key)).alias("_key"), held.alias("_held"))

    rules = outlets_clean.select("code", name.alias("_name"), F.inline(F.array(
        rule(2, "text ", F.substring(name, 1, 3), name), rule(3, "text ", F.substring(last_two, 1, 3), last_two),
        rule(4, "code ", F.col("code"), F.lit("")), rule(5, "start ", start, F.lit("")))))
    met = t.select("raw_text", "_u", F.explode(offered).alias("_key")).join(F.broadcast(rules), "_key").where(F.col("_u").contains(F.col("_held")))
    rank = F.when(F.col("_u") == F.col("_name"), 1).otherwise(F.col("rank"))
    best = met.groupBy("raw_text").agg(F.min(F.struct(rank.alias("rank"), "code")).alias("b"))
    return best.select("raw_text", F.col("b.code").alias("outlet_code"), F.col("b.rank").cast("int").alias("rank"))


def address_mismatches(cells: DataFrame, outlets_clean: DataFrame) -> DataFrame:
    """Sheets whose written address (F6) differs from the master address, letters and digits only."""
    forms = order_forms(cells)
    so = sheet_outlets(cells, outlets_clean).where(~F.col("outlet_code").isin("EMPTY", "UNKNOWN"))
    f6 = cell_text(forms, 6, 6, "f6")
    addr = F.broadcast(outlets_clean.select(F.col("code").alias("outlet_code"), F.col("address").alias("master_address")))
    j = so.join(f6, SHEET, "left").join(addr, "outlet_code", "left")
    form = blank_to_null(utrim("f6"))
    differs = form.isNull() | (alnum_upper(F.col("f6")) != F.coalesce(alnum_upper(F.col("master_address")), F.lit("")))
    return j.where(differs).select("file", "sheet", "outlet_code", F.when(form.isNotNull(), F.col("f6")).alias("form_address"),
                                   "master_address")


def delivery_day_check(cells: DataFrame, outlets_clean: DataFrame, schedule: DataFrame, week_start: dt.date,
                       resolved: DataFrame | None = None) -> DataFrame:
    """Is the delivery date in F8 an allowed day for the sheet's supplier and outlet?

    The outlet's own schedule row wins over the supplier's 'ALL' row; a row with no
    readable day counts as absent. No schedule passes; an unreadable date fails.
    """
    forms = order_forms(cells)
    so = (resolved if resolved is not None else sheet_outlets(cells, outlets_clean)).select("file", "sheet", "outlet_code")
    f8 = forms.where((F.col("row_no") == 8) & (F.col("col_no") == 6)).groupBy(*SHEET).agg(
        F.first(_cell_date(week_start), ignorenulls=True).alias("delivery_date")
    )
    sched = schedule.where(F.size("days") > 0).groupBy(F.upper("supplier").alias("_sup"), "outlet_code").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("days")))).alias("days")
    )
    own = F.broadcast(sched.withColumnRenamed("days", "_own"))
    all_ = F.broadcast(sched.where(F.col("outlet_code") == "ALL").select("_sup", F.col("days").alias("_all")))
    j = (
        so.withColumn("supplier", utrim("sheet"))
        .withColumn("_sup", F.upper(utrim("sheet")))
        .join(f8, SHEET, "left")
        .join(own, ["_sup", "outlet_code"], "left")
        .join(all_, "_sup", "left")
    )
    days = F.coalesce("_own", "_all")
    d = F.col("delivery_date")
    ok = F.array_contains(days, F.weekday(d))
    valid = F.when(days.isNull(), True).when(d.isNull(), False).otherwise(ok)
    reason = (
        F.when(days.isNull(), "no schedule").when(d.isNull(), "unreadable date")
        .when(ok, "ok").otherwise("not a delivery day")
    )
    return j.select("file", "sheet", "supplier", "outlet_code", "delivery_date", valid.alias("valid"), reason.alias("reason"))


def coverage_checklist(requirements: DataFrame, sheets: DataFrame, resolved: DataFrame, checks: DataFrame) -> DataFrame:
    """Status and remark per supplier and outlet for the target week.

    ``requirements`` (supplier, outlet_code), ``sheets`` from sheets_with_orders, ``resolved``
    from sheet_outlets, ``checks`` from delivery_day_check.
    """
    sup = requirements.select("supplier").distinct().withColumn("_key", F.upper("supplier"))
    sh = (
        sheets.where(~F.col("supplier").isin("", "SHEET"))
        .select("file", "sheet", F.col("supplier").alias("_key"))
        .join(resolved.select("file", "sheet", "outlet", "raw_text", "outlet_code", "file_outlet_code"), SHEET, "left")
        .join(checks.select("file", "sheet", "valid"), SHEET, "left")
        .join(sup, "_key", "inner")
    )
    no_file = sup.join(sh.select("_key").distinct(), "_key", "left_anti").select(
        "supplier", F.lit(None).cast("string").alias("outlet_code"), F.lit("failed").alias("status"),
        F.lit("Supplier file not found").alias("remark"),
    )
    unresolved = sh.where(F.col("outlet_code").isin("EMPTY", "UNKNOWN"))
    warn = unresolved.groupBy("supplier", F.col("outlet").alias("outlet_code")).agg(
        F.array_join(F.array_sort(F.collect_set(F.coalesce("raw_text", F.lit("")))), "; ").alias("remark")
    ).select("supplier", "outlet_code", F.lit("warning").alias("status"), "remark")
    res = sh.where(~F.col("outlet_code").isin("EMPTY", "UNKNOWN"))
    other = ~F.col("file_outlet_code").isin("EMPTY", "UNKNOWN") & (F.col("file_outlet_code") != F.col("outlet_code"))
    covered = res.groupBy("supplier", "outlet_code").agg(
        F.bool_or(F.coalesce(~F.col("valid"), F.lit(False))).alias("_bad"),
        F.bool_or(F.coalesce(other, F.lit(False))).alias("_other"),
    ).select(
        "supplier", "outlet_code", F.lit("covered").alias("status"),
        F.array_join(F.array_compact(F.array(
            F.when(F.col("_bad"), F.lit("bad delivery date")), F.when(F.col("_other"), F.lit("sheet names another outlet"))
        )), "; ").alias("remark"),
    )
    with_sheets = requirements.join(sh.select("supplier").distinct(), "supplier", "left_semi")
    missing = with_sheets.join(covered.select("supplier", "outlet_code"), ["supplier", "outlet_code"], "left_anti")
    moved = sh.where(F.col("file_outlet_code") != F.col("outlet_code"))
    elsewhere = moved.select("supplier", F.col("file_outlet_code").alias("outlet_code")).distinct().withColumn(
        "_else", F.lit(True)
    )
    missing_rows = missing.join(elsewhere, ["supplier", "outlet_code"], "left").select(
        "supplier", "outlet_code",
        F.when(F.col("_else"), "warning").otherwise("failed").alias("status"),
        F.when(F.col("_else"), "sheet resolves elsewhere").otherwise("Missing outlet").alias("remark"),
    )
    codes = covered.unionByName(missing_rows)
    # An outlet's own row says more than that of an unresolved sheet of the same name.
    warn = warn.join(codes.select("supplier", "outlet_code"), ["supplier", "outlet_code"], "left_anti")
    return no_file.unionByName(warn).unionByName(codes)


def sheets_by_week(cells: DataFrame, year: int) -> DataFrame:
    """Visible order sheets with a positive number, once for each week in which they order; text dates fall in ``year``."""
    forms = by_sheet(order_forms(cells), cells)
    cols = dated_columns(forms, day_header_rows(forms), dt.date(year, 7, 2))
    ordered = meet(forms.where(F.col("num") > 0).select(*SHEET, "row_no", "col_no"), cols, [*SHEET, "col_no"]).where(F.col("row_no") > F.col("date_row"))
    return _sheet_cols(ordered.select(*SHEET, F.trunc("date", "week").alias("week_start")).distinct())


def compare_sets(required: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of two tables with equal columns, each once, with ``required`` and ``found``: which of the two have it."""
    parts = ((required.intersect(found), True, True), (required.subtract(found), True, False), (found.subtract(required), False, True))
    first, *rest = [rows.withColumns({"required": F.lit(r), "found": F.lit(f)}) for rows, r, f in parts]
    for part in rest:
        first = first.unionByName(part)
    return first


def coverage_history(requirements: DataFrame, sheets: DataFrame, resolved: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """For each week from ``first`` to ``last`` and supplier: who had to order, who did, who is missing and who ordered unasked.

    ``requirements`` (supplier, outlet_code), ``sheets`` from sheets_by_week, ``resolved`` from sheet_outlets.
    """
    weeks = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))
    asked = requirements.select(F.explode(weeks).alias("week_start"), "supplier", "outlet_code")
    named = requirements.select("supplier", upper_trim("supplier").alias("_key")).distinct()
    codes = resolved.where(~F.col("outlet_code").isin("EMPTY", "UNKNOWN")).select(*SHEET, "outlet_code")
    got = sheets.where(F.col("week_start").between(F.lit(first), F.lit(last))).withColumnRenamed("supplier", "_key").join(codes, SHEET).join(
        F.broadcast(named), "_key").select("week_start", "supplier", "outlet_code")

    def listed(where: F.Column) -> F.Column:
        return F.array_sort(F.collect_list(F.when(where, F.col("outlet_code"))))

    return compare_sets(asked, got).groupBy("week_start", "supplier").agg(
        F.count_if("required").alias("required"), F.count_if("found").alias("received"), F.count_if(F.col("required") & F.col("found")).alias("present"),
        listed(~F.col("found")).alias("missing"), listed(~F.col("required")).alias("unexpected"))


def form_lines(cells: DataFrame, year: int) -> DataFrame:
    """Everything ordered on the visible sheets of order forms, for any week: (file, sheet, outlet, supplier, product, delivery_date, qty).

    A product in several blocks of a sheet counts in the lowest one; what stands there twice for a day adds up.
    """
    forms = by_sheet(cells.where("visible"), cells)
    blocks = _blocks(forms)
    last = F.max("block_row").over(Window.partitionBy(*SHEET, "product"))
    rows = _product_rows(forms, blocks).withColumn("_last", last).where("block_row = _last").drop("_last")
    lines = _block_quantities(forms, blocks, rows, dt.date(year, 7, 2)).where("qty > 0")
    return _sheet_cols(lines.groupBy(*SHEET, "product", "delivery_date").agg(F.sum("qty").alias("qty")))


def missing_outlets(requirements: DataFrame, checklist: DataFrame) -> DataFrame:
    """Per supplier: required, found (covered) and missing outlet counts, and the missing codes."""
    cov = checklist.where(F.col("status") == "covered").select("supplier", "outlet_code").withColumn("_c", F.lit(True))
    j = requirements.join(cov, ["supplier", "outlet_code"], "left")
    return j.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("required"),
        F.count_if(F.coalesce("_c", F.lit(False))).alias("found"),
        F.array_sort(F.collect_list(F.when(F.col("_c").isNull(), F.col("outlet_code")))).alias("missing_codes"),
    ).select("supplier", "required", "found", (F.col("required") - F.col("found")).alias("missing"), "missing_codes")


def match_supplier_files(suppliers: DataFrame, files: DataFrame) -> DataFrame:
    """Match suppliers to files by normalised name inside the file stem, preferring a raw prefix.

    Returns one row per supplier (match 'prefix', 'contains' or, without a file, 'missing') and one
    row per file matching no supplier (supplier NULL, match 'unmatched').
    """
    f = files.select("file").distinct().withColumn("_stem", F.regexp_replace("file", r"\.[^.]*$", ""))
    s = F.broadcast(suppliers.select(utrim("supplier").alias("supplier")).distinct().where(F.col("supplier") != ""))
    cond = F.instr(normalize_name(F.col("_stem")), normalize_name(F.col("supplier"))) > 0
    j = f.join(s, cond, "inner").withColumn(
        "_prefix", F.lower(F.col("_stem")).startswith(F.lower(F.col("supplier")))
    )
    best = j.groupBy("supplier").agg(F.min(F.struct((~F.col("_prefix")).alias("np"), "file")).alias("b")).select(
        "supplier", F.col("b.file").alias("file"),
        F.when(~F.col("b.np"), "prefix").otherwise("contains").alias("match"),
    )
    unmatched = f.join(j.select("file").distinct(), "file", "left_anti").select(
        F.lit(None).cast("string").alias("supplier"), "file", F.lit("unmatched").alias("match")
    )
    return s.join(best, "supplier", "left").withColumn("match", F.coalesce("match", F.lit("missing"))).unionByName(unmatched)


def _claim_norm(c: F.Column) -> F.Column:
    return F.upper(F.regexp_replace(c, r"\s+", ""))


def cross_check_claims(claims: DataFrame, checklist: DataFrame) -> DataFrame:
    """Is each supplier an outlet claims by mail covered in the week's checklist?

    Names match when both are non-empty and, upper-cased without spaces, one contains the
    other or the first four characters of one occur in the other; outlets must be equal.
    """
    sup = F.broadcast(checklist.select("supplier").distinct().withColumn("_s", _claim_norm(F.col("supplier"))))
    c = claims.withColumn("_c", _claim_norm(F.col("claimed_supplier")))
    a, b = F.col("_c"), F.col("_s")
    cond = (
        (a != "") & (b != "")
        & (a.contains(b) | b.contains(a) | b.contains(F.substring(a, 1, 4)) | a.contains(F.substring(b, 1, 4)))
    )
    pairs = c.join(sup, cond, "left")
    cov = checklist.where(F.col("status") == "covered").select("supplier", "outlet_code").distinct().withColumn(
        "_cov", F.lit(True)
    )
    j = pairs.join(cov, ["supplier", "outlet_code"], "left")
    return j.groupBy("message_id", "line_no", "outlet_code", "claimed_supplier").agg(
        F.min(F.when(F.col("_cov"), F.col("supplier"))).alias("_cs"),
        F.min("supplier").alias("_ms"),
        F.bool_or(F.coalesce("_cov", F.lit(False))).alias("covered"),
    ).select("message_id", "line_no", "outlet_code", "claimed_supplier",
             F.coalesce("_cs", "_ms").alias("matched_supplier"), "covered")


# ---- monthly supplies workbooks ----

def _band_rows(spark: SparkSession) -> DataFrame:
    """One row per quantity row of each supplier band with its offset (a 55-row rule table)."""
    rows = [(s, r, r - q0, p0 + (r - q0)) for s, q0, q1, p0 in SUPPLY_BANDS for r in range(q0, q1 + 1)]
    return spark.createDataFrame(rows, "supplier string, row_no int, offset int, price_row int")


def supplies_cells(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("file").startswith("supplies_"))


def supplies_lines(cells: DataFrame) -> DataFrame:
    """Outlet quantities (column L) matched by position to supplier prices (column D from row 12)."""
    spark = cells.sparkSession
    sc = supplies_cells(cells).withColumn("_sheet", upper_trim("sheet"))
    supplier_names = [s for s, *_ in SUPPLY_BANDS]
    special = ["DATA"] + [s.upper() for s in supplier_names]
    bands = F.broadcast(_band_rows(spark))
    qty = F.coalesce(F.col("num"), try_double(F.col("text")))
    q = (
        sc.where(~F.col("_sheet").isin(special) & (F.col("col_no") == 12))
        .join(bands, "row_no", "inner")
        .select("file", utrim("sheet").alias("outlet"), "supplier", "offset", "price_row", qty.alias("qty"))
        .where(F.col("qty").isNotNull())
    )
    sheet_sup = F.broadcast(spark.createDataFrame([(s.upper(), s) for s in supplier_names], "_sheet string, supplier string"))
    price_cells = sc.join(sheet_sup, "_sheet", "inner").where(F.col("col_no").isin(2, 4)).groupBy(
        "file", "supplier", F.col("row_no").alias("price_row")
    ).agg(
        F.max(F.when(F.col("col_no") == 4, F.col("num"))).alias("price"),
        F.max(F.when(F.col("col_no") == 2, F.col("text"))).alias("product"),
    )
    return q.join(price_cells, ["file", "supplier", "price_row"], "left").select(
        "file", "outlet", "supplier", "offset", "product", "qty", "price"
    )


def supplies_outlets(cells: DataFrame) -> DataFrame:
    """Outlets listed on the 'Data' sheet of each supplies file: short name, brand, delivery days."""
    data = supplies_cells(cells).where((upper_trim("sheet") == "DATA") & (F.col("row_no") >= 2))
    txt = lambda n: F.max(F.when(F.col("col_no") == n, utrim(F.coalesce("text", F.col("num").cast("string")))))
    rows = data.groupBy("file", "row_no").agg(txt(4).alias("outlet"), txt(2).alias("brand"), txt(7).alias("days_text"))
    return rows.where(F.col("outlet").isNotNull() & (F.col("outlet") != "")).select(
        "file", "outlet", F.coalesce(blank_to_null(F.col("brand")), F.lit(DEFAULT_BRAND)).alias("brand"),
        parse_weekdays("days_text").alias("delivery_days"),
    )


def supplies_amounts(cells: DataFrame, lines: DataFrame) -> DataFrame:
    """Monthly quantity and amount per file, outlet and supplies supplier (0 when nothing ordered)."""
    outlets = supplies_outlets(cells)
    per = outlets.select("file", "outlet", "brand", "delivery_days",
                         F.explode(F.array(*[F.lit(s) for s, *_ in SUPPLY_BANDS])).alias("supplier"))
    agg = lines.groupBy("file", F.upper("outlet").alias("_o"), "supplier").agg(
        F.sum("qty").alias("quantity"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("qty").cast("decimal(28,6)") * F.col("price").cast("decimal(28,6)"))).alias("amount"),
    )
    j = per.withColumn("_o", F.upper("outlet")).join(agg, ["file", "_o", "supplier"], "left")
    return j.select(
        "file", "outlet", "brand", "supplier",
        F.coalesce("quantity", F.lit(0.0)).alias("quantity"),
        F.coalesce(F.round("amount", 2).cast("double"), F.lit(0.0)).alias("amount"),
        "delivery_days",
    )


def check_moq(amounts: DataFrame) -> DataFrame:
    """Below or above each supplier's minimum order, by amount or cartons and brand."""
    spark = amounts.sparkSession
    rules = spark.createDataFrame(
        [(s, b, m, float(v), z) for s, b, m, v, z in MOQ_RULES],
        "supplier string, rule_brand string, measure string, minimum double, flag_zero boolean",
    )
    measure_of = {}
    for s, _b, m, _v, _z in MOQ_RULES:
        measure_of.setdefault(s, m)
    measures = spark.createDataFrame(list(measure_of.items()), "supplier string, _measure string")
    j = (
        amounts.join(F.broadcast(measures), "supplier", "inner")
        .join(F.broadcast(rules), (amounts["supplier"] == rules["supplier"])
              & (rules["rule_brand"].isNull() | (F.upper(rules["rule_brand"]) == F.upper(amounts["brand"]))), "left")
        .drop(rules["supplier"])
    )
    measure = F.coalesce("measure", "_measure")
    value = F.when(measure == "cartons", F.col("quantity")).otherwise(F.col("amount"))
    mn = F.col("minimum")
    status = (
        F.when(mn.isNull(), F.when(value > 0, "above"))
        .when(F.col("flag_zero"), F.when(value < mn, "below").otherwise("above"))
        .when((value > 0) & (value < mn), "below")
        .when(value >= mn, "above")
    )
    return j.select("file", "outlet", "brand", "supplier", measure.alias("measure"), value.alias("value"),
                    "minimum", status.alias("status")).where(F.col("status").isNotNull())


def monthly_orders(amounts: DataFrame) -> DataFrame:
    """Next month's supplies orders on the first allowed weekday on or after the 1st."""
    m = F.regexp_extract("file", r"supplies_(\d{4})_(\d{2})", 0)
    y = F.regexp_extract("file", r"supplies_(\d{4})_(\d{2})", 1).try_cast("int")
    mo = F.regexp_extract("file", r"supplies_(\d{4})_(\d{2})", 2).try_cast("int")
    first = F.add_months(F.make_date(y, mo, F.lit(1)), 1)
    allowed = None
    for s, rule in SUPPLY_ORDER_DAYS.items():
        days = F.col("delivery_days") if rule == "outlet" else F.array(*[F.lit(d) for d in rule])
        allowed = F.when(F.col("supplier") == s, days) if allowed is None else allowed.when(F.col("supplier") == s, days)
    allowed = allowed.otherwise(F.array().cast("array<int>"))
    return amounts.where((F.col("quantity") > 0) & (m != "")).select(
        "file", "outlet", "supplier", first_allowed_day(first, allowed).alias("order_date"), "quantity", "amount"
    )


def supply_order_lines(lines: DataFrame, orders: DataFrame, checks: DataFrame) -> DataFrame:
    """The lines of the month's supplies orders with order date, amount and minimum-order status.

    An order below the minimum is reported, not withheld. Outlet names match in any case.
    """
    key = ["file", "supplier", "_outlet"]
    keyed = lambda df: df.withColumn("_outlet", F.upper("outlet"))
    dates = keyed(orders).groupBy(*key).agg(F.min("order_date").alias("order_date"))
    status = keyed(checks).groupBy(*key).agg(F.max("status").alias("moq_status"))
    amount = F.col("qty").cast("decimal(28,6)") * F.col("price").cast("decimal(28,6)")
    return keyed(lines.where(F.col("qty") != 0)).join(dates, key).join(status, key, "left").select(
        "file", "outlet", "supplier", "offset", "product", "order_date", "qty", "price",
        F.round(amount, 2).cast("double").alias("amount"), "moq_status",
    )
