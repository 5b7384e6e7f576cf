"""Receipt journal: from printed-style spreadsheet rows to receipts, lines and payments.

Input rows are ``(file, row_no, cells)`` with ``cells`` an array of
``struct<text, num, ts>`` (column A first). Rows are grouped into receipts by
the nearest opening row above them (a bounded two-level scan), after which
every step is a per-row projection or a per-receipt aggregate keyed by
``(file, receipt_row)``, because receipt numbers recur across files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import dec, rnd
from tillroll.functions.rules import CHANNELS, INCLUSIVE_TAX_RATE, JOURNAL_TENDER_WORDS, TERMINAL_CHANNELS
from tillroll.functions.text import blank_to_null, contains_any, first_number_in, parse_amount, upper_trim, utrim
from tillroll.operators.sales import line_net
from tillroll.operators.scans import carry_forward, meet, task_count

RECEIPT = ["file", "receipt_row"]
OPENING_PATTERN = r"^(\d+-[A-Z]\d+)"
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"


def cell(i: int, cells: str = "cells") -> Column:
    """Cell at 0-based column ``i`` (A = 0); NULL when the row is shorter."""
    return F.get(F.col(cells), i)


def text(i: int) -> Column:
    return cell(i).getField("text")


def value(i: int) -> Column:
    """A cell as a number: its number, else its text read keeping digits, '.' and '-' (0 if none)."""
    c = cell(i)
    return F.coalesce(c.getField("num"), parse_amount(c.getField("text")))


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c.getField("text").isNotNull() | c.getField("num").isNotNull() | c.getField("ts").isNotNull())


def segment_receipts(rows: DataFrame) -> DataFrame:
    """Assign each row to the receipt opened by the nearest opening row above it in its file.

    Adds receipt_row, receipt_no and store_code. Rows with no non-empty cell and rows
    above a file's first opening row are dropped.
    """
    tasks = task_count(rows)
    opening = F.regexp_extract(F.coalesce(text(0), F.lit("")), OPENING_PATTERN, 1)
    r = rows.where(F.exists("cells", _non_empty)).withColumn(
        "_marker", F.when(opening != "", F.struct(F.col("row_no").alias("r"), opening.alias("no")))
    )
    seg = carry_forward(r, ["file"], "row_no", "_marker", out="_open", tasks=tasks)
    return seg.where(F.col("_open").isNotNull()).select(
        "file", "row_no", "cells",
        F.col("_open.r").alias("receipt_row"),
        F.col("_open.no").alias("receipt_no"),
        F.substring_index(F.col("_open.no"), "-", 1).alias("store_code"),
    )


def by_receipt(rows: DataFrame, tasks: int | None) -> DataFrame:
    """Rows with each receipt whole in one of ``tasks`` tasks, if a number is given."""
    return rows.repartition(tasks, *RECEIPT) if tasks else rows


def store_lookup(outlets: DataFrame) -> DataFrame:
    """Journal store code -> point-of-sale store name, from the outlet master (fixed size)."""
    return (
        outlets.where(F.col("pos_code").isNotNull())
        .groupBy(utrim("pos_code").alias("store_code"))
        .agg(F.min_by(utrim("pos_store"), utrim("code")).alias("store_name"))
    )


def receipt_headers(rows: DataFrame, segments: DataFrame, outlets: DataFrame, tasks: int | None = None) -> DataFrame:
    """Date, time, terminal, cashier and store of each receipt from its opening row and the next.

    ``rows`` must hold the row after each opening one, unless that is empty.
    """
    opening = by_receipt(segments.where(F.col("row_no") == F.col("receipt_row")).select(
        *RECEIPT, "receipt_no", "store_code", F.col("cells").alias("open_cells")
    ), tasks)
    nxt = rows.select("file", (F.col("row_no") - 1).alias("receipt_row"), F.col("cells").alias("next_cells"))
    h = meet(opening, nxt, RECEIPT, "left").withColumn(
        "ctx", F.concat("open_cells", F.coalesce("next_cells", F.array().cast(rows.schema["cells"].dataType)))
    )
    is_date = lambda c: c.getField("ts").isNotNull() | F.coalesce(utrim(c.getField("text")).rlike(DATE_TEXT_PATTERN), F.lit(False))
    first = F.get(F.filter("ctx", is_date), 0)
    ftext = utrim(first.getField("text"))
    parsed = F.coalesce(
        first.getField("ts"),
        F.try_to_timestamp(ftext, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(ftext, F.lit("yyyy-MM-dd")),
    )
    texts = F.filter(F.transform("ctx", lambda c: c.getField("text")), lambda t: t.isNotNull())
    time_texts = F.filter(texts, lambda t: t.rlike(r"\d{1,2}:\d{2}:\d{2}"))
    found_time = F.regexp_extract(F.get(time_texts, 0), r"(\d{1,2}:\d{2}:\d{2})", 1)
    own_time = F.date_format(parsed, "HH:mm:ss")
    time = (
        F.when(parsed.isNotNull() & (own_time != "00:00:00"), own_time)
        .when(F.get(time_texts, 0).isNotNull(), found_time)
        .when(parsed.isNotNull(), F.lit("00:00:00"))
        .otherwise(F.lit(""))
    )
    term_texts = F.filter(F.transform(texts, lambda t: F.upper(t)), lambda t: t.rlike(r"T\d{3}"))
    terminal = F.coalesce(F.regexp_extract(F.get(term_texts, 0), r"(T\d{3})", 1), F.lit(""))
    cashier = F.coalesce(F.get(F.filter(F.transform(texts, utrim), lambda t: t.rlike(r"^\d{3,}$")), 0), F.lit(""))
    stores = F.broadcast(store_lookup(outlets))
    return h.join(stores, "store_code", "left").select(
        *RECEIPT, "receipt_no", "store_code",
        F.coalesce("store_name", "store_code").alias("store_name"),
        F.to_date(parsed).alias("date"),
        time.alias("time"),
        terminal.alias("terminal"),
        cashier.alias("cashier"),
    )


def classify_rows(segments: DataFrame) -> DataFrame:
    """Kind of each receipt row (item, service, tax, tender, wastage, total, other) and flags.

    An item row (A of letters, digits or '_' and at least 10 cells) is never another kind,
    even when named like a tender.
    """
    a = text(0)
    ub, uc, uf, ug = (F.upper(text(i)) for i in (1, 2, 5, 6))
    is_item = F.coalesce(a.rlike(r"^[A-Za-z0-9_]+$"), F.lit(False)) & (F.size("cells") >= 10)
    kind = (
        F.when(is_item, "item")
        .when(uc.contains("SERVICE CHARGE"), "service")
        .when(uc.contains("GST"), "tax")
        .when(contains_any(uc, JOURNAL_TENDER_WORDS), "tender")
        .when(ub.contains("WASTAGE"), "wastage")
        .when(ug.contains("RCP. AMOUNT"), "total")
        .otherwise("other")
    )
    void = F.exists(
        "cells",
        lambda c: F.coalesce(
            F.upper(c.getField("text")).contains("TRANVOID") | (upper_trim(c.getField("text")) == "VOID"), F.lit(False)
        ),
    )
    term = F.coalesce(upper_trim(text(5)).startswith("TERM T00"), F.lit(False))
    return segments.select(
        "file", "row_no", "receipt_row", "receipt_no", "store_code", "cells",
        kind.alias("kind"), F.coalesce(void, F.lit(False)).alias("is_void"), term.alias("is_term"),
    )


def stock_master_clean(stock: DataFrame) -> DataFrame:
    """One row per stock code: headings dropped, first row (smallest row_no) per code kept."""
    code = utrim("stock")
    rows = stock.select(
        code.alias("stock_code"), "row_no",
        upper_trim("dept").alias("dept"), upper_trim("ac_group").alias("sales_category"), utrim("descrip1").alias("description"),
    ).where((F.col("stock_code") != "") & (F.upper("stock_code") != "STOCK"))
    best = rows.groupBy("stock_code").agg(F.min_by(F.struct("row_no", "dept", "sales_category", "description"), "row_no").alias("b"))
    return best.select("stock_code", "b.row_no", "b.dept", "b.sales_category", "b.description")


def _is_empty(c: Column) -> Column:
    return c.isNull() | (
        (F.coalesce(utrim(c.getField("text")), F.lit("")) == "") & c.getField("num").isNull() & c.getField("ts").isNull()
    )


def _is_line() -> Column:
    """Tax rows, and item rows without a void mark."""
    return ((F.col("kind") == "item") & _is_empty(cell(17))) | (F.col("kind") == "tax")


def journal_lines(classes: DataFrame, headers: DataFrame, stock_clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """Item, discount and tax lines before proration, with store and stock attributes."""
    name = utrim(text(2))
    is_disc = F.coalesce(name.contains("$DISC"), F.lit(False))
    is_tax = F.col("kind") == "tax"
    amount = value(8)
    zero = F.lit(0.0)
    lines = classes.where(_is_line()).select(
        "file", "row_no", "receipt_row", "receipt_no",
        F.when(is_tax, "tax").when(is_disc, "discount").otherwise("item").alias("line_kind"),
        F.when(is_tax, F.lit("GST")).otherwise(utrim(text(0))).alias("item_code"),
        F.when(is_tax, F.lit("GST 9%")).otherwise(name).alias("item_name"),
        F.when(is_tax | is_disc, F.lit(1.0)).otherwise(value(5)).alias("qty"),
        F.when(is_tax | is_disc, zero).otherwise(amount).alias("sub_total"),
        F.when(is_disc & ~is_tax, -F.abs(amount)).otherwise(zero).alias("disc_amt"),
        F.when(is_disc & ~is_tax, F.abs(amount)).otherwise(zero).alias("pro_disc_amt"),
        F.when(is_tax, amount).when(is_disc, zero).otherwise(value(9)).alias("tax_amt"),
    )
    exact = F.broadcast(stock_clean.select(
        F.col("stock_code").alias("item_code"), F.col("dept").alias("_d1"), F.col("sales_category").alias("_s1")
    ))
    stripped = F.broadcast(
        stock_clean.groupBy(F.regexp_replace("stock_code", "^0+", "").alias("_code0"))
        .agg(F.min_by(F.struct("dept", "sales_category"), "row_no").alias("_s"))
        .select("_code0", F.col("_s.dept").alias("_d2"), F.col("_s.sales_category").alias("_s2"))
    )
    j = (
        lines.join(exact, "item_code", "left")
        .withColumn("_code0", F.regexp_replace("item_code", "^0+", ""))
        .join(stripped, "_code0", "left")
    )
    matched_exact = F.col("_d1").isNotNull() | F.col("_s1").isNotNull()
    dept = F.coalesce(F.when(matched_exact, F.col("_d1")).otherwise(F.col("_d2")), F.lit(""))
    cat = F.coalesce(F.when(matched_exact, F.col("_s1")).otherwise(F.col("_s2")), F.lit(""))
    stores = headers.select(*RECEIPT, "store_name")
    return meet(by_receipt(j, tasks), stores, RECEIPT, "left").select(
        "file", "row_no", "receipt_row", "receipt_no", "store_name", "line_kind", "item_code", "item_name",
        "qty", "sub_total", "disc_amt", "pro_disc_amt", "tax_amt",
        dept.alias("category_code"), cat.alias("sales_category"),
        F.when(dept.contains("TAKEAWAY"), "Y").otherwise("N").alias("take_away_item"),
    )


def prorate_discounts(lines: DataFrame) -> DataFrame:
    """Spread each receipt's discount lines over its items by amount; adds item_sub_total."""
    w = Window.partitionBy(*RECEIPT)
    item = F.col("line_kind") == "item"
    D = F.sum(F.when(F.col("line_kind") == "discount", F.col("pro_disc_amt")).otherwise(0.0)).over(w)
    S = F.sum(F.when(item, F.col("sub_total")).otherwise(0.0)).over(w)
    d = F.when(S > 0, D * F.col("sub_total") / S).otherwise(F.lit(0.0))
    out = lines.withColumn("_d", F.when(item, d))
    return out.select(
        *[c for c in lines.columns if c not in ("disc_amt", "pro_disc_amt")],
        F.when(item, -F.col("_d")).otherwise(F.col("disc_amt")).alias("disc_amt"),
        F.when(item, F.col("_d")).otherwise(F.col("pro_disc_amt")).alias("pro_disc_amt"),
        F.when(item, F.greatest(F.col("sub_total") - F.col("_d"), F.lit(0.0))).otherwise(F.col("sub_total")).alias("item_sub_total"),
    )


def service_charges(classes: DataFrame, headers: DataFrame) -> DataFrame:
    """Service charge per receipt: column I of its service rows, else the first plain non-zero number."""
    vals = F.transform(
        "cells",
        lambda c: F.when(c.getField("num").isNotNull(), c.getField("num"))
        .when(c.getField("text").isNotNull() & ~c.getField("text").rlike(r"[\p{L}%]"), parse_amount(c.getField("text")))
        .otherwise(F.lit(0.0)),
    )
    fallback = F.coalesce(F.get(F.filter(vals, lambda v: v != 0), 0), F.lit(0.0))
    i_val = value(8)
    per_row = F.when(F.coalesce(i_val, F.lit(0.0)) != 0, i_val).otherwise(fallback)
    sc = classes.where(F.col("kind") == "service").groupBy(*RECEIPT).agg(F.sum(per_row).alias("service_charge"))
    return meet(headers.select(*RECEIPT, "receipt_no"), sc, RECEIPT, "left").select(
        *RECEIPT, "receipt_no", F.coalesce("service_charge", F.lit(0.0)).alias("service_charge")
    )


FINAL_LINE_COLUMNS = [
    "file", "row_no", "receipt_row", "receipt_no", "store_name", "line_kind", "item_code", "item_name", "qty",
    "sub_total", "item_sub_total", "disc_amt", "pro_disc_amt", "svc_amt", "tax_amt", "category_code",
    "sales_category", "take_away_item",
]


def prorate_service(prorated: DataFrame, charges: DataFrame) -> DataFrame:
    """Share each receipt's service charge over its dine-in items by discounted amount, added to
    their amounts; with no dine-in item the charge is lost."""
    w = Window.partitionBy(*RECEIPT)
    dine = (F.col("line_kind") == "item") & (F.col("take_away_item") == "N")
    base = F.sum(F.when(dine, F.col("item_sub_total")).otherwise(0.0)).over(w)
    j = meet(prorated, charges.select(*RECEIPT, "service_charge"), RECEIPT, "left")
    svc = F.when(dine & (base > 0), F.coalesce("service_charge", F.lit(0.0)) * F.col("item_sub_total") / base).otherwise(F.lit(0.0))
    j = j.withColumn("svc_amt", svc)
    return j.select(
        *[
            (F.col(c) + F.col("svc_amt")).alias(c) if c in ("sub_total", "item_sub_total") else F.col(c)
            for c in FINAL_LINE_COLUMNS
        ]
    )


def tender_rows(classes: DataFrame) -> DataFrame:
    """Tender name (column C before ':') and amount (first number from C rightwards) of tender rows."""
    rest = F.slice("cells", 3, F.greatest(F.size("cells") - 2, F.lit(1)))
    nums = F.transform(rest, lambda c: F.coalesce(c.getField("num"), first_number_in(c.getField("text"))))
    amount = F.coalesce(F.get(F.filter(nums, lambda v: v.isNotNull()), 0), F.lit(0.0))
    return classes.where(F.col("kind") == "tender").select(
        *RECEIPT, "row_no", "receipt_no",
        utrim(F.substring_index(text(2), ":", 1)).alias("payment_name"),
        amount.alias("tender_amt"),
    )


def receipt_summary(classes: DataFrame, headers: DataFrame) -> DataFrame:
    """Per receipt: last tender, total and tax, flags and validity (before dropping any)."""
    last_tender = tender_rows(classes).groupBy(*RECEIPT).agg(
        F.max_by(F.struct("payment_name", "tender_amt"), "row_no").alias("lt"), F.max("row_no").alias("last_tender_row")
    )
    kind = F.col("kind")
    total_row = F.when(kind == "total", F.col("row_no"))
    flags = classes.groupBy(*RECEIPT).agg(
        F.max_by(value(7), total_row).alias("last_total"),
        F.max_by(value(8), total_row).alias("last_tax"),
        F.max(F.when(kind.isin("tender", "total"), F.col("row_no"))).alias("last_tt_row"),
        F.max(total_row).alias("last_total_row"),
        F.bool_or("is_void").alias("is_void"),
        F.bool_or(kind == "wastage").alias("is_wastage"),
        F.bool_or("is_term").alias("is_term"),
        F.bool_or((kind == "item") & F.coalesce(F.upper(text(2)).contains("STAFF"), F.lit(False))).alias("has_staff"),
        F.bool_or(_is_line()).alias("has_lines"),
    )
    s = meet(meet(headers, flags, RECEIPT, "left"), last_tender, RECEIPT, "left")
    total_is_total = F.col("last_total_row").isNotNull() & (F.col("last_total_row") == F.col("last_tt_row"))
    total_is_tender = F.col("last_tender_row").isNotNull() & (F.col("last_tender_row") == F.col("last_tt_row"))
    total = F.when(total_is_total, F.col("last_total")).when(total_is_tender, F.col("lt.tender_amt")).otherwise(0.0)
    tax = F.when(total_is_total, F.col("last_tax")).otherwise(0.0)
    flag = lambda c: F.coalesce(F.col(c), F.lit(False))
    return s.select(
        *headers.columns,
        F.coalesce(F.col("lt.payment_name"), F.lit("UNKNOWN")).alias("payment_type"),
        F.coalesce(F.col("lt.tender_amt"), F.lit(0.0)).alias("payment_amount"),
        total.alias("total_amount"), tax.alias("tax_amount"),
        flag("is_void").alias("is_void"), flag("is_wastage").alias("is_wastage"),
        flag("is_term").alias("is_term"), flag("has_staff").alias("has_staff"),
        flag("has_lines").alias("has_lines"),
    ).withColumn(
        "is_valid",
        ~F.col("is_void") & ~F.col("is_term") & F.col("has_lines") & ~(F.col("has_staff") & (F.col("total_amount") == 0)),
    )


RECEIPT_COLUMNS = ["file", "receipt_row", "receipt_no", "store_code", "store_name", "date", "time", "terminal",
                   "cashier", "payment_type", "payment_amount", "total_amount", "tax_amount"]


def valid_receipts(summary: DataFrame) -> DataFrame:
    """Valid receipts as the receipts table: flags as 0/1, data_source 'journal'."""
    return summary.where("is_valid").select(
        *RECEIPT_COLUMNS,
        F.col("is_void").cast("int").alias("is_void"),
        F.col("is_wastage").cast("int").alias("is_wastage"),
        F.lit("journal").alias("data_source"),
    )


def wastage_log(summary: DataFrame) -> DataFrame:
    """Receipts marked as wastage, valid or not, with their totals."""
    return summary.where("is_wastage").select(*RECEIPT, "receipt_no", "store_name", "date", "total_amount")


def receipt_timestamp(date: Column, time: Column) -> Column:
    t = F.when(time == "", F.lit("00:00:00")).otherwise(time)
    return F.try_to_timestamp(F.concat_ws(" ", date.cast("string"), t), F.lit("yyyy-MM-dd H:mm:ss")).cast("timestamp_ntz")


def journal_payments(classes: DataFrame, summary: DataFrame) -> DataFrame:
    """Tender rows of valid receipts in the point-of-sale payment shape."""
    valid = summary.where("is_valid").select(*RECEIPT, "store_name", "date", "time")
    return meet(tender_rows(classes), valid, RECEIPT).select(
        "file", "row_no", "store_name", F.col("receipt_no").alias("sales_no"), "payment_name", "tender_amt",
        receipt_timestamp(F.col("date"), F.col("time")).alias("c_date"),
    )


def valid_lines(final_lines: DataFrame, summary: DataFrame) -> DataFrame:
    return meet(final_lines, summary.where("is_valid").select(*RECEIPT), RECEIPT, "left_semi")


def order_channel(lines: DataFrame, summary: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """First matching rule: sales category, service charge, takeaway flag, terminal, else UNKNOWN.

    Lines also get the columns ``also`` of their receipt.
    """
    j = meet(lines, summary.select(*RECEIPT, "terminal", *also), RECEIPT, "left")
    ch = F.when(F.col("sales_category").isin("DINE-IN", "TAKEAWAY", "DELIVERY"), F.col("sales_category")).when(
        F.col("svc_amt") > 0, "DINE-IN"
    ).when(F.col("take_away_item") == "Y", "TAKEAWAY")
    for term, channel in TERMINAL_CHANNELS.items():
        ch = ch.when(F.col("terminal") == term, channel)
    return j.withColumn("order_channel", ch.otherwise("UNKNOWN"))


def journal_as_sales(lines: DataFrame, summary: DataFrame) -> DataFrame:
    """Valid journal lines in the point-of-sale line shape, with order channel and net of
    inclusive tax; keeps file, receipt_row, store_code and date for per-receipt summaries."""
    j = order_channel(lines, summary, ("store_code", "date", "time"))
    inclusive = F.col("order_channel").isin("TAKEAWAY", "DELIVERY")
    return j.select(
        F.lit("JOURNAL").alias("source_database"),
        utrim("store_name").alias("store_name"),
        utrim("receipt_no").alias("sales_no"),
        receipt_timestamp(F.col("date"), F.col("time")).alias("c_date"),
        utrim("item_code").alias("item_no"),
        utrim("item_name").alias("item_name"),
        F.lit("").alias("disc_name"),
        "qty", "sub_total", "item_sub_total", "disc_amt", "pro_disc_amt", "svc_amt", "tax_amt", "take_away_item",
        "order_channel",
        F.when(inclusive, F.col("sub_total") / F.lit(1 + INCLUSIVE_TAX_RATE)).otherwise(F.col("sub_total")).alias("net_amount"),
        "file", "receipt_row", "store_code", "date", "category_code",
    )


SALES_UNION_COLUMNS = ["source_database", "store_name", "sales_no", "business_date", "item_no", "item_name", "category_code", "disc_name",
                       "take_away_item", "order_channel", "qty", "sub_total", "item_sub_total", "disc_amt", "pro_disc_amt", "svc_amt",
                       "tax_amt", "net_amount", "c_date", "order_datetime"]


def sales_union(kept: DataFrame, as_sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Point-of-sale lines (with category) and journal lines as one table; returns (lines, undated journal lines).

    Journal lines keep their own net amount. Point-of-sale lines have none, so theirs follows from
    the amounts and the tax rule of their source.
    """
    pos = kept.withColumns({"order_channel": F.lit(None).cast("string"), "net_amount": line_net(kept).cast("double")})
    journal = as_sales.withColumns({
        "business_date": F.to_date("c_date"), "order_datetime": F.lit(None).cast("timestamp_ntz"),
        "item_no": blank_to_null(F.col("item_no")), "disc_name": blank_to_null(F.col("disc_name")),
    })
    dated = journal.where(F.col("c_date").isNotNull())
    return pos.select(*SALES_UNION_COLUMNS).unionByName(dated.select(*SALES_UNION_COLUMNS)), journal.where(F.col("c_date").isNull())


def store_channel_summary(as_sales: DataFrame) -> DataFrame:
    """Per journal store: receipts and sales by order channel, service, net of tax, totals, span."""
    l = as_sales.where((F.col("sub_total") > 0) & (F.coalesce(F.col("item_name"), F.lit("")) != "Stock"))
    per = l.groupBy("store_code", *RECEIPT, "order_channel").agg(
        F.sum("sub_total").alias("sales"), F.sum("svc_amt").alias("svc"), F.sum("net_amount").alias("net"),
        F.sum("tax_amt").alias("tax"), F.max("date").alias("date"),
    )
    ch = F.col("order_channel")
    r2 = lambda c: F.round(c, 2).cast("double")
    aggs = [F.count_distinct("file", "receipt_row").alias("total_transactions")]
    for c in CHANNELS:
        key = c.lower().replace("-", "_")
        aggs.append(F.count(F.when(ch == c, 1)).alias(f"{key}_transactions"))
        aggs.append(r2(F.sum(F.when(ch == c, F.col("sales")).otherwise(0.0))).alias(f"{key}_sales"))
        if c == "DINE-IN":
            aggs.append(r2(F.sum(F.when(ch == c, F.col("svc")).otherwise(0.0))).alias("dine_in_service_charge"))
        if c in ("TAKEAWAY", "DELIVERY"):
            aggs.append(r2(F.sum(F.when(ch == c, F.col("net")).otherwise(0.0))).alias(f"{key}_net_sales"))
    aggs += [
        r2(F.sum("sales")).alias("total_sales"), r2(F.sum("net")).alias("total_net_sales"), r2(F.sum("tax")).alias("total_tax"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.array_join(F.array_sort(F.collect_set("order_channel")), ", ").alias("order_types_found"),
    ]
    cols = ["store_code", "total_transactions", "dine_in_transactions", "dine_in_sales", "dine_in_service_charge",
            "takeaway_transactions", "takeaway_sales", "takeaway_net_sales", "delivery_transactions", "delivery_sales",
            "delivery_net_sales", "unknown_transactions", "unknown_sales", "total_sales", "total_net_sales",
            "total_tax", "first_date", "last_date", "order_types_found"]
    return per.groupBy("store_code").agg(*aggs).select(*cols)


def journal_profile(receipts: DataFrame) -> DataFrame:
    """Load check over valid receipts: overall, per tender and per store."""
    g = receipts.groupingSets([[], ["payment_type"], ["store_code"]], "payment_type", "store_code").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("receipts"),
        F.round(F.sum(F.col("total_amount").cast("decimal(28,6)")), 2).cast("double").alias("total_amount"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("store_code").alias("stores"),
    )
    level = F.when(F.col("gid") == 3, "all").when(F.col("gid") == 1, "tender").otherwise("store")
    key = F.when(F.col("gid") == 1, F.col("payment_type")).when(F.col("gid") == 2, F.col("store_code"))
    return g.select(level.alias("level"), key.alias("key"), "receipts", "total_amount", "first_date", "last_date", "stores")


class JournalParse:
    """All stages of one journal parse, built lazily from the raw tables.

    With ``stage_dir`` the classified rows, receipt headers and receipt summaries, which later
    stages read several times, are written there once, so the journal is segmented only once.
    """

    def __init__(self, rows: DataFrame, stock: DataFrame, outlets: DataFrame, stage_dir: str | None = None):
        tasks = task_count(rows)
        self.rows = rows
        self.segments = segment_receipts(rows)
        self.classes = classify_rows(self.segments)
        if stage_dir:
            from tillroll.sources.sinks import materialize

            self.classes = materialize(self.classes, f"{stage_dir}/classes")
            self.segments = self.classes.select(*self.segments.columns)
            first_two = self.segments.where("row_no <= receipt_row + 1")
            self.headers = materialize(receipt_headers(first_two, first_two, outlets, tasks), f"{stage_dir}/headers")
            self.summary = materialize(receipt_summary(self.classes, self.headers), f"{stage_dir}/summary")
        else:
            self.headers = receipt_headers(rows, self.segments, outlets, tasks)
            self.summary = receipt_summary(self.classes, self.headers)
        self.stock = stock_master_clean(stock)
        self.lines = journal_lines(self.classes, self.headers, self.stock, tasks)
        self.prorated = prorate_discounts(self.lines)
        self.charges = service_charges(self.classes, self.headers)
        self.final_lines = prorate_service(self.prorated, self.charges)
        self.receipts = valid_receipts(self.summary)
        self.valid_lines = valid_lines(self.final_lines, self.summary)
        self.payments = journal_payments(self.classes, self.summary)
        self.wastage = wastage_log(self.summary)


def till_overlap(union: DataFrame) -> DataFrame:
    """Per store and day of the sales union: what tills and journal each hold, and how much may count twice."""
    journal = F.col("source_database") == "JOURNAL"

    def of(name: str, system: F.Column) -> list[F.Column]:
        return [F.count_distinct(F.when(system, F.col("sales_no"))).alias(f"{name}_receipts"),
                rnd(F.coalesce(F.sum(F.when(system, dec("net_amount"))), dec(F.lit(0)))).alias(f"{name}_net"), F.bool_or(system).alias(f"_{name}")]

    days = union.groupBy("store_name", "business_date").agg(*of("till", ~journal), *of("journal", journal))
    found = F.when(F.col("_till") & F.col("_journal"), "both").when(F.col("_till"), "till").otherwise("journal")
    less = F.greatest(F.least("till_net", "journal_net"), F.lit(0.0))
    return days.select("store_name", "business_date", "till_receipts", "till_net", "journal_receipts", "journal_net",
                       found.alias("found_in"), F.when(found == "both", less).otherwise(0.0).alias("counted_twice"))
