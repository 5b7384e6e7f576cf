"""Sales lines: conforming, cancellations, categories, tenders, filters and listings.

The receipt key RK = (store_name, sales_no, business_date) is the main shuffle
key. Clean lines are hash-partitioned on RK once, while removing repeated rows,
so the cancellation anti join and every per-receipt aggregate downstream reuse
that partitioning instead of shuffling again. RK is fine-grained, so a store
holding a large share of the sales does not make a hot partition.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import iso_week_label, month_label, week_range_label, day_label
from tillroll.functions.calendar import PERIOD_LABEL
from tillroll.functions.money import dec, dsum, rnd
from tillroll.functions.rules import WASTAGE_TENDER, brand_of, canonical_payment, line_tax
from tillroll.functions.text import blank_to_null, upper_trim, utrim, utrim_column

RK = ["store_name", "sales_no", "business_date"]
MEASURES = ["qty", "sub_total", "item_sub_total", "disc_amt", "pro_disc_amt", "svc_amt", "tax_amt"]
LINE_COLUMNS = [
    "source_database", "store_name", "sales_no", "business_date", "item_no", "item_name", "disc_name",
    "take_away_item", *MEASURES, "c_date", "order_datetime",
]


def conform_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean point-of-sale lines once; returns (clean lines, quarantined rows).

    Text is trimmed of Unicode white space, blank ``item_no``/``disc_name`` become NULL,
    ``take_away_item`` is 'Y'/'N', NULL measures are 0 and a NULL ``item_sub_total``
    falls back to ``sub_total``. Rows without ``c_date`` go to the quarantine output.
    Rows equal in every column after conforming are kept once; edited re-sends differ
    in some value and stay separate.
    """
    ta = F.upper(utrim_column("take_away_item"))
    conformed = raw.select(
        utrim_column("source_database").alias("source_database"),
        utrim_column("store_name").alias("store_name"),
        utrim_column("sales_no").alias("sales_no"),
        F.to_date("c_date").alias("business_date"),
        blank_to_null(utrim_column("item_no")).alias("item_no"),
        utrim_column("item_name").alias("item_name"),
        blank_to_null(utrim_column("disc_name")).alias("disc_name"),
        F.when(ta.isNull() | (ta == ""), F.lit("N")).otherwise(ta).alias("take_away_item"),
        F.coalesce("qty", F.lit(0.0)).alias("qty"),
        F.coalesce("sub_total", F.lit(0.0)).alias("sub_total"),
        F.coalesce("item_sub_total", "sub_total", F.lit(0.0)).alias("item_sub_total"),
        *[F.coalesce(m, F.lit(0.0)).alias(m) for m in ["disc_amt", "pro_disc_amt", "svc_amt", "tax_amt"]],
        F.col("c_date"),
        F.col("order_datetime"),
    )
    rejects = raw.where(F.col("c_date").isNull())
    clean = conformed.where(F.col("c_date").isNotNull()).repartition(*RK).dropDuplicates()
    return clean, rejects


def cancel_keys(cancels: DataFrame, with_item: bool = False) -> DataFrame:
    """Distinct receipt keys (optionally with item) of cancellations; undated ones match nothing."""
    cols = [
        utrim("store_name").alias("store_name"),
        utrim("sales_no").alias("sales_no"),
        F.to_date("c_date").alias("business_date"),
    ]
    if with_item:
        cols.append(utrim("item_name").alias("item_name"))
    return cancels.where(F.col("c_date").isNotNull()).select(*cols).distinct()


def drop_cancelled_receipts(clean: DataFrame, cancels: DataFrame) -> DataFrame:
    """Kept lines: one cancelled item removes its whole receipt."""
    return clean.join(cancel_keys(cancels), RK, "left_anti").select(*LINE_COLUMNS)


def drop_cancelled_items(clean: DataFrame, cancels: DataFrame) -> DataFrame:
    """Alternative policy: remove only the lines of the cancelled items."""
    return clean.join(cancel_keys(cancels, with_item=True), [*RK, "item_name"], "left_anti").select(*LINE_COLUMNS)


def clean_payments(raw: DataFrame) -> DataFrame:
    """Payments trimmed, NULL amounts 0, dated, repeated rows once, with canonical type.

    Partitioned on RK like the clean lines, so joins to receipts and per-receipt windows
    over payments need no further shuffle.
    """
    return (
        raw.where(F.col("c_date").isNotNull())
        .select(
            utrim_column("source_database").alias("source_database"),
            utrim_column("store_name").alias("store_name"),
            utrim_column("sales_no").alias("sales_no"),
            F.to_date("c_date").alias("business_date"),
            utrim_column("payment_name").alias("payment_name"),
            F.coalesce("tender_amt", F.lit(0.0)).alias("tender_amt"),
            F.col("c_date"),
        )
        .withColumn("payment_type", canonical_payment("payment_name"))
        .repartition(*RK)
        .dropDuplicates()
    )


def canonical_payments(raw: DataFrame) -> DataFrame:
    """Each distinct raw tender name with its canonical type and row count."""
    return (
        raw.groupBy(F.col("payment_name").alias("raw_name"))
        .agg(F.count(F.lit(1)).alias("payment_rows"))
        .select("raw_name", canonical_payment("raw_name").alias("canonical"), "payment_rows")
    )


def brand_of_store(raw_lines: DataFrame) -> DataFrame:
    """Brand of each (source system, store) with its raw line count."""
    return (
        raw_lines.groupBy("source_database", utrim("store_name").alias("store_name"))
        .agg(F.count(F.lit(1)).alias("raw_lines"))
        .select("source_database", "store_name", brand_of("source_database").alias("brand"), "raw_lines")
    )


def item_categories(items: DataFrame) -> DataFrame:
    """Greatest non-NULL category per trimmed item name (one row per name)."""
    return (
        items.where(F.col("category_code").isNotNull())
        .groupBy(utrim("item_name").alias("item_name"))
        .agg(F.max("category_code").alias("category_code"))
    )


def with_category(lines: DataFrame, items: DataFrame) -> DataFrame:
    """Lines plus ``category_code`` from the item master ('' when unknown).

    The item master is a fixed-size dimension aggregated to one row per name, so it is
    broadcast and the line side never shuffles for this join.
    """
    cats = F.broadcast(item_categories(items))
    return lines.join(cats, "item_name", "left").select(
        *lines.columns, F.coalesce("category_code", F.lit("")).alias("category_code")
    )


def latest_category(items: DataFrame) -> DataFrame:
    """Newest category per item: latest ``m_date``, undated rows last, smallest code on ties."""
    ranked = items.where(F.col("category_code").isNotNull()).select(
        utrim("item_name").alias("item_name"), "category_code", "m_date"
    )
    best = ranked.groupBy("item_name").agg(
        F.min_by(
            F.struct("category_code", "m_date"),
            F.struct(F.col("m_date").isNull(), F.unix_micros(F.col("m_date").cast("timestamp")) * -1, "category_code"),
        ).alias("b")
    )
    return best.select("item_name", "b.category_code", "b.m_date")


def payment_methods(payments: DataFrame) -> DataFrame:
    """Per RK: distinct canonical payment types, sorted, joined by ', '."""
    return payments.groupBy(*RK).agg(
        F.array_join(F.array_sort(F.collect_set("payment_type")), ", ").alias("payment_methods")
    )


def lines_with_payment_methods(kept: DataFrame, payments: DataFrame) -> DataFrame:
    per = kept.groupBy(*RK).agg(F.count(F.lit(1)).alias("lines"))
    return per.join(payment_methods(payments), RK, "left").select(
        *RK, F.coalesce("payment_methods", F.lit("")).alias("payment_methods"), "lines"
    )


def wastage_receipts(payments: DataFrame) -> DataFrame:
    return payments.where(F.col("payment_type") == WASTAGE_TENDER).select(*RK).distinct()


def wastage_lines(kept: DataFrame, payments: DataFrame) -> DataFrame:
    """Every item of a receipt settled with a WASTAGE tender counts as written off."""
    return (
        kept.join(wastage_receipts(payments), RK, "left_semi")
        .groupBy(*RK, "item_name")
        .agg(F.sum("qty").alias("wastage_qty"), F.count(F.lit(1)).alias("lines"))
    )


def paid_with(kept: DataFrame, raw_payments: DataFrame, tenders: list[str]) -> tuple[DataFrame, DataFrame]:
    """Lines of receipts paid with any listed canonical tender, and those receipts' payments.

    Receipts match on the whole RK, never on the sales number alone.
    """
    wanted = [t.strip().upper() for t in tenders]
    keys = (
        raw_payments.where(F.col("c_date").isNotNull())
        .where(canonical_payment("payment_name").isin(wanted))
        .select(utrim("store_name").alias("store_name"), utrim("sales_no").alias("sales_no"),
                F.to_date("c_date").alias("business_date"))
        .distinct()
    )
    lines = kept.join(keys, RK, "left_semi").select(*kept.columns)
    pays = clean_payments(raw_payments).join(lines.select(*RK).distinct(), RK, "left_semi")
    return lines, pays


def line_net(df: DataFrame) -> "F.Column":
    """Line net: sub_total - disc_amt - pro_disc_amt - tax + svc_amt, tax by source rule (decimal)."""
    tax = line_tax(F.col("source_database"), F.col("take_away_item"), dec("tax_amt"))
    return dec("sub_total") - dec("disc_amt") - dec("pro_disc_amt") - tax + dec("svc_amt")


@dataclass(frozen=True)
class SalesFilter:
    """One report filter. Empty tuples mean no restriction; all conditions are ANDed.

    Text compares trimmed and upper-cased; weekdays count Monday = 0; months are
    'YYYY-MM' and weeks ISO 'YYYY-Www'. Reversed date bounds are swapped.
    """

    date_from: dt.date | None = None
    date_to: dt.date | None = None
    sources: tuple[str, ...] = ()
    outlets: tuple[str, ...] = ()
    months: tuple[str, ...] = ()
    weeks: tuple[str, ...] = ()
    weekdays: tuple[int, ...] = ()
    products: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    discounts: tuple[str, ...] = ()
    payments: tuple[str, ...] = ()

    def bounds(self):
        lo, hi = self.date_from, self.date_to
        if lo and hi and lo > hi:
            lo, hi = hi, lo
        return lo, hi


def _upper_list(xs) -> list[str]:
    return [x.strip().upper() for x in xs]


def filter_conditions(spec: SalesFilter) -> dict[str, "F.Column"]:
    """Named predicates of a filter over lines that carry ``category_code`` and ``pay_types``.

    The 'date' condition always applies; facet listing drops one named condition at a time.
    """
    lo, hi = spec.bounds()
    date = F.lit(True)
    if lo:
        date = date & (F.col("business_date") >= F.lit(lo))
    if hi:
        date = date & (F.col("business_date") <= F.lit(hi))
    conds = {"date": date}

    def isin(name, expr, values):
        conds[name] = expr.isin(values) if values else F.lit(True)

    isin("source", upper_trim("source_database"), _upper_list(spec.sources))
    isin("outlet", upper_trim("store_name"), _upper_list(spec.outlets))
    isin("month", month_label("business_date"), [m.strip() for m in spec.months])
    isin("week", iso_week_label("business_date"), [w.strip().upper() for w in spec.weeks])
    isin("weekday", F.weekday("business_date"), list(spec.weekdays))
    isin("product", upper_trim("item_name"), _upper_list(spec.products))
    isin("category", upper_trim("category_code"), _upper_list(spec.categories))
    isin("discount", upper_trim("disc_name"), _upper_list(spec.discounts))
    pays = _upper_list(spec.payments)
    conds["payment"] = (
        F.arrays_overlap(F.col("pay_types"), F.array(*[F.lit(p) for p in pays])) if pays else F.lit(True)
    )
    return {k: F.coalesce(v, F.lit(False)) for k, v in conds.items()}


def filter_sales(kept: DataFrame, payments: DataFrame, spec: SalesFilter, items: DataFrame | None = None) -> DataFrame:
    """Kept lines passing the filter; columns unchanged.

    The payment condition is a semi join on RK with receipts holding a listed tender;
    the category condition uses the item master only when categories are listed.
    """
    lines = kept
    if spec.categories:
        if items is None:
            raise ValueError("a category filter needs the item master")
        lines = with_category(lines, items)
    else:
        lines = lines.withColumn("category_code", F.lit(""))
    conds = filter_conditions(spec)
    keep = F.lit(True)
    for name, c in conds.items():
        if name != "payment":
            keep = keep & c
    out = lines.where(keep)
    if spec.payments:
        paid = payments.where(F.col("payment_type").isin(_upper_list(spec.payments))).select(*RK).distinct()
        out = out.join(paid, RK, "left_semi")
    return out.select(*kept.columns)


def filter_payments(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Payments of the receipts that still have lines (the same filter, applied by RK)."""
    return payments.join(lines.select(*RK).distinct(), RK, "left_semi")


def _facets() -> dict[str, "F.Column"]:
    return {
        "outlet": F.col("store_name"),
        "month": month_label("business_date"),
        "week": iso_week_label("business_date"),
        "product": F.col("item_name"),
        "category": F.col("category_code"),
        "discount": F.col("disc_name"),
    }


def facet_options(kept: DataFrame, payments: DataFrame, items: DataFrame, spec: SalesFilter) -> DataFrame:
    """Filter-panel choices: distinct non-empty values of each facet under all filters but its own.

    One pass over the lines: each line emits (facet, value) pairs for the facets whose
    other conditions it passes, then a distinct. The date range always applies.
    """
    types = payments.groupBy(*RK).agg(F.collect_set("payment_type").alias("pay_types"))
    lines = with_category(kept, items).join(types, RK, "left").withColumn(
        "pay_types", F.coalesce("pay_types", F.array().cast("array<string>"))
    )
    conds = filter_conditions(spec)
    own = {"outlet": "outlet", "month": "month", "week": "week", "product": "product",
           "category": "category", "discount": "discount", "payment": "payment"}

    def others(facet):
        c = conds["date"]
        for name, cond in conds.items():
            if name not in ("date", own[facet]):
                c = c & cond
        return c

    pairs = []
    for facet, value in _facets().items():
        pairs.append(F.when(others(facet), F.array(F.struct(F.lit(facet).alias("facet"), value.alias("value")))))
    pay_pairs = F.when(
        others("payment"),
        F.transform("pay_types", lambda t: F.struct(F.lit("payment").alias("facet"), t.alias("value"))),
    )
    all_pairs = F.flatten(F.array(*[F.coalesce(p, F.array().cast("array<struct<facet:string,value:string>>"))
                                    for p in [*pairs, pay_pairs]]))
    return (
        lines.where(conds["date"])
        .select(F.explode(all_pairs).alias("p"))
        .select("p.facet", "p.value")
        .where(F.col("value").isNotNull() & (F.col("value") != ""))
        .distinct()
    )


def detail_report(kept: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """Eleven-column line listing; money and quantity rounded half-up to one decimal."""
    lines = with_category(kept, items).join(payment_methods(payments), RK, "left")
    return lines.select(
        F.col("business_date").alias("date"),
        F.col("store_name").alias("outlet"),
        F.col("sales_no").alias("bill"),
        F.coalesce("payment_methods", F.lit("")).alias("payment"),
        "item_name",
        F.col("category_code").alias("category"),
        rnd(dec("qty"), 1).alias("qty"),
        rnd(dec("sub_total"), 1).alias("sales"),
        F.col("disc_name").alias("discount_name"),
        rnd(dec("disc_amt") + dec("pro_disc_amt"), 1).alias("discount_sales"),
        rnd(line_net(lines), 1).alias("nett_sales"),
    )


def display_text(df: DataFrame, columns: list[str] | None = None) -> Column:
    """All columns as displayed, in lower case, joined by spaces."""
    return F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns or df.columns]))


def search_rows(df: DataFrame, text: str, columns: list[str] | None = None, mode: str = "tokens") -> DataFrame:
    """Rows whose lower-cased, space-joined display text holds the search text.

    mode 'tokens': every white-space separated token; 'phrase': the whole text;
    'loose': every token, with punctuation ignored on both sides.
    """
    hay = display_text(df, columns)
    query = (text or "").lower()
    if mode == "phrase":
        return df.where(hay.contains(query.strip())) if query.strip() else df
    if mode == "loose":
        import re as _re

        hay = F.regexp_replace(hay, r"[^\p{L}\p{N}\s]", "")
        query = _re.sub(r"[^\w\s]", "", query)
    tokens = [t for t in query.split() if t]
    if not tokens:
        return df
    cond = F.lit(True)
    for t in tokens:
        cond = cond & hay.contains(t)
    return df.where(cond)


EXCLUDED_RECEIPT_PATTERN = r"(?i)(\bWASTAGE\b|\bSTAFF MEAL\b)"


def report_totals(detail: DataFrame) -> DataFrame:
    """Footer of the detail report: row count, sums and receipts without wastage or staff meals."""
    counted = F.when(
        ~F.coalesce(F.col("payment"), F.lit("")).rlike(EXCLUDED_RECEIPT_PATTERN),
        F.struct("date", "outlet", "bill"),
    )
    return detail.agg(
        F.count(F.lit(1)).alias("rows"),
        rnd(dsum("qty"), 1).alias("qty"),
        rnd(dsum("sales"), 1).alias("sales"),
        rnd(dsum("discount_sales"), 1).alias("discount_sales"),
        rnd(dsum("nett_sales"), 1).alias("nett_sales"),
        F.count_distinct(counted).alias("receipts"),
    )


def sales_calendar(kept: DataFrame) -> DataFrame:
    """Period labels for every business date with sales."""
    d = F.col("business_date")
    return kept.select("business_date").distinct().select(
        "business_date",
        day_label(d).alias("day_label"),
        iso_week_label(d).alias("week_label"),
        month_label(d).alias("month_label"),
        week_range_label(d).alias("week_range_label"),
        F.weekday(d).cast("int").alias("weekday"),
        F.lit(PERIOD_LABEL).alias("period_label"),
    )


def active_stores(kept: DataFrame) -> DataFrame:
    """Distinct stores per brand with sales, plus an 'ALL' row over every brand."""
    pairs = kept.select(brand_of("source_database").alias("brand"), "store_name").distinct()
    return (
        pairs.rollup("brand")
        .agg(F.count_distinct("store_name").alias("active_stores"), F.grouping("brand").alias("g"))
        .select(F.when(F.col("g") == 1, F.lit("ALL")).otherwise(F.col("brand")).alias("brand"), "active_stores")
    )


def edited_resends(kept: DataFrame) -> DataFrame:
    """Lines that a till sent again with other figures, and by how much they may overstate sales.

    Lines equal in everything but their measures are versions of one line. Those without an order time are left
    out, as they can't be told apart.
    """
    line = [c for c in LINE_COLUMNS if c not in MEASURES]
    return kept.where(F.col("order_datetime").isNotNull()).groupBy(*line).agg(
        F.count("*").alias("versions"), F.min("sub_total").alias("lowest"), F.max("sub_total").alias("highest"),
        rnd(dsum("sub_total") - dec(F.max("sub_total"))).alias("overstated")).where("versions > 1")


def items_bought_together(kept: DataFrame) -> DataFrame:
    """Each pair of items that share a receipt, with its receipts and how much more often it occurs than by chance (lift)."""
    baskets = kept.where(F.col("item_name") != "").groupBy(*RK).agg(F.array_sort(F.collect_set("item_name")).alias("items"))
    one = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    later = F.transform("items", lambda a, i: F.transform(F.slice("items", i + 2, F.size("items")), lambda b: F.struct(a.alias("item_a"), b.alias("item_b"))))
    pairs = baskets.select(F.inline(F.flatten(later))).groupBy("item_a", "item_b").agg(F.count("*").alias("receipts"))
    receipts = baskets.count()
    out = pairs.join(one.select(F.col("item").alias("item_a"), F.col("n").alias("receipts_a")), "item_a").join(
        one.select(F.col("item").alias("item_b"), F.col("n").alias("receipts_b")), "item_b")
    lift = F.col("receipts") * F.lit(float(receipts)) / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return out.select("item_a", "item_b", "receipts", "receipts_a", "receipts_b", lift.alias("lift"))
