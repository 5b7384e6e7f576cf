"""Analyst reports: payment, discount, product and promotion, at four grains.

Daily reports are built once from receipt-level facts, and coarser grains roll
the rounded daily rows up (sums of amounts, unweighted means of ratios). Brand
rows are a second aggregation of the outlet rows, not a plain ROLLUP, because
their receipt counts come from the receipt totals rather than the tender rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import iso_week_label, period_label
from tillroll.functions.money import dec, dsum, format_measure, ratio, rnd
from tillroll.functions.rules import brand_of, discount_qty
from tillroll.functions.text import utrim
from tillroll.operators.sales import RK, wastage_receipts
from tillroll.session import checkpoint_root

PAYMENT_COLUMNS = ["period", "outlet", "payment_type", "payment_sales", "receipts", "bill_sales",
                   "sales_ratio", "tc_ratio", "level"]
DISCOUNT_COLUMNS = ["period", "outlet", "discount_name", "discount_sales", "quantity", "transactions",
                    "bill_sales", "discount_ratio", "qty_ratio", "tc_ratio", "level"]
TOTAL = "TOTAL"


def _brand_label(brand: F.Column) -> F.Column:
    return F.concat(brand, F.lit(" All"))


def payment_daily(alloc: DataFrame, totals: DataFrame) -> DataFrame:
    """Daily payment report with outlet TOTAL rows and '<brand> All' rows.

    ``alloc`` is the unrounded tender allocation (RK, payment_type, allocated), ``totals``
    the receipt totals. Keeps ``business_date`` for rolling up to coarser grains.
    """
    day, store = "business_date", "store_name"
    t = totals.select(*RK, "source_database", "net_total")
    tender = (
        alloc.join(t, RK, "inner")
        .groupBy(day, store, "payment_type")
        .agg(
            F.sum("allocated").alias("ps"),
            F.count(F.lit(1)).alias("receipts"),
            F.sum("net_total").alias("bill"),
        )
    )
    od_alloc = alloc.groupBy(day, store).agg(F.sum("allocated").alias("od_ps"))
    od_rec = t.groupBy(day, store).agg(
        F.count(F.lit(1)).alias("od_receipts"),
        F.sum("net_total").alias("od_bill"),
        brand_of(F.max("source_database")).alias("brand"),
    )
    outlet_day = od_rec.join(od_alloc, [day, store], "left").withColumn("od_ps", F.coalesce("od_ps", F.lit(0.0)))

    tender_rows = tender.join(outlet_day, [day, store], "inner").select(
        day, F.col(store).alias("outlet"), "payment_type", "brand", "ps", "receipts", "bill",
        ratio(F.col("ps"), F.col("od_ps")).alias("sales_ratio"),
        ratio(F.col("receipts"), F.col("od_receipts")).alias("tc_ratio"),
        F.lit("tender").alias("level"),
    )
    outlet_rows = outlet_day.select(
        day, F.col(store).alias("outlet"), F.lit(TOTAL).alias("payment_type"), "brand",
        F.col("od_ps").alias("ps"), F.col("od_receipts").alias("receipts"), F.col("od_bill").alias("bill"),
        F.lit(100.0).alias("sales_ratio"), F.lit(100.0).alias("tc_ratio"), F.lit("outlet_total").alias("level"),
    )
    brand_tender = tender_rows.groupBy(day, "brand", "payment_type").agg(
        F.sum("ps").alias("ps"), F.sum("receipts").alias("receipts"), F.sum("bill").alias("bill")
    )
    brand_total = (
        brand_tender.groupBy(day, "brand").agg(F.sum("ps").alias("b_ps"), F.sum("bill").alias("b_bill"))
        .join(outlet_day.groupBy(day, "brand").agg(F.sum("od_receipts").alias("b_receipts")), [day, "brand"], "full")
        .select(day, "brand", F.coalesce("b_ps", F.lit(0.0)).alias("b_ps"),
                F.coalesce("b_bill", dec(F.lit(0))).alias("b_bill"),
                F.coalesce("b_receipts", F.lit(0)).alias("b_receipts"))
    )
    brand_rows = brand_tender.join(brand_total, [day, "brand"], "inner").select(
        day, _brand_label(F.col("brand")).alias("outlet"), "payment_type", "brand", "ps", "receipts", "bill",
        ratio(F.col("ps"), F.col("b_ps")).alias("sales_ratio"),
        ratio(F.col("receipts"), F.col("b_receipts")).alias("tc_ratio"),
        F.lit("brand").alias("level"),
    )
    brand_total_rows = brand_total.select(
        day, _brand_label(F.col("brand")).alias("outlet"), F.lit(TOTAL).alias("payment_type"), "brand",
        F.col("b_ps").alias("ps"), F.col("b_receipts").alias("receipts"), F.col("b_bill").alias("bill"),
        ratio(F.col("b_ps"), F.col("b_ps")).alias("sales_ratio"),
        ratio(F.col("b_receipts"), F.col("b_receipts")).alias("tc_ratio"),
        F.lit("brand").alias("level"),
    )
    rows = tender_rows.unionByName(outlet_rows).unionByName(brand_rows).unionByName(brand_total_rows)
    return rows.select(
        day,
        F.date_format(day, "yyyy-MM-dd").alias("period"),
        "outlet", "payment_type",
        rnd(F.col("ps"), 1).alias("payment_sales"),
        F.col("receipts").cast("long").alias("receipts"),
        rnd(F.col("bill"), 1).alias("bill_sales"),
        rnd(F.col("sales_ratio"), 2).alias("sales_ratio"),
        rnd(F.col("tc_ratio"), 2).alias("tc_ratio"),
        "level",
    )


def roll_up(daily: DataFrame, grain: str, keys: list[str], sums: list[str], counts: list[str], means: list[str]) -> DataFrame:
    """Roll rounded daily rows up to a grain: sums of amounts and counts, means of ratios.

    At the 'period' grain there is no period column. Amounts keep 1 decimal, ratios 2.
    Ratios are averaged as decimals, so that exact halves round up.
    """
    group = list(keys) + ["level"]
    if grain != "period":
        group = [period_label(F.col("business_date"), grain).alias("period")] + group
    out = daily.groupBy(*group).agg(
        *[rnd(dsum(c), 1).alias(c) for c in sums],
        *[F.sum(c).cast("long").alias(c) for c in counts],
        *[rnd(F.avg(F.col(c).cast("decimal(24,10)")), 2).alias(c) for c in means],
    )
    return out


def payment_report(daily: DataFrame, grain: str) -> DataFrame:
    """Payment report at 'daily', 'weekly', 'monthly' or 'period' grain from the daily report."""
    if grain == "daily":
        return daily.select(*PAYMENT_COLUMNS)
    out = roll_up(daily, grain, ["outlet", "payment_type"], ["payment_sales", "bill_sales"], ["receipts"],
                  ["sales_ratio", "tc_ratio"])
    cols = PAYMENT_COLUMNS if grain != "period" else PAYMENT_COLUMNS[1:]
    return out.select(*cols)


def discount_sums(kept: DataFrame, totals: DataFrame, brands: DataFrame | None = None) -> DataFrame:
    """Discounts per day, store and discount name, unrounded: the input of the discount reports.

    Only lines with ``disc_amt > 0``; bill sales adds the receipt net once per receipt and discount name.
    ``brands`` gives each store one brand; without it a row has the brand of the greatest source among
    its own lines.
    """
    day = "business_date"
    d = kept.where(F.col("disc_amt") > 0).withColumn("discount_name", F.coalesce("disc_name", F.lit("")))
    per_receipt = d.groupBy(*RK, "discount_name").agg(
        dsum("disc_amt").alias("ds"),
        F.sum(discount_qty(F.col("source_database"), F.col("qty"))).alias("q"),
        F.max("source_database").alias("src"),
    ).join(totals.select(*RK, "net_total"), RK, "left")
    outlet = per_receipt.groupBy(day, "store_name", "discount_name").agg(
        F.sum("ds").alias("ds"), F.sum("q").alias("q"), F.count(F.lit(1)).alias("tx"),
        F.sum(F.coalesce("net_total", dec(F.lit(0)))).alias("bill"),
        brand_of(F.max("src")).alias("brand"),
    )
    return outlet if brands is None else outlet.drop("brand").join(brands, "store_name")


def discount_daily(outlet: DataFrame) -> DataFrame:
    """Daily discount report out of its sums: outlet rows and '<brand> All' rows, with shares of the
    outlet-day (brand-day) sums over names. The sums are read twice, so they should be a written table."""
    day = "business_date"

    def with_ratios(df, part, outlet_col, level):
        w = Window.partitionBy(*part)
        return df.select(
            day, outlet_col.alias("outlet"), "discount_name", "brand", "ds", "q", "tx", "bill",
            ratio(F.col("ds"), F.sum("ds").over(w)).alias("discount_ratio"),
            ratio(F.col("q"), F.sum("q").over(w)).alias("qty_ratio"),
            ratio(F.col("tx"), F.sum("tx").over(w)).alias("tc_ratio"),
            F.lit(level).alias("level"),
        )

    outlet_rows = with_ratios(outlet, [day, "store_name"], F.col("store_name"), "outlet")
    brand = outlet.groupBy(day, "brand", "discount_name").agg(
        F.sum("ds").alias("ds"), F.sum("q").alias("q"), F.sum("tx").alias("tx"), F.sum("bill").alias("bill")
    )
    brand_rows = with_ratios(brand, [day, "brand"], _brand_label(F.col("brand")), "brand")
    rows = outlet_rows.unionByName(brand_rows)
    return rows.select(
        day, F.date_format(day, "yyyy-MM-dd").alias("period"), "outlet", "discount_name",
        rnd(F.col("ds"), 1).alias("discount_sales"),
        rnd(F.col("q").cast("decimal(28,6)"), 1).alias("quantity"),
        F.col("tx").cast("long").alias("transactions"),
        rnd(F.col("bill"), 1).alias("bill_sales"),
        rnd(F.col("discount_ratio"), 2).alias("discount_ratio"),
        rnd(F.col("qty_ratio"), 2).alias("qty_ratio"),
        rnd(F.col("tc_ratio"), 2).alias("tc_ratio"),
        "level",
    )


def discount_report(daily: DataFrame, grain: str) -> DataFrame:
    if grain == "daily":
        return daily.select(*DISCOUNT_COLUMNS)
    out = roll_up(daily, grain, ["outlet", "discount_name"], ["discount_sales", "quantity", "bill_sales"],
                  ["transactions"], ["discount_ratio", "qty_ratio", "tc_ratio"])
    cols = DISCOUNT_COLUMNS if grain != "period" else DISCOUNT_COLUMNS[1:]
    return out.select(*cols)


PRODUCT_COLUMNS = ["period", "outlet", "item_name", "category", "sales", "transactions", "quantity", "wastage",
                   "bill_sales", "sales_ratio", "tc_ratio", "qty_ratio", "wastage_ratio", "level"]


def store_brands(kept: DataFrame) -> DataFrame:
    """One brand per store: that of the greatest source among all its lines."""
    return kept.groupBy("store_name").agg(brand_of(F.max("source_database")).alias("brand"))


def product_outlet_rows(lines_cat: DataFrame, payments: DataFrame, totals: DataFrame,
                        grain: str = "monthly", brands: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Product report inputs at a grain: outlet rows (period, store, item, category) and
    outlet totals (period, store) with distinct receipts.

    Sales are gross ``sub_total``; bill sales adds the receipt net once per line; wastage is
    the quantity of receipts settled with a WASTAGE tender. ``brands`` gives each store one
    brand; without it a row has the brand of the greatest source among its own lines.
    """
    period = period_label(F.col("business_date"), grain).alias("period")
    w_rk = wastage_receipts(payments).withColumn("is_w", F.lit(True))
    lines = (
        lines_cat.join(w_rk, RK, "left")
        .join(totals.select(*RK, "net_total"), RK, "left")
        .select(period, *RK, "source_database", "item_name", F.col("category_code").alias("category"),
                "sub_total", "qty", F.coalesce("is_w", F.lit(False)).alias("is_w"),
                F.coalesce("net_total", dec(F.lit(0))).alias("net_total"))
    )
    per_receipt = lines.groupBy("period", *RK, "item_name", "category").agg(
        dsum("sub_total").alias("sales"),
        F.sum("qty").alias("qty"),
        F.sum(F.when(F.col("is_w"), F.col("qty")).otherwise(F.lit(0.0))).alias("wastage"),
        F.sum("net_total").alias("bill"),
        F.max("source_database").alias("src"),
    )
    outlet = per_receipt.groupBy("period", "store_name", "item_name", "category").agg(
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("tx"), F.sum("qty").alias("qty"),
        F.sum("wastage").alias("wastage"), F.sum("bill").alias("bill"), F.max("src").alias("src"),
    )
    outlet = with_brand(outlet, brands)
    outlet_receipts = lines.select("period", *RK).distinct().groupBy("period", "store_name").agg(
        F.count(F.lit(1)).alias("o_tx")
    )
    return outlet, outlet_receipts


def with_brand(outlet: DataFrame, brands: DataFrame | None = None) -> DataFrame:
    """The brand of each row's store, or, without ``brands``, of its greatest source."""
    return outlet.withColumn("brand", brand_of("src")) if brands is None else outlet.join(brands, "store_name")


def coarser_products(outlet: DataFrame, outlet_receipts: DataFrame, grain: str, brands: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Daily product report inputs added up to a coarser grain: a receipt lies in one day, so counts add up too."""
    label = period_label(F.to_date("period"), grain).alias("period")
    sums = [F.sum(c).alias(c) for c in ("sales", "tx", "qty", "wastage", "bill")]
    rows = outlet.groupBy(label, "store_name", "item_name", "category").agg(*sums, F.max("src").alias("src"))
    return with_brand(rows, brands), outlet_receipts.groupBy(label, "store_name").agg(F.sum("o_tx").alias("o_tx"))


def product_report_from(outlet: DataFrame, outlet_receipts: DataFrame, grain: str = "monthly",
                        bill_share: bool = False) -> DataFrame:
    """Product report from its outlet rows: four shares within the outlet (brand) rows of a
    period, and '<brand> All' rows summing the outlet rows. The wastage ratio is wastage /
    (outlet quantity + outlet wastage). ``bill_share`` adds ``bill_ratio``, the share of the summed
    bill sales. The rows are read several times, so they should be written tables."""
    outlet_tot = outlet.groupBy("period", "store_name").agg(
        F.sum("sales").alias("o_sales"), F.sum("qty").alias("o_qty"), F.sum("wastage").alias("o_w"),
        F.sum("bill").alias("o_bill"), F.max("brand").alias("brand"),
    ).join(outlet_receipts, ["period", "store_name"], "inner")

    def finish(df, outlet_col, level):
        return df.select(
            "period", outlet_col.alias("outlet"), "item_name", "category",
            rnd(F.col("sales"), 1).alias("sales"),
            F.col("tx").cast("long").alias("transactions"),
            rnd(F.col("qty").cast("decimal(28,6)"), 1).alias("quantity"),
            rnd(F.col("wastage").cast("decimal(28,6)"), 1).alias("wastage"),
            rnd(F.col("bill"), 1).alias("bill_sales"),
            rnd(ratio(F.col("sales"), F.col("o_sales")), 2).alias("sales_ratio"),
            rnd(ratio(F.col("tx"), F.col("o_tx")), 2).alias("tc_ratio"),
            rnd(ratio(F.col("qty"), F.col("o_qty")), 2).alias("qty_ratio"),
            rnd(ratio(F.col("wastage"), F.col("o_qty") + F.col("o_w")), 2).alias("wastage_ratio"),
            *([rnd(ratio(F.col("bill"), F.col("o_bill")), 2).alias("bill_ratio")] if bill_share else []),
            F.lit(level).alias("level"),
        )

    outlet_rows = finish(outlet.drop("brand").join(outlet_tot, ["period", "store_name"], "inner"),
                         F.col("store_name"), "outlet")
    brand = outlet.groupBy("period", "brand", "item_name", "category").agg(
        F.sum("sales").alias("sales"), F.sum("tx").alias("tx"), F.sum("qty").alias("qty"),
        F.sum("wastage").alias("wastage"), F.sum("bill").alias("bill"),
    )
    brand_tot = outlet_tot.groupBy("period", "brand").agg(
        F.sum("o_sales").alias("o_sales"), F.sum("o_qty").alias("o_qty"), F.sum("o_w").alias("o_w"),
        F.sum("o_tx").alias("o_tx"), F.sum("o_bill").alias("o_bill"),
    )
    brand_rows = finish(brand.join(brand_tot, ["period", "brand"], "inner"), _brand_label(F.col("brand")), "brand")
    out = outlet_rows.unionByName(brand_rows)
    return out if grain != "period" else out.drop("period")


def _upper_array(c: str) -> F.Column:
    return F.transform(F.coalesce(F.col(c), F.array().cast("array<string>")), lambda x: F.upper(utrim(x)))


#: The lists of a promotion, most selective first, and the line column that each restricts.
PROMOTION_LISTS = {"products": "item_name", "discounts": "disc_name", "categories": "category_code", "outlets": "store_name"}


def promotion_rules(promotions: DataFrame) -> DataFrame:
    """Promotions as rules: their conditions, upper-cased, and the list by which lines find them.

    That is the first list of PROMOTION_LISTS that isn't empty; ``index`` is NULL for promotions without any.
    """
    days = F.coalesce(F.col("weekdays"), F.array().cast("array<int>"))
    rules = promotions.dropDuplicates(["id"]).select(
        F.col("id").alias("promotion_id"), "date_from", "date_to", days.alias("weekdays"), "products", "discounts",
        *[F.array_distinct(_upper_array(c)).alias(f"p_{c}") for c in PROMOTION_LISTS])
    first = F.coalesce(*[F.when(F.size(f"p_{c}") > 0, F.lit(c)) for c in PROMOTION_LISTS])
    return rules.withColumn("index", first)


def promotion_lines(lines_cat: DataFrame, promotions: DataFrame, dated: bool = True) -> DataFrame:
    """Kept lines (with category) paired with every saved promotion they fall under.

    An index tells which promotions name a product, discount, category or outlet; each promotion is in it
    under its most selective list. So a line meets the promotions that name it, and those without any list,
    instead of all; the latter are found by weekday. The index comes from the small table of promotions and is broadcast: one entry for each
    name. Without ``dated``, promotions count on any date.
    """
    rules = promotion_rules(promotions)
    rule = F.struct(*[c for c in rules.columns if c != "index"])
    none = F.array().cast(f"array<{rules.select(rule.alias('r')).schema['r'].dataType.simpleString()}>")
    lines = lines_cat
    for name, column in PROMOTION_LISTS.items():
        named = rules.where(F.col("index") == name).select(F.explode(f"p_{name}").alias(f"_{name}"), rule.alias("_r")).groupBy(f"_{name}").agg(
            F.collect_list("_r").alias(f"_by_{name}"))
        lines = lines.join(F.broadcast(named), F.upper(utrim(column)) == F.col(f"_{name}"), "left")
    days = F.when(F.size("weekdays") > 0, F.array_distinct("weekdays")).otherwise(F.sequence(F.lit(0), F.lit(6)))
    others = rules.where(F.col("index").isNull()).select(F.explode(days).alias("_day"), rule.alias("_r")).groupBy("_day").agg(F.collect_list("_r").alias("_by_none"))
    lines = lines.join(F.broadcast(others), F.weekday("business_date") == F.col("_day"), "left")
    met = F.concat(*[F.coalesce(f"_by_{name}", none) for name in [*PROMOTION_LISTS, "none"]])

    def holds(r: F.Column) -> F.Column:
        day = F.col("business_date")
        found = (F.size(r["weekdays"]) == 0) | F.array_contains(r["weekdays"], F.weekday(day))
        if dated:
            found = found & (r["date_from"].isNull() | (r["date_from"] <= day)) & (r["date_to"].isNull() | (day <= r["date_to"]))
        for name, column in PROMOTION_LISTS.items():
            listed = F.array_contains(r[f"p_{name}"], F.coalesce(F.upper(utrim(column)), F.lit("")))
            found = found & ((F.size(r[f"p_{name}"]) == 0) | (F.col(column).isNotNull() & listed))
        return F.coalesce(found, F.lit(False))

    return lines.select(*lines_cat.columns, F.explode(F.filter(met, holds)).alias("_rule")).select(
        *lines_cat.columns, "_rule.promotion_id", "_rule.products", "_rule.discounts")


def promotion_uplift(lines_cat: DataFrame, promotions: DataFrame) -> DataFrame:
    """Sales of each dated promotion per trading day, against the same weekdays just before it.

    The base range is the promotion's range moved back by the fewest whole weeks that leave no overlap. A
    trading day is a date on which any store sold anything. ``uplift_pct`` is NULL without base sales.
    """
    length = F.datediff("date_to", "date_from") + 1
    back = (F.ceil(length / 7) * 7).cast("int")
    ranged = promotions.dropDuplicates(["id"]).where("date_from <= date_to").select(
        F.col("id").alias("promotion_id"), F.inline(F.array(
            F.struct(F.lit(False).alias("base"), F.col("date_from").alias("since"), F.col("date_to").alias("until")),
            F.struct(F.lit(True).alias("base"), F.date_sub("date_from", back).alias("since"), F.date_sub("date_to", back).alias("until")))))
    within = F.col("business_date").between(F.col("since"), F.col("until"))
    # Few rows for each day and promotion are left before ranges are looked at.
    daily = promotion_lines(lines_cat, promotions, dated=False).groupBy("promotion_id", *RK).agg(dsum("sub_total").alias("sales")).groupBy(
        "promotion_id", "business_date").agg(F.sum("sales").alias("sales"), F.count("*").alias("receipts"))
    sold = daily.join(F.broadcast(ranged), "promotion_id").where(within).groupBy("promotion_id", "base").agg(
        F.sum("sales").alias("sales"), F.sum("receipts").alias("receipts"))
    open_days = lines_cat.select("business_date").distinct().join(F.broadcast(ranged), within).groupBy("promotion_id", "base").agg(F.count("*").alias("days"))
    both = ranged.join(sold, ["promotion_id", "base"], "left").join(open_days, ["promotion_id", "base"], "left")

    def of(base: bool, value: F.Column) -> F.Column:
        return F.max(F.when(F.col("base") == base, value))

    def count(column: str) -> F.Column:
        return F.coalesce(F.col(column), F.lit(0)).cast("long")

    sales = rnd(F.coalesce("sales", dec(F.lit(0))))
    out = both.groupBy("promotion_id").agg(
        of(True, F.col("since")).alias("base_from"),
        *[of(base, value).alias(prefix + name) for base, prefix in ((False, ""), (True, "base_"))
          for name, value in (("sales", sales), ("receipts", count("receipts")), ("trading_days", count("days")))])
    rate = (F.col("sales") / F.col("trading_days")) / (F.col("base_sales") / F.col("base_trading_days"))
    return out.withColumn("uplift_pct", F.when((F.col("base_sales") > 0) & (F.col("trading_days") > 0), 100 * (rate - 1)))


def promotion_matches(matched: DataFrame) -> DataFrame:
    return matched.groupBy("promotion_id", *RK, "item_name").agg(
        F.sum("qty").alias("qty"), rnd(dsum("sub_total"), 6).alias("sub_total"), F.count(F.lit(1)).alias("lines")
    )


def promotion_report(matched: DataFrame, grain: str = "monthly", sum_rounded: bool = False) -> DataFrame:
    """Per promotion, period and outlet: sales, transactions, quantity by name with shares,
    an 'All'/'All' row per period and a 'SUMMARY'/'All'/'Total' row per promotion.

    Weeks are labelled by ISO week alone. With ``sum_rounded`` the 'All' rows add up the amounts as shown.
    """
    period = iso_week_label("business_date") if grain == "weekly" else period_label("business_date", grain)
    prods = F.coalesce(F.size(F.col("products")), F.lit(0))
    discs = F.coalesce(F.size(F.col("discounts")), F.lit(0))
    name = F.when((discs > 0) & (prods <= 0), F.col("disc_name")).otherwise(F.col("item_name"))
    m = matched.select(
        "promotion_id", period.alias("period"),
        *RK, name.alias("name"), "sub_total", "qty",
    ).where(F.col("name").isNotNull() & (utrim("name") != ""))
    per_receipt = m.groupBy("promotion_id", "period", *RK, "name").agg(
        dsum("sub_total").alias("sales"), F.sum("qty").alias("qty")
    )
    detail = per_receipt.groupBy("promotion_id", "period", F.col("store_name").alias("outlet"), "name").agg(
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("tx"), F.sum("qty").alias("qty")
    )
    w = Window.partitionBy("promotion_id", "period", "outlet")
    detail_rows = detail.select(
        "promotion_id", "period", "outlet", "name",
        rnd(F.col("sales"), 1).alias("sales"), F.col("tx").cast("long").alias("transactions"),
        rnd(F.col("qty").cast("decimal(28,6)"), 1).alias("quantity"),
        rnd(ratio(F.col("sales"), F.sum("sales").over(w)), 2).alias("sales_ratio"),
        rnd(ratio(F.col("tx"), F.sum("tx").over(w)), 2).alias("tc_ratio"),
        rnd(ratio(F.col("qty"), F.sum("qty").over(w)), 2).alias("qty_ratio"),
    )
    shown = detail.withColumns({"sales": dec(rnd("sales", 1)), "qty": dec(rnd(dec("qty"), 1))}) if sum_rounded else detail
    month = shown.groupBy("promotion_id", "period").agg(
        F.sum("sales").alias("sales"), F.sum("tx").alias("tx"), F.sum("qty").alias("qty")
    )
    month_rows = month.select(
        "promotion_id", "period", F.lit("All").alias("outlet"), F.lit("All").alias("name"),
        rnd(F.col("sales"), 1).alias("sales"), F.col("tx").cast("long").alias("transactions"),
        rnd(F.col("qty").cast("decimal(28,6)"), 1).alias("quantity"),
        rnd(ratio(F.col("sales"), F.col("sales")), 2).alias("sales_ratio"),
        rnd(ratio(F.col("tx"), F.col("tx")), 2).alias("tc_ratio"),
        rnd(ratio(F.col("qty"), F.col("qty")), 2).alias("qty_ratio"),
    )
    summ = month_rows.groupBy("promotion_id").agg(
        dsum("sales").alias("sales"), F.sum("transactions").alias("tx"), dsum("quantity").alias("qty")
    )
    summary_rows = summ.select(
        "promotion_id", F.lit("SUMMARY").alias("period"), F.lit("All").alias("outlet"), F.lit("Total").alias("name"),
        rnd(F.col("sales"), 1).alias("sales"), F.col("tx").cast("long").alias("transactions"),
        rnd(F.col("qty"), 1).alias("quantity"),
        rnd(ratio(F.col("sales"), F.col("sales")), 2).alias("sales_ratio"),
        rnd(ratio(F.col("tx"), F.col("tx")), 2).alias("tc_ratio"),
        rnd(ratio(F.col("qty"), F.col("qty")), 2).alias("qty_ratio"),
    )
    return detail_rows.unionByName(month_rows).unionByName(summary_rows)


def daily_average(report_period: DataFrame, days: int) -> DataFrame:
    """Period payment report per day of the selected range (the divisor is the range length)."""
    n = float(days)
    return report_period.select(
        "outlet", "payment_type",
        rnd(F.col("payment_sales").cast("decimal(28,6)") / F.lit(n), 1).alias("payment_sales"),
        rnd(F.col("receipts").cast("decimal(28,6)") / F.lit(n), 2).alias("receipts"),
        rnd(F.col("bill_sales").cast("decimal(28,6)") / F.lit(n), 1).alias("bill_sales"),
        "sales_ratio", "tc_ratio", "level",
    )


def outlet_average(report_period: DataFrame, active: DataFrame) -> DataFrame:
    """Brand rows of the period payment report divided by the brand's active stores (at least 1)."""
    brand = F.regexp_extract(F.col("outlet"), r"^(.*) All$", 1)
    is_brand = F.col("outlet").endswith(" All")
    stores = F.broadcast(active.select(F.col("brand").alias("_b"), F.col("active_stores").alias("_n")))
    all_n = F.broadcast(active.where(F.col("brand") == "ALL").select(F.lit(True).alias("_k"), F.col("active_stores").alias("_all")))
    j = (
        report_period.withColumn("_brand", brand).withColumn("_k", F.lit(True))
        .join(stores, F.col("_brand") == F.col("_b"), "left")
        .join(all_n, "_k", "left")
    )
    div = F.greatest(F.coalesce("_n", "_all", F.lit(1)), F.lit(1)).cast("decimal(28,6)")

    def per(c, digits):
        v = F.col(c).cast("decimal(28,6)")
        return F.when(is_brand, rnd(v / div, digits)).otherwise(F.col(c).cast("double")).alias(c)

    return j.select("outlet", "payment_type", per("payment_sales", 1), per("receipts", 2), per("bill_sales", 1),
                    "sales_ratio", "tc_ratio", "level")


def brand_summary(report: DataFrame, active: DataFrame, days: int, measures: list[str], order: list[F.Column]) -> DataFrame:
    """Brand rows of a period report per trading day and active store, with their display position.

    ``measures`` are divided by the days, then by the brand's active stores, and rounded to one
    decimal each time. A brand without active stores is divided by the number of all stores.
    ``order`` sorts by the report's own values, before division.
    """
    stores = active.where(F.col("brand") != "ALL").select(_brand_label(F.col("brand")).alias("outlet"), F.col("active_stores").alias("_n"))
    every = active.where(F.col("brand") == "ALL").agg(F.max("active_stores")).first()[0] or 1
    rows = with_positions(report.where(F.col("level") == "brand").drop("level").join(stores, "outlet", "left"), order)
    count = F.coalesce("_n", F.lit(every)).cast("decimal(12,0)")

    def per(c: str) -> F.Column:
        daily = F.round(dec(c) / F.lit(max(days, 1)).cast("decimal(12,0)"), 1)
        return rnd(daily / count, 1).alias(c)

    return rows.select("position", *[per(c) if c in measures else c for c in report.columns if c != "level"])


def totals_only(report: DataFrame) -> DataFrame:
    """Only outlet TOTAL and '<brand> All' rows; every row if the report has none."""
    flag = (F.col("payment_type") == TOTAL) | F.col("outlet").endswith(" All")
    any_total = report.agg(F.coalesce(F.max(flag), F.lit(False)).alias("_any")).withColumn("_k", F.lit(1))
    j = report.withColumn("_k", F.lit(1)).join(F.broadcast(any_total), "_k", "inner")
    return j.where(flag | ~F.col("_any")).select(*report.columns)


def with_positions(df: DataFrame, order: list[F.Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order without pulling them into one task.

    The rows are range-sorted and materialised once (reliable checkpoint), then each
    partition numbers its rows and adds the row count of the partitions before it.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    return (
        sorted_df.withColumn("_local", local)
        .join(F.broadcast(offsets), "_pid")
        .select((F.col("_off") + F.col("_local")).cast("long").alias(name), *df.columns)
    )


def order_payment_report(report: DataFrame) -> DataFrame:
    """Default display order: period, outlet rows before brand rows, outlet, payment type with TOTAL last."""
    order = [
        F.col("period").asc(),
        F.col("outlet").endswith(" All").asc(),
        F.col("outlet").asc(),
        (F.col("payment_type") == TOTAL).asc(),
        F.col("payment_type").asc(),
    ]
    return with_positions(report, order)


def sort_report(report: DataFrame, column: str, ascending: bool = True) -> DataFrame:
    """Stable sort on any column, reading display text such as '$ 1,234' as a number; the
    default display order breaks ties, and the result carries an explicit position."""
    from tillroll.functions.money import parse_display_number

    c = F.col(column)
    key = F.coalesce(parse_display_number(c.cast("string")), F.lit(None).cast("double"))
    primary = [key.asc_nulls_last() if ascending else key.desc_nulls_last(),
               c.asc_nulls_last() if ascending else c.desc_nulls_last()]
    ties = [F.col(x).asc() for x in report.columns if x != column]
    return with_positions(report, primary + ties)


#: Columns of the detail report in which ties are sorted, and those shown as money.
DETAIL_TIES = ["date", "outlet", "bill", "item_name", "payment", "category", "qty", "sales", "discount_name", "discount_sales"]
DETAIL_MONEY = ["sales", "discount_sales", "nett_sales"]


def printed_detail(detail: DataFrame, column: str = "nett_sales", ascending: bool = False) -> DataFrame:
    """The detail report as displayed: sorted by a column, every line numbered, money as text.

    Numbers are sorted as numbers, before they become text. Missing text is shown, and sorted, as ''.
    """
    rows = detail.select(*[F.coalesce(c, F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in detail.dtypes])
    order = [F.col(column).asc() if ascending else F.col(column).desc(), *[F.col(c).asc() for c in DETAIL_TIES if c != column]]
    # Adding zero turns -0.0 into 0.0.
    return with_positions(rows, order).withColumns({c: format_measure(F.col(c) + F.lit(0.0), "money") for c in DETAIL_MONEY})


def sales_in_ranges(totals: DataFrame, ranges: dict[str, tuple]) -> DataFrame:
    """Receipts and net sales of each outlet in several named date ranges at once, with a TOTAL row for each range.

    ``totals`` are the receipt totals. A receipt counts in every range that holds its date.
    """
    daily = totals.groupBy("business_date", "store_name").agg(F.count("*").alias("receipts"), F.sum(dec(rnd("net_total"))).alias("net"))
    named = F.array(*[F.struct(F.lit(name).alias("preset"), F.lit(lo).alias("date_from"), F.lit(hi).alias("date_to")) for name, (lo, hi) in ranges.items()])
    within = F.filter(named, lambda r: F.col("business_date").between(r["date_from"], r["date_to"]))
    sums = [F.sum("receipts").alias("receipts"), F.sum("net").alias("net")]
    outlets = daily.select(F.inline(within), F.col("store_name").alias("outlet"), "receipts", "net").groupBy("preset", "outlet", "date_from", "date_to").agg(*sums)
    every = totals.sparkSession.createDataFrame([(name, lo, hi) for name, (lo, hi) in ranges.items()], "preset string, date_from date, date_to date")
    total = every.join(outlets.groupBy("preset").agg(*sums), "preset", "left").withColumn("outlet", F.lit(TOTAL))
    return outlets.unionByName(total).select(
        "preset", "outlet", "date_from", "date_to", F.coalesce("receipts", F.lit(0)).cast("long").alias("receipts"), rnd(F.coalesce("net", dec(F.lit(0)))).alias("net_sales"))


def top_stores(net: DataFrame, n: int = 10) -> DataFrame:
    """The n stores with most receipts (ties by name), with their net sales; a top-k report."""
    per = net.groupBy("store_name").agg(F.count(F.lit(1)).alias("receipts"), F.sum("net_sales").alias("net_sales"))
    top = per.orderBy(F.col("receipts").desc(), F.col("store_name").asc()).limit(n)
    w = Window.orderBy(F.col("receipts").desc(), F.col("store_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "store_name", "receipts",
                      rnd("net_sales").alias("net_sales"))
