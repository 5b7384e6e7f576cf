"""DuckDB SQL stating what the core sales queries return, used as an independent check.

Each constant is a standalone query over views named like the raw tables
(pos_lines, pos_payments, pos_cancels, item_master). Money is summed as
DECIMAL and rounded half-up, as the Spark jobs do.
"""

from __future__ import annotations

from tillroll.functions.rules import TENDER_RULES

_WS = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}]"


def _t(x: str) -> str:
    """Unicode trim."""
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _d(x: str) -> str:
    return f"CAST({x} AS DECIMAL(28,6))"


def _canon(x: str) -> str:
    u = f"upper({_t(x)})"
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains({u}, '{s}')" for s in subs) + f" THEN '{canon}'" for subs, canon in TENDER_RULES
    )
    return f"CASE WHEN {u} IS NULL OR {u} = '' THEN 'UNKNOWN' {whens} ELSE {u} END"


RK = "store_name, sales_no, business_date"

CLEAN_LINES = f"""clean_lines AS (
  SELECT DISTINCT {_t('source_database')} AS source_database, {_t('store_name')} AS store_name,
    {_t('sales_no')} AS sales_no, CAST(c_date AS DATE) AS business_date,
    NULLIF({_t('item_no')}, '') AS item_no, {_t('item_name')} AS item_name, NULLIF({_t('disc_name')}, '') AS disc_name,
    CASE WHEN coalesce(upper({_t('take_away_item')}), '') = '' THEN 'N' ELSE upper({_t('take_away_item')}) END AS take_away_item,
    coalesce(qty, 0) AS qty, coalesce(sub_total, 0) AS sub_total, coalesce(item_sub_total, sub_total, 0) AS item_sub_total,
    coalesce(disc_amt, 0) AS disc_amt, coalesce(pro_disc_amt, 0) AS pro_disc_amt, coalesce(svc_amt, 0) AS svc_amt,
    coalesce(tax_amt, 0) AS tax_amt, c_date, order_datetime
  FROM pos_lines WHERE c_date IS NOT NULL)"""

CANCEL_KEYS = f"""cancel_keys AS (
  SELECT DISTINCT {_t('store_name')} AS store_name, {_t('sales_no')} AS sales_no, CAST(c_date AS DATE) AS business_date
  FROM pos_cancels WHERE c_date IS NOT NULL)"""

KEPT = f"""{CLEAN_LINES},
{CANCEL_KEYS},
kept AS (SELECT l.* FROM clean_lines l WHERE NOT EXISTS (
  SELECT 1 FROM cancel_keys k WHERE k.store_name = l.store_name AND k.sales_no = l.sales_no
  AND k.business_date = l.business_date))"""

CLEAN_PAYMENTS = f"""clean_payments AS (
  SELECT *, {_canon('payment_name')} AS payment_type FROM (
    SELECT DISTINCT {_t('source_database')} AS source_database, {_t('store_name')} AS store_name,
      {_t('sales_no')} AS sales_no, CAST(c_date AS DATE) AS business_date, {_t('payment_name')} AS payment_name,
      coalesce(tender_amt, 0) AS tender_amt, c_date
    FROM pos_payments WHERE c_date IS NOT NULL))"""

TOTALS = f"""totals AS (
  SELECT {RK}, max(source_database) AS source_database,
    sum({_d('sub_total')} - {_d('disc_amt')} - {_d('pro_disc_amt')}
        - CASE WHEN source_database = 'SRC_DINE_MAIN' AND take_away_item = 'N' THEN 0 ELSE {_d('tax_amt')} END
        + {_d('svc_amt')}) AS net_total,
    sum({_d('tax_amt')}) AS tax_total
  FROM kept GROUP BY {RK})"""

RECEIPT_PAYMENTS = f"""rp AS (
  SELECT p.store_name, p.sales_no, p.business_date, p.payment_name, p.payment_type, p.tender_amt, p.c_date,
    round(t.net_total, 2)::DOUBLE AS net_total, round(t.tax_total, 2)::DOUBLE AS tax_total
  FROM clean_payments p JOIN totals t USING ({RK}))"""

BASE = f"""base AS (
  SELECT {RK}, max(source_database) AS source_database, sum({_d('sub_total')}) AS sub_total,
    sum({_d('pro_disc_amt')}) AS pro_disc_amt, sum({_d('svc_amt')}) AS svc_amt, sum({_d('tax_amt')}) AS tax_all,
    sum(CASE WHEN take_away_item = 'Y' THEN {_d('tax_amt')} ELSE 0 END) AS tax_takeaway,
    sum({_d('item_sub_total')}) AS item_amount, sum(qty) AS qty, bool_or(take_away_item = 'Y') AS any_takeaway
  FROM kept GROUP BY {RK}),
net AS (
  SELECT *, CASE WHEN source_database = 'SRC_QUICK' THEN tax_all ELSE tax_takeaway END AS tax_to_allocate,
    sub_total - pro_disc_amt + svc_amt - CASE WHEN source_database = 'SRC_QUICK' THEN tax_all ELSE tax_takeaway END AS net_sales,
    CASE WHEN source_database = 'SRC_QUICK' THEN 'all_tax' ELSE 'takeaway_tax' END AS net_rule
  FROM base)"""

TENDER_TOTALS = f"""per_type AS (SELECT {RK}, payment_type, sum({_d('tender_amt')}) AS tender FROM rp GROUP BY ALL),
tt AS (SELECT *, sum(CASE WHEN payment_type <> 'CASH' THEN tender ELSE 0 END)
  OVER (PARTITION BY {RK}) AS non_cash_total FROM per_type)"""

CONFORM_SALES_LINES_SQL = f"WITH {CLEAN_LINES} SELECT * FROM clean_lines"

DROP_CANCELLED_RECEIPTS_SQL = f"WITH {KEPT} SELECT * FROM kept"

DROP_CANCELLED_ITEMS_SQL = f"""WITH {CLEAN_LINES},
keys AS (SELECT DISTINCT {_t('store_name')} AS store_name, {_t('sales_no')} AS sales_no,
  CAST(c_date AS DATE) AS business_date, {_t('item_name')} AS item_name FROM pos_cancels WHERE c_date IS NOT NULL)
SELECT l.* FROM clean_lines l WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.store_name = l.store_name
  AND k.sales_no = l.sales_no AND k.business_date = l.business_date AND k.item_name = l.item_name)"""

CANONICAL_PAYMENTS_SQL = f"""SELECT payment_name AS raw_name, {_canon('payment_name')} AS canonical, count(*) AS payment_rows
FROM pos_payments GROUP BY payment_name"""

BRAND_OF_STORE_SQL = f"""SELECT source_database, {_t('store_name')} AS store_name,
  CASE WHEN contains(upper(source_database), 'DINE') THEN 'Dine-In' WHEN contains(upper(source_database), 'QUICK')
  THEN 'QUICKBITE' WHEN contains(upper(source_database), 'NOODLE') THEN 'NOODLEBAR' ELSE 'Other' END AS brand,
  count(*) AS raw_lines
FROM pos_lines GROUP BY source_database, {_t('store_name')}"""

RECEIPT_TOTALS_SQL = f"""WITH {KEPT}, {TOTALS}
SELECT {RK}, source_database, round(net_total, 2)::DOUBLE AS net_total, round(tax_total, 2)::DOUBLE AS tax_total
FROM totals"""

RECEIPT_PAYMENTS_SQL = f"WITH {KEPT}, {CLEAN_PAYMENTS}, {TOTALS}, {RECEIPT_PAYMENTS} SELECT * FROM rp"

RECEIPT_NET_SQL = f"""WITH {KEPT}, {BASE}
SELECT {RK}, source_database, round(sub_total, 2)::DOUBLE AS sub_total, round(pro_disc_amt, 2)::DOUBLE AS pro_disc_amt,
  round(svc_amt, 2)::DOUBLE AS svc_amt, round(tax_all, 2)::DOUBLE AS tax_all, round(tax_takeaway, 2)::DOUBLE AS tax_takeaway,
  round(item_amount, 2)::DOUBLE AS item_amount, qty, any_takeaway, round(tax_to_allocate, 2)::DOUBLE AS tax_to_allocate,
  round(net_sales, 2)::DOUBLE AS net_sales, net_rule
FROM net"""

RECEIPT_BASE_SQL = f"""WITH {KEPT}, {BASE}
SELECT {RK}, source_database, round(sub_total, 2)::DOUBLE AS sub_total, round(pro_disc_amt, 2)::DOUBLE AS pro_disc_amt,
  round(svc_amt, 2)::DOUBLE AS svc_amt, round(tax_all, 2)::DOUBLE AS tax_all, round(tax_takeaway, 2)::DOUBLE AS tax_takeaway,
  round(item_amount, 2)::DOUBLE AS item_amount, qty, any_takeaway
FROM base"""

TENDER_TOTALS_SQL = f"""WITH {KEPT}, {CLEAN_PAYMENTS}, {TOTALS}, {RECEIPT_PAYMENTS}, {TENDER_TOTALS}
SELECT {RK}, payment_type, round(tender, 2)::DOUBLE AS tender, round(non_cash_total, 2)::DOUBLE AS non_cash_total FROM tt"""

CASH_RESIDUAL_ALLOCATION_SQL = f"""WITH {KEPT}, {CLEAN_PAYMENTS}, {TOTALS}, {RECEIPT_PAYMENTS}, {TENDER_TOTALS}, {BASE},
nc AS (SELECT {RK}, max(non_cash_total) AS non_cash_total FROM tt GROUP BY ALL)
SELECT {RK}, payment_type, round(tender, 2)::DOUBLE AS allocated FROM tt WHERE payment_type <> 'CASH'
UNION ALL
SELECT {RK}, 'CASH', round(greatest(net_sales - coalesce(non_cash_total, 0), 0), 2)::DOUBLE
FROM net LEFT JOIN nc USING ({RK})"""

TENDER_ALLOCATION_SQL = f"""WITH {KEPT}, {CLEAN_PAYMENTS}, {TOTALS}, {RECEIPT_PAYMENTS},
s1 AS (SELECT *, coalesce(contains(upper(payment_name), 'CASH'), false) AS is_cash,
  sum(tender_amt) OVER w AS T, sum(CASE WHEN coalesce(contains(upper(payment_name), 'CASH'), false) THEN tender_amt ELSE 0 END) OVER w AS C
  FROM rp WINDOW w AS (PARTITION BY {RK})),
s2 AS (SELECT *, greatest(tender_amt - CASE WHEN T <> 0 THEN tax_total * tender_amt / T ELSE 0 END, 0) AS base FROM s1),
s3 AS (SELECT *, sum(CASE WHEN NOT is_cash THEN base ELSE 0 END) OVER (PARTITION BY {RK}) AS N FROM s2),
s4 AS (SELECT *, CASE WHEN N = 0 THEN 1.0 WHEN C = 0 THEN greatest(net_total, 0) / N
  ELSE least(1.0, greatest(net_total, 0) / N) END AS k FROM s3),
s5 AS (SELECT *, CASE WHEN NOT is_cash THEN k * base WHEN C > 0 THEN greatest(net_total - k * N, 0) * tender_amt / C
  ELSE 0 END AS allocated FROM s4)
SELECT {RK}, payment_type, round(sum(tender_amt), 2) AS tender, round(sum(allocated), 2) AS allocated
FROM s5 GROUP BY ALL"""

ITEM_BASE = f"""ib AS (
  SELECT {RK}, item_name, sum({_d('sub_total')}) AS sub_total, sum({_d('item_sub_total')}) AS item_amount,
    sum(qty) AS qty, sum({_d('pro_disc_amt')}) AS pro_disc_amt, sum({_d('svc_amt')}) AS svc_amt,
    sum({_d('tax_amt')}) AS tax_amt, max(disc_name) AS disc_name, max(order_datetime) AS last_order,
    bool_or(take_away_item = 'Y') AS takeaway
  FROM kept GROUP BY {RK}, item_name),
ib2 AS (SELECT *, sum(CASE WHEN takeaway THEN item_amount ELSE 0 END) OVER (PARTITION BY {RK}) AS receipt_takeaway_amount
  FROM ib)"""

ITEM_BASE_SQL = f"""WITH {KEPT}, {ITEM_BASE}
SELECT {RK}, item_name, round(sub_total, 2)::DOUBLE AS sub_total, round(item_amount, 2)::DOUBLE AS item_amount, qty,
  round(pro_disc_amt, 2)::DOUBLE AS pro_disc_amt, round(svc_amt, 2)::DOUBLE AS svc_amt, round(tax_amt, 2)::DOUBLE AS tax_amt,
  disc_name, last_order, takeaway, round(receipt_takeaway_amount, 2)::DOUBLE AS receipt_takeaway_amount
FROM ib2"""

ITEM_ALLOCATION_SQL = f"""WITH {KEPT}, {ITEM_BASE}, {BASE},
j AS (SELECT i.*, n.item_amount::DOUBLE AS r_amt, (n.sub_total - n.pro_disc_amt + n.svc_amt)::DOUBLE AS r_gross,
  n.tax_to_allocate::DOUBLE AS r_tax, n.net_rule FROM ib2 i JOIN net n USING ({RK})),
k AS (SELECT *, CASE WHEN r_amt <> 0 THEN item_amount::DOUBLE / r_amt ELSE 0 END AS share FROM j),
m AS (SELECT *, CASE WHEN r_amt = 0 THEN 0 WHEN net_rule = 'all_tax' THEN r_tax * share
  WHEN takeaway AND receipt_takeaway_amount <> 0 THEN r_tax * item_amount::DOUBLE / receipt_takeaway_amount::DOUBLE
  ELSE 0 END AS item_tax FROM k)
SELECT {RK}, item_name, share, item_tax, CASE WHEN r_amt <> 0 THEN share * r_gross - item_tax ELSE 0 END AS item_net FROM m"""

DAILY_STORE_TOTALS_SQL = f"""WITH {KEPT}, {BASE}
SELECT business_date, store_name, count(*) AS receipts, round(sum(net_sales), 2)::DOUBLE AS net_sales
FROM net GROUP BY ALL"""

LATEST_CATEGORY_SQL = f"""SELECT item_name, category_code, m_date FROM (
  SELECT {_t('item_name')} AS item_name, category_code, m_date, row_number() OVER (PARTITION BY {_t('item_name')}
    ORDER BY m_date DESC NULLS LAST, category_code) AS rn
  FROM item_master WHERE category_code IS NOT NULL) WHERE rn = 1"""

LINES_WITH_PAYMENT_METHODS_SQL = f"""WITH {KEPT}, {CLEAN_PAYMENTS},
pm AS (SELECT {RK}, string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type) AS payment_methods
  FROM clean_payments GROUP BY ALL)
SELECT {RK}, coalesce(pm.payment_methods, '') AS payment_methods, count(*) AS lines
FROM kept LEFT JOIN pm USING ({RK}) GROUP BY {RK}, pm.payment_methods"""

WASTAGE_LINES_SQL = f"""WITH {KEPT}, {CLEAN_PAYMENTS},
w AS (SELECT DISTINCT {RK} FROM clean_payments WHERE payment_type = 'WASTAGE')
SELECT {RK}, item_name, sum(qty) AS wastage_qty, count(*) AS lines FROM kept JOIN w USING ({RK}) GROUP BY ALL"""

ACTIVE_STORES_SQL = f"""WITH {KEPT},
b AS (SELECT DISTINCT CASE WHEN contains(upper(source_database), 'DINE') THEN 'Dine-In'
  WHEN contains(upper(source_database), 'QUICK') THEN 'QUICKBITE' WHEN contains(upper(source_database), 'NOODLE')
  THEN 'NOODLEBAR' ELSE 'Other' END AS brand, store_name FROM kept)
SELECT brand, count(DISTINCT store_name) AS active_stores FROM b GROUP BY brand
UNION ALL SELECT 'ALL', count(DISTINCT store_name) FROM b"""

TOP_STORES_SQL = f"""WITH {KEPT}, {BASE},
s AS (SELECT store_name, count(*) AS receipts, round(sum(net_sales), 2)::DOUBLE AS net_sales FROM net GROUP BY store_name)
SELECT CAST(row_number() OVER (ORDER BY receipts DESC, store_name) AS INTEGER) AS rank, store_name, receipts, net_sales
FROM s ORDER BY receipts DESC, store_name LIMIT 10"""

SALES_CALENDAR_SQL = f"""WITH {KEPT},
d AS (SELECT DISTINCT business_date FROM kept),
w AS (SELECT business_date, CAST(business_date - to_days(CAST(isodow(business_date) - 1 AS INTEGER)) AS DATE) AS mon FROM d)
SELECT business_date, strftime(business_date, '%Y-%m-%d') AS day_label, strftime(business_date, '%G-W%V') AS week_label,
  strftime(business_date, '%Y-%m') AS month_label,
  strftime(business_date, '%G-W%V') || ' (' || day(mon) || '/' || month(mon) || '~'
    || day(CAST(mon + INTERVAL 6 DAY AS DATE)) || '/' || month(CAST(mon + INTERVAL 6 DAY AS DATE)) || ')' AS week_range_label,
  CAST(isodow(business_date) - 1 AS INTEGER) AS weekday, 'Selected Period' AS period_label
FROM w"""

CHECKS: dict[str, str] = {
    "sales_calendar": SALES_CALENDAR_SQL,
    "conform_sales_lines": CONFORM_SALES_LINES_SQL,
    "drop_cancelled_receipts": DROP_CANCELLED_RECEIPTS_SQL,
    "drop_cancelled_items": DROP_CANCELLED_ITEMS_SQL,
    "canonical_payments": CANONICAL_PAYMENTS_SQL,
    "brand_of_store": BRAND_OF_STORE_SQL,
    "receipt_totals": RECEIPT_TOTALS_SQL,
    "receipt_payments": RECEIPT_PAYMENTS_SQL,
    "receipt_base": RECEIPT_BASE_SQL,
    "receipt_net": RECEIPT_NET_SQL,
    "tender_totals": TENDER_TOTALS_SQL,
    "cash_residual_allocation": CASH_RESIDUAL_ALLOCATION_SQL,
    "tender_allocation": TENDER_ALLOCATION_SQL,
    "item_base": ITEM_BASE_SQL,
    "item_allocation": ITEM_ALLOCATION_SQL,
    "daily_store_totals": DAILY_STORE_TOTALS_SQL,
    "latest_category": LATEST_CATEGORY_SQL,
    "lines_with_payment_methods": LINES_WITH_PAYMENT_METHODS_SQL,
    "wastage_lines": WASTAGE_LINES_SQL,
    "active_stores": ACTIVE_STORES_SQL,
    "top_stores": TOP_STORES_SQL,
}
