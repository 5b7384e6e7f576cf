"""Business rules held as data, turned into Column expressions.

Each rule list is ordered: the first hit wins. Keeping the rules as plain
tuples lets a deployment swap them without touching the operators, and lets
Catalyst fold them into a single ``CASE WHEN`` per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import col_of, upper_trim

# Tender name rules: (substrings of the upper-cased name, canonical payment type), first hit wins.
TENDER_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("AMEX",), "AMEX"),
    (("MASTER", "MC"), "MASTER CARD"),
    (("VISA",), "VISA"),
    (("VOUCHER",), "VOUCHER"),
    (("DBS", "MAX"), "DBS MAX"),
    (("NETS",), "NETS"),
    (("GRAB",), "GRABPAY"),
    (("TOUCH",), "TOUCH N GO"),
    (("BANK", "TRANSFER"), "BANK TRANSFER"),
    (("EWALLET",), "EWALLET"),
    (("CASH",), "CASH"),
)

# Brand of a point-of-sale source system: (substring of the upper-cased source name, brand).
BRAND_RULES: tuple[tuple[str, str], ...] = (
    ("DINE", "Dine-In"),
    ("QUICK", "QUICKBITE"),
    ("NOODLE", "NOODLEBAR"),
)
OTHER_BRAND = "Other"


@dataclass(frozen=True)
class SourceRule:
    """How one source system books tax and discount quantities.

    receipt_tax: 'all_tax' deducts all tax from receipt net sales, 'takeaway_tax' only
    the tax of takeaway lines. line_tax_on_takeaway_only: line net deducts tax only on
    takeaway lines. discount_qty_one: the discount report counts each line as one unit.
    """

    receipt_tax: str = "takeaway_tax"
    line_tax_on_takeaway_only: bool = False
    discount_qty_one: bool = False


# Per-source rules; sources not listed use SourceRule() defaults.
SOURCE_RULES: dict[str, SourceRule] = {
    "SRC_QUICK": SourceRule(receipt_tax="all_tax"),
    "SRC_DINE_MAIN": SourceRule(line_tax_on_takeaway_only=True, discount_qty_one=True),
}

WASTAGE_TENDER = "WASTAGE"
CASH_TYPE = "CASH"


def canonical_payment(name: Column | str, rules=TENDER_RULES) -> Column:
    """Canonical payment type of a raw tender name.

    Upper-cased and trimmed; NULL or empty is 'UNKNOWN'; then the ordered substring
    rules; no hit keeps the cleaned name (so 'WASTAGE', 'STAFF MEAL' stay as they are).
    """
    u = upper_trim(name)
    expr = F.when(u.isNull() | (u == ""), F.lit("UNKNOWN"))
    for subs, canon in rules:
        cond = F.lit(False)
        for s in subs:
            cond = cond | u.contains(s)
        expr = expr.when(cond, F.lit(canon))
    return expr.otherwise(u)


def brand_of(source: Column | str, rules=BRAND_RULES, other: str = OTHER_BRAND) -> Column:
    """Brand from a case-insensitive substring of the source system name."""
    u = F.upper(col_of(source))
    expr = None
    for sub, brand in rules:
        cond = u.contains(sub)
        expr = F.when(cond, F.lit(brand)) if expr is None else expr.when(cond, F.lit(brand))
    return expr.otherwise(F.lit(other))


# Brand of a journal store by the first digit of its store code.
CODE_BRANDS: dict[str, str] = {"1": "Dine-In"}


def brand_of_code(code: Column | str, rules=CODE_BRANDS, other: str = OTHER_BRAND) -> Column:
    """Brand from the first digit of a store code, else 'Other'."""
    first = F.substring(col_of(code), 1, 1)
    expr = F.lit(other)
    for digit, brand in rules.items():
        expr = F.when(first == digit, F.lit(brand)).otherwise(expr)
    return expr


def _source_flag(source: Column, attr: str, value) -> Column:
    hits = [s for s, r in SOURCE_RULES.items() if getattr(r, attr) == value]
    return source.isin(hits) if hits else F.lit(False)


def receipt_tax_rule(source: Column | str) -> Column:
    """'all_tax' or 'takeaway_tax' for a source."""
    source = col_of(source)
    default = SourceRule().receipt_tax
    expr = F.lit(default)
    for s, r in SOURCE_RULES.items():
        if r.receipt_tax != default:
            expr = F.when(source == s, F.lit(r.receipt_tax)).otherwise(expr)
    return expr


def line_tax(source: Column | str, take_away: Column | str, tax: Column | str) -> Column:
    """Tax deducted from a line's net: 0 on dine-in lines of takeaway-only sources."""
    source, take_away, tax = col_of(source), col_of(take_away), col_of(tax)
    only_takeaway = _source_flag(source, "line_tax_on_takeaway_only", True)
    return F.when(only_takeaway & (take_away == "N"), F.lit(0)).otherwise(tax)  # keeps the type of the tax


def discount_qty(source: Column | str, qty: Column | str) -> Column:
    source, qty = col_of(source), col_of(qty)
    return F.when(_source_flag(source, "discount_qty_one", True), F.lit(1.0)).otherwise(qty)


# Order-channel terminals of the receipt journal: terminal -> channel.
TERMINAL_CHANNELS: dict[str, str] = {
    "T004": "DINE-IN",
    "T005": "DINE-IN",
    "T006": "DINE-IN",
    "T001": "TAKEAWAY",
}
CHANNELS = ("DINE-IN", "TAKEAWAY", "DELIVERY", "UNKNOWN")
INCLUSIVE_TAX_RATE = 0.09

# Words in column C of a journal row that mark a tender row.
JOURNAL_TENDER_WORDS = ("VISA", "MASTER", "AMEX", "CASH", "UNIONPAY", "NETS", "DBS", "MAX", "GRAB", "VOUCHER")

# Sign-off keywords: a mail body is cut before the first line holding one (lower-cased).
SIGN_OFF_KEYWORDS = (
    "best regards", "regards", "thanks", "thank you", "cheers", "sincerely",
    "此致", "敬礼", "祝好", "謝謝", "感謝", "致敬", "敬上",
    "顺祝商祺", "顺颂时祺", "顺颂商祺", "顺致敬意", "敬請", "順頌",
)
NO_BODY = "(无正文)"

# Text in a subject or file name that marks an amended order.
AMENDMENT_PATTERN = r"(?i)(amend|adment)"
SPREADSHEET_PATTERN = r"(?i)\.(xlsx|xls)$"

# Monthly supplies workbook layout: supplier, first and last quantity row (column L of an
# outlet sheet), first price row (column D of the supplier's own sheet).
SUPPLY_BANDS: tuple[tuple[str, int, int, int], ...] = (
    ("Brightclean Supplies", 4, 37, 12),
    ("Cartonworks", 41, 43, 12),
    ("Tidychem", 47, 64, 12),
)

# Minimum order rules: (supplier, brand or None for any, measure, minimum, zero order is below).
MOQ_RULES: tuple[tuple[str, str | None, str, float, bool], ...] = (
    ("Brightclean Supplies", "Dine-In", "amount", 150.0, True),
    ("Brightclean Supplies", "NOODLEBAR", "amount", 150.0, True),
    ("Brightclean Supplies", "QUICKBITE", "amount", 100.0, True),
    ("Cartonworks", None, "cartons", 2.0, False),
    ("Tidychem", None, "amount", 80.0, False),
)

# Allowed order weekdays per supplies supplier: 'outlet' uses the outlet's delivery days.
SUPPLY_ORDER_DAYS: dict[str, str | tuple[int, ...]] = {
    "Brightclean Supplies": "outlet",
    "Cartonworks": (0, 1, 2, 3, 4),
    "Tidychem": (0, 1, 2, 3, 4, 5, 6),
}

DEFAULT_BRAND = "Dine-In"
