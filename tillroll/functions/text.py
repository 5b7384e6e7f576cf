"""Text cleaning as Column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. Spark's ``trim`` only removes the ASCII space, while till and
spreadsheet text carries tabs and full-width spaces, so trimming goes through a
Unicode-aware regular expression instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class for every character Python's str.strip() treats as white space.
WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
# The same characters as a plain set, for Spark's character-set trim.
WS_CHARS = "".join(c for c in map(chr, range(0x110000)) if c.isspace())


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space (tab, full-width space, ...) at both ends."""
    return F.trim(col_of(c), F.lit(WS_CHARS))


def utrim_column(name: str) -> Column:
    """``utrim`` for a column of a large table.

    A text that begins and ends with a visible ASCII character stays as it is, which two comparisons
    tell; only the others are searched for white space.
    """
    c = F.col(name)
    last = F.substring(c, -1, 1)
    return F.when((c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f"), c).otherwise(utrim(c))


def upper_trim(c: Column | str) -> Column:
    return F.upper(utrim(c))


def lower_trim(c: Column | str) -> Column:
    return F.lower(utrim(c))


def blank_to_null(c: Column | str) -> Column:
    """NULL for NULL or empty text, else the text unchanged."""
    c = col_of(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def strip_all_ws(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), f"{WS}+", "")


def collapse_ws(c: Column | str) -> Column:
    """Runs of white space become one space, ends trimmed."""
    return utrim(F.regexp_replace(col_of(c), f"{WS}+", " "))


def alnum_upper(c: Column | str) -> Column:
    """Upper-cased letters and digits only (for address and name comparison)."""
    return F.regexp_replace(F.upper(col_of(c)), r"[^\p{L}\p{N}]", "")


def parse_amount(c: Column | str) -> Column:
    """Read a number from text keeping digits, '.' and '-'; failure or empty gives 0.

    ``$1,234.50`` gives 1234.5, ``(5.00)`` gives 5.0 and ``1.2.3`` gives 0.
    """
    kept = F.regexp_replace(col_of(c), r"[^0-9.\-]", "")
    return F.coalesce(kept.try_cast("double"), F.lit(0.0))


def try_double(c: Column | str) -> Column:
    """The text as a DOUBLE when all of it reads as a number, else NULL."""
    return utrim(col_of(c)).try_cast("double")


def first_number_in(c: Column | str) -> Column:
    """First run of digits and '.' inside a text after removing commas; NULL if none."""
    found = F.regexp_extract(F.regexp_replace(col_of(c), ",", ""), r"([0-9]+(?:\.[0-9]+)?|\.[0-9]+)", 1)
    return F.when(found == "", F.lit(None).cast("double")).otherwise(found.try_cast("double"))


def split_list(c: Column | str, pattern: str, upper: bool = False) -> Column:
    """Split delimited text, trim the parts, drop empty ones; keeps written order."""
    parts = F.transform(F.split(F.coalesce(col_of(c), F.lit("")), pattern), lambda p: utrim(p))
    if upper:
        parts = F.transform(parts, F.upper)
    return F.filter(parts, lambda p: p != "")


def split_codes(c: Column | str) -> Column:
    """Outlet codes separated by comma, full-width comma or newline; trimmed, upper-cased."""
    return split_list(c, r"[,\x{FF0C}\r\n]", upper=True)


def contains_any(c: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | c.contains(w)
    return cond


def normalize_name(c: Column | str) -> Column:
    """A name for matching: lower-case, without spaces, brackets, dots and underscores."""
    return F.regexp_replace(F.lower(col_of(c)), r"[ ()._]", "")
