"""Calendar labels, order-week dates, weekday sets and spreadsheet dates.

All are Column expressions. Weekdays count from Monday = 0, and weeks run
Monday to Sunday with ISO week-years (so 2024-12-30 is 2025-W01).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import col_of, utrim

PERIOD_LABEL = "Selected Period"
GRAINS = ("daily", "weekly", "monthly", "period")

# Day-name tokens, lower-cased: English names, their three-letter abbreviations and Chinese names.
_EN_DAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
_CN_DIGITS = ("一", "二", "三", "四", "五", "六", "日")
DAY_ABBREVIATIONS = tuple(d[:3].capitalize() for d in _EN_DAYS)


def _day_tokens() -> dict[str, int]:
    tokens: dict[str, int] = {}
    for i, name in enumerate(_EN_DAYS):
        tokens[name] = i
        tokens[name[:3]] = i
    for i, digit in enumerate(_CN_DIGITS):
        tokens["周" + digit] = i
        tokens["星期" + digit] = i
    return tokens


DAY_TOKENS = _day_tokens()


def _token_map() -> Column:
    kv = []
    for k, v in DAY_TOKENS.items():
        kv += [F.lit(k), F.lit(v)]
    return F.create_map(*kv)


def weekday(d: Column | str) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(col_of(d))


def week_start(d: Column | str) -> Column:
    d = col_of(d)
    return F.date_sub(d, F.weekday(d))


def day_label(d: Column | str) -> Column:
    return F.date_format(col_of(d), "yyyy-MM-dd")


def month_label(d: Column | str) -> Column:
    return F.date_format(col_of(d), "yyyy-MM")


def iso_week_label(d: Column | str) -> Column:
    """'YYYY-Www' with the ISO week-year."""
    d = col_of(d)
    return F.format_string("%d-W%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d))


def week_range_label(d: Column | str) -> Column:
    """'2025-W01 (30/12~5/1)': ISO week and its Monday and Sunday as d/m."""
    d = col_of(d)
    mon = week_start(d)
    sun = F.date_add(mon, 6)
    return F.format_string(
        "%s (%d/%d~%d/%d)", iso_week_label(d), F.dayofmonth(mon), F.month(mon), F.dayofmonth(sun), F.month(sun)
    )


def period_label(d: Column | str, grain: str) -> Column:
    """Report period of a business date at a grain: day, ISO week, month or the whole period."""
    if grain == "daily":
        return day_label(d)
    if grain == "weekly":
        return week_range_label(d)
    if grain == "monthly":
        return month_label(d)
    if grain == "period":
        return F.lit(PERIOD_LABEL)
    raise ValueError(f"unknown grain {grain!r}")


def previous_friday(d: Column | str) -> Column:
    """Latest Friday strictly before the date."""
    d = col_of(d)
    return F.date_sub(d, F.pmod(F.weekday(d) - 4 + 6, 7) + 1)


def week_of_month(d: Column | str) -> Column:
    return (F.floor((F.dayofmonth(col_of(d)) - 1) / 7) + 1).cast("int")


def parse_weekdays(text: Column | str) -> Column:
    """Day names split on ',' or '/' to a sorted set of weekdays; unreadable parts are ignored."""
    parts = F.split(F.coalesce(col_of(text), F.lit("")), r"[,/]")
    days = F.transform(parts, lambda p: F.try_element_at(_token_map(), F.lower(utrim(p))))
    return F.array_sort(F.array_distinct(F.filter(days, lambda x: x.isNotNull())))


def weekday_names(days: Column | str) -> Column:
    """Weekday set back to three-letter names joined by '/'."""
    names = F.array(*[F.lit(n) for n in DAY_ABBREVIATIONS])
    return F.array_join(F.transform(col_of(days), lambda i: F.element_at(names, i + 1)), "/")


def first_allowed_day(start: Column, days: Column) -> Column:
    """First date on or after ``start`` whose weekday is in ``days`` (any day when empty)."""
    offsets = F.transform(days, lambda x: F.pmod(x - F.weekday(start), 7))
    off = F.when(F.size(days) > 0, F.array_min(offsets)).otherwise(F.lit(0))
    return F.date_add(start, off)


def sheet_date(num: Column, ts: Column, text: Column, near: dt.date) -> Column:
    """A spreadsheet date cell: serial number, timestamp, or text in a listed format.

    Serial numbers count days after 1899-12-30. Text may be 'd-MMM' (the year nearest to
    ``near``), 'dd/mm/yyyy' or 'YYYY-MM-DD'. Anything else is NULL.
    """
    serial = F.when(
        (num >= 1) & (num < 2958466), F.date_add(F.lit(dt.date(1899, 12, 30)), F.floor(num).cast("int"))
    )
    t = utrim(text)
    dm = F.regexp_extract(t, r"^(\d{1,2})-([A-Za-z]{3})$", 0)
    near_lit = F.lit(near)
    candidates = [
        F.try_to_date(F.concat(F.initcap(dm), F.lit(f"-{y}")), "d-MMM-yyyy")
        for y in (near.year - 1, near.year, near.year + 1)
    ]
    nearest = None
    for c in candidates:
        nearest = c if nearest is None else F.when(
            c.isNotNull() & (nearest.isNull() | (F.abs(F.datediff(c, near_lit)) < F.abs(F.datediff(nearest, near_lit)))),
            c,
        ).otherwise(nearest)
    from_dm = F.when(dm != "", nearest)
    slash = F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(t, "d/M/yyyy"))
    iso = F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    return F.coalesce(serial, F.to_date(ts), from_dm, slash, iso)


def date_preset(name: str, as_of: dt.date, days: int | None = None) -> tuple[dt.date, dt.date]:
    """Date range of a filter preset relative to ``as_of`` (a parameter, never the clock).

    Presets: 'today', 'yesterday', 'last_n_days' (``days`` up to as_of), 'this_month',
    'last_month', 'this_year', 'last_year', 'month_to_date'.
    """
    if name == "today":
        return as_of, as_of
    if name == "yesterday":
        y = as_of - dt.timedelta(days=1)
        return y, y
    if name == "last_n_days":
        return as_of - dt.timedelta(days=(days or 7) - 1), as_of
    first = as_of.replace(day=1)
    if name == "month_to_date":
        return first, as_of
    if name == "this_month":
        nxt = (first + dt.timedelta(days=32)).replace(day=1)
        return first, nxt - dt.timedelta(days=1)
    if name == "last_month":
        end = first - dt.timedelta(days=1)
        return end.replace(day=1), end
    if name == "this_year":
        return dt.date(as_of.year, 1, 1), dt.date(as_of.year, 12, 31)
    if name == "last_year":
        return dt.date(as_of.year - 1, 1, 1), dt.date(as_of.year - 1, 12, 31)
    raise ValueError(f"unknown preset {name!r}")


def ordered_bounds(lo: dt.date, hi: dt.date) -> tuple[dt.date, dt.date]:
    """Reversed bounds swap."""
    return (hi, lo) if lo > hi else (lo, hi)
