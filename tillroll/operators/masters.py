"""Procurement master data: outlets, delivery schedules, supplier requirements, order weeks.

These tables are small, fixed-size configuration. They are cleaned once here and
broadcast wherever they meet fact-sized data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import parse_weekdays, previous_friday, week_of_month, week_start, weekday_names
from tillroll.functions.rules import DEFAULT_BRAND
from tillroll.functions.text import blank_to_null, lower_trim, split_codes, split_list, upper_trim, utrim


def outlet_master_clean(outlets: DataFrame) -> DataFrame:
    """Outlets with trimmed, case-folded codes and mail, default brand, aliases and delivery days."""
    return outlets.select(
        upper_trim("code").alias("code"),
        utrim("name").alias("name"),
        utrim("full_name").alias("full_name"),
        utrim("email_name").alias("email_name"),
        split_list("aliases", r"[,\x{FF0C}]").alias("aliases"),
        lower_trim("email").alias("email"),
        utrim("address").alias("address"),
        parse_weekdays("delivery_day").alias("delivery_days"),
        F.coalesce(blank_to_null(utrim("brand")), F.lit(DEFAULT_BRAND)).alias("brand"),
        utrim("pos_store").alias("pos_store"),
        utrim("pos_code").alias("pos_code"),
    )


def delivery_schedule_clean(rules: DataFrame) -> DataFrame:
    """Delivery weekdays per (supplier, outlet code or 'ALL'); rows for the same pair merge."""
    code = upper_trim("outlet_code")
    rows = rules.select(
        utrim("supplier").alias("supplier"),
        F.when(code.isNull() | (code == ""), F.lit("ALL")).otherwise(code).alias("outlet_code"),
        parse_weekdays("delivery_days").alias("days"),
    )
    merged = rows.groupBy("supplier", "outlet_code").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("days")))).alias("days")
    )
    return merged.select("supplier", "outlet_code", "days", weekday_names("days").alias("day_names"))


def supplier_requirements(contacts: DataFrame) -> DataFrame:
    """Outlet codes each supplier requires an order from (its TO row), one row per pair."""
    return (
        contacts.where((upper_trim("role") == "TO") & F.col("required_outlets").isNotNull())
        .select(utrim("supplier").alias("supplier"), F.explode(split_codes("required_outlets")).alias("outlet_code"))
        .distinct()
    )


def order_week_calendar(messages: DataFrame) -> DataFrame:
    """Order-week dates for every calendar date mail was received."""
    d = F.col("as_of")
    return messages.select(F.to_date("received").alias("as_of")).where(d.isNotNull()).distinct().select(
        "as_of",
        week_start(d).alias("this_week_start"),
        F.date_add(week_start(d), 6).alias("this_week_end"),
        F.date_add(week_start(d), 7).alias("next_week_start"),
        F.date_add(week_start(d), 13).alias("next_week_end"),
        previous_friday(d).alias("previous_friday"),
        week_of_month(F.date_add(week_start(d), 7)).alias("week_of_month"),
    )


def order_week(as_of: dt.date) -> dict[str, dt.date | int]:
    """The same calendar for one run date, computed on the driver from the parameter."""
    mon = as_of - dt.timedelta(days=as_of.weekday())
    back = (as_of.weekday() - 4 - 1) % 7 + 1
    nxt = mon + dt.timedelta(days=7)
    return {
        "this_week_start": mon,
        "next_week_start": nxt,
        "next_week_end": nxt + dt.timedelta(days=6),
        "previous_friday": as_of - dt.timedelta(days=back),
        "week_of_month": (nxt.day - 1) // 7 + 1,
    }
