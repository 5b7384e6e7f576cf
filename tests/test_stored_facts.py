"""Facts kept up to date by the days that a batch touches."""

import glob
import os

from pyspark.sql import functions as F
from tillroll.plans.stored_facts import RAW_TABLES, fact_days, fact_tables, read_facts, refresh_facts
from tillroll.plans.sales_inputs import SalesInputs


def test_refreshed_facts_equal_a_full_rebuild(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet").where("c_date is null or c_date < '2024-02-10'") for name in RAW_TABLES}
    now = F.coalesce(F.to_date("c_date").isin("2024-01-20", "2024-02-03"), F.lit(False))
    late = {name: now | F.lit(name == "pos_cancels") & F.coalesce(F.to_date("c_date") == "2024-01-09", F.lit(False)) for name in RAW_TABLES}
    refresh_facts(spark, {name: rows.where(~late[name]) for name, rows in tables.items()}, scratch)
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{scratch}/*_facts/day=*/*/*.parquet")}
    batch = {name: rows.where(late[name]) for name, rows in tables.items()}
    days = refresh_facts(spark, batch, scratch)
    assert days == ["2024-01-09", "2024-01-20", "2024-02-03"]
    new = set(glob.glob(f"{scratch}/*_facts/day=*/*/*.parquet")) - set(before)
    assert {p.split("day=")[1][:10] for p in new} == set(days) and all(os.path.getmtime(p) == t for p, t in before.items())

    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/all/{name}.parquet")
    rebuilt = fact_tables(SalesInputs(spark, f"{scratch}/all"))
    for _ in range(2):
        for name, facts in rebuilt.items():
            current = read_facts(spark, scratch, name).select(facts.columns)
            shown = [F.round(c, 6).alias(c) if t == "double" else c for c, t in facts.dtypes]
            assert current.select(shown).exceptAll(facts.select(shown)).isEmpty() and current.count() == facts.count()
        refresh_facts(spark, batch, scratch)  # once more changes nothing
    report = fact_days(spark, scratch, days)
    assert report.where("rewritten").count() == 3 and report.agg(F.sum("receipts")).first()[0] == rebuilt["receipt_facts"].count()


def test_a_late_cancellation_empties_its_day(spark, scratch):
    from test_sync_and_files import lines, row

    from tillroll.sources.tables import POS_CANCELS, POS_PAYMENTS

    none = {"pos_payments": spark.createDataFrame([], POS_PAYMENTS), "pos_cancels": spark.createDataFrame([], POS_CANCELS)}
    refresh_facts(spark, {"pos_lines": lines(spark, [row("S", "1", 1), row("S", "2", 2), row("S", "3", None)]), **none}, scratch)
    assert read_facts(spark, scratch, "receipt_facts").count() == 2
    sold = lines(spark, [row("S", "1", 1)])
    cancelled = sold.select(*[c for c in POS_CANCELS.names])
    assert refresh_facts(spark, {**none, "pos_lines": sold.limit(0), "pos_cancels": cancelled}, scratch) == ["2024-03-01"]
    assert [r.sales_no for r in read_facts(spark, scratch, "receipt_facts").collect()] == ["2"]
    assert refresh_facts(spark, {**none, "pos_lines": sold.limit(0)}, scratch) == []
