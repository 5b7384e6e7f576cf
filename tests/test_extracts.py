"""Extracts whose columns and types changed, read as one table."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from tillroll.sources.extracts import merged_schema, scan_extracts

WANTED = T.StructType().add("system", "string").add("no", "long").add("fee", "double").add("at", "timestamp_ntz").add("note", "string")


def store(spark, root, system, columns, *rows):
    spark.createDataFrame(list(rows), columns).coalesce(1).write.mode("append").parquet(f"{root}/system={system}")


def test_missing_added_and_wider_columns(spark, scratch):
    root = f"{scratch}/extracts"
    noon = dt.datetime(2024, 3, 1, 12)
    store(spark, root, "A", "no int, fee float, at date", (1, 1.1, dt.date(2024, 1, 2)), (1, 1.1, dt.date(2024, 1, 2)), (None, None, None))
    store(spark, root, "A", "at timestamp_ntz, no long, fee double, version string", (noon, 2**40, 0.1, "v2"))
    store(spark, root, "7", "no long, note string, fee double, at timestamp_ntz", (3, "x", 1 / 3, noon))
    rows = scan_extracts(spark, root, WANTED, ("system",))
    assert rows.columns == [*WANTED.names, "version"] and [f.dataType for f in rows.schema][:5] == [f.dataType for f in WANTED]
    midnight = dt.datetime(2024, 1, 2)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        ("A", 1, 1.1, midnight, None, None), ("A", 1, 1.1, midnight, None, None), ("A", None, None, None, None, None),
        ("A", 2**40, 0.1, noon, None, "v2"), ("7", 3, 1 / 3, noon, "x", None)], key=str)
    plan = rows.where("system = 'A'").select("no")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "system#" in plan.split("PartitionFilters: ")[1] and "ReadSchema: struct<no:bigint>" in plan


def test_no_files_give_an_empty_table(spark, scratch):
    empty = scan_extracts(spark, f"{scratch}/nothing", WANTED)
    assert empty.schema == WANTED and empty.count() == 0


def test_types_that_cannot_be_joined_are_named():
    with pytest.raises(ValueError, match="column no holds bigint in some files and string in others"):
        merged_schema([T.StructType().add("no", "long"), T.StructType().add("no", "string")])
