"""Searches of stored lines against a scan of the same lines."""

import collections
import datetime as dt
import glob
import os
import re
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll.operators.sales import search_rows
from tillroll.plans import sales_jobs as sj
from tillroll.sources import search_index, sinks

SCHEMA = "date date, outlet string, item string, qty double"
FIRST, SECOND, THIRD = (dt.date(2024, 1, d) for d in (1, 2, 3))
ROWS = [
    (FIRST, "Quay", "Spicy Ramen", 1.0), (FIRST, "Quay", "Tea", 12.5), (FIRST, "Quay", "Tea", 12.5),
    (SECOND, "Mall", "Ramen\tspicy", 2.0), (SECOND, None, None, None), (SECOND, "Mall", "100% _juice_ \\o/ ÉCLAIR", 3.0),
    (THIRD, "Mall", "Supercalifragilisticexpialidocious", 1.0), (THIRD, "", "a  b", 0.0),
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lines"))
    rows = spark.createDataFrame(ROWS, SCHEMA)
    search_index.store_days(rows, root, "date")
    return root, rows


def counted(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("text", ["", "  ", "ramen SPICY", "ea", "2.5 tea", "%", "_juice_ 100%", "\\o/", "éclair", "2024-01-02", "ramen tea", "nothing",
                                  "supercalifragilisticexpialidocious", "supercalifragilisticexpialidociously", "cali docious", "a b"])
@pytest.mark.parametrize("mode", ["tokens", "phrase"])
def test_same_lines_as_a_scan(spark, stored, text, mode):
    root, rows = stored
    assert counted(search_index.search(spark, root, text, mode)) == counted(search_rows(rows, text, mode=mode))


def test_only_days_with_all_tokens_are_read(spark, stored):
    root, _ = stored
    assert search_index.days_with(spark, root, "tea quay") == [FIRST]
    assert search_index.days_with(spark, root, "tea mall") == []
    plan = search_index.search(spark, root, "tea quay")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*day#\d+ = 2024-01-01", plan)


def test_endings_are_stored_in_order(spark, tmp_path):
    search_index.store_days(spark.range(3000).selectExpr("date'2024-01-01' as date", "concat('B', id * 7919 % 3000) as bill"), str(tmp_path), "date")
    for file in glob.glob(f"{tmp_path}/endings/day=*/run=*/*.parquet"):
        endings = pq.read_table(file, columns=["ending"], partitioning=None)["ending"].to_pylist()
        assert endings == sorted(endings)


def test_a_day_is_replaced(spark, tmp_path):
    root = str(tmp_path)
    search_index.store_days(spark.createDataFrame(ROWS, SCHEMA), root, "date")
    search_index.store_days(spark.createDataFrame([(FIRST, "Quay", "Coffee", 1.0)], SCHEMA), root, "date")
    assert search_index.days_with(spark, root, "tea") == []
    assert counted(search_index.search(spark, root, "quay")) == {(FIRST, "Quay", "Coffee", 1.0): 1}
    assert search_index.search(spark, root, "mall").count() == 3


def test_saved_searches(spark, data_root):
    folder = os.path.join(data_root, "odd")
    found = sj.saved_searches(spark, folder).collect()
    detail = sj.detail_report(spark, folder)
    want = collections.Counter((text, *r) for text in sj.SAVED_SEARCHES for r in search_rows(detail, text).collect())
    assert collections.Counter(tuple(r) for r in found) == want and want


def test_lines_and_their_words_come_from_one_pass(spark, scratch):
    ticket = F.udf(lambda: uuid.uuid4().hex).asNondeterministic()
    search_index.store_days(spark.range(5).select(F.lit(FIRST).alias("date"), ticket().alias("ticket")), scratch, "date")
    for line in sinks.read_parts(spark, scratch, "lines", "day").collect():
        assert search_index.search(spark, scratch, line.ticket).count() == 1
