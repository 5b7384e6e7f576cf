"""Physical plan shape: filters reach the scan, dimensions are broadcast, reports stay in the JVM."""

import os

from tillroll.operators import allocation, sales
from tillroll.operators.scans import carry_forward
from tillroll.plans import journal_jobs, sales_jobs, stored_facts
from tillroll.plans.sales_inputs import SalesInputs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushes_date_filter(spark, data_root):
    for job in (sales_jobs.filter_sales, sales_jobs.facet_options):
        plan = plan_of(job(spark, os.path.join(data_root, "sf0.001")))
        assert "GreaterThanOrEqual(c_date,2024-02-01" in plan and "LessThan(c_date,2024-04-01" in plan


def test_item_master_is_broadcast(spark, data_root):
    plan = plan_of(sales_jobs.lines_with_category(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_reports_have_no_python_and_no_single_partition(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for job in (sales_jobs.payment_report_monthly, sales_jobs.product_report_monthly, sales_jobs.facet_options,
                journal_jobs.store_channel_summary):
        plan = plan_of(job(spark, d))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "SinglePartition"):
            assert bad not in plan, (job.__name__, bad)


def test_facts_read_the_kept_lines_as_written(spark, data_root):
    facts = stored_facts.fact_tables(SalesInputs(spark, os.path.join(data_root, "sf0.001")))
    for name, rows in facts.items():
        assert "LeftAnti" not in plan_of(rows), name


def below(plan: str, operator: str) -> list[str]:
    """For each line of a plan that names the operator: the lines of its inputs."""
    lines = plan.splitlines()
    depth = [next((i for i, c in enumerate(x) if c.isalpha()), 0) for x in lines]
    found = [i for i, x in enumerate(lines) if operator in x]
    ends = [next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines)) for i in found]
    return ["\n".join(lines[i + 1:end]) for i, end in zip(found, ends)]


def test_markers_are_dealt_out_before_they_are_sorted(spark):
    rows = spark.range(10).selectExpr("'a' part", "id pos", "if(id % 3 = 0, struct(id r, 'x' no), null) mark")
    inputs = below(plan_of(carry_forward(rows, ["part"], "pos", "mark", tasks=3)), "SortAggregate")
    assert inputs and all("Exchange" in x for x in inputs)


def test_tenders_are_named_while_read_and_read_once(spark):
    raw = spark.range(1).selectExpr("'a' source_database", "'s' store_name", "'1' sales_no", "string(id) payment_name", "1D tender_amt", "timestamp_ntz'2024-01-01' c_date")
    assert "AS payment_type" in plan_of(sales.clean_payments(raw)).partition("Exchange")[2]
    keys = ["'s' store_name", "'1' sales_no", "date'2024-01-01' business_date"]
    net = spark.range(1).selectExpr(*keys, "cast(5 as decimal(38,6)) net_sales")
    tenders = spark.range(1).selectExpr(*keys, "'VISA' payment_type", "cast(3 as decimal(38,6)) tender", "cast(3 as decimal(38,6)) non_cash_total")
    allocated = allocation.cash_residual_allocation(net, tenders)
    assert plan_of(allocated).count("Range (") == 2
    assert sorted((r.payment_type, r.allocated) for r in allocated.collect()) == [("CASH", 2.0), ("VISA", 3.0)]
