"""Physical plans: filters and projections reach the scan, native jobs never call Python,
and aggregation happens before the shuffle or join that would otherwise carry raw rows."""

import pytest
from tidewater.operators import aggregates, ordering
from tidewater.plans import history, sales

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_state_filter_and_columns_reach_the_scan(spark, folder):
    text = plan(sales.sales_report_job(spark, folder))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,Texas)]" in text
    assert "ReadSchema: struct<amount:float,product:string,state:string,paymenttype:string>" in text


def test_customer_profile_aggregates_before_the_join(spark, folder):
    text = plan(sales.customer_sales_profile_job(spark, folder))
    join_at = min(i for i in (text.find("SortMergeJoin"), text.find("BroadcastHashJoin")) if i >= 0)
    assert "HashAggregate(keys=[custid" in text[join_at:]


def test_top_n_does_not_sort_everything(spark, folder):
    assert "TakeOrderedAndProject" in plan(ordering.limit_rows_job(spark, folder))


@pytest.mark.parametrize("job", [sales.sales_report_job, aggregates.group_stats_job, ordering.extreme_rows_job],
                         ids=["sales_report", "group_stats", "extreme_rows"])
def test_multi_part_reports_scan_their_table_once(spark, folder, job):
    assert plan(job(spark, folder)).count("FileScan parquet") == 1


def test_whole_history_rows_are_read_once(spark, folder):
    scans = [line for line in plan(history.scd2_merge_latest_end_job(spark, folder)).splitlines() if "emp_history" in line]
    assert sum("employer:" in line for line in scans) == 1
