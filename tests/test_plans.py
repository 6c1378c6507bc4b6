"""Plan checks: pushed filters, pruned columns, no Python outside card reading, no cross joins."""

from conftest import data_dir
from transit_dw import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_plan_has_no_python_and_no_cartesian(spark):
    text = plan(jobs.fact_revenue(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scans_read_only_needed_columns_with_pushed_filters(spark):
    text = plan(jobs.advance_purchase_profile(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<paid_at:timestamp_ntz,route_id:bigint>" in text
    assert "IsNotNull(paid_at)" in text


def test_reports_have_no_cross_joins(spark):
    for job in (jobs.monthly_margin, jobs.origin_destination_matrix, jobs.passenger_trip_counts,
                jobs.validate_warehouse, jobs.orphan_references):
        text = plan(job(spark, data_dir("sf0.001")))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, job.__name__
