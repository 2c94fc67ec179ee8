"""Physical-plan checks: no Python in batch queries, no cartesian products,
filters and column pruning reaching the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerops import jobs
from tests.conftest import data_dir

BATCH_QUERIES = [
    "revenue_reconciliation", "order_grain_reconciliation", "ops_consultation_mart",
    "revenue_gap_by_type", "revenue_gap_total", "monthly_revenue_gap", "ops_kpi_scorecard",
    "monthly_ops_kpis", "assignee_load", "business_resolution_hours", "uninvoiced_order_flags",
    "extract_validation_summary", "daily_open_backlog", "revenue_restatement_by_month",
    "repeat_contact_rate_by_product", "orphan_invoice_report", "churn_risk_from_contacts",
    "approx_assignee_median_hours",
]


def physical_plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_and_no_cartesian(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                      "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name} plans {forbidden}"


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = physical_plan(jobs.dangling_consultation_links(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_id)" in plan or "IsNotNull(order_id)" in plan
    plan = physical_plan(jobs.refund_rate(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("consultation" not in s for s in scans)
    # the refund KPI reads the key, the export time and the refund amount only
    assert all("order_status" not in s and "customer_id" not in s for s in scans)


def test_daily_backlog_reads_the_versions_once(spark):
    plan = physical_plan(jobs.daily_open_backlog(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("name", ["refund_period_alignment", "refund_lag_by_product", "currency_consistency_violations",
                                  "dangling_consultation_links", "extract_validation_summary"])
def test_hot_orders_are_spread_in_joins(spark, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert joins and all("_dealt" in line for line in joins)
