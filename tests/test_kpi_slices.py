"""KPIs sliced by a dimension, on a few rows with hand-counted results."""

from __future__ import annotations

import pytest

from ledgerops import jobs
from ledgerops.plans import ops_kpis, order_kpis
from tests.conftest import data_dir


def test_order_kpis_by_product(spark):
    orders = spark.createDataFrame(
        [("occ_once", "paid", 1, 0), ("occ_once", "not_paid", None, 5), ("occ_monthly", "paid", 3, None), (None, "paid", 4, 2)],
        "product_name string, order_status string, days_to_payment int, order_refund_amount int")
    rates = {r.product_name: r.completion_rate for r in order_kpis.order_completion_rate(orders, ["product_name"]).collect()}
    assert rates == {"occ_once": 0.5, "occ_monthly": 1.0, None: 1.0}
    lags = {r.product_name: (r.orders_counted, r.median_days)
            for r in order_kpis.payment_collection_lag(orders, ["product_name"]).collect()}
    assert lags == {"occ_once": (1, 1.0), "occ_monthly": (1, 3.0), None: (1, 4.0)}
    assert order_kpis.refund_rate(orders).first().refund_rate == 0.5


def test_consultation_kpis_by_assignee(spark):
    cases = spark.createDataFrame(
        [("a", True, True, 50.0), ("a", True, False, 10.0), ("a", False, False, None), ("b", False, False, None)],
        "assignee string, is_resolved boolean, is_sla_breached boolean, calendar_resolution_hours double")
    breaches = {r.assignee: r.breach_rate for r in ops_kpis.sla_breach_rate(cases, by=["assignee"]).collect()}
    assert breaches == {"a": 0.5, "b": None}
    medians = {r.assignee: r.median_hours for r in ops_kpis.resolution_time_percentiles(cases, ["assignee"]).collect()}
    assert medians == {"a": 30.0, "b": None}


def test_slices_of_all_kpis_agree_with_the_scorecard(spark):
    tables = data_dir("sf0.001")
    rows = jobs.kpis_by_dimension(spark, tables).collect()
    found = {(r.kpi, r.dimension, r.dimension_value): r.kpi_value for r in rows}
    assert len(found) == len(rows)
    total = jobs.ops_kpi_scorecard(spark, tables).first().asDict()
    assert {kpi: found[kpi, "all", None] for kpi in total} == pytest.approx(total)
    by_product = order_kpis.order_completion_rate(jobs.enriched_orders(spark, tables), ["product_name"]).collect()
    assert {r.product_name: r.completion_rate for r in by_product} == {
        value: rate for (kpi, dimension, value), rate in found.items() if (kpi, dimension) == ("completion_rate", "product_name")}
    stages = ops_kpis.ops_kpis_by_lifecycle_stage(jobs.enriched_consultations(spark, tables)).collect()
    assert all(found["sla_breach_rate", "lifecycle_stage", r.lifecycle_stage] == r.sla_breach_rate for r in stages)
