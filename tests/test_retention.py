"""Subscriber retention and the business-hours SLA, on a few rows with hand-counted results."""

from __future__ import annotations

import datetime as dt

from ledgerops import jobs
from ledgerops.plans.ops_kpis import business_hours_sla_breach_rate
from ledgerops.plans.retention import subscription_cohort_retention
from tests.conftest import data_dir


def test_retention_of_a_few_customers(spark):
    day = dt.date
    orders = spark.createDataFrame([
        ("a", "occ_monthly", day(2025, 1, 31)), ("a", "occ_monthly", day(2025, 1, 2)), ("a", "occ_monthly", day(2025, 3, 1)),
        ("b", "occ_bimonthly", day(2025, 1, 10)), ("c", "occ_bimonthly", day(2025, 3, 5)),
        ("d", "occ_once", day(2025, 1, 1)), (None, "occ_monthly", day(2025, 1, 1)), ("e", "occ_monthly", None),
    ], "customer_id string, product_name string, order_paid_date date")
    rows = {(r.cohort_month.month, r.month_number): (r.cohort_customers, r.active_customers, r.retention_rate)
            for r in subscription_cohort_retention(orders).collect()}
    assert rows == {(1, 0): (2, 2, 1.0), (1, 1): (2, 1, 0.5), (1, 2): (2, 1, 0.5), (3, 0): (1, 1, 1.0)}
    assert subscription_cohort_retention(orders.limit(0)).count() == 0


def test_cohorts_add_up_to_all_subscribers(spark):
    tables = data_dir("sf0.001")
    rows = jobs.subscription_cohort_retention(spark, tables).where("month_number = 0").collect()
    subscribers = jobs.staged_orders(spark, tables).where(
        "order_paid_date is not null and product_name in ('occ_monthly', 'occ_bimonthly')").select("customer_id").distinct()
    assert sum(r.cohort_customers for r in rows) == subscribers.where("customer_id is not null").count()
    assert all(r.retention_rate == 1.0 for r in rows)


def test_business_hours_breaches(spark):
    monday = dt.datetime(2025, 1, 13, 8, 0)  # 09:00 in Berlin
    cases = spark.createDataFrame([
        ("done", monday, dt.datetime(2025, 1, 15, 17, 0)),  # 27 hours: on time
        ("done", monday, dt.datetime(2025, 1, 16, 9, 0)),   # 28 hours
        ("done", monday, None), ("created", monday, dt.datetime(2025, 2, 16, 9, 0)),
    ], "current_status string, consultation_timestamp timestamp_ntz, resolution_timestamp timestamp_ntz")
    assert tuple(business_hours_sla_breach_rate(cases).first()) == (27, 1, 3, 1 / 3)
