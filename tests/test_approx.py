"""Approximate statistics stay within their stated error against exact brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerops.plans import approx
from ledgerops.plans.layers import ModelLayers
from ledgerops.sources.extracts import read_extracts
from tests.conftest import data_dir


def exact(values, p):
    return float(np.quantile(np.asarray(values, dtype=float), p, method="linear"))


def within_rank_bound(value, values, p):
    lo, hi = exact(values, max(p - 0.01, 0.0)), exact(values, min(p + 0.01, 1.0))
    return lo - 1e-9 <= value <= hi + 1e-9


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def layers(spark, request):
    return ModelLayers(read_extracts(spark, data_dir(request.param)))


def test_resolution_and_payment_percentiles(layers):
    ec, eo = layers.enriched_consultations, layers.enriched_orders
    hours = [r[0] for r in ec.where(F.col("is_resolved") & F.col("calendar_resolution_hours").isNotNull())
             .select("calendar_resolution_hours").collect()]
    got = approx.approx_resolution_time_percentiles(ec).first()
    assert got.resolved_counted == len(hours)
    assert within_rank_bound(got.approx_median_hours, hours, 0.5)
    assert within_rank_bound(got.approx_p90_hours, hours, 0.9)
    days = [r[0] for r in eo.where(F.col("days_to_payment").isNotNull()).select("days_to_payment").collect()]
    lag = approx.approx_payment_lag_percentiles(eo).first()
    assert lag.orders_counted == len(days)
    assert within_rank_bound(lag.approx_median_days, days, 0.5)
    assert within_rank_bound(lag.approx_p90_days, days, 0.9)


def test_assignee_medians(layers):
    ec = layers.enriched_consultations
    rows = ec.select("assignee", F.when(F.col("is_resolved"), F.col("calendar_resolution_hours")).alias("h")).collect()
    groups: dict = {}
    for a, h in rows:
        groups.setdefault(a, []).append(h)
    got = {r.assignee: r for r in approx.approx_assignee_median_hours(ec).collect()}
    assert set(got) == set(groups)
    for a, hs in groups.items():
        values = [h for h in hs if h is not None]
        assert got[a].consultations == len(hs)
        if values:
            assert within_rank_bound(got[a].approx_median_resolved_hours, values, 0.5), a
        else:
            assert got[a].approx_median_resolved_hours is None


def test_distinct_customers(layers):
    ec = layers.enriched_consultations
    exact_counts = {r[0]: (r[1], r[2]) for r in ec.groupBy("consultation_month").agg(
        F.count(F.lit(1)), F.countDistinct("customer_id")).collect()}
    for r in approx.approx_distinct_customers_by_month(ec).collect():
        n, distinct = exact_counts[r.consultation_month]
        assert r.consultations == n
        assert abs(r.approx_customers - distinct) <= 0.05 * distinct


def test_percentiles_of_groups_of_every_size(spark):
    """One formula holds from a single value to far more than the rank grid has."""
    draw = np.random.default_rng(1)
    groups = {n: np.round(draw.exponential(50, n), 2) for n in (1, 2, 3, 7, 10, 99, 100, 101, 700, 999, 1000, 1001, 5000, 30_000)}
    rows = spark.createDataFrame([(n, float(v)) for n, values in groups.items() for v in values] + [(0, None)], "n long, v double")
    for row in approx.approx_percentiles_by(rows, "v", ["n"], [0.5, 0.9], "counted", ["median", "p90"]).collect():
        if row.n == 0:
            assert (row.counted, row.median, row.p90) == (0, None, None)
        elif row.n <= 1000:
            assert (row.median, row.p90) == (pytest.approx(exact(groups[row.n], 0.5)), pytest.approx(exact(groups[row.n], 0.9)))
        else:
            assert within_rank_bound(row.median, groups[row.n], 0.5) and within_rank_bound(row.p90, groups[row.n], 0.9)
