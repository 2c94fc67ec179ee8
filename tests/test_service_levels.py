"""Answers from the stored summary stay within their error of the exact ones."""

from __future__ import annotations

import pytest

from ledgerops import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["odd", "sf0.1"])
def test_every_range_of_months(spark, tables):
    cases = jobs.enriched_consultations(spark, data_dir(tables)).select(
        "consultation_month", "customer_id", "is_resolved", "calendar_resolution_hours").toPandas()
    months = sorted(cases["consultation_month"].unique())
    rows = {(r.from_month, r.to_month): r for r in jobs.service_levels_by_month_range(spark, data_dir(tables)).collect()}
    assert rows.keys() == {(a, b) for a in months for b in months if a <= b}
    for (first, last), row in rows.items():
        own = cases[(cases["consultation_month"] >= first) & (cases["consultation_month"] <= last)]
        resolved = own[own["is_resolved"].eq(True)]
        hours = resolved["calendar_resolution_hours"].dropna()
        assert (row.consultations, row.resolved_consultations) == (len(own), len(resolved))
        customers = own["customer_id"].nunique()
        assert abs(row.approx_customers - customers) <= 0.05 * customers
        for p, estimate in ((0.5, row.approx_median_hours), (0.9, row.approx_p90_hours)):
            if hours.empty:
                assert estimate is None
                continue
            assert (hours < estimate).sum() <= (p + 0.01) * len(hours)
            assert (hours > estimate).sum() <= (1 - p + 0.01) * len(hours)


def test_no_consultations(spark):
    from ledgerops.plans import service_levels

    cases = jobs.enriched_consultations(spark, data_dir("odd")).limit(0)
    assert service_levels.service_levels_by_month_range(service_levels.daily_service_levels(cases)).collect() == []
