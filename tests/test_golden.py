"""Hand-checked expectations on the golden extracts (see tests/golden.py)."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from ledgerops.plans import order_kpis, ops_kpis, revenue_reports, scorecard
from ledgerops.plans.layers import ModelLayers
from tests.golden import golden_extracts


@pytest.fixture(scope="module")
def layers(spark):
    return ModelLayers(golden_extracts(spark))


def test_payment_lag_buckets(layers):
    rows = {r.order_id: (r.days_to_payment, r.days_to_payment_bucket)
            for r in layers.enriched_orders.collect()}
    assert rows == {
        "O1": (0, "b. 0-30 days"), "O2": (30, "b. 0-30 days"), "O3": (31, "c. 31-60 days"),
        "O4": (60, "c. 31-60 days"), "O5": (90, "d. 61-90 days"), "O6": (None, "e. Unpaid"),
        "O7": (91, "f. 90+ days"), "O8": (-1, "a. Invalid"), "O9": (0, "b. 0-30 days"),
        "O10": (0, "b. 0-30 days"),
    }


def test_reconciliation_classes(layers):
    got = sorted(((r.order_id, str(r.invoice_date), r.discrepancy_type[0], r.is_reconciled,
                   r.total_invoice_events, r.invoice_lag_bucket[0], r.revenue_diff_eur)
                  for r in layers.revenue_reconciliation.collect()))
    expected = sorted([
        ("O1", "2026-01-04", "6", True, 1, "b", D("0")),
        ("O2", "2026-01-05", "4", False, 1, "b", D("3.96")),
        ("O3", "None", "3", False, None, "a", D("59")),
        ("O4", "2026-01-05", "5", False, 2, "c", D("10")),
        ("O5", "2026-01-05", "7", False, 1, "d", D("4")),
        ("O6", "2026-01-10", "1", False, 1, "a", D("-49")),
        ("O7", "2026-01-05", "6", True, 3, "e", D("0")),
        ("O8", "2026-01-12", "5", False, 1, "b", D("-10")),
        ("O8", "2026-01-20", "7", False, 1, "b", D("49")),
        ("O9", "None", "3", False, None, "a", D("0")),
        ("O10", "2026-01-16", "1", False, 1, "b", D("-49")),
        ("X1", "2025-12-20", "2", False, 1, "a", D("20")),
        ("X2", "2026-01-21", "6", True, 1, "a", D("0")),
    ])
    assert got == expected


def test_gap_totals(layers):
    total = revenue_reports.revenue_gap_total(layers.revenue_reconciliation, layers.enriched_orders).first()
    assert total.signed_gap_eur == D("37.96")
    assert total.absolute_gap_eur == D("253.96")
    shares = revenue_reports.revenue_gap_by_type(layers.revenue_reconciliation).collect()
    assert abs(sum(r.share_of_absolute_gap for r in shares) - 1.0) < 1e-12


def test_order_grain_collapses_fan_out(layers):
    o8 = [r for r in layers.order_grain_reconciliation.collect() if r.order_id == "O8"]
    assert len(o8) == 1 and o8[0].is_reconciled and o8[0].total_invoice_events == 2


def test_consultation_flags(layers):
    rows = {r.consultation_id: r for r in layers.enriched_consultations.collect()}
    expect = {  # hours, sla band, breached, stuck
        "T1": (24.0, "a. same_day", False, False), "T2": (72.0, "b. within_3d", False, False),
        "T3": (72.01, "c. within_week", True, False), "T4": (168.0, "c. within_week", True, False),
        "T5": (None, "d. over_week", None, False), "T6": (None, None, False, True),
        "T7": (100.0, None, False, False), "T8": (None, None, False, True),
        "T9": (None, None, False, True), "T10": (200.0, "d. over_week", None, None),
        "T11": (1.0, None, False, False), "T12": (0.15, "a. same_day", False, False),
    }
    for cid, (hours, band, breached, stuck) in expect.items():
        r = rows[cid]
        assert (r.calendar_resolution_hours, r.sla_bucket, r.is_sla_breached, r.is_stuck) == \
            (hours, band, breached, stuck), cid
    assert rows["T10"].status_category == "unknown" and rows["T10"].lifecycle_stage == "7_other"
    assert rows["T11"].status_category == "unknown"


def test_ops_mart_dangling_link(layers):
    t7 = [r for r in layers.ops_consultation_mart.collect() if r.consultation_id == "T7"][0]
    assert t7.order_id is None and t7.has_linked_order and t7.order_consultation_count == 1
    t6 = [r for r in layers.ops_consultation_mart.collect() if r.consultation_id == "T6"][0]
    assert t6.order_consultation_count is None and t6.is_repeat_contact_order is None


def test_kpis(layers):
    eo, ec = layers.enriched_orders, layers.enriched_consultations
    assert order_kpis.order_completion_rate(eo).first().completion_rate == pytest.approx(0.7)
    assert order_kpis.partial_payment_rate(eo).first().partial_payment_rate == pytest.approx(0.2)
    lag = order_kpis.payment_collection_lag(eo).first()
    assert (lag.median_days, lag.p90_days) == (30.0, pytest.approx(90.2))
    assert ops_kpis.consultation_resolution_rate(ec).first().resolution_rate == pytest.approx(0.5)
    hours = ops_kpis.resolution_time_percentiles(ec).first()
    assert (hours.median_hours, hours.p90_hours) == (72.0, pytest.approx(129.604))
    assert ops_kpis.sla_breach_rate(ec).first().breach_rate == pytest.approx(2 / 6)
    stuck = ops_kpis.stuck_queue_rate(ec).first()
    assert (stuck.stuck, stuck.payment_blocked, stuck.waiting_customer, stuck.open_active) == (3, 1, 1, 1)
    rc = ops_kpis.repeat_contact_rate(layers.consultations_per_order).first()
    assert (rc.repeat_contact_consultations, rc.linked_consultations) == (3, 11)
    ro = ops_kpis.repeat_order_rate(eo, layers.consultations_per_order).first()
    assert (ro.repeat_orders, ro.total_orders) == (1, 10)
    on_time = ops_kpis.on_time_resolution_rate(ec).first()
    assert (on_time.on_time, on_time.rate_over_all, on_time.rate_over_resolved) == \
        (3, pytest.approx(0.25), pytest.approx(0.5))


def test_scorecard_matches_single_kpis(layers):
    card = scorecard.ops_kpi_scorecard(layers.enriched_orders, layers.enriched_consultations,
                                       layers.consultations_per_order).first()
    assert card.completion_rate == pytest.approx(0.7)
    assert card.repeat_contact_rate == pytest.approx(3 / 11)
    assert card.repeat_order_rate == pytest.approx(0.1)
    assert card.on_time_rate == pytest.approx(0.25)


def test_uninvoiced_flags(layers, spark):
    import datetime as dt
    from ledgerops.sources.extracts import invoice_event_rows
    flags = revenue_reports.uninvoiced_order_flags(
        layers.enriched_orders, invoice_event_rows(layers.extracts.invoice_events), dt.date(2026, 2, 1))
    got = {r.order_id: (r.days_overdue, r.is_priority) for r in flags.collect()}
    # O3 and O9 have no invoice; O7's invoice is the booking date before payment + 2 days.
    assert got == {"O3": (25, True), "O9": (15, True)}
