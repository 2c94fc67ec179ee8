"""The churn-risk score against a plain-Python computation of the same definition."""

from __future__ import annotations

from collections import defaultdict

import pytest

from ledgerops.plans.churn import churn_risk_from_contacts
from ledgerops.plans.layers import ModelLayers
from ledgerops.sources.extracts import read_extracts
from tests.conftest import data_dir


def test_churn_score_brute_force(spark):
    m = ModelLayers(read_extracts(spark, data_dir("odd")))
    orders = m.enriched_orders.select("order_id", "customer_id", "days_to_payment").collect()
    cases = m.enriched_consultations.select("customer_id", "order_id", "is_stuck").collect()
    per_order = defaultdict(int)
    for c in cases:
        if c.order_id is not None:
            per_order[c.order_id] += 1
    stats = defaultdict(lambda: {"orders": 0, "repeat": 0, "late": 0, "cases": 0, "stuck": 0})
    for o in orders:
        if o.customer_id is None:
            continue
        s = stats[o.customer_id]
        s["orders"] += 1
        s["repeat"] += per_order.get(o.order_id, 0) >= 3
        s["late"] += o.days_to_payment is None or o.days_to_payment > 30
    for c in cases:
        if c.customer_id is None:
            continue
        s = stats[c.customer_id]
        s["cases"] += 1
        s["stuck"] += bool(c.is_stuck)
    got = {r.customer_id: r for r in churn_risk_from_contacts(
        m.enriched_orders, m.enriched_consultations, m.consultations_per_order).collect()}
    assert set(got) == set(stats)
    for cid, s in stats.items():
        repeat = s["repeat"] / s["orders"] if s["orders"] else 0.0
        late = s["late"] / s["orders"] if s["orders"] else 0.0
        stuck = s["stuck"] / s["cases"] if s["cases"] else 0.0
        score = 0.5 * repeat + 0.3 * stuck + 0.2 * late
        r = got[cid]
        assert (r.orders, r.consultations, r.repeat_contact_orders, r.stuck_consultations) == \
            (s["orders"], s["cases"], s["repeat"], s["stuck"])
        assert r.churn_risk_score == pytest.approx(score, abs=5e-5)
        assert r.risk_band == ("high" if r.churn_risk_score >= 0.5 else
                               "medium" if r.churn_risk_score >= 0.2 else "low")
