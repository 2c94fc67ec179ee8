"""Hot keys and large groups of copies give the same results as a plain computation.

The extracts are made up for the test: one order carries a third of all
consultations, a third of the consultation rows are verbatim copies of a
single row, a block of cases has no order, and one invoice event is
redelivered many times.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal as D

from ledgerops.plans import ops_kpis
from ledgerops.plans.layers import ModelLayers
from ledgerops.sources.extracts import Extracts
from ledgerops.sources.schemas import SCHEMAS

T0 = dt.datetime(2025, 3, 3, 9, 0)


def skewed_extracts(spark) -> Extracts:
    orders = [(f"O{i}", f"C{i % 7}", "occ_monthly", T0, T0 + dt.timedelta(days=i % 40), "DE", "EUR",
               D("49.00"), D("0.00"), "paid", T0 + dt.timedelta(days=60)) for i in range(30)]
    cases = []
    for i in range(900):
        if i < 300:
            order = "O0"              # the hot order
        elif i < 400:
            order = None              # unlinked cases
        else:
            order = f"O{i % 29 + 1}" if i % 50 else "X404"   # some dangling links
        status = ["done", "paymentPending", "created", "canceled"][i % 4]
        cases.append((f"T{i}", f"C{i % 7}", order, T0, T0 + dt.timedelta(hours=i % 100), f"agent_{i % 5}",
                      "checkin", status, T0 + dt.timedelta(days=1)))
    cases += [cases[0]] * 450      # a third of all rows are one row, delivered again and again
    invoices = [(f"I{i}", f"O{i}", T0.date(), None, D("49.00"), "EUR", D("0.00"), "issued",
                 T0 + dt.timedelta(days=2)) for i in range(30)]
    invoices += [invoices[0]] * 400
    fx = [("CHF", D("1.0900")), ("EUR", D("1.0000"))]
    return Extracts(
        order_ledger=spark.createDataFrame(orders, SCHEMAS["order_ledger"]).repartition(7),
        invoice_events=spark.createDataFrame(invoices, SCHEMAS["invoice_events"]).repartition(7),
        consultations=spark.createDataFrame(cases, SCHEMAS["consultations"]).repartition(7),
        fx_rates=spark.createDataFrame(fx, SCHEMAS["fx_rates"]),
    ), cases


def test_hot_order_and_copies(spark):
    extracts, cases = skewed_extracts(spark)
    m = ModelLayers(extracts)
    current = {c[0]: c for c in cases}            # one version per id; copies collapse
    per_order = Counter(c[2] for c in current.values() if c[2] is not None)
    mart = {r.consultation_id: r for r in m.ops_consultation_mart.collect()}
    assert len(mart) == len(current) == 900
    for cid, c in current.items():
        r = mart[cid]
        expected = per_order[c[2]] if c[2] is not None else None
        assert r.order_consultation_count == expected
        assert r.order_id == (c[2] if c[2] is not None and c[2].startswith("O") else None)
    rate = ops_kpis.repeat_contact_rate(m.consultations_per_order).first()
    linked = sum(per_order.values())
    repeat = sum(n for n in per_order.values() if n >= 3)
    assert (rate.linked_consultations, rate.repeat_contact_consultations) == (linked, repeat)
    groups = {(r.order_id, r.total_invoice_events) for r in m.invoice_groups.collect()}
    assert ("O0", 1) in groups and len(groups) == 30
    load = {r.assignee: r.consultations for r in ops_kpis.assignee_load(m.enriched_consultations).collect()}
    expected_load = defaultdict(int)
    for c in current.values():
        expected_load[c[5]] += 1
    assert load == dict(expected_load)
