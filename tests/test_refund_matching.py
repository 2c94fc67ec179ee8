"""Traced refunds against taking the fitting pairs one by one."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerops import jobs
from ledgerops.plans import refund_matching
from tests.conftest import assert_same_rows, data_dir

REFUNDS = "booked_order_id string, refund_date date, currency string, amount decimal(18,2)"
ORDERS = "order_id string, customer_id string, paid_date date, currency string, amount decimal(18,2)"


def one_by_one(refunds, orders):
    of_kind = defaultdict(list)
    for order in orders:
        of_kind[order[3:]].append(order)
    fitting = []
    for i, (booked, date, *kind) in enumerate(refunds):
        if None not in (date, *kind):
            fitting += [((date - o[2]).days, o[0], booked is not None, booked or "", i, o) for o in of_kind[tuple(kind)] if 0 <= (date - o[2]).days <= 90]
    matched, used = {}, set()
    for days, order_id, _, _, i, order in sorted(fitting):
        if i not in matched and order_id not in used:
            matched[i] = (order_id, order[1], days)
            used.add(order_id)
    return [(*refund, *matched.get(i, (None, None, None))) for i, refund in enumerate(refunds)]


@pytest.mark.parametrize("seed", range(3))
def test_pairs_equal_taking_them_one_by_one(spark, seed):
    # Few amounts and dates, so that most refunds compete for the same orders; all rows are made up.
    draw = random.Random(seed)
    date = lambda: dt.date(2025, 1, 1) + dt.timedelta(days=draw.choice([draw.randrange(12), draw.randrange(200)]))
    kind = lambda: (draw.choice(["EUR", "EUR", "CHF", None]), draw.choice([Decimal("49.00"), Decimal("49.00"), Decimal("9.50"), None]))
    refunds = [(draw.choice([None, f"x{draw.randrange(40)}"]), draw.choice([date(), date(), None]), *kind()) for _ in range(250)]
    refunds += refunds[:20]
    orders = [(f"{i:x}", f"c{i}", date(), *kind()) for i in range(180)]
    found = refund_matching.orphan_refund_matches(spark.createDataFrame(refunds, REFUNDS), spark.createDataFrame(orders, ORDERS))
    assert_same_rows(found.collect(), one_by_one(refunds, orders))
    assert found.where("matched_order_id is not null").count() > 50


def test_long_runs_of_pairs_are_cut(spark, monkeypatch):
    monkeypatch.setattr(refund_matching, "PAIRS_A_ROW", 7)
    day, kind = dt.date(2025, 5, 1), ("EUR", Decimal("5.00"))
    refunds, orders = [(f"{i:03}", day, *kind) for i in range(40)], [(f"{i:03}", "c", day, *kind) for i in range(33)]
    found = refund_matching.orphan_refund_matches(spark.createDataFrame(refunds, REFUNDS), spark.createDataFrame(orders, ORDERS)).collect()
    assert {r.booked_order_id: r.matched_order_id for r in found} == {f"{i:03}": f"{i:03}" if i < 33 else None for i in range(40)}


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_over_whole_tables(spark, tables):
    events = jobs.staged_invoices(spark, data_dir(tables)).collect()
    orders = jobs.enriched_orders(spark, data_dir(tables)).collect()
    known, booked = {o.order_id for o in orders}, {e.order_id for e in events if (e.invoice_refund_amount or 0) > 0}
    refunds = [(e.order_id, e.invoice_refund_date or e.invoice_date, e.invoice_currency, e.invoice_refund_amount)
               for e in events if e.invoice_type == "Refund Invoice" and e.order_id not in known]
    unbooked = [(o.order_id, o.customer_id, o.order_paid_date, o.order_currency, o.order_refund_amount)
                for o in orders if o.is_recognized_revenue and (o.order_refund_amount or 0) > 0 and o.order_id not in booked]
    assert_same_rows(jobs.orphan_refund_matches(spark, data_dir(tables)).collect(), one_by_one(refunds, unbooked))
