"""Small hand-built extracts covering every reconciliation class and edge case.

All rows are made up for the tests. Orders are placed at 10:00; consultations
start 2026-01-05 09:00 UTC.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerops.sources.extracts import Extracts
from ledgerops.sources.schemas import SCHEMAS

EXPORT = dt.datetime(2026, 2, 1, 6, 0)


def _ts(day: str | None, hour: int = 10) -> dt.datetime | None:
    return None if day is None else dt.datetime.fromisoformat(day).replace(hour=hour)


def _d(day: str | None) -> dt.date | None:
    return None if day is None else dt.date.fromisoformat(day)


def _money(x) -> D | None:
    return None if x is None else D(str(x)).quantize(D("0.01"))


# order_id, customer, product, ordered, paid, country, currency, amount, refund, status
ORDERS = [
    ("O1", "C1", "occ_monthly", "2026-01-05", "2026-01-05", "DE", "EUR", 49, 0, "paid"),
    ("O2", "C2", "occ_bimonthly", "2025-12-06", "2026-01-05", "CH", "CHF", 44, 0, "paid"),
    ("O3", "C3", "occ_once", "2025-12-05", "2026-01-05", "DE", "EUR", 59, 0, "paid"),
    ("O4", "C1", "occ_monthly", "2025-11-06", "2026-01-05", "AT", "EUR", 49, 10, "partially_paid"),
    ("O5", "C4", "occ_monthly", "2025-10-07", "2026-01-05", "DE", "EUR", 49, 0, "paid"),
    ("O6", "C5", "occ_monthly", "2026-01-10", None, "DE", "EUR", 49, 0, "payment_due"),
    ("O7", "C6", "occ_monthly", "2025-10-06", "2026-01-05", "CH", "CHF", 49, 30, "partially_paid"),
    ("O8", "C7", "occ_monthly", "2026-01-12", "2026-01-11", "DE", "EUR", 49, 10, "paid"),
    ("O9", "C8", "occ_once", "2026-01-15", "2026-01-15", "DE", "EUR", 59, 59, "paid"),
    ("O10", "C9", "occ_monthly", "2026-01-16", "2026-01-16", "DE", "EUR", 49, None, "paid"),
]

# invoice_id, order_id, invoice_date, refund_date, gross, currency, refund, status
INVOICES = [
    ("I1", "O1", "2026-01-04", None, 49, "EUR", 0, "issued"),
    ("I2", "O2", "2026-01-05", None, 44, "EUR", 0, "issued"),
    ("I4", "O4", "2026-01-05", None, 49, "EUR", 0, "issued"),
    (None, "O4", "2026-01-05", "2026-02-02", 0, "EUR", 20, "refunded"),
    ("I5", "O5", "2026-01-05", None, 45, "EUR", 0, "issued"),
    ("I6", "O6", "2026-01-10", None, 49, "EUR", 0, "issued"),
    ("I7", "O7", "2026-01-05", None, 49, "CHF", 0, "issued"),
    (None, "O7", "2026-01-05", "2026-01-08", 0, "CHF", 10, "refunded"),
    (None, "O7", "2026-01-05", "2026-01-09", 0, "CHF", 20, "refunded"),
    ("I8", "O8", "2026-01-12", None, 49, "EUR", 0, "issued"),
    (None, "O8", "2026-01-20", "2026-01-20", 0, "EUR", 10, "refunded"),
    ("I10", "O10", "2026-01-16", None, 49, "EUR", 0, "issued"),
    (None, "X1", "2025-12-20", "2026-01-07", 0, "EUR", 20, "refunded"),
    ("I11", "X2", "2026-01-21", None, 0, "EUR", 0, "void"),
]

START = dt.datetime(2026, 1, 5, 9, 0)
# consultation_id, order_id, assignee, type, status, seconds to resolution
CONSULTATIONS = [
    ("T1", "O1", "a", "initial", "done", 86400),
    ("T2", "O1", "a", "checkin", "done", 259217),
    ("T3", "O1", "a", "renewal", "done", 259219),
    ("T4", "O2", "b", "imageUpload", "done", 604800),
    ("T5", "O2", "b", "repurchase", "done", None),
    ("T6", None, "b", "inquiry", "paymentPending", None),
    ("T7", "X9", "b", "askYourDoctor", "canceled", 360000),
    ("T8", "O3", None, "mid2mUpdate", "waitingCustomerResponse", None),
    ("T9", "O3", "a", "other", "created", None),
    ("T10", "O4", "a", None, None, 720000),
    ("T11", "O5", "b", "initial", "Done", 3600),
    ("T12", "O6", "a", "checkin", "done", 522),
]


def golden_extracts(spark) -> Extracts:
    orders = [(o, c, p, _ts(od), _ts(pd), cty, cur, _money(a), _money(r), st, EXPORT)
              for o, c, p, od, pd, cty, cur, a, r, st in ORDERS]
    invoices = [(i, o, _d(idt), _d(rd), _money(g), cur, _money(r), st, EXPORT)
                for i, o, idt, rd, g, cur, r, st in INVOICES]
    cons = [(cid, "C1", o, START, None if s is None else START + dt.timedelta(seconds=s), a, t, st, EXPORT)
            for cid, o, a, t, st, s in CONSULTATIONS]
    fx = [("CHF", D("1.0900")), ("EUR", D("1.0000"))]
    return Extracts(
        order_ledger=spark.createDataFrame(orders, SCHEMAS["order_ledger"]),
        invoice_events=spark.createDataFrame(invoices, SCHEMAS["invoice_events"]),
        consultations=spark.createDataFrame(cons, SCHEMAS["consultations"]),
        fx_rates=spark.createDataFrame(fx, SCHEMAS["fx_rates"]),
    )
