"""Tracing refunds booked for unknown orders to the paid orders whose refund was never booked.

A refund fits an order of the same currency and refunded amount that was paid
up to ninety days before. Of all fitting pairs, those with the fewest days between
come first, then the lower order ids; each refund and each order is used once.

Few amounts cover most refunds, so the pairs are far too many to list. They
needn't be: among pairs with the same days between, a refund date belongs to just
one payment date, and both sides are used up in order of their ids. How many pairs of
every two dates are taken therefore follows from the numbers per date alone, and
the pairs from each row's rank within its date.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerops.functions import rules as R

MAX_DAYS = 90
#: Pairs that one row of the plan stands for at most, which keeps its expansion small.
PAIRS_A_ROW = 10_000

_KIND = ["currency", "amount"]


def orphan_refunds(staged_invoices: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Refund invoices without an order id or with one that the order system does not know."""
    refunds = staged_invoices.where(F.col("invoice_type") == R.REFUND_INVOICE).select(
        F.col("order_id").alias("booked_order_id"), F.coalesce("invoice_refund_date", "invoice_date").alias("refund_date"),
        F.col("invoice_currency").alias("currency"), F.col("invoice_refund_amount").alias("amount"))
    known = order_ids.select(F.col("order_id").alias("booked_order_id"))
    named = refunds.where("booked_order_id is not null").join(known, "booked_order_id", "left_anti")
    return named.unionByName(refunds.where("booked_order_id is null"))


def unbooked_refunds(enriched_orders: DataFrame, staged_invoices: DataFrame) -> DataFrame:
    """Paid orders with a refund of which invoicing has no event."""
    booked = staged_invoices.where("invoice_refund_amount > 0 and order_id is not null").select("order_id").distinct()
    return enriched_orders.where(F.col("is_recognized_revenue") & (F.col("order_refund_amount") > 0)) \
        .join(booked, "order_id", "left_anti") \
        .select("order_id", "customer_id", F.col("order_paid_date").alias("paid_date"),
                F.col("order_currency").alias("currency"), F.col("order_refund_amount").alias("amount"))


def _ranked(rows: DataFrame, date: str, order: str, name: str) -> DataFrame:
    """Add the rank of each row, from 0, among those of its currency, amount and date."""
    return rows.withColumn(name, (F.row_number().over(Window.partitionBy(*_KIND, date).orderBy(order)) - 1).cast("long"))


def pairs_by_date(refunds: np.ndarray, orders: np.ndarray, max_days: int = MAX_DAYS) -> Iterator[tuple[int, int, int, int, int]]:
    """Which ranks are paired, from the numbers of refunds and of orders on consecutive days.

    Yields refund day, order day, first refund rank, first order rank and the number of pairs.
    """
    refunds_used, orders_used = np.zeros_like(refunds), np.zeros_like(orders)
    for days in range(min(max_days, len(refunds) - 1) + 1):
        paid = slice(0, len(orders) - days)
        taken = np.minimum((refunds - refunds_used)[days:], (orders - orders_used)[paid])
        for at in np.flatnonzero(taken):
            yield int(at) + days, int(at), int(refunds_used[at + days]), int(orders_used[at]), int(taken[at])
        refunds_used[days:] += taken
        orders_used[paid] += taken


def _pairing_plan(counts: DataFrame, max_days: int) -> DataFrame:
    """Per currency and amount, the ranks to pair; a group holds one row per date and side."""

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        days = pd.to_datetime(group["date"])
        first = days.min()
        at = (days - first).dt.days.to_numpy()
        sides = np.zeros((2, int(at.max()) + 1), np.int64)
        np.add.at(sides, (group["is_order"].to_numpy(int), at), group["n"].to_numpy())
        date = lambda day: (first + pd.Timedelta(days=day)).date()
        rows = [(group["currency"].iat[0], group["amount"].iat[0], date(refund), date(paid), refund_rank + done, order_rank + done,
                 min(PAIRS_A_ROW, n - done))
                for refund, paid, refund_rank, order_rank, n in pairs_by_date(*sides, max_days) for done in range(0, n, PAIRS_A_ROW)]
        return pd.DataFrame(rows, columns=["currency", "amount", "refund_date", "paid_date", "refund_rank", "order_rank", "n"])

    return counts.groupBy(*_KIND).applyInPandas(
        plan, "currency string, amount decimal(18,2), refund_date date, paid_date date, refund_rank long, order_rank long, n long")


def orphan_refund_matches(refunds: DataFrame, orders: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """One row per orphan refund with the order it is traced to, NULL if none is left that fits.

    Takes :func:`orphan_refunds` and :func:`unbooked_refunds`, best stored, as
    both are read for the plan and for the pairs. A NULL date, currency or amount never fits.
    """
    ranked_refunds = _ranked(refunds, "refund_date", "booked_order_id", "refund_rank")
    ranked_orders = _ranked(orders.dropna(subset=_KIND), "paid_date", "order_id", "order_rank")
    sides = [rows.dropna(subset=[*_KIND, date]).groupBy(*_KIND, F.col(date).alias("date")).agg(F.count(F.lit(1)).alias("n"))
             .withColumn("is_order", F.lit(is_order)) for rows, date, is_order in ((refunds, "refund_date", False), (orders, "paid_date", True))]
    plan = _pairing_plan(sides[0].unionByName(sides[1]), max_days)
    pairs = plan.withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1))).select(
        *_KIND, "refund_date", "paid_date", (F.col("refund_rank") + F.col("i")).alias("refund_rank"),
        (F.col("order_rank") + F.col("i")).alias("order_rank"))
    matches = pairs.join(ranked_orders, [*_KIND, "paid_date", "order_rank"])
    return ranked_refunds.join(matches, [*_KIND, "refund_date", "refund_rank"], "left").select(
        "booked_order_id", "refund_date", F.col("currency").alias("refund_currency"), F.col("amount").alias("refund_amount"),
        F.col("order_id").alias("matched_order_id"), "customer_id",
        R.day_difference(F.col("refund_date"), F.col("paid_date")).alias("days_after_payment"))
