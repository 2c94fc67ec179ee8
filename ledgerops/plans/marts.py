"""The two BI-facing marts: revenue reconciliation and the operations mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerops.functions import rules as R
from ledgerops.operators.joins import attach_by_key, full_outer_on_key

RECONCILIATION_COLUMNS = (
    "order_id", "revenue_month", "customer_id", "product_name", "order_date", "order_paid_date",
    "user_country", "order_currency", "order_amount_eur", "order_refund_amount_eur",
    "order_net_revenue_eur", "order_status", "invoice_id", "invoice_date", "invoice_currency",
    "invoice_gross_amount_eur", "invoice_refund_amount_eur", "invoice_net_revenue_eur",
    "total_invoice_events", "revenue_diff_eur", "invoice_lag_days", "discrepancy_type",
    "is_reconciled", "has_multiple_invoice_events", "invoice_lag_bucket",
    "absolute_revenue_diff_eur",
)


def paid_orders(enriched_orders: DataFrame) -> DataFrame:
    """Orders whose revenue is recognised: they carry a paid date, whatever the status."""
    return enriched_orders.where(F.col("is_recognized_revenue"))


def revenue_reconciliation(enriched_orders: DataFrame, groups: DataFrame) -> DataFrame:
    """Match paid orders to invoice groups, quantify each EUR gap and classify it.

    ``groups`` is either :func:`ledgerops.plans.models.invoice_groups` (one
    row per order, booking date and currency, so an order can appear several
    times, each part compared with the full order) or the order-grain groups.
    Unmatched rows of both sides are kept; the order side's id and revenue
    month win, else the group's.
    """
    orders = paid_orders(enriched_orders).select(
        "order_id", F.col("order_revenue_month"), "customer_id", "product_name", "order_date",
        "order_paid_date", "user_country", "order_currency", "order_amount_eur",
        "order_refund_amount_eur", "order_net_revenue_eur", "order_status")
    invoices = groups.select(
        "order_id", "invoice_revenue_month", "invoice_id", "invoice_date", "invoice_currency",
        "invoice_gross_amount_eur", "invoice_refund_amount_eur", "invoice_net_revenue_eur",
        "total_invoice_events")
    joined = full_outer_on_key(orders, invoices, "order_id")

    o_net, i_net = F.col("order_net_revenue_eur"), F.col("invoice_net_revenue_eur")
    diff = R.revenue_difference(o_net, i_net)
    lag = R.day_difference(F.col("invoice_date"), F.col("order_date"))
    return joined.select(
        "order_id",
        F.coalesce("order_revenue_month", "invoice_revenue_month").alias("revenue_month"),
        "customer_id", "product_name", "order_date", "order_paid_date", "user_country",
        "order_currency", "order_amount_eur", "order_refund_amount_eur", "order_net_revenue_eur",
        "order_status", "invoice_id", "invoice_date", "invoice_currency",
        "invoice_gross_amount_eur", "invoice_refund_amount_eur", "invoice_net_revenue_eur",
        "total_invoice_events",
        diff.alias("revenue_diff_eur"),
        lag.alias("invoice_lag_days"),
        R.discrepancy_type(o_net, i_net, F.col("order_currency"), F.col("invoice_currency"),
                           F.col("order_refund_amount_eur"),
                           F.col("invoice_refund_amount_eur")).alias("discrepancy_type"),
        R.is_reconciled(o_net, i_net).alias("is_reconciled"),
        (F.col("total_invoice_events") > 1).alias("has_multiple_invoice_events"),
        R.invoice_lag_bucket(lag).alias("invoice_lag_bucket"),
        F.abs(diff).alias("absolute_revenue_diff_eur"),
    )


ORDER_ATTRIBUTES = (
    "product_name", "order_status", "order_date", "order_revenue_date", "order_revenue_month",
    "days_to_payment", "days_to_payment_bucket", "is_recognized_revenue", "order_amount_eur",
    "order_net_revenue_eur", "order_refund_amount_eur",
)

OPS_MART_COLUMNS = (
    "consultation_id", "customer_id", "consultation_timestamp", "consultation_date",
    "consultation_month", "assignee", "consultation_type", "lifecycle_stage",
    "resolution_timestamp", "resolution_date", "current_status", "status_category",
    "is_resolved", "is_stuck", "is_closed_unresolved", "is_sla_breached", "has_linked_order",
    "calendar_resolution_hours", "sla_bucket", "order_consultation_count",
    "is_repeat_contact_order", "order_id") + ORDER_ATTRIBUTES


def consultations_per_order(enriched_consultations: DataFrame) -> DataFrame:
    """Current consultations per non-NULL order_id, whether or not the order exists."""
    return (enriched_consultations.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count("consultation_id").alias("order_consultation_count")))


def ops_consultation_mart(enriched_consultations: DataFrame, enriched_orders: DataFrame,
                          repeat_threshold: int = R.REPEAT_CONTACT_THRESHOLD) -> DataFrame:
    """Every consultation with its flags, its order's attributes and its order's contact count.

    The per-order count and the order attributes are first combined into one
    row per linked order id (both sides are one row per key), so the fact rows
    take part in a single join. A dangling link keeps its count but gets NULL
    order columns, order_id included.
    """
    counts = consultations_per_order(enriched_consultations)
    orders = enriched_orders.select(F.col("order_id"), F.col("order_id").alias("_matched_order_id"),
                                    *ORDER_ATTRIBUTES)
    per_order = counts.join(orders, on="order_id", how="left")
    joined = attach_by_key(enriched_consultations, per_order, "order_id")
    count = F.col("order_consultation_count")
    return joined.select(
        *[c for c in OPS_MART_COLUMNS[:OPS_MART_COLUMNS.index("order_consultation_count")]],
        count.alias("order_consultation_count"),
        (count >= repeat_threshold).alias("is_repeat_contact_order"),
        F.col("_matched_order_id").alias("order_id"),
        *ORDER_ATTRIBUTES,
    )
