"""Staging and intermediate models.

Staging renames and types the current state of each extract; the
intermediate layer adds EUR amounts, revenue periods, flags and bands. Each
model is a pure function of DataFrames and stays lazy: Spark fuses the chain
of projections into one stage per input.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerops.functions import rules as R
from ledgerops.sources.extracts import (current_consultations, current_orders,
                                        invoice_event_rows)

LOCAL_SUM = T.DecimalType(38, 2)


# --- staging ---------------------------------------------------------------

def staged_orders(order_ledger: DataFrame) -> DataFrame:
    """Current orders with both timestamps split into timestamp and date."""
    return stage_order_rows(current_orders(order_ledger))


def stage_order_rows(order_rows: DataFrame, keep_version: bool = False) -> DataFrame:
    """The staging projection applied to order rows as they are (any version)."""
    return order_rows.select(
        "order_id", "customer_id", "product_name",
        F.col("order_date").alias("order_timestamp"),
        F.to_date("order_date").alias("order_date"),
        F.col("order_paid_date").alias("order_paid_timestamp"),
        F.to_date("order_paid_date").alias("order_paid_date"),
        "user_country", "order_currency", "order_amount",
        F.col("refund_amount").alias("order_refund_amount"),
        "order_status",
        *(_version_column(order_rows) if keep_version else []),
    )


def staged_invoices(invoice_events: DataFrame) -> DataFrame:
    """Distinct invoice events with their type and text surrogate key."""
    return stage_invoice_rows(invoice_event_rows(invoice_events))


def stage_invoice_rows(rows: DataFrame, keep_version: bool = False) -> DataFrame:
    """The invoice staging projection applied to event rows as they are."""
    return rows.select(
        R.invoice_surrogate_key(F.col("order_id"), F.col("invoice_id"), F.col("invoice_status"),
                                F.col("refund_amount")).alias("invoice_sk"),
        "invoice_id", "order_id", "invoice_date",
        F.col("refund_date").alias("invoice_refund_date"),
        F.col("total_invoice_gross").alias("invoice_gross_amount"),
        "invoice_currency",
        F.col("refund_amount").alias("invoice_refund_amount"),
        "invoice_status",
        R.invoice_type(F.col("total_invoice_gross"), F.col("refund_amount")).alias("invoice_type"),
        *(_version_column(rows) if keep_version else []),
    )


def staged_consultations(consultations: DataFrame) -> DataFrame:
    """Current consultations with both timestamps split into timestamp and date."""
    return stage_consultation_rows(current_consultations(consultations))


def stage_consultation_rows(rows: DataFrame, keep_version: bool = False) -> DataFrame:
    """The staging projection applied to consultation rows as they are (any version)."""
    return rows.select(
        "consultation_id", "customer_id", "order_id",
        F.col("consultation_date").alias("consultation_timestamp"),
        F.to_date("consultation_date").alias("consultation_date"),
        F.col("resolution_time").alias("resolution_timestamp"),
        F.to_date("resolution_time").alias("resolution_date"),
        "assignee", "consultation_type", "current_status",
        *(_version_column(rows) if keep_version else []),
    )


def customer_country_dimension(order_ledger: DataFrame) -> DataFrame:
    """Distinct (customer, country) pairs of current orders; NULLs are values."""
    return current_orders(order_ledger).select("customer_id", "user_country").distinct()


# --- intermediate -------------------------------------------------------------

def enriched_orders(staged: DataFrame, rates: Mapping[str, object]) -> DataFrame:
    """Orders with EUR amounts, net revenue, revenue period, recognition flag and payment lag."""
    amount_eur = R.to_eur(F.col("order_amount"), F.col("order_currency"), rates)
    refund_eur = R.to_eur(F.col("order_refund_amount"), F.col("order_currency"), rates)
    revenue_date = F.coalesce(F.col("order_paid_date"), F.col("order_date"))
    days = R.day_difference(F.col("order_paid_date"), F.col("order_date"))
    return staged.select(
        "order_id", "customer_id", "product_name", "order_timestamp", "order_date",
        "order_paid_timestamp", "order_paid_date", "user_country", "order_currency",
        "order_amount", amount_eur.alias("order_amount_eur"),
        "order_refund_amount", refund_eur.alias("order_refund_amount_eur"),
        "order_status",
        revenue_date.alias("order_revenue_date"),
        R.month_start(revenue_date).alias("order_revenue_month"),
        F.col("order_paid_date").isNotNull().alias("is_recognized_revenue"),
        days.alias("days_to_payment"),
        (F.col("order_amount") - F.col("order_refund_amount")).alias("order_net_revenue"),
        (amount_eur - refund_eur).cast(R.EUR_AMOUNT).alias("order_net_revenue_eur"),
        R.payment_lag_bucket(days).alias("days_to_payment_bucket"),
        *_version_column(staged),
    )


def enriched_invoices(staged: DataFrame, rates: Mapping[str, object]) -> DataFrame:
    """Invoice events with EUR amounts, net revenue and revenue period."""
    gross_eur = R.to_eur(F.col("invoice_gross_amount"), F.col("invoice_currency"), rates)
    refund_eur = R.to_eur(F.col("invoice_refund_amount"), F.col("invoice_currency"), rates)
    revenue_date = F.coalesce(F.col("invoice_refund_date"), F.col("invoice_date"))
    return staged.select(
        "invoice_sk", "invoice_id", "order_id", "invoice_date", "invoice_refund_date",
        "invoice_gross_amount", gross_eur.alias("invoice_gross_amount_eur"),
        "invoice_currency",
        "invoice_refund_amount", refund_eur.alias("invoice_refund_amount_eur"),
        "invoice_status", "invoice_type",
        revenue_date.alias("invoice_revenue_date"),
        R.month_start(revenue_date).alias("invoice_revenue_month"),
        (F.col("invoice_gross_amount") - F.col("invoice_refund_amount")).alias("invoice_net_revenue"),
        (gross_eur - refund_eur).cast(R.EUR_AMOUNT).alias("invoice_net_revenue_eur"),
        *_version_column(staged),
    )


INVOICE_GROUP_KEYS = ("order_id", "invoice_date", "invoice_currency")


def _invoice_sums(local_sums_valid=None) -> list:
    def local(col):
        total = F.sum(col).cast(LOCAL_SUM)
        if local_sums_valid is None:
            return total
        return F.when(local_sums_valid, total)
    return [
        local("invoice_gross_amount").alias("invoice_gross_amount"),
        local("invoice_refund_amount").alias("invoice_refund_amount"),
        local("invoice_net_revenue").alias("invoice_net_revenue"),
        F.sum("invoice_gross_amount_eur").cast(R.EUR_AMOUNT).alias("invoice_gross_amount_eur"),
        F.sum("invoice_refund_amount_eur").cast(R.EUR_AMOUNT).alias("invoice_refund_amount_eur"),
        F.sum("invoice_net_revenue_eur").cast(R.EUR_AMOUNT).alias("invoice_net_revenue_eur"),
        F.count(F.lit(1)).alias("total_invoice_events"),
    ]


def invoice_groups(enriched: DataFrame) -> DataFrame:
    """Net the events of each (order, booking date, currency) into one invoice group.

    NULL keys form their own groups. The greatest id and dates are taken
    independently; sums skip NULLs, so a row with one NULL amount drops out of
    net but not out of gross or refund.
    """
    return enriched.groupBy(*INVOICE_GROUP_KEYS).agg(
        F.max("invoice_id").alias("invoice_id"),
        F.max("invoice_refund_date").alias("invoice_refund_date"),
        F.max("invoice_revenue_date").alias("invoice_revenue_date"),
        F.max("invoice_revenue_month").alias("invoice_revenue_month"),
        *_invoice_sums(),
    )


MIXED_CURRENCY = "MIXED"


def order_grain_currency(least: Column, greatest: Column) -> Column:
    """The currency of an order's events: the single one used, or 'MIXED'."""
    return F.when(least.isNull(), R.null_string()).when(least == greatest, least).otherwise(F.lit(MIXED_CURRENCY))


def order_grain_invoice_groups(enriched: DataFrame) -> DataFrame:
    """All events of one order netted into a single row.

    The booking date is the earliest one; the currency is the single one used,
    'MIXED' when several are, and then the local-currency sums are NULL while
    the EUR sums stay.
    """
    lo, hi = F.min("invoice_currency"), F.max("invoice_currency")
    single = lo == hi
    return enriched.groupBy("order_id").agg(
        F.min("invoice_date").alias("invoice_date"),
        order_grain_currency(lo, hi).alias("invoice_currency"),
        F.max("invoice_id").alias("invoice_id"),
        F.max("invoice_refund_date").alias("invoice_refund_date"),
        F.max("invoice_revenue_date").alias("invoice_revenue_date"),
        F.max("invoice_revenue_month").alias("invoice_revenue_month"),
        *_invoice_sums(local_sums_valid=lo.isNull() | single),
    )


def enriched_consultations(staged: DataFrame) -> DataFrame:
    """Consultations with status category, flags, lifecycle stage, hours, SLA band and breach."""
    status = F.col("current_status")
    hours = R.elapsed_hours(F.col("consultation_timestamp"), F.col("resolution_timestamp"))
    resolved = R.is_resolved(status)
    return (staged
            .withColumn("calendar_resolution_hours", hours)
            .select(
                "consultation_id", "customer_id", "order_id", "consultation_timestamp",
                "consultation_date",
                R.month_start(F.col("consultation_date")).alias("consultation_month"),
                "resolution_timestamp", "resolution_date", "assignee", "consultation_type",
                "current_status",
                F.col("order_id").isNotNull().alias("has_linked_order"),
                R.status_category(status).alias("status_category"),
                resolved.alias("is_resolved"),
                R.is_closed_unresolved(status).alias("is_closed_unresolved"),
                R.is_stuck(status).alias("is_stuck"),
                R.lifecycle_stage(F.col("consultation_type")).alias("lifecycle_stage"),
                "calendar_resolution_hours",
                R.sla_bucket(F.col("calendar_resolution_hours"), resolved).alias("sla_bucket"),
                R.sla_breached(F.col("calendar_resolution_hours"), resolved).alias("is_sla_breached"),
                *_version_column(staged),
            ))


def _version_column(df: DataFrame) -> list:
    """Columns carried through when a model is applied to version rows:
    ``exported_at`` and any bookkeeping column whose name starts with '_'."""
    return [F.col(c) for c in df.columns if c == "exported_at" or c.startswith("_")]
