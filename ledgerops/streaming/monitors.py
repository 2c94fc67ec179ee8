"""The live monitors, each a streaming aggregation and the summary of its state.

Every monitor is ``run_<name>(spark, source, store, ...)``: it streams the
extract(s) from ``source`` paths, keeps progress and state under
``store/checkpoint``, writes the current result after each micro-batch under
``store/totals`` and returns it. Calling it again with the same ``store``
resumes from the checkpoint and only processes new input.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerops.functions import rules as R
from ledgerops.plans.models import (enriched_consultations, enriched_invoices, enriched_orders,
                                    invoice_groups, stage_consultation_rows, stage_invoice_rows,
                                    stage_order_rows)
from ledgerops.plans.revenue_reports import GRACE_DAYS, PRIORITY_PRODUCT
from ledgerops.streaming.engine import newest_versions, read_extract_stream, run_totals


def _consultation_versions(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    rows = read_extract_stream(spark, source, "consultations", max_files)
    return enriched_consultations(stage_consultation_rows(rows, keep_version=True))


# --- consultation monitors ------------------------------------------------------------

def run_consultation_status_counts(spark: SparkSession, source: str, store: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Current consultations per status category."""
    versions = _consultation_versions(spark, source, max_files_per_trigger)
    newest = newest_versions(versions.select("consultation_id", "exported_at", "status_category"), "consultation_id")
    return run_totals(newest, store, lambda rows: rows.groupBy("status_category").agg(
        F.count(F.lit(1)).alias("consultations")))


def run_daily_sla_breaches(spark: SparkSession, source: str, store: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Resolved and breached consultations per resolution date, on each case's newest version."""
    versions = _consultation_versions(spark, source, max_files_per_trigger)
    newest = newest_versions(versions.select(
        "consultation_id", "exported_at", "resolution_date", "is_resolved", "is_sla_breached"), "consultation_id")
    return run_totals(newest, store, lambda rows: rows.where("is_resolved").groupBy("resolution_date").agg(
        F.count(F.lit(1)).alias("resolved"), F.count_if("is_sla_breached").alias("breached")))


def run_hourly_consultation_intake(spark: SparkSession, source: str, store: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Consultations opened per hour of their newest version's opening time."""
    versions = _consultation_versions(spark, source, max_files_per_trigger) \
        .withColumn("hour_start", R.start_of_hour(F.col("consultation_timestamp")))
    newest = newest_versions(versions.select("consultation_id", "exported_at", "hour_start", "order_id"), "consultation_id")
    return run_totals(newest, store, lambda rows: rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("consultations"), F.count("order_id").alias("linked")))


# --- order and invoice monitors --------------------------------------------------------

def run_recognized_revenue_by_month(spark: SparkSession, source: str, store: str,
                                    rates: Mapping[str, object],
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Recognised revenue per month, each order counted in its newest version only."""
    raw = read_extract_stream(spark, source, "order_ledger", max_files_per_trigger)
    versions = enriched_orders(stage_order_rows(raw, keep_version=True), rates)
    measures = {"amount_eur": "order_amount_eur", "refund_eur": "order_refund_amount_eur",
                "net_revenue_eur": "order_net_revenue_eur"}
    newest = newest_versions(versions.select(
        "order_id", "exported_at", "order_revenue_month", "is_recognized_revenue", *measures.values()), "order_id")
    return run_totals(newest, store, lambda rows: rows.where("is_recognized_revenue").groupBy("order_revenue_month").agg(
        F.count(F.lit(1)).alias("paid_orders"),
        *[F.sum(column).cast(R.EUR_AMOUNT).alias(name) for name, column in measures.items()]))


def run_invoice_group_totals(spark: SparkSession, source: str, store: str,
                             rates: Mapping[str, object],
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoice-group totals kept current as events arrive; redeliveries count once.

    Redeliveries are dropped by streaming deduplication over every column
    (state keyed by the full row), then a streaming aggregation keeps one
    running row per (order, booking date, currency).
    """
    rows = read_extract_stream(spark, source, "invoice_events", max_files_per_trigger).dropDuplicates()
    return run_totals(invoice_groups(enriched_invoices(stage_invoice_rows(rows), rates)), store, lambda groups: groups)


def run_uninvoiced_paid_orders(spark: SparkSession, order_source: str, invoice_source: str, store: str,
                               rates: Mapping[str, object], grace_days: int = GRACE_DAYS,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Paid orders still lacking a revenue invoice ``grace_days`` after payment.

    Both extracts stream into one aggregation per order: the newest order
    version and the earliest revenue-invoice date seen. The flags are evaluated
    on every order after each micro-batch, with the as-of date being the last
    export date seen -- so a flag disappears once a qualifying invoice or a
    newer order version has arrived.
    """
    orders = read_extract_stream(spark, order_source, "order_ledger", max_files_per_trigger)
    order_rows = enriched_orders(stage_order_rows(orders, keep_version=True), rates).select(
        "order_id", "customer_id", "product_name", "order_paid_date",
        "order_net_revenue_eur", "exported_at", F.lit(None).cast("date").alias("first_revenue_invoice"))
    invoices = read_extract_stream(spark, invoice_source, "invoice_events", max_files_per_trigger)
    invoice_rows = invoices.where((F.col("total_invoice_gross") > 0) & F.col("order_id").isNotNull()
                                  & F.col("invoice_date").isNotNull()).select(
        "order_id", F.lit(None).cast("string").alias("customer_id"),
        F.lit(None).cast("string").alias("product_name"), F.lit(None).cast("date").alias("order_paid_date"),
        F.lit(None).cast(R.EUR_AMOUNT).alias("order_net_revenue_eur"),
        F.lit(None).cast("timestamp_ntz").alias("exported_at"),
        F.col("invoice_date").alias("first_revenue_invoice"))
    merged = order_rows.unionByName(invoice_rows)
    fields = F.struct("customer_id", "product_name", "order_paid_date", "order_net_revenue_eur")
    state = merged.groupBy("order_id").agg(
        F.max_by(fields, "exported_at").alias("_order"), F.max("exported_at").alias("last_export"),
        F.min("first_revenue_invoice").alias("first_revenue_invoice"))

    def flagged(rows: DataFrame) -> DataFrame:
        orders = rows.where("last_export is not null").select("order_id", "_order.*", "first_revenue_invoice")
        as_of = F.lit(rows.agg(F.to_date(F.max("last_export"))).first()[0]).cast("date")
        deadline = F.date_add(F.col("order_paid_date"), grace_days)
        late = (deadline < as_of) & (F.col("first_revenue_invoice").isNull() | (F.col("first_revenue_invoice") > deadline))
        return orders.where(late).select(
            "order_id", "customer_id", "product_name", "order_paid_date", "order_net_revenue_eur",
            R.day_difference(as_of, deadline).alias("days_overdue"),
            F.coalesce(F.col("product_name") == PRIORITY_PRODUCT, F.lit(False)).alias("is_priority"))

    return run_totals(state, store, flagged)
