"""One entry point per query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the extracts as ``<name>.parquet``
(order_ledger, invoice_events, consultations, fx_rates). Each job reads
them with explicit schemas, builds its plan from the shared model layers and
returns the lazy result; only single figures such as the last export date and
the currency table are read beforehand. Jobs that store tables take the
location as ``target``; without one they write under the session's shared work
folder (see :mod:`ledgerops.sources.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerops.plans import (approx, controls, history, journeys, ledger_history, order_kpis, ops_kpis, refund_matching,
                             retention, revenue_reports, scorecard, service_levels)
from ledgerops.plans.churn import churn_risk_from_contacts as churn_score
from ledgerops.plans.incremental import ReconciliationStore
from ledgerops.plans.layers import ModelLayers
from ledgerops.plans.loading import load_extract
from ledgerops.plans.refresh import refresh_models
from ledgerops.sources.batch_store import BatchStore
from ledgerops.sources.extracts import (current_orders, invoice_event_rows, read_extract, read_extracts,
                                        table_path)
from ledgerops.sources.schemas import VERSION_KEYS
from ledgerops.sources.tables import job_folder, read_published, replace_tables, stored
from ledgerops.streaming import monitors
from ledgerops.streaming.engine import table_glob


def layers(spark: SparkSession, tables_dir: str) -> ModelLayers:
    return ModelLayers(read_extracts(spark, tables_dir))


# --- models and marts -------------------------------------------------------

def staged_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers(spark, tables_dir).staged_orders


def staged_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers(spark, tables_dir).staged_invoices


def staged_consultations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers(spark, tables_dir).staged_consultations


def customer_country_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers(spark, tables_dir).customer_country_dimension


def enriched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers(spark, tables_dir).enriched_orders


def enriched_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers(spark, tables_dir).enriched_invoices


def invoice_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers(spark, tables_dir).invoice_groups


def order_grain_invoice_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers(spark, tables_dir).order_grain_invoice_groups


def enriched_consultations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers(spark, tables_dir).enriched_consultations


def _replaced(spark: SparkSession, table: DataFrame, name: str, target: str | None) -> DataFrame:
    root = target or job_folder(spark, name)
    replace_tables(spark, {name: table}, root)
    return read_published(spark, root, name)


def revenue_reconciliation(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes the reconciliation table, replacing the previous one, and returns it."""
    return _replaced(spark, layers(spark, tables_dir).revenue_reconciliation, "revenue_reconciliation", target)


def order_grain_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers(spark, tables_dir).order_grain_reconciliation


def ops_consultation_mart(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes the operations mart, replacing the previous one, and returns it."""
    return _replaced(spark, layers(spark, tables_dir).ops_consultation_mart, "ops_consultation_mart", target)


# --- order KPIs ---------------------------------------------------------------

def order_completion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_kpis.order_completion_rate(layers(spark, tables_dir).enriched_orders)


def partial_payment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_kpis.partial_payment_rate(layers(spark, tables_dir).enriched_orders)


def payment_collection_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_kpis.payment_collection_lag(layers(spark, tables_dir).enriched_orders)


def payment_lag_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_kpis.payment_lag_by_product(layers(spark, tables_dir).enriched_orders)


def refund_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_kpis.refund_rate(layers(spark, tables_dir).enriched_orders)


def order_status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_kpis.order_status_distribution(layers(spark, tables_dir).enriched_orders)


def order_volume_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_kpis.order_volume_by_product(layers(spark, tables_dir).enriched_orders)


def payment_lag_bucket_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_kpis.payment_lag_bucket_distribution(layers(spark, tables_dir).enriched_orders)


def recognized_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_kpis.recognized_revenue_by_month(layers(spark, tables_dir).enriched_orders)


# --- consultation KPIs ----------------------------------------------------------

def consultation_resolution_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_kpis.consultation_resolution_rate(layers(spark, tables_dir).enriched_consultations)


def resolution_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_kpis.resolution_time_percentiles(layers(spark, tables_dir).enriched_consultations)


def sla_breach_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_kpis.sla_breach_rate(layers(spark, tables_dir).enriched_consultations)


def stuck_queue_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_kpis.stuck_queue_rate(layers(spark, tables_dir).enriched_consultations)


def on_time_resolution_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_kpis.on_time_resolution_rate(layers(spark, tables_dir).enriched_consultations)


def consultation_status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_kpis.consultation_status_distribution(layers(spark, tables_dir).enriched_consultations)


def sla_bucket_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_kpis.sla_bucket_distribution(layers(spark, tables_dir).enriched_consultations)


def assignee_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_kpis.assignee_load(layers(spark, tables_dir).enriched_consultations)


def monthly_ops_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_kpis.monthly_ops_kpis(layers(spark, tables_dir).enriched_consultations)


def ops_kpis_by_lifecycle_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_kpis.ops_kpis_by_lifecycle_stage(layers(spark, tables_dir).enriched_consultations)


def assignee_monthly_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_kpis.assignee_monthly_scorecard(layers(spark, tables_dir).enriched_consultations)


def stuck_backlog_ageing(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    as_of = ops_kpis.latest_export(m.extracts.consultations)
    return ops_kpis.stuck_backlog_ageing(m.enriched_consultations, as_of)


def repeat_contact_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_kpis.repeat_contact_rate(layers(spark, tables_dir).consultations_per_order)


def repeat_contact_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    return ops_kpis.repeat_contact_rate_by_product(m.consultations_per_order, m.enriched_orders)


def repeat_order_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    return ops_kpis.repeat_order_rate(m.enriched_orders, m.consultations_per_order)


def order_contact_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    return ops_kpis.order_contact_histogram(m.enriched_orders, m.consultations_per_order)


def repeat_contact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    return ops_kpis.repeat_contact_orders(m.enriched_orders, m.enriched_consultations)


def business_resolution_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_kpis.business_resolution_hours(layers(spark, tables_dir).staged_consultations)


def business_hours_resolution_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_kpis.business_hours_resolution_percentiles(layers(spark, tables_dir).staged_consultations)


def business_hours_sla_breach_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops_kpis.business_hours_sla_breach_rate(layers(spark, tables_dir).staged_consultations)


# --- revenue reports -------------------------------------------------------------

def revenue_gap_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_reports.revenue_gap_by_type(layers(spark, tables_dir).revenue_reconciliation)


def revenue_gap_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    return revenue_reports.revenue_gap_total(m.revenue_reconciliation, m.enriched_orders)


def monthly_revenue_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    return revenue_reports.monthly_revenue_gap(m.revenue_reconciliation, m.enriched_orders)


def revenue_gap_by_month_and_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_reports.revenue_gap_by_month_and_type(layers(spark, tables_dir).revenue_reconciliation)


def revenue_gap_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_reports.revenue_gap_by_product(layers(spark, tables_dir).revenue_reconciliation)


def currency_pair_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_reports.currency_pair_gap(layers(spark, tables_dir).revenue_reconciliation)


def invoice_lag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_reports.invoice_lag_distribution(layers(spark, tables_dir).revenue_reconciliation)


def orphan_invoice_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    return revenue_reports.orphan_invoice_report(m.invoice_groups, m.enriched_orders)


def invoiced_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_reports.invoiced_revenue_by_month(layers(spark, tables_dir).enriched_invoices)


def invoice_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_reports.invoice_type_summary(layers(spark, tables_dir).enriched_invoices)


def invoice_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_reports.invoice_key_collisions(layers(spark, tables_dir).staged_invoices)


def refund_period_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    return revenue_reports.refund_period_alignment(m.enriched_invoices, m.enriched_orders)


def currency_consistency_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    return revenue_reports.currency_consistency_violations(
        invoice_event_rows(m.extracts.invoice_events), m.enriched_orders)


def uninvoiced_order_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    as_of = revenue_reports.last_export_date(m.extracts.order_ledger)
    return revenue_reports.uninvoiced_order_flags(
        m.enriched_orders, invoice_event_rows(m.extracts.invoice_events), as_of)


# --- controls ----------------------------------------------------------------------

def extract_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    return controls.extract_validation_summary(
        current_orders(m.extracts.order_ledger), invoice_event_rows(m.extracts.invoice_events),
        m.enriched_consultations, m.rates)


def customer_country_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    return controls.customer_country_conflicts(current_orders(m.extracts.order_ledger))


def dangling_consultation_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    return controls.dangling_consultation_links(m.staged_consultations,
                                                current_orders(m.extracts.order_ledger))


# --- headline, history and approximate statistics ------------------------------------

def ops_kpi_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    return scorecard.ops_kpi_scorecard(m.enriched_orders, m.enriched_consultations,
                                       m.consultations_per_order)


def daily_open_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.daily_open_backlog(layers(spark, tables_dir).extracts.consultations)


def revenue_restatement_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    return history.revenue_restatement_by_month(m.extracts.order_ledger, m.rates)


def approx_resolution_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_resolution_time_percentiles(layers(spark, tables_dir).enriched_consultations)


def approx_payment_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_payment_lag_percentiles(layers(spark, tables_dir).enriched_orders)


def approx_assignee_median_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_assignee_median_hours(layers(spark, tables_dir).enriched_consultations)


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(layers(spark, tables_dir).enriched_consultations)


# --- loads, incremental stores and the daily refresh -----------------------------------
# These jobs write tables. With a ``target`` they replace or continue what an earlier
# call left there; without one they use a fresh folder under the session's shared
# work folder (spark.checkpoint.dir).

def _load(spark: SparkSession, tables_dir: str, entity: str, target: str | None) -> DataFrame:
    return load_extract(spark, table_path(tables_dir, entity), entity, target or job_folder(spark, f"load_{entity}"))


def load_order_extract(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return _load(spark, tables_dir, "order_ledger", target)


def load_invoice_extract(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return _load(spark, tables_dir, "invoice_events", target)


def load_consultation_extract(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return _load(spark, tables_dir, "consultations", target)


def _apply_batches(spark: SparkSession, tables_dir: str, entity: str, target: str | None) -> DataFrame:
    store = BatchStore(spark, target or job_folder(spark, f"store_{entity}"), VERSION_KEYS.get(entity))
    store.apply(read_extract(spark, table_path(tables_dir, entity), entity))
    return store.current()


def merge_order_versions(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return _apply_batches(spark, tables_dir, "order_ledger", target)


def merge_consultation_versions(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return _apply_batches(spark, tables_dir, "consultations", target)


def append_invoice_events(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return _apply_batches(spark, tables_dir, "invoice_events", target)


def daily_model_refresh(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return refresh_models(spark, read_extracts(spark, tables_dir), target or job_folder(spark, "model_refresh"))


# --- live monitors (Structured Streaming) ------------------------------------------------
# Each run takes in what is new in the extract(s) and returns the monitor's result;
# with the same ``target`` the next run resumes from there.

def stream_consultation_status_counts(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return monitors.run_consultation_status_counts(
        spark, table_glob(tables_dir, "consultations"), target or job_folder(spark, "stream_status_counts"))


def stream_daily_sla_breaches(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return monitors.run_daily_sla_breaches(
        spark, table_glob(tables_dir, "consultations"), target or job_folder(spark, "stream_sla_breaches"))


def stream_hourly_consultation_intake(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    return monitors.run_hourly_consultation_intake(
        spark, table_glob(tables_dir, "consultations"), target or job_folder(spark, "stream_intake"))


def stream_recognized_revenue_by_month(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    rates = layers(spark, tables_dir).rates
    return monitors.run_recognized_revenue_by_month(
        spark, table_glob(tables_dir, "order_ledger"), target or job_folder(spark, "stream_revenue"), rates)


def stream_invoice_group_totals(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    rates = layers(spark, tables_dir).rates
    return monitors.run_invoice_group_totals(
        spark, table_glob(tables_dir, "invoice_events"), target or job_folder(spark, "stream_invoice_groups"), rates)


def stream_uninvoiced_paid_orders(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    rates = layers(spark, tables_dir).rates
    return monitors.run_uninvoiced_paid_orders(
        spark, table_glob(tables_dir, "order_ledger"), table_glob(tables_dir, "invoice_events"),
        target or job_folder(spark, "stream_uninvoiced"), rates)


def churn_risk_from_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    return churn_score(m.enriched_orders, m.enriched_consultations, m.consultations_per_order)


# --- further reports ----------------------------------------------------------------

def revenue_gap_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_reports.revenue_gap_by_country(layers(spark, tables_dir).revenue_reconciliation)


def refund_lag_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    return revenue_reports.refund_lag_by_product(m.enriched_invoices, m.enriched_orders)


def reopened_consultations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.reopened_consultations(layers(spark, tables_dir).extracts.consultations)


def assignee_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.assignee_backlog_by_day(layers(spark, tables_dir).extracts.consultations)


def subscription_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.subscription_cohort_retention(layers(spark, tables_dir).staged_orders)


def kpis_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    return scorecard.kpis_by_dimension(m.enriched_orders, m.consultations_per_order, ops_consultation_mart(spark, tables_dir))


def discrepancy_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes the history table, replacing the previous one, and returns it."""
    m = layers(spark, tables_dir)
    runs = ledger_history.discrepancy_history(m.extracts.order_ledger, m.extracts.invoice_events, m.rates)
    return _replaced(spark, runs, "discrepancy_history", target)


def month_end_gap_clearance(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    ledgers = m.extracts.order_ledger, m.extracts.invoice_events
    return ledger_history.month_end_gap_clearance(*ledgers, m.rates, ledger_history.last_export_of(*ledgers))


def patient_journey_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    contacts = journeys.journey_contacts(layers(spark, tables_dir).enriched_consultations)
    return journeys.patient_journey_funnel(stored(contacts, "journey_contacts"))


def contact_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.contact_episodes(layers(spark, tables_dir).enriched_consultations)


def orphan_refund_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = layers(spark, tables_dir)
    refunds = refund_matching.orphan_refunds(m.staged_invoices, m.staged_orders)
    orders = refund_matching.unbooked_refunds(m.enriched_orders, m.staged_invoices)
    return refund_matching.orphan_refund_matches(stored(refunds, "orphan_refunds"), stored(orders, "unbooked_refunds"))


def service_levels_by_month_range(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Writes the daily summary, replacing the previous one, and answers every range of months from it."""
    daily = service_levels.daily_service_levels(layers(spark, tables_dir).enriched_consultations)
    return service_levels.service_levels_by_month_range(_replaced(spark, daily, "daily_service_levels", target))


def incremental_reconciliation(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Applies the months that ``target`` does not hold yet to its mart and returns the log of all batches."""
    m = layers(spark, tables_dir)
    store = ReconciliationStore(spark, target or job_folder(spark, "incremental_reconciliation"), m.rates)
    store.apply(m.extracts.order_ledger, m.extracts.invoice_events)
    return store.log()
