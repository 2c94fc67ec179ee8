"""Reports on the revenue reconciliation and the invoicing ledger."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerops.functions import rules as R
from ledgerops.operators.combine import share_of_total, single_row
from ledgerops.operators.joins import attach_by_key
from ledgerops.operators.metrics import count_true, exact_percentiles, ratio



def _gap_sums() -> list:
    return [F.sum("revenue_diff_eur").alias("signed_gap_eur"), F.sum("absolute_revenue_diff_eur").alias("absolute_gap_eur")]


def revenue_gap_by_type(recon: DataFrame) -> DataFrame:
    """Rows, signed and absolute gap per discrepancy class, and its share of the absolute gap."""
    return recon.groupBy("discrepancy_type").agg(F.count(F.lit(1)).alias("row_count"), *_gap_sums()) \
        .withColumn("share_of_absolute_gap", share_of_total("absolute_gap_eur"))


def recognized_net_revenue(enriched_orders: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Net EUR revenue of paid orders, each order once (never from the reconciliation)."""
    paid = enriched_orders.where(F.col("is_recognized_revenue"))
    return paid.groupBy(*by).agg(F.sum("order_net_revenue_eur").alias("recognized_net_revenue_eur"))


def revenue_gap_total(recon: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    totals = single_row(recon.agg(*_gap_sums()), recognized_net_revenue(enriched_orders))
    return totals.withColumn("gap_share", ratio(F.col("signed_gap_eur"), F.col("recognized_net_revenue_eur")))


def monthly_revenue_gap(recon: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Per revenue month: signed and absolute gap against that month's recognised net revenue."""
    gaps = recon.groupBy("revenue_month").agg(*_gap_sums())
    recognized = recognized_net_revenue(enriched_orders, ("order_revenue_month",)) \
        .withColumnRenamed("order_revenue_month", "revenue_month")
    return gaps.join(recognized, "revenue_month", "left") \
        .withColumn("gap_share", ratio(F.col("signed_gap_eur"), F.col("recognized_net_revenue_eur")))


def revenue_gap_by_month_and_type(recon: DataFrame) -> DataFrame:
    return recon.groupBy("revenue_month", "discrepancy_type").agg(
        F.count(F.lit(1)).alias("row_count"), *_gap_sums(),
        count_true(F.col("is_reconciled")).alias("reconciled_rows"))


def revenue_gap_by_product(recon: DataFrame) -> DataFrame:
    return recon.groupBy("product_name", "discrepancy_type").agg(F.count(F.lit(1)).alias("row_count"),
                                                                  *_gap_sums())


def currency_pair_gap(recon: DataFrame) -> DataFrame:
    return recon.groupBy("order_currency", "invoice_currency").agg(
        F.count(F.lit(1)).alias("row_count"),
        count_true(~F.col("is_reconciled")).alias("mismatched_rows"), *_gap_sums())


def invoice_lag_distribution(recon: DataFrame) -> DataFrame:
    return recon.groupBy("invoice_lag_bucket").agg(F.count(F.lit(1)).alias("row_count"),
                                                   F.sum("absolute_revenue_diff_eur").alias("absolute_gap_eur")) \
        .select("invoice_lag_bucket", "row_count", share_of_total("row_count").alias("row_share"),
                "absolute_gap_eur")


ORPHAN_NO_ORDER_ID = "no_order_id"
ORPHAN_ORDER_UNPAID = "order_unpaid"
ORPHAN_ORDER_UNKNOWN = "order_unknown"


def orphan_invoice_report(groups: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Invoice groups matching no paid order, with the reason."""
    orders = enriched_orders.select("order_id", F.col("is_recognized_revenue").alias("_paid"))
    joined = attach_by_key(groups.select("order_id", "invoice_date", "invoice_currency",
                                         "invoice_net_revenue_eur", "total_invoice_events"),
                           orders, "order_id")
    reason = (F.when(F.col("order_id").isNull(), ORPHAN_NO_ORDER_ID)
               .when(F.col("_paid").isNotNull(), ORPHAN_ORDER_UNPAID)
               .otherwise(ORPHAN_ORDER_UNKNOWN))
    return joined.where(~F.coalesce(F.col("_paid"), F.lit(False))) \
        .select("order_id", "invoice_date", "invoice_currency", "invoice_net_revenue_eur",
                "total_invoice_events", reason.alias("orphan_reason"))


# --- invoicing ledger -----------------------------------------------------------

def invoiced_revenue_by_month(enriched_invoices: DataFrame) -> DataFrame:
    t = F.col("invoice_type")
    return enriched_invoices.groupBy("invoice_revenue_month").agg(
        F.count(F.lit(1)).alias("events"),
        count_true(t == R.REVENUE_INVOICE).alias("revenue_invoices"),
        count_true(t == R.REFUND_INVOICE).alias("refund_events"),
        F.sum("invoice_gross_amount_eur").alias("gross_eur"),
        F.sum("invoice_refund_amount_eur").alias("refund_eur"),
        F.sum("invoice_net_revenue_eur").alias("net_revenue_eur"))


def invoice_type_summary(enriched_invoices: DataFrame) -> DataFrame:
    return enriched_invoices.groupBy("invoice_type", "invoice_currency").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("invoice_gross_amount_eur").alias("gross_eur"),
        F.sum("invoice_refund_amount_eur").alias("refund_eur"))


def invoice_key_collisions(staged_invoices: DataFrame) -> DataFrame:
    """Surrogate keys carried by two or more events: the key cannot deduplicate."""
    return staged_invoices.where(F.col("invoice_sk").isNotNull()).groupBy("invoice_sk").agg(
        F.count(F.lit(1)).alias("event_count"), F.max("order_id").alias("order_id")) \
        .where(F.col("event_count") >= 2)


def refund_period_alignment(enriched_invoices: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Refunds booked in another month than their order's revenue month, per month pair."""
    refunds = enriched_invoices.where(F.col("invoice_refund_amount") > 0) \
        .select("order_id", F.col("invoice_revenue_month").alias("refund_month"),
                "invoice_refund_amount_eur")
    orders = enriched_orders.select("order_id", "order_revenue_month")
    paired = attach_by_key(refunds, orders, "order_id", "inner")
    misaligned = F.coalesce(F.col("refund_month") != F.col("order_revenue_month"), F.lit(True))
    return paired.where(misaligned).groupBy("order_revenue_month", "refund_month").agg(
        F.count(F.lit(1)).alias("refund_events"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("invoice_refund_amount_eur").alias("refund_amount_eur"))


def currency_consistency_violations(invoice_rows: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Events of known orders booked in another currency (NULL-aware, exact text)."""
    orders = enriched_orders.select("order_id", "order_currency")
    return attach_by_key(invoice_rows, orders, "order_id", "inner") \
        .where(~F.col("invoice_currency").eqNullSafe(F.col("order_currency"))) \
        .select("order_id", "invoice_id", "invoice_date", "order_currency", "invoice_currency",
                "total_invoice_gross", "refund_amount")


GRACE_DAYS = 2
PRIORITY_PRODUCT = "occ_once"


def uninvoiced_order_flags(enriched_orders: DataFrame, invoice_rows: DataFrame, as_of: _dt.date,
                           grace_days: int = GRACE_DAYS) -> DataFrame:
    """Paid orders with no revenue invoice dated up to ``grace_days`` after payment.

    Only orders whose grace period ended before ``as_of`` are flagged; one-off
    purchases are marked as priority. The invoice side is reduced to the first
    revenue-invoice date per order before the join, so each side has one row
    per order.
    """
    first_invoice = invoice_rows.where(F.col("total_invoice_gross") > 0).groupBy("order_id") \
        .agg(F.min("invoice_date").alias("_first_invoice"))
    deadline = F.date_add(F.col("order_paid_date"), grace_days)
    as_of_col = F.lit(as_of.isoformat()).cast("date")
    due = enriched_orders.where(F.col("order_paid_date").isNotNull() & (deadline < as_of_col))
    flagged = due.join(first_invoice, "order_id", "left") \
        .where(F.col("_first_invoice").isNull() | (F.col("_first_invoice") > deadline))
    return flagged.select(
        "order_id", "customer_id", "product_name", "order_paid_date", "order_net_revenue_eur",
        R.day_difference(as_of_col, deadline).alias("days_overdue"),
        F.coalesce(F.col("product_name") == PRIORITY_PRODUCT, F.lit(False)).alias("is_priority"))


def last_export_date(order_ledger: DataFrame) -> _dt.date | None:
    """Calendar date of the greatest exported_at: the default as-of of the flags."""
    return order_ledger.agg(F.to_date(F.max("exported_at"))).first()[0]


def revenue_gap_by_country(recon: DataFrame) -> DataFrame:
    """Revenue gap per customer country and discrepancy class (country of the order side;
    NULL for invoice groups without a paid order), to see where mismatches concentrate."""
    return recon.groupBy("user_country", "discrepancy_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        count_true(~F.col("is_reconciled")).alias("mismatched_rows"),
        *_gap_sums())


def refund_lag_by_product(enriched_invoices: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Days from payment to the refund booking, per product line.

    Refund events (refund amount above zero) of known orders, measured from
    the order's paid date to the event's revenue date (refund date, else
    booking date); unpaid orders give no lag. Median and P90 with linear
    interpolation, and the refunded EUR amount.
    """
    refunds = enriched_invoices.where(F.col("invoice_refund_amount") > 0) \
        .select("order_id", "invoice_revenue_date", "invoice_refund_amount_eur")
    orders = enriched_orders.select("order_id", "product_name", "order_paid_date")
    lag = R.day_difference(F.col("invoice_revenue_date"), F.col("order_paid_date"))
    return attach_by_key(refunds, orders, "order_id", "inner").groupBy("product_name").agg(
        F.count(F.lit(1)).alias("refund_events"),
        F.count(lag).alias("events_counted"),
        exact_percentiles(lag, [0.5, 0.9]).alias("_p"),
        F.sum("invoice_refund_amount_eur").alias("refund_amount_eur"),
    ).select("product_name", "refund_events", "events_counted", F.col("_p")[0].alias("median_days"),
             F.col("_p")[1].alias("p90_days"), "refund_amount_eur")
