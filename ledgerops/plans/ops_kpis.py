"""Consultation-operations KPIs over the enriched consultations (one row per case).

Rates are shares of consultation counts; resolution-time statistics use the
calendar hours of resolved consultations (status exactly 'done') that have a
resolution time. Rates and percentiles take ``by``, the columns to slice them by.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerops.functions import business_time as B
from ledgerops.functions import rules as R
from ledgerops.operators.combine import share_of_total
from ledgerops.operators.metrics import count_true, exact_percentiles, ratio

HOURS_COLUMN = "calendar_resolution_hours"
RESOLVED_COLUMN = "is_resolved"


def resolved_hours() -> Column:
    """Calendar hours of resolved rows, NULL otherwise (percentiles skip NULLs)."""
    return F.when(F.col(RESOLVED_COLUMN), F.col(HOURS_COLUMN))


def consultation_resolution_rate(ec: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return ec.groupBy(*by).agg(count_true(F.col(RESOLVED_COLUMN)).alias("resolved_consultations"),
                  F.count(F.lit(1)).alias("total_consultations")) \
        .withColumn("resolution_rate", ratio(F.col("resolved_consultations"), F.col("total_consultations")))


def resolution_time_percentiles(ec: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    p = exact_percentiles(resolved_hours(), [0.5, 0.9])
    return ec.groupBy(*by).agg(F.count(resolved_hours()).alias("resolved_counted"), p.alias("_p")) \
        .select(*by, "resolved_counted", F.col("_p")[0].alias("median_hours"), F.col("_p")[1].alias("p90_hours"))


def sla_breach_rate(ec: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return ec.groupBy(*by).agg(count_true(F.col("is_sla_breached")).alias("breached_consultations"),
                  count_true(F.col(RESOLVED_COLUMN)).alias("resolved_consultations")) \
        .withColumn("breach_rate", ratio(F.col("breached_consultations"), F.col("resolved_consultations")))


def stuck_queue_rate(ec: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    category = F.col("status_category")
    return ec.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_consultations"),
        count_true(F.col("is_stuck")).alias("stuck"),
        count_true(category == "open_payment_blocked").alias("payment_blocked"),
        count_true(category == "open_waiting_customer").alias("waiting_customer"),
        count_true(category == "open_active").alias("open_active"),
    ).withColumn("stuck_rate", ratio(F.col("stuck"), F.col("total_consultations"))) \
     .withColumn("payment_blocked_share_of_stuck", ratio(F.col("payment_blocked"), F.col("stuck")))


def on_time_resolution_rate(ec: DataFrame, limit_hours: float = R.SLA_BREACH_HOURS, by: Sequence[str] = ()) -> DataFrame:
    """North-star KPI, over all consultations and over resolved ones."""
    return ec.groupBy(*by).agg(
        count_true(R.on_time(F.col(HOURS_COLUMN), F.col(RESOLVED_COLUMN), limit_hours)).alias("on_time"),
        F.count(F.lit(1)).alias("total_consultations"),
        count_true(F.col(RESOLVED_COLUMN)).alias("resolved_consultations"),
    ).withColumn("rate_over_all", ratio(F.col("on_time"), F.col("total_consultations"))) \
     .withColumn("rate_over_resolved", ratio(F.col("on_time"), F.col("resolved_consultations")))


def consultation_status_distribution(ec: DataFrame) -> DataFrame:
    return ec.groupBy("status_category", "current_status").agg(F.count(F.lit(1)).alias("consultations")) \
        .withColumn("consultation_share", share_of_total("consultations"))


def sla_bucket_distribution(ec: DataFrame) -> DataFrame:
    return ec.where(F.col("sla_bucket").isNotNull()).groupBy("sla_bucket") \
        .agg(F.count(F.lit(1)).alias("consultations")) \
        .withColumn("consultation_share", share_of_total("consultations"))


def assignee_load(ec: DataFrame) -> DataFrame:
    """Per assignee (exact text): load, resolution and stuck rates, median resolved hours."""
    return ec.groupBy("assignee").agg(
        F.count(F.lit(1)).alias("consultations"),
        count_true(F.col(RESOLVED_COLUMN)).alias("_resolved"),
        count_true(F.col("is_stuck")).alias("_stuck"),
        exact_percentiles(resolved_hours(), [0.5]).alias("_p"),
    ).select("assignee", "consultations",
             ratio(F.col("_resolved"), F.col("consultations")).alias("resolution_rate"),
             ratio(F.col("_stuck"), F.col("consultations")).alias("stuck_rate"),
             F.col("_p")[0].alias("median_resolved_hours"))


def _trend_kpis(ec: DataFrame, by: str) -> DataFrame:
    return ec.groupBy(by).agg(
        F.count(F.lit(1)).alias("consultations"),
        count_true(F.col(RESOLVED_COLUMN)).alias("_resolved"),
        count_true(F.col("is_stuck")).alias("_stuck"),
        count_true(F.col("is_sla_breached")).alias("_breached"),
        count_true(R.on_time(F.col(HOURS_COLUMN), F.col(RESOLVED_COLUMN))).alias("_on_time"),
        exact_percentiles(resolved_hours(), [0.5, 0.9]).alias("_p"),
    ).select(by, "consultations",
             ratio(F.col("_resolved"), F.col("consultations")).alias("resolution_rate"),
             ratio(F.col("_stuck"), F.col("consultations")).alias("stuck_rate"),
             ratio(F.col("_breached"), F.col("_resolved")).alias("sla_breach_rate"),
             F.col("_p")[0].alias("median_resolution_hours"),
             F.col("_p")[1].alias("p90_resolution_hours"),
             ratio(F.col("_on_time"), F.col("consultations")).alias("on_time_rate"))


def monthly_ops_kpis(ec: DataFrame) -> DataFrame:
    return _trend_kpis(ec, "consultation_month")


def ops_kpis_by_lifecycle_stage(ec: DataFrame) -> DataFrame:
    return _trend_kpis(ec, "lifecycle_stage")


def assignee_monthly_scorecard(ec: DataFrame) -> DataFrame:
    return ec.groupBy("assignee", "consultation_month").agg(
        F.count(F.lit(1)).alias("consultations"),
        count_true(F.col(RESOLVED_COLUMN)).alias("resolved"),
        count_true(F.col("is_stuck")).alias("stuck"),
        count_true(F.col("is_sla_breached")).alias("sla_breached"),
        exact_percentiles(resolved_hours(), [0.5]).alias("_p"),
    ).select("assignee", "consultation_month", "consultations", "resolved", "stuck", "sla_breached",
             F.col("_p")[0].alias("median_resolved_hours"))


def timestamp_literal(value: _dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def latest_export(consultations: DataFrame) -> _dt.datetime | None:
    """The greatest exported_at of an extract: the moment it describes."""
    return consultations.agg(F.max("exported_at")).first()[0]


def stuck_backlog_ageing(ec: DataFrame, as_of: _dt.datetime,
                         limits=R.SLA_LIMITS_HOURS) -> DataFrame:
    """Stuck consultations opened by ``as_of``, per status category and age band.

    The age is the exact time from opening to ``as_of``; the bands reuse the
    SLA limits.
    """
    as_of_col = timestamp_literal(as_of)
    opened = F.col("consultation_timestamp")
    age_seconds = R.elapsed_seconds(opened, as_of_col)
    band = R.hours_band(age_seconds, [h * 3600 for h in limits])
    return ec.where(F.col("is_stuck") & (opened <= as_of_col)) \
        .groupBy("status_category", band.alias("age_band")).agg(
            F.count(F.lit(1)).alias("consultations"),
            F.min(opened).alias("oldest_consultation_date"))


# --- repeat contacts -----------------------------------------------------------

def repeat_contact_rate(per_order: DataFrame, threshold: int = R.REPEAT_CONTACT_THRESHOLD) -> DataFrame:
    """Among linked consultations, the share on an order with >= threshold consultations.

    Computed from the per-order counts: each order contributes its count to
    the linked total, and to the repeat total when the count reaches the
    threshold -- the same as counting the mart's linked rows, without the join.
    """
    n = F.col("order_consultation_count")
    return per_order.agg(F.sum(n).cast("long").alias("linked"),
                         F.sum(F.when(n >= threshold, n)).cast("long").alias("repeat")) \
        .select(F.coalesce("linked", F.lit(0)).alias("linked_consultations"),
                F.coalesce("repeat", F.lit(0)).alias("repeat_contact_consultations")) \
        .withColumn("repeat_contact_rate",
                    ratio(F.col("repeat_contact_consultations"), F.col("linked_consultations")))


def repeat_contact_rate_by_product(per_order: DataFrame, enriched_orders: DataFrame,
                                   threshold: int = R.REPEAT_CONTACT_THRESHOLD) -> DataFrame:
    """Repeat contact rate per product line of the linked order (NULL for dangling links)."""
    n = F.col("order_consultation_count")
    products = enriched_orders.select("order_id", "product_name")
    return per_order.join(products, "order_id", "left").groupBy("product_name").agg(
        F.sum(n).cast("long").alias("linked_consultations"),
        F.coalesce(F.sum(F.when(n >= threshold, n)), F.lit(0)).cast("long")
         .alias("repeat_contact_consultations"),
    ).withColumn("repeat_contact_rate",
                 ratio(F.col("repeat_contact_consultations"), F.col("linked_consultations")))


def orders_with_contact_counts(enriched_orders: DataFrame, per_order: DataFrame) -> DataFrame:
    """Every current order with its number of current consultations (0 if none)."""
    return enriched_orders.join(per_order, "order_id", "left") \
        .withColumn("consultation_count", F.coalesce(F.col("order_consultation_count"), F.lit(0)).cast("long"))


def repeat_order_rate(enriched_orders: DataFrame, per_order: DataFrame,
                      threshold: int = R.REPEAT_CONTACT_THRESHOLD) -> DataFrame:
    counted = orders_with_contact_counts(enriched_orders.select("order_id"), per_order)
    return counted.agg(count_true(F.col("consultation_count") >= threshold).alias("repeat_orders"),
                       F.count(F.lit(1)).alias("total_orders")) \
        .withColumn("repeat_order_rate", ratio(F.col("repeat_orders"), F.col("total_orders")))


def order_contact_histogram(enriched_orders: DataFrame, per_order: DataFrame) -> DataFrame:
    counted = orders_with_contact_counts(enriched_orders.select("order_id"), per_order)
    return counted.groupBy("consultation_count").agg(F.count(F.lit(1)).alias("orders")) \
        .withColumn("order_share", share_of_total("orders"))


def repeat_contact_orders(enriched_orders: DataFrame, ec: DataFrame,
                          threshold: int = R.REPEAT_CONTACT_THRESHOLD) -> DataFrame:
    """Work list of existing orders with >= threshold consultations."""
    contacts = ec.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("consultation_count"),
        count_true(F.col("is_stuck")).alias("stuck_consultations"),
        F.min("consultation_timestamp").alias("first_contact"),
        F.max("consultation_timestamp").alias("last_contact"),
    ).where(F.col("consultation_count") >= threshold)
    return enriched_orders.select("order_id", "customer_id", "product_name", "order_status") \
        .join(contacts, "order_id", "inner")


# --- business hours ----------------------------------------------------------

def business_resolution_hours(staged_consultations: DataFrame) -> DataFrame:
    """Resolution time in business hours (Mon-Fri 09-18 Europe/Berlin) and calendar hours."""
    start, end = F.col("consultation_timestamp"), F.col("resolution_timestamp")
    return staged_consultations.where(start.isNotNull() & end.isNotNull()).select(
        "consultation_id",
        R.elapsed_hours(start, end).alias("calendar_resolution_hours"),
        B.business_hours_between(start, end).alias("business_resolution_hours"),
    )


def business_hours_resolution_percentiles(staged_consultations: DataFrame) -> DataFrame:
    start, end = F.col("consultation_timestamp"), F.col("resolution_timestamp")
    hours = F.when(R.is_resolved(F.col("current_status")) & start.isNotNull() & end.isNotNull(),
                   B.business_hours_between(start, end))
    return staged_consultations.agg(F.count(hours).alias("resolved_counted"),
                                    exact_percentiles(hours, [0.5, 0.9]).alias("_p")) \
        .select("resolved_counted", F.col("_p")[0].alias("median_business_hours"),
                F.col("_p")[1].alias("p90_business_hours"))


#: Three working days of nine hours, as the calendar limit is three days.
BUSINESS_HOURS_LIMIT = 27


def business_hours_sla_breach_rate(staged_consultations: DataFrame, limit_hours: int = BUSINESS_HOURS_LIMIT) -> DataFrame:
    """Share of resolved consultations that took more than ``limit_hours`` business hours.

    A resolved consultation without a resolution time counts as resolved, not as breached.
    """
    start, end = F.col("consultation_timestamp"), F.col("resolution_timestamp")
    resolved = R.is_resolved(F.col("current_status"))
    hours = F.when(resolved & start.isNotNull() & end.isNotNull(), B.business_hours_between(start, end))
    return staged_consultations.agg(
        F.lit(limit_hours).cast("long").alias("business_hours_limit"),
        count_true(hours > limit_hours).alias("breached_consultations"),
        count_true(resolved).alias("resolved_consultations"),
    ).withColumn("breach_rate", ratio(F.col("breached_consultations"), F.col("resolved_consultations")))
