"""The dashboard's KPIs: all of the metrics tree in one row, and sliced by every dimension."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgerops.functions import rules as R
from ledgerops.operators.combine import single_row
from ledgerops.operators.metrics import count_true, exact_percentiles, ratio
from ledgerops.plans.order_kpis import PAID, PARTIALLY_PAID

SCORECARD_COLUMNS = (
    "completion_rate", "partial_payment_rate", "median_payment_days", "p90_payment_days",
    "resolution_rate", "median_resolution_hours", "p90_resolution_hours", "sla_breach_rate",
    "stuck_rate", "repeat_contact_rate", "repeat_order_rate", "on_time_rate", "refund_rate",
)


ORDER_DIMENSIONS = ("product_name", "user_country", "order_revenue_month")
CONSULTATION_DIMENSIONS = ("consultation_month", "assignee", "consultation_type", "lifecycle_stage", "product_name", "order_status")


def _order_kpis(groups: GroupedData, threshold: int, keys: Sequence[str] = ()) -> DataFrame:
    """KPIs of groups of orders, each with its ``order_consultation_count``."""
    status = F.col("order_status")
    return groups.agg(
        F.count(F.lit(1)).alias("_orders"),
        count_true(status == PAID).alias("_paid"),
        count_true(status == PARTIALLY_PAID).alias("_partial"),
        count_true(F.col("order_refund_amount") > 0).alias("_refunded"),
        count_true(F.coalesce(F.col("order_consultation_count"), F.lit(0)) >= threshold).alias("_repeat_orders"),
        exact_percentiles(F.col("days_to_payment"), [0.5, 0.9]).alias("_lag"),
    ).select(
        *keys,
        ratio(F.col("_paid"), F.col("_orders")).alias("completion_rate"),
        ratio(F.col("_partial"), F.col("_orders")).alias("partial_payment_rate"),
        F.col("_lag")[0].alias("median_payment_days"),
        F.col("_lag")[1].alias("p90_payment_days"),
        ratio(F.col("_repeat_orders"), F.col("_orders")).alias("repeat_order_rate"),
        ratio(F.col("_refunded"), F.col("_orders")).alias("refund_rate"))


def _consultation_kpis(groups: GroupedData, keys: Sequence[str] = (), more: Mapping[str, Column] | None = None) -> DataFrame:
    """KPIs of groups of consultations; ``more`` are further aggregates."""
    resolved, hours = F.col("is_resolved"), F.col("calendar_resolution_hours")
    more = more or {}
    return groups.agg(
        F.count(F.lit(1)).alias("_cases"),
        count_true(resolved).alias("_resolved"),
        count_true(F.col("is_sla_breached")).alias("_breached"),
        count_true(F.col("is_stuck")).alias("_stuck"),
        count_true(R.on_time(hours, resolved)).alias("_on_time"),
        exact_percentiles(F.when(resolved, hours), [0.5, 0.9]).alias("_hours"),
        *[value.alias(name) for name, value in more.items()],
    ).select(
        *keys,
        ratio(F.col("_resolved"), F.col("_cases")).alias("resolution_rate"),
        F.col("_hours")[0].alias("median_resolution_hours"),
        F.col("_hours")[1].alias("p90_resolution_hours"),
        ratio(F.col("_breached"), F.col("_resolved")).alias("sla_breach_rate"),
        ratio(F.col("_stuck"), F.col("_cases")).alias("stuck_rate"),
        ratio(F.col("_on_time"), F.col("_cases")).alias("on_time_rate"),
        *more)


def ops_kpi_scorecard(enriched_orders: DataFrame, enriched_consultations: DataFrame,
                      per_order: DataFrame, threshold: int = R.REPEAT_CONTACT_THRESHOLD) -> DataFrame:
    """Three aggregations -- orders (at order grain), consultations and per-order
    contact counts -- each a single pass, combined into one row."""
    orders = _order_kpis(enriched_orders.join(per_order, "order_id", "left").groupBy(), threshold)
    cases = _consultation_kpis(enriched_consultations.groupBy())
    n = F.col("order_consultation_count")
    repeat = per_order.agg(
        ratio(F.sum(F.when(n >= threshold, n)), F.sum(n)).alias("_r"),
        F.sum(n).alias("_linked"),
    ).select(F.when(F.col("_linked") > 0, F.coalesce(F.col("_r"), F.lit(0.0)))
             .alias("repeat_contact_rate"))
    return single_row(orders, cases, repeat).select(*SCORECARD_COLUMNS)


SLICE = ("dimension", "dimension_value")


def _sliced(rows: DataFrame, dimensions: Sequence[str]) -> GroupedData:
    """``rows`` grouped by the values of each dimension in turn, and all of them as dimension 'all'."""
    slices = [F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("dimension_value")),
              *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("dimension_value")) for d in dimensions]]
    return rows.withColumn("_slice", F.explode(F.array(*slices))) \
        .groupBy(*[F.col(f"_slice.{c}").alias(c) for c in SLICE])


def kpis_by_dimension(enriched_orders: DataFrame, per_order: DataFrame, ops_mart: DataFrame,
                      threshold: int = R.REPEAT_CONTACT_THRESHOLD) -> DataFrame:
    """Every KPI of the scorecard for every value of every dimension, one row each.

    Order KPIs cover orders, the others the rows of the operations mart; each
    side is aggregated in one pass. Months read yyyy-MM-dd, NULL is a value of
    its own, and dimension 'all' holds the scorecard's figures (no row without
    any orders or consultations). A contact is a repeat by all consultations
    of its order, not only those of the slice.
    """
    orders = _order_kpis(_sliced(enriched_orders.join(per_order, "order_id", "left"), ORDER_DIMENSIONS), threshold, SLICE)
    count = F.col("order_consultation_count")
    cases = _consultation_kpis(_sliced(ops_mart, CONSULTATION_DIMENSIONS), SLICE, {
        "repeat_contact_rate": ratio(count_true(count >= threshold), F.count(count))})
    long = [kpis.unpivot([*SLICE], [c for c in kpis.columns if c not in SLICE], "kpi", "kpi_value") for kpis in (orders, cases)]
    return long[0].unionByName(long[1]).select("kpi", *SLICE, "kpi_value")
