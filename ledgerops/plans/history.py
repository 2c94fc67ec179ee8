"""Reports rebuilt from the version history of the extracts.

Both reports need "the state as known at some moment", for every moment of a
range. Instead of materialising one snapshot per moment (days x entities
rows), each entity's versions are reduced to one per period and turned into
validity intervals [period, next period); counts per moment then follow from
+1/-1 deltas at interval edges and a running sum over the periods.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerops.functions import rules as R
from ledgerops.operators.intervals import latest_per_period, running_totals_by_day, with_next_period
from ledgerops.plans.models import enriched_orders, stage_order_rows

BACKLOG_MEASURES = ["known_consultations", "open_consultations", "payment_blocked"]


def daily_open_backlog(consultations: DataFrame) -> DataFrame:
    """Per calendar day: consultations known by the day's end, open ones, payment-blocked ones.

    Each consultation counts, on day D, in the state of its latest version
    exported before D + 1 day. Days run from the first to the last export
    date, every day included.
    """
    rows = consultations.where(F.col("consultation_id").isNotNull() & F.col("exported_at").isNotNull()) \
        .select("consultation_id", "current_status", "exported_at")
    daily = with_next_period(
        latest_per_period(rows, "consultation_id", F.to_date("exported_at"), "exported_at"),
        "consultation_id")
    status = F.col("current_status")
    # A version counts from its own day on and no longer from the next version's day.
    edges = F.array(F.struct(F.col("_period").alias("day"), F.lit(1).alias("sign")),
                    F.struct(F.col("_next_period").alias("day"), F.lit(-1).alias("sign")))
    sign = F.col("edge.sign")
    deltas = daily.withColumn("edge", F.explode(edges)).where(F.col("edge.day").isNotNull()).select(
        F.col("edge.day").alias("day"),
        sign.alias("known_consultations"),
        F.when(R.is_stuck(status), sign).otherwise(0).alias("open_consultations"),
        F.when(R.status_category(status) == "open_payment_blocked", sign).otherwise(0).alias("payment_blocked"))
    return running_totals_by_day(deltas, BACKLOG_MEASURES)


def revenue_restatement_by_month(order_ledger: DataFrame, rates: Mapping[str, object]) -> DataFrame:
    """How much each month's recognised revenue changed after its month-end close.

    At the close of month M (the first instant of M + 1) an order is in the
    state of its latest version exported before it, i.e. in an export month
    <= M. Per order, the latest version of each export month is valid for the
    close of every month from its export month up to (not including) the next
    export month holding a version; it counts at the close of its own revenue
    month when that month falls in this range. The ledger is read once: the current state is
    the last of these monthly versions.
    """
    rows = order_ledger.where(F.col("order_id").isNotNull() & F.col("exported_at").isNotNull())
    monthly = with_next_period(
        latest_per_period(rows, "order_id", R.month_start(F.to_date("exported_at")), "exported_at"),
        "order_id")
    enriched = enriched_orders(stage_order_rows(monthly, keep_version=True), rates)
    month = F.col("order_revenue_month")
    valid_at_close = (F.col("_period") <= month) & (F.col("_next_period").isNull() | (F.col("_next_period") > month))
    at_close = enriched.where(F.col("is_recognized_revenue") & valid_at_close).groupBy("order_revenue_month").agg(
        F.count(F.lit(1)).alias("orders_at_close"),
        F.sum("order_net_revenue_eur").alias("net_at_close_eur"))
    # The newest monthly version of an order (no later export month) is its current state.
    now = enriched.where(F.col("_next_period").isNull() & F.col("is_recognized_revenue")) \
        .groupBy("order_revenue_month").agg(
            F.count(F.lit(1)).alias("orders_now"),
            F.sum("order_net_revenue_eur").alias("net_now_eur"))
    zero = F.lit(0).cast(R.EUR_AMOUNT)
    both = at_close.join(now, "order_revenue_month", "full")
    net_close = F.coalesce(F.col("net_at_close_eur"), zero)
    net_now = F.coalesce(F.col("net_now_eur"), zero)
    return both.select(
        F.col("order_revenue_month").alias("revenue_month"),
        F.coalesce(F.col("orders_at_close"), F.lit(0)).cast("long").alias("orders_at_close"),
        F.coalesce(F.col("orders_now"), F.lit(0)).cast("long").alias("orders_now"),
        net_close.alias("net_at_close_eur"),
        net_now.alias("net_now_eur"),
        (net_now - net_close).cast(R.EUR_AMOUNT).alias("restatement_eur"))


def reopened_consultations(consultations: DataFrame) -> DataFrame:
    """Consultations that were resolved and later open again, per consultation month.

    From the version history: a consultation is reopened when some version
    with status 'done' is followed, at a later export, by a version in an open
    category. Two aggregates per consultation (first resolved export, last
    open export) answer it without ordering the versions, so the work combines
    map-side however many versions a consultation has. The month is that of
    the newest version's opening time.
    """
    rows = consultations.where(F.col("consultation_id").isNotNull() & F.col("exported_at").isNotNull())
    status, exported = F.col("current_status"), F.col("exported_at")
    per_case = rows.groupBy("consultation_id").agg(
        F.min(F.when(R.is_resolved(status), exported)).alias("_first_resolved"),
        F.max(F.when(R.is_stuck(status), exported)).alias("_last_open"),
        F.max_by(F.col("consultation_date"), exported).alias("_opened"))
    reopened = F.coalesce(F.col("_last_open") > F.col("_first_resolved"), F.lit(False))
    return per_case.groupBy(R.month_start(F.to_date("_opened")).alias("consultation_month")).agg(
        F.count(F.lit(1)).alias("consultations"),
        F.count_if(reopened).alias("reopened_consultations"),
    ).withColumn("reopen_rate", F.try_divide(F.col("reopened_consultations").cast("double"),
                                             F.col("consultations").cast("double")))


def assignee_backlog_by_day(consultations: DataFrame) -> DataFrame:
    """Open consultations per assignee, as known at each day's end, on the days it changed.

    Rebuilt from the version history like the daily backlog, but keyed by the
    assignee of each version (so a case moves between queues when a newer
    version names another agent). One row per (assignee, day) whose open count
    differs from the day before, with the new count and the change; the
    count holds until the assignee's next row. NULL and raw spellings of
    assignees are queues of their own.
    """
    rows = consultations.where(F.col("consultation_id").isNotNull() & F.col("exported_at").isNotNull()) \
        .select("consultation_id", "assignee", "current_status", "exported_at")
    daily = with_next_period(
        latest_per_period(rows, "consultation_id", F.to_date("exported_at"), "exported_at"),
        "consultation_id")
    open_versions = daily.where(R.is_stuck(F.col("current_status")))
    starts = open_versions.select("assignee", F.col("_period").alias("day"), F.lit(1).alias("change"))
    ends = open_versions.where(F.col("_next_period").isNotNull()) \
        .select("assignee", F.col("_next_period").alias("day"), F.lit(-1).alias("change"))
    per_day = starts.unionByName(ends).groupBy("assignee", "day") \
        .agg(F.sum("change").cast("long").alias("change")).where(F.col("change") != 0)
    w = Window.partitionBy("assignee").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("assignee", "day", F.sum("change").over(w).cast("long").alias("open_consultations"),
                          "change")
