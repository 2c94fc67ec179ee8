"""Customer churn-risk score from operational friction.

Customers whose orders keep drawing consultations, whose cases sit stuck and
who pay late or not at all are the ones most likely to cancel a subscription.
The score combines three shares per customer, each between 0 and 1:

* repeat-contact share: orders with three or more consultations / orders
* stuck share: stuck consultations / consultations
* late-payment share: orders paid more than 30 days after ordering, or
  unpaid / orders

``churn_risk_score`` = 0.5 * repeat + 0.3 * stuck + 0.2 * late (a missing
share counts as 0), rounded to 4 places, and ``risk_band`` is 'high' from
0.5, 'medium' from 0.2, else 'low'. Order measures use the order's customer;
consultation measures the consultation's own customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerops.functions import rules as R
from ledgerops.operators.metrics import count_true, exact_percentiles, ratio

WEIGHTS = {"repeat": 0.5, "stuck": 0.3, "late": 0.2}
LATE_PAYMENT_DAYS = 30
HIGH_RISK, MEDIUM_RISK = 0.5, 0.2


def churn_risk_from_contacts(enriched_orders: DataFrame, enriched_consultations: DataFrame,
                             per_order: DataFrame,
                             threshold: int = R.REPEAT_CONTACT_THRESHOLD) -> DataFrame:
    """One row per customer seen on an order or a consultation (non-NULL id)."""
    lag = F.col("days_to_payment")
    orders = enriched_orders.where(F.col("customer_id").isNotNull()) \
        .join(per_order, "order_id", "left") \
        .groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("orders"),
            count_true(F.col("order_consultation_count") >= threshold).alias("repeat_contact_orders"),
            count_true(lag.isNull() | (lag > LATE_PAYMENT_DAYS)).alias("late_or_unpaid_orders"),
            exact_percentiles(lag, [0.5]).alias("_lag"))
    cases = enriched_consultations.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("consultations"),
        count_true(F.col("is_stuck")).alias("stuck_consultations"))
    both = orders.join(cases, "customer_id", "full")
    zero = F.lit(0).cast("long")
    n_orders = F.coalesce(F.col("orders"), zero)
    n_cases = F.coalesce(F.col("consultations"), zero)
    repeat = F.coalesce(ratio(F.col("repeat_contact_orders"), n_orders), F.lit(0.0))
    stuck = F.coalesce(ratio(F.col("stuck_consultations"), n_cases), F.lit(0.0))
    late = F.coalesce(ratio(F.col("late_or_unpaid_orders"), n_orders), F.lit(0.0))
    score = F.round(WEIGHTS["repeat"] * repeat + WEIGHTS["stuck"] * stuck + WEIGHTS["late"] * late, 4)
    return both.select(
        "customer_id",
        n_orders.alias("orders"),
        n_cases.alias("consultations"),
        F.coalesce(F.col("repeat_contact_orders"), zero).alias("repeat_contact_orders"),
        F.coalesce(F.col("stuck_consultations"), zero).alias("stuck_consultations"),
        F.coalesce(F.col("late_or_unpaid_orders"), zero).alias("late_or_unpaid_orders"),
        F.col("_lag")[0].alias("median_days_to_payment"),
        score.alias("churn_risk_score"),
        F.when(score >= HIGH_RISK, "high").when(score >= MEDIUM_RISK, "medium").otherwise("low")
         .alias("risk_band"))
