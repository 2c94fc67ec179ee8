"""Order-fulfilment KPIs, computed at order grain from the enriched orders.

Order KPIs never read the operations mart, where an order repeats once per
consultation. Rates and lags take ``by``, the columns to slice them by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerops.operators.combine import share_of_total
from ledgerops.operators.metrics import count_true, exact_percentiles, ratio

PAID = "paid"
PARTIALLY_PAID = "partially_paid"
NOT_PAID_GROUP = "not_paid"


def order_completion_rate(enriched_orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of current orders whose status is exactly 'paid'."""
    paid = count_true(F.col("order_status") == PAID)
    return enriched_orders.groupBy(*by).agg(paid.alias("paid_orders"), F.count(F.lit(1)).alias("total_orders")) \
        .withColumn("completion_rate", ratio(F.col("paid_orders"), F.col("total_orders")))


def partial_payment_rate(enriched_orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of current orders whose status is exactly 'partially_paid'."""
    partial = count_true(F.col("order_status") == PARTIALLY_PAID)
    return enriched_orders.groupBy(*by).agg(partial.alias("partially_paid_orders"),
                               F.count(F.lit(1)).alias("total_orders")) \
        .withColumn("partial_payment_rate", ratio(F.col("partially_paid_orders"), F.col("total_orders")))


def payment_collection_lag(enriched_orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Median and P90 days from order to payment; unpaid orders drop out, negatives stay."""
    p = exact_percentiles(F.col("days_to_payment"), [0.5, 0.9])
    return enriched_orders.groupBy(*by).agg(F.count("days_to_payment").alias("orders_counted"), p.alias("_p")) \
        .select(*by, "orders_counted", F.col("_p")[0].alias("median_days"), F.col("_p")[1].alias("p90_days"))


def payment_lag_by_product(enriched_orders: DataFrame) -> DataFrame:
    """Payment lag percentiles per product line (NULL product is a line of its own)."""
    p = exact_percentiles(F.col("days_to_payment"), [0.5, 0.9])
    return enriched_orders.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("orders"), F.count("days_to_payment").alias("orders_counted"),
        p.alias("_p")) \
        .select("product_name", "orders", "orders_counted", F.col("_p")[0].alias("median_days"),
                F.col("_p")[1].alias("p90_days"))


def refund_rate(enriched_orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of current orders carrying a refund above zero."""
    refunded = count_true(F.col("order_refund_amount") > 0)
    return enriched_orders.groupBy(*by).agg(refunded.alias("refunded_orders"), F.count(F.lit(1)).alias("total_orders")) \
        .withColumn("refund_rate", ratio(F.col("refunded_orders"), F.col("total_orders")))


def order_status_distribution(enriched_orders: DataFrame) -> DataFrame:
    """Orders split into paid, partially paid and everything else."""
    status = F.col("order_status")
    group = (F.when(status == PAID, PAID).when(status == PARTIALLY_PAID, PARTIALLY_PAID)
              .otherwise(NOT_PAID_GROUP))
    return enriched_orders.groupBy(group.alias("status_group")).agg(F.count(F.lit(1)).alias("orders")) \
        .withColumn("order_share", share_of_total("orders"))


def order_volume_by_product(enriched_orders: DataFrame) -> DataFrame:
    return enriched_orders.groupBy("product_name").agg(F.count(F.lit(1)).alias("orders")) \
        .withColumn("order_share", share_of_total("orders"))


def payment_lag_bucket_distribution(enriched_orders: DataFrame) -> DataFrame:
    return enriched_orders.groupBy("days_to_payment_bucket").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_net_revenue_eur").alias("net_revenue_eur")) \
        .select("days_to_payment_bucket", "orders", share_of_total("orders").alias("order_share"),
                "net_revenue_eur")


def recognized_revenue_by_month(enriched_orders: DataFrame) -> DataFrame:
    """Paid orders and their EUR amount, refunds and net per revenue month."""
    return enriched_orders.where(F.col("is_recognized_revenue")).groupBy("order_revenue_month").agg(
        F.count(F.lit(1)).alias("paid_orders"),
        F.sum("order_amount_eur").alias("amount_eur"),
        F.sum("order_refund_amount_eur").alias("refund_eur"),
        F.sum("order_net_revenue_eur").alias("net_revenue_eur"))
