"""How long subscribers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerops.functions import rules as R
from ledgerops.operators.metrics import ratio

#: Months that a paid order of each subscription covers, from the month of payment on.
COVERED_MONTHS = {"occ_monthly": 1, "occ_bimonthly": 2}


def subscription_cohort_retention(orders: DataFrame) -> DataFrame:
    """Per first covered month and month after it: the customers still covered by a paid subscription order.

    ``orders`` has one row per order. Months run up to the latest payment, those
    without active customers included. Per customer only the distinct covered
    months are kept, so an account with very many orders stays small.
    """
    covers = F.coalesce(*[F.when(F.col("product_name") == p, n) for p, n in COVERED_MONTHS.items()])
    paid_month = R.month_start(F.to_date("order_paid_date"))
    paid = orders.where(F.col("customer_id").isNotNull() & F.col("order_paid_date").isNotNull()) \
        .select("customer_id", paid_month.alias("paid_month"), covers.alias("covers")).where(F.col("covers").isNotNull())
    covered = paid.select("customer_id", "paid_month", F.explode(F.sequence(F.lit(0), F.col("covers") - 1)).alias("later")) \
        .select("customer_id", "paid_month", F.add_months("paid_month", F.col("later")).alias("month"))
    customers = covered.groupBy("customer_id").agg(
        F.min("month").alias("cohort_month"), F.max("paid_month").alias("last_paid"), F.collect_set("month").alias("months"))
    active = customers.select("cohort_month", "last_paid", F.explode("months").alias("month")) \
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_number")) \
        .agg(F.count(F.lit(1)).alias("customers"), F.max("last_paid").alias("last_paid"))
    cohorts = active.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month_number", "customers"))).alias("active"),
        F.max("last_paid").alias("last_paid"))
    # One row per month is left, so a window over all of them is small.
    latest = F.max("last_paid").over(Window.partitionBy())
    months = F.sequence(F.lit(0), F.months_between(latest, "cohort_month").cast("int"))
    return cohorts.withColumn("numbers", months).select("cohort_month", "active", F.explode("numbers").alias("month_number")).select(
        "cohort_month", F.col("month_number").cast("long").alias("month_number"),
        F.try_element_at("active", F.lit(0)).alias("cohort_customers"),
        F.coalesce(F.try_element_at("active", F.col("month_number")), F.lit(0)).cast("long").alias("active_customers"),
    ).withColumn("retention_rate", ratio(F.col("active_customers"), F.col("cohort_customers")))
