"""Data-quality controls on the extracts and the customer dimension."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerops.functions import rules as R
from ledgerops.operators.joins import attach_by_key
from ledgerops.operators.metrics import count_true


def _rule_counts(table_name: str, rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule: rows failing it and all rows, from a single aggregation."""
    names = list(rules)
    agg = rows.agg(F.count(F.lit(1)).alias("total_rows"),
                   *[count_true(cond).alias(f"_r{i}") for i, cond in enumerate(rules.values())])
    pairs = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("failing_rows"))
                      for i, name in enumerate(names)])
    return agg.select(F.lit(table_name).alias("table_name"), F.explode(pairs).alias("_p"), "total_rows") \
        .select("table_name", "_p.rule", "_p.failing_rows", "total_rows")


def extract_validation_summary(current_orders: DataFrame, invoice_rows: DataFrame,
                               enriched_consultations: DataFrame,
                               rates: Mapping[str, object]) -> DataFrame:
    """Rows breaking each data-quality rule, per input table, zero counts included.

    Orders and consultations are checked in their current state, invoice
    events once per distinct row. Unknown-order checks left-join the order ids
    (one row per id) onto the facts.
    """
    codes = list(rates)

    def not_convertible(currency: Column) -> Column:
        return currency.isNull() | ~currency.isin(*codes) if codes else F.lit(True)

    known_orders = current_orders.select("order_id", F.lit(True).alias("_known"))
    orders = _rule_counts("order_ledger", current_orders, {
        "currency_not_convertible": not_convertible(F.col("order_currency")),
        "paid_before_order": F.to_date("order_paid_date") < F.to_date("order_date"),
        "amount_missing": F.col("order_amount").isNull(),
        "refund_missing": F.col("refund_amount").isNull(),
    })
    invoices_known = attach_by_key(
        invoice_rows.select("order_id", "invoice_id", "invoice_date", "invoice_currency"), known_orders, "order_id")
    invoices = _rule_counts("invoice_events", invoices_known, {
        "order_missing": F.col("order_id").isNull(),
        "currency_not_convertible": not_convertible(F.col("invoice_currency")),
        "unknown_order": F.col("order_id").isNotNull() & F.col("_known").isNull(),
    })
    cons_known = attach_by_key(
        enriched_consultations.select("consultation_id", "order_id", "status_category", "lifecycle_stage",
                                      "consultation_timestamp", "resolution_timestamp"), known_orders, "order_id")
    consultations = _rule_counts("consultations", cons_known, {
        "unknown_status": F.col("status_category") == R.UNKNOWN_STATUS_CATEGORY,
        "unknown_type": F.col("lifecycle_stage") == R.OTHER_LIFECYCLE_STAGE,
        "resolved_before_start": F.col("resolution_timestamp") < F.col("consultation_timestamp"),
        "dangling_order": F.col("order_id").isNotNull() & F.col("_known").isNull(),
    })
    return reduce(DataFrame.unionByName, [orders, invoices, consultations])


def customer_country_conflicts(current_orders: DataFrame) -> DataFrame:
    """Customers whose current orders show two or more distinct countries (raw spellings)."""
    return current_orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sort_array(F.collect_set("user_country")).alias("countries"),
        F.count(F.lit(1)).alias("orders"),
    ).select("customer_id", F.size("countries").cast("long").alias("country_count"), "countries", "orders") \
     .where(F.col("country_count") >= 2)


def dangling_consultation_links(staged_consultations: DataFrame, current_orders: DataFrame) -> DataFrame:
    """Consultations linked to an order id the order system does not know."""
    linked = staged_consultations.where(F.col("order_id").isNotNull()).select(
        "consultation_id", "order_id", "customer_id", "current_status",
        F.col("consultation_timestamp").alias("consultation_date"))
    return attach_by_key(linked, current_orders.select("order_id"), "order_id", "left_anti").select(linked.columns)
