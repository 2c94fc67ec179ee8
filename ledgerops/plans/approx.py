"""Approximate statistics in bounded memory, for inputs of any size.

Percentiles come from Spark's quantile sketch (``percentile_approx``), whose
buffer has a fixed size per group and merges map-side. The sketch returns data
values; as elsewhere, a percentile is interpolated between the two values
around rank p * (n - 1). Both are looked up in a fixed grid of 1,000 ranks,
which holds every value of a group of up to 1,000 and is a tenth of a percent
fine beyond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANKS = 1000
SKETCH_ACCURACY = 10_000


def rank_grid(values: Column) -> Column:
    """Aggregate: the values at ranks 0/1000, 1/1000, ... of a group."""
    # Just below each rank, so that rounding never asks for the next value.
    return F.percentile_approx(values, [max(0.0, i / RANKS - 1e-9) for i in range(RANKS + 1)], SKETCH_ACCURACY)


def interpolated(grid: Column, n: Column, p: float) -> Column:
    """The p-th percentile of ``n`` values from their rank grid."""
    at = (n - 1) * F.lit(p)
    low = F.floor(at)
    value = lambda k: F.get(grid, F.floor((k + 1) * RANKS / n).cast("int")).cast("double")
    return value(low) + (at - low) * (value(F.least(low + 1, n - 1)) - value(low))


def approx_percentiles_by(df: DataFrame, value: str, by: list[str], probs: list[float],
                          count_name: str, names: list[str]) -> DataFrame:
    """Per group: rows, exact count of non-NULL values and approximate percentiles, in one pass."""
    found = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), F.count(value).alias(count_name),
                                rank_grid(F.col(value)).alias("_grid"))
    return found.select(*by, "_rows", count_name, *[
        F.when(F.col(count_name) > 0, interpolated(F.col("_grid"), F.col(count_name), p)).alias(name)
        for p, name in zip(probs, names)])


def approx_percentiles_total(df: DataFrame, value: str, probs: list[float], count_name: str,
                             names: list[str]) -> DataFrame:
    """One row: exact count of non-NULL values and approximate percentiles."""
    return approx_percentiles_by(df, value, [], probs, count_name, names).drop("_rows")


def approx_resolution_time_percentiles(enriched_consultations: DataFrame) -> DataFrame:
    hours = enriched_consultations.select(
        F.when(F.col("is_resolved"), F.col("calendar_resolution_hours")).alias("h"))
    return approx_percentiles_total(hours, "h", [0.5, 0.9], "resolved_counted",
                                    ["approx_median_hours", "approx_p90_hours"])


def approx_payment_lag_percentiles(enriched_orders: DataFrame) -> DataFrame:
    return approx_percentiles_total(enriched_orders.select("days_to_payment"), "days_to_payment",
                                    [0.5, 0.9], "orders_counted", ["approx_median_days", "approx_p90_days"])


def approx_assignee_median_hours(enriched_consultations: DataFrame) -> DataFrame:
    rows = enriched_consultations.select(
        "assignee", F.when(F.col("is_resolved"), F.col("calendar_resolution_hours")).alias("h"))
    out = approx_percentiles_by(rows, "h", ["assignee"], [0.5], "_resolved_counted",
                                ["approx_median_resolved_hours"])
    return out.select("assignee", F.col("_rows").alias("consultations"), "approx_median_resolved_hours")


DISTINCT_RSD = 0.01


def approx_distinct_customers_by_month(enriched_consultations: DataFrame) -> DataFrame:
    """Consultations (exact) and distinct customers (HyperLogLog++, ~1 % relative error) per month."""
    return enriched_consultations.groupBy("consultation_month").agg(
        F.count(F.lit(1)).alias("consultations"),
        F.approx_count_distinct("customer_id", rsd=DISTINCT_RSD).alias("approx_customers"))
