"""Service levels for any range of months, answered from a small stored summary.

Counts add up over days, but customers and percentiles do not: a customer may come
on several days, and a median of medians is none. So the daily summary keeps a sketch of
each, which merges with those of other days: HyperLogLog for distinct customers
and KLL for resolution times. Its size depends on the number of days, not on how many
consultations there were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerops.functions import rules as R

#: 2^14 registers count distinct values to about 0.8 %.
CUSTOMER_REGISTERS_LOG2 = 14
#: KLL sketches of this size keep ranks to about 0.2 %.
HOURS_SKETCH_SIZE = 2000


def daily_service_levels(enriched_consultations: DataFrame) -> DataFrame:
    """One row per consultation date: counts, and sketches of customers and resolution hours."""
    resolved = F.coalesce("is_resolved", F.lit(False))
    hours = F.when(resolved, F.col("calendar_resolution_hours"))
    return enriched_consultations.groupBy("consultation_date").agg(
        F.count(F.lit(1)).alias("consultations"), F.count_if(resolved).alias("resolved_consultations"),
        F.count(hours).alias("timed_consultations"),
        F.hll_sketch_agg("customer_id", F.lit(CUSTOMER_REGISTERS_LOG2)).alias("customers"),
        F.kll_sketch_agg_double(hours, F.lit(HOURS_SKETCH_SIZE)).alias("hours"))


def service_levels_by_month_range(daily: DataFrame) -> DataFrame:
    """Every pair of first and last month, from the daily summary alone.

    Months are merged once; for each first month, the following ones are then merged
    in order, each range growing out of the one before.
    """
    counts = ("consultations", "resolved_consultations", "timed_consultations")
    months = daily.groupBy(R.month_start(F.col("consultation_date")).alias("month")).agg(
        *[F.sum(c).alias(c) for c in counts], F.hll_union_agg("customers").alias("customers"),
        F.kll_merge_agg_double("hours").alias("hours"))
    earlier = Window.partitionBy().orderBy("month")  # a row per month of the summary
    starts = months.withColumn("starts", F.collect_list("month").over(earlier)).withColumn("from_month", F.explode("starts"))
    so_far = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = starts.select(
        "from_month", F.col("month").alias("to_month"), *[F.sum(c).over(so_far).alias(c) for c in counts],
        F.hll_union_agg("customers").over(so_far).alias("customers"), F.kll_merge_agg_double("hours").over(so_far).alias("hours"))
    quantile = lambda p: F.when(F.col("timed_consultations") > 0, F.kll_sketch_get_quantile_double("hours", F.lit(p)))
    return ranges.select("from_month", "to_month", "consultations", "resolved_consultations",
                         F.hll_sketch_estimate("customers").alias("approx_customers"),
                         quantile(0.5).alias("approx_median_hours"), quantile(0.9).alias("approx_p90_hours"))
