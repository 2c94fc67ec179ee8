"""Aggregate expressions used by the KPIs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def count_true(condition: Column) -> Column:
    """Rows where ``condition`` is true (NULL and false do not count); 0 on no rows."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def exact_percentiles(values: Column, probs: Sequence[float]) -> Column:
    """Exact percentiles with linear interpolation between order statistics.

    The value at position p*(n-1) of the sorted non-NULL values; NULL when
    there are none. The aggregation buffer is a value -> count map, so memory
    grows with the number of *distinct* values per group (whole days or
    hundredths of hours here), and partial buffers merge map-side before the
    shuffle, so a hot group does not need all its rows in one task.
    """
    return F.percentile(values.cast("double"), list(probs))


def approx_percentiles(values: Column, probs: Sequence[float], accuracy: int = 10_000) -> Column:
    """Percentiles from a bounded-memory quantile sketch.

    Spark's ``percentile_approx`` keeps a Greenwald-Khanna summary whose rank
    error is at most 1/accuracy; the default 10,000 gives 0.01 % of n, well
    inside a 1 % rank-error budget, with a fixed-size buffer per group.
    """
    return F.percentile_approx(values.cast("double"), list(probs), accuracy)



def conditional_rate(df: DataFrame, numerator: Column, denominator: Column | None = None,
                     by: Sequence[str] = (), name: str = "rate") -> DataFrame:
    """Per group: rows where ``numerator`` holds, over all rows or over rows where
    ``denominator`` holds; NULL when the denominator count is 0."""
    den = F.count(F.lit(1)) if denominator is None else count_true(denominator)
    return df.groupBy(*by).agg(count_true(numerator).alias("numerator"), den.alias("denominator")) \
        .withColumn(name, ratio(F.col("numerator"), F.col("denominator")))


def percentiles(df: DataFrame, value: Column, probs: Sequence[float], where: Column | None = None,
                by: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """Per group: count of non-NULL values and exact percentiles, optionally over a filter."""
    values = value if where is None else F.when(where, value)
    names = list(names or [f"p{int(round(p * 100))}" for p in probs])
    return df.groupBy(*by).agg(F.count(values).alias("values_counted"),
                               exact_percentiles(values, probs).alias("_p")) \
        .select(*by, "values_counted", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def exact_medians(values: DataFrame, by: str, value: str, width: int) -> DataFrame:
    """Per group, the exact ``median`` of a whole-number column; groups without values are left out.

    Values are counted in bins of ``width``, and only those in the bins that hold
    the middle are then counted one by one. So memory is bounded by the number
    of bins and by ``width``, not by the number of distinct values.
    """
    rows = values.where(F.col(value).isNotNull() & F.col(by).isNotNull()) \
        .select(by, F.col(value).cast("long").alias("value"), F.floor(F.col(value) / width).alias("bin"))
    until = Window.partitionBy(by).orderBy("bin")
    bins = rows.groupBy(by, "bin").agg(F.count(F.lit(1)).alias("n")).select(
        by, "bin", (F.sum("n").over(until) - F.col("n")).alias("before"), F.sum("n").over(until).alias("reaches"),
        F.sum("n").over(Window.partitionBy(by)).alias("total"))
    # The middle ranks, counted from 0; they are the same one if the number of values is odd.
    low, high = F.expr("(total - 1) div 2"), F.expr("total div 2")
    middle = bins.where((F.col("before") <= high) & (F.col("reaches") > low)).drop("reaches")
    counts = rows.join(middle, [by, "bin"]).groupBy(by, "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("before").alias("before"), F.min("total").alias("total"))
    reaches = F.sum("n").over(Window.partitionBy(by).orderBy("value")) + F.min("before").over(Window.partitionBy(by))
    at_middle = counts.withColumn("reaches", reaches).where((F.col("reaches") > low) & (F.col("reaches") - F.col("n") <= high))
    return at_middle.groupBy(by).agg(((F.min("value") + F.max("value")) / 2).alias("median"))
