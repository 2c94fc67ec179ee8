"""Generic rate and percentile aggregates against plain Python."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerops.operators.metrics import conditional_rate, percentiles
from ledgerops.sources.tables import scan_table
from tests.conftest import data_dir


def test_conditional_rate_and_percentiles(spark):
    rows = [("a", 1.0, True), ("a", 2.0, False), ("a", None, True), ("b", 5.0, None), ("b", 7.0, True)]
    df = spark.createDataFrame(rows, "g string, x double, ok boolean")
    rates = {r.g: (r.numerator, r.denominator, r.rate)
             for r in conditional_rate(df, F.col("ok"), by=["g"]).collect()}
    assert rates == {"a": (2, 3, pytest.approx(2 / 3)), "b": (1, 2, 0.5)}
    over_ok = conditional_rate(df, F.col("x") > 1, F.col("ok")).first()
    assert (over_ok.numerator, over_ok.denominator) == (3, 3)
    got = {r.g: (r.values_counted, r.p50, r.p90)
           for r in percentiles(df, F.col("x"), [0.5, 0.9], by=["g"]).collect()}
    assert got["a"] == (2, pytest.approx(np.quantile([1.0, 2.0], 0.5)), pytest.approx(np.quantile([1.0, 2.0], 0.9)))
    assert got["b"] == (2, 6.0, pytest.approx(np.quantile([5.0, 7.0], 0.9)))
    filtered = percentiles(df, F.col("x"), [0.5], where=F.col("ok")).first()
    assert (filtered.values_counted, filtered.p50) == (2, 4.0)


def test_scan_table_reads_extracts(spark):
    assert scan_table(spark, data_dir("sf0.001"), "fx_rates").count() == 2
