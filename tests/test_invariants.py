"""Properties that must hold on any input, checked on the odd table set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerops.plans.layers import ModelLayers
from ledgerops.sources.extracts import read_extracts
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def layers(spark):
    return ModelLayers(read_extracts(spark, data_dir("odd")))


def test_invoice_net_is_conserved_by_grouping(layers):
    events = layers.enriched_invoices.agg(F.sum("invoice_net_revenue_eur")).first()[0]
    groups = layers.invoice_groups.agg(F.sum("invoice_net_revenue_eur")).first()[0]
    order_grain = layers.order_grain_invoice_groups.agg(F.sum("invoice_net_revenue_eur")).first()[0]
    assert events == groups == order_grain


def test_reconciled_rows_are_no_mismatch(layers):
    recon = layers.revenue_reconciliation
    assert recon.where(F.col("is_reconciled") & (F.col("discrepancy_type") != "6. no_mismatch")).count() == 0
    assert recon.where(F.col("is_reconciled").isNull()).count() == 0


def test_order_grain_gap_is_order_minus_invoice_net(layers):
    gap = layers.order_grain_reconciliation.agg(F.sum("revenue_diff_eur")).first()[0]
    orders = layers.enriched_orders.where("is_recognized_revenue").agg(F.sum("order_net_revenue_eur")).first()[0]
    invoices = layers.order_grain_invoice_groups \
        .agg(F.sum("invoice_net_revenue_eur")).first()[0]
    assert gap == orders - invoices


def test_ops_mart_keeps_one_row_per_consultation(layers):
    mart = layers.ops_consultation_mart
    assert mart.count() == layers.enriched_consultations.count()
    assert mart.select("consultation_id").distinct().count() == mart.count()


def test_results_do_not_depend_on_partitioning(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            m = ModelLayers(read_extracts(spark, data_dir("odd")))
            results.append((m.revenue_reconciliation.collect(), m.ops_consultation_mart.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0][0], results[1][0], "reconciliation")
    assert_same_rows(results[0][1], results[1][1], "ops mart")
