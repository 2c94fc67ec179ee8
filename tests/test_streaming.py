"""Streaming monitors under out-of-order arrival, redelivery and restarts.

The odd extracts are split into several files whose order does not follow
exported_at (newest rows first), streamed one file per micro-batch, and the
query is stopped halfway and restarted from its checkpoint. The final result
must equal the batch query over the whole table.
"""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerops import jobs
from ledgerops.sources.extracts import read_extract, table_path
from ledgerops.streaming import monitors
from tests.conftest import assert_same_rows, data_dir

PARTS = 4


def _split_newest_first(spark, name: str, landing: str) -> list[str]:
    """Write the extract as PARTS files, the most recently exported rows in the first file."""
    rows = read_extract(spark, table_path(data_dir("odd"), name), name)
    ranked = rows.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(F.col("exported_at").desc())))
    staging = f"{landing}_staging"
    ranked.repartition(1).write.partitionBy("_part").parquet(staging)
    files = []
    for part in range(1, PARTS + 1):
        folder = f"{staging}/_part={part}"
        [src] = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        files.append(os.path.join(folder, src))
    return files


def _deliver(files: list[str], landing: str, upto: int) -> None:
    os.makedirs(landing, exist_ok=True)
    for i, src in enumerate(files[:upto]):
        dst = os.path.join(landing, f"part-{i:03d}.parquet")
        if not os.path.exists(dst):
            shutil.copyfile(src, dst)


@pytest.mark.parametrize("monitor,job", [
    ("run_consultation_status_counts", "stream_consultation_status_counts"),
    ("run_daily_sla_breaches", "stream_daily_sla_breaches"),
    ("run_hourly_consultation_intake", "stream_hourly_consultation_intake"),
])
def test_consultation_monitors_restart(spark, scratch, monitor, job):
    landing = f"{scratch}/landing"
    files = _split_newest_first(spark, "consultations", landing)
    run = getattr(monitors, monitor)
    _deliver(files, landing, 2)
    run(spark, landing, f"{scratch}/store", max_files_per_trigger=1)
    _deliver(files, landing, PARTS)
    final = run(spark, landing, f"{scratch}/store", max_files_per_trigger=1)
    assert_same_rows(final.collect(), _batch_equivalent(spark, job).collect(), job)


def _batch_equivalent(spark, job):
    from ledgerops.plans.layers import ModelLayers
    from ledgerops.sources.extracts import read_extracts
    m = ModelLayers(read_extracts(spark, data_dir("odd")))
    ec = m.enriched_consultations
    if job == "stream_consultation_status_counts":
        return ec.groupBy("status_category").agg(F.count(F.lit(1)).alias("consultations"))
    if job == "stream_daily_sla_breaches":
        return ec.where(F.col("is_resolved")).groupBy("resolution_date").agg(
            F.count(F.lit(1)).alias("resolved"),
            F.count_if(F.coalesce(F.col("is_sla_breached"), F.lit(False))).alias("breached"))
    if job == "stream_hourly_consultation_intake":
        return ec.groupBy(F.date_trunc("hour", "consultation_timestamp").cast("timestamp_ntz").alias("hour_start")) \
            .agg(F.count(F.lit(1)).alias("consultations"), F.count("order_id").alias("linked"))
    raise ValueError(job)


def test_recognized_revenue_restart(spark, scratch):
    landing = f"{scratch}/landing"
    files = _split_newest_first(spark, "order_ledger", landing)
    rates = jobs.layers(spark, data_dir("odd")).rates
    _deliver(files, landing, 1)
    monitors.run_recognized_revenue_by_month(spark, landing, f"{scratch}/store", rates, 1)
    _deliver(files, landing, PARTS)
    final = monitors.run_recognized_revenue_by_month(spark, landing, f"{scratch}/store", rates, 1)
    expected = jobs.recognized_revenue_by_month(spark, data_dir("odd"))
    assert_same_rows(final.collect(), expected.collect(), "recognized revenue")


def test_invoice_group_totals_with_redelivery(spark, scratch):
    landing = f"{scratch}/landing"
    files = _split_newest_first(spark, "invoice_events", landing)
    rates = jobs.layers(spark, data_dir("odd")).rates
    _deliver(files, landing, 2)
    monitors.run_invoice_group_totals(spark, landing, f"{scratch}/store", rates, 1)
    _deliver(files, landing, PARTS)
    # the first file is delivered a second time under a new name: every row is a redelivery
    shutil.copyfile(files[0], os.path.join(landing, "part-redelivered.parquet"))
    final = monitors.run_invoice_group_totals(spark, landing, f"{scratch}/store", rates, 1)
    expected = jobs.invoice_groups(spark, data_dir("odd"))
    assert_same_rows(final.collect(), expected.collect(), "invoice groups")


def test_uninvoiced_orders_two_streams(spark, scratch):
    o_landing, i_landing = f"{scratch}/orders", f"{scratch}/invoices"
    o_files = _split_newest_first(spark, "order_ledger", o_landing)
    i_files = _split_newest_first(spark, "invoice_events", i_landing)
    rates = jobs.layers(spark, data_dir("odd")).rates
    _deliver(o_files, o_landing, 2)
    _deliver(i_files, i_landing, 1)
    monitors.run_uninvoiced_paid_orders(spark, o_landing, i_landing, f"{scratch}/store", rates,
                                        max_files_per_trigger=1)
    _deliver(o_files, o_landing, PARTS)
    _deliver(i_files, i_landing, PARTS)
    final = monitors.run_uninvoiced_paid_orders(spark, o_landing, i_landing, f"{scratch}/store", rates,
                                                max_files_per_trigger=1)
    expected = jobs.uninvoiced_order_flags(spark, data_dir("odd"))
    assert_same_rows(final.collect(), expected.collect(), "uninvoiced flags")
