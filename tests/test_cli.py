"""The command-line entry point runs a job and writes its result."""

from __future__ import annotations

from ledgerops.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_cli_writes_job_result(spark, scratch):
    assert "revenue_reconciliation" in available_jobs() and "layers" not in available_jobs()
    out = f"{scratch}/gap"
    assert main(["revenue_gap_by_type", data_dir("sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[0] == "discrepancy_type" and written.count() >= 1
