"""Extract loads: typed reads, quarantine, whole-table replacement, published runs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from ledgerops.plans.loading import load_extract, load_report
from ledgerops.sources.schemas import SCHEMAS
from ledgerops.sources.tables import published_run, read_published
from tests.conftest import assert_same_rows, data_dir

T0 = dt.datetime(2026, 1, 1, 8, 0)


def _orders(spark):
    # made-up order versions: two versions of O1, a verbatim repeat, rows missing key or export time
    rows = [
        ("O1", "C1", "occ_once", T0, None, "DE", "EUR", D("59.00"), None, "payment_due", T0),
        ("O1", "C1", "occ_once", T0, T0, "DE", "EUR", D("59.00"), D("0.00"), "paid", T0 + dt.timedelta(days=1)),
        ("O1", "C1", "occ_once", T0, T0, "DE", "EUR", D("59.00"), D("0.00"), "paid", T0 + dt.timedelta(days=1)),
        ("O2", None, None, T0, None, None, "chf ", D("-1.00"), None, "PAID", T0),
        (None, "C3", "occ_monthly", T0, None, "DE", "EUR", D("49.00"), D("0.00"), "paid", T0),
        ("O4", "C4", "occ_monthly", T0, None, "DE", "EUR", D("49.00"), D("0.00"), "paid", None),
    ]
    return spark.createDataFrame(rows, SCHEMAS["order_ledger"])


def test_parquet_load_quarantines_and_reduces(spark, scratch):
    src = f"{scratch}/orders_src"
    _orders(spark).write.parquet(src)
    table = load_extract(spark, src, "order_ledger", f"{scratch}/orders")
    got = {r.order_id: (r.order_status, r.user_country, r.order_currency) for r in table.collect()}
    assert got == {"O1": ("paid", "DE", "EUR"), "O2": ("PAID", None, "chf ")}
    report = load_report(spark, f"{scratch}/orders").first()
    assert (report.rows_read, report.rows_quarantined, report.rows_written) == (6, 2, 2)
    # a second load of the same input publishes an identical table
    again = load_extract(spark, src, "order_ledger", f"{scratch}/orders")
    assert_same_rows(again.collect(), table.collect(), "reload")
    assert read_published(spark, f"{scratch}/orders", "table").count() == 2


def test_csv_load_quarantines_unparsable_rows(spark, scratch):
    src = os.path.join(scratch, "orders.csv")
    header = ",".join(SCHEMAS["order_ledger"].fieldNames())
    with open(src, "w") as f:  # made-up CSV extract, one row with a broken amount
        f.write(header + "\n")
        f.write("O1,C1,occ_once,2026-01-01 08:00:00,,DE,EUR,59.00,0.00,paid,2026-01-02 08:00:00\n")
        f.write("O2,C2,occ_once,2026-01-01 08:00:00,,DE,EUR,fifty,0.00,paid,2026-01-02 08:00:00\n")
    table = load_extract(spark, src, "order_ledger", f"{scratch}/csv_orders", fmt="csv")
    assert [r.order_id for r in table.collect()] == ["O1"]
    report = load_report(spark, f"{scratch}/csv_orders").first()
    assert (report.rows_read, report.rows_quarantined, report.rows_written) == (2, 1, 1)


def test_replace_tables_publishes_complete_runs(spark, scratch):
    from ledgerops.sources.tables import replace_tables
    root = f"{scratch}/tables"
    first, counts = replace_tables(spark, {"a": spark.range(3), "b": spark.range(5)}, root)
    assert counts == {"a": 3, "b": 5}
    second, _ = replace_tables(spark, {"a": spark.range(7), "b": spark.range(1)}, root)
    assert published_run(spark, root) == second != first
    assert read_published(spark, root, "a").count() == 7
    # the earlier run is still readable in its own folder
    assert spark.read.parquet(f"{root}/runs/{first}/a").count() == 3


def test_marts_replace_what_stands_at_their_target(spark, scratch):
    from ledgerops import jobs
    for job in (jobs.revenue_reconciliation, jobs.ops_consultation_mart):
        first = job(spark, data_dir("odd"), target=f"{scratch}/{job.__name__}").collect()
        again = job(spark, data_dir("odd"), target=f"{scratch}/{job.__name__}").collect()
        assert first
        assert_same_rows(again, first, job.__name__)
