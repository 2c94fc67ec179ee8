"""Daily batch application: resume after a stop, idempotent re-application."""

from __future__ import annotations

import pytest

from ledgerops.sources.batch_store import BatchStore
from ledgerops.sources.extracts import (current_consultations, current_orders, invoice_event_rows,
                                        read_extract, table_path)
from tests.conftest import assert_same_rows, data_dir


def _read(spark, name):
    return read_extract(spark, table_path(data_dir("odd"), name), name)


def test_orders_resume_after_stop_and_reapply(spark, scratch):
    rows = _read(spark, "order_ledger")
    store = BatchStore(spark, f"{scratch}/orders", "order_id", compact_runs=2)
    first = store.apply(rows, stop_after=120)
    assert first == 120
    partial = store.current()
    committed = sorted(store.committed_dates())
    assert len(committed) == 120
    # the state after the stop equals the newest version among the committed days
    cutoff = committed[-1]
    from pyspark.sql import functions as F
    expected_partial = current_orders(rows.where(F.to_date("exported_at") <= F.lit(cutoff.isoformat()).cast("date")))
    assert_same_rows(partial.collect(), expected_partial.collect(), "state after stop")
    rest = store.apply(rows)
    assert rest > 0 and store.apply(rows) == 0
    final = store.current()
    assert_same_rows(final.collect(), current_orders(rows).collect(), "final orders")
    # re-applying a committed batch changes nothing
    inbox, _ = store.stage(rows)
    store.apply_batches(inbox, committed[:1])
    store.compact()
    assert_same_rows(store.current().collect(), current_orders(rows).collect(), "after re-apply")


def test_a_run_that_dies_between_commits(spark, scratch, monkeypatch):
    rows = _read(spark, "order_ledger")
    store = BatchStore(spark, f"{scratch}/orders", "order_id")
    mark, left = store._log.mark, iter(range(40))

    def dying(folder, name):
        if next(left, None) is None:
            raise KeyboardInterrupt
        mark(folder, name)

    monkeypatch.setattr(store._log, "mark", dying)
    with pytest.raises(KeyboardInterrupt):
        store.apply(rows)
    resumed = BatchStore(spark, f"{scratch}/orders", "order_id")
    applied = resumed.committed_dates()
    assert len(applied) == 40
    resumed.apply(rows)
    assert min(resumed.committed_dates() - applied) > max(applied)
    assert_same_rows(resumed.current().collect(), current_orders(rows).collect(), "after the second run")


def test_consultations_merge(spark, scratch):
    rows = _read(spark, "consultations")
    store = BatchStore(spark, f"{scratch}/consultations", "consultation_id", compact_runs=2)
    store.apply(rows)
    assert_same_rows(store.current().collect(), current_consultations(rows).collect(), "consultations")


def test_invoice_append_exactly_once(spark, scratch):
    rows = _read(spark, "invoice_events")
    store = BatchStore(spark, f"{scratch}/invoices", None)
    store.apply(rows, stop_after=30)
    store.apply(rows.unionByName(rows))  # the whole extract delivered twice
    got = store.current()
    assert got.count() == invoice_event_rows(rows).count()
    assert_same_rows(got.collect(), invoice_event_rows(rows).collect(), "invoice events")


def test_late_day_after_compaction(spark, scratch):
    """A day that arrives after later days were committed and compacted still counts."""
    from pyspark.sql import functions as F
    rows = _read(spark, "order_ledger")
    days = sorted(r[0] for r in rows.select(F.to_date("exported_at")).distinct().collect())
    late = days[len(days) // 2]
    store = BatchStore(spark, f"{scratch}/late", "order_id", compact_runs=2)
    store.apply(rows.where(F.to_date("exported_at") != F.lit(late.isoformat()).cast("date")))
    assert late not in store.committed_dates()
    assert store.apply(rows) == 1
    assert_same_rows(store.current().collect(), current_orders(rows).collect(), "late day")


def test_late_rows_of_an_applied_day_count(spark, scratch):
    """The extract is delivered at noon and again, whole, at night."""
    for name, key, whole in (("order_ledger", "order_id", current_orders), ("invoice_events", None, invoice_event_rows)):
        rows = _read(spark, name)
        store = BatchStore(spark, f"{scratch}/{name}", key, compact_runs=3)
        store.apply(rows.where("hour(exported_at) < 12"))
        assert store.apply(rows) > 0 and store.apply(rows) == 0
        assert_same_rows(store.current().collect(), whole(rows).collect(), name)
        store.compact()
        assert_same_rows(store.current().collect(), whole(rows).collect(), f"{name} compacted")
