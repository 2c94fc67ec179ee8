"""Zone-less timestamps give the same hours whatever the session's time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerops.functions import rules as R


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_hours_across_a_clock_change(spark, zone):
    # Berlin skips 02:00-03:00 on 2025-03-30, New York on 2025-03-09.
    rows = [(dt.datetime(2025, 3, 29, 20), dt.datetime(2025, 3, 30, 6)), (dt.datetime(2025, 3, 30, 2, 30), dt.datetime(2025, 3, 30, 3, 10)),
            (dt.datetime(2025, 3, 9, 2, 59, 59, 900000), dt.datetime(2025, 3, 9, 2, 30)), (dt.datetime(2025, 3, 9, 1), None)]
    before = spark.conf.get("spark.sql.session.timeZone")
    table = spark.createDataFrame(rows, "opened timestamp_ntz, closed timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = table.select(R.elapsed_hours(F.col("opened"), F.col("closed")), R.start_of_hour(F.col("opened"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in got] == [
        (10.0, dt.datetime(2025, 3, 29, 20)), (0.67, dt.datetime(2025, 3, 30, 2)),
        (-0.5, dt.datetime(2025, 3, 9, 2)), (None, dt.datetime(2025, 3, 9, 1))]
