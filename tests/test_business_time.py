"""Business-hours arithmetic against a brute-force minute-by-minute count."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from ledgerops.functions.business_time import business_hours_between

BERLIN = ZoneInfo("Europe/Berlin")
UTC = ZoneInfo("UTC")


def brute_force_hours(start_utc: dt.datetime, end_utc: dt.datetime) -> float:
    """Count business seconds by walking the interval a minute at a time (inputs on whole minutes)."""
    sign = 1
    if end_utc < start_utc:
        start_utc, end_utc, sign = end_utc, start_utc, -1
    seconds = 0
    t = start_utc
    while t < end_utc:
        local = t.replace(tzinfo=UTC).astimezone(BERLIN)
        if local.weekday() < 5 and 9 <= local.hour < 18:
            seconds += 60
        t += dt.timedelta(minutes=1)
    value = seconds / 3600
    return sign * float(f"{value + 1e-12:.2f}")


CASES = [
    # Friday 17:00 to Monday 10:00 Berlin (winter, UTC+1): 2 business hours
    (dt.datetime(2025, 1, 10, 16, 0), dt.datetime(2025, 1, 13, 9, 0)),
    # same day inside hours, before opening, after closing
    (dt.datetime(2025, 6, 3, 7, 30), dt.datetime(2025, 6, 3, 12, 15)),
    (dt.datetime(2025, 6, 3, 3, 0), dt.datetime(2025, 6, 3, 5, 0)),
    (dt.datetime(2025, 6, 3, 17, 0), dt.datetime(2025, 6, 4, 6, 0)),
    # weekend only
    (dt.datetime(2025, 6, 7, 8, 0), dt.datetime(2025, 6, 8, 20, 0)),
    # across the spring and autumn clock changes
    (dt.datetime(2025, 3, 28, 10, 0), dt.datetime(2025, 4, 1, 10, 0)),
    (dt.datetime(2025, 10, 24, 14, 0), dt.datetime(2025, 10, 28, 8, 0)),
    # several weeks, and a resolution before the start
    (dt.datetime(2024, 12, 20, 11, 0), dt.datetime(2025, 1, 17, 15, 0)),
    (dt.datetime(2025, 6, 4, 12, 0), dt.datetime(2025, 6, 2, 9, 0)),
]


def test_business_hours_match_brute_force(spark):
    df = spark.createDataFrame(CASES, "s timestamp_ntz, e timestamp_ntz")
    got = [r.h for r in df.select(business_hours_between(F.col("s"), F.col("e")).alias("h")).collect()]
    expected = [brute_force_hours(s, e) for s, e in CASES]
    assert got == expected
    assert got[0] == 2.0
