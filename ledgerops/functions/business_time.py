"""Elapsed time counted in business hours only.

Business time B(t) is the number of seconds between a fixed early Monday and
``t`` that fall on Monday to Friday between the opening and closing hour, in
the wall-clock time of a zone. The business time between two instants is
B(end) - B(start), so no per-day row expansion is needed: every consultation
is one arithmetic expression evaluated inside generated code.

Daylight saving needs no special case: the local clock changes at night,
outside business hours. Public holidays are not modelled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerops.functions.rules import seconds_to_hours

BUSINESS_ZONE = "Europe/Berlin"
OPENS_AT_HOUR = 9
CLOSES_AT_HOUR = 18
# A Monday well before any data; weeks are counted from it.
ORIGIN_MONDAY = "1970-01-05"


def business_seconds(utc_ts: Column, zone: str = BUSINESS_ZONE, opens: int = OPENS_AT_HOUR,
                     closes: int = CLOSES_AT_HOUR) -> Column:
    """B(t): business seconds from the origin Monday up to ``utc_ts`` (zone-less UTC)."""
    day_len = (closes - opens) * 3600
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts)
    days = F.datediff(F.to_date(local), F.lit(ORIGIN_MONDAY).cast("date")).cast("long")
    weeks = F.floor(days / 7).cast("long")
    weekday = days - weeks * 7  # 0 = Monday ... 6 = Sunday
    second_of_day = (F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)).cast("long")
    within_day = F.least(F.greatest(second_of_day - opens * 3600, F.lit(0)), F.lit(day_len))
    this_week = F.when(weekday < 5, weekday * day_len + within_day).otherwise(F.lit(5 * day_len))
    return (weeks * (5 * day_len) + this_week).cast("long")


def business_hours_between(start: Column, end: Column, zone: str = BUSINESS_ZONE,
                           opens: int = OPENS_AT_HOUR, closes: int = CLOSES_AT_HOUR) -> Column:
    """Business hours from start to end, rounded half up to 2 places; negative when end < start."""
    return seconds_to_hours(business_seconds(end, zone, opens, closes)
                            - business_seconds(start, zone, opens, closes))
