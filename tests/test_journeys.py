"""Journeys and episodes against a loop over each customer's contacts. All contacts are made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

from ledgerops.operators.metrics import exact_medians
from ledgerops.plans import journeys
from tests.conftest import assert_same_rows

T0 = dt.datetime(2025, 1, 1)
STAGES = [*journeys.JOURNEY, "6_support"]


def made_up_contacts(n):
    draw = random.Random(n)
    rows = []
    for _ in range(n):
        customer = "busy" if draw.random() < 0.3 else draw.choice([None, *map(str, range(60))])
        opened = T0 + dt.timedelta(hours=12 * draw.randrange(200))  # many at equal times
        closed = draw.choice([None, opened + dt.timedelta(seconds=draw.randrange(-9_000, 900_000))])
        rows.append((customer, draw.choice(STAGES), opened, opened.date(), closed, draw.choice(["a", "b", None]),
                     draw.choice([True, True, True, None, False]), draw.choice([True, False, None])))
    return rows


COLUMNS = ("customer_id string, lifecycle_stage string, consultation_timestamp timestamp_ntz, consultation_date date, "
           "resolution_timestamp timestamp_ntz, assignee string, is_resolved boolean, is_stuck boolean")


def test_stages_are_reached_in_order(spark):
    rows = made_up_contacts(900)
    waits = {stage: [] for stage in journeys.JOURNEY}
    for customer in {r[0] for r in rows} - {None}:
        at = None
        for stage in journeys.JOURNEY:
            later = [r[2] for r in rows if r[0] == customer and r[1] == stage and (at is None or r[2] >= at)]
            if not later:
                break
            waits[stage].append((min(later) - (at or min(later))).total_seconds())
            at = min(later)
    expected, before = [], None
    for stage, seconds in waits.items():
        first = stage == journeys.JOURNEY[0]
        expected.append((stage, len(seconds), None if first or not before else len(seconds) / before,
                         None if first or not seconds else median(seconds) / 86_400))
        before = len(seconds)
    contacts = journeys.journey_contacts(spark.createDataFrame(rows, COLUMNS))
    assert_same_rows(journeys.patient_journey_funnel(contacts).collect(), expected)
    nobody = journeys.patient_journey_funnel(contacts.limit(0)).collect()
    assert_same_rows(nobody, [(stage, 0, None, None) for stage in journeys.JOURNEY])


def test_episodes_end_with_a_pause(spark):
    rows = made_up_contacts(500)
    expected = []
    for customer in {r[0] for r in rows} - {None}:
        own = sorted((r for r in rows if r[0] == customer), key=lambda r: r[2])
        episodes = [[own[0]]]
        for before, row in zip(own, own[1:]):
            if row[2] - before[2] > dt.timedelta(hours=72):
                episodes.append([])
            episodes[-1].append(row)
        for e in episodes:
            done = all(r[6] and r[4] for r in e)
            hours = (max(r[4] for r in e) - e[0][2]).total_seconds() / 3600 if done else None
            expected.append((customer, e[0][2], e[-1][2], len(e), sum(r[7] is True for r in e), len({r[5] for r in e} - {None}), hours))
    assert_same_rows(journeys.contact_episodes(spark.createDataFrame(rows, COLUMNS)).collect(), expected)


def test_medians_of_any_shape(spark):
    draw = random.Random(2)
    groups = {str(n): [draw.randrange(-50, spread) for _ in range(n)] for n, spread in ((1, 9), (2, 900), (7, 5), (8, 2_000), (501, 40), (500, 9_000))}
    rows = [(name, value) for name, values in groups.items() for value in values] + [("none", None), (None, 4)]
    found = exact_medians(spark.createDataFrame(rows, "g string, v long"), "g", "v", 10).collect()
    assert {r.g: r.median for r in found} == {name: median(values) for name, values in groups.items()}
