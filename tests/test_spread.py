"""Spread of lateness through a network against a plain matrix solution."""

import numpy as np
import pytest

from tarmac.operators.cleaning import clean_flights
from tarmac.operators.spread import expected_late_arrivals
from tarmac.plans import cleaning_jobs

SCHEMA = "origin string, dest string, late boolean"


def plain(rows):
    """Solve the equation for the airports from which lateness ends."""
    names = sorted({x for r in rows for x in r[:2]})
    at = {a: i for i, a in enumerate(names)}
    departures, late = np.zeros(len(names)), np.zeros((len(names), len(names)))
    for a, b, was_late in rows:
        departures[at[a]] += 1
        late[at[a], at[b]] += was_late
    chance = late / np.maximum(departures, 1)[:, None]
    way = (chance > 0) | np.eye(len(names), dtype=bool)
    for _ in names:
        way = way @ way
    stays = ~(way & (late.sum(axis=1) < np.maximum(departures, 1))[None]).any(axis=1)
    finite = ~(way & stays[None]).any(axis=1)
    some = chance[np.ix_(finite, finite)]
    result = np.full(len(names), np.nan)
    result[finite] = np.linalg.solve(np.eye(len(some)) - some, some.sum(axis=1))
    return {a: (departures[i], late[i].sum(), None if np.isnan(result[i]) else pytest.approx(result[i], rel=1e-7)) for a, i in at.items()}


def found(df):
    return {r.airport: (r.departures, r.late_flights, r.expected_late) for r in df.collect()}


def test_spread_equals_a_matrix_solution(spark):
    draw = np.random.default_rng(3)
    rows = [(f"A{a}", f"A{b}", bool(x)) for a, b, x in zip(*draw.integers(0, 12, (2, 300)), draw.random(300) < 0.6)]
    rows += [("A3", "END", True), ("IN", "X", True), ("IN", "A1", False), ("X", "Y", True), ("Y", "X", True)]  # X and Y: late for ever
    rows += [("S", "T", True)] * 999 + [("S", "T", False), ("T", "S", True), ("FINE", "S", False)]  # nearly for ever
    want = plain(rows)
    assert want["IN"][2] is None and want["X"][2] is None and want["END"][:2] == (0, 0)
    assert found(expected_late_arrivals(spark.createDataFrame(rows, SCHEMA))) == want


def test_spread_without_flights(spark):
    assert expected_late_arrivals(spark.createDataFrame([], SCHEMA)).count() == 0


def test_spread_of_delivered_flights(spark, small_dir):
    rows = clean_flights(cleaning_jobs.latest_flight_revision(spark, small_dir)).select("Origin", "Dest", "ArrDelayStatus").collect()
    assert found(cleaning_jobs.delay_spread_by_airport(spark, small_dir)) == plain([(a, b, late == 1) for a, b, late in rows])
