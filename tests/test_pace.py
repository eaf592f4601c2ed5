"""Pace studies over one made-up race, worked out by hand."""

from __future__ import annotations

import pytest

from paddock.plans import pace


@pytest.fixture(scope="module")
def laps(spark):
    """Car 1 stops on lap 3; lap 5 is slow for both cars; car 2 lacks a time on lap 2."""
    one = [100, 100, 120, 110, 200, 100]
    two = [101, None, 101, 101, 210, 101]
    rows = [(1, car, lap, ms) for car, times in ((1, one), (2, two)) for lap, ms in enumerate(times, 1)]
    return spark.createDataFrame(rows, "race_id bigint, driver_id bigint, lap int, milliseconds int")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_stop_costs_its_lap_and_the_next(spark, laps):
    stops = spark.createDataFrame([(1, 1, 3), (1, 1, 3), (1, 1, 6), (1, None, 2)],
                                  "race_id bigint, driver_id bigint, lap int")
    results = spark.createDataFrame([(1, 1, 9), (1, 2, 9)], "race_id bigint, driver_id bigint, constructor_id bigint")
    races = spark.createDataFrame([(1, 2020)], "race_id bigint, race_year int")
    got = pace.pit_stop_loss(laps, stops, results, races)
    # clean laps 1, 2 and 5 have the mean 400 / 3; lap 6 has no next lap
    assert rows(got, "race_year", "constructor_id", "pit_laps", "measured") == [(2020, 9, 2, 1)]
    assert got.first()["mean_loss_ms"] == pytest.approx(230 - 800 / 3)


def test_gap_needs_every_lap_so_far(laps):
    got = pace.gap_to_leader_by_lap(laps)
    assert rows(got.where("driver_id = 2 AND lap <= 2"), "lap", "elapsed_ms", "gap_ms") == [(1, 101, 1), (2, None, None)]
    assert rows(got.where("driver_id = 1 AND lap = 6"), "elapsed_ms", "gap_ms") == [(730, 0)]


def test_slow_periods(laps):
    # lap paces 100.5, 100, 110.5, 105.5, 205, 100.5: the race's pace is 103
    assert rows(pace.slow_race_periods(laps), "race_id", "first_lap", "last_lap", "laps", "lost_ms") == [(1, 5, 5, 1, 102.0)]
    assert rows(pace.slow_race_periods(laps, 2), "first_lap", "last_lap", "laps", "lost_ms") == [(3, 5, 3, 112.0)]


def test_qualifying_against_race(spark, laps):
    times = spark.createDataFrame([(1, 1, "\\N", "0:00.050", ""), (1, 2, "\\N", "fast", None)],
                                  "race_id bigint, driver_id bigint, q1 string, q2 string, q3 string")
    assert rows(pace.qualifying_to_race_pace(times, laps), "driver_id", "qualifying_ms", "laps",
                "race_pace_ms", "pace_ratio") == [(1, 50, 6, 105.0, 2.1)]


def test_form_by_circuit(spark):
    results = spark.createDataFrame([(1, 9, 1, 10.0), (2, 9, 4, 1.0), (3, 9, None, None), (4, 9, 1, 10.0)],
                                    "race_id bigint, constructor_id bigint, position int, points float")
    races = spark.createDataFrame([(1, 2019, 1), (2, 2020, 2), (3, 2020, 7), (4, 2021, 1)],
                                  "race_id bigint, race_year int, circuit_id bigint")
    types = spark.createDataFrame([(1, "road"), (2, "road")], "circuit_id bigint, circuit_type string")
    got = pace.constructor_form_by_circuit(results, races, types)
    assert {tuple(r) for r in got.collect()} == {(9, "road", 2, 1, 1, 5.5, 5.5), (9, None, 1, 0, 0, None, 5.5)}
