"""Tyre wear, track battles and title odds over small made-up races."""

from __future__ import annotations

from itertools import product

import pytest

from paddock.plans import track

LAPS = "race_id bigint, driver_id bigint, lap int, milliseconds int"


def test_wear_is_the_common_slope_of_all_stints(spark):
    # car 1 stops on lap 4; both its stints lose 10 ms a lap, car 2 loses 40 ms a lap on its only stint
    one = [900, 1000, 1010, 1300, 1200, 1000, 1010, 1020]
    two = [1500, 1040, 1080, None]
    rows = [(1, car, lap, ms) for car, times in ((1, one), (2, two)) for lap, ms in enumerate(times, 1)]
    laps = spark.createDataFrame([*rows, (2, 1, 1, 1000), (2, 1, 2, 1000)], LAPS)
    stops = spark.createDataFrame([(1, 1, 4), (1, 1, 4)], "race_id bigint, driver_id bigint, lap int")
    [got] = track.tyre_wear(laps, stops).collect()
    # lap deviations squared: 0.5, 2 and 0.5
    assert (got.race_id, got.stints, got.laps) == (1, 3, 7)
    assert got.wear_ms_per_lap == pytest.approx((10 * 0.5 + 10 * 2 + 40 * 0.5) / 3)


def test_battles_equal_a_search_of_all_pairs(spark):
    times = {1: [100, 100, 100, 100, 100, 100], 2: [110, 80, 110, 100, 100, 190], 3: [100, 101, 99, 100, 300, 100],
             4: [95, 110, None, 100, 100, 100]}
    laps = spark.createDataFrame([(1, car, lap, ms) for car, row in times.items() for lap, ms in enumerate(row, 1)], LAPS)
    elapsed = {car: [None if None in row[:n] else sum(row[:n]) for n in range(1, 7)] for car, row in times.items()}
    want = set()
    for a, b in product(times, times):
        gaps = [y - x if None not in (x, y) and abs(y - x) <= 10 else None for x, y in zip(elapsed[a], elapsed[b])]
        start = 0
        for lap in range(7):
            if lap == 6 or gaps[lap] is None:
                run = gaps[start:lap]
                fronts = [gap > 0 for gap in run if gap]
                if a < b and len(run) >= 2:
                    want.add((1, a, b, start + 1, lap, len(run), min(map(abs, run)),
                              sum(x != y for x, y in zip(fronts, fronts[1:]))))
                start = lap + 1
    got = {tuple(row) for row in track.track_battles(laps, max_gap_ms=10, min_laps=2).collect()}
    assert got == want and any(row[-1] for row in want)


def test_battles_keep_laps_partitioned_by_race(spark):
    laps = spark.createDataFrame([(1, 1, 1, 100), (1, 2, 1, 100)], LAPS).repartition("race_id")
    plan = track.track_battles(laps)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
