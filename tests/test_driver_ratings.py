"""Driver ratings against a direct solution of the same least squares."""

from __future__ import annotations

import numpy as np
import pytest

from paddock.plans.driver_ratings import car_adjusted_driver_ratings

RESULT = "race_id long, driver_id long, constructor_id long, position_order int"
RACE = "race_id long, race_year int"


def solved(rows, seasons, penalty=10.0):
    """Ratings by a dense solve; ``rows`` as in RESULT."""
    rows = [r for r in rows if r[1] is not None and r[0] in seasons]
    fields = {race: [r for r in rows if r[0] == race] for race in seasons}
    cells = [(r[1], (r[2], seasons[r[0]]), sum((o[3] > r[3]) + (o[3] == r[3]) / 2 for o in fields[r[0]] if o is not r)
              / (len(fields[r[0]]) - 1)) for r in rows if len(fields[r[0]]) > 1]
    effects = sorted({("d", c[0]) for c in cells}) + sorted({("t", c[1]) for c in cells})
    design = np.zeros((len(cells), len(effects)))
    for i, (driver, team, _) in enumerate(cells):
        design[i, effects.index(("d", driver))] = design[i, effects.index(("t", team))] = 1
    target = np.array([c[2] - 0.5 for c in cells])
    found = np.linalg.solve(design.T @ design + penalty * np.eye(len(effects)), design.T @ target)
    return {d: 0.5 + x for (kind, d), x in zip(effects, found) if kind == "d"}


def test_ratings_equal_direct_solution(spark):
    random = np.random.default_rng(3)
    seasons = {race: 2000 + race // 20 for race in range(100)}
    rows = [(race, int(d), int(d + race // 20) % 4, int(random.integers(1, 9) + d // 3))
            for race in seasons for d in random.permutation(12)[:8]]
    rows += [(0, None, 1, 1), (500, 3, 1, 1), (501, 77, 1, 1)]      # no driver, unknown race, alone in a race
    seasons[501] = 2004
    got = {r.driver_id: r for r in car_adjusted_driver_ratings(
        spark.createDataFrame(rows, RESULT), spark.createDataFrame(list(seasons.items()), RACE)).collect()}
    want = solved(rows, seasons)
    assert got.keys() == want.keys()
    for driver, rating in want.items():
        assert got[driver].rating == pytest.approx(rating, abs=2e-6)
    assert sum(r.races for r in got.values()) == 800


def test_two_cars_by_hand_and_no_rows(spark):
    races = spark.createDataFrame([(1, 2020)], RACE)
    one = car_adjusted_driver_ratings(spark.createDataFrame([(1, 1, 1, 1), (1, 2, 2, 2)], RESULT), races)
    # d = c by symmetry, and 0.5 - 2d = 10d
    assert sorted((r.driver_id, r.races, r.mean_score, round(r.rating, 5)) for r in one.collect()) == [
        (1, 1, 1.0, round(0.5 + 0.5 / 12, 5)), (2, 1, 0.0, round(0.5 - 0.5 / 12, 5))]
    assert car_adjusted_driver_ratings(spark.createDataFrame([], RESULT), races).count() == 0
