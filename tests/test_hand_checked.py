"""A two-drop case whose answers were worked out by hand.

Race 1 is in 2020; races 2 and 3 in 2021.  Drop 2 corrects Ana's race-2
place, adds race 3 (Bo changes team) and a result of an unknown driver.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from paddock.plans import jobs, reports
from paddock.plans import pipeline
from paddock.plans.presentation import DropState
from tests.builders import DROP1, DROP2, hand_checked


@pytest.fixture(scope="module")
def folder(spark):
    return hand_checked(spark, tempfile.mkdtemp(prefix="hand-"))


@pytest.fixture(scope="module")
def state(spark, folder):
    return jobs.drop_state(spark, folder)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_driver_standings_2021(state):
    got = rows(state.driver_standings().where("race_year = 2021"),
               "driver_name", "team", "total_points", "wins", "rank")
    assert got == sorted([
        ("Bo Berg", "Boreal", 25.0, 1, 1), ("Bo Berg", "Aster", 12.5, 1, 2),
        ("Ana Lind", "Aster", 12.5, 0, 3), ("Cy Dahl", "Boreal", 0.0, 0, 4),
        ("Di Ek", "Boreal", 0.0, 0, 4)])


def test_constructor_standings_share_rank(state):
    got = rows(state.constructor_standings().where("race_year = 2021"),
               "team", "total_points", "wins", "rank")
    assert got == [("Aster", 25.0, 1, 1), ("Boreal", 25.0, 1, 1)]


def test_calculated_rows_and_updates(state):
    calc = state.calculated_race_results()
    assert calc.count() == 7
    updated = rows(calc.where("updated_date IS NOT NULL"), "driver_id", "race_id")
    assert updated == [(1, 2)]
    assert rows(calc.where("driver_id = 1 AND race_id = 2"), "position", "points",
                "calculated_points") == [(3, 9, 8)]


def test_dominant_drivers_small_threshold(state):
    got = rows(reports.dominant_drivers(state.calculated_race_results(), 1),
               "driver_name", "total_races", "total_points", "driver_rank")
    assert got == [("Ana Lind", 3, 21, 2), ("Bo Berg", 3, 29, 1)]


def test_half_points_and_duplicates(state):
    rr = state.race_results()
    bo_race2 = rows(rr.where("race_id = 2 AND driver_id = 2"), "position", "points")
    assert bo_race2 == [(1, 12.5)]           # result 9 loses to the lower result id
    assert rr.where("driver_id = 99").count() == 0   # unknown driver drops out


def test_standings_as_of_first_drop(spark, folder):
    before = DropState(spark, jobs.raw_tables(spark, folder), DROP1).driver_standings()
    got = rows(before.where("race_year = 2021 AND driver_name = 'Ana Lind'"),
               "total_points", "wins")
    assert got == [(9.0, 0)]


def test_stored_pipeline_matches_and_keeps_untouched_seasons(spark, folder, state):
    raws = jobs.raw_tables(spark, folder)
    layout = pipeline.Layout(tempfile.mkdtemp(prefix="hand-store-"))
    pipeline.process_drop(spark, raws, layout, DROP1, "test")
    season_2020 = os.path.join(layout.table("driver_standings").replace("file:", ""),
                               "race_year=2020")
    before = sorted(os.listdir(season_2020))
    pipeline.process_drop(spark, raws, layout, DROP2, "test")
    assert sorted(os.listdir(season_2020)) == before
    stored = spark.read.parquet(layout.table("driver_standings"))
    cols = ("race_year", "driver_name", "team", "total_points", "wins", "rank")
    assert rows(stored, *cols) == rows(state.driver_standings(), *cols)
    calc = spark.read.parquet(layout.table("calculated_race_results"))
    assert calc.count() == 7
    assert rows(calc.where("updated_date IS NOT NULL"), "driver_id", "race_id") == [(1, 2)]


def test_absent_drop_changes_nothing(spark, folder):
    raws = jobs.raw_tables(spark, folder)
    layout = pipeline.Layout(tempfile.mkdtemp(prefix="hand-absent-"))
    assert pipeline.process_drop(spark, raws, layout, "2021-05-02", "test") is None
    assert not os.path.exists(os.path.join(layout.root, "processed"))
