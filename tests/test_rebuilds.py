"""Dimension histories and republished race results over hand-made drops."""

from __future__ import annotations

import tempfile

from paddock.entities import ENTITIES
from paddock.plans import jobs
from paddock.plans.dimension_history import dimension_history, state_periods
from paddock.plans.pipeline import Layout
from paddock.plans.republish import republish, republish_race_results
from paddock.sinks.tables import write_full_refresh
from tests.builders import DROP1, DROP2, hand_checked, raw_schema, team, write_table


def test_periods_end_with_changes_and_gaps(spark):
    days = ["2021-01-01", "2021-01-08", "2021-01-15"]
    rows = [team(1, "Aster", d) for d in days] + [team(2, "Old", days[0]), team(2, "New", days[1]),
                                                  team(2, "New", days[2]), team(3, "Gone", days[0]),
                                                  team(3, "Gone", days[2])]
    raw = spark.createDataFrame(rows + rows[:1], raw_schema("constructors"))
    got = state_periods(spark, raw, ENTITIES["constructors"])
    assert {(r.constructor_id, r.name, r.valid_from, r.valid_to, r.is_current) for r in got.collect()} == {
        (1, "Aster", days[0], None, True), (2, "Old", days[0], days[1], False), (2, "New", days[1], None, True),
        (3, "Gone", days[0], days[1], False), (3, "Gone", days[2], None, True)}


def test_renamed_team_reaches_old_results(spark):
    folder = hand_checked(spark, tempfile.mkdtemp(prefix="republish-"))
    write_table(spark, folder, "constructors", [
        team(1, "Aster", DROP1), team(2, "Boreal", DROP1), team(1, "Aster", DROP2), team(2, "Borealis", DROP2)])
    got = republish_race_results(spark, folder)
    # race 3 came with the rename; races 1 and 2 have the team's cars 3 and 4
    assert sorted((r.race_id, r.driver_id, r.change_type, tuple(r.changed_columns)) for r in got.collect()) == [
        (race, car, "changed", ("team",)) for race in (1, 2) for car in (3, 4)]
    state, layout = jobs.drop_state(spark, folder), Layout(tempfile.mkdtemp(prefix="republish-twice-"))
    write_full_refresh(spark, state.race_results(), layout.table("race_results"), ["race_year"])
    assert republish(spark, state, layout).count() == 4
    assert republish(spark, state, layout).count() == 0
    teams = spark.read.parquet(layout.table("constructor_standings")).select("team").distinct()
    assert {r.team for r in teams.collect()} == {"Aster", "Borealis"}
    assert dimension_history(spark, folder).where("entity = 'constructors'").count() == 3


def test_standings_are_stored_by_season(spark):
    folder = hand_checked(spark, tempfile.mkdtemp(prefix="standings-"))
    state = jobs.drop_state(spark, folder)
    for job, computed in ((jobs.driver_standings, state.driver_standings()),
                          (jobs.constructor_standings, state.constructor_standings())):
        stored = job(spark, folder)
        assert stored.inputFiles() and all("/race_year=" in file for file in stored.inputFiles())
        assert stored.dtypes == computed.dtypes and sorted(stored.collect(), key=str) == sorted(computed.collect(), key=str)
