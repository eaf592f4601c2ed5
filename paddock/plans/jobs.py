"""Runnable jobs: each takes a session and the folder of raw drop tables.

Every job reads the raw tables under ``root`` (one Parquet table per
entity, each row tagged with the ``file_date`` of its drop) and returns a
DataFrame.  Parameters have the defaults a weekly run uses.  Jobs that
report on "the tables after all drops" state them in one plan with
``DropState``; driver and constructor standings are also stored, by race
year; jobs that exist to store tables run the storing pipeline.  Both write to
a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.entities import DROP_COL, ENTITIES
from paddock.plans import analytics, driver_ratings, drivers, pace, reports, track
from paddock.plans import title_odds as titles
from paddock.plans.presentation import DropState
from paddock.session import new_work_root
from paddock.sinks.tables import write_full_refresh
from paddock.sources.drops import drop_dates, read_circuit_types, read_raw

DATA_SOURCE = "weekly_feed"


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, root, name) for name in ENTITIES}


def drop_state(spark: SparkSession, root: str,
               last_drop: str | None = None) -> DropState:
    return DropState(spark, raw_tables(spark, root), last_drop, DATA_SOURCE)


def races_dated(state: DropState) -> DataFrame:
    """Stored races of the last drop with the race day kept for ordering."""
    raw = state.raws["races"]
    dates = state.drops("races")
    latest = raw.where(F.col(DROP_COL) == F.lit(dates[-1])) if dates else raw.limit(0)
    return (latest.select(F.col("raceId").alias("race_id"),
                          F.col("year").alias("race_year"),
                          F.col("date").alias("race_day"))
            .dropDuplicates(["race_id"]))


# -- presentation state and reports ---------------------------------------------

def _stored_by_season(standings: DataFrame, name: str) -> DataFrame:
    """Write standings by race year and return the stored table."""
    spark = standings.sparkSession
    path = f"{new_work_root(spark, 'season-standings')}/{name}"
    return write_full_refresh(spark, standings, path, ["race_year"]).select(*standings.columns)


def driver_standings(spark: SparkSession, root: str) -> DataFrame:
    return _stored_by_season(drop_state(spark, root).driver_standings(), "driver_standings")


def constructor_standings(spark: SparkSession, root: str) -> DataFrame:
    return _stored_by_season(drop_state(spark, root).constructor_standings(), "constructor_standings")


def calculated_results_after_drops(spark: SparkSession, root: str) -> DataFrame:
    return drop_state(spark, root).calculated_race_results()


def standings_as_of_drop(spark: SparkSession, root: str,
                         file_date: str | None = None) -> DataFrame:
    """Driver standings after the drops up to ``file_date`` only.

    Defaults to the drop before the last one.
    """
    if file_date is None:
        dates = drop_dates(read_raw(spark, root, "results"))
        file_date = dates[-2] if len(dates) > 1 else (dates[0] if dates else "")
    return drop_state(spark, root, file_date).driver_standings()


def dominant_drivers(spark: SparkSession, root: str, min_races: int = 50) -> DataFrame:
    return reports.dominant_drivers(
        drop_state(spark, root).calculated_race_results(), min_races)


def dominant_teams(spark: SparkSession, root: str, min_races: int = 100) -> DataFrame:
    return reports.dominant_teams(
        drop_state(spark, root).calculated_race_results(), min_races)


def dominant_drivers_by_era(spark: SparkSession, root: str,
                            eras: Sequence[tuple[int, int]] = ((2011, 2020), (2001, 2010)),
                            min_races: int = 50) -> DataFrame:
    return reports.dominant_drivers_by_era(
        drop_state(spark, root).calculated_race_results(), eras, min_races)


def dominant_teams_by_era(spark: SparkSession, root: str,
                          eras: Sequence[tuple[int, int, int]] = ((2010, 2020, 100), (2001, 2010, 10))
                          ) -> DataFrame:
    return reports.dominant_teams_by_era(
        drop_state(spark, root).calculated_race_results(), eras)


def top_driver_trend(spark: SparkSession, root: str, k: int = 10,
                     min_races: int = 50) -> DataFrame:
    return reports.top_driver_trend(
        drop_state(spark, root).calculated_race_results(), k, min_races)


def top_team_trend(spark: SparkSession, root: str, k: int = 5,
                   min_races: int = 100) -> DataFrame:
    return reports.top_team_trend(
        drop_state(spark, root).calculated_race_results(), k, min_races)


def season_champions(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    rr = st.race_results()
    from paddock.plans.presentation import constructor_standings as cs
    from paddock.plans.presentation import driver_standings as ds
    return analytics.season_champions(ds(rr), cs(rr))


def season_driver_points(spark: SparkSession, root: str,
                         years: Sequence[int] = (2019, 2020)) -> DataFrame:
    return analytics.season_driver_points(
        drop_state(spark, root).race_results(), years)


def race_results_counts(spark: SparkSession, root: str,
                        years: Sequence[int] = (2019, 2020),
                        driver: str = "Elio Marrovanti") -> DataFrame:
    return analytics.race_results_counts(
        drop_state(spark, root).race_results(), years, driver)


def wins_by_nationality_decade(spark: SparkSession, root: str) -> DataFrame:
    return analytics.wins_by_nationality_decade(
        drop_state(spark, root).race_results())


def compare_seasons(spark: SparkSession, root: str, year_a: int = 2018,
                    year_b: int = 2020, how: str = "full") -> DataFrame:
    return drivers.compare_seasons(
        drop_state(spark, root).driver_standings(), year_a, year_b, how)


# -- facts after all drops ---------------------------------------------------------

def driver_lap_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.driver_lap_summary(drop_state(spark, root).fact("lap_times"))


def fastest_lap_per_race(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fastest_lap_per_race(drop_state(spark, root).fact("lap_times"))


def lap_position_changes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.lap_position_changes(drop_state(spark, root).fact("lap_times"))


def approx_lap_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_lap_time_quantiles(
        drop_state(spark, root).fact("lap_times"))


def stint_lengths(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    return analytics.stint_lengths(st.fact("lap_times"), st.fact("pit_stops"))


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    return analytics.pit_stop_summary(st.fact("pit_stops"), st.fact("results"),
                                      st.dimension("races"))


def grid_to_finish(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    return analytics.grid_to_finish(st.fact("results"), st.dimension("races"))


def teammate_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    return analytics.teammate_head_to_head(st.fact("results"), st.dimension("races"))


def points_progression(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    return analytics.points_progression(st.fact("results"), races_dated(st))


def rolling_form(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    return analytics.rolling_form(st.fact("results"), races_dated(st))


def constructor_reliability(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    return analytics.constructor_reliability(st.fact("results"), st.dimension("races"))


def driver_career_summary(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    return analytics.driver_career_summary(
        st.fact("results"), st.fact("qualifying"), st.dimension("races"))


def race_summary(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    return analytics.race_summary(st.fact("results"), st.dimension("races"))


def circuit_winners(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    return analytics.circuit_winners(st.fact("results"), st.dimension("races"))


def team_changes_mid_season(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    return analytics.team_changes_mid_season(st.fact("results"), st.dimension("races"))


def approx_distinct_drivers(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    return analytics.approx_distinct_drivers(st.fact("results"), st.dimension("races"))


def qualifying_gap_to_pole(spark: SparkSession, root: str) -> DataFrame:
    return analytics.qualifying_gap_to_pole(drop_state(spark, root).fact("qualifying"))


def unmatched_results(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    return analytics.unmatched_results(
        st.fact("results"), st.dimension("races"), st.dimension("circuits"),
        st.dimension("drivers"), st.dimension("constructors"))


# -- dimensions of the last drop -----------------------------------------------------

def youngest_drivers(spark: SparkSession, root: str) -> DataFrame:
    return drivers.youngest_drivers(drop_state(spark, root).dimension("drivers"))


def nationality_counts(spark: SparkSession, root: str, min_count: int = 100) -> DataFrame:
    return drivers.nationality_counts(
        drop_state(spark, root).dimension("drivers"), min_count)


def age_rank_by_nationality(spark: SparkSession, root: str) -> DataFrame:
    return drivers.age_rank_by_nationality(drop_state(spark, root).dimension("drivers"))


def driver_name_functions(spark: SparkSession, root: str) -> DataFrame:
    return drivers.driver_name_functions(drop_state(spark, root).dimension("drivers"))


def drivers_by_nationality_and_birth(spark: SparkSession, root: str,
                                     n1: str = "Arvenian",
                                     born_from: str = "1990-01-01",
                                     n2: str = "Corvanese") -> DataFrame:
    return drivers.drivers_by_nationality_and_birth(
        drop_state(spark, root).dimension("drivers"), n1, born_from, n2)


def sorted_drivers(spark: SparkSession, root: str) -> DataFrame:
    return drivers.sorted_drivers(drop_state(spark, root).dimension("drivers"))


def season_opening_races(spark: SparkSession, root: str, year: int = 2019,
                         max_round: int = 5) -> DataFrame:
    return drivers.season_opening_races(
        drop_state(spark, root).dimension("races"), year, max_round)


def circuit_races(spark: SparkSession, root: str, how: str,
                  year: int = 2019) -> DataFrame:
    st = drop_state(spark, root)
    return drivers.circuit_races(st.dimension("circuits"), st.dimension("races"),
                                 how, year)


def circuit_races_inner_join(spark: SparkSession, root: str) -> DataFrame:
    return circuit_races(spark, root, "inner")


def circuit_races_left_join(spark: SparkSession, root: str) -> DataFrame:
    return circuit_races(spark, root, "left")


def circuit_races_right_join(spark: SparkSession, root: str) -> DataFrame:
    return circuit_races(spark, root, "right")


def circuit_races_full_join(spark: SparkSession, root: str) -> DataFrame:
    return circuit_races(spark, root, "full")


def circuit_races_semi_join(spark: SparkSession, root: str) -> DataFrame:
    return circuit_races(spark, root, "semi")


def circuit_races_anti_join(spark: SparkSession, root: str) -> DataFrame:
    return circuit_races(spark, root, "anti")


def circuit_races_cross_join(spark: SparkSession, root: str) -> DataFrame:
    return circuit_races(spark, root, "cross")


# -- drop profiling and audits -----------------------------------------------------

def drop_quality_report(spark: SparkSession, root: str) -> DataFrame:
    from paddock.plans.quality import drop_quality
    return drop_quality(raw_tables(spark, root))


def changed_results_audit(spark: SparkSession, root: str) -> DataFrame:
    from paddock.plans.quality import changed_results
    return changed_results(read_raw(spark, root, "results"))


def driver_attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    from paddock.plans import quality
    return quality.driver_attribute_changes(spark, read_raw(spark, root, "drivers"))


def weekly_batches(spark: SparkSession, root: str) -> DataFrame:
    from paddock.plans import quality
    return quality.weekly_batches(read_raw(spark, root, "races"),
                                  read_raw(spark, root, "results"))


def podium_model(spark: SparkSession, root: str, train_until: int = 2019,
                 score_season: int = 2020) -> DataFrame:
    from paddock.plans import model
    st = drop_state(spark, root)
    return model.podium_model(st.fact("results"), st.dimension("races"),
                              st.fact("qualifying"), train_until, score_season)


def lap_overtakes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.lap_overtakes(drop_state(spark, root).fact("lap_times"))


def lap_time_consistency(spark: SparkSession, root: str) -> DataFrame:
    return analytics.lap_time_consistency(drop_state(spark, root).fact("lap_times"))


# -- pace -------------------------------------------------------------------------

def pit_stop_loss(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    return pace.pit_stop_loss(st.fact("lap_times"), st.fact("pit_stops"),
                              st.fact("results"), st.dimension("races"))


def qualifying_to_race_pace(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    return pace.qualifying_to_race_pace(st.fact("qualifying"), st.fact("lap_times"))


def gap_to_leader_by_lap(spark: SparkSession, root: str) -> DataFrame:
    return pace.gap_to_leader_by_lap(drop_state(spark, root).fact("lap_times"))


def slow_race_periods(spark: SparkSession, root: str, percent: float = 15) -> DataFrame:
    return pace.slow_race_periods(drop_state(spark, root).fact("lap_times"), percent)


def constructor_form_by_circuit(spark: SparkSession, root: str, first_season: int = 2010,
                                last_season: int = 2020) -> DataFrame:
    st = drop_state(spark, root)
    return pace.constructor_form_by_circuit(
        st.fact("results"), st.dimension("races"), read_circuit_types(spark, root),
        first_season, last_season)


def car_adjusted_driver_ratings(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    return driver_ratings.car_adjusted_driver_ratings(st.fact("results"), st.dimension("races"))


def tyre_wear(spark: SparkSession, root: str) -> DataFrame:
    st = drop_state(spark, root)
    return track.tyre_wear(st.fact("lap_times"), st.fact("pit_stops"))


def track_battles(spark: SparkSession, root: str, max_gap_ms: int = 1000, min_laps: int = 3) -> DataFrame:
    return track.track_battles(drop_state(spark, root).fact("lap_times"), max_gap_ms, min_laps)


def title_odds(spark: SparkSession, root: str, share: float = 0.5) -> DataFrame:
    st = drop_state(spark, root)
    return titles.title_odds(st.fact("results"), st.dimension("races"), share)
