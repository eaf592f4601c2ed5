"""Physical plans: filters reach scans, no Python in the hot path, no
accidental Cartesian products."""

from __future__ import annotations

from unittest.mock import MagicMock

import pytest

from paddock.operators import dedupe
from paddock.plans import jobs

DECLARATIVE = [
    "driver_standings", "constructor_standings", "dominant_drivers", "top_team_trend",
    "driver_lap_summary", "fastest_lap_per_race", "lap_position_changes",
    "approx_lap_time_quantiles", "stint_lengths", "pit_stop_summary", "grid_to_finish",
    "teammate_head_to_head", "points_progression", "rolling_form", "race_summary",
    "circuit_winners", "qualifying_gap_to_pole", "sorted_drivers", "age_rank_by_nationality",
    "drop_quality_report", "changed_results_audit", "weekly_batches", "podium_model",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", DECLARATIVE)
def test_no_python_udf_or_cartesian(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"


def test_season_filter_reaches_scan(spark, sf0001):
    df = jobs.season_opening_races(spark, sf0001)
    text = plan_text(df)
    assert "PushedFilters" in text and "file_date" in text


def test_drop_listing_reads_one_column(spark, sf0001):
    from paddock.sources.drops import read_raw
    df = read_raw(spark, sf0001, "lap_times").select("file_date").distinct()
    assert "ReadSchema: struct<file_date:string>" in plan_text(df)


def test_quality_report_reads_each_table_at_most_twice(spark, sf0001):
    """Plus once for the ids of races, drivers and circuits."""
    text = plan_text(jobs.drop_quality_report(spark, sf0001))
    assert text.count("FileScan parquet") <= 16
    assert text.count("Exchange hashpartitioning") <= 36


@pytest.mark.parametrize("name", ["driver_lap_summary", "gap_to_leader_by_lap", "lap_position_changes",
                                  "fastest_lap_per_race", "lap_time_consistency"])
def test_laps_are_shuffled_once(spark, sf0001, name):
    """Cleaning partitions laps by race; reports per race take them from there."""
    assert plan_text(getattr(jobs, name)(spark, sf0001)).count("Exchange hashpartitioning") == 1


def test_large_tables_get_partitions_by_their_size(spark, sf0001, monkeypatch):
    """Whatever the session's number; laps and stops still combine without another shuffle."""
    small = jobs.stint_lengths(spark, sf0001)
    monkeypatch.setattr(dedupe, "PARTITION_BYTES", 2000)
    large = jobs.stint_lengths(spark, sf0001)
    text = plan_text(large)
    assert text.count("REPARTITION_BY_NUM") == text.count("Exchange hashpartitioning") == 2
    assert "REPARTITION_BY_NUM" not in plan_text(small)
    assert sorted(large.collect()) == sorted(small.collect())


def test_a_task_sorts_few_megabytes_of_files():
    """In memory, their rows take about 25 times as much."""
    table = MagicMock()
    table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes.return_value = 600 * 2**20
    assert 600 / dedupe.sort_partitions(table) * 25 <= 100


@pytest.mark.parametrize("name", ["driver_standings", "constructor_standings"])
def test_standings_plan_is_declarative(spark, sf0001, name):
    """The jobs return stored tables, so the plan that computes them is checked here."""
    text = plan_text(getattr(jobs.drop_state(spark, sf0001), name)())
    assert text.count("FileScan parquet") == 5
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
