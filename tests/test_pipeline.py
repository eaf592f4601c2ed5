"""Incremental processing through storage equals the one-plan state."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from paddock.entities import ENTITIES
from paddock.plans import jobs, pipeline, stored_jobs
from paddock.plans.ingest import processed_columns, read_processed
from paddock.plans.presentation import CALCULATED_COLUMNS, RACE_RESULT_COLUMNS
from paddock.sinks.tables import table_exists
from paddock.sources.drops import all_drop_dates
from tests.builders import DROP1, DROP2, hand_checked

STAMPS = ("ingestion_date", "created_date", "updated_date", "data_source")


def table_rows(df, drop=STAMPS):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.fixture(scope="module")
def replayed(spark, sf0001):
    raws = jobs.raw_tables(spark, sf0001)
    layout = pipeline.Layout(tempfile.mkdtemp(prefix="replay-"))
    pipeline.replay(spark, raws, layout, all_drop_dates(spark, sf0001), "test")
    return layout


def test_facts_equal_state(spark, sf0001, replayed):
    state = jobs.drop_state(spark, sf0001)
    for name in ("results", "pit_stops", "lap_times", "qualifying"):
        stored = read_processed(spark, replayed.processed, name).select(*processed_columns(name))
        assert table_rows(stored) == table_rows(state.fact(name)), name


def test_dimensions_equal_last_drop(spark, sf0001, replayed):
    state = jobs.drop_state(spark, sf0001)
    for name in ("circuits", "races", "constructors", "drivers"):
        stored = read_processed(spark, replayed.processed, name).select(*processed_columns(name))
        assert table_rows(stored) == table_rows(state.dimension(name)), name


def test_presentation_equals_state(spark, sf0001, replayed):
    state = jobs.drop_state(spark, sf0001)
    rr = spark.read.parquet(replayed.table("race_results")).select(*RACE_RESULT_COLUMNS)
    assert table_rows(rr) == table_rows(state.race_results())
    for name, expected in (("driver_standings", state.driver_standings()),
                           ("constructor_standings", state.constructor_standings())):
        stored = spark.read.parquet(replayed.table(name)).select(*expected.columns)
        assert table_rows(stored) == table_rows(expected), name
    calc = spark.read.parquet(replayed.table("calculated_race_results")).select(*CALCULATED_COLUMNS)
    want = state.calculated_race_results()
    flag = F.col("updated_date").isNotNull().alias("updated")
    assert table_rows(calc.select("*", flag)) == table_rows(want.select("*", flag))


def test_replaying_a_drop_changes_only_stamps(spark, sf0001, replayed):
    raws = jobs.raw_tables(spark, sf0001)
    before = {n: table_rows(spark.read.parquet(replayed.table(n)))
              for n in (*ENTITIES, *pipeline.PRESENTATION_TABLES)}
    last = all_drop_dates(spark, sf0001)[-1]
    pipeline.process_drop(spark, raws, replayed, last, "test")
    for n, rows in before.items():
        assert table_rows(spark.read.parquet(replayed.table(n))) == rows, n


def test_a_drop_continues_from_stored_tables(spark):
    folder, root = (tempfile.mkdtemp(prefix=p) for p in ("drops-", "continued-"))
    hand_checked(spark, folder)
    for date in (DROP1, DROP2):
        counts = stored_jobs.process_drop(spark, folder, date, work_root=root)
    assert table_rows(counts) == table_rows(stored_jobs.process_drop(spark, folder, DROP2))
    again = stored_jobs.ingest_drop(spark, folder, DROP2, work_root=root)
    assert table_rows(again) == table_rows(stored_jobs.ingest_drop(spark, folder, DROP2))


def test_a_rebuild_empties_both_layers_first(spark):
    folder, root = (tempfile.mkdtemp(prefix=p) for p in ("drops-", "rebuilt-"))
    hand_checked(spark, folder)
    fresh = table_rows(stored_jobs.rebuild_all_drops(spark, folder, root))
    layout = pipeline.Layout(root)
    planted = spark.createDataFrame([(1,)], "id int")      # a table and a row that no drop holds
    planted.write.parquet(f"{layout.processed}/planted")
    result = spark.read.parquet(layout.table("race_results")).limit(1).withColumn("race_id", F.lit(999).cast("long"))
    result.write.mode("append").partitionBy("race_year").parquet(layout.table("race_results"))
    assert table_rows(stored_jobs.rebuild_all_drops(spark, folder, root)) == fresh
    assert not table_exists(spark, f"{layout.processed}/planted")
    assert spark.read.parquet(layout.table("race_results")).where("race_id = 999").count() == 0
