"""Withdrawing a drop gives the tables that a replay without it gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock.plans import jobs, pipeline
from paddock.plans.presentation import DropState
from paddock.plans.withdraw import KEYS, STAMPS, differing_rows, restate_drop, store_tables, without_drop
from paddock.session import new_work_root
from paddock.sinks.tables import read_table
from paddock.sources.drops import all_drop_dates


def stored(spark, layout):
    tables = {name: read_table(spark, layout.table(name)) for name in KEYS}
    return {name: sorted(map(str, df.select(*sorted(set(df.columns) - set(STAMPS))).collect())) for name, df in tables.items()}


@pytest.fixture(scope="module")
def raws(spark, sf0001):
    return {name: df.cache() for name, df in jobs.raw_tables(spark, sf0001).items()}


def replayed(spark, raws, dates):
    layout = pipeline.Layout(new_work_root(spark, "test-withdraw"))
    pipeline.replay(spark, raws, layout, dates, jobs.DATA_SOURCE)
    return layout


def test_withdrawn_and_delivered_again(spark, sf0001, raws):
    dates = all_drop_dates(spark, sf0001)
    drop, others = dates[-2], without_drop(raws, dates[-2])
    layout = replayed(spark, raws, dates)
    before = stored(spark, layout)
    wanted = stored(spark, replayed(spark, others, [d for d in dates if d != drop]))

    counts = {row.table_name: row for row in
              restate_drop(spark, raws, DropState(spark, others, data_source=jobs.DATA_SOURCE), layout, drop).collect()}
    after = stored(spark, layout)
    for name in KEYS:
        assert after[name] == wanted[name], name
        row = counts[name]
        assert (row.row_count, row.row_count - row.restored + row.removed) == (len(after[name]), len(before[name])), name
    assert counts["results"].changed and counts["pit_stops"].removed
    held = f"{layout.processed}/_quarantine/pit_stops"
    assert read_table(spark, held).where(F.col("file_date") == drop).isEmpty()

    restate_drop(spark, raws, DropState(spark, raws, data_source=jobs.DATA_SOURCE), layout, drop)
    assert stored(spark, layout) == before


def test_laps_of_other_races_are_not_restated(spark, sf0001, raws):
    drop = all_drop_dates(spark, sf0001)[-2]
    first, second = (F.to_timestamp(F.lit(f"{year}-06-01")) for year in (2001, 2002))
    layout = pipeline.Layout(new_work_root(spark, "test-copied"))
    store_tables(spark, DropState(spark, raws, clock=first), layout)
    restate_drop(spark, raws, DropState(spark, without_drop(raws, drop), clock=second), layout, drop)
    delivered = {row[0] for row in raws["lap_times"].where(F.col("file_date") == drop).select("raceId").collect()}
    laps = read_table(spark, layout.table("lap_times")).select("race_id", "ingestion_date").distinct().collect()
    assert delivered and {row.ingestion_date.year for row in laps if row.race_id not in delivered} == {2001}


def test_null_keys_equal_each_other(spark):
    schema = "race_id int, driver_id int, points int, created_date int"
    before = spark.createDataFrame([(1, None, 5, 1), (2, None, 5, 1), (3, 1, None, 1), (4, 1, 1, 1)], schema)
    after = spark.createDataFrame([(1, None, 5, 2), (2, None, 6, 2), (3, 1, None, 2), (5, 1, 1, 2)], schema)
    got = differing_rows(before, after, ["race_id", "driver_id"]).collect()
    assert {(r.before and r.before.race_id, r.after and r.after.race_id) for r in got} == {(2, 2), (4, None), (None, 5)}
