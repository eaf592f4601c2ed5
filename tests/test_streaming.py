"""Drop streams: out-of-order arrival, restart without reloading, final state."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from paddock.entities import ENTITIES
from paddock.plans import jobs
from paddock.plans.ingest import ingest_entity, processed_columns, read_processed
from paddock.sinks import tables
from paddock.sources.drops import drop_dates, read_raw
from paddock.streaming import aggregates, drops
from tests.builders import DROP1 as D1, DROP2 as D2, circuit, driver, race, raw_schema, result, team
from tests.test_pipeline import table_rows


def land(raw, landing, entity, dates):
    for d in dates:
        raw.where(F.col("file_date") == d).write.mode("overwrite") \
            .parquet(os.path.join(landing, entity, d))


def test_results_stream_matches_batch_and_restarts(spark, sf0001):
    raw = read_raw(spark, sf0001, "results")
    dates = drop_dates(raw)
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    land(raw, landing, "results", [dates[-1]])           # newest lands first
    drops.stream_results(spark, landing, work)
    land(raw, landing, "results", dates[:-1])           # older drops land late
    out = drops.stream_results(spark, landing, work)
    want = jobs.drop_state(spark, sf0001).fact("results")
    assert table_rows(out) == table_rows(want)
    # a restart with nothing new loads nothing and leaves the table as it was
    q = drops.start_entity_stream(spark, landing, "results",
                                  os.path.join(work, "processed", "results"),
                                  os.path.join(work, "_checkpoints", "results"))
    drops.run_until_caught_up(q)
    assert sum(p["numInputRows"] for p in q.recentProgress) == 0
    assert table_rows(spark.read.parquet(os.path.join(work, "processed", "results"))
                      .select(*out.columns)) == table_rows(out)


PARTS = {  # made-up rows that arrive in two files of one drop, after an earlier drop
    "circuits": ([circuit(1, D2), circuit(2, D2, "Old")], [circuit(3, D2), circuit(2, D2, "New")]),
    "races": ([race(1, 2020, 1, 1, D2)], [race(2, 2021, 1, 1, D2), race(1, 2020, 1, 1, D2)]),
    "constructors": ([team(1, "Aster", D2)], [team(2, "Boreal", D2)]),
    "drivers": ([driver(1, "Ana", "Lind", D2)], [driver(2, "Bo", "Berg", D2)]),
    "results": ([result(7, 1, 1, 1, 2, 18, D2), result(9, 1, 2, 1, 3, 15, D2)],
                [result(5, 1, 1, 1, 1, 25, D2), result(8, 2500, 1, 1, 1, 25, D2)]),
    "pit_stops": ([(1, 1, 1, 5, "14:00:00", "22.1", 22100, D2), (1, 1, 2, 9, "14:10:00", "23.0", 23000, D2)],
                  [(1, 1, 1, 5, "14:00:00", "22.9", 22900, D2), (1, 1, 2, 9, "14:10:00", "23.0", 23000, D2)]),
    "lap_times": ([(1, 1, 1, 1, "1:30.0", 90000, D2)], [(1, 1, 1, 1, "1:31.0", 91000, D2), (2, 1, 1, 1, "1:32.0", None, D2)]),
    "qualifying": ([(1, 1, 1, 1, "4", 1, "1:20.0", None, None, D2)], [(1, 4000, 1, 1, "4", 1, "1:20.0", None, None, D2)])}
EARLIER = {"results": [result(3, 1, 1, 1, 5, 10, D1)], "pit_stops": [(1, 1, 1, 5, "14:00:00", "21.0", 21000, D1)],
           "lap_times": [(1, 1, 1, 2, "1:35.0", 95000, D1)], "qualifying": [(1, 1, 1, 1, "4", 2, "1:25.0", None, None, D1)],
           "circuits": [circuit(9, D1)]}


@pytest.mark.parametrize("name", list(PARTS))
def test_a_drop_in_parts_gives_the_same_tables(spark, tmp_path, name):
    entity = ENTITIES[name]

    def loaded(label, batches):
        path = str(tmp_path / label)
        for rows in batches:
            drops.merge_batch(spark, spark.createDataFrame(rows, raw_schema(name)), entity, path, "test")
        held = f"{path}__quarantine"
        held = table_rows(spark.read.parquet(held)) if tables.table_exists(spark, held) else []
        return table_rows(tables.read_table(spark, path).select(*processed_columns(name))), held

    first, second, earlier = *PARTS[name], EARLIER.get(name, [])
    before = [earlier] if earlier else []
    whole = loaded("whole", [*before, first + second])
    assert loaded("parts", [*before, first, second]) == whole
    assert loaded("swapped", [*before, second, first]) == whole
    assert loaded("late", [first, *before, second, first]) == whole
    raw = spark.createDataFrame(earlier + first + second, raw_schema(name))
    for date in drop_dates(raw):
        ingest_entity(spark, raw, entity, date, "test", str(tmp_path / "batch"))
    assert table_rows(read_processed(spark, str(tmp_path / "batch"), name).select(*processed_columns(name))) == whole[0]


def test_race_leaders_stream_matches_batch(spark, sf0001):
    raw = read_raw(spark, sf0001, "lap_times")
    work = tempfile.mkdtemp(prefix="leaders-")
    landing = os.path.join(work, "landing")
    dates = drop_dates(raw)
    land(raw, landing, "lap_times", dates[:1])
    aggregates.stream_race_leaders(spark, landing, work)
    land(raw, landing, "lap_times", dates[1:])
    out = aggregates.stream_race_leaders(spark, landing, work)
    want = aggregates.race_leaders(jobs.drop_state(spark, sf0001).fact("lap_times"))
    assert table_rows(out) == table_rows(want)


def test_pit_stop_windows_stream_matches_batch(spark, sf0001):
    raw = read_raw(spark, sf0001, "pit_stops")
    races = read_raw(spark, sf0001, "races")
    work = tempfile.mkdtemp(prefix="pitwin-")
    landing = os.path.join(work, "landing")
    land(raw, landing, "pit_stops", drop_dates(raw))
    out = aggregates.stream_pit_stop_windows(spark, landing, races, work)
    stops = jobs.drop_state(spark, sf0001).fact("pit_stops")
    w = aggregates.pit_stop_windows(stops, aggregates.latest_races(races))
    want = w.groupBy("window_start").agg(
        F.sum("stops").cast("long").alias("stops"),
        (F.sum("sum_ms") / F.sum("n_ms")).alias("mean_ms"))
    assert table_rows(out) == table_rows(want)


def test_a_first_batch_looks_up_no_stored_rows(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "update_partitions", None)
    path = str(tmp_path / "pit_stops")
    drops.merge_batch(spark, read_raw(spark, sf0001, "pit_stops"), ENTITIES["pit_stops"], path, "feed")
    want = jobs.drop_state(spark, sf0001).fact("pit_stops")
    columns = [c for c in want.columns if c not in ("data_source", "ingestion_date")]
    stored = spark.read.parquet(path).select(*columns)
    assert sorted(map(str, stored.collect())) == sorted(map(str, want.select(*columns).collect()))


def test_a_late_batch_looks_up_no_stored_rows(spark, tmp_path, monkeypatch):
    """Its buckets are loaded anew from the rows seen; keys that it lacks keep their lineage."""
    monkeypatch.setattr(tables, "update_partitions", None)
    path = str(tmp_path / "lap_times")
    for source, lap in (("first", (1, 1, 1, 1, "1:30.0", 90000, D2)), ("late", (1, 1, 2, 1, "1:31.0", 91000, D1))):
        batch = spark.createDataFrame([lap], raw_schema("lap_times"))
        drops.merge_batch(spark, batch, ENTITIES["lap_times"], path, source)
    assert {r.lap: r.data_source for r in spark.read.parquet(path).collect()} == {1: "first", 2: "late"}
