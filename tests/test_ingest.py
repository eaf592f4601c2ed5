"""Ingestion of facts: quarantine of conflicting keys, late rows, layout."""

from __future__ import annotations

import glob
import os
import tempfile
import time
import uuid

from paddock.entities import ENTITIES
from paddock.plans import ingest
from paddock.plans.ingest import ingest_all, ingest_entity, read_processed
from paddock.session import MOST_OPEN
from paddock.sources.drops import read_raw
from tests.builders import write_table

D1, D2 = "2021-03-21", "2021-03-28"


def stop(race, driver, n, lap, dur, ms, fd):
    return (race, driver, n, lap, "14:00:00", dur, ms, fd)


def test_conflicting_keys_are_held_back_and_earlier_rows_stay(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    write_table(spark, folder, "pit_stops", [
        stop(1, 7, 1, 10, "22.100", 22100, D1),
        stop(1, 7, 1, 10, "22.100", 22100, D1),          # exact repeat counts once
        stop(1, 7, 2, 30, "23.000", 23000, D1),
        stop(1, 7, 1, 10, "21.900", 21900, D2),          # correction of stop 1
        stop(1, 7, 2, 30, "24.000", 24000, D2),          # stop 2 sent twice ...
        stop(1, 7, 2, 30, "24.500", 24500, D2),          # ... with different values
        stop(2500, 8, 1, 5, "20.000", 20000, D2),        # a race in another bucket
    ])
    raw = read_raw(spark, folder, "pit_stops")
    processed = os.path.join(tempfile.mkdtemp(prefix="ingest-out-"), "processed")
    first = ingest_entity(spark, raw, ENTITIES["pit_stops"], D1, "test", processed)
    assert (first.rows_read, first.rows_stored, first.rows_quarantined) == (3, 2, 0)
    second = ingest_entity(spark, raw, ENTITIES["pit_stops"], D2, "test", processed)
    assert (second.rows_read, second.rows_stored, second.rows_quarantined) == (4, 3, 2)
    stored = {(r.race_id, r.stop): (r.duration, r.file_date)
              for r in read_processed(spark, processed, "pit_stops").collect()}
    assert stored == {(1, 1): ("21.900", D2), (1, 2): ("23.000", D1),
                      (2500, 1): ("20.000", D2)}
    held = spark.read.parquet(os.path.join(processed, "_quarantine", "pit_stops"))
    assert sorted(r.duration for r in held.collect()) == ["24.000", "24.500"]
    buckets = sorted(p for p in os.listdir(os.path.join(processed, "pit_stops"))
                     if p.startswith("race_bucket="))
    assert buckets == ["race_bucket=0", "race_bucket=2"]


def test_races_are_laid_out_by_season(spark):
    from tests.builders import race
    folder = tempfile.mkdtemp(prefix="races-")
    write_table(spark, folder, "races", [race(1, 2020, 1, 1, D1), race(2, 2021, 1, 1, D1),
                                         race(2, 2021, 1, 1, D1)])
    processed = os.path.join(tempfile.mkdtemp(prefix="races-out-"), "processed")
    counts = ingest_entity(spark, read_raw(spark, folder, "races"), ENTITIES["races"],
                           D1, "test", processed)
    assert counts.rows_stored == 2
    assert sorted(p for p in os.listdir(os.path.join(processed, "races"))
                  if p.startswith("race_year=")) == ["race_year=2020", "race_year=2021"]


def test_a_large_fact_loaded_in_slices_is_the_same_table(spark, monkeypatch):
    monkeypatch.setattr(ingest, "sort_partitions", lambda rows: 32)      # as for a large table
    folder = tempfile.mkdtemp(prefix="slices-")
    write_table(spark, folder, "pit_stops", [
        *[stop(race, 7, 1, 10, "22.100", 22100, D1) for race in range(500, 9500, 1000)],
        stop(None, 7, 1, 10, "22.100", 22100, D1),
        stop(3500, 8, 1, 30, "24.000", 24000, D1),      # differing rows of one key
        stop(3500, 8, 1, 30, "24.500", 24500, D1),
    ])
    raw = read_raw(spark, folder, "pit_stops")
    loads, stored = [], []
    for slices in (1, 4):
        processed = os.path.join(tempfile.mkdtemp(prefix="slices-out-"), "processed")
        loads.append(ingest_entity(spark, raw, ENTITIES["pit_stops"], D1, "test", processed, slices=slices))
        table = read_processed(spark, processed, "pit_stops")
        assert table.select("ingestion_date").distinct().count() == 1
        stored.append(sorted(map(str, table.drop("ingestion_date").collect())))
    assert loads[0] == loads[1]
    assert (loads[1].rows_stored, loads[1].rows_quarantined) == (10, 2)
    assert stored[0] == stored[1]


def test_loads_write_buckets_without_sorting_them(spark, monkeypatch):
    """A second sort in the tasks that clean a fact would hold all their rows once more."""
    table = f"unsorted_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} (id bigint, bucket bigint) USING parquet PARTITIONED BY (bucket)")
    explained = f"EXPLAIN INSERT INTO {table} SELECT id, id % 3 FROM range(9)"
    monkeypatch.setattr(ingest, "ingest_entity", lambda spark, *args: spark.sql(explained).first()[0])
    try:
        [plan] = ingest_all(spark, {"pit_stops": None}, D1, "test", "unused")
        assert "Sort" not in plan and "Sort" in spark.sql(explained).first()[0]
    finally:
        spark.sql(f"DROP TABLE {table}")


def test_a_task_may_write_more_buckets_than_it_keeps_open(spark):
    folder = tempfile.mkdtemp(prefix="buckets-")
    races = [None, *range(0, 3 * MOST_OPEN * 1000, 1000)]
    write_table(spark, folder, "pit_stops", [
        *[stop(race, 7, n, 10, "22.100", 22100, D1) for n in (1, 2) for race in races],
        stop(5000, 7, 1, 10, "23.000", 23000, D1)])         # differs from the first stop of that race
    processed = os.path.join(tempfile.mkdtemp(prefix="buckets-out-"), "processed")
    raw = read_raw(spark, folder, "pit_stops").coalesce(1)
    [counts] = ingest_all(spark, {"pit_stops": raw}, D1, "test", processed)
    assert (counts.rows_stored, counts.rows_quarantined) == (2 * len(races) - 1, 2)
    stored = read_processed(spark, processed, "pit_stops").select("race_id", "stop").collect()
    assert {tuple(r) for r in stored} == {(race, n) for n in (1, 2) for race in races} - {(5000, 1)}


def test_loads_leave_no_shuffle_files(spark):
    folder = tempfile.mkdtemp(prefix="freed-")
    write_table(spark, folder, "pit_stops", [stop(race, 7, 1, 10, "22.100", 22100, D1) for race in range(50)])
    local = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    shuffles = lambda: {file for d in local for file in glob.glob(f"{d}/*/shuffle_*")}
    before = shuffles()
    processed = os.path.join(tempfile.mkdtemp(prefix="freed-out-"), "processed")
    ingest_all(spark, {"pit_stops": read_raw(spark, folder, "pit_stops")}, D1, "test", processed)
    until = time.time() + 10
    while shuffles() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffles() - before
