"""Row-level change operators and the three-day keyed-merge scenario."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from paddock.operators import history as H
from paddock.operators.dedupe import split_conflicts
from paddock.operators.merge import (delete_where, insert_missing, update_where,
                                     upsert_columns, upsert_rows)
from paddock.plans.history_jobs import (HISTORY_SCHEMA, KEYS, TARGET_COLUMNS, DriverMerges,
                                        driver_change_feed)
from paddock.sinks.history_store import HistoryStore
from tests.builders import write_table


def test_upsert_rows_null_key_is_a_value(spark):
    target = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "k int, v string")
    source = spark.createDataFrame([(None, "B"), (4, "d")], "k int, v string")
    got = sorted(upsert_rows(target, source, ["k"]).collect(), key=lambda r: (r.k is None, r.k))
    assert [(r.k, r.v) for r in got] == [(1, "a"), (3, "c"), (4, "d"), (None, "B")]


def test_upsert_columns_updates_only_listed_columns(spark):
    target = spark.createDataFrame([(1, "old", 10), (2, "keep", 20)], "k int, name string, n int")
    source = spark.createDataFrame([(1, "new", 11), (3, "ins", 30)], "k int, name string, n int")
    got = upsert_columns(target, source, ["k"],
                         on_update={"n": F.col("src.n")},
                         on_insert={"name": F.col("src.name")})
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "old", 11), (2, "keep", 20), (3, "ins", None)]


def test_update_delete_insert_missing(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 15)], "k int, pos int")
    upd = update_where(df, F.col("pos") <= 10, {"pos": F.lit(0)})
    assert sorted([tuple(r) for r in upd.collect()], key=str) == sorted([(1, 0), (2, None), (3, 15)], key=str)
    kept = delete_where(df, F.col("pos") > 10)        # NULL predicate keeps the row
    assert sorted(r.k for r in kept.collect()) == [1, 2]
    assert delete_where(kept, F.col("pos") > 10).count() == 2
    back = insert_missing(kept, df, ["k"])
    assert sorted(r.k for r in back.collect()) == [1, 2, 3]


def test_split_conflicts(spark):
    rows = [(1, "a", "d1"), (1, "a", "d1"), (2, "x", "d1"), (2, "y", "d1"), (2, "x", "d2")]
    df = spark.createDataFrame(rows, "k int, v string, file_date string")
    clean, held = split_conflicts(df, ["k"])
    assert sorted(tuple(r) for r in clean.collect()) == [(1, "a", "d1"), (2, "x", "d2")]
    assert held.count() == 2


def three_days(spark):
    """Made-up driver feed: day 1 ids 1-10, day 2 ids 6-15 upper-cased,
    day 3 ids 1-5 and 16-20 upper-cased."""
    def row(i, day, upper):
        fore, sur = f"Fore{i}", f"Sur{i}"
        if upper:
            fore, sur = fore.upper(), sur.upper()
        return (i, dt.date(1980, 1, i), (fore, sur), dt.date(2021, 3, day))
    rows = ([row(i, 1, False) for i in range(1, 11)]
            + [row(i, 2, True) for i in range(6, 16)]
            + [row(i, 3, True) for i in [*range(1, 6), *range(16, 21)]])
    schema = "driverId bigint, dob date, name struct<forename:string,surname:string>, batch_date date"
    return DriverMerges(spark, spark.createDataFrame(rows, schema))


def test_three_day_merge_versions(spark):
    m = three_days(spark)
    v1, v2, v3 = (m.snapshot(v) for v in (1, 2, 3))
    assert (v1.count(), v1.where("updated_date IS NOT NULL").count()) == (10, 0)
    assert v2.count() == 15
    assert sorted(r.driver_id for r in v2.where("updated_date IS NOT NULL").collect()) == list(range(6, 11))
    assert v3.count() == 20
    assert sorted(r.driver_id for r in v3.where("updated_date IS NOT NULL").collect()) == list(range(1, 11))
    assert m.snapshot(0).count() == 0


def test_delete_twice_then_restore(spark):
    m = three_days(spark)
    stored = m.with_restore([1], 3)
    assert stored.snapshot(4).count() == 19 and stored.snapshot(5).count() == 19
    assert stored.changes().where("version = 5").count() == 0      # the second delete changes nothing
    assert stored.last == 6
    assert rows_of(stored.snapshot()) == rows_of(m.snapshot(3))


def rows_of(df):
    return sorted(map(tuple, df.select(*TARGET_COLUMNS).collect()))


def test_sequential_merge_equals_history(spark):
    """Merging batch by batch with the column-wise operator gives the same table."""
    m = three_days(spark)
    target = spark.createDataFrame([], "driver_id bigint, dob date, forename string, "
                                       "surname string, created_date date, updated_date date")
    for day in m.batches:
        batch = (m.updates.where(F.col("batch_date") == F.lit(day))
                 .select(F.col("driverId").alias("driver_id"), "dob",
                         F.col("name.forename").alias("forename"),
                         F.col("name.surname").alias("surname")))
        clock = F.lit(day).cast("date")
        target = upsert_columns(target, batch, ["driver_id"],
                                on_update={"dob": F.col("src.dob"), "forename": F.col("src.forename"),
                                           "surname": F.col("src.surname"), "updated_date": clock},
                                on_insert={"dob": F.col("src.dob"), "forename": F.col("src.forename"),
                                           "surname": F.col("src.surname"), "created_date": clock})
    assert sorted(map(tuple, target.collect())) == sorted(map(tuple, m.snapshot().collect()))


def test_retention_refuses_earlier_versions(spark):
    m = three_days(spark)
    retained = H.retain_history(m.history(), KEYS, 2)
    assert rows_of(H.snapshot_at_version(retained, KEYS, 3)) == rows_of(m.snapshot(3))
    assert rows_of(H.snapshot_at_time(retained, KEYS, "2021-03-02 00:00:00")) == rows_of(m.snapshot(2))
    for erased in (H.snapshot_at_version(retained, KEYS, 1), H.snapshot_at_time(retained, KEYS, "2021-03-01 12:00:00")):
        with pytest.raises(Exception, match="was erased"):
            erased.collect()


def test_stored_history_forgets_earlier_versions(spark):
    m = three_days(spark)
    stored = m.store()
    assert stored.snapshot(0).count() == 0 and stored.snapshot_at("2021-02-28 00:00:00").count() == 0
    stored.retain(2)
    assert {(r.version, r.change_type) for r in stored.retained().collect()} == {(2, "base"), (3, "insert"), (3, "update")}
    assert [rows_of(stored.snapshot(v)) for v in (2, 3)] == [rows_of(m.snapshot(v)) for v in (2, 3)]
    assert rows_of(stored.snapshot_at("2021-03-02 12:00:00")) == rows_of(m.snapshot(2))
    for erased in (lambda: stored.snapshot(1), lambda: stored.snapshot_at("2021-03-01 12:00:00")):
        with pytest.raises(ValueError, match="erased"):
            erased()
    reopened = HistoryStore(spark, stored.path, KEYS, stored.schema)
    with pytest.raises(ValueError, match="erased"):
        reopened.snapshot(1)
    files = {file.relative_to(stored.path).parts[:2] for file in pathlib.Path(stored.path).rglob("*.parquet")}
    assert files == {("changes", "version=3"), ("bases", "version=2"), ("commits", "version=2"), ("commits", "version=3")}


def test_a_snapshot_reads_one_base_and_later_changes(spark, tmp_path):
    m = three_days(spark)
    stored = HistoryStore(spark, str(tmp_path), KEYS, HISTORY_SCHEMA, base_every=2)
    stored.record(m.history(), m.versions.select("version", F.col("batch_date").alias("committed_at")))
    stored.delete(F.col("driver_id") > 18)
    stored.delete(F.col("driver_id") > 17)
    assert rows_of(stored.snapshot(3)) == rows_of(m.snapshot(3))
    for file in tmp_path.rglob("*.parquet"):  # reading any other file would fail
        if file.parts[-3] != "commits" and file.parts[-3:-1] not in (("bases", "version=4"), ("changes", "version=5")):
            file.write_bytes(b"broken")
    assert sorted(r.driver_id for r in stored.snapshot().collect()) == list(range(1, 18))


def test_change_feed_marks_real_changes(spark, tmp_path):
    """Made-up feed: driver 1 changes case only, driver 2 gets a new surname."""
    days = [dt.date(2021, 3, d) for d in (1, 2)]
    write_table(spark, str(tmp_path), "driver_updates", [
        (1, None, ("Ana", None), days[0]), (1, None, ("ANA", None), days[1]),
        (2, None, ("Bo", "Berg"), days[0]), (2, None, ("Bo", "Lind"), days[1])])
    got = driver_change_feed(spark, str(tmp_path))
    assert sorted((r.version, r.driver_id, r.change_type, r.forename, r.real_change) for r in got.collect()) == [
        (1, 1, "insert", "Ana", True), (1, 2, "insert", "Bo", True),
        (2, 1, "update", "ANA", False), (2, 2, "update", "Bo", True),
        (3, 1, "delete", "ANA", True), (5, 1, "insert", "ANA", True)]


def test_snapshot_time_is_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert three_days(spark).snapshot_at("2021-03-01 00:00:00").count() == 10
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_snapshot_at_time(spark):
    m = three_days(spark)
    assert m.snapshot_at("2021-02-28 23:59:59").count() == 0
    assert m.snapshot_at("2021-03-02 10:00:00").count() == 15
