"""Stored tables: empty batches, emptied partitions, failing refreshes, repeated loads."""

import pathlib

import pytest
from pyspark.sql import functions as F

from paddock.sinks import publish, tables


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def rows(frame):
    return sorted(tuple(r) for r in frame.select("id", "v", "p").collect())


def frame(spark, data):
    return spark.createDataFrame(data, "id long, v string, p int")


def test_empty_first_batch_then_rows(spark, path):
    none = frame(spark, [])
    assert tables.upsert_table(spark, none, path, ["id"], "p").count() == 0
    assert tables.upsert_table(spark, none, path, ["id"], "p").count() == 0
    tables.upsert_table(spark, frame(spark, [(1, "a", 1)]), path, ["id"], "p")
    assert rows(spark.read.parquet(path)) == [(1, "a", 1)]


def test_emptied_partition_leaves_the_others_alone(spark, path):
    tables.write_full_refresh(spark, frame(spark, [(1, "a", 1), (2, "b", 2)]), path, ["p"])
    left = tables.replace_partitions(spark, frame(spark, []), path, ["p"], touched=[1])
    assert rows(left) == [(2, "b", 2)]
    left = tables.replace_partitions(spark, frame(spark, []), path, ["p"], touched=[2, 7])
    assert rows(left) == []


def test_failed_refresh_keeps_the_old_rows(spark, path):
    tables.write_full_refresh(spark, frame(spark, [(1, "a", 1)]), path)
    failing = frame(spark, [(2, "b", 2)]).withColumn("v", F.raise_error(F.lit("broken")).cast("string"))
    with pytest.raises(Exception, match="broken"):
        tables.write_full_refresh(spark, failing, path)
    assert rows(spark.read.parquet(path)) == [(1, "a", 1)]


def test_key_that_moves_to_another_partition_is_stored_once(spark, path):
    tables.upsert_table(spark, frame(spark, [(1, "a", 1), (2, "b", 1)]), path, ["id"], "p")
    moved = tables.upsert_table(spark, frame(spark, [(1, "c", 2)]), path, ["id"], "p")
    assert rows(moved) == [(1, "c", 2), (2, "b", 1)]


def test_quarantine_takes_repeated_rows_once(spark, path):
    for data in ([(1, "a", 1)], [(1, "a", 1)], [(2, "b", 1), (3, "c", 2)]):
        tables.add_once(spark, frame(spark, data), path, "p")
    assert rows(spark.read.parquet(path)) == [(1, "a", 1), (2, "b", 1), (3, "c", 2)]


@pytest.mark.parametrize("moves_made", [0, 1, 2, 3])
def test_a_stop_while_publishing_loses_nothing(spark, path, monkeypatch, moves_made):
    """The job dies after so many moves of files; the next reader finds the new rows."""
    tables.write_full_refresh(spark, frame(spark, [(1, "a", 1), (2, "b", 2), (3, "c", 3)]), path, ["p"])
    move, made = publish._move, []

    def dying(session, source, target):
        if len(made) == moves_made:
            raise KeyboardInterrupt
        made.append(source)
        move(session, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(publish, "_move", dying)
        with pytest.raises(KeyboardInterrupt):
            tables.write_full_refresh(spark, frame(spark, [(1, "A", 1), (4, "d", 4)]), path, ["p"])
    assert rows(tables.read_table(spark, path)) == [(1, "A", 1), (4, "d", 4)]
    assert rows(spark.read.parquet(path)) == [(1, "A", 1), (4, "d", 4)]


def test_a_stop_before_publishing_keeps_the_old_rows(spark, path, monkeypatch):
    tables.write_full_refresh(spark, frame(spark, [(1, "a", 1)]), path, ["p"])
    with monkeypatch.context() as patch:
        patch.setattr(tables, "publish", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            tables.write_full_refresh(spark, frame(spark, [(2, "b", 2)]), path, ["p"])
    assert rows(tables.read_table(spark, path)) == [(1, "a", 1)]
    tables.write_full_refresh(spark, frame(spark, [(3, "c", 3)]), path, ["p"])
    assert rows(tables.read_table(spark, path)) == [(3, "c", 3)]


def test_only_files_of_this_run_are_removed(spark, path, monkeypatch):
    def kept():
        return sorted(str(f.relative_to(path).parts[2]) for f in pathlib.Path(path).glob("_superseded/*/*"))

    tables.write_full_refresh(spark, frame(spark, [(1, "a", 1), (2, "b", 2)]), path, ["p"])
    tables.write_full_refresh(spark, frame(spark, [(1, "b", 1), (2, "b", 2)]), path, ["p"])
    assert kept() == []
    monkeypatch.setattr(publish, "_made", set())  # as in a later run
    tables.replace_partitions(spark, frame(spark, [(1, "c", 1)]), path, ["p"])
    assert kept() == ["p=1"]
    assert rows(tables.read_table(spark, path)) == [(1, "c", 1), (2, "b", 2)]


def test_emptied_partitions_lose_their_folder(spark, path):
    tables.write_full_refresh(spark, frame(spark, [(1, "a", 1), (2, "b", None)]), path, ["p"])
    tables.replace_partitions(spark, frame(spark, []), path, ["p"], touched=[None])
    assert tables.partition_values(spark, path, "p") == {"1"}


def test_upserts_read_only_the_partitions_they_rewrite(spark, path):
    """A file of another partition is broken: reading it would fail."""
    upsert = lambda data: tables.upsert_table(spark, frame(spark, data), path, ["id"], "p")
    upsert([(1, "a", 1), (2, "b", 2), (3, "c", 3)])
    for file in pathlib.Path(path, "p=3").glob("part-*"):
        file.write_bytes(b"broken")
    moved = upsert([(1, "A", 2), (4, "d", 2)])
    assert rows(moved.where("p < 3")) == [(1, "A", 2), (2, "b", 2), (4, "d", 2)]
    assert tables.partition_values(spark, path, "p") == {"2", "3"}


def test_places_are_found_again_after_a_refresh(spark, path):
    upsert = lambda data: tables.upsert_table(spark, frame(spark, data), path, ["id"], "p")
    upsert([(1, "a", 1), (None, "n", 1)])
    tables.write_full_refresh(spark, frame(spark, [(1, "a", 5), (2, "b", 1), (None, "n", 4)]), path, ["p"])
    assert rows(upsert([(1, "A", 2)]).where("id is not null")) == [(1, "A", 2), (2, "b", 1)]
    assert [tuple(r) for r in upsert([(None, "N", 2)]).where("id is null").collect()] == [(None, "N", 2)]


def test_staged_upsert_leaves_partitions_without_stored_keys(spark, path):
    """Rows with new keys are added to a partition; one that holds a key of the batch is rewritten."""
    schema = "race long, lap int, ms int, p long"

    def upsert(rows):
        stage = publish.new_stage(path)
        df = spark.createDataFrame(rows, schema)
        df.write.partitionBy("p").parquet(stage)
        tables.upsert_staged(spark, stage, path, ["race", "lap"], "p", df.schema)

    def files(part):
        return {file.name for file in pathlib.Path(path, f"p={part}").glob("*.parquet")}

    upsert([(1, 1, 10, 0), (1, 2, 11, 0), (1001, 1, 12, 1)])
    first, second = files(0), files(1)
    upsert([(2, 1, 20, 0), (1001, 1, 21, 1), (2001, 1, 22, 2)])
    assert first < files(0) and not second & files(1)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [
        (1, 1, 10, 0), (1, 2, 11, 0), (2, 1, 20, 0), (1001, 1, 21, 1), (2001, 1, 22, 2)]
