"""Keyed merges of the day-by-day driver feed, and time travel over them.

The feed delivers overlapping windows of driver records, one batch per
``batch_date``.  Merging batch after batch (update matches column-wise,
insert new drivers, stamp created and updated dates with the batch date)
is stated here as a change history computed in one pass: for each driver,
its first clean batch inserts it and every later clean batch updates it.
Snapshots, summaries, retention and restores are queries over that
history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.entities import DRIVER_UPDATES_SCHEMA
from paddock.functions.columns import race_timestamp
from paddock.operators import history as H
from paddock.operators.dedupe import split_conflicts
from paddock.plans import jobs
from paddock.session import new_work_root
from paddock.sinks import tables
from paddock.sinks.history_store import HistoryStore
from paddock.sources.drops import drop_dates, read_driver_updates
from paddock.sources.files import scan_json_untyped

KEYS = ["driver_id"]
TARGET_COLUMNS = ["driver_id", "dob", "forename", "surname", "created_date",
                  "updated_date"]
HISTORY_SCHEMA = (
    "driver_id bigint, dob date, forename string, surname string, created_date date, "
    "updated_date date, committed_at timestamp, change_type string, version int")


def utc_midnight(date_col: str) -> Column:
    """00:00 UTC of a date, whatever the session time zone."""
    return race_timestamp(date_col, F.lit("00:00:00"))


class DriverMerges:
    """Change history of merging the driver feed batch by batch."""

    def __init__(self, spark: SparkSession, updates: DataFrame):
        self.spark = spark
        self.updates = updates
        self.batches = drop_dates(updates, "batch_date")
        self.versions = spark.createDataFrame(
            [(d, i + 1) for i, d in enumerate(self.batches)],
            "batch_date date, version int")
        self._history = None
        self._held = None

    @property
    def last_version(self) -> int:
        return len(self.batches)

    def _split(self):
        if self._history is None:
            rows = self.updates.select(
                F.col("driverId").alias("driver_id"), "dob",
                F.col("name.forename").alias("forename"),
                F.col("name.surname").alias("surname"), "batch_date")
            clean, held = split_conflicts(rows, KEYS, within=["batch_date"])
            # one version per batch date: a handful of rows, broadcast
            v = F.broadcast(self.versions)
            self._history = self._changes(clean.join(v, "batch_date"))
            self._held = held.join(v, "batch_date")
        return self._history, self._held

    @staticmethod
    def _changes(clean: DataFrame) -> DataFrame:
        w = Window.partitionBy(*KEYS).orderBy("version")
        first = F.row_number().over(w) == 1
        created = F.min("batch_date").over(Window.partitionBy(*KEYS))
        return clean.select(
            "version", "driver_id", "dob", "forename", "surname",
            created.alias("created_date"),
            F.when(first, F.lit(None).cast("date")).otherwise(F.col("batch_date"))
            .alias("updated_date"),
            utc_midnight("batch_date").alias("committed_at"),
            F.when(first, F.lit("insert")).otherwise(F.lit("update"))
            .alias("change_type"))

    def history(self) -> DataFrame:
        return self._split()[0]

    def quarantined(self) -> DataFrame:
        return self._split()[1]

    def snapshot(self, version: int | None = None) -> DataFrame:
        v = self.last_version if version is None else version
        return H.snapshot_at_version(self.history(), KEYS, v).select(*TARGET_COLUMNS)

    def snapshot_at(self, instant: str | Column) -> DataFrame:
        return H.snapshot_at_time(self.history(), KEYS, instant).select(*TARGET_COLUMNS)

    def summary(self) -> DataFrame:
        """One row per merge version, including versions that changed nothing."""
        counts = H.history_summary(self.history()).drop("committed_at")
        held = self.quarantined().groupBy("version").agg(
            F.count(F.lit(1)).alias("rows_quarantined"))
        out = (self.versions.join(counts, "version", "left")
               .join(held, "version", "left")
               .select("version",
                       utc_midnight("batch_date").alias("committed_at"),
                       *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                         ("rows_inserted", "rows_updated", "rows_deleted",
                          "rows_quarantined")]))
        # running total over one row per version
        w = Window.orderBy("version").rowsBetween(Window.unboundedPreceding,
                                                  Window.currentRow)
        return out.withColumn(
            "total_rows",
            F.sum(F.col("rows_inserted") - F.col("rows_deleted")).over(w).cast("long"))

    def with_restore(self, ids: list | None = None, from_version: int | None = None) -> HistoryStore:
        """The stored merges, after deleting ``ids`` twice and restoring missing rows from a version.

        Without ``ids`` the smallest one is deleted.
        """
        stored = self.store()
        if ids is None:
            smallest = stored.snapshot().agg(F.min("driver_id")).first()[0]
            ids = [] if smallest is None else [smallest]
        gone = F.col("driver_id").isin(ids) if ids else F.lit(False)
        stored.delete(gone)
        stored.delete(gone)
        stored.insert_missing(stored.snapshot(self.last_version if from_version is None else from_version))
        return stored

    def store(self) -> HistoryStore:
        """Write each merge as a version of a new stored history."""
        stored = HistoryStore(self.spark, f"{new_work_root(self.spark, 'driver-merges')}/drivers", KEYS, HISTORY_SCHEMA)
        stored.record(self.history(), self.versions.select("version", utc_midnight("batch_date").alias("committed_at")))
        return stored


def _merges(spark: SparkSession, root: str) -> DriverMerges:
    return DriverMerges(spark, read_driver_updates(spark, root))


def merge_driver_days(spark: SparkSession, root: str) -> DataFrame:
    """The drivers after all merges, read from their stored history."""
    return snapshot_at_version(spark, root)


def merge_json_feed(spark: SparkSession, feed_root: str) -> DataFrame:
    """The drivers after merging a feed of JSON files whose schema nobody declared.

    Each batch lies in its own folder ``batch_date=<date>``; fields may be missing
    and numbers quoted in some of them.
    """
    updates = scan_json_untyped(spark, feed_root, DRIVER_UPDATES_SCHEMA)
    return DriverMerges(spark, updates).store().snapshot().select(*TARGET_COLUMNS)


def snapshot_at_version(spark: SparkSession, root: str,
                        version: int | None = None) -> DataFrame:
    return _merges(spark, root).store().snapshot(version).select(*TARGET_COLUMNS)


def snapshot_at_time(spark: SparkSession, root: str,
                     instant: str | None = None) -> DataFrame:
    """Snapshot at an instant (default: now, i.e. the latest version)."""
    return _merges(spark, root).store().snapshot_at(instant).select(*TARGET_COLUMNS)


def history_summary(spark: SparkSession, root: str) -> DataFrame:
    return _merges(spark, root).summary()


def history_retention(spark: SparkSession, root: str,
                      cutoff: int | None = None) -> DataFrame:
    """What a stored history keeps from ``cutoff`` (default: the last version) on."""
    stored = _merges(spark, root).store()
    stored.retain(stored.last if cutoff is None else cutoff)
    return stored.retained().select("version", *TARGET_COLUMNS, "change_type")


def driver_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every row change of the merges, a delete and a restore.

    ``real_change`` is false for updates that left birth date and names as they
    were, upper and lower case being equal.
    """
    history = _merges(spark, root).with_restore().changes()
    values = F.struct("dob", F.upper("forename").alias("forename"), F.upper("surname").alias("surname"))
    before = F.lag(values).over(Window.partitionBy(*KEYS).orderBy("version"))
    repeated = (F.col("change_type") == "update") & values.eqNullSafe(before)
    return history.select("version", "driver_id", "change_type", *TARGET_COLUMNS[1:],
                          (~repeated).alias("real_change"))


def restore_missing_rows(spark: SparkSession, root: str, ids: list | None = None,
                         version: int | None = None) -> DataFrame:
    return _merges(spark, root).with_restore(ids, version).snapshot().select(*TARGET_COLUMNS)


ADOPTED_COLUMNS = ["driver_id", "driver_ref", "number", "code", "name", "dob",
                   "nationality"]


def history_from_parquet(spark: SparkSession, root: str,
                         committed_at: str | None = None) -> DataFrame:
    """Adopt the stored drivers table as version 0 of a change history.

    The history table is written beside the data, at ``<table>_history``.
    """
    path = f"{new_work_root(spark, 'adopted')}/drivers"
    drivers = jobs.drop_state(spark, root).dimension("drivers").select(*ADOPTED_COLUMNS)
    tables.write_full_refresh(spark, drivers, path)
    stamp = F.current_timestamp() if committed_at is None else F.lit(committed_at)
    adopted = H.adopt(spark.read.parquet(path), stamp.cast("timestamp"))
    tables.write_full_refresh(spark, adopted, f"{path}_history")
    return spark.read.parquet(f"{path}_history").select(
        *ADOPTED_COLUMNS, "version", "committed_at", "change_type")
