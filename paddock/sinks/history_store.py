"""A keyed table stored with its versions.

Below one folder lie three tables, each laid out by version::

    changes   rows that a version inserted, updated or deleted, with their new values
    bases     the whole table after every tenth version or so
    commits   when each version was committed

A snapshot reads the last base before it and the changes since, however long
the history is.  The lowest version in ``commits`` is the earliest that can be
read: ``retain`` erases what came before, and every reader checks it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.operators.history import business_columns, snapshot_at_version
from paddock.sinks import tables

COMMITS_SCHEMA = "committed_at timestamp, version int"
UTC = dt.timezone.utc


class HistoryStore:
    """Versions of one table; version 0 is the empty table."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: StructType | str,
                 base_every: int = 10):
        """``schema`` holds the table's columns, committed_at, change_type and version."""
        self.spark, self.path, self.keys, self.base_every = spark, path.rstrip("/"), list(keys), base_every
        self.schema = schema

    def _read(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, f"{self.path}/{name}",
                                 COMMITS_SCHEMA if name == "commits" else self.schema)

    def _versions(self, name: str) -> list[int]:
        return sorted(map(int, tables.partition_values(self.spark, f"{self.path}/{name}", "version")))

    def _write(self, name: str, rows: DataFrame, erased: Sequence[int] = ()) -> None:
        tables.replace_partitions(self.spark, rows, f"{self.path}/{name}", ["version"], erased)

    def changes(self) -> DataFrame:
        """Every change that is still kept."""
        return self._read("changes")

    @property
    def lowest(self) -> int:
        """The earliest version that can be read."""
        return min(self._versions("commits"), default=0)

    @property
    def last(self) -> int:
        return max(self._versions("commits"), default=0)

    def record(self, changes: DataFrame, commits: DataFrame) -> None:
        """Store the changes of new versions; ``commits`` has (version, committed_at) of each.

        A version counts once its commit is stored, so a run that failed can be
        repeated.
        """
        commits = commits.select(F.col("committed_at").cast("timestamp"), "version")
        if not self._versions("commits"):
            start = self.spark.createDataFrame([(None, 0)], COMMITS_SCHEMA)
            commits = start.unionByName(commits)
        self._write("changes", changes)
        new = sorted(r[0] for r in commits.select("version").collect())  # one row per version
        for version in new:
            if version and version % self.base_every == 0:
                self._store_base(version)
        self._write("commits", commits)

    def _store_base(self, version: int) -> None:
        rows = self._state(version).select(
            "*", F.lit(None).cast("timestamp").alias("committed_at"), F.lit("base").alias("change_type"),
            F.lit(version).alias("version"))
        self._write("bases", rows)

    def _state(self, version: int) -> DataFrame:
        base = max((v for v in self._versions("bases") if v <= version), default=0)
        rows = self._read("changes").where(F.col("version").between(base + 1, version))
        if base:
            rows = rows.unionByName(self._read("bases").where(F.col("version") == base))
        return snapshot_at_version(rows, self.keys, version)

    def snapshot(self, version: int | None = None) -> DataFrame:
        """The table as it stood after a version (default: the last)."""
        version = self.last if version is None else version
        if version < self.lowest:
            raise ValueError(f"version {version} was erased; the earliest kept is {self.lowest}")
        return self._state(version)

    def snapshot_at(self, instant: str | dt.datetime | None = None) -> DataFrame:
        """The table as it stood at an instant (default: now); text without a zone is UTC."""
        moment = dt.datetime.fromisoformat(instant) if isinstance(instant, str) else instant or dt.datetime.now(UTC)
        moment = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
        until = F.col("committed_at").isNull() | (F.col("committed_at") <= F.lit(moment))
        version = self._read("commits").where(until).agg(F.max("version")).first()[0]
        if version is None and self._versions("commits"):
            raise ValueError(f"the state at {moment} was erased; the earliest kept version is {self.lowest}")
        return self.snapshot(version or 0)

    def retain(self, cutoff: int) -> None:
        """Erase every version before ``cutoff``; later ones stay readable."""
        if not self.lowest <= cutoff <= self.last:
            raise ValueError(f"version {cutoff} is not between {self.lowest} and {self.last}")
        if cutoff and cutoff not in self._versions("bases"):
            self._store_base(cutoff)
        for name, end in (("commits", cutoff), ("changes", cutoff + 1), ("bases", cutoff)):
            erased = [v for v in self._versions(name) if v < end]
            if erased:
                self._write(name, self._read(name).limit(0), erased)

    def retained(self) -> DataFrame:
        """The kept history: the lowest version's rows as base, then all changes."""
        lowest = self.lowest
        base = self._read("bases").where(F.col("version") == lowest)
        return base.unionByName(self.changes().where(F.col("version") > lowest))

    def delete(self, predicate, committed_at: dt.datetime | None = None) -> None:
        """A new version without the rows that match; null keeps a row."""
        gone = self.snapshot().where(F.coalesce(predicate, F.lit(False)))
        self._commit(gone, "delete", committed_at)

    def insert_missing(self, source: DataFrame, committed_at: dt.datetime | None = None) -> None:
        """A new version with those source rows whose key the table lacks."""
        current = self.snapshot()
        self._commit(tables.anti_join_keys(source.select(*current.columns), current, self.keys), "insert", committed_at)

    def _commit(self, rows: DataFrame, change_type: str, committed_at: dt.datetime | None) -> None:
        version, moment = self.last + 1, committed_at or dt.datetime.now(UTC)
        self.record(rows.select(*business_columns(rows), F.lit(moment).alias("committed_at"),
                                F.lit(change_type).alias("change_type"), F.lit(version).alias("version")),
                    self.spark.createDataFrame([(moment, version)], COMMITS_SCHEMA))
