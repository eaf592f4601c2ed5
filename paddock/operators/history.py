"""Change history of a keyed table, as an ordinary table.

A change-history table holds the business columns plus ``version``,
``committed_at`` and ``change_type`` (insert, update, delete, or base for
a retained starting state), with at most one row per key and version.
Each row carries the key's values *after* that version.  Snapshots,
summaries and retention are plain queries over it, so time travel works
on any Parquet store without a transaction log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ("version", "committed_at", "change_type")


def business_columns(history: DataFrame) -> list[str]:
    return [c for c in history.columns if c not in HISTORY_COLUMNS]


def _latest_state(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("version").desc())
    latest = (history.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))
    return latest.where(F.col("change_type") != "delete")


def _kept(readable: Column, change_from: str) -> Column:
    """A filter on rows of a history that fails where the asked state was erased."""
    erased = (F.col("change_type") == "base") & ~readable
    return F.when(erased, F.raise_error(F.lit(f"the state {change_from} was erased from this history")).cast("boolean")
                  ).otherwise(readable)


def snapshot_at_version(history: DataFrame, keys: Sequence[str],
                        version: int) -> DataFrame:
    """The table as it stood after ``version``.

    Running it fails if the history keeps only a later state than that.
    """
    rows = history.where(_kept(F.col("version") <= version, f"after version {version}"))
    return _latest_state(rows, keys).select(*business_columns(history))


def snapshot_at_time(history: DataFrame, keys: Sequence[str],
                     instant: str | Column) -> DataFrame:
    """The table as it stood at an instant: the latest version committed at or before it.

    Empty before the first commit; running it fails if the history keeps only a
    later state.  Text without a zone is UTC.
    """
    t = instant
    if isinstance(instant, str):
        moment = dt.datetime.fromisoformat(instant)
        t = F.lit(moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc))
    rows = history.where(_kept(F.col("committed_at") <= t, "at that time"))
    return _latest_state(rows, keys).select(*business_columns(history))


def history_summary(history: DataFrame) -> DataFrame:
    """One row per version: commit time and rows inserted/updated/deleted."""
    return history.groupBy("version").agg(
        F.max("committed_at").alias("committed_at"),
        F.count_if(F.col("change_type") == "insert").cast("long").alias("rows_inserted"),
        F.count_if(F.col("change_type") == "update").cast("long").alias("rows_updated"),
        F.count_if(F.col("change_type") == "delete").cast("long").alias("rows_deleted"))


def retain_history(history: DataFrame, keys: Sequence[str],
                   cutoff: int) -> DataFrame:
    """Erase states superseded by ``cutoff``.

    Keeps the snapshot at ``cutoff`` as ``base`` rows of that version, and
    every change after it, so any version from ``cutoff`` on can still be
    rebuilt; earlier versions can not.
    """
    base_rows = snapshot_at_version(history, keys, cutoff)
    committed = (history.where(F.col("version") <= cutoff)
                 .agg(F.max("committed_at")).first()[0])
    base = base_rows.select(
        "*", F.lit(cutoff).cast("int").alias("version"),
        F.lit(committed).cast("timestamp").alias("committed_at"),
        F.lit("base").alias("change_type"))
    later = history.where(F.col("version") > cutoff)
    return base.unionByName(later.select(*base.columns))


def adopt(df: DataFrame, committed_at: str | Column,
          version: int = 0) -> DataFrame:
    """Take an existing table as one version of a new change history."""
    t = F.lit(committed_at).cast("timestamp") if isinstance(committed_at, str) \
        else committed_at.cast("timestamp")
    return df.select("*", F.lit(version).cast("int").alias("version"),
                     t.alias("committed_at"), F.lit("insert").alias("change_type"))
